"""Every job with reference SQL returns the same rows as that SQL, on the small and the odd extracts.

The odd extracts hold nulls, repeated rows and repeated keys.
"""

import pytest

from lifevalue.plans import jobs
from lifevalue.plans.reference_sql import BY_QUERY
from tests.helpers import diff_rows, duck, rows_of_duck, rows_of_spark

NAMES = sorted(BY_QUERY)


@pytest.mark.parametrize("name", NAMES)
def test_small_extract(spark, small_dir, name):
    got = rows_of_spark(getattr(jobs, name)(spark, small_dir))
    want = rows_of_duck(duck(small_dir), BY_QUERY[name])
    assert want, "reference returned no rows"
    assert not diff_rows(got, want)


ODD = ["clean_orders", "cancel_credit_memos", "cancel_credit_memos_one_to_one", "flag_credit_memos",
       "whale_customers", "customer_features", "customer_feature_table", "impute_mode", "label_encode",
       "one_hot_levels", "standardize", "customer_summary", "clv_segments_at_start", "credit_memo_audit",
       "stage_counts", "new_customers", "sanitize_ids", "stream_prepared_orders"]


@pytest.mark.parametrize("name", ODD)
def test_odd_extract(spark, odd_dir, name):
    got = rows_of_spark(getattr(jobs, name)(spark, odd_dir))
    want = rows_of_duck(duck(odd_dir), BY_QUERY[name])
    assert not diff_rows(got, want)
