"""What jobs hand on: CSV text, cohort cutoffs and output folders."""

from datetime import datetime
from glob import glob
from unittest.mock import Mock

import pytest

from lifevalue.operators import cohorts, quality
from lifevalue.plans import jobs
from lifevalue.sources import io
from lifevalue.sources.storage import job_dir


def test_csv_returns_text_unchanged(spark, tmp_path):
    texts = ["", None, " both ", "\ttab\t", 'say "hi"', '""', "two\nlines", "a,b", "back\\slash", "é"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    io.write_csv(df, str(tmp_path / "out"))
    assert {r["id"]: r["text"] for r in io.read_csv(spark, str(tmp_path / "out"), df.schema).collect()} == dict(enumerate(texts))


def test_cutoff_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([("a", datetime(2024, 4, 1, 3))], "customer_id string, order_timestamp timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert cohorts.new_customers(df, datetime(2024, 7, 1)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("job,query", [("prepared_orders", jobs.prepare_orders), ("stream_new_customers", jobs.stream_new_customers)])
def test_rerun_replaces_or_resumes(spark, small_dir, job, query):
    first = sorted(map(str, query(spark, small_dir).collect()))
    assert sorted(map(str, query(spark, small_dir).collect())) == first
    assert len(glob(job_dir(spark, job, small_dir).removeprefix("file:"))) == 1


@pytest.mark.parametrize("table,query", [
    ("warehouse_orders", jobs.stream_customer_summary),
    ("staged_orders", jobs.stream_new_customers),
    ("staged_orders", jobs.stream_prepared_orders),
])
def test_streams_read_tables_of_many_files(spark, tmp_path, small_dir, table, query):
    spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    want = sorted(map(str, query(spark, small_dir).collect()))
    assert want and sorted(map(str, query(spark, str(tmp_path)).collect())) == want


def test_validation_fails_on_bad_extracts(spark):
    schema = "order_id long, cust_code string, order_timestamp timestamp_ntz, order_value double"
    with pytest.raises(Exception):
        quality.validate_table(spark.createDataFrame([], schema))
    with pytest.raises(Exception):
        quality.validate_table(spark.createDataFrame([(1, "a", datetime(2024, 1, 1), -2.0)], schema))


def test_database_read_is_cut_into_ranges():
    session = Mock()
    io.read_database(session, "jdbc:any", "orders", "order_id", 1, 900, partitions=9, properties={"user": "reader"})
    session.read.jdbc.assert_called_once_with(
        "jdbc:any", "orders", column="order_id", lowerBound=1, upperBound=900, numPartitions=9,
        properties={"fetchsize": "10000", "user": "reader"})
