"""Job entry points.  Each takes ``(spark, folder)``, reads the extracts it needs
from ``folder`` and returns its result as a DataFrame.

Jobs that write (clean orders, features, CSV hand-offs, segments) write into a
fresh run folder under the session's shared checkpoint folder and return what
they wrote, read back, so the caller never recomputes the whole chain.
"""

import logging
from datetime import date, datetime, timedelta

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifevalue.functions.ids import sanitize_id
from lifevalue.operators import (cleaning, clustering, cohorts, encoding, features, fitting, matching,
                                 periods, quality, returns, spending, value)
from lifevalue.plans import pipelines
from lifevalue.sources import io
from lifevalue.sources.schemas import PREPARED_ORDERS
from lifevalue.sources.storage import job_dir, run_dir, shared_dir, stored
from lifevalue.sources.tables import read_table
from lifevalue.streaming import jobs as stream_jobs

log = logging.getLogger("lifevalue")


def _t(spark, folder, name):
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- cleaning

def sanitize_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw customer id of the four extracts and its sanitized form."""
    ids = None
    for name in ("staged_orders", "order_lines", "member_profiles", "enterprise_txns"):
        part = _t(spark, folder, name).select(F.col("customer_id").alias("raw_id")).distinct()
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct().where(F.col("raw_id").isNotNull()).select("raw_id", sanitize_id("raw_id").alias("customer_id"))


def prepare_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared orders, written as Parquet (replacing earlier output) and read back."""
    out = job_dir(spark, "prepared_orders", folder)
    prepared = cleaning.prepare_orders(_t(spark, folder, "staged_orders"))
    io.write_parquet(prepared, out)
    return spark.read.schema(PREPARED_ORDERS).parquet(out)


def orders_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared orders handed over as headed CSV and read back with the explicit schema."""
    out = job_dir(spark, "prepared_orders_csv", folder)
    io.write_csv(cleaning.prepare_orders(_t(spark, folder, "staged_orders")), out)
    return io.read_csv(spark, out, PREPARED_ORDERS)


def replace_negative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    staged = cleaning.with_clean_ids(_t(spark, folder, "staged_orders"))
    return cleaning.replace_negative_revenue(staged).select("order_id", "customer_id", "order_revenue")


def flag_credit_memos(spark: SparkSession, folder: str) -> DataFrame:
    staged = cleaning.with_clean_ids(_t(spark, folder, "staged_orders"))
    return cleaning.flag_credit_memos(staged).select("order_id", "customer_id", "order_revenue", "flagged")


def cancel_credit_memos(spark: SparkSession, folder: str) -> DataFrame:
    staged = cleaning.with_clean_ids(_t(spark, folder, "staged_orders"))
    return cleaning.cancel_credit_memos(staged).select("order_id", "customer_id", "order_timestamp", "order_revenue")


def cancel_credit_memos_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    staged = cleaning.with_clean_ids(_t(spark, folder, "staged_orders"))
    return (cleaning.cancel_credit_memos(staged, pairing="one_to_one")
            .select("order_id", "customer_id", "order_timestamp", "order_revenue"))


def credit_memo_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.credit_memo_audit(cleaning.with_clean_ids(_t(spark, folder, "staged_orders")))


def enterprise_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.enterprise_customers(_t(spark, folder, "staged_orders"), _t(spark, folder, "enterprise_txns"))


def whale_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.whale_customers(_t(spark, folder, "staged_orders"))


def excluded_customers(spark: SparkSession, folder: str) -> DataFrame:
    return pipelines.excluded_ids(_t(spark, folder, "staged_orders"), _t(spark, folder, "enterprise_txns"))


def remove_excluded_customers(spark: SparkSession, folder: str) -> DataFrame:
    staged = _t(spark, folder, "staged_orders")
    out = cleaning.remove_customers(cleaning.with_clean_ids(staged),
                                    pipelines.excluded_ids(staged, _t(spark, folder, "enterprise_txns")))
    return out.select(*staged.columns)


def cohort_differences(spark: SparkSession, folder: str) -> DataFrame:
    staged, ent = _t(spark, folder, "staged_orders"), _t(spark, folder, "enterprise_txns")
    return cohorts.cohort_differences(staged, cohorts.enterprise_customers(staged, ent),
                                      cohorts.whale_customers(staged))


def new_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.new_customers(_t(spark, folder, "staged_orders"))


def cohort_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The three cohorts; each id list is also written to its own folder."""
    lists = cohorts.cohort_lists(_t(spark, folder, "staged_orders"), _t(spark, folder, "enterprise_txns"))
    out = run_dir(spark, "cohort_lists")
    io.write_parquet(lists, out, partition_by=["cohort"])
    return spark.read.parquet(out).select("cohort", "customer_id", "total_revenue")


def _marked(spark, folder):
    return pipelines.marked_orders(_t(spark, folder, "staged_orders"), _t(spark, folder, "enterprise_txns"))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job: mark every order once, then write the clean ones (replacing) and the stage counts beside them."""
    marked_path, out = run_dir(spark, "marked_orders"), job_dir(spark, "clean_orders", folder)
    io.write_parquet(_marked(spark, folder), marked_path)
    marked = spark.read.parquet(marked_path)
    io.write_parquet(pipelines.kept_orders(marked), out)
    io.write_parquet(pipelines.cleaning_stage_counts(marked), job_dir(spark, "clean_orders_stages", folder))
    return spark.read.schema(PREPARED_ORDERS).parquet(out)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pipelines.cleaning_stage_counts(_marked(spark, folder))


def cohort_revenue_curves(spark: SparkSession, folder: str) -> DataFrame:
    """How customers acquired in each month build up orders and revenue."""
    return cohorts.revenue_curves(_clean(spark, folder))


def period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and order values of every span of months, from monthly summaries stored beside the clean orders."""
    out = job_dir(spark, "monthly_summaries", folder)
    io.write_parquet(periods.monthly_summaries(_clean(spark, folder)), out)
    return periods.span_report(spark.read.parquet(out))


def approx_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pipelines.cleaning_stage_counts(_marked(spark, folder), approximate=True)


# ---------------------------------------------------------------- features

def _clean(spark, folder):
    return pipelines.clean_orders(_t(spark, folder, "staged_orders"), _t(spark, folder, "enterprise_txns"))


def keep_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Line items of customers with a profile who survive cleaning."""
    lines = cleaning.with_clean_ids(_t(spark, folder, "order_lines"))
    prof = features.profiles(_t(spark, folder, "member_profiles")).select("customer_id")
    keep = prof.join(_clean(spark, folder).select("customer_id").distinct(), "customer_id", "left_semi")
    return cleaning.keep_customers(lines, keep).select(*_t(spark, folder, "order_lines").columns)


def free_first_order(spark: SparkSession, folder: str) -> DataFrame:
    return features.free_first_order(_t(spark, folder, "staged_orders"))


def first_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return features.first_order_value(_t(spark, folder, "staged_orders"))


def first_basket_size(spark: SparkSession, folder: str) -> DataFrame:
    return features.first_basket_size(_t(spark, folder, "staged_orders"))


def bundle_counts(spark: SparkSession, folder: str) -> DataFrame:
    return features.bundle_counts(_t(spark, folder, "order_lines"))


def subscription_counts(spark: SparkSession, folder: str) -> DataFrame:
    return features.subscription_counts(_t(spark, folder, "order_lines"))


def first_order_time(spark: SparkSession, folder: str) -> DataFrame:
    return features.first_order_time(_t(spark, folder, "order_lines"))


def first_product(spark: SparkSession, folder: str) -> DataFrame:
    return features.first_product(_t(spark, folder, "order_lines"))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.customer_features(_t(spark, folder, "member_profiles"), _t(spark, folder, "staged_orders"),
                                      _t(spark, folder, "order_lines"))


def feature_table(spark: SparkSession, folder: str, report: bool = False) -> DataFrame:
    """Feature rows of profiled customers surviving cleaning, written once and read back."""
    prof = _t(spark, folder, "member_profiles")
    staged = _t(spark, folder, "staged_orders")
    clean = _clean(spark, folder)
    table = pipelines.customer_feature_table(prof, staged, _t(spark, folder, "order_lines"), clean)
    out = run_dir(spark, "customer_features")
    io.write_parquet(table, out)
    result = spark.read.parquet(out)
    if report:
        before = features.profiles(prof).select("customer_id").distinct().count()
        log.info("featured customers: %d profiles before restriction, %d after", before, result.count())
    return result


def customer_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return feature_table(spark, folder, report=True)


def add_transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    return features.add_transaction_totals(feature_table(spark, folder), _clean(spark, folder))


def split_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    feats = feature_table(spark, folder)
    return cohorts.split_cohorts(feats, pipelines.early_customer_ids(_t(spark, folder, "staged_orders")))


# ---------------------------------------------------------------- encoding

def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.impute_mode(feature_table(spark, folder)).select("customer_id", *encoding.MODE_COLUMNS)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.impute_median(feature_table(spark, folder)).select("customer_id", *encoding.MEDIAN_COLUMNS)


def impute_constant(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.impute_constant(feature_table(spark, folder)).select("customer_id", *encoding.CONSTANT_COLUMNS)


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    filled = encoding.impute_constant(feature_table(spark, folder)).select("customer_id", *encoding.LABEL_COLUMNS)
    return encoding.label_encode(filled).select(
        "customer_id", *[F.col(c).cast("int").alias(c) for c in encoding.LABEL_COLUMNS])


def one_hot_levels(spark: SparkSession, folder: str) -> DataFrame:
    filled = encoding.impute_mode(feature_table(spark, folder))
    return encoding.one_hot_long(filled)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    filled = encoding.impute_median(feature_table(spark, folder))
    return encoding.standardize(filled).select("customer_id", *encoding.SCALED_COLUMNS)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.feature_matrix(feature_table(spark, folder))


# ---------------------------------------------------------------- value model

def _warehouse_summary(spark, folder):
    return value.customer_summary(value.purchase_log(_t(spark, folder, "warehouse_orders")))


def purchase_log(spark: SparkSession, folder: str) -> DataFrame:
    return value.purchase_log(_t(spark, folder, "warehouse_orders"))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse_summary(spark, folder)


def prob_alive(spark: SparkSession, folder: str) -> DataFrame:
    return value.with_prob_alive(_warehouse_summary(spark, folder)).select("customer_id", "prob_alive")


def expected_orders(spark: SparkSession, folder: str) -> DataFrame:
    s = value.with_expected_orders(_warehouse_summary(spark, folder))
    return s.select("customer_id", *[c for c in s.columns if c.startswith("future_orders_")])


def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    return value.score_customers(_warehouse_summary(spark, folder))


def churn_probability(spark: SparkSession, folder: str) -> DataFrame:
    s = value.with_prob_alive(_warehouse_summary(spark, folder))
    return s.select("customer_id", value.churn_probability("prob_alive").alias("ChurnProb"))


def lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return value.lifetime_value(_warehouse_summary(spark, folder))


def lifetime_value_monetary(spark: SparkSession, folder: str) -> DataFrame:
    return value.lifetime_value(_warehouse_summary(spark, folder), mode="monetary")


def value_segments(spark: SparkSession, folder: str) -> DataFrame:
    return value.value_segments(value.lifetime_value(_warehouse_summary(spark, folder)))


def approx_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    return value.value_segments(value.lifetime_value(_warehouse_summary(spark, folder)), approximate=True)


def extract_warehouse_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-value warehouse orders: validated, exported as headed CSV, read back."""
    wo = _t(spark, folder, "warehouse_orders")
    v = F.col("order_value")
    positive = wo.where((v > 0) & ~F.isnan(v))
    quality.validate_table(positive)
    out = job_dir(spark, "warehouse_orders_csv", folder)
    io.write_csv(positive, out)
    return io.read_csv(spark, out, wo.schema)


def validate_table(spark: SparkSession, folder: str) -> DataFrame:
    wo = _t(spark, folder, "warehouse_orders")
    v = F.col("order_value")
    return quality.validate_table(wo.where((v > 0) & ~F.isnan(v)))


def _segments_job(spark, events, job, params=None):
    """Score a purchase log into tiers, write headed CSV and return the rows read back."""
    shared_dir(spark)
    segments = pipelines.score_segments(events, params)
    out = run_dir(spark, job)
    io.write_csv(segments, out)
    return io.read_csv(spark, out, segments.schema)


def clv_segments_at_start(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: every warehouse customer scored at the start parameters, tiers, CSV export."""
    wo = _t(spark, folder, "warehouse_orders")
    events = value.purchase_log(wo)
    v = F.col("order_value")
    quality.validate_table(wo.where((v > 0) & ~F.isnan(v)))
    return _segments_job(spark, events, "clv_segments_at_start")


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return value.segment_summary(clv_segments_at_start(spark, folder))


def clean_order_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Value tiers scored on the clean staging orders."""
    return _segments_job(spark, value.orders_purchase_log(_clean(spark, folder)), "clean_order_segments")


def churn_by_first_category(spark: SparkSession, folder: str) -> DataFrame:
    feats = feature_table(spark, folder).select("customer_id", "first_product_category")
    segs = clean_order_segments(spark, folder)
    j = feats.join(segs, feats.customer_id == segs.CustomerID, "inner")
    return j.groupBy("first_product_category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("ChurnProb").alias("avg_churn_prob"),
        F.avg("Total_CLV_20yr").alias("avg_clv_20yr"))


def repeat_order_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How soon first-time buyers order again, by category of their first product."""
    return returns.repeat_order_curve(value.orders_purchase_log(_clean(spark, folder)), first_product(spark, folder))


def expected_spend(spark: SparkSession, folder: str) -> DataFrame:
    """What each warehouse customer will spend per purchase."""
    return spending.expected_spend(_warehouse_summary(spark, folder))


def revenue_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and revenue of today's warehouse customers in each of the next twelve months."""
    return spending.revenue_outlook(purchase_log(spark, folder))


# ---------------------------------------------------------------- fitting

def purchase_log_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    return fitting.purchase_log_likelihood(_warehouse_summary(spark, folder))


def fit_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    return fitting.fitted_parameters(_warehouse_summary(spark, folder))


def clv_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The value job: validate, summarise, fit, score, tier, export headed CSV."""
    wo = _t(spark, folder, "warehouse_orders")
    v = F.col("order_value")
    quality.validate_table(wo.where((v > 0) & ~F.isnan(v)))
    summary = value.customer_summary(value.purchase_log(wo)).checkpoint()
    params, _, info = fitting.fit_purchase_model(summary)
    pipelines.log_params(params)
    segments = value.value_segments(value.lifetime_value(summary, params))
    out = run_dir(spark, "clv_segments")
    io.write_csv(segments, out)
    return io.read_csv(spark, out, segments.schema)


def publish_segments(spark: SparkSession, folder: str, run_date: date = date(2024, 7, 1),
                     jdbc_url: "str | None" = None) -> DataFrame:
    """Start-parameter segments loaded into the run date's table, read back from it."""
    segments = clv_segments_at_start(spark, folder)
    base = None if jdbc_url is not None else job_dir(spark, "published", folder)
    location = io.publish_segments(segments, run_date, base=base, jdbc_url=jdbc_url)
    return io.read_segment_table(spark, location, jdbc_url)


def segment_drift(spark: SparkSession, folder: str, before: date = date(2024, 4, 1),
                  after: date = date(2024, 7, 1)) -> DataFrame:
    """Customers whose tier changed between two run dates.

    Each date's segments come from the orders before that date and are
    published as its own dated table; the tables are compared as read back.
    """
    orders, base = _t(spark, folder, "warehouse_orders"), job_dir(spark, "segment_drift", folder)
    tables = {}
    for run_date in {before, after}:
        known = orders.where(F.col("order_timestamp") < F.lit(str(run_date)).cast("timestamp_ntz"))
        segments = pipelines.score_segments(value.purchase_log(known))
        tables[run_date] = io.read_segment_table(spark, io.publish_segments(segments, run_date, base=base))
    return value.tier_changes(tables[before], tables[after])


def purchase_forecast_backtest(spark: SparkSession, folder: str, end: date = date(2023, 6, 30)) -> DataFrame:
    """How well a model fitted on purchases up to ``end`` forecasts the following year."""
    return fitting.forecast_backtest(value.purchase_log(_t(spark, folder, "warehouse_orders")), end)


def fit_purchase_model_at_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model to wholesale orders, whose customers keep buying, and report estimates at their bound."""
    orders = spark.read.parquet(f"{folder.rstrip('/')}/orders.parquet")
    price = F.col("o_totalprice").cast("double")
    events = orders.select(F.col("o_custkey").cast("string").alias("customer_id"),
                           F.to_date("o_orderdate").alias("purchase_date"), price.alias("revenue"))
    events = events.dropna().where(F.col("revenue") > 0)
    return fitting.parameter_report(value.customer_summary(events))


# ---------------------------------------------------------------- look-alikes

PCA_COMPONENTS = 100
WARD_COMPONENTS = 50


def lookalike_features(spark: SparkSession, folder: str, as_of: "datetime | None" = None):
    """Clean orders and the encoded matrix split by cohort: ``(clean, early, established)``.

    With ``as_of`` only orders and line items from before that time count, and
    customers are new as seen from then.  Either cohort may be empty.
    """
    staged, lines = _t(spark, folder, "staged_orders"), _t(spark, folder, "order_lines")
    if as_of is not None:
        past = F.col("order_timestamp") < F.lit(str(as_of)).cast("timestamp_ntz")
        staged, lines = staged.where(past), lines.where(past)
    clean_path = run_dir(spark, "clean_orders")
    io.write_parquet(pipelines.clean_orders(staged, _t(spark, folder, "enterprise_txns")), clean_path)
    clean = spark.read.schema(PREPARED_ORDERS).parquet(clean_path)
    feats = pipelines.customer_feature_table(_t(spark, folder, "member_profiles"), staged, lines, clean)
    feat_path = run_dir(spark, "customer_features")
    io.write_parquet(feats, feat_path)
    early_ids = pipelines.early_customer_ids(staged, as_of or cohorts.AS_OF).withColumn("early", F.lit(True))
    matrix = stored(encoding.feature_matrix(spark.read.parquet(feat_path)).join(early_ids, "customer_id", "left"), "feature_matrix")
    return clean, matrix.where("early").drop("early"), matrix.where("early is null").drop("early")


def lookalike_inputs(spark: SparkSession, folder: str, k: int = PCA_COMPONENTS, as_of: "datetime | None" = None):
    """As ``lookalike_features``, but projected on the early cohort's principal components."""
    clean, early, established = lookalike_features(spark, folder, as_of)
    e_proj, r_proj, _ = matching.pca_project(early, established, k)
    return clean, e_proj.checkpoint(), r_proj.checkpoint()


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    _, e, r = lookalike_inputs(spark, folder)
    both = e.withColumn("cohort", F.lit("early")).unionByName(r.withColumn("cohort", F.lit("established")))
    return both.select("customer_id", "cohort", vector_to_array("features").alias("components"))


def lookalike_matches(spark: SparkSession, folder: str, as_of: "datetime | None" = None):
    """Clean orders and each new customer's nearest established customer by principal components."""
    clean, early, established = lookalike_features(spark, folder, as_of)
    return clean, matching.nearest_established(early, established, projection=matching.pca_fit(early, PCA_COMPONENTS))


def lookalike_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders plus each new customer's borrowed look-alike history; without new customers, clean orders."""
    clean, matches = lookalike_matches(spark, folder)
    return matching.augment_orders(clean, matching.borrow_history(clean, matches))


def lookalike_backtest(spark: SparkSession, folder: str, as_of: datetime = datetime(2023, 7, 1)) -> DataFrame:
    """Does a look-alike's history improve the forecast of a new customer's orders?

    Matching and both forecasts see only what was known at ``as_of``; the year
    after it shows what customers really ordered.  The mean absolute errors of
    both forecasts are logged.
    """
    clean, matches = lookalike_matches(spark, folder, as_of)
    matches = matches.checkpoint()
    kept = cleaning.cancel_credit_memos(cleaning.prepare_orders(_t(spark, folder, "staged_orders")))
    result = fitting.lookalike_backtest(value.orders_purchase_log(clean), matches, value.orders_purchase_log(kept),
                                        as_of.date() - timedelta(days=1))
    out = run_dir(spark, "lookalike_backtest")
    io.write_parquet(result, out)
    result = spark.read.schema(result.schema).parquet(out)
    errors = result.agg(*[F.avg(F.abs(F.col(c) - F.col("actual_orders"))).alias(c)
                          for c in ("own_forecast", "borrowed_forecast")]).first()
    log.info("mean absolute error of forecasts: own history %s, with a look-alike's %s", *errors)
    return result


def end_to_end_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, match, borrow, then fit and score the value model on the augmented orders."""
    augmented = lookalike_orders(spark, folder)
    aug_path = run_dir(spark, "augmented_orders")
    io.write_parquet(augmented, aug_path)
    events = value.orders_purchase_log(spark.read.parquet(aug_path))
    summary = value.customer_summary(events).checkpoint()
    params, _, _ = fitting.fit_purchase_model(summary)
    pipelines.log_params(params)
    return value.value_segments(value.lifetime_value(summary, params))


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    _, e, r = lookalike_inputs(spark, folder)
    return clustering.kmeans_clusters(e, r)


def cluster_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's own value beside the mean value of its cluster's established customers.

    The mean is the forecast for new customers, whose own orders say little
    yet.  Customers with cohort and cluster are also exported as headed CSV to
    a run-stamped folder.
    """
    clean, early, established = lookalike_inputs(spark, folder)
    labels = clustering.kmeans_clusters(early, established).checkpoint()
    io.export_matches(labels.select("customer_id", "cohort", "cluster"), job_dir(spark, "clusters", folder), "kmeans",
                      datetime.now())
    values = value.lifetime_value(value.customer_summary(value.orders_purchase_log(clean)))
    return clustering.cluster_forecast(labels, values.select(F.col("CustomerID").alias("customer_id"),
                                                             F.col("Total_CLV_20yr").alias("own_value")))


def ward_clusters(spark: SparkSession, folder: str) -> DataFrame:
    _, _, r = lookalike_inputs(spark, folder, WARD_COMPONENTS)
    return clustering.ward_clusters(r)


def _ward_labels(spark, folder):
    _, e, r = lookalike_inputs(spark, folder, WARD_COMPONENTS)
    labelled = r.join(clustering.ward_clusters(r), "customer_id").checkpoint()
    return clustering.assign_clusters(e, labelled), labelled


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return _ward_labels(spark, folder)[0]


def cluster_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Both cohorts with their k-means cluster: customers sharing a cluster are pairs."""
    labels = kmeans_clusters(spark, folder).checkpoint()
    return clustering.cluster_pairs(labels.where(F.col("cohort") == "early"),
                                    labels.where(F.col("cohort") == "established"))


def capped_cluster_pairs(spark: SparkSession, folder: str, cap: int = 10) -> DataFrame:
    """Every new customer with up to ``cap`` established customers of its k-means cluster."""
    labels = kmeans_clusters(spark, folder).checkpoint()
    return clustering.capped_pairs(labels.where(F.col("cohort") == "early"), labels.where(F.col("cohort") == "established"), cap)


def _export_pairs(spark, folder, pairs, method):
    base = job_dir(spark, "matches", folder)
    folder = io.export_matches(pairs, base, method, datetime.now())
    return io.read_csv(spark, folder, pairs.schema)


def kmeans_lookalike_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """k-means look-alike pairing, exported to a run-stamped folder as one row per customer."""
    return _export_pairs(spark, folder, cluster_pairs(spark, folder), "minibatchkmeans")


def ward_lookalike_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ward look-alike pairing, exported to a run-stamped folder as one row per customer."""
    early, labelled = _ward_labels(spark, folder)
    return _export_pairs(spark, folder, clustering.cluster_pairs(early, labelled), "ward")


# ---------------------------------------------------------------- streaming

#: Files that a stream takes at once. Each batch has a fixed cost, so a table of many files shouldn't come one by one.
STREAM_FILES = 100


def _stream_dirs(spark, job, folder):
    base = job_dir(spark, job, folder)
    return f"{base}/table", f"{base}/checkpoint"


def stream_prepared_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders ingested as a stream: one row per order id, repeats and re-deliveries dropped."""
    out, ckpt = _stream_dirs(spark, "stream_prepared_orders", folder)
    stream_jobs.run_prepared_orders(spark, folder, out, ckpt, pattern="staged_orders.parquet",
                                    max_files_per_trigger=STREAM_FILES)
    return stream_jobs.read_prepared_orders(spark, out)


def stream_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """New customers kept current as staged orders load."""
    out, ckpt = _stream_dirs(spark, "stream_new_customers", folder)
    stream_jobs.run_new_customers(spark, folder, out, ckpt, pattern="staged_orders.parquet",
                                  max_files_per_trigger=STREAM_FILES)
    return stream_jobs.read_new_customers(spark, out)


def stream_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customer model summaries kept current as warehouse orders arrive."""
    out, ckpt = _stream_dirs(spark, "stream_purchase_days", folder)
    stream_jobs.run_customer_summary(spark, folder, out, ckpt, pattern="warehouse_orders.parquet",
                                     max_files_per_trigger=STREAM_FILES)
    return stream_jobs.read_customer_summary(spark, out)
