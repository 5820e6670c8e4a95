"""DataFrame-level chains of the operators: the three stages of the value job.

1. ``clean_orders``: staged orders to clean orders.
2. ``customer_feature_table`` / ``lookalike_orders``: features, encoding,
   look-alike matching and borrowed history.
3. ``clv_segments``: purchase log to scored value tiers.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifevalue.operators import cleaning, cohorts, features, quality, value

log = logging.getLogger("lifevalue")

CLEAN_COLUMNS = cleaning.PREPARED_COLUMNS


def excluded_ids(staged: DataFrame, enterprise_txns: DataFrame, n_whales: int = cohorts.WHALES) -> DataFrame:
    """Enterprise customers plus the top spenders, both from the raw rows."""
    return cohorts.excluded_customers(cohorts.enterprise_customers(staged, enterprise_txns),
                                      cohorts.whale_customers(staged, n_whales))


def cancelled_orders(staged: DataFrame, pairing: str = "adjacent") -> DataFrame:
    """Prepared orders with credit memos cancelled (negative leftovers still negative)."""
    prepared = cleaning.prepare_orders(staged)
    return cleaning.cancel_credit_memos(prepared, pairing)


def clean_orders(staged: DataFrame, enterprise_txns: DataFrame, n_whales: int = cohorts.WHALES,
                 pairing: str = "adjacent") -> DataFrame:
    """Cancel credit memos, set leftover negatives to 1, drop enterprise and whale customers.

    One lazy plan; its big shuffles are keyed by customer, and the exclusion
    list is customer-level, so Spark broadcasts it when it is small.
    """
    fixed = cleaning.replace_negative_revenue(cancelled_orders(staged, pairing))
    return cleaning.remove_customers(fixed, excluded_ids(staged, enterprise_txns, n_whales)).select(*CLEAN_COLUMNS)


def marked_orders(staged: DataFrame, enterprise_txns: DataFrame, n_whales: int = cohorts.WHALES) -> DataFrame:
    """Prepared orders with what cleaning does to each: ``cancelled`` as a credit memo, ``excluded`` with its customer."""
    ids = excluded_ids(staged, enterprise_txns, n_whales)
    ids = ids.select(F.col(ids.columns[0]).alias("customer_id"), F.lit(True).alias("excluded")).distinct()
    marked = cleaning.with_cancellation(cleaning.prepare_orders(staged)).join(ids, "customer_id", "left")
    return marked.withColumn("excluded", F.coalesce("excluded", F.lit(False)))


def kept_orders(marked: DataFrame) -> DataFrame:
    """Clean orders from marked ones; the same rows as ``clean_orders`` gives."""
    return cleaning.replace_negative_revenue(marked.where(~F.col("cancelled") & ~F.col("excluded"))).select(*CLEAN_COLUMNS)


def cleaning_stage_counts(marked: DataFrame, approximate: bool = False) -> DataFrame:
    """Rows and customers after each cleaning stage, and customers lost between stages.

    One pass over the marked orders counts each customer's rows; all stages
    follow from these counts.  ``approximate`` estimates the numbers of
    customers instead, without grouping the orders by customer.
    """
    marked = marked.select("customer_id", "excluded", F.lit(1).alias("n"), F.when(F.col("cancelled"), 0).otherwise(1).alias("kept"))
    if not approximate:
        marked = marked.groupBy("customer_id", "excluded").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"))
    customers = (lambda c: F.approx_count_distinct(c, 0.01)) if approximate else F.count
    kept, stays = F.col("kept") > 0, ~F.col("excluded")
    t = marked.agg(
        F.sum("n").alias("r1"), customers(F.col("customer_id")).alias("c1"),
        F.sum("kept").alias("r2"), customers(F.when(kept, F.col("customer_id"))).alias("c2"),
        F.sum(F.when(stays, F.col("kept"))).alias("r3"),
        customers(F.when(kept & stays, F.col("customer_id"))).alias("c3")).na.fill(0).first()
    rows = [(1, "raw", t["r1"], t["c1"], 0),
            (2, "credit_memos_cancelled", t["r2"], t["c2"], t["c1"] - t["c2"]),
            (3, "customers_excluded", t["r3"], t["c3"], t["c2"] - t["c3"])]
    for r in rows:
        log.info("stage %d %s: %d rows, %d customers, %d lost", *r)
    return marked.sparkSession.createDataFrame(rows, quality.STAGE_SCHEMA)


def customer_feature_table(member_profiles: DataFrame, staged: DataFrame, lines: DataFrame,
                           clean: DataFrame) -> DataFrame:
    """Features of every profiled customer that survives cleaning (raw orders for order facts)."""
    return features.customer_features(member_profiles, staged, lines,
                                      keep_ids=clean.select("customer_id").distinct())


def early_customer_ids(staged: DataFrame, as_of: datetime = cohorts.AS_OF,
                       months: int = cohorts.NEW_MONTHS) -> DataFrame:
    return cohorts.new_customers(staged, as_of, months).select("customer_id")


def score_segments(events: DataFrame, params=None, approximate: bool = False) -> DataFrame:
    """Purchase log to ``CustomerID, FirstPurchase, ChurnProb, Total_CLV_20yr, CLV_Segment``."""
    summary = value.customer_summary(events)
    return value.value_segments(value.lifetime_value(summary, params), approximate=approximate)


def log_params(params: dict) -> None:
    log.info("model parameters: %s", {k: round(v, 6) for k, v in params.items()})

