"""Customer cohorts: enterprise accounts, top spenders ("whales") and new customers."""

import calendar
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifevalue.functions.ids import sanitize_id

AS_OF = datetime(2024, 7, 1)
NEW_MONTHS = 3
WHALES = 100


def months_before(as_of: datetime, months: int) -> datetime:
    """``as_of`` minus calendar months at the same time of day, the day clamped to the month end."""
    y, m = divmod(as_of.year * 12 + (as_of.month - 1) - months, 12)
    day = min(as_of.day, calendar.monthrange(y, m + 1)[1])
    return as_of.replace(year=y, month=m + 1, day=day)


def enterprise_customers(staged: DataFrame, enterprise_txns: DataFrame) -> DataFrame:
    """Distinct ordering customers that appear among enterprise transactions.

    Ids are matched exactly as stored and shown sanitized.  Both sides are
    reduced to distinct ids (partial aggregates) before the semi join.
    """
    ordering = staged.select("customer_id").distinct()
    ent = enterprise_txns.select("customer_id").distinct()
    return (ordering.join(ent, "customer_id", "left_semi")
            .select(sanitize_id("customer_id").alias("customer_id")).distinct())


def customer_revenue(staged: DataFrame) -> DataFrame:
    """Summed raw revenue per sanitized customer, refunds and repeats included."""
    return (staged.groupBy(sanitize_id("customer_id").alias("customer_id"))
            .agg(F.sum("order_revenue").alias("total_revenue")))


def whale_customers(staged: DataFrame, n: int = WHALES, offset: int = 0) -> DataFrame:
    """Customers ranked ``offset+1 .. offset+n`` by summed raw revenue (desc, nulls last, id asc).

    A top-k: each partition keeps its best ``offset+n`` rows before the final
    merge, so only ``offset+n`` rows per task ever move.
    """
    totals = customer_revenue(staged)
    order = [F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc()]
    top = totals.orderBy(*order).limit(offset + n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") > offset)


def excluded_customers(enterprise: DataFrame, whales: DataFrame) -> DataFrame:
    """Distinct union of enterprise and whale customer ids."""
    return enterprise.select("customer_id").unionByName(whales.select("customer_id")).distinct()


def first_order_times(staged: DataFrame) -> DataFrame:
    """Earliest order time per sanitized customer over all rows."""
    return (staged.groupBy(sanitize_id("customer_id").alias("customer_id"))
            .agg(F.min("order_timestamp").alias("first_order_timestamp")))


def new_customers(staged: DataFrame, as_of: datetime = AS_OF, months: int = NEW_MONTHS) -> DataFrame:
    """Customers whose first order is at or after ``as_of`` minus ``months`` (no upper bound)."""
    cutoff = months_before(as_of, months)
    return first_order_times(staged).where(
        F.col("first_order_timestamp") >= F.lit(str(cutoff)).cast("timestamp_ntz"))


def cohort_lists(staged: DataFrame, enterprise_txns: DataFrame, as_of: datetime = AS_OF,
                 months: int = NEW_MONTHS, n: int = WHALES) -> DataFrame:
    """``(cohort, customer_id, total_revenue)`` for the enterprise, whale and new cohorts."""
    null_rev = F.lit(None).cast("decimal(28,2)").alias("total_revenue")
    ent = enterprise_customers(staged, enterprise_txns).select(
        F.lit("enterprise").alias("cohort"), "customer_id", null_rev)
    wh = whale_customers(staged, n).select(F.lit("whale").alias("cohort"), "customer_id", "total_revenue")
    new = new_customers(staged, as_of, months).select(F.lit("new").alias("cohort"), "customer_id", null_rev)
    return ent.unionByName(wh).unionByName(new)


def cohort_differences(staged: DataFrame, enterprise: DataFrame, whales: DataFrame) -> DataFrame:
    """Cross-checks of the cohort lists, each a count of customers (never rows)."""
    ordering = staged.select(sanitize_id("customer_id").alias("customer_id")).distinct()
    e = enterprise.select("customer_id").distinct()
    w = whales.select("customer_id").distinct()

    def count(label, df):
        return df.agg(F.count(F.lit(1)).alias("customers")).select(F.lit(label).alias("label"), "customers")

    return (count("enterprise_without_orders", e.join(ordering, "customer_id", "left_anti"))
            .unionByName(count("whales_without_orders", w.join(ordering, "customer_id", "left_anti")))
            .unionByName(count("enterprise_not_whale", e.join(w, "customer_id", "left_anti")))
            .unionByName(count("enterprise_and_whale", e.join(w, "customer_id", "left_semi"))))


def split_cohorts(features: DataFrame, early_ids: DataFrame) -> DataFrame:
    """Label each featured customer ``early`` or ``established``."""
    early = early_ids.select("customer_id").distinct().withColumn("_early", F.lit(True))
    return (features.select("customer_id").join(early, "customer_id", "left")
            .select("customer_id",
                    F.when(F.col("_early"), "early").otherwise("established").alias("cohort")))


def revenue_curves(orders: DataFrame) -> DataFrame:
    """Revenue and active customers of each acquisition month's customers, month by month.

    Takes clean orders and counts rows with revenue above 0 and a date.  The
    first aggregate leaves one row per customer and month, which is all the
    per-customer window sees.
    """
    months = (orders.where((F.col("order_revenue") > 0) & F.col("order_date").isNotNull())
              .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
              .agg(F.sum("order_revenue").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    curve = (months.withColumn("cohort_month", first).groupBy("cohort_month", "month")
             .agg(F.count("customer_id").alias("active_customers"), F.sum("revenue").alias("revenue")))
    so_far = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return curve.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        F.first("active_customers").over(so_far).alias("customers"), "active_customers",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("revenue").over(so_far).cast("decimal(28,2)").alias("cumulative_revenue"))
