"""Customer feature table: one row of profile, first-order and basket facts per customer.

Line-item facts come from one aggregate over the line items and order facts
from the orders at each customer's earliest time.  Both cut rows down on the
map side before their shuffle, so a customer holding a large share of the rows
sends little per map task, not all of its rows to one task.  Rows are sorted by
a hash of the customer id first, as comparing long ids with the same beginning is slow.
Only customer-level tables are joined afterwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifevalue.functions.ids import sanitize_id
from lifevalue.sources.schemas import PROFILE_ATTRIBUTES

FEATURE_COLUMNS = (
    ["customer_id"] + PROFILE_ATTRIBUTES + [
        "first_product", "first_product_category", "is_free", "num_free", "is_bundle", "num_bundle",
        "is_subscription", "num_subscription", "first_order_value", "first_order_discount_value",
        "first_order_day_of_week", "first_order_hour_of_day", "first_basket_size", "package_count",
    ]
)

ORDER_FEATURES = ["is_free", "num_free", "first_order_value", "first_order_discount_value",
                  "first_basket_size", "package_count"]


def _cid():
    return sanitize_id("customer_id").alias("customer_id")


def _first_line_key():
    """Earliest line: time, then title, then category, binary order, nulls last."""
    title, cat = F.col("product_title"), F.col("product_category")
    return F.struct(F.col("order_timestamp").alias("ts"), title.isNull().alias("tn"), title.alias("title"),
                    cat.isNull().alias("cn"), cat.alias("cat"))


def bundle_flag(keyword: str = "bundle"):
    """1 when the title contains ``keyword`` in any letter case; null titles never match."""
    return F.coalesce(F.lower("product_title").contains(keyword.lower()), F.lit(False))


def subscription_flag(category: str = "subscription"):
    """1 when the lower-cased category equals ``category`` exactly (no trimming)."""
    return F.coalesce(F.lower("product_category") == F.lit(category.lower()), F.lit(False))


def line_features(lines: DataFrame, keyword: str = "bundle", category: str = "subscription") -> DataFrame:
    """First product, bundle and subscription counts and first line time per customer, in one pass."""
    agg = lines.groupBy(F.xxhash64(_cid()).alias("_hash"), _cid()).agg(
        F.min(_first_line_key()).alias("first_line"),
        F.count_if(bundle_flag(keyword)).alias("num_bundle"),
        F.count_if(subscription_flag(category)).alias("num_subscription"),
    )
    ts = F.col("first_line.ts")
    return agg.select(
        "customer_id",
        F.col("first_line.title").alias("first_product"),
        F.col("first_line.cat").alias("first_product_category"),
        (F.col("num_bundle") > 0).cast("int").alias("is_bundle"),
        F.col("num_bundle").cast("long").alias("num_bundle"),
        (F.col("num_subscription") > 0).cast("int").alias("is_subscription"),
        F.col("num_subscription").cast("long").alias("num_subscription"),
        F.weekday(ts).cast("int").alias("first_order_day_of_week"),
        F.hour(ts).cast("int").alias("first_order_hour_of_day"),
    )


def first_product(lines: DataFrame) -> DataFrame:
    return line_features(lines).select("customer_id", "first_product", "first_product_category")


def bundle_counts(lines: DataFrame, keyword: str = "bundle") -> DataFrame:
    n = F.count_if(bundle_flag(keyword))
    return lines.groupBy(_cid()).agg((n > 0).cast("int").alias("is_bundle"), n.cast("long").alias("num_bundle"))


def subscription_counts(lines: DataFrame, category: str = "subscription") -> DataFrame:
    n = F.count_if(subscription_flag(category))
    return lines.groupBy(_cid()).agg((n > 0).cast("int").alias("is_subscription"),
                                     n.cast("long").alias("num_subscription"))


def first_order_time(lines: DataFrame) -> DataFrame:
    """Weekday (Monday 0) and hour of the customer's earliest line item."""
    agg = lines.groupBy(_cid()).agg(F.min("order_timestamp").alias("t"))
    return agg.select("customer_id", F.weekday("t").cast("int").alias("first_order_day_of_week"),
                      F.hour("t").cast("int").alias("first_order_hour_of_day"))


def order_features(staged: DataFrame) -> DataFrame:
    """First order value, discount, free flag and first basket size per customer.

    Only rows at the earliest time of each customer are kept, already before
    the shuffle, so one row and not all orders of a customer is sent by most tasks.
    """
    rows = staged.select(_cid(), "order_timestamp", "order_id", "order_revenue", "order_discount_value")
    rows = rows.withColumn("_hash", F.xxhash64("customer_id"))
    place = F.rank().over(Window.partitionBy("_hash", "customer_id").orderBy("order_timestamp"))
    first = rows.withColumn("_place", place).where("_place = 1").groupBy("_hash", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("order_id", "order_revenue", "order_discount_value")).alias("o"))
    rev = F.col("o.order_revenue")
    is_free = F.when(rev == 0, 1).otherwise(0)
    return first.select(
        "customer_id",
        is_free.cast("int").alias("is_free"),
        is_free.cast("long").alias("num_free"),
        rev.cast("double").alias("first_order_value"),
        F.col("o.order_discount_value").cast("double").alias("first_order_discount_value"),
        F.col("n").cast("long").alias("first_basket_size"),
        F.col("n").cast("long").alias("package_count"),
    )


def free_first_order(staged: DataFrame) -> DataFrame:
    return order_features(staged).select("customer_id", "is_free", "num_free")


def first_order_value(staged: DataFrame) -> DataFrame:
    return order_features(staged).select("customer_id", "first_order_value", "first_order_discount_value")


def first_basket_size(staged: DataFrame) -> DataFrame:
    return order_features(staged).select("customer_id", "first_basket_size", "package_count")


def profiles(member_profiles: DataFrame) -> DataFrame:
    """Profiles with sanitized ids and the fifteen attributes (update time dropped)."""
    return member_profiles.select(_cid(), *PROFILE_ATTRIBUTES)


def customer_features(member_profiles: DataFrame, staged: DataFrame, lines: DataFrame,
                      keep_ids: "DataFrame | None" = None) -> DataFrame:
    """The 30-column feature row of every profiled customer with at least one line item.

    With ``keep_ids`` (for example the customers of the clean orders) only
    those customers are featured.  Order facts come from raw orders, so a first
    order may be a credit memo; a customer without orders gets nulls there.
    """
    prof = profiles(member_profiles)
    if keep_ids is not None:
        prof = prof.join(keep_ids.select("customer_id").distinct(), "customer_id", "left_semi")
    out = (prof.join(line_features(lines), "customer_id", "inner")
           .join(order_features(staged), "customer_id", "left"))
    return out.select(*FEATURE_COLUMNS)


def add_transaction_totals(features: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Each featured customer's total clean revenue and clean order rows."""
    totals = clean_orders.groupBy("customer_id").agg(
        F.sum("order_revenue").cast("decimal(28,2)").alias("total_order_revenue"),
        F.count(F.lit(1)).alias("total_counts_of_orders"))
    out = features.select("customer_id").join(totals, "customer_id", "left")
    return out.select("customer_id", "total_order_revenue",
                      F.coalesce(F.col("total_counts_of_orders"), F.lit(0)).cast("long")
                      .alias("total_counts_of_orders"))
