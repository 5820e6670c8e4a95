"""Order cleaning: staging, credit-memo cancellation, revenue repair, exclusion.

A credit memo is a later row of the same customer with exactly the negated
amount of a sale.  Pairing only ever looks at rows of one customer with one
absolute amount, so every window here is partitioned by
``(customer_id, |revenue|)``: the result equals a window over the customer
sorted by amount, yet a customer with a huge share of the orders is spread
over as many tasks as it has distinct amounts.  Rows without an amount, or with
zero, never pair, so each order of these is a group of its own.  The adjacent
pairing also cuts each amount into ranges of order ids, so that a price that
one customer pays again and again is spread too.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifevalue.functions.ids import sanitize_id

PREPARED_COLUMNS = ["order_id", "customer_id", "order_timestamp", "order_date",
                    "order_revenue", "order_discount_value"]

#: Order ids in one range of a customer's orders of one amount.
RANGE_IDS = 1_000_000


def with_clean_ids(df: DataFrame, col: str = "customer_id") -> DataFrame:
    """Rewrite the id column in place with every ``,`` replaced by ``/``."""
    return df.withColumn(col, sanitize_id(col))


def prepare_orders(staged: DataFrame) -> DataFrame:
    """Sanitized ids, the order date added, gift-card, tip and load fields dropped."""
    return staged.select(
        "order_id", sanitize_id("customer_id").alias("customer_id"), "order_timestamp",
        F.to_date("order_timestamp").alias("order_date"),
        "order_revenue", "order_discount_value")


def _with_neighbours(orders: DataFrame, range_ids: int) -> DataFrame:
    """Add whether the next and the previous row of the same customer and amount are refunds.

    The first window sees one range of order ids.  The second joins the ranges:
    it holds only the first and last row of each, while rows that already know
    both neighbours are spread by order.
    """
    rev, order_id, after, before = (F.col(c) for c in ("order_revenue", "order_id", "_next", "_previous"))
    refund, single = rev < 0, rev.isNull() | (rev == 0)
    amount = ["customer_id", F.abs(rev)]
    inner = (Window.partitionBy(*amount, F.when(single, order_id).otherwise(F.floor(order_id / range_ids)))
             .orderBy("order_id", "order_revenue"))
    inside = after.isNotNull() & before.isNotNull()
    # A range's first row goes before its last, also if both are copies of one order.
    outer = (Window.partitionBy(*amount, F.when(single | inside, order_id))
             .orderBy("order_id", "order_revenue", after.isNull()))
    near = orders.withColumns({"_next": F.lead(refund).over(inner), "_previous": F.lag(refund).over(inner)})
    return near.withColumns({"_next": F.coalesce(after, F.lead(refund).over(outer)),
                             "_previous": F.coalesce(before, F.lag(refund).over(outer))})


def _other_sign(neighbour: str):
    return F.coalesce(F.col(neighbour) != (F.col("order_revenue") < 0), F.lit(False))


def flag_credit_memos(orders: DataFrame, range_ids: int = RANGE_IDS) -> DataFrame:
    """Add ``flagged``: the next row in the customer's (|revenue|, order_id) order has the
    same amount and the other sign.  Zero counts as non-negative.  Rows with null
    revenue are left out.  ``orders`` must already carry sanitized ids."""
    known = _with_neighbours(orders.where(F.col("order_revenue").isNotNull()), range_ids)
    return known.withColumn("flagged", _other_sign("_next")).drop("_next", "_previous")


def cancel_credit_memos(orders: DataFrame, pairing: str = "adjacent") -> DataFrame:
    """Remove credit memos with the sales they cancel; rows with null revenue always stay.

    ``adjacent`` removes every flagged row and the row right after it, as the
    original job did; ``+ - +`` then loses all three rows.  ``one_to_one``
    cancels the n-th refund of an amount against the n-th sale of it.
    The input is read once.
    """
    if pairing == "one_to_one":
        return cancel_credit_memos_one_to_one(orders)
    if pairing != "adjacent":
        raise ValueError(f"unknown pairing {pairing!r}")
    return with_cancellation(orders).where(~F.col("cancelled")).drop("cancelled")


def with_cancellation(orders: DataFrame, range_ids: int = RANGE_IDS) -> DataFrame:
    """Add ``cancelled``: the row is a flagged row or directly follows one (adjacent pairing)."""
    cancelled = _other_sign("_next") | _other_sign("_previous")
    return _with_neighbours(orders, range_ids).withColumn("cancelled", cancelled).drop("_next", "_previous")


def cancel_credit_memos_one_to_one(orders: DataFrame, range_ids: int = RANGE_IDS) -> DataFrame:
    """Within each customer and absolute amount, the n-th refund (by order id) cancels
    the n-th sale; both rows go.  Zero and null revenue rows always stay.

    Rows are numbered within one range of order ids.  How many sales and
    refunds came before the range is known from its counts, so no task holds
    all orders of a popular price.
    """
    rev, order_id = F.col("order_revenue"), F.col("order_id")
    single = rev.isNull() | (rev == 0)
    keyed = orders.withColumns({
        "_amount": F.coalesce(F.abs(rev), F.lit(0)), "_refund": F.coalesce(rev < 0, F.lit(False)),
        "_range": F.when(single, order_id).otherwise(F.floor(order_id / range_ids))})
    price = Window.partitionBy("_customer", "_price")
    earlier = price.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (keyed.where(~single)
              .groupBy(F.col("customer_id").alias("_customer"), F.col("_amount").alias("_price"), F.col("_range").alias("_part"))
              .agg(F.count_if(~F.col("_refund")).alias("sales"), F.count_if("_refund").alias("refunds")))
    counts = counts.select(
        "_customer", "_price", "_part", F.least(F.sum("sales").over(price), F.sum("refunds").over(price)).alias("_pairs"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in ("sales", "refunds")])
    place = F.row_number().over(Window.partitionBy("customer_id", "_amount", "_range", "_refund").orderBy("order_id"))
    same = (F.col("customer_id").eqNullSafe(F.col("_customer")) & (F.col("_amount") == F.col("_price"))
            & (F.col("_range") == F.col("_part")))
    number = F.col("_place") + F.when(F.col("_refund"), F.col("_refunds_before")).otherwise(F.col("_sales_before"))
    numbered = keyed.withColumn("_place", place).join(counts.where("_pairs > 0"), same, "left")
    return numbered.where(F.coalesce(number > F.col("_pairs"), F.lit(True))).select(*orders.columns)


def replace_negative_revenue(orders: DataFrame, value: float = 1.0) -> DataFrame:
    """Set every remaining negative revenue to ``value`` (1.00); zero and null stay."""
    rev = F.col("order_revenue")
    fixed = F.when(rev < 0, F.lit(value).cast(orders.schema["order_revenue"].dataType)).otherwise(rev)
    return orders.withColumn("order_revenue", fixed)


def remove_customers(df: DataFrame, ids: DataFrame, col: str = "customer_id") -> DataFrame:
    """Drop every row whose customer is in ``ids`` (a one-column id DataFrame).

    An anti join: Spark broadcasts the id list when it is small at run time
    and otherwise shuffles both sides, splitting a skewed customer.
    """
    return df.join(ids.select(F.col(ids.columns[0]).alias(col)).distinct(), on=col, how="left_anti")


def keep_customers(df: DataFrame, ids: DataFrame, col: str = "customer_id") -> DataFrame:
    """Keep only rows whose customer is in ``ids`` (semi join, no duplication)."""
    return df.join(ids.select(F.col(ids.columns[0]).alias(col)).distinct(), on=col, how="left_semi")


def credit_memo_audit(orders: DataFrame) -> DataFrame:
    """Per customer: rows removed by cancellation, leftover negatives, and the removed amount.

    Windows mark removed rows and one aggregate counts them.
    """
    rev = F.col("order_revenue")
    removed = F.col("cancelled")
    out = with_cancellation(orders).groupBy("customer_id").agg(
        F.count_if(removed).cast("long").alias("cancelled_rows"),
        F.count_if(~removed & (rev < 0)).cast("long").alias("replaced_negatives"),
        F.coalesce(F.sum(F.when(removed, rev)), F.lit(0)).cast("decimal(28,2)").alias("cancelled_amount"))
    return out.where((F.col("cancelled_rows") > 0) | (F.col("replaced_negatives") > 0))
