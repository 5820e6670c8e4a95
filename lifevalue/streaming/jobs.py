"""Streaming ingestion of staged orders and incremental customer summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifevalue.functions.ids import sanitize_id
from lifevalue.operators import value
from lifevalue.operators.cohorts import AS_OF, NEW_MONTHS, months_before
from lifevalue.sources.schemas import STAGED_ORDERS, WAREHOUSE_ORDERS

#: Keeps a stream's state on the executors' disks rather than in their memory.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def _append_batches(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append") \
            .partitionBy("batch_id").parquet(out_dir)
    return write


def _source(spark: SparkSession, schema, source: str, pattern: "str | None", max_files: int) -> DataFrame:
    """File stream over folder ``source``, or over the files and folders in it that match ``pattern``, oldest first."""
    r = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    # Braces make any name a pattern: Spark streams a single file only if a pattern finds it.
    return r.parquet(f"{source.rstrip('/')}/{{{pattern}}}" if pattern else source)


def _run(stream: DataFrame, out_dir: str, checkpoint: str, output_mode: str = "update",
         available_now: bool = True):
    """Start the query; with ``available_now`` process what is there and wait for it.

    The query takes the state store from the session as it starts; the session's own setting is put back.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(_append_batches(out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf = stream.sparkSession.conf
    own = {k: conf.get(k, None) for k in STATE_STORE}
    try:
        for k, v in STATE_STORE.items():
            conf.set(k, v)
        q = writer.start()
    finally:
        for k, v in own.items():
            conf.unset(k) if v is None else conf.set(k, v)
    if available_now:
        q.awaitTermination()
    return q


def latest_rows(spark: SparkSession, out_dir: str, *keys: str) -> DataFrame:
    """The current table: for each key, its row from the latest batch."""
    raw = spark.read.parquet(out_dir)
    cols = [c for c in raw.columns if c not in (*keys, "batch_id")]
    best = raw.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


# ------------------------------------------------------------- prepared orders

def prepared_orders_stream(staged: DataFrame) -> DataFrame:
    """Best row of each order id so far: earliest ``loaded_at``, then the smallest order
    time, then the smallest revenue (nulls last).  No watermark: a row is never
    dropped for arriving late."""
    rev = F.col("order_revenue")
    best = staged.groupBy("order_id").agg(F.min(F.struct(
        F.col("loaded_at").alias("first_loaded_at"), "order_timestamp", rev.isNull().alias("_rev_null"),
        "order_revenue", sanitize_id("customer_id").alias("customer_id"), "order_discount_value")).alias("b"))
    return best.select("order_id", "b.customer_id", "b.order_timestamp",
                       F.to_date("b.order_timestamp").alias("order_date"), "b.order_revenue",
                       "b.order_discount_value", "b.first_loaded_at")


def run_prepared_orders(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        pattern: "str | None" = None, max_files_per_trigger: int = 1,
                        available_now: bool = True):
    src = _source(spark, STAGED_ORDERS, source, pattern, max_files_per_trigger)
    return _run(prepared_orders_stream(src), out_dir, checkpoint, "update", available_now)


def read_prepared_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_rows(spark, out_dir, "order_id").select(
        "order_id", "customer_id", "order_timestamp", "order_date", "order_revenue",
        "order_discount_value", "first_loaded_at")


# ------------------------------------------------------------- new customers

def first_orders_stream(staged: DataFrame, as_of: datetime = AS_OF, months: int = NEW_MONTHS) -> DataFrame:
    """Earliest order time per customer so far and whether that makes the customer new."""
    cutoff = months_before(as_of, months)
    first = staged.groupBy(sanitize_id("customer_id").alias("customer_id")).agg(
        F.min("order_timestamp").alias("first_order_timestamp"))
    return first.withColumn("is_new", F.col("first_order_timestamp") >= F.lit(str(cutoff)).cast("timestamp_ntz"))


def run_new_customers(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      as_of: datetime = AS_OF, months: int = NEW_MONTHS, pattern: "str | None" = None,
                      max_files_per_trigger: int = 1, available_now: bool = True):
    src = _source(spark, STAGED_ORDERS, source, pattern, max_files_per_trigger)
    return _run(first_orders_stream(src, as_of, months), out_dir, checkpoint, "update", available_now)


def read_new_customers(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = latest_rows(spark, out_dir, "customer_id")
    return cur.where(F.col("is_new")).select("customer_id", "first_order_timestamp")


# ------------------------------------------------------------- customer summary

def purchase_days_stream(warehouse: DataFrame) -> DataFrame:
    """Revenue of each customer and purchase day so far.

    State grows with customers and calendar days, not with orders.
    """
    return value.purchase_log(warehouse).groupBy("customer_id", "purchase_date").agg(F.sum("revenue").alias("revenue"))


def run_customer_summary(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         pattern: "str | None" = None, max_files_per_trigger: int = 1,
                         available_now: bool = True):
    src = _source(spark, WAREHOUSE_ORDERS, source, pattern, max_files_per_trigger)
    return _run(purchase_days_stream(src), out_dir, checkpoint, "update", available_now)


def read_customer_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current summaries; ``T_cal`` counts from each first purchase to the latest date seen."""
    return value.customer_summary(latest_rows(spark, out_dir, "customer_id", "purchase_date"))
