"""Writers and readers for hand-offs between stages and for publishing results.

CSV is only used at the edges: it is written with a header and read back
with an explicit schema, never with inferred types.  Writes replace earlier
output at the same path through Spark's own overwrite, so a rerun after a
stop leaves exactly one complete copy (the committer writes ``_SUCCESS`` last).
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "dateFormat": "yyyy-MM-dd"}


#: Stands for empty text while a file is read; null is read as null.
EMPTY = "\x01"


def write_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV, one file per task; quotes protect commas, quotes and line breaks in text."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with an explicit schema; malformed rows fail the read."""
    rows = (spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", EMPTY).option("mode", "FAILFAST")
            .option("multiLine", "true").csv(path))
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in texts}) if texts else rows


def read_database(spark: SparkSession, url: str, table: str, key: str, low: int, high: int, partitions: int = 32,
                  properties: "dict | None" = None) -> DataFrame:
    """Read a database table over JDBC, one task for each range of its numeric column ``key``.

    ``low`` and ``high`` only place the ranges; rows beyond them are read too.
    Filters and column choices on the result reach the database.
    """
    return spark.read.jdbc(url, table, column=key, lowerBound=low, upperBound=high, numPartitions=partitions,
                           properties={"fetchsize": "10000", **(properties or {})})


def match_folder(base: str, method: str, run_ts: datetime) -> str:
    """``<base>/matched_customers_<method>_<YYYYmmdd_HHMMSS>``."""
    return f"{base.rstrip('/')}/matched_customers_{method}_{run_ts.strftime('%Y%m%d_%H%M%S')}"


def export_matches(matches: DataFrame, base: str, method: str, run_ts: datetime) -> str:
    """Write one run's matches as headed CSV into a run-stamped folder.

    The write fails rather than replace an existing folder, so earlier runs'
    matches are never overwritten.  Returns the folder.
    """
    folder = match_folder(base, method, run_ts)
    write_csv(matches, folder, mode="errorifexists")
    return folder


def segment_table_name(run_date: date, prefix: str = "Customer_Segment_") -> str:
    return f"{prefix}{run_date.strftime('%Y-%m-%d')}"


def publish_segments(segments: DataFrame, run_date: date, base: "str | None" = None,
                     jdbc_url: "str | None" = None, properties: "dict | None" = None,
                     prefix: str = "Customer_Segment_") -> str:
    """Load segments into the table of ``run_date``, creating it or replacing its rows.

    ``Total_CLV_20yr`` is published as ``Total_CLV`` and ``CustomerID`` stays
    text.  With ``jdbc_url`` the table lives in that database: an existing
    table is truncated (keeping its definition and grants) and a missing one
    is created.  Otherwise the table is a Parquet table folder
    ``<base>/Customer_Segment_<YYYY-MM-DD>`` (``base`` defaults to the
    session's warehouse folder), replaced on a rerun of the same date.  Tables
    of other dates are never touched.  Returns the table's location.
    """
    name = segment_table_name(run_date, prefix)
    rows = segments.withColumnRenamed("Total_CLV_20yr", "Total_CLV").select(
        "CustomerID", "FirstPurchase", "ChurnProb", "Total_CLV", "CLV_Segment")
    if jdbc_url is not None:
        (rows.write.mode("overwrite").option("truncate", "true")
         .option("createTableColumnTypes",
                 "CustomerID VARCHAR(255), FirstPurchase DATE, ChurnProb DOUBLE, Total_CLV DOUBLE, "
                 "CLV_Segment VARCHAR(255)")
         .jdbc(jdbc_url, f'"{name}"', properties=properties or {}))
        return name
    if base is None:
        base = segments.sparkSession.conf.get("spark.sql.warehouse.dir")
    location = f"{base.rstrip('/')}/{name}"
    rows.write.mode("overwrite").parquet(location)
    return location


def read_segment_table(spark: SparkSession, location: str, jdbc_url: "str | None" = None,
                       properties: "dict | None" = None) -> DataFrame:
    if jdbc_url is not None:
        return spark.read.jdbc(jdbc_url, f'"{location}"', properties=properties or {})
    return spark.read.parquet(location)
