"""Data checks and stage reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("lifevalue")

VALIDATION_SCHEMA = T.StructType([
    T.StructField("row_count", T.LongType()),
    T.StructField("rows_with_missing", T.LongType()),
    T.StructField("nonpositive_values", T.LongType()),
])

STAGE_SCHEMA = T.StructType([
    T.StructField("stage_no", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("customers", T.LongType()),
    T.StructField("customers_lost", T.LongType()),
])


def _missing(c: str, dtype) -> "F.Column":
    m = F.col(c).isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        m = m | F.isnan(c)
    return m


def validation_counts(df: DataFrame, value_col: str = "order_value") -> dict:
    """Rows, rows with any null or NaN, and rows whose value is not positive, in one pass."""
    any_missing = None
    for f in df.schema.fields:
        m = _missing(f.name, f.dataType)
        any_missing = m if any_missing is None else (any_missing | m)
    v = F.col(value_col)
    row = df.agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(any_missing).alias("rows_with_missing"),
                 F.count_if(v <= 0).alias("nonpositive_values")).first()
    return row.asDict()


def validate_table(df: DataFrame, value_col: str = "order_value") -> DataFrame:
    """Fail on no rows or any non-positive value, warn on missing values, report the count."""
    counts = validation_counts(df, value_col)
    if counts["row_count"] == 0:
        raise ValueError("validation failed: the extract has no rows")
    if counts["nonpositive_values"] > 0:
        raise ValueError(f"validation failed: {counts['nonpositive_values']} rows with non-positive {value_col}")
    if counts["rows_with_missing"] > 0:
        log.warning("extract has %d rows with missing values", counts["rows_with_missing"])
    log.info("extract has %d rows", counts["row_count"])
    spark = df.sparkSession
    return spark.createDataFrame([(counts["row_count"], counts["rows_with_missing"],
                                   counts["nonpositive_values"])], VALIDATION_SCHEMA)
