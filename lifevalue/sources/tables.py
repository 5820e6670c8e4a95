"""Reading the raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from lifevalue.sources.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read extract ``name`` (one Parquet file or folder) from ``folder`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
