"""Tables that several steps of one job read again."""

import uuid

from pyspark.sql import DataFrame

from lifevalue.sources.storage import shared_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the folder all executors share, and read it from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def folded(key: str, folds: int, held_out: int = 2):
    """Whether the row is held out of training: ``crc32`` of the key's text modulo ``folds``."""
    from pyspark.sql import functions as F

    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == held_out, F.lit(False))
