"""Where jobs put intermediate and output data.

On a cluster every job writes under the shared folder named by
``spark.checkpoint.dir`` so that any executor can read what another wrote and
lost executors can be replaced.  Only a local session without that setting
gets a private folder of its own.
"""

import tempfile
import uuid
import zlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a private one only for local sessions."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
            d = tempfile.mkdtemp(prefix="lifevalue-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir()
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now().strftime("%Y%m%d_%H%M%S")
    return f"{shared_dir(spark).rstrip('/')}/lifevalue-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder and read back.

    Parquet compresses and reads single columns, while a checkpoint keeps whole rows at full length.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The folder that every run of ``job`` over the extracts in ``folder`` uses.

    A rerun replaces, truncates or resumes what the run before it left.
    Spark gives each session a subfolder of the shared folder; jobs lie beside it.
    """
    shared = shared_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return f"{shared}/lifevalue-jobs/{job}-{zlib.crc32(folder.rstrip('/').encode()):08x}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for code that needs an OS path (tests, small files)."""
    return path[len("file:"):] if path.startswith("file:") else path

