"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents its predecessor left and the folder
of all tables.  All stages but the last return documents with the columns of
the ``documents`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifevalue.llm import mixing, near_duplicates, packing, quality, queries, secret_scan
from lifevalue.llm.tables import saved


def renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Documents under column names that can't clash with those a stage adds, and the new name of each column."""
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.select(*[F.col(f"`{c}`").alias(new) for c, new in names.items()]), names


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    The classifier learns from labelled documents of this stage's input.
    """
    rows, names = renamed(docs)
    key, text = names["doc_id"], names["text"]
    rows = queries.with_size(rows, names["n_chars"])
    labels = queries.labelled(spark, folder).withColumnRenamed("doc_id", key)
    model = quality.train(rows, labels, key, text, metadata=["size_class"])
    scored = quality.score(rows, model, key, text, metadata=["size_class"], keep=[n for n in names.values() if n != key])
    return scored.where(F.col("quality_score") >= queries.GOOD).select(*[F.col(n).alias(c) for c, n in names.items()])


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in texts by a mark; every document stays."""
    rows, names = renamed(docs)
    key, text, size = (names[c] for c in ("doc_id", "text", "n_chars"))
    clean = secret_scan.find_secrets(rows, key=key, text=text, keep=[n for n in names.values() if n != key], mark="[secret]")
    clean = clean.withColumn(size, F.when(F.size("secrets") > 0, F.length(text).cast("long")).otherwise(F.col(size)))
    return clean.select(*[F.col(n).alias(c) for c, n in names.items()])


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences, one row per piece."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", different_documents),
    ("secret scan", without_secrets),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing and rereading each stage's documents."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
