"""The package's operations on whole folders of tables.

Each function takes a session and a folder with one Parquet table per name
and returns one row per document, piece, conversation or neighbour.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifevalue.llm import (chat, codebooks, context_tree, decontamination, filter_audit, language, mixing, near_duplicates,
                           neighbours, packing, quality, rules, secret_scan)
from lifevalue.llm.tables import folded

TOKENIZER = "byte_bpe_50k.json"
#: A document is good if its quality score reaches this.
GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "tier", "step_group")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under word frequencies and under a context tree."""
    return context_tree.score(table(spark, folder, "documents"), folded("doc_id", 7))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    model = language.train(docs.where(~folded("doc_id", 4)))
    found = language.predict(docs, model)
    return found.select("doc_id", folded("doc_id", 4).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return mixing.mix(table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and its number of links."""
    return near_duplicates.classes(table(spark, folder, "documents"))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and describe what a trainer would see of each."""
    formatted = chat.format_conversations(conversations)
    read = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            F.array_join(chat.read_replies(F.col("formatted"), F.col("examples")), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the documents that models may learn from."""
    return table(spark, folder, "labels").where(~folded("doc_id", 4))


def with_size(docs: DataFrame, size: str = "n_chars") -> DataFrame:
    """The table's record of a text's size, in powers of two, as metadata."""
    return docs.withColumn("size_class", F.floor(F.log2(F.greatest(F.col(size), F.lit(1)))).cast("string"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is good text, learned from labels."""
    docs = with_size(table(spark, folder, "documents"))
    model = quality.train(docs, labelled(spark, folder), metadata=["size_class"])
    scored = quality.score(docs, model, metadata=["size_class"])
    return scored.select("doc_id", folded("doc_id", 4).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the fixed and the learned rules keep it."""
    docs = table(spark, folder, "documents")
    learned = rules.verdict(rules.train(docs, labelled(spark, folder)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rules.text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & learned).alias("kept"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds what looks like a secret."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source, in each order of applying them.

    The filters, by letter: short texts, texts of few different words, many
    capitals, markup characters, and texts of an earlier document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
        F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"))
    judged = docs.select(
        "doc_id", "part", "text", (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"))
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = filter_audit.with_repeats(judged, "doc_id", "text", "E").join(labels, "doc_id", "left")
    found = filter_audit.audit(judged, list("ABCDE"), "part", ("good", "toxic"))
    return found.withColumn("filter_order", F.array_join("filter_order", ""))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every vector, and how far off the codes are."""
    found = codebooks.compress(table(spark, folder, "embeddings"))
    digits = F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return found.withColumn("code", F.array_join(digits, ""))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of test items, and of which items."""
    found = decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
