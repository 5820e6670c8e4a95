"""The corpus pipeline as a whole and stage by stage.  Texts and secrets are made up for these tests."""

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lifevalue.llm import mixing, secret_scan

OWN = ["secrets", "quality_score", "size_class"]
SECRET = "password = hunter2hunter2"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with columns named like those that stages add, good and bad ones, copies and secrets."""
    rng, path = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    text = lambda n: " ".join("".join(rng.choice("kalomituresan") for _ in range(rng.randint(2, 8))) for _ in range(n))
    rows, labels = [], []
    for i in range(240):
        good = i % 3 > 0
        rows.append([i, text(rng.randint(40, 90)) if good else "$$$ BUY!!! " * rng.randint(5, 30), "aa", f"s{i % 3}"])
        labels.append((i, int(good), 0))
    rows += [[300 + i, rows[1][1], "aa", "s1"] for i in range(4)] + [[400, f"{text(50)} {SECRET} {text(20)}", "aa", "s2"]]
    rows += [[500, None, None, None], [501, "", "aa", "s1"]]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "own", 0.5, "own") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "secrets string, quality_score double, size_class string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_keeps_columns_and_does_its_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.schema.names == docs.schema.names
        assert after.where("secrets != 'own' or quality_score != 0.5 or size_class != 'own'").count() == 0
        seen[name], docs = [r.asDict() for r in after.collect()], after
    good = [r["doc_id"] for r in seen["quality classifier"] if r["doc_id"] < 240]
    assert sum(i % 3 > 0 for i in good) >= 0.95 * 160 and sum(i % 3 == 0 for i in good) <= 0.05 * 80
    assert len([r for r in seen["near duplicates"] if r["doc_id"] == 1 or 300 <= r["doc_id"] < 304]) == 1
    secret = [r for r in seen["secret scan"] if r["doc_id"] == 400][0]
    assert "hunter2" not in secret["text"] and "[secret]" in secret["text"] and secret["n_chars"] == len(secret["text"])
    assert len(seen["secret scan"]) == len(seen["near duplicates"])
    assert {r["source"] for r in seen["source mix"]} >= {"s1", "s2"}


def test_whole_run(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.where("offset + length > 1024").count() == 0 < pieces.count()


def test_mixed_documents_keep_the_mix(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("text is not null")
    words = F.size(F.filter(F.split("text", " "), lambda w: w != ""))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.subtract(docs).count() == 0
    wanted = {r["source"]: r["n"] for r in mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id")
              .groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(words).alias("n")).collect()}
    for source, n in wanted.items():
        assert taken[source] == pytest.approx(n, rel=0.25)
    assert mixing.mixed_documents(docs.where("doc_id < 0")).count() == 0


def test_many_secrets_in_one_text(spark):
    text = "\n".join(f"{i:064x}" for i in range(1 << 70, (1 << 70) + 100_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begun = time.monotonic()
    clean = secret_scan.find_secrets(docs, keep=["text"]).select(secret_scan.redacted("text", "secrets")).first()[0]
    assert set(clean.split("\n")) == {"[secret]"} and time.monotonic() - begun < 60
    assert secret_scan.find_secrets(docs, keep=["text"], mark="[secret]").first()["text"] == clean
