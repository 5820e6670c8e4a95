"""Filter interactions against applying the filters one after another to lists of documents."""

import itertools
import math
import random

from pyspark.sql import functions as F

from lifevalue.llm import filter_audit

SCHEMA = "doc_id long, part string, a boolean, b boolean, c boolean, d boolean, good boolean, toxic boolean, mask int, n long"


def made_up(rng, n):
    maybe = lambda p: rng.choice([None, False]) if rng.random() > p else True
    return [(i, rng.choice(["x", "x", "x", "y", None]), maybe(.3), maybe(.5), maybe(.1), maybe(.8), maybe(.4), maybe(.2), 1, 2)
            for i in range(n)]


def one_by_one(documents, filters):
    """Every order of the filters applied to each part in turn."""
    out = {}
    for part in {r["part"] for r in documents}:
        mine = [r for r in documents if r["part"] == part]
        removals = dict.fromkeys(filters, 0)
        for order in itertools.permutations(filters):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[name]]
                left = [r for r in left if not r[name]]
                removals[name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(bool(r[name]) for r in mine) - len(gone),
                    sum(bool(r[name]) and not any(r[f] for f in filters if f != name) for r in mine),
                    sum(bool(r["good"]) for r in gone), sum(bool(r["toxic"]) for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removals[order[step - 1]])
    return out


def test_every_order_equals_filtering_step_by_step(spark):
    docs = spark.createDataFrame(made_up(random.Random(1), 300), SCHEMA).repartition(5)
    for filters in (["a", "b", "c", "d"], ["d"]):
        found = filter_audit.audit(docs, filters, "part", ("good", "toxic")).collect()
        assert {(r["part"], tuple(r["filter_order"]), r["step"]): list(r[3:]) for r in found} == one_by_one(docs.collect(), filters)
        assert len(found) == 3 * math.factorial(len(filters)) * len(filters)


def test_removals_of_an_order_add_up(spark):
    docs = spark.createDataFrame(made_up(random.Random(2), 80), SCHEMA)
    found = filter_audit.audit(docs, ["a", "b", "c"], "part")
    total = docs.groupBy("part").count()
    last = found.groupBy("part", "filter_order").agg((F.sum("removed") + F.min("kept")).alias("all")).distinct()
    assert {(r["part"], r["all"]) for r in last.collect()} == {(r["part"], r["count"]) for r in total.collect()}


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit(none, ["a", "b"], "part").count() == 0
    texts = spark.createDataFrame([], "doc_id long, text string")
    assert filter_audit.with_repeats(texts, "doc_id", "text", "again").count() == 0


def test_repeats_of_earlier_texts(spark):
    rows = [(5, "same"), (1, "same"), (9, "same"), (2, None), (3, ""), (4, "Same"), (7, " same"), (1, "same"), (None, "same"), (1, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _other string").repartition(4)
    found = filter_audit.with_repeats(docs, "doc_id", "text", "again")
    assert sorted((r["doc_id"], r["again"]) for r in found.collect() if r["doc_id"]) == [
        (1, False), (1, False), (1, False), (2, True), (3, True), (4, False), (5, True), (7, False), (9, True)]
    assert [r["again"] for r in found.where("doc_id is null").collect()] == [False]
    assert found.columns == ["doc_id", "_other", "again"]
