"""Passages of test items in documents, against comparing every window with every place.

All texts are made up for these tests.
"""

import random
import re

from lifevalue.llm import decontamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, items string, spans int, row string"


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def every_place(text, items, window):
    """Hit words and owners of the windows that occur in a text."""
    words, hit, owners = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    owners.add(name)
    return hit, owners


def made_up(rng, n):
    return " ".join(rng.choice(["a", "B", "c", "É", "x1", "a-b", "!!", "日本"]) for _ in range(n))


def test_hits_equal_every_place(spark):
    rng = random.Random(4)
    items = [(i, made_up(rng, rng.choice([1, 3, 5, 6, 9, 40]))) for i in range(2, 14)]
    items += [(50, None), (51, " -- "), (2, made_up(rng, 12)), (60, items[3][1]), (None, made_up(rng, 7)), (70, "Q " * 30)]
    docs = [(i, made_up(rng, rng.choice([0, 2, 10, 60, 200]))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, items[5][1].upper()), (103, "q\nQ?" * 40), (102, items[5][1].upper()), (104, "z" * 50_000)]
    table = spark.createDataFrame([(*d, "x", 1, "y") for d in docs], DOCS).repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string").repartition(2)
    # Three blocks of items find what one finds.
    for window, block in ((5, 200_000), (5, 120), (2, 200_000)):
        found = decontamination.find_items(table, tests, window=window, block=block).collect()
        assert len(found) == len(docs)
        for r in found:
            text = r["row"]["text"]
            hit, owners = every_place(text, items, window)
            assert {w for s in r["spans"] for w in range(s["start"], s["end"])} == hit
            assert (set(r["items"]), len(r["items"]), r["n_words"]) == (owners, len(owners), len(words_of(text)))
            ends = [x for s in r["spans"] for x in s]
            assert ends == sorted(set(ends))


def test_long_items_keep_windows_across_pieces(spark):
    words = [f"w{i}" for i in range(400)]
    tests = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(words[i:i + 10]), "x", 1, "y") for i in range(391)], DOCS)
    found = decontamination.find_items(docs, tests, block=100)
    assert found.where("size(spans) = 1").count() == 391


def test_passages_are_cut_and_copies_dropped(spark):
    tests = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    rows = [(1, "Before, One; two: three FOUR (five)! After this there is more."), (2, "one two three four five six"),
            (3, "nothing here"), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], DOCS)
    clean = decontamination.decontaminated(docs, tests, window=4)
    assert clean.schema == docs.schema
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == {
        1: "Before, )! After this there is more.", 3: "nothing here", 4: None, 5: ""}
    assert decontamination.find_items(docs.where("doc_id < 0"), tests).count() == 0
    assert decontamination.decontaminated(docs, tests.where("item_id < 0")).count() == 5
