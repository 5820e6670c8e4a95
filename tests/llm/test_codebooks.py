"""Vector codes against codebooks fitted by comparing every vector with every entry."""

import hashlib
import math
import random

import numpy as np
import pytest

from lifevalue.llm import codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, code string, units int, _v int"


def plain(vectors, labels, parts, entries, rounds):
    """Codes, errors, errors by label and the digest, for float vectors in order of their keys."""
    units = np.array([[math.floor(1024 * float(x)) for x in v] for v in vectors])
    units = np.pad(units, ((0, 0), (0, -units.shape[1] % parts))).reshape(len(vectors), parts, -1)
    books = units[:entries].copy()

    def nearest(p):
        gaps = ((units[:, None, p] - books[None, :, p]) ** 2).sum(axis=2)
        return gaps.argmin(axis=1), gaps.min(axis=1)

    for _ in range(rounds):
        moved = books.copy()
        for p in range(parts):
            code, _ = nearest(p)
            for e in set(code):
                moved[e, p] = units[code == e, p].sum(axis=0) // (code == e).sum()
        books = moved
    found = [nearest(p) for p in range(parts)]
    error = sum(d for _, d in found)
    by_label = {x: int(sum(e for e, y in zip(error, labels) if y == x)) for x in set(labels)}
    text = ",".join(str(x) for p in range(parts) for e in books[:, p] for x in e)
    return [[int(c[i]) for c, _ in found] for i in range(len(vectors))], error.tolist(), by_label, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("width, scale", [(8, 1.0), (10, 1.0), (8, 25_000.0)])
def test_codes_equal_full_comparison(spark, width, scale):
    rng = random.Random(width)
    vector = lambda: [np.float32(rng.gauss(0, scale)).item() for _ in range(width)]
    rows = [(i * 3, vector(), rng.choice([0, 1, None])) for i in range(150)]
    rows += [(1000 + i, rows[0][1], 7) for i in range(60)] + [(2000 + i, [0.0] * width, None) for i in range(5)]
    odd = [(5000, None, 0), (5001, [None] * width, 0), (5002, [float("nan")] * width, 1), (5003, [1.0, float("-inf")] * (width // 2), 1),
           (5004, [], 0), (5005, [1.0] * (width + 1), 0)]
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows + odd], SCHEMA).repartition(4)
    found = codebooks.compress(table, parts=4, entries=32, rounds=3).orderBy("vec_id").collect()
    rows.sort()
    codes, errors, by_label, name = plain([r[1] for r in rows], [r[2] for r in rows], 4, 32, 3)
    assert [r["vec_id"] for r in found] == [r[0] for r in rows]
    assert [r["code"] for r in found] == codes
    assert [r["error"] for r in found] == errors
    assert [r["label_error"] for r in found] == [by_label[r[2]] for r in rows]
    assert {r["codebooks_sha256"] for r in found} == {name}


def test_small_tables(spark):
    one = spark.createDataFrame([(1, [0.5, -0.25], 3, "x", 1, 2)] * 2, SCHEMA)
    assert [(r["code"], r["error"]) for r in codebooks.compress(one).collect()] == [([0] * 4, 0)] * 2
    assert codebooks.compress(one.where("vec_id > 1")).count() == 0
    huge = spark.createDataFrame([(i, [v, 0.0], 3, "x", 1, 2) for i, v in enumerate([131072.0, 1e30, 5.0])], SCHEMA)
    assert {r["error"] for r in codebooks.compress(huge, entries=1, rounds=0).where("vec_id < 2").collect()} == {0}


def test_search_finds_the_first_of_equally_near_entries():
    rng = np.random.default_rng(5)
    for size in (1, 2, 17, 300):
        entries = rng.integers(-3, 4, (size, 3))
        x = rng.integers(-5, 6, (400, 3))
        gaps = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
        found, distance = codebooks.Codebook(entries).nearest(x)
        assert (found == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_search_leaves_out_far_entries(monkeypatch):
    """With entries in tight groups far apart, a search compares few entries outside its group."""
    rng = np.random.default_rng(6)
    monkeypatch.setattr(codebooks, "STRIDE", 8)
    centres = rng.integers(-100_000, 100_000, (32, 4))
    entries = (centres[:, None] + rng.integers(-50, 50, (32, 8, 4))).reshape(-1, 4)
    compared = []
    original = codebooks.Distances.__call__

    def counted(self, rows, columns):
        out = original(self, rows, columns)
        compared.append(out.size)
        return out

    book = codebooks.Codebook(entries)
    monkeypatch.setattr(codebooks.Distances, "__call__", counted)
    x = centres[rng.integers(0, 32, 500)] + rng.integers(-50, 50, (500, 4))
    book.nearest(x)
    assert sum(compared) < 0.5 * len(x) * len(entries)
