"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

1. Documents with the same words form one text, so that copies are never compared.
2. MinHash signatures are cut into bands; texts that share a band are
   candidates.  Each text is filed under the smallest text of every band
   value it shares, so texts that share a band meet under that name.
3. Within a name, signatures are compared a few values at a time.  A pair is
   dropped once the posterior probability that its similarity reaches the
   threshold falls below the tolerance; the rest is verified exactly.
4. Links are counted per document and joined into classes.

A large name is cut into blocks, and a task compares two blocks.  Pairs live
inside tasks only: what leaves them is a count per text and enough links to
keep each class together, which grows with the number of texts.
"""

import math
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifevalue.llm.tables import saved
from lifevalue.llm.text import scrambled, shingles, slices, split_words, word_hashes

WORDS, THRESHOLD = 5, 0.8
#: A pair at the threshold shares no band with probability (1 - 0.8**5)**30, 7e-6.
BANDS, ROWS = 30, 5
#: Signature values compared before each decision to drop, and the probability accepted for dropping a true pair.
STEP, TOLERANCE = 15, 1e-6
#: Texts of a name that one task holds from each of two blocks.
BLOCK = 1_000


@lru_cache(maxsize=1)
def hash_family() -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of the MinHash functions."""
    x = scrambled(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
    return x[::2] | np.uint64(1), x[1::2]


def signature(grams: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a text's n-grams, as 32-bit integers."""
    a, b = hash_family()
    out = np.full(len(a), ~np.uint64(0))
    for i in range(0, len(grams), 512):
        values = grams[i:i + 512, None] * a + b
        np.minimum(out, values.min(axis=0), out=out)
    return (out >> np.uint64(32)).astype(np.uint32)


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among ``compared`` that keep a pair.

    With a uniform prior the similarity's posterior is a beta distribution,
    whose upper tail at the threshold is a binomial sum.
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def words_of(texts: list):
    """The word hashes of each lower-cased text, in order."""
    for a, b in slices(texts):
        split = split_words([(t or "").lower() for t in texts[a:b]])
        hashes = word_hashes(split.codes, split.start, split.end)
        for i, j in zip(split.first[:-1], split.first[1:], strict=True):
            yield hashes[i:j]


def similar_pairs(signatures: np.ndarray, grams: list, names: list, name: int, left: np.ndarray, right: np.ndarray,
                  threshold: float, tolerance: float):
    """Yield ``(i, js)``: text ``i`` of ``left`` and all ``js`` of ``right`` after it that are similar.

    ``names`` are the sorted names under which each text is filed; a pair that
    meets under several counts under the smallest.
    """
    steps = [(n, least_matches(n, threshold, tolerance)) for n in range(STEP, signatures.shape[1] + 1, STEP)]
    values, flat = np.unique(np.concatenate(grams), return_inverse=True)
    size = np.array([len(g) for g in grams])
    begin = np.cumsum(size) - size
    here = np.zeros(len(values), bool)
    for i in left:
        others = right[right > i]
        same = np.zeros(len(others), np.int64)
        for n, least in steps:
            same += (signatures[others, n - STEP:n] == signatures[i, n - STEP:n]).sum(axis=1)
            keep = same >= least
            others, same = others[keep], same[keep]
        if len(names[i]) > 1 and len(others):
            others = others[[not any(x < name for x in names[i] & names[j]) for j in others]]
        if len(others):
            mine = flat[begin[i]:begin[i] + size[i]]
            here[mine] = True
            at = np.cumsum(size[others]) - size[others]
            take = np.arange(size[others].sum()) + np.repeat(begin[others] - at, size[others])
            common = np.add.reduceat(here[flat[take]].astype(np.int64), at)
            here[mine] = False
            others = others[common >= threshold * (size[i] + size[others] - common) - 1e-9]
            if len(others):
                yield i, others


def sign(rows: DataFrame, words: int) -> DataFrame:
    """Replace each row's ``text`` by a hash of its words, null if it has none, and its signature."""
    def signatures(batches):
        for batch in batches:
            ids, signs = [], []
            for w in words_of(batch.column(2).to_pylist()):
                ids.append(int.from_bytes(blake2b(w, digest_size=8).digest(), "little", signed=True) if len(w) else None)
                signs.append(signature(np.unique(shingles(w, words))).tobytes() if len(w) else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(ids, pa.int64()), pa.array(signs, pa.binary())],
                                             names=["_key", "raw", "text_id", "signature"])

    kind = rows.schema["_key"].dataType.simpleString()
    return rows.select("_key", "raw", "text").mapInArrow(
        signatures, f"_key {kind}, raw long, text_id long, signature binary")


def link_texts(signed: DataFrame, rows: DataFrame, threshold: float, words: int, tolerance: float) -> DataFrame:
    """Links among different texts: ``(text_id, links, other)``.

    ``signed`` holds ``text_id``, ``copies``, ``one`` (key and hash of one document) and
    ``signature`` of each text, ``rows`` the documents with ``_key``, ``raw`` and ``text``.  The ``links`` of a text's rows add up to
    the documents similar to it; its ``other`` texts connect it to its class.
    """
    bands = signed.select("text_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(F.substring("signature", k * 4 * ROWS + 1, F.lit(4 * ROWS))))).alias("band", "value"))
    shared = (bands.groupBy("band", "value").agg(F.min("text_id").alias("name"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    filed = saved(bands.join(shared, ["band", "value"]).select("text_id", "name").distinct(), "candidates")
    sizes = filed.groupBy("name").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    wanted = filed.groupBy("text_id").agg(F.collect_set("name").alias("names")).join(signed, "text_id")
    one = wanted.select("text_id", F.col("one.key").alias("_one"), F.col("one.raw").alias("_raw"))
    text = (rows.join(one, (F.col("raw") == F.col("_raw")) & F.col("_key").eqNullSafe(F.col("_one")))
            .dropDuplicates(["text_id"]).select("text_id", "text"))
    placed = (filed.join(sizes, "name").join(wanted, "text_id").join(text, "text_id")
              .withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("name", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"),
                      "block", "text_id", "copies", "names", "signature", "text"))

    def compare(table):
        name, first, second = (table[c][0].as_py() for c in ("name", "first", "second"))
        table = table.sort_by("text_id")
        ids, copies, block = (table[c].to_numpy() for c in ("text_id", "copies", "block"))
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(len(ids), -1)
        names = [frozenset(x) for x in table["names"].to_pylist()]
        grams = [np.unique(shingles(w, words)) for w in words_of(table["text"].to_pylist())]
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

        def top(i):
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        # Two blocks: pairs across them.  One block: all of its pairs.
        sides = [(first, second), (second, first)] if first != second else [(first, first)]
        for a, b in sides:
            for i, others in similar_pairs(signatures, grams, names, name, np.flatnonzero(block == a),
                                           np.flatnonzero(block == b), threshold, tolerance):
                links[i] += copies[others].sum()
                links[others] += copies[i]
                for j in others:
                    x, y = top(i), top(j)
                    root[max(x, y)] = min(x, y)
        linked = np.flatnonzero(links)
        return pa.table({"text_id": ids[linked], "links": links[linked], "other": ids[[top(i) for i in linked]]
                         if len(linked) else ids[:0]})

    return saved(placed.groupBy("name", "first", "second").applyInArrow(compare, "text_id long, links long, other long"),
                 "links")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)``: each text with the smallest text it is connected to.

    Alternates two steps until nothing changes: every text passes its smallest
    neighbour to its larger ones, then to its smaller ones.  Each step is a
    grouping and a join of links, and their number never grows.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = saved(small.distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("text_id"), F.col("b").alias("root"))
        state = now


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
            words: int = WORDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Group documents whose word n-grams overlap; returns a row for each document.

    ``class_id`` is the smallest key among the documents connected by links,
    and ``links`` the number of other documents whose similarity reaches the
    threshold, copies included.  Case and the kind of white space don't
    matter.  Texts of fewer than ``words`` words are equal or unrelated.  Null texts and texts
    without a word have no links and their own key as class.  Repeated rows are
    copies of each other.  A null key takes part; a class with null keys only
    has a null ``class_id``.  Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"), F.xxhash64(text).alias("raw"))
    named = saved(sign(rows, words), "signatures")
    one = F.min(F.struct(F.col("_key").isNull().alias("none"), F.col("_key").alias("key"), "raw"))
    texts = named.where("text_id is not null").groupBy("text_id").agg(
        F.count(F.lit(1)).alias("copies"), one.alias("one"), F.first("signature").alias("signature"))
    links = link_texts(texts, rows, threshold, words, tolerance)
    roots = components(links.select(F.col("text_id").alias("a"), F.col("other").alias("b")))
    found = (texts.select("text_id", "copies", F.col("one.key").alias("smallest"))
             .join(links.groupBy("text_id").agg(F.sum("links").alias("links")), "text_id", "left")
             .join(roots, "text_id", "left").withColumn("root", F.coalesce("root", "text_id")))
    smallest = found.groupBy("root").agg(F.min("smallest").alias("class_id"))
    found = found.join(smallest, "root").select(
        "text_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    alone = F.col("text_id").isNull()
    return named.select("_key", "text_id").join(found, "text_id", "left").select(
        F.col("_key").alias(key), F.when(alone, F.col("_key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep the document with the smallest key of each class, with all columns.

    Of repeated rows of that key one stays.  Documents with a null key are kept
    only if their class has no other; texts without a word all stay.
    """
    kept = classes(docs, key, text, **options)
    first = kept.where(F.col(key).eqNullSafe(F.col("class_id"))).select(F.col(key).alias("_first")).distinct()
    rows = docs.join(first, docs[key].eqNullSafe(first["_first"]), "left_semi")
    return rows.dropDuplicates([key, text])
