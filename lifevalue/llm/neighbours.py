"""Approximate nearest neighbours by multiprobe p-stable hashing.

The nearest vectors are those with the largest inner products.  Each hash
table projects directions of vectors on a few Gaussian ones and cuts every
projection into slots; a vector's bucket is its combination of slots.  Vectors
of different ranges of length have buckets of their own, so that a vector's
length says little about its place.

Every query is first compared with a sample, which gives it a full list of
neighbours.  The last one in the list bounds the cosine that a nearer vector of
each range must have.  Its projections then lie around the query's with a known
spread, so each slot has a known chance and a bucket the product of its slots'
chances.  The query visits the likeliest buckets until they hold such a vector
with the wanted probability.  A short visit for very near vectors comes before,
as it can raise the bound.  All products are exact.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifevalue.llm.tables import saved

TABLES = 2
#: Vectors that a bucket holds on average, about; more vectors get more projections.
BUCKET = 64
#: Slots of a projection: the standard deviations of the projections at which it is cut.
CUTS = (-0.67, 0.0, 0.67)
#: Probability with which a neighbour shares a visited bucket.
REACH = 0.97
#: Vectors with which every query is compared first.
SAMPLE = 2_000
#: Vectors that one task holds at a time, about.
SHARD = 20_000
#: Products of queries and vectors that a task holds at a time.
TILE = 4_000_000
#: Longest to shortest vector of a range of length.
RANGE = 1.25
#: Cosine of the neighbours that the first visit looks for, and the chance with which it may miss them.
NEAR, MISSED = 0.9, 0.5
FOUND = "query_id long, vec_id long, score double"


class Hashing(NamedTuple):
    """``directions``: tables by dimensions by projections; ``cuts``: tables by projections by inner slot bounds.

    The others have one entry for each range of length: its number, its
    longest vector, how many projections its buckets use, and its first bucket.
    """

    directions: np.ndarray
    cuts: np.ndarray
    ranges: np.ndarray
    longest: np.ndarray
    projections: np.ndarray
    begin: np.ndarray


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows ``(vec_id, v)`` whose vector is neither null nor zero and has finite components only."""
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"
    v = F.col(vector).cast("array<float>" if single else "array<double>")
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(key).alias("vec_id"), v.alias("v")).where(good & F.col(key).isNotNull())


def matrix(column) -> np.ndarray:
    """A column of equally long lists as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def lengths(v: np.ndarray) -> np.ndarray:
    return np.clip(np.linalg.norm(v, axis=-1, keepdims=True), 1e-300, 1e300)


def fit(kept: DataFrame, sample: np.ndarray) -> tuple[Hashing, int]:
    """Draw directions and cut them by the projections of a sample; also count the vectors."""
    ranges = kept.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).orderBy("range").toArrow()
    n = ranges["n"].to_numpy()
    projections = np.maximum(0, np.rint(np.log(n / BUCKET) / np.log(len(CUTS) + 1))).astype(np.int64)
    directions = np.random.default_rng(11).normal(size=(TABLES, sample.shape[1], max(1, projections.max())))
    along = sample / lengths(sample) @ directions
    cuts = along.mean(axis=1)[..., None] + along.std(axis=1)[..., None] * np.array(CUTS)
    size = (len(CUTS) + 1) ** projections
    return Hashing(directions, cuts, ranges["range"].to_numpy(), ranges["longest"].to_numpy(), projections,
                   np.cumsum(size) - size), int(n.sum())


def buckets(h: Hashing, v: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """The bucket of each vector, tables by vectors."""
    at = np.searchsorted(h.ranges, ranges)
    slots = ((v / lengths(v) @ h.directions)[..., None] >= h.cuts[:, None]).sum(axis=-1)
    place = np.arange(slots.shape[2])
    value = np.where(place < h.projections[at][:, None], (len(CUTS) + 1) ** place, 0)
    return h.begin[at] + (slots * value).sum(axis=-1)


def normal_share(z: np.ndarray) -> np.ndarray:
    """The normal distribution function, to about 1e-4."""
    z = np.clip(z, -8, 8)
    return 1 / (1 + np.exp(-1.5976 * z - 0.07056 * z ** 3))


def probes(h: Hashing, query: np.ndarray, least: float, near: float, missing: float) -> list[np.ndarray]:
    """Buckets to visit in each table for vectors whose inner product with one query is ``least`` or more.

    Such a vector is missed with a chance of ``missing``; with ``near``, only
    vectors of this cosine or more count.  The projections of a vector with
    cosine ``c`` scatter around ``c`` times the query's with variance ``1 - c**2``.
    """
    length = lengths(query)[0]
    cosines = least / length / h.longest
    out = []
    for directions, cuts in zip(h.directions, h.cuts, strict=True):
        along, visited = query / length @ directions, []
        for r in np.flatnonzero(cosines < 1 + 1e-6):
            cosine, n = min(max(cosines[r], near), 1.0), h.projections[r]
            if cosine <= 0:  # Any direction will do.
                visited.append(h.begin[r] + np.arange((len(CUTS) + 1) ** n))
                continue
            share = normal_share((cuts[:n] - cosine * along[:n, None]) / max(np.sqrt(1 - cosine ** 2), 1e-3))
            slots = np.diff(np.hstack([np.zeros((n, 1)), share, np.ones((n, 1))]), axis=1)
            bucket, chance = np.zeros(1, np.int64), np.ones(1)
            for i, one in enumerate(slots, 1):
                chance = (chance[:, None] * one).ravel()
                bucket = (bucket[:, None] + np.arange(len(one)) * len(one) ** (i - 1)).ravel()
                # Combinations too unlikely to be visited go early, so that few are ever listed.
                order = np.argsort(-chance, kind="stable")
                enough = 1 - missing if i == n else chance.sum() - 0.1 * missing / n
                order = order[:1 + np.searchsorted(np.cumsum(chance[order]), enough)]
                bucket, chance = bucket[order], chance[order]
            visited.append(h.begin[r] + bucket)
        out.append(np.concatenate(visited) if visited else np.zeros(0, np.int64))
    return out


def compared(name: int, query: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple:
    """Query, key and inner product of the ``k`` best vectors for one query, and of all that equal the last."""
    score = np.einsum("nd,d->n", x, query)
    other = ids != name
    ids, score = ids[other], score[other]
    if len(ids) > k:
        keep = score >= np.partition(score, len(score) - k)[len(score) - k]
        ids, score = ids[keep], score[keep]
    return np.full(len(ids), name, np.int64), ids, score


def listed(found: list[tuple]) -> pa.Table:
    """What ``compared`` returned for several queries, as one table."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return pa.table([pa.array(np.concatenate(c)) for c in zip(none, *found, strict=True)], names=["query_id", "vec_id", "score"])


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors of each query; several visits may have found the same."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def visit(kept: DataFrame, asked: DataFrame, h: Hashing, n: int, k: int, tables: int, near: float,
          missing: float) -> DataFrame:
    """Compare queries ``(query_id, q, least)`` with the vectors in the buckets that ``probes`` names."""
    shards = 1 + n * tables // SHARD
    size = int(h.begin[-1] + (len(CUTS) + 1) ** h.projections[-1])
    h = h._replace(directions=h.directions[:tables], cuts=h.cuts[:tables])
    kind = kept.schema["v"].dataType.simpleString()

    def file(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            for t, found in enumerate(buckets(h, matrix(batch.column(1)), batch.column(2).to_numpy())):
                name = found + t * size
                yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(name % shards), *batch.columns[:2]],
                                                 names=["bucket", "shard", "vec_id", "v"])

    def ask(batches):
        for batch in batches:
            for i, (v, least) in enumerate(zip(matrix(batch.column(1)), batch.column(2).to_pylist(), strict=True)
                                           if batch.num_rows else ()):
                visited = np.concatenate([b + t * size for t, b in enumerate(probes(h, v, least, near, missing))])
                shard = visited % shards
                order = np.argsort(shard, kind="stable")
                names, begin = np.unique(shard[order], return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(begin, len(order)), pa.int32()), pa.array(visited[order]))
                same = pa.array(np.full(len(names), i))
                yield pa.RecordBatch.from_arrays([pa.array(names), lists, *[c.take(same) for c in batch.columns]],
                                                 names=["shard", "visited", "query_id", "q", "least"])

    def search(queries, held):
        if not len(queries) or not len(held):
            return listed([])
        held = held.sort_by([("bucket", "ascending"), ("vec_id", "ascending")])
        ids, x, bucket = held["vec_id"].to_numpy(), matrix(held["v"]), held["bucket"].to_numpy()
        names, begin = np.unique(bucket, return_index=True)
        size = np.diff(begin, append=len(bucket))
        q, out = matrix(queries["q"]), []
        # One product tells which vectors may be near enough for a block of queries; the others need no exact score.
        least = queries["least"].to_numpy() - 1e-9 * (lengths(q) * lengths(x).max())[:, 0]
        asking, visited, rows = queries["query_id"].to_pylist(), queries["visited"], max(1, TILE // len(x))
        for at in range(0, len(q), rows):
            block = range(at, min(at + rows, len(q)))
            open_to = np.array([np.isin(names, visited[i].values.to_numpy(), assume_unique=True) for i in block])
            near = ~(q[at:at + rows] @ x.T < least[at:at + rows, None]) & np.repeat(open_to, size, axis=1)
            for i, mine in zip(block, near, strict=True):
                take = np.flatnonzero(mine)
                _, once = np.unique(ids[take], return_index=True)  # tables may agree
                take = take[once]
                out.append(compared(asking[i], q[i], ids[take], x[take], k))
        return listed(out)

    index = kept.select("vec_id", "v", "range").mapInArrow(file, f"bucket long, shard long, vec_id long, v {kind}")
    asked = asked.mapInArrow(ask, f"shard long, visited array<long>, query_id long, q {kind}, least double")
    # A crowded bucket is cut into parts; a query that visits it meets each of them.
    parts = index.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / (2 * SHARD)).alias("parts"))
    index = index.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
    asked = asked.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return (asked.drop("parts").groupBy("shard", "part").cogroup(index.groupBy("shard", "part"))
            .applyInArrow(search, FOUND))


def nearest(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            reach: float = REACH) -> DataFrame:
    """The ``k`` vectors with the largest inner products found for each query row.

    ``is_query`` is a condition on ``vec_id``, the key.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, computed in double precision; equal
    scores go by the smaller key.  A query is never its own neighbour.  Every
    query gets ``k`` rows, or all other vectors if there are fewer.

    Rows with a null key, and vectors that are null, zero, or hold null or
    non-finite components take no part.  Of equal vectors only the ``k + 1``
    with the smallest keys can be among the nearest, and only those are
    searched; each is still a query if it qualifies.  Repeated rows count
    once.  Only vectors of the most frequent width take part, the larger one
    if two are equally frequent.  Other columns are ignored; a table without
    queries or candidates gives no rows.
    """
    rows = saved(usable(vectors, key, vector).dropDuplicates(), "vectors")
    width = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == width["width"])
    same = Window.partitionBy("v").orderBy("vec_id")
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    kept = saved(rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
                 .withColumn("length", F.least(F.greatest(F.sqrt(square), F.lit(1e-300)), F.lit(1e300)))
                 .withColumn("range", F.rint(F.log("length") / math.log(RANGE)).cast("int")), "candidates")
    # Copies come last, so that they are in the sample only if there is room for all different vectors.
    sample = kept.orderBy("copy", F.xxhash64("vec_id"), "vec_id").limit(max(SAMPLE, k + 1)).select("vec_id", "v").toArrow()
    ids, x = sample["vec_id"].to_numpy(), matrix(sample["v"])
    h, n = fit(kept, x)

    def compare(batches):
        for batch in batches:
            if batch.num_rows:
                pairs = zip(batch.column(0).to_pylist(), matrix(batch.column(1)), strict=True)
                yield from listed([compared(name, q, ids, x, k) for name, q in pairs]).to_batches()

    queries = rows.where(is_query).dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    found = ranked(queries.mapInArrow(compare, FOUND), k)
    if n <= len(ids):
        return found
    for tables, near, missing in ((1, NEAR, MISSED), (TABLES, 0.0, (1 - reach) ** (1 / TABLES))):
        found = saved(found, "neighbours")
        last = found.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("last"))
        asked = queries.join(last, "query_id", "left").select("query_id", "q", F.coalesce("last", F.lit(float("-inf"))))
        found = ranked(found.drop("rank").unionByName(visit(kept, asked, h, n, k, tables, near, missing)), k)
    return found
