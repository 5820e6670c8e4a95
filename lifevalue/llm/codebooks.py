"""Short codes for vectors: every part of a vector is named by the nearest entry of a codebook.

Vectors become integers, so distances, codes and codebooks are exact and the
same on every run.  The nearest entry is found by Orchard's search: every
entry has a list of the others, nearest first.  A search walks the list of the
best entry so far, moves to the list of any better one, and ends where the
list reaches twice the distance to the best one, as nothing beyond can be as near.
Vectors with the same best entry walk its list together.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifevalue.llm.tables import saved

#: Parts of a vector, entries of a codebook and rounds of fitting.
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are counted in units of 1 / SCALE, and kept within LIMIT units.
SCALE, LIMIT = 1024, 1 << 27
#: Entries of a list that a group of vectors compares at a time.
STRIDE = 128


class Distances:
    """Exact squared distances between chosen rows of two integer matrices.

    Products are worked out in floating point while every sum stays an exact integer.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        top = max(int(np.abs(x).max(initial=0)), int(np.abs(y).max(initial=0)))
        kind = np.float64 if 4 * x.shape[1] * top * top < 1 << 53 else np.int64
        self.x, self.y = x.astype(kind), y.astype(kind)
        self.x_norm, self.y_norm = (self.x * self.x).sum(axis=1), (self.y * self.y).sum(axis=1)

    def __call__(self, rows, columns) -> np.ndarray:
        product = self.x[rows] @ self.y[columns].T
        return self.x_norm[rows][:, None] + self.y_norm[columns] - 2 * product


class Codebook:
    """Entries of one part, each with the list of all entries from the nearest on."""

    def __init__(self, entries: np.ndarray):
        self.entries, everything = entries, slice(None)
        gaps = Distances(entries, entries)(everything, everything)
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, axis=1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each row, the first of equally near ones, and its squared distance."""
        between, everything = Distances(x, self.entries), slice(None)
        # A few entries spread over the codebook give each search its first entry.
        starts = np.arange(0, len(self.entries), max(1, len(self.entries) // 16))
        found = between(everything, starts)
        best, distance = starts[found.argmin(axis=1)], found.min(axis=1)
        seen = np.zeros((len(x), len(self.entries)), bool)
        seen[:, starts] = True
        walking = np.arange(len(x))
        while len(walking):
            walking = walking[np.argsort(best[walking], kind="stable")]
            groups = np.split(walking, np.flatnonzero(np.diff(best[walking])) + 1)
            walking = np.concatenate([self._walk(between, rows, best, distance, seen) for rows in groups])
        return best, distance.astype(np.int64)

    def _walk(self, between: Distances, rows, best, distance, seen) -> np.ndarray:
        """Walk the list of the entry that is best for all ``rows``; return those that found a better one."""
        own, moved = best[rows[0]], [rows[:0]]
        for at in range(0, len(self.entries), STRIDE):
            rows = rows[self.gaps[own, at] <= 4 * distance[rows]]
            if not len(rows):
                break
            part = self.lists[own, at:at + STRIDE]
            part = np.sort(part[~seen[rows][:, part].all(axis=0)])
            if not len(part):
                continue
            found = between(rows, part)
            seen[rows[:, None], part] = True
            nearest = found.argmin(axis=1)
            least, entry = found[np.arange(len(rows)), nearest], part[nearest]
            better = (least < distance[rows]) | ((least == distance[rows]) & (entry < own))
            distance[rows[better]], best[rows[better]] = least[better], entry[better]
            moved.append(rows[better])
            rows = rows[~better]
        return np.concatenate(moved)


def whole_vectors(table: DataFrame, key: str, vector: str, label: str, parts: int) -> DataFrame:
    """Rows ``key, label, units`` of usable vectors, as integers padded with zeros to ``parts`` equal parts."""
    v = F.col(vector)
    usable = v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(usable).select(key, label, v.cast("array<double>").alias("_v"))
    common = rows.groupBy(F.size("_v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    limit = F.lit(float(LIMIT))
    units = F.transform("_v", lambda x: F.floor(F.greatest(-limit, F.least(limit, x * SCALE))).cast("int"))
    padding = F.array_repeat(F.lit(0), -width % parts)
    return rows.where(F.size("_v") == width).select(key, label, F.concat(units, padding).alias("units"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch["units"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def refit(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Move every entry to the rounded-down mean of the parts nearest to it; unused entries stay.

    ``books`` has the shape (parts, entries, components).  Each task sends one
    sum for each component of a codebook, however many vectors it read.
    """
    parts, size, width = books.shape

    def sums(batches):
        total = np.zeros((parts, size, width + 1), np.int64)
        search = [Codebook(b) for b in books]
        for _, units in _matrices(batches):
            for p, part in enumerate(np.split(units, parts, axis=1)):
                code, _ = search[p].nearest(part)
                order = np.argsort(code, kind="stable")
                used, first = np.unique(code[order], return_index=True)
                total[p, used, :width] += np.add.reduceat(part[order], first)
                total[p, used, width] += np.diff(first, append=len(code))
        flat = total.ravel()
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], names=["at", "total"])

    found = vectors.select("units").mapInArrow(sums, "at long, total long").groupBy("at").agg(F.sum("total").alias("total"))
    found = found.toArrow()
    total = np.zeros(parts * size * (width + 1), np.int64)
    total[found["at"].to_numpy()] = found["total"].to_numpy()
    total = total.reshape(parts, size, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def compress(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Code every vector by ``parts`` codebook entries, fitted to the whole table.

    Codebooks start from the vectors with the smallest keys and are refitted
    ``rounds`` times.  Returns the key, ``code`` (an entry's number for each
    part), ``error`` (the squared distance between the vector and what its
    code stands for, in units of 1/1024), ``label_error`` (errors summed over
    equal labels, nulls together) and ``codebooks_sha256``, which names the
    codebooks: the digest of their components in order, joined by commas.

    Vectors that are null or empty or hold null or non-finite components get
    no row, nor do those of another length than most (the longer of equally
    frequent lengths counts).  A length that ``parts`` doesn't divide is filled
    up with zeros.  Components beyond 131,072 count as that.  With fewer
    vectors than ``entries`` codebooks are smaller.  Repeated rows are separate
    vectors; an empty table gives no rows.  Other columns are ignored.
    """
    vectors = saved(whole_vectors(table, key, vector, label, parts), "vectors")
    start = vectors.orderBy(key, "units").limit(entries).select("units").toArrow()["units"].to_pylist()
    books = np.array(start, np.int64).reshape(len(start), parts, -1 if start else 0).swapaxes(0, 1)
    for _ in range(rounds if start else 0):
        books = refit(vectors, books)
    name = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def codes(batches):
        search = [Codebook(b) for b in books]
        for batch, units in _matrices(batches):
            found = [s.nearest(part) for s, part in zip(search, np.split(units, parts, axis=1), strict=True)]
            code = np.column_stack([c for c, _ in found]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch[key], batch[label], pa.FixedSizeListArray.from_arrays(code.ravel(), parts).cast(pa.list_(pa.int32())),
                 pa.array(sum(d for _, d in found))], names=[key, label, "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    coded = saved(vectors.mapInArrow(codes, f"`{key}` {kinds[key]}, `{label}` {kinds[label]}, code array<int>, error long"), "codes")
    totals = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col(label).eqNullSafe(F.col("_label")))
            .select(key, "code", "error", "label_error", F.lit(name).alias("codebooks_sha256")))
