"""Exact order statistics and ranks without funnelling a column into one task.

Spark's exact ``percentile`` keeps a map of every distinct value in one
buffer, and a window without ``partitionBy`` sorts the whole column in one
task.  Both break on a column with billions of distinct values.  The helpers
here first cut the distinct values into contiguous ranges, one per shuffle
partition.  The sizes of the ranges place each range in the whole order, so
every rank can be worked out inside its own range.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifevalue.sources.storage import shared_dir


def in_ranges(df: DataFrame, *keys: str, ranges: "int | None" = None) -> DataFrame:
    """``df`` cut into contiguous ranges of ``keys``, numbered upwards in ``_range``.

    Equal keys share a range.  There are as many ranges as shuffle partitions
    unless ``ranges`` says otherwise.  The result is written to the checkpoint
    folder, because a range's number must not change on recomputation.
    """
    shared_dir(df.sparkSession)
    cut = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    return cut.withColumn("_range", F.spark_partition_id()).checkpoint()


def exact_quantiles_by_column(df: DataFrame, cols, probs) -> dict:
    """Linear-interpolation quantiles of each column, exactly, NaN and null ignored.

    ``q = v[floor(h)] + (h - floor(h)) (v[floor(h)+1] - v[floor(h)])``, ``h = (n-1)p``.
    Returns ``{col: [q for p in probs]}`` (``None`` for a column without numbers).
    The driver receives the row counts of the ranges and one value per wanted rank.
    """
    cols, probs = list(cols), list(probs)
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in cols])
    counts = (df.select(F.inline(pairs)).where(F.col("v").isNotNull() & ~F.isnan("v"))
              .groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")))
    values = in_ranges(counts, "k", "v")
    sizes = {c: [] for c in cols}
    for r in values.groupBy("k", "_range").agg(F.sum("n").alias("n")).orderBy("k", "_range").collect():
        sizes[r["k"]].append((r["_range"], r["n"]))

    places, wanted = {}, {}
    for c in cols:
        total = sum(n for _, n in sizes[c])
        places[c] = [(math.floor((total - 1) * p), (total - 1) * p % 1) for p in probs] if total else []
        for rank in {min(k + step, total - 1) for k, _ in places[c] for step in (0, 1)}:
            before = 0
            for number, n in sizes[c]:
                if rank < before + n:
                    wanted[c, rank] = (number, rank - before)
                    break
                before += n
    if not wanted:
        return {c: [None] * len(probs) for c in cols}

    def any_of(conditions):
        out = F.lit(False)
        for condition in conditions:
            out = out | condition
        return out

    upto = F.sum("n").over(Window.partitionBy("k", "_range").orderBy("v")
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_range = {(c, number): (F.col("k") == c) & (F.col("_range") == number) for (c, _), (number, _) in wanted.items()}
    found = (values.where(any_of(in_range.values())).withColumn("upto", upto)
             .where(any_of(in_range[c, number] & (F.col("upto") > i) & (F.col("upto") - F.col("n") <= i)
                           for (c, _), (number, i) in wanted.items())).collect())
    at = {(c, rank): next(r["v"] for r in found if (r["k"], r["_range"]) == (c, number)
                          and r["upto"] - r["n"] <= i < r["upto"])
          for (c, rank), (number, i) in wanted.items()}
    return {c: [at[c, k] + (part * (at[c, k + 1] - at[c, k]) if part else 0.0) for k, part in places[c]]
            or [None] * len(probs) for c in cols}


def exact_quantiles(df: DataFrame, col: str, probs) -> list:
    """Linear-interpolation quantiles of one column (see ``exact_quantiles_by_column``)."""
    return exact_quantiles_by_column(df, [col], probs)[col]


def dense_codes(df: DataFrame, col: "str | list[str]", out: str = "code", by: "str | None" = None,
                ranges: "int | None" = None) -> DataFrame:
    """Map each distinct non-null value of ``col`` to its 0-based rank in ascending order.

    Returns ``(col, out)`` (``(by, col, out)`` with ``by``: ranks restart for
    each value of ``by``).  With several columns in ``col`` their combinations
    are ranked, the first column counting most.
    """
    cols, group = [col] if isinstance(col, str) else list(col), [by] if by else []
    distinct = df.select(*group, *cols).dropna("all", subset=cols).distinct()
    values = in_ranges(distinct, *group, *cols, ranges=ranges)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = values.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        *group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*cols))
    return (values.withColumn("_place", place).join(offsets, [*group, "_range"])
            .select(*group, *cols, (F.col("_before") + F.col("_place") - 1).cast("int").alias(out)))
