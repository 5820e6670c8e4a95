"""How filters interact: what each one removes in every order of applying them.

Documents that fail the same filters are alike, so each part of the corpus
shrinks to one row of counts for each combination of failures.  These counts
become a decision diagram: every level asks one filter, and following the
passes from the top shows what each filter meets once those before it are done.
Swapping two neighbouring levels turns one order into the next, so no order is
worked out anew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifevalue.llm.tables import saved


class Node:
    """Asks one filter: what passes it, what fails it, and the counts of both together."""

    __slots__ = ("passed", "failed", "counts")

    def __init__(self, passed, failed):
        self.passed, self.failed, self.counts = passed, failed, passed.counts + failed.counts


class Leaf:
    """Counts of the documents with one combination of failures."""

    __slots__ = ("counts",)

    def __init__(self, counts: np.ndarray):
        self.counts = counts


class Diagram:
    """Counts by failure mask, in which bit ``i`` stands for filter ``i``, as a decision diagram.

    Level ``i`` asks filter ``order[i]``.  Equal leaves are shared, and so are
    nodes of one level that have the same children.
    """

    def __init__(self, counts: np.ndarray, filters: int):
        leaves = {}
        below = [leaves.setdefault(c.tobytes(), Leaf(c)) for c in counts]
        self.order, self.levels = list(range(filters)), []
        for _ in range(filters):
            half, made = len(below) // 2, {}
            below = [self._shared(made, *pair) for pair in zip(below[:half], below[half:], strict=True)]
            self.levels.insert(0, list(made.values()))
        self.top = below[0]

    @staticmethod
    def _shared(made: dict, passed, failed) -> Node:
        name = id(passed), id(failed)
        if name not in made:
            made[name] = Node(passed, failed)
        return made[name]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below it; all other levels stay as they are."""
        made = {}
        for node in self.levels[level]:
            p, f = node.passed, node.failed
            node.passed = self._shared(made, p.passed, f.passed)
            node.failed = self._shared(made, p.failed, f.failed)
        self.levels[level + 1] = list(made.values())
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each filter in order: its number and the counts kept, removed, and failing no other filter."""
        node = self.top
        for number in self.order:
            alone = node.failed
            while isinstance(alone, Node):
                alone = alone.passed
            yield number, node.passed.counts, node.failed.counts, alone.counts
            node = node.passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions whose successive swaps with the next one take ``n`` items through all their orders."""
    if n < 2:
        return
    others, forward = neighbour_swaps(n - 1), False
    while True:
        yield from range(n - 1) if forward else range(n - 2, -1, -1)
        swap = next(others, None)
        if swap is None:
            return
        yield swap + (not forward)
        forward = not forward


def all_orders(counts: np.ndarray, names: list[str]) -> list[tuple]:
    """Rows ``(order, step, kept, removed, redundant, unique_fails, *losses, shapley)`` of one part.

    ``counts`` has a row for each failure mask: documents, then losses of each kind.
    """
    diagram, rows = Diagram(counts, len(names)), []
    fails, total = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)

    def note():
        order = [names[i] for i in diagram.order]
        fails[diagram.order[0]] = diagram.top.failed.counts[0]
        for step, (number, kept, removed, alone) in enumerate(diagram.steps(), 1):
            total[number] += removed[0]
            rows.append((order, step, number, kept[0], removed, alone[0]))

    note()
    for level in neighbour_swaps(len(names)):
        diagram.swap(level)
        note()
    return [(order, step, kept, removed[0], fails[number] - removed[0], alone, *removed[1:], total[number])
            for order, step, number, kept, removed, alone in rows]


def audit(rows: DataFrame, filters: list[str], part: str, losses: tuple[str, ...] = ()) -> DataFrame:
    """What each filter removes from each part of the corpus, in every order and at every step.

    ``filters`` names boolean columns that are true where a document fails,
    ``losses`` boolean columns of documents whose removal is worth knowing;
    null is false in both.  A part has a row for each order and step, zeros
    included: ``n!`` orders for ``n`` filters, so a handful of filters is the
    use.  Columns: the part; ``filter_order`` (array of names); ``step``, from
    1; ``kept`` after it; ``removed`` by it; ``redundant``, which fail its
    filter but were gone before; ``unique_fails``, which fail no other filter;
    ``<loss>_lost`` for each loss; and ``shapley``, the filter's removals summed
    over all orders.  Every row of the input counts, repeated ones too; a null
    part is a part; an empty table has none.
    """
    mask = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counted = rows.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c)).alias(f"n_{i}") for i, c in enumerate(losses)])
    kind = T.LongType()
    schema = T.StructType([T.StructField(part, rows.schema[part].dataType),
                           T.StructField("filter_order", T.ArrayType(T.StringType())), T.StructField("step", T.IntegerType())]
                          + [T.StructField(c, kind) for c in ("kept", "removed", "redundant", "unique_fails")]
                          + [T.StructField(f"{c}_lost", kind) for c in losses] + [T.StructField("shapley", kind)])

    def steps(table: pa.Table) -> pa.Table:
        counts = np.zeros((1 << len(filters), 1 + len(losses)), np.int64)
        counts[table["mask"].to_numpy()] = np.column_stack([c.to_numpy() for c in table.columns[2:]])
        columns = list(zip(*all_orders(counts, filters), strict=True))
        name = pa.array([table["part"][0].as_py()] * len(columns[0]), table["part"].type)
        return pa.table([name, pa.array(columns[0], pa.list_(pa.string())), pa.array(columns[1], pa.int32()),
                         *[pa.array(c, pa.int64()) for c in columns[2:]]], names=schema.names)

    # A group has a row for each combination of failures, however large the part is.
    return counted.groupBy("part").applyInArrow(steps, schema)


def with_repeats(docs: DataFrame, key: str, text: str, name: str) -> DataFrame:
    """Replace the text by column ``name``: whether a document with a smaller key has the same text.

    A null text counts as empty, and a null key repeats nothing.  Only the
    first document of each text is looked up, by its key, so a text that fills
    half the corpus crowds no task.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    rows = saved(docs.withColumn("_digest", digest).drop(text), "filter-audit")
    first = rows.groupBy("_digest").agg(F.min(key).alias("_key")).select("_key", F.col("_digest").alias("_same"))
    met = rows.join(first, (F.col(key) == F.col("_key")) & (F.col("_digest") == F.col("_same")), "left")
    return met.withColumn(name, F.col("_key").isNull() & F.col(key).isNotNull()).drop("_key", "_digest", "_same")
