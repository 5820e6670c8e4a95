"""Look-alike matching: PCA projection, nearest established customer, borrowed history.

Established customers are cut into cells around some of them.  A search
compares an early customer with some members of its nearest cell first.  No
member of a cell can be nearer than the distance to the cell's centre less its
radius, so the exact search then visits only cells where this doesn't exceed
the distance already found.  The approximate search visits a fixed number
of nearest cells instead.  Neighbouring cells lie on one shelf, so that an early
customer's vector is sent once to each shelf, not to each cell.  Members and
visitors of a crowded shelf are cut into blocks that meet in ``cogroup`` tasks.
No pair list is ever materialised.

Principal components fill every place of a vector, while the encoded features
behind them are mostly zeros.  So the exact search can take the features with
a ``Projection``: the short form moves between tasks, which project it themselves.
"""

import logging
import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifevalue.sources.storage import stored

log = logging.getLogger(__name__)

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("early_id", T.StringType()),
    T.StructField("dist", T.DoubleType()),
    T.StructField("ref_id", T.StringType()),
])

#: Established customers on a shelf of neighbouring cells, about.
SHELF = 5000
#: One in so many members of the nearest cell gives the first distance of the exact search.
SCOUTS = 4

MATCH_COLUMNS = ["early_customer_id", "similar_reference_customer_id"]


class Projection(NamedTuple):
    """Principal components (one column each) and the mean of the vectors that they were fitted on."""

    mean: np.ndarray
    components: np.ndarray

    def of(self, packed: pd.Series) -> np.ndarray:
        """The projected vectors, one in each row, from what ``_packed`` makes."""
        out, step = np.empty((len(packed), self.components.shape[1])), max(1, 4_000_000 // len(self.mean))
        for start in range(0, len(packed), step):
            halves = [(v[:len(v) // 2], v[len(v) // 2:]) for v in packed.iloc[start:start + step]]
            row = np.repeat(np.arange(len(halves)), [len(values) for values, _ in halves])
            centred = np.tile(-self.mean, (len(halves), 1))
            centred[row, np.concatenate([places for _, places in halves]).astype(int)] += np.concatenate([v for v, _ in halves])
            out[start:start + step] = centred @ self.components
        return out


def _packed(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """``(id, v)``: the values of each vector that it stores, followed by their places."""
    v = F.unwrap_udt(F.col(vec_col))
    places = F.coalesce(v["indices"], F.sequence(F.lit(0), F.size(v["values"]) - 1))
    return df.select(F.col(id_col).alias("id"), F.concat(v["values"], places.cast("array<double>")).alias("v"))


def _rows(v: pd.Series, projection: "Projection | None") -> np.ndarray:
    return np.vstack(v.to_numpy()) if projection is None else projection.of(v)


def _as_array(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    dtype = df.schema[vec_col].dataType
    v = F.col(vec_col) if isinstance(dtype, T.ArrayType) else vector_to_array(F.col(vec_col))
    return df.select(F.col(id_col).alias("id"), v.cast("array<double>").alias("v"))


def best_in_block(early: pd.DataFrame, ref: pd.DataFrame, chunk: int = 256, decimals: int = 9) -> pd.DataFrame:
    """For each early row, the nearest reference row: Euclidean distance rounded to
    ``decimals``, ties to the smaller id.  Distances are screened with the
    dot-product expansion, then recomputed directly for near-best candidates."""
    if len(early) == 0 or len(ref) == 0:
        return pd.DataFrame({"early_id": pd.Series([], dtype=object), "dist": pd.Series([], dtype=float),
                             "ref_id": pd.Series([], dtype=object)})
    E = np.vstack(early["v"].to_numpy()).astype(float)
    R = np.vstack(ref["v"].to_numpy()).astype(float)
    rid = ref["id"].to_numpy().astype(object)
    rn = (R * R).sum(axis=1)
    out_d, out_r = np.empty(len(E)), np.empty(len(E), dtype=object)
    for s in range(0, len(E), chunk):
        e = E[s:s + chunk]
        en = (e * e).sum(axis=1)
        d2 = en[:, None] + rn[None, :] - 2.0 * (e @ R.T)
        best = d2.min(axis=1)
        row, cand = np.nonzero(d2 <= (best + 1e-9 * (en + rn.max()) + 1e-6)[:, None])
        diff = R[cand] - e[row]
        exact = np.round(np.sqrt((diff * diff).sum(axis=1)), decimals)
        order = np.lexsort((rid[cand].astype(str), exact, row))
        first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
        out_d[s:s + chunk], out_r[s:s + chunk] = exact[first], rid[cand[first]]
    return pd.DataFrame({"early_id": early["id"].to_numpy(), "dist": out_d, "ref_id": out_r})


def _reduce_candidates(cand: DataFrame) -> DataFrame:
    best = cand.groupBy("early_id").agg(F.min(F.struct("dist", "ref_id")).alias("b"))
    return best.select(F.col("early_id").alias(MATCH_COLUMNS[0]), F.col("b.ref_id").alias(MATCH_COLUMNS[1]))


def _no_matches(early: DataFrame) -> DataFrame:
    return early.where(F.lit(False)).select(*[F.col("id").alias(c) for c in MATCH_COLUMNS])


def best_by_cell(early: pd.DataFrame, ref: pd.DataFrame, projection: "Projection | None" = None) -> pd.DataFrame:
    """``best_in_block`` for every cell of a shelf; early rows name the ``cells`` that they visit."""
    if projection is not None and len(early) and len(ref):
        early, ref = (df.assign(v=list(projection.of(df["v"]))) for df in (early, ref))
    members = ref.groupby("cell").indices
    visits = pd.Series(np.repeat(np.arange(len(early)), early["cells"].str.len()), index=early["cells"].explode().to_numpy())
    found = [best_in_block(early.iloc[rows.to_numpy()], ref.iloc[members[cell]])
             for cell, rows in visits.groupby(level=0) if cell in members]
    return pd.concat(found) if found else best_in_block(early, ref.iloc[:0])


def _compared(visits: DataFrame, members: DataFrame, early_block: int, ref_block: int,
              projection: "Projection | None" = None) -> DataFrame:
    """The best member of each visited cell: ``visits`` hold ``id, v, shelf, cells``, ``members`` ``id, v, shelf, cell``.

    A crowded shelf is cut into blocks on both sides, so none lands in one task.
    """
    def blocks(df, rows, name):
        return df.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / rows).alias(name))

    # One row for each shelf.
    plan = F.broadcast(blocks(visits, early_block, "eb_n").join(blocks(members, ref_block, "rb_n"), "shelf").checkpoint())

    def dealt(df, own, other, cell):
        return (df.join(plan, "shelf").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_n")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_n") - 1)))
                .select("id", "v", cell, "shelf", "eb", "rb"))

    return (dealt(visits, "eb", "rb", "cells").groupBy("shelf", "eb", "rb")
            .cogroup(dealt(members, "rb", "eb", "cell").groupBy("shelf", "eb", "rb"))
            .applyInPandas(lambda a, b: best_by_cell(a, b, projection), CANDIDATE_SCHEMA))


def _shelves(centres: np.ndarray, n: int) -> np.ndarray:
    """The shelf of each cell: that of the nearest of the first centres, one for about ``SHELF`` of ``n`` members."""
    return _gaps(centres, centres[:1 + n // SHELF])[0].argmin(axis=1).astype(np.int32)


def _by_shelf(cells: np.ndarray, shelves: np.ndarray) -> list:
    """``cells`` as one list for each of their shelves, which leads it."""
    own = shelves[cells]
    return [[shelf, *cells[own == shelf]] for shelf in np.unique(own)]


def _visits(early: DataFrame, lists) -> DataFrame:
    """One row for each early customer and shelf that it visits; ``lists`` gives what ``_by_shelf`` makes."""
    return early.select("id", "v", F.explode(lists).alias("_cells")).select(
        "id", "v", F.col("_cells")[0].alias("shelf"), F.expr("slice(_cells, 2, size(_cells) - 1)").alias("cells"))


def _gaps(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances to all centres, and a bound of their rounding errors."""
    xn, cn = (x * x).sum(axis=1)[:, None], (centres * centres).sum(axis=1)
    return xn + cn - 2.0 * x @ centres.T, 1e-11 * (xn + cn)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each vector; its own length doesn't change the order of the distances."""
    gaps = x @ (-2.0 * centres.T)
    gaps += (centres * centres).sum(axis=1)
    return gaps.argmin(axis=1)


def _chunks(v: pd.Series, centres: np.ndarray, projection: "Projection | None" = None):
    """Vectors of a batch, so many at a time that their distances to all centres stay small."""
    rows = max(1, 4_000_000 // len(centres))
    for start in range(0, len(v), rows):
        yield slice(start, start + rows), _rows(v.iloc[start:start + rows], projection)


def nearest_established(early: DataFrame, established: DataFrame, id_col: str = "customer_id",
                        vec_col: str = "features", cells: "int | None" = None, early_block: int = 4096,
                        ref_block: int = 32768, projection: "Projection | None" = None) -> DataFrame:
    """Exact nearest established customer of every early customer (donors may repeat).

    Distances equal after rounding to 9 decimals tie, and the smaller id wins.
    There are ``cells`` cells, by default twice the square root of the number
    of established customers, each around a customer that a hash picks.  The
    share of pairs that were compared is logged; it falls as cells get smaller.
    With ``projection`` the vectors are those that ``pca_fit`` was fitted on, and
    distances are those between their principal components.
    Both inputs are read several times and should be materialised.
    """
    e, r = ((_as_array if projection is None else _packed)(df, id_col, vec_col) for df in (early, established))
    n_r = r.count()
    if n_r == 0 or e.isEmpty():
        return _no_matches(e)
    picked = r.orderBy(F.xxhash64("id"), "id").limit(cells or 2 * math.isqrt(n_r)).select("v").collect()
    centres = _rows(pd.Series([np.array(v) for v in dict.fromkeys(tuple(row["v"]) for row in picked)]), projection)
    shelves = _shelves(centres, n_r)

    @F.pandas_udf("cell int, shelf int, gap double, copy boolean")
    def placed(ids: pd.Series, v: pd.Series) -> pd.DataFrame:
        """A customer's cell, and whether a smaller id in the batch has the same vector."""
        cell, gap = np.empty(len(v), np.int32), np.empty(len(v))
        for rows, x in _chunks(v, centres, projection):
            cell[rows] = _nearest(x, centres)
            gap[rows] = np.sqrt(((x - centres[cell[rows]]) ** 2).sum(axis=1))
        order = ids.reset_index(drop=True).sort_values().index
        copy = v.reset_index(drop=True).map(lambda a: a.tobytes())[order].duplicated().sort_index()
        return pd.DataFrame({"cell": cell, "shelf": shelves[cell], "gap": gap, "copy": copy.to_numpy()})

    # Which rows share a batch decides what is a copy; Spark would also repeat the work for the filter otherwise.
    placed = placed.asNondeterministic()
    members = stored(r.withColumn("p", placed("id", "v")).where("not p.copy")
                     .select("id", "v", "p.cell", "p.shelf", "p.gap"), "members")
    radius, size = np.full(len(centres), -np.inf), np.zeros(len(centres))
    for row in members.groupBy("cell").agg(F.max("gap").alias("radius"), F.count(F.lit(1)).alias("n")).collect():
        radius[row["cell"]], size[row["cell"]] = row["radius"], row["n"]
    filled = np.flatnonzero(size)

    @F.pandas_udf("cell int, gap double")
    def nearest_cell(v: pd.Series) -> pd.DataFrame:
        """The nearest cell and the distance to its centre, which is a customer too."""
        cell, gap = np.empty(len(v), np.int32), np.empty(len(v))
        for rows, x in _chunks(v, centres, projection):
            cell[rows] = filled[_nearest(x, centres[filled])]
            gap[rows] = np.sqrt(((x - centres[cell[rows]]) ** 2).sum(axis=1))
        return pd.DataFrame({"cell": cell, "gap": gap})

    @F.pandas_udf("array<array<int>>")
    def near_cells(v: pd.Series, dist: pd.Series) -> pd.Series:
        """Cells that may hold a member as near as ``dist``, by shelf."""
        out = []
        for rows, x in _chunks(v, centres, projection):
            gaps, error = _gaps(x, centres)
            least = np.sqrt(np.maximum(gaps - error, 0.0)) - radius * (1 + 1e-12)
            near = least <= dist.to_numpy()[rows, None] * (1 + 1e-12) + 1e-8
            out.extend(_by_shelf(np.flatnonzero(row), shelves) for row in near)
        return pd.Series(out)

    first = stored(e.withColumn("p", nearest_cell("v")).select("id", "v", "p.cell", "p.gap"), "first_cells")
    shelf = F.element_at(F.lit(shelves.tolist()), F.col("cell") + 1)
    scouts = members.where(F.pmod(F.xxhash64("id", F.lit(SCOUTS)), F.lit(SCOUTS)) == 0)
    seen = _compared(first.select("id", "v", shelf.alias("shelf"), F.array("cell").alias("cells")), scouts, early_block,
                     ref_block, projection)
    best = seen.groupBy("early_id").agg(F.min("dist").alias("dist"))
    near = first.join(best, F.col("id") == F.col("early_id"), "left")
    visits = stored(_visits(near, near_cells("v", F.least("gap", "dist"))), "visits")
    visited = visits.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect()
    pairs = sum(row["count"] * size[row["cell"]] for row in visited)
    n_e = first.count()
    log.info("compared %.3f%% of %d x %d pairs", 100 * pairs / (n_e * n_r), n_e, n_r)
    return _reduce_candidates(_compared(visits, members, early_block, ref_block, projection))


def approx_nearest_established(early: DataFrame, established: DataFrame, id_col: str = "customer_id",
                               vec_col: str = "features", cells: "int | None" = None, probes: int = 8,
                               early_block: int = 4096, ref_block: int = 32768, seed: int = 42) -> DataFrame:
    """Near established customer of every early customer by an inverted-file search.

    Established customers are grouped into ``cells`` k-means cells, by default
    the square root of their number, so that cells and their members grow
    alike; a billion customers make 32,000 centres.  Each early customer is
    compared with the members of its ``probes`` nearest cells only.  Every
    early customer gets a donor whenever one exists.
    """
    e = _as_array(early, id_col, vec_col)
    r = _as_array(established, id_col, vec_col).groupBy("v").agg(F.min("id").alias("id")).checkpoint()
    n_r = r.count()
    if n_r == 0 or e.isEmpty():
        return _no_matches(e)
    rv = r.withColumn("features", array_to_vector(F.col("v")))
    model = KMeans(k=cells or max(2, math.isqrt(n_r)), seed=seed, maxIter=10, featuresCol="features",
                   predictionCol="cell").fit(rv)
    everywhere = np.array(model.clusterCenters())
    shelves = _shelves(everywhere, n_r)
    members = model.transform(rv).select(
        "id", "v", F.col("cell").cast("int"), F.element_at(F.lit(shelves.tolist()), F.col("cell") + 1).alias("shelf")).checkpoint()
    filled = np.array(sorted(row["cell"] for row in members.select("cell").distinct().collect()))
    centres = everywhere[filled]

    @F.pandas_udf("array<array<int>>")
    def nearest_cells(v: pd.Series) -> pd.Series:
        found = []
        for _, x in _chunks(v, centres):
            order = np.argsort(_gaps(x, centres)[0], axis=1, kind="stable")
            found.extend(_by_shelf(cells, shelves) for cells in filled[order[:, :probes]])
        return pd.Series(found)

    visits = _visits(e, nearest_cells("v")).checkpoint()
    return _reduce_candidates(_compared(visits, members, early_block, ref_block))


def _fitted_pca(early: DataFrame, k: int, vec_col: str, tol: float):
    """The scaler that centres vectors, the PCA model and how many of its components to keep; early has rows."""
    width = len(early.select(vec_col).first()[0])
    scaler = StandardScaler(withMean=True, withStd=False, inputCol=vec_col, outputCol="_centred").fit(early)
    model = PCA(k=min(k, width), inputCol="_centred", outputCol="_proj").fit(scaler.transform(early))
    share = model.explainedVariance.toArray()
    k_used = max(1, int((share > tol * share.max()).sum()))
    log.info("%d principal components", k_used)
    return scaler, model, k_used


def pca_fit(early: DataFrame, k: int = 100, vec_col: str = "features", tol: float = 1e-9) -> "Projection | None":
    """The projection that ``pca_project`` applies, for a search that applies it itself; None without early customers."""
    if early.isEmpty():
        return None
    scaler, model, k_used = _fitted_pca(early, k, vec_col, tol)
    return Projection(scaler.mean.toArray(), model.pc.toArray()[:, :k_used])


def pca_project(early: DataFrame, established: DataFrame, k: int = 100, id_col: str = "customer_id",
                vec_col: str = "features", tol: float = 1e-9):
    """Centred, unwhitened PCA fitted on the early cohort; both cohorts projected.

    The components along which the early cohort varies are kept, at most ``k``:
    any others are arbitrary directions that would still change distances.
    Returns ``(early_proj, established_proj, k_used)`` with the projection in
    ``vec_col``.  Without early customers there is nothing to fit, and vectors
    stay as they are.
    """
    if early.isEmpty():
        row = established.select(vec_col).first()
        return (*[df.select(id_col, vec_col) for df in (early, established)], len(row[0]) if row else 0)
    scaler, model, k_used = _fitted_pca(early, k, vec_col, tol)

    def project(df):
        out = model.transform(scaler.transform(df))
        kept = F.slice(vector_to_array("_proj"), 1, k_used)
        return out.select(id_col, array_to_vector(kept).alias(vec_col))

    return project(early), project(established), k_used


def borrow_history(orders: DataFrame, matches: DataFrame) -> DataFrame:
    """Copy each donor's orders to every early customer matched to it.

    Order ids, dates and amounts stay the donor's; ``customer_id`` becomes
    the early customer's and ``donor_customer_id`` names the donor.  An inner
    join on the donor id: the match table is customer-level, and Spark
    broadcasts it when it is small.
    """
    m = matches.select(F.col(MATCH_COLUMNS[0]).alias("_early"), F.col(MATCH_COLUMNS[1]).alias("customer_id"))
    j = orders.join(m, "customer_id", "inner")
    return j.select("order_id", F.col("_early").alias("customer_id"), "order_timestamp", "order_date",
                    "order_revenue", "order_discount_value", F.col("customer_id").alias("donor_customer_id"))


def augment_orders(orders: DataFrame, borrowed: DataFrame) -> DataFrame:
    """Clean orders plus borrowed ones, flagged by ``is_borrowed``; nothing de-duplicated."""
    own = orders.select("order_id", "customer_id", "order_timestamp", "order_date", "order_revenue",
                        "order_discount_value", F.lit(False).alias("is_borrowed"))
    lent = borrowed.select("order_id", "customer_id", "order_timestamp", "order_date", "order_revenue",
                           "order_discount_value", F.lit(True).alias("is_borrowed"))
    return own.unionByName(lent)
