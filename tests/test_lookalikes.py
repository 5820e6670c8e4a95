"""Look-alike search, its backtest and cluster forecasts.  All points are made up for the tests."""

import logging
import re
from datetime import date

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from lifevalue.operators import  matching
from lifevalue.plans import jobs, pipelines
from lifevalue.sources.tables import read_table

EXTRACTS = ["staged_orders", "order_lines", "member_profiles", "enterprise_txns"]


def points(spark, values, prefix):
    names = [f"{prefix}{i:05d}" for i in range(len(values))]
    return names, spark.createDataFrame(list(zip(names, values.tolist())), "customer_id string, features array<double>")


def brute(early, established, names):
    out = []
    for p in early:
        d = np.round(np.sqrt(((established - p) ** 2).sum(axis=1)), 9)
        out.append(min(zip(d, names))[1])
    return out


@pytest.mark.parametrize("shape", ["grid", "groups", "far apart", "equal"])
def test_skipping_cells_loses_no_neighbour(spark, shape):
    rng = np.random.default_rng(len(shape))
    draw = {"grid": lambda n: rng.integers(0, 6, (n, 3)).astype(float),
            "groups": lambda n: rng.integers(0, 5, (n, 1)) * 1e4 + rng.normal(size=(n, 6)),
            "far apart": lambda n: rng.normal(size=(n, 2)) ** 9,
            "equal": lambda n: np.ones((n, 2))}[shape]
    (_, early), e = points(spark, x := draw(150), "E"), x
    (names, established), r = points(spark, y := draw(900), "R"), y
    for blocks in ({}, {"cells": 3, "early_block": 11, "ref_block": 40}):
        got = dict(tuple(row) for row in matching.nearest_established(early, established, **blocks).collect())
        assert [got[k] for k in sorted(got)] == brute(e, r, names)


def test_share_of_compared_pairs_falls(spark, caplog):
    rng = np.random.default_rng(9)
    _, early = points(spark, rng.normal(size=(100, 3)), "E")
    shares = []
    for n in (300, 12_000):
        _, established = points(spark, rng.normal(size=(n, 3)), "R")
        with caplog.at_level(logging.INFO, "lifevalue.operators.matching"):
            matching.nearest_established(early, established).collect()
        shares.append(float(re.findall(r"compared ([\d.]+)%", caplog.text)[-1]))
    assert shares[1] < 0.5 * shares[0] < 50


def test_vectors_are_shuffled_once_for_the_comparison(spark, capsys):
    rng = np.random.default_rng(4)
    (_, early), (_, established) = points(spark, rng.normal(size=(50, 3)), "E"), points(spark, rng.normal(size=(400, 3)), "R")
    matching.nearest_established(early, established).explain()
    # Both sides of the comparison, and its candidates.
    assert capsys.readouterr().out.count("Exchange hashpartitioning(") == 3


def test_search_by_components_moves_short_vectors(spark):
    rng = np.random.default_rng(6)

    def features(n, prefix):
        rows = [Vectors.sparse(40, sorted(rng.choice(40, 3, replace=False).tolist()), rng.normal(size=3).tolist()) for _ in range(n)]
        rows[0] = Vectors.dense(rng.normal(size=40))
        return spark.createDataFrame([(f"{prefix}{i:03d}", v) for i, v in enumerate(rows)], ["customer_id", "features"])

    early, established = features(60, "E"), features(300, "R")
    e, r, k = matching.pca_project(early, established, 20)
    projection = matching.pca_fit(early, 20)
    assert projection.components.shape == (40, k)
    got = matching.nearest_established(early, established, projection=projection)
    assert sorted(got.collect()) == sorted(matching.nearest_established(e, r).collect())
    # Three values and their places instead of twenty components.
    sent = matching._packed(established, "customer_id", "features").select(F.size("v")).collect()
    assert sorted(n for n, in sent) == [6] * 299 + [80]


def write(spark, source, target, **changed):
    """Copy the extracts, passing those named in ``changed`` through a function."""
    for name in EXTRACTS:
        df = read_table(spark, source, name)
        changed.get(name, lambda x: x)(df).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_later_orders_change_actual_orders_only(spark, small_dir, tmp_path):
    past = lambda df: df.where(F.col("order_timestamp") < F.lit("2023-07-01").cast("timestamp_ntz"))
    known = write(spark, small_dir, tmp_path, staged_orders=past, order_lines=past)
    full = {r["customer_id"]: r for r in jobs.lookalike_backtest(spark, small_dir).collect()}
    old = {r["customer_id"]: r for r in jobs.lookalike_backtest(spark, known).collect()}
    assert full and full.keys() == old.keys()
    for name, r in full.items():
        assert r["similar_reference_customer_id"] == old[name]["similar_reference_customer_id"]
        for c in ("own_forecast", "borrowed_forecast"):
            assert r[c] == pytest.approx(old[name][c], rel=1e-9)
    assert {r["actual_orders"] for r in old.values()} == {0}
    assert any(r["actual_orders"] for r in full.values())


def least_squares(x, k, seed):
    """Summed squared distance to the centres that one start of plain k-means reaches."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(50):
        gaps = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        near = gaps.argmin(axis=1)
        centres = np.array([x[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(k)])
    return gaps.min(axis=1).sum()


def test_cluster_forecast(spark, small_dir):
    rows = jobs.cluster_value_forecast(spark, small_dir).collect()
    assert len(rows) == jobs.split_cohorts(spark, small_dir).count() == len({r["customer_id"] for r in rows})
    own = {r["CustomerID"]: r["Total_CLV_20yr"] for r in jobs.clean_order_segments(spark, small_dir).collect()}
    old = [r for r in rows if r["cohort"] == "established"]
    for r in rows:
        assert r["own_value"] == pytest.approx(own.get(r["customer_id"]))
        members = [m["own_value"] for m in old if m["cluster"] == r["cluster"] and m["own_value"] is not None]
        assert r["cluster_value"] == pytest.approx(np.mean(members))

    matrix = jobs.feature_matrix(spark, small_dir).select("customer_id", vector_to_array("features").alias("v")).collect()
    vectors = {r["customer_id"]: np.array(r["v"]) for r in matrix}
    x, cluster = np.array([vectors[r["customer_id"]] for r in old]), np.array([r["cluster"] for r in old])
    centres = {c: x[cluster == c].mean(axis=0) for c in set(cluster)}
    assert len(centres) <= 5
    for cohort in ("early", "established"):
        mine = [r for r in rows if r["cohort"] == cohort]
        nearest = [min(centres, key=lambda c: ((vectors[r["customer_id"]] - centres[c]) ** 2).sum()) for r in mine]
        assert sum(r["cluster"] == c for r, c in zip(mine, nearest)) >= 0.9 * len(mine)
    reached = sum(((x[cluster == c] - m) ** 2).sum() for c, m in centres.items())
    assert reached <= 1.5 * min(least_squares(x, 5, s) for s in range(10))


def test_no_new_customer_with_a_profile(spark, small_dir, tmp_path):
    """Without a new customer that could be compared, look-alike jobs have defined results."""
    new = pipelines.early_customer_ids(read_table(spark, small_dir, "staged_orders"))
    folder = write(spark, small_dir, tmp_path, member_profiles=lambda df: df.join(new, "customer_id", "left_anti"))
    augmented = jobs.lookalike_orders(spark, folder)
    assert augmented.columns == jobs.lookalike_orders(spark, small_dir).columns
    assert augmented.where("is_borrowed").count() == 0
    assert augmented.count() == jobs.clean_orders(spark, folder).count()
    assert {r["cohort"] for r in jobs.kmeans_lookalike_pairs(spark, folder).collect()} == {"established"}
    assert {r["cohort"] for r in jobs.pca_project(spark, folder).collect()} == {"established"}
    assert jobs.assign_clusters(spark, folder).count() == 0
    assert {r["cohort"] for r in jobs.ward_lookalike_pairs(spark, folder).collect()} == {"established"}


def test_no_customer_at_all(spark, small_dir, tmp_path):
    folder = write(spark, small_dir, tmp_path, member_profiles=lambda df: df.limit(0))
    for job in (jobs.kmeans_clusters, jobs.ward_clusters, jobs.assign_clusters, jobs.pca_project, jobs.lookalike_backtest):
        assert job(spark, folder).count() == 0
    assert jobs.lookalike_orders(spark, folder).where("is_borrowed").count() == 0
