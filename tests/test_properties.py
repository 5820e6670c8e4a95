"""Properties of the operators that have no single SQL answer.  Inputs are made up for the tests."""

import glob
import math
import os
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lifevalue.operators import encoding, matching, value
from lifevalue.plans import jobs, pipelines
from lifevalue.sources import io
from lifevalue.sources.schemas import PREPARED_ORDERS, STAGED_ORDERS
from lifevalue.sources.tables import read_table
from lifevalue.streaming import jobs as stream_jobs


def _points(spark, n, d, seed, prefix, dup=0):
    rng = np.random.default_rng(seed)
    pts = np.round(rng.normal(size=(n, d)), 2)
    if dup:
        pts[:dup] = pts[0]
    return spark.createDataFrame([(f"{prefix}{i:04d}", [float(v) for v in p]) for i, p in enumerate(pts)],
                                 "customer_id string, features array<double>"), pts


def _brute(e, r, eids, rids):
    out = {}
    for i, p in enumerate(e):
        d = np.round(np.sqrt(((r - p) ** 2).sum(axis=1)), 9)
        best = min(zip(d, rids))
        out[eids[i]] = best[1]
    return out


@pytest.mark.parametrize("early_block,ref_block", [(1000, 1000), (7, 13)])
def test_nearest_equals_brute_force(spark, early_block, ref_block):
    early, e = _points(spark, 40, 3, 1, "E")
    ref, r = _points(spark, 120, 3, 2, "R", dup=10)
    got = {row[0]: row[1] for row in matching.nearest_established(early, ref, early_block=early_block,
                                                                   ref_block=ref_block).collect()}
    want = _brute(e, r, [f"E{i:04d}" for i in range(40)], [f"R{i:04d}" for i in range(120)])
    assert got == want


def test_approx_nearest_recall(spark):
    early, e = _points(spark, 200, 4, 3, "E")
    ref, r = _points(spark, 3000, 4, 4, "R")
    got = {row[0]: row[1] for row in matching.approx_nearest_established(early, ref, cells=20, probes=4).collect()}
    assert len(got) == 200
    rid = {f"R{i:04d}": i for i in range(3000)}
    good = 0
    for i, p in enumerate(e):
        d = np.sqrt(((r - p) ** 2).sum(axis=1))
        mine = d[rid[got[f"E{i:04d}"]]]
        good += mine <= 1.05 * d.min() + 1e-9
    assert good >= 0.9 * 200


def _plain_ward(pts, k):
    groups = [[i] for i in range(len(pts))]
    while len(groups) > k:
        best = None
        for a in range(len(groups)):
            for b in range(a + 1, len(groups)):
                ca, cb = pts[groups[a]].mean(axis=0), pts[groups[b]].mean(axis=0)
                na, nb = len(groups[a]), len(groups[b])
                cost = na * nb / (na + nb) * ((ca - cb) ** 2).sum()
                if best is None or cost < best[0] - 1e-12:
                    best = (cost, a, b)
        _, a, b = best
        groups[a] = groups[a] + groups[b]
        del groups[b]
    return sorted(sorted(g) for g in groups)


def test_pca_full_width_keeps_distances(spark):
    df, pts = _points(spark, 30, 4, 8, "C")
    vec = df.select("customer_id", array_to_vector("features").alias("features"))
    e, r, k = matching.pca_project(vec, vec, k=10)
    assert k == 4
    proj = np.array([row[0].toArray() for row in e.orderBy("customer_id").select("features").collect()])
    d0 = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(axis=2))
    d1 = np.sqrt(((proj[:, None] - proj[None]) ** 2).sum(axis=2))
    assert np.allclose(d0, d1, atol=1e-8)


def test_lookalike_chain_on_small_extract(spark, small_dir):
    clean, early, established = jobs.lookalike_inputs(spark, small_dir)
    assert early.count() and established.count()
    old = {r["customer_id"]: r["features"].toArray() for r in established.collect()}
    names = sorted(old)
    vectors = np.array([old[n] for n in names])
    matches = {r[0]: r[1] for r in matching.nearest_established(early, established).collect()}
    for row in early.collect():
        distance = np.sqrt(((vectors - row["features"].toArray()) ** 2).sum(axis=1))
        mine = np.sqrt(((old[matches[row["customer_id"]]] - row["features"].toArray()) ** 2).sum())
        assert mine <= distance.min() + 1e-6


def test_feature_matrix_vector(spark, small_dir):
    table = jobs.feature_table(spark, small_dir)
    rows = encoding.feature_matrix(table).collect()
    assert len(rows) == table.count()
    hot = {}
    for r in encoding.one_hot_long(encoding.prepared_features(table)).where("value = 1").collect():
        hot[r["customer_id"]] = hot.get(r["customer_id"], 0) + 1
    for r in rows:
        indicators = r["features"].toArray()[11:]
        assert set(indicators) <= {0.0, 1.0}
        assert indicators.sum() == hot.get(r["customer_id"], 0)


def test_feature_matrix_with_many_levels(spark, small_dir, monkeypatch):
    """Levels too many for each task to hold give the same vectors."""
    table = jobs.feature_table(spark, small_dir)
    few = {tuple(r) for r in encoding.feature_matrix(table).collect()}
    monkeypatch.setattr(encoding, "SMALL_LEVELS", 0)
    assert few and {tuple(r) for r in encoding.feature_matrix(table).collect()} == few


def test_tier_changes_swap_with_dates(spark, small_dir):
    before, after = date(2024, 4, 1), date(2024, 7, 1)
    forth = {tuple(r) for r in jobs.segment_drift(spark, small_dir, before, after).collect()}
    back = {(c, b, a) for c, a, b in jobs.segment_drift(spark, small_dir, after, before).collect()}
    assert forth and forth == back
    assert jobs.segment_drift(spark, small_dir, after, after).isEmpty()


def test_forecast_backtest_counts_real_purchase_days(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/warehouse_orders.parquet")
    events = value.purchase_log(log)
    rows = jobs.purchase_forecast_backtest(spark, small_dir).collect()
    known = events.where("purchase_date <= '2023-06-30'").select("customer_id").distinct()
    days = events.where("purchase_date > '2023-06-30' AND purchase_date <= '2024-06-29'").select(
        "customer_id", "purchase_date").distinct().join(known, "customer_id").count()
    assert sum(r["customers"] for r in rows) == known.count()
    assert sum(r["actual_orders"] for r in rows) == days
    assert all(r["expected_orders"] >= 0 for r in rows)


def test_csv_roundtrip_keeps_awkward_text(spark, tmp_path):
    from decimal import Decimal
    rows = [(1, "A/1", datetime(2024, 1, 1, 9, 30, 1), date(2024, 1, 1), None, None),
            (2, 'has "quote", and comma', datetime(2024, 1, 2), date(2024, 1, 2), Decimal("5.10"), Decimal("1"))]
    df = spark.createDataFrame(rows, PREPARED_ORDERS)
    out = str(tmp_path / "orders")
    io.write_csv(df, out)
    io.write_csv(df, out)
    back = io.read_csv(spark, out, PREPARED_ORDERS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert back.columns == PREPARED_ORDERS.fieldNames()


def test_export_matches_never_overwrites(spark, tmp_path):
    m = spark.createDataFrame([("E/1", "R/2")], "early_customer_id string, similar_reference_customer_id string")
    first = io.export_matches(m, str(tmp_path), "nearest", datetime(2024, 1, 1, 12, 0, 0))
    io.export_matches(m.limit(0), str(tmp_path), "nearest", datetime(2024, 1, 2, 12, 0, 0))
    with pytest.raises(Exception):
        io.export_matches(m.limit(0), str(tmp_path), "nearest", datetime(2024, 1, 1, 12, 0, 0))
    assert first.endswith("matched_customers_nearest_20240101_120000")
    assert [tuple(r) for r in io.read_csv(spark, first, m.schema).collect()] == [("E/1", "R/2")]


def test_publish_twice_same_contents(spark, tmp_path):
    seg = spark.createDataFrame([("A", date(2024, 1, 1), 0.1, 5.0, "Premium")],
                                "CustomerID string, FirstPurchase date, ChurnProb double, Total_CLV_20yr double, "
                                "CLV_Segment string")
    other = io.publish_segments(seg, date(2024, 6, 30), base=str(tmp_path))
    loc = io.publish_segments(seg, date(2024, 7, 1), base=str(tmp_path))
    io.publish_segments(seg, date(2024, 7, 1), base=str(tmp_path))
    assert io.read_segment_table(spark, loc).count() == 1
    assert io.read_segment_table(spark, other).count() == 1
    assert loc.endswith("Customer_Segment_2024-07-01")


def test_stream_restart_loses_and_repeats_nothing(spark, tmp_path, small_dir):
    staged = spark.read.schema(STAGED_ORDERS).parquet(f"{small_dir}/staged_orders.parquet")
    cuts = staged.select(F.col("loaded_at").cast("timestamp").cast("long").alias("t")).approxQuantile("t", [0.25, 0.5, 0.75], 0.0)
    bounds = [None] + cuts + [None]
    src = tmp_path / "src"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def add_part(i):
        t = F.col("loaded_at").cast("timestamp").cast("long")
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (t > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (t <= bounds[i + 1])
        staged.where(cond).coalesce(1).write.parquet(str(src / f"part{i}"))
        for f in glob.glob(str(src / f"part{i}" / "*.parquet")):
            os.rename(f, str(src / f"load{i}.parquet"))

    for i in range(2):
        add_part(i)
    stream_jobs.run_prepared_orders(spark, str(src), out, ckpt, pattern="load*.parquet")
    for i in range(2, 4):
        add_part(i)
    stream_jobs.run_prepared_orders(spark, str(src), out, ckpt, pattern="load*.parquet")
    got = stream_jobs.read_prepared_orders(spark, out)
    want = staged.groupBy("order_id").agg(F.min("loaded_at").alias("first_loaded_at"))
    assert got.count() == want.count()
    assert got.select("order_id").distinct().count() == got.count()
    assert got.select("order_id", "first_loaded_at").exceptAll(want).count() == 0


def test_stream_summary_matches_batch_after_restart(spark, tmp_path, small_dir):
    wo = spark.read.parquet(f"{small_dir}/warehouse_orders.parquet")
    src, out, ckpt = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in (2, 0, 1):  # out of order
        wo.where(F.pmod(F.year("order_timestamp"), F.lit(3)) == part).coalesce(1).write.parquet(str(src / f"part{part}"))
        for f in glob.glob(str(src / f"part{part}" / "*.parquet")):
            os.rename(f, str(src / f"load{part}.parquet"))
        stream_jobs.run_customer_summary(spark, str(src), out, ckpt, pattern="load*.parquet")
    got = {r["customer_id"]: r for r in stream_jobs.read_customer_summary(spark, out).collect()}
    want = {r["customer_id"]: r for r in value.customer_summary(value.purchase_log(wo)).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g["first"], g["x"], g["t_x"], g["T_cal"]) == (w["first"], w["x"], w["t_x"], w["T_cal"])
        assert math.isclose(g["litt"], w["litt"], abs_tol=1e-9)
        assert math.isclose(g["sales_x"], w["sales_x"], rel_tol=1e-9, abs_tol=1e-6)


def test_plans_use_no_row_python_udf(spark, small_dir):
    plan = pipelines.clean_orders(*[read_table(spark, small_dir, t) for t in ("staged_orders", "enterprise_txns")])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    summary_plan = value.customer_summary(value.purchase_log(
        spark.read.parquet(f"{small_dir}/warehouse_orders.parquet")))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in summary_plan
    assert "SinglePartition" not in summary_plan


def test_approx_stage_counts_within_bound(spark, small_dir):
    exact = {r["stage_no"]: r for r in jobs.stage_counts(spark, small_dir).collect()}
    approx = {r["stage_no"]: r for r in jobs.approx_stage_counts(spark, small_dir).collect()}
    for k, e in exact.items():
        a = approx[k]
        assert (a["stage"], a["rows"]) == (e["stage"], e["rows"])
        assert abs(a["customers"] - e["customers"]) <= 0.05 * e["customers"]


def test_approx_value_segments_rank_bound(spark, small_dir):
    exact = {r["CustomerID"]: r for r in jobs.value_segments(spark, small_dir).collect()}
    approx = {r["CustomerID"]: r for r in jobs.approx_value_segments(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    values = sorted(r["Total_CLV_20yr"] for r in exact.values())
    n = len(values)
    for k, e in exact.items():
        assert approx[k]["Total_CLV_20yr"] == e["Total_CLV_20yr"]
    for tier, p in (("Premium", 0.9), ("High Value", 0.7), ("Medium Value", 0.5)):
        members = [r["Total_CLV_20yr"] for r in approx.values() if r["CLV_Segment"] == tier]
        if members:
            cut_rank = values.index(min(members))
            assert abs(cut_rank - (n - 1) * p) <= 0.01 * n + 1
