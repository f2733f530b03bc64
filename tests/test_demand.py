"""Demand clustering: fixed points, blob recovery, naming rule and small inputs."""

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from erpflow.operators import demand as dm
from erpflow.plans import jobs
from erpflow.plans import layers

MOVEMENT_SCHEMA = "product_id bigint, month date, txn_count bigint, total_qty double, avg_qty double, max_qty double, gap_days int"


def _movement(spark, rows):
    return spark.createDataFrame(rows, MOVEMENT_SCHEMA)


def assert_fixed_point(z_rows, labels, rel=1e-9):
    """Every row is nearest (within `rel`) to the mean of its own cluster."""
    x = np.array(z_rows, dtype=float)
    lab = np.array(labels)
    ids = sorted(set(lab.tolist()))
    centroids = {c: x[lab == c].mean(axis=0) for c in ids}
    for i, row in enumerate(x):
        own = np.sum((row - centroids[lab[i]]) ** 2)
        for c in ids:
            other = np.sum((row - centroids[c]) ** 2)
            assert other >= own - rel * max(1.0, own), f"row {i} closer to {c}"


def test_demand_clusters_is_a_fixed_point_on_real_movement(spark):
    src = data_dir("sf0.01")
    z = jobs.feature_zscores_job(spark, src)
    clusters = jobs.demand_clusters_job(spark, src)
    rows = z.join(clusters, ["product_id", "month"]).collect()
    assert len(rows) == z.count()
    labels = [r["cluster_id"] for r in rows]
    assert set(labels) <= {0, 1, 2} and len(set(labels)) == 3
    assert_fixed_point([[r[c] for c in dm.Z_FEATURES] for r in rows], labels)


def test_three_separated_blobs_are_recovered(spark):
    # Made-up product-months in three well separated demand patterns.
    rng = np.random.default_rng(3)
    rows = []
    month = dt.date(2024, 1, 1)
    for blob, (cnt, qty) in enumerate([(1, 2.0), (8, 40.0), (20, 300.0)]):
        for i in range(40):
            c = int(cnt + rng.integers(0, 2))
            q = float(qty + rng.normal(0, 0.5))
            rows.append((blob * 1000 + i, month, c, q * c, q, q * 1.1, 10))
    clusters = dm.demand_clusters(_movement(spark, rows)).collect()
    by_blob = {}
    for r in clusters:
        by_blob.setdefault(r["product_id"] // 1000, set()).add(r["cluster_id"])
    assert all(len(v) == 1 for v in by_blob.values())
    assert len({next(iter(v)) for v in by_blob.values()}) == 3


def test_identical_vectors_share_one_cluster(spark):
    month = dt.date(2024, 1, 1)
    rows = [(i, month, 2, 10.0, 5.0, 6.0, 3) for i in range(5)] + [(10 + i, month, 9, 90.0, 10.0, 12.0, 3) for i in range(4)]
    clusters = dm.demand_clusters(_movement(spark, rows)).collect()
    ids = {r["product_id"]: r["cluster_id"] for r in clusters}
    assert len({ids[i] for i in range(5)}) == 1
    assert len({ids[10 + i] for i in range(4)}) == 1
    assert len(set(ids.values())) == 2  # only two distinct vectors exist


def test_fewer_than_three_rows_get_no_cluster(spark):
    month = dt.date(2024, 1, 1)
    rows = [(1, month, 2, 10.0, 5.0, 6.0, 3), (2, month, 4, 1.0, 0.25, 0.5, 30)]
    clusters = dm.demand_clusters(_movement(spark, rows)).collect()
    assert {r["cluster_id"] for r in clusters} == {-1}


def test_segment_names_follow_the_profile_rule(spark):
    profile = spark.createDataFrame(
        [(0, 10, 10.0, 1.0, 2.0, 3.0), (1, 10, 5.0, 1.0, 20.0, 3.0), (2, 10, 1.0, 1.0, 100.0, 3.0)],
        "cluster_id int, rows bigint, mean_txn_count double, mean_total_qty double, mean_avg_qty double, mean_max_qty double",
    )
    names = {r["cluster_id"]: r["demand_segment"] for r in dm.demand_segments(profile).collect()}
    assert names == {0: "frequent_small", 1: "balanced_regular", 2: "rare_bulk"}
    flipped = spark.createDataFrame(
        [(0, 10, 1.0, 1.0, 2.0, 3.0), (1, 10, 5.0, 1.0, 20.0, 3.0), (2, 10, 10.0, 1.0, 100.0, 3.0)], profile.schema
    )
    assert {r["demand_segment"] for r in dm.demand_segments(flipped).collect()} == {"balanced_regular"}
    lone = spark.createDataFrame([(0, 3, 2.0, 1.0, 2.0, 3.0)], profile.schema)
    assert dm.demand_segments(lone).first()["demand_segment"] == "frequent_small"


def test_feature_zscores_have_mean_zero_and_unit_deviation(spark):
    z = jobs.feature_zscores_job(spark, data_dir("sf0.001"))
    stats = z.agg(*[F.avg(c).alias(f"m_{c}") for c in dm.Z_FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in dm.Z_FEATURES]).first()
    for c in dm.Z_FEATURES:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert math.isclose(stats[f"s_{c}"], 1.0, rel_tol=1e-9)


def test_constant_feature_gives_zero(spark):
    month = dt.date(2024, 1, 1)
    rows = [(i, month, 3, float(i), float(i), float(i), 3) for i in range(6)]
    z = dm.feature_zscores(_movement(spark, rows)).collect()
    assert {r["z_txn_count"] for r in z} == {0.0}


def test_scoring_uses_training_model_only(spark):
    src = data_dir("sf0.01")
    scored = jobs.demand_segment_scoring_job(spark, src).collect()
    assert scored and all(r["month"] >= dt.date(2026, 1, 1) for r in scored)
    movement = jobs.monthly_movement_job(spark, src)
    train = movement.where(F.col("month") < F.lit("2026-01-01").cast("date"))
    model = dm.fit_demand_model(train)
    assert model.centers and len(model.centers) == 3
    # The model fitted on the training rows is a fixed point there.
    train_scored = model.score(train).select("product_id", "month", "cluster_id")
    z = dm.feature_zscores(train, model.scaling).join(train_scored, ["product_id", "month"]).collect()
    assert_fixed_point([[r[c] for c in dm.Z_FEATURES] for r in z], [r["cluster_id"] for r in z])
    # Every scored row sits at its nearest training centroid, named by the training profile.
    later = movement.where(F.col("month") >= F.lit("2026-01-01").cast("date"))
    z_later = {(r["product_id"], r["month"]): [r[c] for c in dm.Z_FEATURES] for r in dm.feature_zscores(later, model.scaling).collect()}
    centers = np.array(model.centers)
    for r in scored:
        v = np.array(z_later[(r["product_id"], r["month"])])
        d = ((centers - v) ** 2).sum(axis=1)
        assert d[r["cluster_id"]] <= d.min() + 1e-9 * max(1.0, d.min())
        assert r["demand_segment"] == model.names[r["cluster_id"]]


def test_model_round_trips_through_storage(spark):
    model = dm.DemandModel(dm.Scaling(dm.FEATURES, [1.0, 2.0, 3.0, 4.0], [1.0, 0.0, 2.0, 1.0]), [[0.0] * 4, [1.0] * 4], {0: "rare_bulk", 1: "frequent_small"})
    path = tempfile.mkdtemp(prefix="model-") + "/model"
    model.save(spark, path)
    assert dm.DemandModel.load(spark, path) == model


def test_score_slow_moving_writes_sorted_table_and_rejects_empty_input(spark):
    out = tempfile.mkdtemp(prefix="scored-")
    movement = jobs.monthly_movement_job(spark, data_dir("sf0.001"))
    scored = layers.score_slow_moving(spark, movement, out)
    assert scored.columns == layers.SCORED_COLUMNS
    assert scored.count() == movement.count()
    keys = [(r["month"], r["product_id"]) for r in spark.read.parquet(f"{out}/slow_moving").collect()]
    assert keys == sorted(keys)
    before = spark.read.parquet(f"{out}/slow_moving").count()
    with pytest.raises(ValueError):
        layers.score_slow_moving(spark, movement.limit(0), out)
    assert spark.read.parquet(f"{out}/slow_moving").count() == before


def test_small_input_scores_unknown_segment(spark):
    out = tempfile.mkdtemp(prefix="scored-")
    month = dt.date(2024, 1, 1)
    rows = [(1, month, 2, 7.0, 3.5, 4.0, 30), (2, month, 1, 50.0, 50.0, 50.0, 30)]
    scored = layers.score_slow_moving(spark, _movement(spark, rows), out).collect()
    assert {(r["cluster_id"], r["demand_segment"]) for r in scored} == {(-1, "unknown")}
    assert {r["product_id"]: r["reason"] for r in scored} == {1: "recency_and_qty", 2: "recency"}
