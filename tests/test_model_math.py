import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from stationwatch.operators.detection import contamination_threshold
from stationwatch.operators.forest import (
    PackedForest,
    anomaly_score_column,
    average_path_length,
    fit_isolation_forest,
)
from stationwatch.operators.scaling import fit_scaler

FEATS = ["a", "b", "c"]


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(float(v), 7.0, float(v)) for v in (1, 2, 3, 4)], "a double, b double, c double")
    out = {r.feature: r for r in fit_scaler(df, FEATS).collect()}
    assert out["a"].mean == pytest.approx(2.5)
    assert out["a"].scale == pytest.approx(1.118034, abs=1e-6)
    assert out["b"].scale == 1.0  # a constant feature scales by 1
    assert out["a"].n_rows == 4


def test_scaler_skips_rows_with_non_finite_readings(spark):
    rows = [(1.0, 1.0, 1.0), (3.0, 3.0, 3.0), (None, 2.0, 2.0), (float("nan"), 0.0, 0.0), (9.0, float("inf"), 1.0)]
    out = {r.feature: r for r in fit_scaler(spark.createDataFrame(rows, "a double, b double, c double"), FEATS).collect()}
    assert out["a"].mean == 2.0 and out["b"].mean == 2.0 and out["a"].n_rows == 2


def test_average_path_length():
    got = average_path_length(np.array([0, 1, 2, 3, 4, 256]))
    assert got[:3].tolist() == [0.0, 0.0, 1.0]
    assert got[3:] == pytest.approx([1.207392, 1.851656, 10.244771], abs=1e-6)


def _training_frame(spark, n=1500, outliers=()):
    rng = np.random.default_rng(5)
    x = rng.normal(0, 1, size=(n, 3))
    rows = [(f"s{i % 7}", i, *map(float, r)) for i, r in enumerate(x)]
    rows += [(f"planted{i}", 10_000 + i, *map(float, o)) for i, o in enumerate(outliers)]
    return spark.createDataFrame(rows, "station_id string, batch_id bigint, a double, b double, c double")


def _check_laws(nodes: pd.DataFrame, psi: int):
    roots = nodes[nodes.node_id == 0]
    assert (roots.node_size == psi).all()
    by_key = nodes.set_index(["tree_id", "node_id"])
    splits = nodes[nodes.feature.notna()]
    left = by_key.loc[list(zip(splits.tree_id, splits.left_child.astype(int)))].node_size.to_numpy()
    right = by_key.loc[list(zip(splits.tree_id, splits.right_child.astype(int)))].node_size.to_numpy()
    assert (left + right == splits.node_size.to_numpy()).all()
    assert (left > 0).all() and (right > 0).all()
    assert nodes.depth.max() <= int(np.ceil(np.log2(psi)))


def test_forest_laws_and_seeded_repeatability(spark):
    df = _training_frame(spark)
    forest, psi = fit_isolation_forest(df, FEATS, n_estimators=40, max_samples=64, seed=42)
    nodes = forest.toPandas()
    assert psi == 64 and nodes.tree_id.nunique() == 40
    _check_laws(nodes, psi)
    again, _ = fit_isolation_forest(df, FEATS, n_estimators=40, max_samples=64, seed=42)
    key = ["tree_id", "node_id"]
    pd.testing.assert_frame_equal(
        nodes.sort_values(key).reset_index(drop=True), again.toPandas().sort_values(key).reset_index(drop=True)
    )


def test_thresholds_lie_inside_the_node_range(spark):
    df = _training_frame(spark, n=200)
    forest, _ = fit_isolation_forest(df, FEATS, n_estimators=5, max_samples=256, seed=1)
    nodes = forest.toPandas()
    data = df.select(*FEATS).toPandas().to_numpy()
    # With fewer rows than max_samples every tree holds all rows: replay each split.
    for tree in range(5):
        t = nodes[nodes.tree_id == tree].set_index("node_id")
        stack = [(0, np.arange(len(data)))]
        while stack:
            node, idx = stack.pop()
            row = t.loc[node]
            assert row.node_size == len(idx)
            if pd.isna(row.feature):
                continue
            j = FEATS.index(row.feature)
            vals = data[idx, j]
            assert vals.min() <= row.threshold < vals.max()
            stack.append((int(row.left_child), idx[vals <= row.threshold]))
            stack.append((int(row.right_child), idx[vals > row.threshold]))


def test_identical_rows_score_one_half(spark):
    df = spark.createDataFrame([("s", i, 1.0, 2.0, 3.0) for i in range(30)], "station_id string, batch_id bigint, a double, b double, c double")
    forest, psi = fit_isolation_forest(df, FEATS, n_estimators=10, max_samples=256, seed=3)
    packed = PackedForest.from_nodes(forest.toPandas(), FEATS)
    scores = df.select(anomaly_score_column(spark, packed, psi, [F.col(f) for f in FEATS]).alias("s"))
    assert {round(r.s, 12) for r in scores.collect()} == {0.5}


def test_planted_outliers_rank_highest_and_non_finite_rows_get_null(spark):
    planted = [(8.0, 8.0, 8.0), (-9.0, 7.0, -8.0), (10.0, -10.0, 0.0)]
    df = _training_frame(spark, n=2000, outliers=planted)
    forest, psi = fit_isolation_forest(df, FEATS, n_estimators=100, max_samples=256, seed=42)
    packed = PackedForest.from_nodes(forest.toPandas(), FEATS)
    score = anomaly_score_column(spark, packed, psi, [F.col(f) for f in FEATS])
    top = df.withColumn("s", score).orderBy(F.desc("s")).limit(3).collect()
    assert {r.station_id for r in top} == {"planted0", "planted1", "planted2"}
    odd = spark.createDataFrame([(None, 1.0, 1.0), (float("nan"), 1.0, 1.0), (float("inf"), 0.0, 0.0)], "a double, b double, c double")
    assert [r.s for r in odd.select(score.alias("s")).collect()] == [None, None, None]


def test_packed_walk_matches_a_per_row_walk(spark):
    df = _training_frame(spark, n=500)
    forest, psi = fit_isolation_forest(df, FEATS, n_estimators=20, max_samples=128, seed=9)
    nodes = forest.toPandas()
    packed = PackedForest.from_nodes(nodes, FEATS)
    x = np.random.default_rng(1).normal(0, 2, size=(50, 3))
    expected = []
    for row in x:
        total = 0.0
        for _tree, t in nodes.groupby("tree_id"):
            t = t.set_index("node_id")
            node = 0
            while not pd.isna(t.loc[node].feature):
                r = t.loc[node]
                node = int(r.left_child) if row[FEATS.index(r.feature)] <= r.threshold else int(r.right_child)
            total += t.loc[node].depth + average_path_length(np.array([t.loc[node].node_size]))[0]
        expected.append(total / 20)
    assert packed.mean_path_length(x) == pytest.approx(expected)


def test_contamination_threshold_flags_the_expected_count(spark):
    values = np.random.default_rng(4).permutation(10_001) / 10_001.0
    df = spark.createDataFrame([(float(v),) for v in values], "anomaly_score double")
    threshold, n, flagged = contamination_threshold(df, 0.00125)
    assert n == 10_001
    assert flagged == int(np.ceil((n - 1) * 0.00125))
    assert threshold == pytest.approx(float(np.quantile(values, 1 - 0.00125)))
    assert contamination_threshold(df, "auto")[0] == 0.5


def test_incomplete_splits_are_leaves():
    # A made-up damaged tree: node 1 lost its threshold, node 2 points to a
    # child that does not exist, node 3 has children but no feature.
    nodes = pd.DataFrame(
        [
            (0, 0, 0, "a", 0.0, 1, 2, 8),
            (0, 1, 1, "b", None, 3, 4, 4),
            (0, 2, 1, "c", 0.5, 5, 9, 4),
            (0, 3, 2, None, 1.0, 6, 7, 2),
            (0, 4, 2, None, None, None, None, 2),
            (0, 5, 2, None, None, None, None, 2),
        ],
        columns=["tree_id", "node_id", "depth", "feature", "threshold", "left_child", "right_child", "node_size"],
    )
    packed = PackedForest.from_nodes(nodes, FEATS)
    x = np.array([[-1.0, 0.0, 0.0], [1.0, 0.0, 0.0]])
    # Row 0 goes left and stops at node 1 (depth 1, 4 rows); row 1 stops at node 2.
    assert packed.mean_path_length(x) == pytest.approx([1 + 1.851656, 1 + 1.851656], abs=1e-6)
