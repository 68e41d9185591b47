"""Head training: gradients, and accuracy against the nearest class-mean rule."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pictor.operators import splits as sp
from pictor.operators import training as tr
from pictor.plans import training


def _matrix(rows):
    x = np.array([r["features"] for r in rows], dtype=float)
    y = np.array([r["target"] for r in rows])
    return x, y


def test_gradient_matches_finite_differences(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((12, 3))
    y = rng.integers(0, 4, 12)
    df = spark.createDataFrame([(i, int(t), -1, x[i].tolist()) for i, t in enumerate(y)],
                               "sample_id long, target int, fold int, features array<double>")
    w = rng.standard_normal((1, 4, 3)) * 0.1
    b = rng.standard_normal((1, 4)) * 0.1
    sums = tr.partial_sums(df, w, b, [0], [True])
    grad_w = sums[:12].reshape(4, 3)

    def total_loss(weights):
        z = x @ weights.T + b[0]
        z = z - z.max(axis=1, keepdims=True)
        logp = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
        return -logp[np.arange(12), y].sum()

    eps = 1e-6
    for c, d in [(0, 0), (2, 1), (3, 2)]:
        plus, minus = w[0].copy(), w[0].copy()
        plus[c, d] += eps
        minus[c, d] -= eps
        numeric = (total_loss(plus) - total_loss(minus)) / (2 * eps)
        assert grad_w[c, d] == pytest.approx(numeric, rel=1e-4, abs=1e-6)
    assert sums[12 + 4] == pytest.approx(total_loss(w[0]), rel=1e-9)


def test_cross_entropy_of_logits_matches_that_of_probabilities():
    rng = np.random.default_rng(6)
    z, y = rng.standard_normal((40, 7)) * 300, rng.integers(0, 7, 40)
    expected = tr.loss_and_gradient("cross_entropy", tr._log_softmax(z), y)
    for found, wanted in zip(tr.cross_entropy(z.copy(), y), expected):
        np.testing.assert_allclose(found, wanted, rtol=1e-12, atol=1e-12)


@pytest.fixture(scope="module")
def rows_sf01(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return folder, training.training_rows(spark, folder).collect()


def test_fit_linear_head_beats_class_means_on_training_rows(spark, rows_sf01):
    folder, rows = rows_sf01
    head = {r["target"]: r for r in training.fit_linear_head(spark, folder).collect()}
    x, y = _matrix(rows)
    assert set(head) == set(y.tolist())
    w = np.zeros((500, 64))
    b = np.full(500, -np.inf)
    for t, r in head.items():
        w[t], b[t] = r["weights"], r["bias"]
        assert np.isfinite(r["weights"]).all() and np.isfinite(r["bias"])
    accuracy = float(((x @ w.T + b).argmax(axis=1) == y).mean())
    baseline = tr.nearest_class_mean_accuracy(x, y, x, y)
    assert accuracy >= 0.9 * baseline


def test_cross_validation_beats_class_means_per_fold(spark, rows_sf01):
    folder, rows = rows_sf01
    out = {r["fold"]: r for r in training.cv_head_training_job(spark, folder).collect()}
    labelled = spark.createDataFrame([(r["sample_id"], r["target"]) for r in rows],
                                     "sample_id long, target int")
    folds_all = {r["sample_id"]: r["fold"] for r in training._folds(spark, folder).collect()}
    x, y = _matrix(rows)
    fold = np.array([folds_all[r["sample_id"]] for r in rows])
    assert sorted(out) == [1, 2, 3, 4, 5]
    for f, r in out.items():
        val = fold == f
        assert r["n_val"] == int(val.sum()) and r["n_train"] == int((~val).sum())
        assert np.isfinite(r["val_loss"])
        baseline = 100 * tr.nearest_class_mean_accuracy(x[~val], y[~val], x[val], y[val])
        assert r["val_accuracy"] >= 0.8 * baseline
    assert labelled.count() == len(rows)


def test_holdout_flow(spark, rows_sf01):
    folder, rows = rows_sf01
    predictions = training.holdout_baseline_job(spark, folder).orderBy("ID").collect()
    ids = [r["ID"] for r in predictions]
    assert ids == list(range(len(ids))) and ids
    assert all(0 <= r["target"] < 500 for r in predictions)
    # validation accuracy at the chosen epoch, against the class-mean rule on the split
    df = spark.createDataFrame([(r["sample_id"], r["target"], r["features"]) for r in rows],
                               "sample_id long, target int, features array<double>")
    split = sp.stratified_split(df.select("sample_id", "target"), "target", 0.2, 42)
    staged = df.join(split.select("sample_id", "split"), "sample_id").withColumn(
        "fold", F.when(F.col("split") == "val", 1).otherwise(0))
    result = tr.fit_heads(tr.prepare_rows(staged), [1], tr.HeadConfig(max_epochs=5,
                                                                       early_stop=False))
    epoch, loss, accuracy = result.best[0]
    parts = {r["sample_id"]: r["fold"] for r in staged.select("sample_id", "fold").collect()}
    x, y = _matrix(rows)
    val = np.array([parts[r["sample_id"]] == 1 for r in rows])
    baseline = 100 * tr.nearest_class_mean_accuracy(x[~val], y[~val], x[val], y[val])
    assert accuracy >= 0.8 * baseline
    assert len([h for h in result.history if h[3] == "val"]) == 5


def test_tree_summed_partials_match_direct_sums(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((400, 4))
    y = rng.integers(0, 3, 400)
    fold = rng.integers(1, 3, 400)
    df = spark.createDataFrame(
        [(i, int(t), int(f), x[i].tolist()) for i, (t, f) in enumerate(zip(y, fold))],
        "sample_id long, target int, fold int, features array<double>")
    w = rng.standard_normal((2, 3, 4)) * 0.1
    b = np.zeros((2, 3))
    few = tr.partial_sums(df.coalesce(1), w, b, [1, 2], [True, True])
    many_parts = df.repartition(tr.DIRECT_COLLECT_LIMIT + 8)
    assert many_parts.rdd.getNumPartitions() > tr.DIRECT_COLLECT_LIMIT
    many = tr.partial_sums(many_parts, w, b, [1, 2], [True, True])
    assert np.allclose(few, many, rtol=1e-9, atol=1e-9)


def test_training_rows_are_spread_over_the_cores(spark):
    rows = spark.range(4_000).select(F.col("id").alias("sample_id"), F.lit(0).alias("target"), F.lit(1).alias("fold"),
                                     F.array(F.lit(1.0)).alias("features"))
    prepared = tr.prepare_rows(rows)
    assert prepared.rdd.getNumPartitions() == min(4, spark.sparkContext.defaultParallelism)
    prepared.unpersist()


def test_stopped_heads_take_no_part_in_later_passes(spark, monkeypatch):
    rows = spark.createDataFrame([(i, i % 2, 1 + i % 4 // 2, [1.0 - i % 2 * 2]) for i in range(40)],
                                 "sample_id long, target int, fold int, features array<double>")
    passes, sums = [], tr.partial_sums
    monkeypatch.setattr(tr, "partial_sums", lambda *a: passes.append(len(a[3])) or sums(*a))
    config = tr.HeadConfig(n_classes=2, dim=1, max_epochs=12, patience=2)
    result = tr.fit_heads(rows, [1, 2], config, ["constant", "step"], schedules=["constant", "step"])
    assert passes[0] == 2 and passes[-1] == 1
    assert [h[2] for h in result.history if h[0] == "step" and h[3] == "val"] == list(range(result.stop_epoch[1] + 1))


@pytest.mark.parametrize("name", ["cross_entropy", "focal", "asymmetric"])
def test_loss_gradients_match_finite_differences(name):
    rng = np.random.default_rng(3)
    z, y, eps = rng.standard_normal((6, 5)), rng.integers(0, 5, 6), 1e-6
    found = tr.loss_and_gradient(name, tr._log_softmax(z), y)[1]
    for c in range(5):
        step = eps * (np.arange(5) == c)
        up, down = (tr.loss_and_gradient(name, tr._log_softmax(z + s), y)[0] for s in (step, -step))
        assert np.allclose(found[:, c], (up - down) / (2 * eps), rtol=1e-4, atol=1e-6)
