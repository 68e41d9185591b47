"""Small hand-checked cases for the formulas and tie rules."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pictor.operators import duplicates as dup
from pictor.operators import splits as sp
from pictor.sources.scores import scored_rows

LOGIT_CASES = [
    # logits, target, predicted, cross-entropy, focal, asymmetric
    ([2.0, 1.0, 0.0], 0, 0, 0.407606, 0.045678, 0.137463),
    ([0.0, 0.0, 0.0], 1, 0, 1.098612, 0.488272, 0.742420),
    ([1.0, 3.0, 3.0], 2, 1, 0.758624, 0.214458, 0.433737),
    ([1000.0, 999.0, 998.0], 2, 0, 2.407606, 1.993605, 2.406178),
    ([0.0, 2.0, 1.0], 1, 1, 0.407606, 0.045678, 0.137463),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, 1, 0, [float(x) for x in z], t) for i, (z, t, *_) in enumerate(LOGIT_CASES)]
    clean = spark.createDataFrame(rows, "sample_id long, model_id int, view_id int, "
                                        "logits array<float>, target int")
    return scored_rows(clean.drop("target"), clean.select("sample_id", "target"))


def _history(spark, losses, run="r"):
    return spark.createDataFrame([(run, 1, e, float(l)) for e, l in enumerate(losses)],
                                 "run_id string, fold int, epoch int, loss double")


DUP_FILES = [
    ("a/27.png", "a", b"X"), ("a/7.png", "a", b"X"), ("b/1.png", "b", b"X"),
    ("b/2.png", "b", b"X"), ("c/1.png", "c", b"X"), ("c/2.png", "c", b"Y"),
]


@pytest.fixture(scope="module")
def dup_files(spark):
    return spark.createDataFrame([(p, c, 1, 1, 1, d) for p, c, d in DUP_FILES],
                                 "file_path string, class_name string, height int, width int, "
                                 "n_channels int, data binary")


def test_duplicate_scopes(dup_files):
    cross = {r["dup_path"]: r["orig_path"] for r in dup.find_duplicates(dup_files).collect()}
    assert cross == {"b/1.png": "a/27.png", "b/2.png": "a/27.png", "c/1.png": "a/27.png"}
    every = {r["dup_path"] for r in dup.find_duplicates(dup_files, "all").collect()}
    assert every == {"a/7.png", "b/1.png", "b/2.png", "c/1.png"}
    with pytest.raises(ValueError):
        dup.find_duplicates(dup_files, "nearby")


def test_duplicate_counts_summary_and_removal(spark, dup_files):
    pairs = dup.find_duplicates(dup_files)
    per_class = [(r["class_name"], r["n_copies"]) for r in dup.duplicates_per_class(pairs).collect()]
    assert per_class == [("b", 2), ("c", 1)]
    summary = dup.duplicate_summary(dup_files, pairs).first()
    assert tuple(summary) == (3, 6, 3, 2)
    manifest = spark.createDataFrame([(i, p, 0) for i, (p, _, _) in enumerate(DUP_FILES)],
                                     "sample_id long, image_path string, target int")
    kept = dup.remove_duplicates(manifest, pairs.withColumn(
        "dup_path", F.concat(F.lit("file:/r/train/"), "dup_path")), "file:/r")
    assert kept.count() == 3
    again = dup.remove_duplicates(kept, pairs.withColumn(
        "dup_path", F.concat(F.lit("file:/r/train/"), "dup_path")), "file:/r")
    assert again.count() == 3


def test_holdout_quotas_by_largest_remainder(spark):
    rows = [(i, c) for c, n in ((0, 7), (1, 5), (2, 3)) for i in range(c * 100, c * 100 + n)]
    df = spark.createDataFrame(rows, "sample_id long, target int")
    out = sp.stratified_split(df, "target", 0.2, 42)
    quotas = {r["target"]: r["n"] for r in out.where("split = 'val'").groupBy("target").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert quotas == {0: 1, 1: 1, 2: 1}


def test_batches_keep_the_short_last_batch(spark):
    df = spark.range(3005).withColumnRenamed("id", "sample_id")
    out = sp.assign_batches(df, 256, 42, 0)
    sizes = sorted((r["batch_id"], r["n"]) for r in out.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n")).collect())
    assert len(sizes) == 12 and sizes[-1] == (11, 189)
    assert all(n == 256 for _, n in sizes[:-1])
    positions = sorted(r["position"] for r in out.select("position").collect())
    assert positions == list(range(3005))
    other_epoch = sp.assign_batches(df, 256, 42, 1)
    a = {r["sample_id"]: r["position"] for r in out.collect()}
    b = {r["sample_id"]: r["position"] for r in other_epoch.collect()}
    assert a != b


def test_folds_balanced_and_independent_of_partitioning(spark):
    rng = np.random.default_rng(0)
    # made-up labels: one class holds a large share of the rows
    labels = np.where(rng.random(2000) < 0.3, 0, rng.integers(1, 40, 2000))
    df = spark.createDataFrame([(int(i), int(t)) for i, t in enumerate(labels)],
                               "sample_id long, target int")
    a = sp.stratified_kfold(df, "target", 5, 42)
    b = sp.stratified_kfold(df.repartition(13), "target", 5, 42)
    assert {tuple(r) for r in a.collect()} == {tuple(r) for r in b.collect()}
    sizes = [r["n"] for r in a.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert max(sizes) - min(sizes) <= 1
    spread = sp.fold_balance(a, "target", 5).agg(F.max("spread")).first()[0]
    assert spread <= 1


def test_id_positions_exact_across_many_buckets(spark):
    from pictor.operators.ranking import with_id_position
    df = spark.range(0, 20000).select((F.col("id") * 7 % 100003).alias("sample_id"),
                                      (F.col("id") % 3).alias("g"))
    out = with_id_position(df, "sample_id", "pos", within=["g"], rows_per_bucket=500)
    by_group = {}
    for r in out.collect():
        by_group.setdefault(r["g"], []).append((r["sample_id"], r["pos"]))
    for rows in by_group.values():
        assert [p for _, p in sorted(rows)] == list(range(len(rows)))


def test_positions_exact_when_offsets_are_too_large_to_broadcast(spark, monkeypatch):
    from pictor.operators import ranking
    monkeypatch.setattr(ranking, "MAX_BROADCAST_BUCKETS", 3)
    df = spark.range(0, 3000).withColumnRenamed("id", "sample_id")
    out = sp.assign_batches(df, 256, 42, 0)
    positions = sorted(r["position"] for r in out.select("position").collect())
    assert positions == list(range(3000))
    small = spark.range(10)
    assert ranking.bounded_broadcast(small, 5) is small
