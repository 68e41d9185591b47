"""Building the training set from CSV manifests to folds, and following its changes."""

import csv
import glob
import io
from collections import Counter, defaultdict

import numpy as np
import pytest

from pictor.plans import training_set
from pictor.sources import csv_records

SCHEMA = "sample_id long, target int"
# Made-up texts that CSV readers often change.
TEXTS = ["plain.png", " outer space ", 'a "quoted" word', "comma, here", "line\nbreak", "two\n\n\"lines\"\n", "back\\slash",
         "crlf\r\nbreak", "\\", '"', "é漢字", "#hash", "null", "NaN", "-", "'", "a\tb"]


def written(path, rows, end="\n", header=("target", "image_path", "class_name")):
    text = io.StringIO()
    writer = csv.writer(text, lineterminator=end)
    writer.writerow(header)
    writer.writerows(rows)
    path.write_bytes(text.getvalue().encode())
    return str(path)


@pytest.mark.parametrize("size", ["17", "64", "1000", "128m"])
def test_csv_records_do_not_depend_on_splits(spark, tmp_path, size):
    rows = [(i % 7 or None, TEXTS[i % len(TEXTS)], TEXTS[i * 5 % len(TEXTS)] if i % 3 else None) for i in range(90)]
    train = written(tmp_path / "train.csv", rows)
    test = written(tmp_path / "test.csv", [row[1:2] + row[:1] for row in rows], "\r\n", ("image_path", "target"))
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = csv_records.import_manifests(spark, train, test).orderBy("manifest", "line").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [tuple(r) for r in got] == [("test", i, None, row[1], None) for i, row in enumerate(rows)] + [
        ("train", i, row[2], row[1], row[0]) for i, row in enumerate(rows)]


def test_csv_without_its_columns_is_an_error(spark, tmp_path):
    path = written(tmp_path / "a.csv", [("x", 1)], header=("path", "target"))
    with pytest.raises(ValueError, match="image_path"):
        csv_records.import_manifests(spark, path, path)
    only = written(tmp_path / "b.csv", [], header=("image_path", "target"))
    assert csv_records.import_manifests(spark, only, only).count() == 0


def test_training_set_keeps_or_drops_every_row(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(training_set, "run_dir", lambda spark, purpose: f"{tmp_path}/{purpose}")
    kept = training_set.training_set_build_job(spark, sf001).collect()
    dropped = spark.read.parquet(f"{tmp_path}/training_set/dropped").collect()
    manifest = spark.read.parquet(f"{sf001}/train_manifest.parquet").select("sample_id").collect()
    assert sorted(r["sample_id"] for r in kept + dropped) == sorted(r["sample_id"] for r in manifest)
    assert {"no_image", "copy"} <= {r["reason"] for r in dropped} and all(r["reason"] for r in dropped)
    assert len({r["image_path"] for r in kept}) == len(kept)
    for target in [None, *{r["target"] for r in kept}]:
        sizes = Counter({fold: 0 for fold in range(1, 6)})
        sizes.update(r["fold"] for r in kept if target in (None, r["target"]))
        assert max(sizes.values()) - min(sizes.values()) <= 1
    assert len(glob.glob(f"{tmp_path}/training_set/kept/fold=*")) == 5
    pictures = spark.read.parquet(f"{tmp_path}/training_set/kept").collect()
    assert sorted((r["sample_id"], r["fold"], len(r["rgb"])) for r in pictures) == sorted(
        (r["sample_id"], r["fold"], 3 * r["height"] * r["width"]) for r in kept)


def test_updates_move_samples_as_merged(spark):
    old = spark.createDataFrame([(i, i % 3) for i in range(40)], SCHEMA)
    nothing = training_set.fold_changes(old, old.limit(0)).collect()
    assert len(nothing) == 40 and all(r["fold_before"] == r["fold_after"] and not r["relabelled"] for r in nothing)
    # Made-up update: 0 loses its label, 1 gets another, 2 stays, 50 and 51 are new.
    update = spark.createDataFrame([(0, None), (1, 2), (2, 2), (50, 1), (51, 900)], SCHEMA)
    rows = {r["sample_id"]: r for r in training_set.fold_changes(old, update).collect()}
    assert rows[0]["fold_after"] == 0 != rows[0]["fold_before"] and rows[50]["fold_before"] == 0 and 51 not in rows
    assert [i for i, r in rows.items() if r["relabelled"]] == [1]
    sizes = Counter(r["fold_after"] for r in rows.values() if r["fold_after"])
    assert sum(sizes.values()) == 40 and max(sizes.values()) - min(sizes.values()) <= 1


def test_copies_elsewhere_match_brute_force(spark):
    rng = np.random.default_rng(6)
    # A third of the rows show one very common picture.
    rows = {(int(s), int(m)): (int(t), int(p), "common" if c < 9 else str(c)) for s, m, t, p, c in zip(
        rng.integers(0, 150, 240), rng.integers(1, 6, 240), rng.integers(0, 4, 240), rng.integers(0, 4, 240),
        rng.integers(0, 90, 240) // rng.integers(1, 9, 240))}
    frame = spark.createDataFrame([(s, m, *rest) for (s, m), rest in rows.items()],
                                  "sample_id long, model_id int, target int, predicted int, content string")
    expected = defaultdict(lambda: [0, 0, 0, [], []])
    for (s, m), (t, p, c) in rows.items():
        copies = [t2 for (s2, m2), (t2, _, c2) in rows.items() if s2 != s and m2 != m and c2 == c]
        row = expected[m]
        row[0] += 1
        row[1] += t in copies
        row[2] += bool(copies) and t not in copies
        row[3].append(100 * (t == p))
        row[4] += [] if copies else [100 * (t == p)]
    for r in training_set.copy_leakage(frame).collect():
        n, same, other, every, alone = expected[r["model_id"]]
        assert (r["n"], r["n_same"], r["n_other"]) == (n, same, other)
        assert r["accuracy"] == pytest.approx(np.mean(every))
        assert r["accuracy_alone"] == (pytest.approx(np.mean(alone)) if alone else None)
    assert training_set.copy_leakage(frame.limit(0)).count() == 0
