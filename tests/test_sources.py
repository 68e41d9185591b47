"""Readers and writers: CSV manifests, checkpoints, prediction files, schema checks."""

from __future__ import annotations

import os

import pytest
from pictor.sources import manifests as man


def test_read_manifest_csv_keeps_extra_columns(spark, tmp_path):
    path = tmp_path / "train.csv"
    # made-up manifest rows, with odd paths
    path.write_text("image_path,target,note\n"
                    "k1/a.JPEG,3,x\n"
                    " .\\k1\\b.JPEG ,3,y\n"
                    "k2/c.JPEG,,z\n")
    df = man.read_manifest(spark, str(path), labelled=True)
    rows = df.orderBy("sample_id").collect()
    assert [r["sample_id"] for r in rows] == [0, 1, 2]
    assert rows[0]["note"] == "x" and rows[2]["target"] is None
    assert df.schema["target"].dataType.typeName() == "integer"
    normalised = man.normalise_test_manifest(df).orderBy("sample_id").collect()
    assert normalised[1]["image_path"] == "k1/b.JPEG"


def test_read_manifest_rejects_missing_columns(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("path,label\na,1\n")
    with pytest.raises(ValueError):
        man.read_manifest(spark, str(path), labelled=True)


def test_normalising_twice_changes_nothing(spark):
    df = spark.createDataFrame([(1, " K1 ", " ./k1\\x.JPEG ", 2)],
                               "sample_id long, class_name string, image_path string, target int")
    once = man.normalise_train_manifest(df)
    twice = man.normalise_train_manifest(once.drop("reason"))
    assert [tuple(r) for r in once.collect()] == [tuple(r) for r in twice.collect()]
    assert once.first()["image_path"] == "k1/x.JPEG" and once.first()["class_name"] == "k1"


def test_manifest_ids_follow_line_order_across_splits(spark, tmp_path):
    path = tmp_path / "big.csv"
    # made-up manifest lines, long enough to be read as many splits
    lines = ["image_path,target"] + [f"k{i % 13}/sketch_{i:05d}.JPEG,{i % 13}" for i in range(5000)]
    path.write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = man.read_manifest(spark, str(path), labelled=True)
        assert spark.read.option("header", "true").csv(str(path)).rdd.getNumPartitions() > 4
        rows = df.select("sample_id", "image_path").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    order = [p for _, p in sorted((r["sample_id"], r["image_path"]) for r in rows)]
    assert order == [line.split(",")[0] for line in lines[1:]]
    assert sorted(r["sample_id"] for r in rows) == list(range(5000))
