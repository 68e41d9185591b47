"""Duplicate audit queries over the image-file table.

Each function takes a session and the folder holding the dataset tables.  Training
files are the decodable files under ``<IMAGE_ROOT_URI>/train``; a file's class is the
folder after that root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.operators import duplicates as dup
from pictor.operators.near_duplicates import near_duplicates
from pictor.session import run_dir
from pictor.sources.images import decodable
from pictor.tables import IMAGE_ROOT_URI, read_table


def training_files(spark: SparkSession, folder: str) -> DataFrame:
    return decodable(read_table(spark, folder, "image_files"), IMAGE_ROOT_URI, "train")


def test_files(spark: SparkSession, folder: str) -> DataFrame:
    return decodable(read_table(spark, folder, "image_files"), IMAGE_ROOT_URI, "test")


def duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every training image paired with the first image of identical content."""
    return dup.find_duplicates(training_files(spark, folder), scope="all")


def cross_class_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies filed under a class other than their original's."""
    return dup.find_duplicates(training_files(spark, folder)).drop("same_class")


def duplicates_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-class copies counted by the class the copy is filed under."""
    return dup.duplicates_per_class(cross_class_copies(spark, folder))


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Classes and images scanned, copies found, classes holding copies."""
    files = training_files(spark, folder)
    keyed = dup.keyed_files(files)
    return dup.duplicate_summary(keyed, dup.find_duplicates(files, keyed=keyed))


def deduplicated_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The training manifest without rows whose image is a cross-class copy."""
    manifest = read_table(spark, folder, "train_manifest").select(
        "sample_id", "image_path", "target")
    return dup.remove_duplicates(manifest, cross_class_copies(spark, folder), IMAGE_ROOT_URI)


def duplicate_audit_job(spark: SparkSession, folder: str,
                        with_manifest: bool = True) -> DataFrame:
    """Audits training images for cross-class copies and writes the report.

    Writes, under a fresh folder of the shared working folder: ``pairs`` (one row
    per copy), ``per_class`` (copy counts by class, sorted, zeros omitted),
    ``summary`` (one row of totals) and, when ``with_manifest``, ``manifest``
    (the training manifest without copies).  No image file is deleted.  Returns the
    pairs as written.
    """
    out = run_dir(spark, "duplicate_audit")
    files = training_files(spark, folder)
    keyed = dup.keyed_files(files)
    pairs = dup.find_duplicates(files, keyed=keyed).drop("same_class")
    pairs.write.parquet(f"{out}/pairs")
    written = spark.read.parquet(f"{out}/pairs")
    dup.duplicates_per_class(written).coalesce(1).write.parquet(f"{out}/per_class")
    dup.duplicate_summary(keyed, written).write.parquet(f"{out}/summary")
    if with_manifest:
        manifest = read_table(spark, folder, "train_manifest").select(
            "sample_id", "image_path", "target")
        dup.remove_duplicates(manifest, written, IMAGE_ROOT_URI).write.parquet(f"{out}/manifest")
    return written


def train_test_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Test images whose content equals a training image's."""
    return dup.cross_root_matches(test_files(spark, folder), training_files(spark, folder)).select(
        F.col("probe_path").alias("test_path"), F.col("ref_path").alias("train_path"),
        F.col("ref_class").alias("train_class"), "n_matches")


def near_duplicate_images(spark: SparkSession, folder: str) -> DataFrame:
    """Training images that differ from another in at most 0.1% of their bytes."""
    return near_duplicates(training_files(spark, folder))


def approx_distinct_image_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct contents per class folder."""
    return dup.approx_distinct_contents(training_files(spark, folder))


# Reference SQL (DuckDB, tables as views) for the exact audit queries.
TRAINING_FILES_SQL = """
    SELECT file_path,
           split_part(substr(file_path, 18), '/', 1) AS cls,
           image.height AS h, image.width AS w, image.nChannels AS c, image.data AS d
    FROM image_files
    WHERE starts_with(file_path, 'file:/data/train/') AND image IS NOT NULL
      AND image.width > 0
"""

DUPLICATE_PAIRS_SQL = f"""
WITH f AS ({TRAINING_FILES_SQL}),
g AS (SELECT *, min(file_path) OVER (PARTITION BY h, w, c, d) AS orig_path FROM f)
SELECT g.file_path AS dup_path, g.cls AS dup_class, g.orig_path, o.cls AS orig_class,
       g.cls = o.cls AS same_class
FROM g JOIN f o ON o.file_path = g.orig_path
WHERE g.file_path <> g.orig_path
"""

CROSS_CLASS_COPIES_SQL = f"""
SELECT dup_path, dup_class, orig_path, orig_class
FROM ({DUPLICATE_PAIRS_SQL}) WHERE NOT same_class
"""

DUPLICATES_PER_CLASS_SQL = f"""
SELECT dup_class AS class_name, count(*) AS n_copies
FROM ({CROSS_CLASS_COPIES_SQL}) GROUP BY dup_class ORDER BY class_name
"""

DUPLICATE_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT cls) FROM ({TRAINING_FILES_SQL})) AS n_classes,
       (SELECT count(*) FROM ({TRAINING_FILES_SQL})) AS n_images,
       (SELECT count(*) FROM ({CROSS_CLASS_COPIES_SQL})) AS n_copies,
       (SELECT count(DISTINCT dup_class) FROM ({CROSS_CLASS_COPIES_SQL})) AS n_classes_with_copies
"""

DEDUPLICATED_MANIFEST_SQL = f"""
SELECT m.sample_id, m.image_path, m.target
FROM train_manifest m
WHERE NOT EXISTS (
  SELECT 1 FROM ({CROSS_CLASS_COPIES_SQL}) c
  WHERE c.dup_path = 'file:/data/train/' || regexp_replace(
      replace(regexp_replace(m.image_path, '^\\s+|\\s+$', '', 'g'), '\\', '/'), '^\\./', ''))
"""

TRAIN_TEST_LEAKAGE_SQL = f"""
WITH tr AS ({TRAINING_FILES_SQL}),
te AS (
  SELECT file_path, image.height AS h, image.width AS w, image.nChannels AS c,
         image.data AS d
  FROM image_files
  WHERE starts_with(file_path, 'file:/data/test/') AND image IS NOT NULL AND image.width > 0
)
SELECT te.file_path AS test_path, min(tr.file_path) AS train_path,
       arg_min(tr.cls, tr.file_path) AS train_class, count(*) AS n_matches
FROM te JOIN tr ON te.h = tr.h AND te.w = tr.w AND te.c = tr.c AND te.d = tr.d
GROUP BY te.file_path
"""
