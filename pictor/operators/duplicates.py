"""Duplicate audits over decoded image files.

Input is a described file table (see ``pictor.sources.images.describe_files``)
restricted to decodable files: ``file_path``, ``class_name``, ``height``, ``width``,
``n_channels`` and ``data``.  Content equality means equal sizes, channel count and
pixel bytes; it is tested through a SHA-256 digest so that only 32-byte keys shuffle.

The original of a content group is the member with the smallest ``file_path``
(bytewise).  Groups are found with a partial (map-side) aggregation, so a group that
holds a large share of all files is combined before the shuffle; pairing members with
their original is a join on the content key, which adaptive execution splits when one
key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictor.functions.paths import file_uri, normalise_path
from pictor.session import materialize
from pictor.sources.images import content_key

SCOPES = ("cross_class", "all")


def keyed_files(files: DataFrame, store: bool = True) -> DataFrame:
    """``file_path``, ``class_name`` and the content ``key`` of each decodable file.

    The pixels are read and hashed once; with ``store`` the narrow result is written to
    the shared checkpoint folder, because the audit reads it from two branches.
    """
    keyed = files.select("file_path", "class_name", content_key().alias("key"))
    return materialize(keyed) if store else keyed


def content_originals(keyed: DataFrame) -> DataFrame:
    """One row per content held by two or more files: ``key``, ``orig`` and ``n_members``."""
    return (keyed.groupBy("key")
            .agg(F.min(F.struct("file_path", "class_name")).alias("orig"),
                 F.count(F.lit(1)).alias("n_members"))
            .where(F.col("n_members") > 1))


def find_duplicates(files: DataFrame, scope: str = "cross_class",
                    keyed: DataFrame | None = None) -> DataFrame:
    """Pairs each copy with the first file of identical content.

    ``scope="all"`` reports every member other than the original; ``"cross_class"``
    (the default) only members filed under a class other than the original's.
    ``keyed`` may pass the output of ``keyed_files`` when it is already computed.
    Columns: dup_path, dup_class, orig_path, orig_class, same_class.
    """
    if scope not in SCOPES:
        raise ValueError(f"unknown scope {scope!r}; expected one of {SCOPES}")
    keyed = keyed if keyed is not None else keyed_files(files)
    pairs = (keyed.join(content_originals(keyed), "key")
             .where(F.col("file_path") != F.col("orig.file_path"))
             .select(F.col("file_path").alias("dup_path"),
                     F.col("class_name").alias("dup_class"),
                     F.col("orig.file_path").alias("orig_path"),
                     F.col("orig.class_name").alias("orig_class"))
             .withColumn("same_class", F.col("dup_class").eqNullSafe(F.col("orig_class"))))
    if scope == "cross_class":
        pairs = pairs.where(~F.col("same_class"))
    return pairs


def duplicates_per_class(pairs: DataFrame) -> DataFrame:
    """Copies counted by the class they are filed under, ordered by class; zeros absent."""
    return (pairs.groupBy(F.col("dup_class").alias("class_name"))
            .agg(F.count(F.lit(1)).alias("n_copies"))
            .orderBy("class_name"))


def duplicate_summary(files: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row: classes and images scanned, copies found, classes holding copies.

    Both inputs are stacked into one narrow table and reduced by one aggregation.
    """
    stacked = (files.select(F.lit("file").alias("kind"), F.col("class_name").alias("cls"))
               .unionByName(pairs.select(F.lit("copy").alias("kind"),
                                         F.col("dup_class").alias("cls"))))
    is_file = F.col("kind") == "file"
    is_copy = F.col("kind") == "copy"
    return stacked.agg(
        F.count_distinct(F.when(is_file, F.col("cls"))).alias("n_classes"),
        F.count_if(is_file).alias("n_images"),
        F.count_if(is_copy).alias("n_copies"),
        F.count_distinct(F.when(is_copy, F.col("cls"))).alias("n_classes_with_copies"),
    )


def remove_duplicates(manifest: DataFrame, pairs: DataFrame, root_uri: str,
                      root: str = "train") -> DataFrame:
    """The manifest without rows whose file is a reported copy; deletes no files.

    A row matches a copy when ``<root_uri>/<root>/<normalised image_path>`` equals its
    ``dup_path``.  Rows without a file are kept.
    """
    copies = pairs.select(F.col("dup_path").alias("_uri")).distinct()
    keyed = manifest.withColumn("_uri", file_uri(root_uri, root, normalise_path(F.col("image_path"))))
    return keyed.join(copies, "_uri", "left_anti").drop("_uri")


def cross_root_matches(probe: DataFrame, reference: DataFrame) -> DataFrame:
    """For each probe file, the smallest reference file with equal content and the count.

    Used to find test images identical to a training image (label leakage).
    Columns: probe_path, ref_path, ref_class, n_matches.
    """
    ref = (keyed_files(reference, store=False).groupBy("key")
           .agg(F.min(F.struct("file_path", "class_name")).alias("first"),
                F.count(F.lit(1)).alias("n_matches")))
    return (keyed_files(probe, store=False).join(ref, "key")
            .select(F.col("file_path").alias("probe_path"),
                    F.col("first.file_path").alias("ref_path"),
                    F.col("first.class_name").alias("ref_class"),
                    "n_matches"))


def approx_distinct_contents(files: DataFrame, method: str = "digest",
                             rsd: float = 0.005) -> DataFrame:
    """Per class: files and the number of distinct contents (capped at the file count).

    ``method="digest"`` (the default) deduplicates (class, content digest) pairs in a
    two-level aggregation: only a 32-byte digest per file is shuffled, which is small
    next to reading the pixels, and the count is exact.  ``method="sketch"`` merges
    HyperLogLog++ sketches with relative error ``rsd`` instead, in constant memory
    per class and partition.
    """
    if method == "sketch":
        counted = files.groupBy("class_name").agg(
            F.count(F.lit(1)).alias("n_files"),
            F.approx_count_distinct(content_key(), rsd).alias("_est"))
    elif method == "digest":
        per_content = files.groupBy("class_name", content_key().alias("key")).agg(
            F.count(F.lit(1)).alias("_copies"))
        counted = per_content.groupBy("class_name").agg(
            F.sum("_copies").alias("n_files"), F.count(F.lit(1)).alias("_est"))
    else:
        raise ValueError(f"unknown method {method!r}; expected 'digest' or 'sketch'")
    return counted.select("class_name", F.col("n_files").cast("long").alias("n_files"),
                          F.least(F.col("_est"), F.col("n_files")).cast("long")
                          .alias("distinct_est"))
