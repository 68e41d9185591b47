"""Manifests: reading, normalising and validating the rows that name image files.

A labelled manifest has ``sample_id``, ``class_name``, ``image_path`` and ``target``;
an unlabelled one ``sample_id`` and ``image_path``.  ``sample_id`` is the row identity
and follows the file's row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pictor.functions.paths import first_folder, normalise_class, normalise_path

N_CLASSES = 500

LABELLED_COLUMNS = {"sample_id": T.LongType(), "image_path": T.StringType(),
                    "target": T.IntegerType()}
UNLABELLED_COLUMNS = {"sample_id": T.LongType(), "image_path": T.StringType()}

REASON_NULL_TARGET = "null_target"
REASON_BAD_TARGET = "bad_target"
REASON_BAD_PATH = "bad_path"
REASON_REPEATED_PATH = "repeated_path"


def require_columns(df: DataFrame, required: dict[str, T.DataType]) -> DataFrame:
    """Checks that the required columns exist and casts them by name; extra columns pass.

    A missing column is an error.  Casting is strict, so a value of the wrong kind
    fails the job instead of silently becoming null.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"manifest lacks required columns {missing}; has {df.columns}")
    return df.select(*[F.col(c).cast(required[c]).alias(c) if c in required else F.col(c)
                       for c in df.columns])


def read_manifest(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Reads a headed CSV manifest, keeping extra columns.

    Without a ``sample_id`` column one is derived from the row's place in the file:
    file path, byte offset of its split, and position within the split, ranked in
    that order, so identities follow the file even when it is read in many splits.
    """
    raw = (spark.read.option("header", "true").option("mode", "FAILFAST").csv(path)
           .withColumn("_file", F.col("_metadata.file_path"))
           .withColumn("_start", F.col("_metadata.file_block_start"))
           .withColumn("_seq", F.monotonically_increasing_id()))
    if "sample_id" not in raw.columns:
        from pictor.operators.ranking import with_position
        raw = with_position(raw, ["_file", "_start", "_seq"], F.struct("_file", "_start"),
                            name="sample_id")
    raw = raw.drop("_file", "_start", "_seq")
    required = LABELLED_COLUMNS if labelled else UNLABELLED_COLUMNS
    return require_columns(raw, required)


def labelled_rows(manifest: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Rows whose target is a class index in 0..n_classes-1."""
    return manifest.where(F.col("target").between(0, n_classes - 1))


def _first_row_of_path(normalised: DataFrame) -> DataFrame:
    """Smallest sample_id per normalised path (a partial aggregation, then a join)."""
    return (normalised.where(F.col("image_path").isNotNull())
            .groupBy("image_path").agg(F.min("sample_id").alias("_first_id")))


def normalise_train_manifest(manifest: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """One row per manifest row: sample_id, class_name, image_path, target, reason.

    Paths are normalised (see ``normalise_path``) and class codes trimmed and
    lower-cased, falling back to the path's first folder.  ``reason`` is the first
    rule that applies: null_target, bad_target, bad_path (empty path, or a folder
    other than the class code), repeated_path (a smaller sample_id has the path);
    null for a clean row.
    """
    checked = require_columns(manifest, LABELLED_COLUMNS)
    path = normalise_path(F.col("image_path"))
    base = checked.select(
        "sample_id",
        F.coalesce(normalise_class(F.col("class_name")) if "class_name" in checked.columns
                   else F.lit(None).cast("string"), first_folder(path)).alias("class_name"),
        path.alias("image_path"),
        "target")
    firsts = _first_row_of_path(base)
    joined = base.join(firsts, "image_path", "left")
    tgt = F.col("target")
    path_col = F.col("image_path")
    bad_path = (path_col.isNull() | (path_col == "")
                | ~first_folder(path_col).eqNullSafe(F.col("class_name")))
    reason = (F.when(tgt.isNull(), F.lit(REASON_NULL_TARGET))
              .when(~tgt.between(0, n_classes - 1), F.lit(REASON_BAD_TARGET))
              .when(bad_path, F.lit(REASON_BAD_PATH))
              .when(F.col("sample_id") > F.col("_first_id"), F.lit(REASON_REPEATED_PATH)))
    return joined.select("sample_id", "class_name", "image_path", "target",
                         reason.alias("reason"))


def normalise_test_manifest(manifest: DataFrame) -> DataFrame:
    """One row per manifest row: sample_id, image_path (normalised) and reason.

    reason is bad_path for an empty path, repeated_path when a smaller sample_id has
    the same path, else null.
    """
    checked = require_columns(manifest, UNLABELLED_COLUMNS)
    base = checked.select("sample_id", normalise_path(F.col("image_path")).alias("image_path"))
    joined = base.join(_first_row_of_path(base), "image_path", "left")
    path_col = F.col("image_path")
    reason = (F.when(path_col.isNull() | (path_col == ""), F.lit(REASON_BAD_PATH))
              .when(F.col("sample_id") > F.col("_first_id"), F.lit(REASON_REPEATED_PATH)))
    return joined.select("sample_id", "image_path", reason.alias("reason"))


def clean_and_quarantine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits validated rows on ``reason``: (clean rows, quarantined rows with a reason)."""
    return rows.where(F.col("reason").isNull()), rows.where(F.col("reason").isNotNull())


def manifest_uri(root_uri: str, root: str | Column, path: Column) -> Column:
    """The scanned file URI a normalised manifest path should have."""
    root_col = F.lit(root) if isinstance(root, str) else root
    return F.concat(F.lit(root_uri.rstrip("/") + "/"), root_col, F.lit("/"), path)
