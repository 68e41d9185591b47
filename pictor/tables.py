"""Loading the dataset tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "train_manifest",
    "test_manifest",
    "image_files",
    "model_scores",
    "epoch_history",
    "checkpoint_files",
    "feature_vectors",
    "aug_policy",
    "train_manifest_update",
    "backbone_weights",
    "head_weights",
)

# The folder URI under which the image files of the dataset were scanned; the class
# folder or test file name follows "<root>/".
IMAGE_ROOT_URI = "file:/data"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
