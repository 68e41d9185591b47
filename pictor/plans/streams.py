"""Streaming queries run to completion over a table folder.

Each query reads its table as a file stream (new files in ``<folder>/<name>/`` are
picked up as they arrive; a single ``<name>.parquet`` file is one micro-batch), runs
until the available input is processed, and returns the job's current result.
Checkpoints and outputs live under a fresh folder of the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pictor.session import run_dir
from pictor.streaming import ensemble as ens
from pictor.streaming import history as sh
from pictor.streaming import ingest as si
from pictor.streaming.common import run_to_end, table_stream
from pictor.tables import IMAGE_ROOT_URI, read_table


def streaming_epoch_history_upsert(spark: SparkSession, folder: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """History table kept current from a stream of logged epochs."""
    out = run_dir(spark, "history_upsert")
    stream = table_stream(spark, folder, "epoch_history", max_files_per_trigger)
    run_to_end(sh.start_history_upsert(stream, f"{out}/history", f"{out}/quarantine",
                                       f"{out}/checkpoint"))
    return sh.history_table(spark, f"{out}/history")


def streaming_early_stop_monitor(spark: SparkSession, folder: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Early-stopping state per run and fold, followed as history is logged."""
    out = run_dir(spark, "early_stop_monitor")
    stream = table_stream(spark, folder, "epoch_history", max_files_per_trigger)
    run_to_end(sh.start_early_stop_monitor(stream, f"{out}/state", f"{out}/checkpoint"))
    return sh.early_stop_state(spark, f"{out}/state")


def streaming_manifest_ingest(spark: SparkSession, folder: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Labelled manifest rows validated as they arrive."""
    out = run_dir(spark, "manifest_ingest")
    stream = table_stream(spark, folder, "train_manifest", max_files_per_trigger)
    run_to_end(si.start_manifest_ingest(stream, f"{out}/manifest", f"{out}/checkpoint"))
    return si.manifest_state(spark, f"{out}/manifest")


def streaming_duplicate_watch(spark: SparkSession, folder: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Files whose content repeats an earlier arrival, reported as they arrive."""
    out = run_dir(spark, "duplicate_watch")
    stream = table_stream(spark, folder, "image_files", max_files_per_trigger)
    run_to_end(si.start_duplicate_watch(stream, IMAGE_ROOT_URI, f"{out}/watch",
                                        f"{out}/checkpoint"))
    return si.duplicate_watch_result(spark, f"{out}/watch")


def streaming_ensemble_predictions(spark: SparkSession, folder: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Each test image's ensembled class once all its scores have arrived."""
    out = run_dir(spark, "ensemble_stream")
    stream = table_stream(spark, folder, "model_scores", max_files_per_trigger)
    ids = read_table(spark, folder, "test_manifest").select("sample_id")
    run_to_end(ens.start_ensemble_stream(stream, ids, f"{out}/predictions", f"{out}/checkpoint"))
    return ens.ensemble_state(spark, f"{out}/predictions")


# Reference SQL (DuckDB).
STREAMING_DUPLICATE_WATCH_SQL = """
WITH f AS (
  SELECT file_path, modified, image.height AS h, image.width AS w, image.nChannels AS c,
         image.data AS d
  FROM image_files WHERE image IS NOT NULL AND image.width > 0
), g AS (
  SELECT *, arg_min(file_path, (modified, file_path)) OVER (PARTITION BY h, w, c, d) AS fp,
         min(modified) OVER (PARTITION BY h, w, c, d) AS fm
  FROM f
)
SELECT file_path AS dup_path, fp AS first_path, fm AS first_modified FROM g
WHERE file_path <> fp
"""
