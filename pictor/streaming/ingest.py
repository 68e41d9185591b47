"""Streaming manifest validation and duplicate watching over arriving image files."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pictor.functions.paths import first_folder, normalise_class, normalise_path
from pictor.session import ensure_workers_import
from pictor.sources import manifests as man
from pictor.sources.images import decodable
from pictor.streaming.common import read_log, start_batches, write_batch

ROW_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()), T.StructField("class_name", T.StringType()),
    T.StructField("image_path", T.StringType()), T.StructField("target", T.IntegerType()),
    T.StructField("row_reason", T.StringType()),
])
FIRSTS_SCHEMA = T.StructType([T.StructField("image_path", T.StringType()),
                              T.StructField("first_id", T.LongType())])


def start_manifest_ingest(stream: DataFrame, out: str, checkpoint: str,
                          n_classes: int = 500, available_now: bool = True) -> StreamingQuery:
    """Validates labelled manifest rows as they arrive.

    Each batch appends its rows with the reasons that depend on the row alone
    (``rows``) and the smallest sample_id per path it saw (``paths``).  Whether a row
    repeats a path depends on every row with that path, including rows that arrive
    later with smaller ids, so it is decided when the table is read
    (``manifest_state``).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = man.require_columns(batch, man.LABELLED_COLUMNS)
        path = normalise_path(F.col("image_path"))
        rows = checked.select(
            "sample_id",
            F.coalesce(normalise_class(F.col("class_name")), first_folder(path)).alias("class_name"),
            path.alias("image_path"), "target")
        tgt, p = F.col("target"), F.col("image_path")
        bad_path = p.isNull() | (p == "") | ~first_folder(p).eqNullSafe(F.col("class_name"))
        reason = (F.when(tgt.isNull(), F.lit(man.REASON_NULL_TARGET))
                  .when(~tgt.between(0, n_classes - 1), F.lit(man.REASON_BAD_TARGET))
                  .when(bad_path, F.lit(man.REASON_BAD_PATH)))
        write_batch(rows.withColumn("row_reason", reason), f"{out}/rows", batch_id)
        write_batch(rows.where(p.isNotNull()).groupBy("image_path")
                    .agg(F.min("sample_id").alias("first_id")), f"{out}/paths", batch_id)

    return start_batches(stream, handle, checkpoint, available_now)


def manifest_state(spark: SparkSession, out: str) -> DataFrame:
    """Current validation of every row received: sample_id, class_name, image_path,
    target, reason (null when clean); clean and quarantined rows split on reason."""
    rows = read_log(spark, out + "/rows", ROW_SCHEMA).drop("batch_id").dropDuplicates(["sample_id"])
    firsts = (read_log(spark, out + "/paths", FIRSTS_SCHEMA).groupBy("image_path")
              .agg(F.min("first_id").alias("first_id")))
    joined = rows.join(firsts, "image_path", "left")
    reason = F.coalesce(F.col("row_reason"),
                        F.when(F.col("sample_id") > F.col("first_id"),
                               F.lit(man.REASON_REPEATED_PATH)))
    return joined.select("sample_id", "class_name", "image_path", "target", reason.alias("reason"))


DUP_SCHEMA = T.StructType([
    T.StructField("dup_path", T.StringType()), T.StructField("first_path", T.StringType()),
    T.StructField("first_modified", T.TimestampType()),
])
_WATCH_OUTPUT = T.StructType([
    T.StructField("dup_path", T.StringType()), T.StructField("first_path", T.StringType()),
    T.StructField("first_us", T.LongType()),
])
_WATCH_STATE = T.StructType([T.StructField("first_path", T.StringType()),
                             T.StructField("first_us", T.LongType())])


def _watch(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState
           ) -> Iterator[pd.DataFrame]:
    arrived = pd.concat(list(rows), ignore_index=True).sort_values(["modified_us", "file_path"])
    if state.exists:
        first_path, first_us = state.get
        repeats = arrived
    else:
        first_path = str(arrived["file_path"].iloc[0])
        first_us = int(arrived["modified_us"].iloc[0])
        state.update((first_path, first_us))
        repeats = arrived.iloc[1:]
    repeats = repeats[repeats["file_path"] != first_path]
    yield pd.DataFrame({"dup_path": repeats["file_path"].astype(str),
                        "first_path": first_path, "first_us": first_us})


def start_duplicate_watch(stream: DataFrame, root_uri: str, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Reports each arriving file whose content repeats an earlier arrival.

    Arrival order is the stream's order, and within a micro-batch (modified,
    file_path).  The first arrival of every content is kept in streaming state keyed
    by the content (sizes, channels, SHA-256 of the pixels), so each batch costs work
    in proportion to its own size; the state is checkpointed with the query.
    Repeats are written per batch (``duplicates``).
    """
    ensure_workers_import(stream.sparkSession)
    files = decodable(stream, root_uri).select(
        "file_path", F.unix_micros("modified").alias("modified_us"), "height", "width",
        "n_channels", F.sha2(F.col("data"), 256).alias("digest"))
    repeats = files.groupBy("height", "width", "n_channels", "digest").applyInPandasWithState(
        _watch, _WATCH_OUTPUT, _WATCH_STATE, "append", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("dup_path", "first_path",
                                 F.timestamp_micros("first_us").alias("first_modified")),
                    f"{out}/duplicates", batch_id)

    return start_batches(repeats, handle, checkpoint, available_now)


def duplicate_watch_result(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/duplicates", DUP_SCHEMA).drop("batch_id")
