"""Streaming history: upserting logged epochs and monitoring early stopping.

Both jobs correct for restarts: an epoch logged again later (with a later
``logged_at``) replaces its earlier values, even when it arrives after later epochs
or before the row it replaces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pictor.session import ensure_workers_import
from pictor.sources.history import HISTORY_KEY, SPLITS, with_normalised_split
from pictor.streaming.common import (latest_snapshot, read_log, snapshot_folder,
                                     start_batches, write_batch)

HISTORY_VALUES = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("fold", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()), T.StructField("split", T.StringType()),
    T.StructField("loss", T.DoubleType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("n", T.LongType()), T.StructField("logged_at", T.TimestampType()),
])


SNAPSHOT_EVERY = 10


def start_history_upsert(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                         available_now: bool = True,
                         snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Merges a stream of logged epochs into the history table at ``table``.

    Each micro-batch quarantines rows with an unknown split and writes the latest row
    per key it saw; the table's current content is ``history_table``.  After every
    ``snapshot_every`` batches the merged table is written as a snapshot, so a reader
    merges the latest snapshot with the batches after it instead of the whole log.
    Old batch folders are left in place for the owner's retention policy.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        norm = with_normalised_split(batch)
        write_batch(norm.where(~F.col("split").isin(*SPLITS) | F.col("split").isNull()),
                    quarantine, batch_id)
        good = norm.where(F.col("split").isin(*SPLITS))
        latest = (good.groupBy(*HISTORY_KEY)
                  .agg(F.max_by(F.struct("loss", "accuracy", "n", "logged_at"), "logged_at")
                       .alias("_v"))
                  .select(*HISTORY_KEY, "_v.loss", "_v.accuracy", "_v.n", "_v.logged_at"))
        write_batch(latest, table, batch_id)
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            merged = history_table(batch.sparkSession, table, through=batch_id)
            merged.write.mode("overwrite").parquet(snapshot_folder(table, batch_id))

    return start_batches(stream, handle, checkpoint, available_now)


def history_table(spark: SparkSession, table: str, through: int | None = None) -> DataFrame:
    """The merged history: per key the row with the latest logged_at over all batches
    (up to batch ``through`` when given), read as the latest snapshot plus later batches."""
    log = read_log(spark, table, HISTORY_VALUES)
    if through is not None:
        log = log.where(F.col("batch_id") <= through)
    covered = latest_snapshot(spark, table, through)
    if covered is not None:
        snapshot = (spark.read.schema(HISTORY_VALUES).parquet(snapshot_folder(table, covered))
                    .withColumn("batch_id", F.lit(covered).cast("long")))
        log = snapshot.unionByName(log.where(F.col("batch_id") > covered))
    return (log.groupBy(*HISTORY_KEY)
            .agg(F.max_by(F.struct("loss", "accuracy", "n", "logged_at"),
                          F.struct("logged_at", "batch_id")).alias("_v"))
            .select(*HISTORY_KEY, "_v.loss", "_v.accuracy", "_v.n", "_v.logged_at"))


STOP_OUTPUT = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("fold", T.IntegerType()),
    T.StructField("n_epochs", T.IntegerType()), T.StructField("stop_epoch", T.IntegerType()),
    T.StructField("best", T.DoubleType()),
])

STOP_STATE = T.StructType([
    T.StructField("epochs", T.ArrayType(T.IntegerType())),
    T.StructField("losses", T.ArrayType(T.DoubleType())),
    T.StructField("logged", T.ArrayType(T.LongType())),
])


def early_stop_walk(losses: list[float], patience: int = 3, min_delta: float = 0.001
                    ) -> tuple[int | None, float | None]:
    """(stop position or None, best) for losses in epoch order; see early_stop_epochs."""
    best, counter = None, 0
    for i, loss in enumerate(losses):
        if i == 0:
            best, counter = loss, 0
            continue
        if not np.isnan(loss) and not np.isnan(best) and loss < best - min_delta:
            best, counter = loss, 0
        else:
            counter += 1
            if counter >= patience:
                return i, best
    return None, best


def _monitor(patience: int, min_delta: float):
    def update(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState
               ) -> Iterator[pd.DataFrame]:
        latest: dict[int, tuple[int, float]] = {}
        if state.exists:
            epochs, losses, logged = state.get
            for e, l, t in zip(epochs, losses, logged):
                latest[int(e)] = (int(t), float(l))
        for pdf in rows:
            for e, l, t in zip(pdf["epoch"], pdf["loss"], pdf["logged_us"]):
                e, t = int(e), int(t)
                if e not in latest or t > latest[e][0]:
                    latest[e] = (t, float(l))
        order = sorted(latest)
        state.update(([int(e) for e in order], [latest[e][1] for e in order],
                      [latest[e][0] for e in order]))
        stop, best = early_stop_walk([latest[e][1] for e in order], patience, min_delta)
        yield pd.DataFrame({"run_id": [key[0]], "fold": [int(key[1])],
                            "n_epochs": [len(order)],
                            "stop_epoch": [order[stop] if stop is not None else None],
                            "best": [best]}).astype({"stop_epoch": "Int32"})
    return update


def start_early_stop_monitor(stream: DataFrame, out: str, checkpoint: str,
                             patience: int = 3, min_delta: float = 0.001,
                             available_now: bool = True,
                             snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keeps, per (run_id, fold), the latest loss of every validation epoch in state and
    re-evaluates early stopping whenever the run logs; updated rows are written per batch.

    State per key holds one entry per logged epoch, so it is bounded by the run length.
    After every ``snapshot_every`` batches the latest report per key is written as a
    snapshot, which ``early_stop_state`` merges with the batches after it.
    """
    ensure_workers_import(stream.sparkSession)
    val = (with_normalised_split(stream).where(F.col("split") == "val")
           .select("run_id", "fold", "epoch", "loss",
                   F.unix_micros("logged_at").alias("logged_us")))
    updates = val.groupBy("run_id", "fold").applyInPandasWithState(
        _monitor(patience, min_delta), STOP_OUTPUT, STOP_STATE, "update",
        GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            merged = early_stop_state(batch.sparkSession, out, through=batch_id)
            merged.write.mode("overwrite").parquet(snapshot_folder(out, batch_id))

    return start_batches(updates, handle, checkpoint, available_now, output_mode="update")


def early_stop_state(spark: SparkSession, out: str, through: int | None = None) -> DataFrame:
    """The latest reported stopping state per run and fold (up to batch ``through``
    when given), read as the latest snapshot plus later batches."""
    log = read_log(spark, out, STOP_OUTPUT)
    if through is not None:
        log = log.where(F.col("batch_id") <= through)
    covered = latest_snapshot(spark, out, through)
    if covered is not None:
        snapshot = (spark.read.schema(STOP_OUTPUT).parquet(snapshot_folder(out, covered))
                    .withColumn("batch_id", F.lit(covered).cast("long")))
        log = snapshot.unionByName(log.where(F.col("batch_id") > covered))
    return (log.groupBy("run_id", "fold")
            .agg(F.max_by(F.struct("n_epochs", "stop_epoch", "best"), "batch_id").alias("_v"))
            .select("run_id", "fold", "_v.n_epochs", "_v.stop_epoch", "_v.best"))
