"""Streaming ensemble: a test image's class as soon as all its scores have arrived."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pictor.session import ensure_workers_import
from pictor.sources.scores import unusable_reason
from pictor.streaming.common import read_log, start_batches, write_batch

OUTPUT = T.StructType([T.StructField("sample_id", T.LongType()),
                       T.StructField("predicted", T.IntegerType()),
                       T.StructField("score", T.DoubleType())])
STATE = T.StructType([
    T.StructField("slots", T.ArrayType(T.IntegerType())),
    T.StructField("scored", T.ArrayType(T.LongType())),
    T.StructField("probs", T.ArrayType(T.ArrayType(T.DoubleType()))),
])


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z.astype(np.float64) - z.max()
    e = np.exp(z)
    return e / e.sum()


def _vote(models: Sequence[int], steps: int):
    n_m, scale = len(models), (2.0 if steps > 0 else 1.0)
    model_index = {m: i for i, m in enumerate(models)}
    n_slots = n_m * (steps + 1)

    def update(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState
               ) -> Iterator[pd.DataFrame]:
        slots: dict[int, tuple[int, np.ndarray]] = {}
        if state.exists:
            s, t, p = state.get
            for slot, ts, probs in zip(s, t, p):
                slots[int(slot)] = (int(ts), np.asarray(probs, dtype=np.float64))
        changed = False
        for pdf in rows:
            for m, v, ts, z in zip(pdf["model_id"], pdf["view_id"], pdf["scored_us"],
                                   pdf["logits"]):
                slot = model_index[int(m)] * (steps + 1) + int(v)
                if slot not in slots or int(ts) > slots[slot][0]:
                    slots[slot] = (int(ts), _softmax(np.asarray(z)))
                    changed = True
        order = sorted(slots)
        state.update((order, [slots[s][0] for s in order],
                      [slots[s][1].tolist() for s in order]))
        if changed and len(slots) == n_slots:
            score = np.zeros_like(next(iter(slots.values()))[1])
            for slot, (_, p) in slots.items():
                view = slot % (steps + 1)
                weight = 1.0 if view == 0 else 1.0 / steps
                score += weight * p
            score /= n_m * scale
            pred = int(np.argmax(np.round(score, 9)))
            yield pd.DataFrame({"sample_id": [int(key[0])], "predicted": [pred],
                                "score": [float(score[pred])]})
    return update


def start_ensemble_stream(scores: DataFrame, test_ids: DataFrame, out: str, checkpoint: str,
                          models: Sequence[int] = (1, 2, 3, 4, 5), steps: int = 3,
                          available_now: bool = True) -> StreamingQuery:
    """Keeps, per test sample, the latest usable probability vector of each model and
    view; when all are present (and again whenever one is re-scored later) the sample's
    ensembled class is emitted.  State per sample is bounded by models x views.
    """
    ensure_workers_import(scores.sparkSession)
    usable = (scores.where(unusable_reason().isNull())
              .where(F.col("model_id").isin(*models) & F.col("view_id").between(0, steps))
              .join(test_ids, "sample_id", "left_semi")
              .select("sample_id", "model_id", "view_id",
                      F.unix_micros("scored_at").alias("scored_us"), "logits"))
    updates = usable.groupBy("sample_id").applyInPandasWithState(
        _vote(list(models), steps), OUTPUT, STATE, "update", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return start_batches(updates, handle, checkpoint, available_now, output_mode="update")


def ensemble_state(spark: SparkSession, out: str) -> DataFrame:
    log = read_log(spark, out, OUTPUT)
    return (log.groupBy("sample_id")
            .agg(F.max_by(F.struct("predicted", "score"), "batch_id").alias("_v"))
            .select("sample_id", "_v.predicted", "_v.score"))
