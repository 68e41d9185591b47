"""Fitting linear softmax heads on stored features, one head per fold, in one pass per epoch.

The feature table is written once to the shared folder and cached; each epoch is one
Spark job.  Every partition computes, in one Arrow-batched numpy stage, the summed
gradients of all heads on its training rows and the loss and accuracy on its
validation rows.  Partition sums are added on the cluster (a two-level tree when
there are many partitions), so only model-sized arrays reach the driver, where the
AdamW step is taken.  Weights are broadcast per epoch, so lineage never grows.

Rows carry ``fold``; head h trains on rows whose fold differs from ``head_folds[h]``
and validates on rows whose fold equals it.  A plain fit is one head whose fold no
row has.  Rows marked ``augmented`` (extra training views) only ever train.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pictor.functions.logits import LOSSES
from pictor.session import ensure_workers_import, run_dir

SCHEDULES = ("constant", "cosine", "step")
ROWS_PER_PARTITION = 200_000
# Fewer rows than this aren't worth a task of their own.
ROWS_PER_TASK = 1_000
# Rows scored at a time, so that their logits stay in the processor's cache.
ROWS_PER_STEP = 256
DIRECT_COLLECT_LIMIT = 32


@dataclass
class HeadConfig:
    n_classes: int = 500
    dim: int = 64
    max_epochs: int = 100
    lr: float = 0.05
    weight_decay: float = 1e-4
    betas: tuple[float, float] = (0.9, 0.999)
    eps: float = 1e-8
    patience: int = 3
    min_delta: float = 0.001
    early_stop: bool = True
    checkpoint_every: int = 10
    keep_epochs: bool = False


@dataclass
class HeadResult:
    history: list[tuple] = field(default_factory=list)
    best: dict = field(default_factory=dict)
    stop_epoch: dict = field(default_factory=dict)
    weights: np.ndarray | None = None
    bias: np.ndarray | None = None
    best_weights: np.ndarray | None = None
    best_bias: np.ndarray | None = None
    epochs: list[tuple] = field(default_factory=list)
    checkpoint_path: str | None = None


def _features_matrix(column: pa.Array, dim: int) -> np.ndarray:
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(-1, dim)


def _log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def loss_and_gradient(name: str, logp: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's loss, and its gradient by the logits, from log-probabilities.

    The losses are those of ``pictor.functions.logits``; an unknown name is an error.  With r_c the
    loss's derivative by ln p_c, the gradient by logit j is r_j - p_j * sum(r).
    """
    row = np.arange(len(target))
    p, log_t = np.exp(logp), logp[row, target]
    rest = -np.expm1(log_t)
    if name == "asymmetric":
        others = np.maximum(1 - p, 1e-12)
        squared, log_others = p * p, np.log(others)
        fourth = squared * squared
        fourth[row, target] = 0
        loss = -rest * log_t - np.einsum("ij,ij->i", fourth, log_others)
        r = fourth * (p / others * (1 - p > 1e-12) - 4 * log_others)
        r[row, target] = p[row, target] * log_t - rest
        return loss, r - p * r.sum(axis=1, keepdims=True)
    if name == "cross_entropy":
        loss, r_t = -log_t, -np.ones(len(target))
    elif name == "focal":
        loss, r_t = -rest ** 2 * log_t, 2 * p[row, target] * rest * log_t - rest ** 2
    else:
        raise ValueError(f"unknown loss {name!r}; expected one of {LOSSES}")
    # Only the target's derivative is not zero.
    gradient = p * -r_t[:, None]
    gradient[row, target] += r_t
    return loss, gradient


def cross_entropy(z: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's cross-entropy and its gradient by the logits ``z``, which are overwritten by it."""
    row = np.arange(len(target))
    z -= z.max(axis=1, keepdims=True)
    loss = -z[row, target]
    np.exp(z, out=z)
    total = z.sum(axis=1)
    loss += np.log(total)
    z /= total[:, None]
    z[row, target] -= 1
    return loss, z


def rate_share(schedule: str, epoch: int) -> float:
    """The share of the starting learning rate in an epoch (from 0); an unknown name is an error."""
    if schedule == "constant":
        return 1.0
    if schedule == "cosine":
        return 0.001 + 0.999 * (1 + math.cos(math.pi * (epoch % 10) / 10)) / 2
    if schedule == "step":
        return 0.1 ** (epoch // 2)
    raise ValueError(f"unknown schedule {schedule!r}; expected one of {SCHEDULES}")


def partial_sums(rows: DataFrame, weights: np.ndarray, bias: np.ndarray, head_folds: Sequence[int],
                 active: Sequence[bool], losses: Sequence[str] | None = None) -> np.ndarray:
    """Sums over all rows of gradients and metrics for every head, as one flat vector.

    Heads that are not ``active`` are only validated: their gradients and training metrics are zero.
    """
    spark = rows.sparkSession
    ensure_workers_import(spark)
    k, c, d = weights.shape
    names = list(losses or ["cross_entropy"] * k)
    shared = spark.sparkContext.broadcast((weights, bias, list(head_folds), list(active)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, b, folds, act = shared.value
        sums_w, sums_b, metrics = np.zeros((k, c, d)), np.zeros((k, c)), np.zeros((k, 6))

        def score(h: int, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, list[float]]:
            z = x @ w[h].T
            z += b[h]
            correct = (np.argmax(z, axis=1) == y).sum()
            loss, gradient = (cross_entropy(z, y) if names[h] == "cross_entropy"
                              else loss_and_gradient(names[h], _log_softmax(z), y))
            return gradient, [loss.sum(), len(y), correct]

        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_STEP):
                batch = whole.slice(start, ROWS_PER_STEP)
                x = _features_matrix(batch.column("features"), d)
                y = batch.column("target").to_numpy(zero_copy_only=False).astype(np.int64)
                fold = batch.column("fold").to_numpy(zero_copy_only=False)
                augmented = (batch.column("augmented").to_numpy(zero_copy_only=False).astype(bool)
                             if "augmented" in batch.schema.names else np.zeros(len(y), bool))
                for h in range(k):
                    trains = fold != folds[h]
                    validates = ~trains & ~augmented
                    if act[h] and trains.any():
                        own = x[trains]
                        gradient, found = score(h, own, y[trains])
                        sums_w[h] += gradient.T @ own
                        sums_b[h] += gradient.sum(axis=0)
                        metrics[h, :3] += found
                    if validates.any():
                        metrics[h, 3:] += score(h, x[validates], y[validates])[1]
        sums = np.concatenate([sums_w.ravel(), sums_b.ravel(), metrics.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["v"])

    partials = rows.mapInArrow(run, "v binary")
    n_parts = rows.rdd.getNumPartitions()
    if n_parts > DIRECT_COLLECT_LIMIT:
        groups = int(math.ceil(math.sqrt(n_parts)))
        partials = (partials.groupBy((F.spark_partition_id() % groups).alias("_g"))
                    .agg(_sum_vectors("v").alias("v")).select("v"))
    total = np.zeros(k * c * d + k * c + 6 * k)
    for row in partials.collect():
        total += np.frombuffer(row["v"])
    shared.unpersist()
    return total


@F.pandas_udf(T.BinaryType())
def _sum_vectors(values: pd.Series) -> bytes:
    return sum(np.frombuffer(value) for value in values).tobytes()


def prepare_rows(rows: DataFrame, purpose: str = "head_rows") -> DataFrame:
    """Writes the training rows to the shared folder and returns them cached.

    The written copy cuts lineage and survives lost executors; the cache keeps the
    epochs fast.  Every core gets a partition if there are rows enough, and none holds many more
    than ``ROWS_PER_PARTITION`` rows.
    """
    spark = rows.sparkSession
    path = run_dir(spark, purpose)
    cols = ["sample_id", "target", "fold", "features"]
    if "augmented" in rows.columns:
        cols.append("augmented")
    rows.select(*cols).write.parquet(path)
    written = spark.read.parquet(path)
    n = written.count()
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION),
                min(spark.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_TASK)))
    return written.repartition(parts).cache()


def fit_heads(rows: DataFrame, head_folds: Sequence[int], config: HeadConfig,
              run_id: str | Sequence[str] = "run", checkpoint_path: str | None = None,
              losses: Sequence[str] | None = None, schedules: Sequence[str] | None = None) -> HeadResult:
    """Trains one linear softmax head per entry of ``head_folds`` with full-batch AdamW.

    Records per-epoch train and validation loss and accuracy, stops each head early
    (patience, min_delta, as a trainer's early-stopping callback does) when it has
    validation rows, keeps the weights of the last epoch that set a strictly lower
    validation loss, and appends every epoch's weights to ``checkpoint_path`` (or, with
    ``config.keep_epochs``, keeps them in ``epochs`` for the caller to choose from).

    ``losses``, ``schedules`` and ``run_id`` may differ by head, so heads with different recipes
    train in the same pass over the rows.
    """
    spark = rows.sparkSession
    k, c, d = len(head_folds), config.n_classes, config.dim
    run_ids = [run_id] * k if isinstance(run_id, str) else list(run_id)
    schedules = list(schedules or ["constant"] * k)
    for loss_name, schedule in zip(losses or [], schedules):
        loss_and_gradient(loss_name, np.zeros((0, 1)), np.zeros(0, int))
        rate_share(schedule, 0)
    w = np.zeros((k, c, d))
    b = np.zeros((k, c))
    m_w, v_w, m_b, v_b = (np.zeros_like(w), np.zeros_like(w), np.zeros_like(b), np.zeros_like(b))
    b1, b2 = config.betas
    res = HeadResult()
    active = [True] * k
    es_best = [None] * k
    es_count = [0] * k
    best_loss = [None] * k
    res.best_weights, res.best_bias = w.copy(), b.copy()
    pending: list[tuple] = []
    step = 0
    for t in range(config.max_epochs + 1):
        # Heads that have stopped take no further part.
        live = np.flatnonzero(active)
        sums = partial_sums(rows, w[live], b[live], [head_folds[h] for h in live], [t < config.max_epochs] * len(live),
                            losses and [losses[h] for h in live])
        at_w, at_b = len(live) * c * d, len(live) * c * (d + 1)
        grad_w, grad_b, metrics = np.zeros_like(w), np.zeros_like(b), np.zeros((k, 6))
        grad_w[live], grad_b[live] = sums[:at_w].reshape(-1, c, d), sums[at_w:at_b].reshape(-1, c)
        metrics[live] = sums[at_b:].reshape(-1, 6)
        if t >= 1:
            for h in range(k):
                val_n = metrics[h, 4]
                if val_n == 0:
                    continue
                loss = metrics[h, 3] / val_n
                acc = 100.0 * metrics[h, 5] / val_n
                res.history.append((run_ids[h], head_folds[h], t - 1, "val", loss, acc, int(val_n)))
                if checkpoint_path or config.keep_epochs:
                    snapshot = (run_ids[h], int(head_folds[h]), t - 1, float(loss),
                                w[h].copy(), b[h].copy())
                    if checkpoint_path:
                        pending.append(snapshot)
                    if config.keep_epochs:
                        res.epochs.append(snapshot)
                if not math.isnan(loss) and (best_loss[h] is None or loss < best_loss[h]):
                    best_loss[h] = loss
                    res.best[h] = (t - 1, loss, acc)
                    res.best_weights[h], res.best_bias[h] = w[h].copy(), b[h].copy()
                if config.early_stop and active[h]:
                    first = es_best[h] is None
                    improves = first or (not math.isnan(loss) and not math.isnan(es_best[h])
                                         and loss < es_best[h] - config.min_delta)
                    if improves:
                        es_best[h], es_count[h] = loss, 0
                    else:
                        es_count[h] += 1
                        if es_count[h] >= config.patience:
                            active[h] = False
                            res.stop_epoch[h] = t - 1
        if checkpoint_path and (len(pending) >= config.checkpoint_every * k or
                                (pending and (t == config.max_epochs or not any(active)))):
            _write_checkpoints(spark, pending, checkpoint_path)
            pending = []
        if t == config.max_epochs or not any(active):
            break
        step += 1
        for h in range(k):
            n_tr = metrics[h, 1]
            if not active[h] or n_tr == 0:
                continue
            res.history.append((run_ids[h], head_folds[h], t, "train", metrics[h, 0] / n_tr,
                                100.0 * metrics[h, 2] / n_tr, int(n_tr)))
            gw, gb = grad_w[h] / n_tr, grad_b[h] / n_tr
            lr = config.lr * rate_share(schedules[h], t)
            w[h] *= 1.0 - lr * config.weight_decay
            m_w[h] = b1 * m_w[h] + (1 - b1) * gw
            v_w[h] = b2 * v_w[h] + (1 - b2) * gw * gw
            m_b[h] = b1 * m_b[h] + (1 - b1) * gb
            v_b[h] = b2 * v_b[h] + (1 - b2) * gb * gb
            corr1, corr2 = 1 - b1 ** step, 1 - b2 ** step
            w[h] -= lr * (m_w[h] / corr1) / (np.sqrt(v_w[h] / corr2) + config.eps)
            b[h] -= lr * (m_b[h] / corr1) / (np.sqrt(v_b[h] / corr2) + config.eps)
    if pending and checkpoint_path:
        _write_checkpoints(spark, pending, checkpoint_path)
    res.weights, res.bias = w, b
    res.checkpoint_path = checkpoint_path
    return res


CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("fold", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()), T.StructField("val_loss", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("fold", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()), T.StructField("split", T.StringType()),
    T.StructField("loss", T.DoubleType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def checkpoint_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(run_id, fold, epoch, val_loss, weights matrix, bias vector) tuples as a DataFrame,
    converted through Arrow so that weight matrices are not built element by element."""
    return spark.createDataFrame(pa.table({
        "run_id": pa.array([r[0] for r in rows], pa.string()),
        "fold": pa.array([int(r[1]) for r in rows], pa.int32()),
        "epoch": pa.array([int(r[2]) for r in rows], pa.int32()),
        "val_loss": pa.array([float(r[3]) for r in rows], pa.float64()),
        "weights": pa.array([np.asarray(r[4], dtype=np.float64).tolist() for r in rows],
                            pa.list_(pa.list_(pa.float64()))),
        "bias": pa.array([np.asarray(r[5], dtype=np.float64).tolist() for r in rows],
                         pa.list_(pa.float64())),
    }), CHECKPOINT_SCHEMA)


def _write_checkpoints(spark: SparkSession, pending: list[tuple], path: str) -> None:
    from pictor.sources.checkpoints import write_checkpoints
    write_checkpoints(checkpoint_frame(spark, pending), path)


def history_frame(spark: SparkSession, result: HeadResult) -> DataFrame:
    rows = [(r[0], int(r[1]), int(r[2]), r[3], float(r[4]), float(r[5]), int(r[6]))
            for r in result.history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def predict_rows(rows: DataFrame, weights: np.ndarray, bias: np.ndarray,
                 head_of_row: str | None = None, head_folds: Sequence[int] = (0,)) -> DataFrame:
    """Scores rows with trained heads: sample_id, predicted, p_max (and the head's fold).

    With ``head_of_row`` each row is scored by the head whose fold equals that column
    (out-of-fold prediction); otherwise by the first head.
    """
    spark = rows.sparkSession
    ensure_workers_import(spark)
    dim = weights.shape[2]
    shared = spark.sparkContext.broadcast((weights, bias, list(head_folds)))
    schema = "sample_id long, fold int, predicted int, p_max double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, b, folds = shared.value
        lookup = {f: i for i, f in enumerate(folds)}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _features_matrix(batch.column("features"), dim)
            sid = batch.column("sample_id").to_numpy(zero_copy_only=False)
            if head_of_row:
                which = batch.column(head_of_row).to_numpy(zero_copy_only=False)
            else:
                which = np.full(len(sid), folds[0])
            pred = np.zeros(len(sid), np.int32)
            pmax = np.zeros(len(sid))
            for f, i in lookup.items():
                sel = which == f
                if sel.any():
                    logp = _log_softmax(x[sel] @ w[i].T + b[i])
                    pred[sel] = np.argmax(logp, axis=1)
                    pmax[sel] = np.exp(logp.max(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(sid, pa.int64()), pa.array(which.astype(np.int32)),
                 pa.array(pred), pa.array(pmax)],
                names=["sample_id", "fold", "predicted", "p_max"])

    cols = ["sample_id", "features"] + ([head_of_row] if head_of_row else [])
    return rows.select(*cols).mapInArrow(run, schema)


def nearest_class_mean_accuracy(train: np.ndarray, train_y: np.ndarray, val: np.ndarray,
                                val_y: np.ndarray) -> float:
    """Accuracy of the nearest class-mean rule (a baseline for tests)."""
    classes = np.unique(train_y)
    means = np.stack([train[train_y == c].mean(axis=0) for c in classes])
    dist = ((val[:, None, :] - means[None]) ** 2).sum(-1)
    return float((classes[dist.argmin(axis=1)] == val_y).mean()) if len(val_y) else 0.0
