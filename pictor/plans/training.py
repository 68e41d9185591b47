"""Head-training jobs on stored clean features: plain fit, five-fold CV, hold-out flow.

Training rows are labelled manifest rows joined to one usable view-0 feature row per
sample.  Every job writes what a trainer leaves behind (history, checkpoints,
predictions) under a fresh folder of the shared working folder.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pictor.functions.logits import LOSSES
from pictor.operators import history as hs
from pictor.operators import splits as sp
from pictor.operators import training as tr
from pictor.operators.ranking import with_id_position
from pictor.operators.scoring import attach_predictions
from pictor.plans.scoring import read_predictions, write_predictions
from pictor.session import run_dir
from pictor.sources.checkpoints import read_checkpoints
from pictor.sources.features import usable_features
from pictor.sources.history import val_history
from pictor.sources.manifests import labelled_rows
from pictor.tables import read_table

SEED = 42
K = 5
FOLDS = list(range(1, K + 1))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows with clean view-0 features: sample_id, target, features."""
    labelled = labelled_rows(read_table(spark, folder, "train_manifest")).select(
        "sample_id", "target")
    features = usable_features(read_table(spark, folder, "feature_vectors"))
    return labelled.join(features, "sample_id")


def _folds(spark: SparkSession, folder: str) -> DataFrame:
    labelled = labelled_rows(read_table(spark, folder, "train_manifest")).select(
        "sample_id", "target")
    return sp.stratified_kfold(labelled, "target", K, SEED).select("sample_id", "fold")


def fit_linear_head(spark: SparkSession, folder: str, epochs: int = 20) -> DataFrame:
    """Fits a 500-class linear softmax head on all clean labelled features.

    Writes the per-step training history and the final weights as a checkpoint;
    returns one row per class present: target, weights (64 values) and bias.
    """
    out = run_dir(spark, "fit_linear_head")
    rows = tr.prepare_rows(training_rows(spark, folder).withColumn("fold", F.lit(-1)))
    config = tr.HeadConfig(max_epochs=epochs, early_stop=False)
    result = tr.fit_heads(rows, [0], config, run_id="fit")
    tr.history_frame(spark, result).write.parquet(f"{out}/history")
    final = [("fit", 0, epochs - 1, float("nan"), result.weights[0], result.bias[0])]
    tr.checkpoint_frame(spark, final).write.partitionBy(
        "run_id", "fold").parquet(f"{out}/checkpoints")
    head = spark.createDataFrame(
        pa.table({"target": pa.array(np.arange(config.n_classes, dtype=np.int32)),
                  "weights": pa.array(result.weights[0].tolist(), pa.list_(pa.float64())),
                  "bias": pa.array(result.bias[0])}),
        HEAD_SCHEMA)
    present = rows.select("target").distinct()
    rows.unpersist()
    return head.join(present, "target", "left_semi")


def _cross_validate(spark: SparkSession, folder: str, out: str, max_epochs: int
                    ) -> tuple[DataFrame, tr.HeadResult]:
    """Trains a head per fold and writes history, weights of every epoch and out-of-fold predictions."""
    rows = tr.prepare_rows(training_rows(spark, folder).join(_folds(spark, folder), "sample_id"))
    result = tr.fit_heads(rows, FOLDS, tr.HeadConfig(max_epochs=max_epochs), run_id="cv",
                          checkpoint_path=f"{out}/checkpoints")
    tr.history_frame(spark, result).write.parquet(f"{out}/history")
    oof = tr.predict_rows(rows, result.best_weights, result.best_bias, "fold", FOLDS)
    oof.write.parquet(f"{out}/oof_predictions")
    return rows, result


def cv_head_training_job(spark: SparkSession, folder: str, max_epochs: int = 100) -> DataFrame:
    """Five-fold cross-validated head training with early stopping.

    Writes per-epoch history (``history``), one checkpoint per fold and epoch
    (``checkpoints``) and out-of-fold predictions with each fold's chosen epoch
    (``oof_predictions``).  Returns per fold: sizes, chosen epoch, its loss and accuracy.
    """
    rows, result = _cross_validate(spark, folder, run_dir(spark, "cv_head_training"), max_epochs)
    sizes = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n_val"))
    total = rows.count()
    rows.unpersist()
    chosen = [(f, int(result.best[h][0]), float(result.best[h][1]), float(result.best[h][2]))
              for h, f in enumerate(FOLDS) if h in result.best]
    best = spark.createDataFrame(chosen, "fold int, best_epoch int, val_loss double, "
                                         "val_accuracy double")
    return best.join(sizes, "fold").select(
        "fold", (F.lit(total) - F.col("n_val")).alias("n_train"), "n_val", "best_epoch",
        "val_loss", "val_accuracy")


def out_of_fold_accuracy(spark: SparkSession, folder: str, max_epochs: int = 100) -> DataFrame:
    """Accuracy of the cross-validation job's out-of-fold predictions, per fold and per class."""
    out = run_dir(spark, "cv_head_training")
    rows, _ = _cross_validate(spark, folder, out, max_epochs)
    rows.unpersist()
    predicted = spark.read.parquet(f"{out}/oof_predictions")
    labels = labelled_rows(read_table(spark, folder, "train_manifest")).select("sample_id", "target").join(
        predicted.select("sample_id", "fold"), "sample_id")
    judged = attach_predictions(labels, predicted, "predicted").withColumn(
        "part", F.explode(F.array(F.struct(F.lit("fold").alias("level"), F.col("fold").alias("value")),
                                  F.struct(F.lit("class").alias("level"), F.col("target").alias("value")))))
    counted = judged.groupBy("part").agg(F.count("*").alias("n"),
                                         F.count_if(F.col("predicted") == F.col("target")).alias("correct"))
    return counted.select("part.level", "part.value", "n", "correct",
                          (100 * F.col("correct") / F.col("n")).alias("accuracy"))


def reloaded_losses(rows: DataFrame, stored: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Validation loss of each fold computed afresh from stored weights, beside the logged one.

    ``stored`` has one row per fold: fold, epoch, val_loss (as logged), weights and bias.  Weights that
    miss the logged loss by more than the relative ``tolerance`` are an error.
    """
    heads = stored.orderBy("fold").collect()
    weights, bias = (np.array([row[name] for row in heads]) for name in ("weights", "bias"))
    sums = tr.partial_sums(rows, weights, bias, [row["fold"] for row in heads], [False] * len(heads))
    checked = []
    for row, metrics in zip(heads, sums[weights.size + bias.size:].reshape(-1, 6)):
        loss = float(metrics[3] / metrics[4])
        if not abs(loss - row["val_loss"]) <= tolerance * abs(row["val_loss"]):
            raise ValueError(f"stored weights of fold {row['fold']} give a loss of {loss}, "
                             f"but the history says {row['val_loss']}")
        checked.append((row["fold"], int(metrics[4]), loss))
    found = rows.sparkSession.createDataFrame(checked, "fold int, n_val long, reloaded_loss double")
    return found.join(stored, "fold").select(
        "fold", "n_val", F.col("epoch").alias("best_epoch"), "val_loss", "reloaded_loss", "weights", "bias")


def checkpoint_weights_round_trip(spark: SparkSession, folder: str, max_epochs: int = 100) -> DataFrame:
    """Trains heads, loads each fold's chosen epoch from storage and checks it against the history."""
    out = run_dir(spark, "checkpoint_round_trip")
    rows, _ = _cross_validate(spark, folder, out, max_epochs)
    history = val_history(spark.read.parquet(f"{out}/history"))
    chosen = hs.best_checkpoint(history).select("run_id", "fold", F.col("best_epoch").alias("epoch"), "best_loss")
    stored = read_checkpoints(spark, f"{out}/checkpoints", chosen).drop("val_loss").join(
        chosen.withColumnRenamed("best_loss", "val_loss"), ["run_id", "fold", "epoch"])
    checked = reloaded_losses(rows, stored)
    rows.unpersist()
    return checked


def loss_and_schedule_search(spark: SparkSession, folder: str, losses: Sequence[str] = LOSSES,
                             schedules: Sequence[str] = ("cosine", "step"), max_epochs: int = 100) -> DataFrame:
    """Cross-validates heads under every loss and learning-rate schedule, and marks the best pair.

    All recipes and folds train in the same pass over the rows.  Writes a history row with its
    learning rate per recipe, fold, epoch and split (``history``).
    """
    recipes = [(loss, schedule) for loss in sorted(losses) for schedule in sorted(schedules)]
    heads = [(loss, schedule, fold) for loss, schedule in recipes for fold in FOLDS]
    rows = tr.prepare_rows(training_rows(spark, folder).join(_folds(spark, folder), "sample_id"))
    config = tr.HeadConfig(max_epochs=max_epochs)
    result = tr.fit_heads(rows, [fold for *_, fold in heads], config, [f"{a} {b}" for a, b, _ in heads],
                          losses=[loss for loss, *_ in heads], schedules=[schedule for _, schedule, _ in heads])
    rates = spark.createDataFrame(
        [(f"{loss} {schedule}", loss, schedule, epoch, config.lr * tr.rate_share(schedule, epoch))
         for loss, schedule in recipes for epoch in range(max_epochs)],
        "run_id string, loss_name string, schedule string, epoch int, learning_rate double")
    tr.history_frame(spark, result).join(rates, ["run_id", "epoch"]).drop("run_id").write.parquet(
        f"{run_dir(spark, 'loss_and_schedule_search')}/history")
    sizes = dict(rows.groupBy("fold").count().collect())
    rows.unpersist()
    n, correct = sum(sizes.values()), dict.fromkeys(recipes, 0)
    for h, (loss, schedule, fold) in enumerate(heads):
        if h in result.best:
            correct[loss, schedule] += round(result.best[h][2] * sizes[fold] / 100)
    chosen = max(recipes, key=correct.get) if n else None
    return spark.createDataFrame(
        [(*recipe, n, correct[recipe], 100 * correct[recipe] / n if n else None, recipe == chosen)
         for recipe in recipes],
        "loss string, schedule string, n long, correct long, accuracy double, chosen boolean")


def holdout_baseline_job(spark: SparkSession, folder: str, epochs: int = 5) -> DataFrame:
    """Hold-out flow: stratified 80/20 split, five epochs, top-three and best checkpoints
    kept, test predictions written as a headed CSV in ID order.

    Every epoch's weights are held until training ends; only the kept epochs' weights
    are written (``checkpoints``), with the history (``history``).  Returns the
    predictions: ID, image_path, target.
    """
    out = run_dir(spark, "holdout_baseline")
    labelled = labelled_rows(read_table(spark, folder, "train_manifest")).select(
        "sample_id", "target")
    split = sp.stratified_split(labelled, "target", 0.2, SEED).select("sample_id", "split")
    rows = training_rows(spark, folder).join(split, "sample_id").withColumn(
        "fold", F.when(F.col("split") == "val", F.lit(1)).otherwise(F.lit(0))).drop("split")
    rows = tr.prepare_rows(rows)
    config = tr.HeadConfig(max_epochs=epochs, early_stop=False, keep_epochs=True)
    result = tr.fit_heads(rows, [1], config, run_id="holdout")
    history = tr.history_frame(spark, result)
    history.write.parquet(f"{out}/history")
    val = history.where(F.col("split") == "val")
    kept = (hs.top_checkpoints(val, k=3).select("epoch")
            .unionByName(hs.best_checkpoint(val).select(F.col("best_epoch").alias("epoch")))
            .distinct())
    # At most four epochs of one head: their weights are written, the others dropped.
    kept_epochs = {r["epoch"] for r in kept.collect()}
    chosen = [snap for snap in result.epochs if snap[2] in kept_epochs]
    tr.checkpoint_frame(spark, chosen).write.partitionBy("run_id", "fold").parquet(
        f"{out}/checkpoints")
    rows.unpersist()
    test = read_table(spark, folder, "test_manifest").select("sample_id", "image_path")
    test_features = usable_features(read_table(spark, folder, "feature_vectors"))
    scored = tr.predict_rows(test_features.join(test.select("sample_id"), "sample_id"),
                             result.best_weights, result.best_bias)
    numbered = with_id_position(test.join(scored.select("sample_id", "predicted"), "sample_id"),
                                "sample_id", "ID")
    predictions = numbered.select("ID", "image_path", F.col("predicted").alias("target"))
    write_predictions(predictions, f"{out}/predictions")
    return read_predictions(spark, f"{out}/predictions")


HEAD_SCHEMA = T.StructType([T.StructField("target", T.IntegerType()),
                            T.StructField("weights", T.ArrayType(T.DoubleType())),
                            T.StructField("bias", T.DoubleType())])
