"""Predictions from stored weights, and training recipes."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pictor.functions.logits import LOSSES, loss_by_name
from pictor.operators import inference, training
from pictor.operators.images import normalise_chw, resize_bilinear
from pictor.plans.inference import image_inference_job
from pictor.plans.training import checkpoint_weights_round_trip, loss_and_schedule_search, out_of_fold_accuracy
from pictor.sources.images import rgb_array


def test_clean_scores_equal_a_plain_computation(spark, sf001):
    table = {name: spark.read.parquet(f"{sf001}/{name}.parquet").toPandas()
             for name in ("test_manifest", "epoch_history", "backbone_weights", "head_weights")}
    history = table["epoch_history"]
    history = history[history["split"].str.lower() == "val"].sort_values("logged_at").drop_duplicates(
        ["run_id", "fold", "epoch"], keep="last")
    units = table["backbone_weights"].sort_values("unit")
    models = []
    for (run, fold), rows in table["head_weights"].groupby(["run_id", "fold"]):
        losses = history[(history["run_id"] == run) & (history["fold"] == fold)]
        best = losses.loc[losses["loss"] == losses["loss"].min(), "epoch"].min()
        models.append(rows[rows["epoch"] == best].sort_values("target"))
    files = {row["file_path"].removeprefix("file:/data/test/"): row["image"] for row in spark.read.parquet(
        f"{sf001}/image_files.parquet").where("file_path LIKE 'file:/data/test/%' AND image.width > 0").collect()}
    got = image_inference_job(spark, sf001).orderBy("ID").collect()
    test = table["test_manifest"].sort_values("sample_id")
    listed = [path for path in test["image_path"] if path and path.strip() in files]
    assert [row["ID"] for row in got] == list(range(len(listed)))
    assert [row["image_path"] for row in got] == listed
    for row in got:
        image = files[row["image_path"].strip()]
        pixels = rgb_array(bytes(image["data"]), image["height"], image["width"], image["nChannels"])
        tensor = normalise_chw(resize_bilinear(pixels, 448, 448))
        cells = tensor.reshape(3, 8, 56, 8, 56).mean(axis=(2, 4)).ravel()
        features = np.maximum(0, np.stack(units["weights"]) @ cells + units["bias"].to_numpy())
        scores = []
        for head in models:
            logits = np.stack(head["weights"]) @ features + head["bias"].to_numpy()
            powers = np.exp(logits - logits.max())
            scores.append(powers / powers.sum())
        mean = np.mean(scores, axis=0)
        assert abs(mean[row["clean_target"]] - row["clean_score"]) < 1e-5
        assert row["clean_score"] >= mean.max() - 1e-5
        assert row["clean_score"] / 2 - 1e-6 <= row["score"] <= 1


def test_models_without_stored_weights_are_an_error(spark):
    rows = [("r", 1, 3, target, [0.5, 1.0], 0.1) for target in (0, 2)]
    weights = spark.createDataFrame(rows, "run_id string, fold int, epoch int, target int, weights array<float>, bias float")
    for epoch, problem in ((4, "no weights"), (3, "lack classes")):
        chosen = spark.createDataFrame([("r", 1, epoch)], "run_id string, fold int, epoch int")
        with pytest.raises(ValueError, match=problem):
            inference.load_heads(weights, chosen)


@pytest.mark.parametrize("loss", LOSSES)
def test_losses_equal_the_column_form_and_gradients_their_differences(spark, loss):
    rng = np.random.default_rng(4)
    logits, target = rng.normal(0, 3, (6, 5)), np.array([0, 4, 2, 1, 3, 3])

    def plain(z):
        return training.loss_and_gradient(loss, z - np.log(np.exp(z).sum(axis=1, keepdims=True)), target)
    rows = spark.createDataFrame([(z.tolist(), int(t)) for z, t in zip(logits, target)], "z array<double>, t int")
    lse = F.log(F.aggregate("z", F.lit(0.0), lambda a, x: a + F.exp(x)))
    columns = [r[0] for r in rows.select(loss_by_name(loss, F.col("z"), lse, F.col("t"))).collect()]
    assert np.allclose(plain(logits)[0], columns)
    for j in range(5):
        step = np.zeros(5)
        step[j] = 1e-6
        slope = (plain(logits + step)[0] - plain(logits - step)[0]) / 2e-6
        assert np.allclose(plain(logits)[1][:, j], slope, atol=1e-6)


def test_schedules():
    assert [training.rate_share("step", e) for e in range(4)] == pytest.approx([1, 1, 0.1, 0.1])
    assert training.rate_share("cosine", 10) == 1 and math.isclose(training.rate_share("cosine", 5), 0.5005)


def test_recipes_are_compared_and_unknown_ones_refused(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = loss_and_schedule_search(spark, folder).collect()
    assert {(r["loss"], r["schedule"]) for r in rows} == {(a, b) for a in LOSSES for b in ("cosine", "step")}
    chosen, = (r for r in rows if r["chosen"])
    assert chosen["correct"] == max(r["correct"] for r in rows)
    data = np.array([(r["fold"], r["target"], *r["features"]) for r in _training_rows(spark, folder)])
    expected = sum(training.nearest_class_mean_accuracy(
        data[data[:, 0] != f, 2:], data[data[:, 0] != f, 1], data[data[:, 0] == f, 2:], data[data[:, 0] == f, 1])
        * (data[:, 0] == f).sum() for f in range(1, 6))
    assert chosen["n"] == len(data) and chosen["correct"] >= 0.8 * expected
    for names in ({"losses": ["hinge"]}, {"schedules": ["linear"]}):
        with pytest.raises(ValueError, match="unknown"):
            loss_and_schedule_search(spark, folder, **names)


def _training_rows(spark, folder):
    from pictor.plans.training import _folds, training_rows
    return training_rows(spark, folder).join(_folds(spark, folder), "sample_id").collect()


def test_reloaded_weights_keep_their_loss(spark, sf001):
    from pictor.plans.training import reloaded_losses
    checked = checkpoint_weights_round_trip(spark, sf001, max_epochs=4)
    rows = checked.collect()
    assert all(r["reloaded_loss"] == pytest.approx(r["val_loss"], rel=1e-6) for r in rows)
    assert len(rows) == 5 and sum(r["n_val"] for r in rows) == len(_training_rows(spark, sf001))
    data = spark.createDataFrame(_training_rows(spark, sf001)).withColumn("fold", F.col("fold").cast("int"))
    stored = checked.withColumnRenamed("best_epoch", "epoch").select("fold", "epoch", "val_loss", "weights", "bias")
    reloaded_losses(data, stored)
    with pytest.raises(ValueError, match="history says"):
        reloaded_losses(data, stored.withColumn("bias", F.transform("bias", lambda x: x + F.rand(1))))


def test_out_of_fold_accuracy_adds_up(spark, sf001):
    rows = out_of_fold_accuracy(spark, sf001, max_epochs=4).collect()
    totals = {level: [sum(r[c] for r in rows if r["level"] == level) for c in ("n", "correct")]
              for level in ("fold", "class")}
    assert totals["fold"] == totals["class"] and totals["fold"][0] == len(_training_rows(spark, sf001))
    assert all(r["accuracy"] == pytest.approx(100 * r["correct"] / r["n"]) for r in rows)
