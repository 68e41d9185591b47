"""Predicting images from their pixels with stored weights.

A stored backbone layer turns a picture into features and stored class heads turn these into class
probabilities.  All models score the clean picture and augmented views of their own, and
each picture reaches Python once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from pictor.operators.images import IMAGENET_MEAN, IMAGENET_STD, apply_plan, policy_steps, resize_bilinear
from pictor.session import prepare_workers, spread
from pictor.sources.images import rgb_array

# Pictures are resized to this side and averaged over a grid of cells.
SIDE = 448
CELLS = 8


@lru_cache(1_024)
def _cell_means(length: int) -> np.ndarray:
    """The matrix that resizes an axis to ``SIDE`` and averages it over the cells."""
    resized = resize_bilinear(np.eye(length)[:, :, None], SIDE, length)[:, :, 0]
    return resized.reshape(CELLS, SIDE // CELLS, length).mean(axis=1)


class CellBackbone(NamedTuple):
    """One frozen layer over the normalised means of 8 x 8 cells in each colour channel."""
    weights: np.ndarray
    bias: np.ndarray

    def __call__(self, images: list[np.ndarray]) -> np.ndarray:
        cells = np.stack([np.einsum("ay,yxc,bx->cab", _cell_means(image.shape[0]), image.astype(float),
                                    _cell_means(image.shape[1]), optimize=True) for image in images])
        mean, std = (np.asarray(x)[:, None, None] for x in (IMAGENET_MEAN, IMAGENET_STD))
        inputs = ((cells / 255 - mean) / std).reshape(len(images), -1)
        return np.maximum(0, inputs @ self.weights.T + self.bias)


def load_backbone(units: DataFrame) -> CellBackbone:
    """The layer stored as rows (unit, weights, bias)."""
    rows = units.toPandas().sort_values("unit")
    return CellBackbone(np.stack(rows["weights"]).astype(float), rows["bias"].to_numpy(float))


class Heads(NamedTuple):
    """Class heads of several models: weights (model, class, feature) and bias (model, class)."""
    names: list[tuple]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Softmax of (model, row, class) for features of (model, row, feature)."""
        logits = np.einsum("mrf,mcf->mrc", features, self.weights, optimize=True) + self.bias[:, None]
        powers = np.exp(logits - logits.max(axis=2, keepdims=True))
        return powers / powers.sum(axis=2, keepdims=True)


def load_heads(weights: DataFrame, chosen: DataFrame) -> Heads:
    """The heads stored as rows (run_id, fold, epoch, target, weights, bias) at each model's chosen epoch.

    ``chosen`` has run_id, fold and epoch.  No stored epoch among the chosen ones is an error, and
    so are heads that lack classes.  The driver holds the weights of the chosen models only.
    """
    stored = weights.join(chosen.select("run_id", "fold", "epoch"), ["run_id", "fold", "epoch"]).toPandas()
    if stored.empty:
        raise ValueError("no weights are stored for any chosen epoch")
    groups = [(name, rows.sort_values("target")) for name, rows in stored.groupby(["run_id", "fold"])]
    classes = stored["target"].max() + 1
    for name, rows in groups:
        if rows["target"].tolist() != list(range(classes)):
            raise ValueError(f"the weights of {name} lack classes or repeat them")
    return Heads([name for name, _ in groups],
                 np.stack([np.stack(rows["weights"]) for _, rows in groups]).astype(float),
                 np.stack([rows["bias"] for _, rows in groups]).astype(float))


def best_class(probabilities: np.ndarray) -> int:
    """The most likely class; the lowest one where several are equal to 6 decimals."""
    return int(np.round(probabilities, 6).argmax())


def ensemble_images(images: DataFrame, backbone: CellBackbone, heads: Heads, policy: DataFrame,
                    views: int = 3, seed: int = 42) -> DataFrame:
    """Rows (sample_id, target, score, clean_target, clean_score), one for each image.

    ``images`` has sample_id and the stored pixels.  Every model draws ``views`` augmented views of its
    own, each with a random sub-policy of the short table ``policy``.  A class scores the mean of
    its clean and its mean augmented probability; the clean columns use the clean view alone.
    Draws depend on the seed and the sample only.
    """
    prepare_workers(images.sparkSession)
    plans = [[step.asDict() for step in row["steps"]] for row in policy_steps(policy).orderBy("choice").collect()]
    shared = images.sparkSession.sparkContext.broadcast((backbone, heads, plans))

    def score(sample: int, image: np.ndarray) -> tuple:
        layer, models, choices = shared.value
        count = len(models.names)
        rng = np.random.default_rng([seed, sample % (1 << 63)])
        drawn = [apply_plan(image, rng.random(4), choices[rng.integers(len(choices))] if choices else None)[0]
                 for _ in range(count * views)]
        features = layer([image, *drawn])
        clean = models.probabilities(np.repeat(features[None, :1], count, axis=0)).mean(axis=(0, 1))
        both = clean
        if views:
            both = (clean + models.probabilities(features[1:].reshape(count, views, -1)).mean(axis=(0, 1))) / 2
        best, plain = best_class(both), best_class(clean)
        return sample, best, both[best], plain, clean[plain]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [score(sample, rgb_array(data.as_buffer(), height, width, channels))
                    for sample, height, width, channels, data in zip(
                        *(batch[name].to_pylist() for name in ("sample_id", "height", "width", "n_channels")),
                        batch["data"])]
            frame = pd.DataFrame(rows, columns=["sample_id", "target", "score", "clean_target", "clean_score"])
            yield pa.RecordBatch.from_pandas(frame.astype({"sample_id": "int64", "target": "int32", "score": float,
                                                           "clean_target": "int32", "clean_score": float}),
                                             preserve_index=False)

    return spread(images.select("sample_id", "height", "width", "n_channels", "data")).mapInArrow(
        run, "sample_id long, target int, score double, clean_target int, clean_score double")
