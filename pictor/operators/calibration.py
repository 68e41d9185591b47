"""Temperature scaling: one number per model that corrects how confident its scores are.

A model's temperature T minimises the mean cross-entropy of softmax(logits / T) over samples that it
was not trained on.  That loss is convex in 1 / T, so its slope has one root.  Each pass over
the rows measures the slope at many temperatures of all models at once, and only these sums reach
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictor.session import ensure_workers_import

LOWEST, HIGHEST = 0.1, 10.0
# Each pass narrows the range of log(T) to a 23rd; the last step is linear in a range of 1 in 60,000.
POINTS, PASSES = 24, 4
# Rows of scores worked on at a time.
ROWS = 1_024


class Calibration(NamedTuple):
    """A model's temperature, the rows it was fitted on, and their mean cross-entropy without and with it."""
    model_id: int
    temperature: float
    n: int
    loss_before: float
    loss_after: float


def slopes_and_losses(logits: np.ndarray, targets: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Sums over rows of the cross-entropy's slope and value at each scale (1 / T): scales x 2."""
    centred = logits - logits.max(axis=1, keepdims=True)
    own = centred[np.arange(len(targets)), targets]
    result = []
    for scale in scales:
        weights = np.exp(scale * centred)
        total = weights.sum(axis=1)
        result.append((((weights * centred).sum(axis=1) / total - own).sum(),
                       (np.log(total) - scale * own).sum()))
    return np.array(result)


def _measured(rows: DataFrame, scales: dict[int, np.ndarray]) -> dict[int, tuple[int, np.ndarray]]:
    """Each model's row count, and its mean slope and loss at each of its scales."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models = batch.column("model_id").to_numpy()
            for model in np.unique(models).tolist():
                own = np.flatnonzero(models == model)
                for at in range(0, len(own), ROWS):
                    part = batch.take(pa.array(own[at:at + ROWS]))
                    logits = pc.list_flatten(part.column("logits")).to_numpy().astype(np.float64)
                    sums = slopes_and_losses(logits.reshape(part.num_rows, -1), part.column("target").to_numpy(),
                                             scales[model])
                    size = len(sums)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([model] * size, pa.int32()), pa.array(range(size), pa.int32()),
                         pa.array([part.num_rows] * size, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                        ["model_id", "point", "n", "slope", "loss"])

    chosen = rows.where(F.col("model_id").isin(*scales)).select("model_id", "target", "logits")
    sums = chosen.mapInArrow(run, "model_id int, point int, n long, slope double, loss double").groupBy(
        "model_id", "point").agg(*(F.sum(name).alias(name) for name in ("n", "slope", "loss"))).orderBy(
        "point").collect()
    return {model: (own[0]["n"], np.array([(r["slope"] / r["n"], r["loss"] / r["n"]) for r in own]))
            for model in scales if (own := [r for r in sums if r["model_id"] == model])}


def temperatures(rows: DataFrame, models: tuple[int, ...]) -> list[Calibration]:
    """The temperature of each model, from 0.1 to 10.

    ``rows`` has model_id, target and logits (of one length) and is read several times, so store it first.  A
    model without rows, or whose loss is the same at all temperatures, gets 1.
    """
    ensure_workers_import(rows.sparkSession)
    ranges = {model: (1 / HIGHEST, 1 / LOWEST) for model in models}
    found: dict[int, float] = {}
    for step in range(PASSES):
        scales = {model: np.geomspace(*ends, POINTS) for model, ends in ranges.items()}
        measured = _measured(rows, scales)
        for model in list(ranges):
            if model not in measured or not step and not measured[model][1][:, 0].any():
                found[model] = 1.0
                del ranges[model]
                continue
            slope, own = measured[model][1][:, 0], scales[model]
            after = int(np.argmax(slope >= 0)) if (slope >= 0).any() else POINTS
            if after in (0, POINTS):
                # Only an end of the whole range, or of a range whose root lies at its end, has no change of sign.
                found[model] = 1 / own[min(after, POINTS - 1)]
                del ranges[model]
                continue
            ranges[model] = own[after - 1], own[after]
            share = slope[after - 1] / (slope[after - 1] - slope[after])
            found[model] = 1 / (own[after - 1] + share * (own[after] - own[after - 1]))
        if not ranges:
            break
    losses = _measured(rows, {model: np.array([1.0, 1 / found[model]]) for model in models})
    nothing = 0, np.full((2, 2), np.nan)
    return [Calibration(model, float(found[model]), n, *map(float, means[:, 1]))
            for model in models for n, means in [losses.get(model, nothing)]]
