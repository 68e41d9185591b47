"""Temperatures of fold models and the probabilities that they correct."""

import numpy as np
import pytest

from pictor.operators.calibration import temperatures

SCHEMA = "model_id int, target int, logits array<double>"


def loss(logits, targets, temperature):
    z = logits / temperature
    z = z - z.max(axis=1, keepdims=True)
    return float((np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), targets]).mean())


def best(logits, targets):
    """A search by thirds over log T."""
    low, high = np.log(0.1), np.log(10)
    for _ in range(120):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if loss(logits, targets, np.exp(a)) < loss(logits, targets, np.exp(b)) else (a, high)
    return float(np.exp((low + high) / 2))


def test_temperatures_minimise_the_loss(spark):
    rng = np.random.default_rng(8)
    targets = rng.integers(0, 12, 900)
    logits = rng.normal(size=(900, 12)) * 2
    logits[np.arange(900), targets] += 2
    right = np.full((20, 12), -1.0)
    right[:, 3] = 5
    # Made-up models: 1, the same doubled, always right, always wrong, always undecided, and one without rows.
    cases = {1: (logits, targets), 2: (logits * 2, targets), 3: (right, np.full(20, 3)), 4: (right, np.full(20, 5)),
             5: (np.ones((20, 12)), np.full(20, 3))}
    rows = [(m, int(t), [float(x) for x in row]) for m, (z, own) in cases.items() for row, t in zip(z, own)]
    got = {fit.model_id: fit for fit in temperatures(spark.createDataFrame(rows, SCHEMA), (1, 2, 3, 4, 5, 6))}
    assert got[1].temperature == pytest.approx(best(logits, targets), rel=1e-6)
    assert got[2].temperature == pytest.approx(2 * got[1].temperature, rel=1e-6)
    assert [got[m].temperature for m in (3, 4, 5, 6)] == pytest.approx([0.1, 10, 1, 1])
    assert got[1].n == 900 and got[6].n == 0 and np.isnan(got[6].loss_before)
    assert got[1].loss_before == pytest.approx(loss(logits, targets, 1))
    assert got[1].loss_after == pytest.approx(loss(logits, targets, got[1].temperature))
