"""Column expressions over logit arrays: validity, stable softmax, argmax and losses.

Every value that a per-element lambda needs (the row maximum, the log-sum-exp) is
bound once through ``_let`` -- ``transform(array(value), v -> body)[0]`` -- so it is
computed once per row.  Referencing it directly inside a lambda would let the
optimizer inline it into every element and make the work quadratic in the number of
classes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), body)[0]


def as_doubles(values: Column) -> Column:
    return F.transform(values, lambda x: x.cast("double"))


def all_finite(values: Column) -> Column:
    """True when no element is NaN or infinite (null for a null array)."""
    return F.forall(values, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(INF)))


def logsumexp(z: Column) -> Column:
    """ln(sum(exp(z))), shifted by the row maximum so large logits stay finite."""
    return _let(F.array_max(z), lambda m: m + F.log(
        F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))))


def argmax(z: Column) -> Column:
    """0-based index of the first largest element (lowest index wins ties)."""
    return _let(F.array_max(z), lambda m: F.array_position(z, m) - 1).cast("int")


def softmax(z: Column) -> Column:
    return _let(logsumexp(z), lambda lse: F.transform(z, lambda x: F.exp(x - lse)))


def logit_stats(z: Column, target: Column | None = None) -> Column:
    """One struct per row: z_max, lse, predicted (argmax) and, with a target, z_t.

    ``z`` must be an array of doubles without NaN.  ``target`` is a 0-based class index.
    """
    def body(m: Column) -> Column:
        lse = m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
        fields = [m.alias("z_max"), lse.alias("lse"),
                  (F.array_position(z, m) - 1).cast("int").alias("predicted")]
        if target is not None:
            fields.append(F.get(z, target).alias("z_t"))
        return F.struct(*fields)
    return _let(F.array_max(z), body)


def cross_entropy(lse: Column, z_t: Column) -> Column:
    """-ln p_t, computed as lse - z_t."""
    return lse - z_t


def focal_loss(lse: Column, z_t: Column, gamma: float = 2.0) -> Column:
    """-(1 - p_t)^gamma * ln p_t, with ln p_t kept in log space."""
    log_pt = z_t - lse
    return F.pow(1.0 - F.exp(log_pt), F.lit(float(gamma))) * (-log_pt)


def asymmetric_loss(z: Column, lse: Column, target: Column,
                    gamma_pos: float = 1.0, gamma_neg: float = 4.0,
                    eps: float = 1e-12) -> Column:
    """Asymmetric loss on softmax outputs (Ridnik et al. 2021, no probability margin).

    -(1 - p_t)^gamma_pos * ln p_t - sum over c != t of p_c^gamma_neg * ln max(1 - p_c, eps).
    """
    log_pt = F.get(z, target) - lse
    positive = F.pow(1.0 - F.exp(log_pt), F.lit(float(gamma_pos))) * (-log_pt)

    def negative_term(x: Column, i: Column) -> Column:
        p = F.exp(x - lse)
        return F.when(i == target, F.lit(0.0)).otherwise(
            F.pow(p, F.lit(float(gamma_neg))) * F.log(F.greatest(1.0 - p, F.lit(eps))))

    negatives = F.aggregate(F.transform(z, negative_term), F.lit(0.0), lambda a, b: a + b)
    return positive - negatives


LOSSES = ("cross_entropy", "focal", "asymmetric")


def loss_by_name(name: str, z: Column, lse: Column, target: Column, **params) -> Column:
    """The per-row loss chosen by name; an unknown name is an error."""
    z_t = F.get(z, target)
    if name == "cross_entropy":
        return cross_entropy(lse, z_t)
    if name == "focal":
        return focal_loss(lse, z_t, params.get("gamma", 2.0))
    if name == "asymmetric":
        return asymmetric_loss(z, lse, target, params.get("gamma_pos", 1.0),
                               params.get("gamma_neg", 4.0))
    raise ValueError(f"unknown loss {name!r}; expected one of {LOSSES}")
