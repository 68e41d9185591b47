"""Model scores: validation, collapsing repeated writes, and the usable score rows.

A raw score row is ``sample_id, model_id, view_id, logits array<float>, scored_at``.
Rows are written again after restarts, so one (sample, model, view) can have several
versions; the latest ``scored_at`` among usable rows wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictor.functions.logits import all_finite, as_doubles, logit_stats

N_CLASSES = 500
SCORE_KEY = ["sample_id", "model_id", "view_id"]

REASON_NULL = "null"
REASON_LENGTH = "length"
REASON_NON_FINITE = "non_finite"


def unusable_reason(n_classes: int = N_CLASSES) -> F.Column:
    logits = F.col("logits")
    return (F.when(logits.isNull(), F.lit(REASON_NULL))
            .when(F.size(logits) != n_classes, F.lit(REASON_LENGTH))
            .when(~all_finite(logits), F.lit(REASON_NON_FINITE)))


def quarantined_scores(raw: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Raw rows that cannot be used, with reason null, length or non_finite."""
    return (raw.withColumn("reason", unusable_reason(n_classes))
            .where(F.col("reason").isNotNull()))


def usable_scores(raw: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    return raw.where(unusable_reason(n_classes).isNull())


def clean_scores(raw: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """One row per (sample_id, model_id, view_id) with a usable row: the latest one.

    Columns: sample_id, model_id, view_id, logits, scored_at, n_versions (distinct
    ``scored_at`` values among the key's usable rows).  Rows are hash-partitioned by
    sample_id alone, which also serves the joins and per-sample groupings that follow
    (labels, ensembles), so the logit arrays are shuffled once.
    """
    return (usable_scores(raw, n_classes).repartition("sample_id").groupBy(*SCORE_KEY)
            .agg(F.max_by("logits", "scored_at").alias("logits"),
                 F.max("scored_at").alias("scored_at"),
                 F.count_distinct("scored_at").cast("int").alias("n_versions")))


def scored_rows(clean: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Adds per-row softmax statistics to cleaned scores.

    Without ``labelled``: z (logits as doubles), z_max, lse and predicted (lowest index
    of the largest logit).  With a labelled manifest (``sample_id``, ``target``) the
    rows are inner-joined on sample_id and also get ``z_t`` and the per-row
    cross-entropy ``ce``.
    """
    rows = clean
    if labelled is not None:
        rows = rows.join(labelled.select("sample_id", "target"), "sample_id")
    rows = rows.withColumn("z", as_doubles(F.col("logits")))
    stats = logit_stats(F.col("z"), F.col("target") if labelled is not None else None)
    rows = rows.withColumn("_s", stats)
    out = rows.select("*", F.col("_s.z_max").alias("z_max"), F.col("_s.lse").alias("lse"),
                      F.col("_s.predicted").alias("predicted"),
                      *([F.col("_s.z_t").alias("z_t")] if labelled is not None else []))
    out = out.drop("_s")
    if labelled is not None:
        out = out.withColumn("ce", F.col("lse") - F.col("z_t"))
    return out
