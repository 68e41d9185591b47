"""Evaluation queries over model scores: accuracy, losses, confusions and agreement.

Held-out rows are cleaned view-0 scores (latest usable write per sample, model and
view) joined to labelled training rows: each training sample was scored by the model
of the fold that held it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.operators import metrics as mt
from pictor.operators import scoring
from pictor.sources import manifests as man
from pictor.sources import scores as sc
from pictor.tables import read_table


def clean_scores(spark: SparkSession, folder: str) -> DataFrame:
    return sc.clean_scores(read_table(spark, folder, "model_scores"))


def heldout_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scored view-0 rows of labelled training samples with softmax statistics."""
    labelled = man.labelled_rows(read_table(spark, folder, "train_manifest"))
    clean = clean_scores(spark, folder).where(F.col("view_id") == 0)
    return sc.scored_rows(clean, labelled)


def test_ids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_manifest").select("sample_id")


def accuracy_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy in percent of each fold model on its held-out samples."""
    return mt.accuracy(heldout_rows(spark, folder), ["model_id"])


def cross_entropy_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-entropy of each fold model on its held-out samples."""
    return mt.mean_loss(heldout_rows(spark, folder), ["model_id"], mt.cross_entropy_column())


def focal_loss_by_group(spark: SparkSession, folder: str, gamma: float = 2.0) -> DataFrame:
    """Mean focal loss of each fold model on its held-out samples."""
    return mt.mean_loss(heldout_rows(spark, folder), ["model_id"], mt.focal_column(gamma))


def asymmetric_loss_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Mean asymmetric loss (gamma_pos 1, gamma_neg 4) of each fold model."""
    return mt.mean_loss(heldout_rows(spark, folder), ["model_id"], mt.asymmetric_column(1.0, 4.0))


def loss_comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy, focal and asymmetric losses and accuracy side by side per model."""
    return mt.loss_comparison(heldout_rows(spark, folder), ["model_id"],
                              ("cross_entropy", "focal", "asymmetric"),
                              ("ce", "focal", "asymmetric"))


def epoch_metrics_from_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Validation loss by batch of 256 and by sample, and accuracy, per fold model."""
    return mt.epoch_metrics(heldout_rows(spark, folder), ["model_id"], batch_size=256)


def confident_mistakes(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """Held-out samples their model assigns to another class with probability >= 0.9."""
    rows = heldout_rows(spark, folder)
    p_max = F.exp(F.col("z_max") - F.col("lse"))
    return rows.where((F.col("predicted") != F.col("target")) & (p_max >= threshold)).select(
        "sample_id", "model_id", "target", "predicted", p_max.alias("p_max"),
        F.exp(F.col("z_t") - F.col("lse")).alias("p_target"))


def per_class_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: held-out rows, correct predictions, recall and times predicted."""
    return mt.per_class_accuracy(heldout_rows(spark, folder))


def confusion_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Wrongly predicted held-out rows counted by true and predicted class."""
    return mt.confusion_pairs(heldout_rows(spark, folder))


def approx_per_class_loss_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of held-out cross-entropy per class."""
    return mt.loss_quantiles(heldout_rows(spark, folder), ["target"], (0.5, 0.9))


def softmax_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class, its probability and the probability sum per cleaned score row."""
    return scoring.softmax_predictions(clean_scores(spark, folder))


def _test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_scores(spark, folder).join(test_ids(spark, folder), "sample_id", "left_semi")
    return scoring.softmax_predictions(clean).select("sample_id", "model_id", "view_id",
                                                     "predicted")


def tta_view_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each augmented view's prediction agrees with the clean view's."""
    preds = _test_predictions(spark, folder)
    clean_view = preds.where(F.col("view_id") == 0).select(
        "sample_id", "model_id", F.col("predicted").alias("p0"))
    views = preds.where(F.col("view_id") >= 1)
    return (views.join(clean_view, ["sample_id", "model_id"])
            .groupBy("model_id", "view_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("p0"))
                 .alias("agree"))
            .withColumn("rate", 100.0 * F.col("agree") / F.col("n")))


def fold_model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pair of fold models agrees on the clean view of test images.

    Pairs are formed per sample, so the work is samples x (models choose 2).
    """
    preds = _test_predictions(spark, folder).where(F.col("view_id") == 0)
    a = preds.select("sample_id", F.col("model_id").alias("model_a"), F.col("predicted").alias("pa"))
    b = preds.select("sample_id", F.col("model_id").alias("model_b"), F.col("predicted").alias("pb"))
    return (a.join(b, "sample_id").where(F.col("model_a") < F.col("model_b"))
            .groupBy("model_a", "model_b")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("pa") == F.col("pb")).alias("agree"))
            .withColumn("rate", 100.0 * F.col("agree") / F.col("n")))


def score_coverage_report(spark: SparkSession, folder: str, models=(1, 2, 3, 4, 5),
                          views=(0, 1, 2, 3)) -> DataFrame:
    """Per model and view: test samples scored, missing, unusable rows and extra writes."""
    ids = test_ids(spark, folder)
    raw = read_table(spark, folder, "model_scores").join(ids, "sample_id", "left_semi")
    usable = sc.unusable_reason().isNull()
    per_key = raw.groupBy(*sc.SCORE_KEY).agg(F.count_if(usable).alias("u"),
                                             F.count_if(~usable).alias("bad"))
    per_cell = per_key.groupBy("model_id", "view_id").agg(
        F.count_if(F.col("u") > 0).alias("n_scored"),
        F.sum("bad").cast("long").alias("n_unusable"),
        F.sum(F.greatest(F.col("u") - 1, F.lit(0))).cast("long").alias("n_extra"))
    n_test = ids.distinct().count()
    grid = spark.createDataFrame([(m, v) for m in models for v in views],
                                 "model_id int, view_id int")
    return grid.join(per_cell, ["model_id", "view_id"], "left").select(
        "model_id", "view_id", F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
        (F.lit(n_test) - F.coalesce("n_scored", F.lit(0))).alias("n_missing"),
        F.coalesce("n_unusable", F.lit(0)).alias("n_unusable"),
        F.coalesce("n_extra", F.lit(0)).alias("n_extra"))


# Reference SQL (DuckDB).
_CLEAN_SCORES_SQL = """
SELECT sample_id, model_id, view_id, arg_max(logits, scored_at) AS logits
FROM model_scores
WHERE logits IS NOT NULL AND len(logits) = 500
  AND list_bool_and(list_transform(logits, lambda x: isfinite(x)))
GROUP BY sample_id, model_id, view_id
"""

HELDOUT_ROWS_SQL = f"""
WITH c AS ({_CLEAN_SCORES_SQL}),
r AS (
  SELECT c.sample_id, c.model_id, m.target, c.logits::DOUBLE[] AS z,
         list_max(c.logits::DOUBLE[]) AS zmax
  FROM c JOIN train_manifest m USING (sample_id)
  WHERE c.view_id = 0 AND m.target BETWEEN 0 AND 499
)
SELECT *, zmax + ln(list_sum(list_transform(z, lambda x: exp(x - zmax)))) AS lse,
       z[target + 1] AS zt, (list_position(z, zmax) - 1)::INT AS predicted
FROM r
"""

ACCURACY_BY_GROUP_SQL = f"""
SELECT model_id, count(*) AS n, count(*) FILTER (WHERE predicted = target) AS correct,
       100.0 * count(*) FILTER (WHERE predicted = target) / count(*) AS accuracy
FROM ({HELDOUT_ROWS_SQL}) GROUP BY model_id
"""

CROSS_ENTROPY_BY_GROUP_SQL = f"""
SELECT model_id, count(*) AS n, avg(lse - zt) AS loss
FROM ({HELDOUT_ROWS_SQL}) GROUP BY model_id
"""

FOCAL_LOSS_BY_GROUP_SQL = f"""
SELECT model_id, count(*) AS n, avg(pow(1 - exp(zt - lse), 2) * (lse - zt)) AS loss
FROM ({HELDOUT_ROWS_SQL}) GROUP BY model_id
"""

_ASYMMETRIC_ROW_SQL = """
(1 - exp(zt - lse)) * (lse - zt)
 - list_sum(list_transform(z, lambda x, i: CASE WHEN i - 1 = target THEN 0.0
     ELSE pow(exp(x - lse), 4) * ln(greatest(1 - exp(x - lse), 1e-12)) END))
"""

ASYMMETRIC_LOSS_BY_GROUP_SQL = f"""
SELECT model_id, count(*) AS n, avg({_ASYMMETRIC_ROW_SQL}) AS loss
FROM ({HELDOUT_ROWS_SQL}) GROUP BY model_id
"""

LOSS_COMPARISON_REPORT_SQL = f"""
SELECT model_id, count(*) AS n, avg(lse - zt) AS ce,
       avg(pow(1 - exp(zt - lse), 2) * (lse - zt)) AS focal,
       avg({_ASYMMETRIC_ROW_SQL}) AS asymmetric,
       100.0 * count(*) FILTER (WHERE predicted = target) / count(*) AS accuracy
FROM ({HELDOUT_ROWS_SQL}) GROUP BY model_id
"""

EPOCH_METRICS_FROM_SCORES_SQL = f"""
WITH r AS (
  SELECT *, (row_number() OVER (PARTITION BY model_id ORDER BY sample_id) - 1) // 256 AS b
  FROM ({HELDOUT_ROWS_SQL})
), bm AS (
  SELECT model_id, b, count(*) AS n, sum(lse - zt) AS s,
         count(*) FILTER (WHERE predicted = target) AS ok
  FROM r GROUP BY model_id, b
)
SELECT model_id, sum(n)::BIGINT AS n, count(*) AS n_batches, avg(s / n) AS loss_by_batch,
       sum(s) / sum(n) AS loss_by_sample, 100.0 * sum(ok) / sum(n) AS accuracy
FROM bm GROUP BY model_id
"""

CONFIDENT_MISTAKES_SQL = f"""
SELECT sample_id, model_id, target, predicted, exp(zmax - lse) AS p_max,
       exp(zt - lse) AS p_target
FROM ({HELDOUT_ROWS_SQL}) WHERE predicted <> target AND exp(zmax - lse) >= 0.9
"""

PER_CLASS_ACCURACY_SQL = f"""
WITH r AS ({HELDOUT_ROWS_SQL}),
u AS (
  SELECT target AS c, 1 AS is_t, (predicted = target)::INT AS ok, 0 AS is_p FROM r
  UNION ALL SELECT predicted, 0, 0, 1 FROM r
)
SELECT c AS target, sum(is_t)::BIGINT AS n, sum(ok)::BIGINT AS correct,
       CASE WHEN sum(is_t) > 0 THEN 100.0 * sum(ok) / sum(is_t) END AS recall,
       sum(is_p)::BIGINT AS n_predicted
FROM u GROUP BY c
"""

CONFUSION_PAIRS_SQL = f"""
SELECT target, predicted, count(*) AS n FROM ({HELDOUT_ROWS_SQL})
WHERE target <> predicted GROUP BY target, predicted
"""

SOFTMAX_PREDICTIONS_SQL = f"""
WITH r AS (SELECT sample_id, model_id, view_id, logits::DOUBLE[] AS z,
                  list_max(logits::DOUBLE[]) AS zmax FROM ({_CLEAN_SCORES_SQL})),
s AS (SELECT *, zmax + ln(list_sum(list_transform(z, lambda x: exp(x - zmax)))) AS lse FROM r)
SELECT sample_id, model_id, view_id, (list_position(z, zmax) - 1)::INT AS predicted,
       exp(zmax - lse) AS p_max, list_sum(list_transform(z, lambda x: exp(x - lse))) AS p_sum
FROM s
"""

_TEST_PREDICTIONS_SQL = f"""
SELECT * FROM ({SOFTMAX_PREDICTIONS_SQL})
WHERE sample_id IN (SELECT sample_id FROM test_manifest)
"""

TTA_VIEW_AGREEMENT_SQL = f"""
WITH p AS ({_TEST_PREDICTIONS_SQL})
SELECT v.model_id, v.view_id, count(*) AS n, count(*) FILTER (WHERE v.predicted = c.predicted)
       AS agree, 100.0 * count(*) FILTER (WHERE v.predicted = c.predicted) / count(*) AS rate
FROM p v JOIN p c ON v.sample_id = c.sample_id AND v.model_id = c.model_id AND c.view_id = 0
WHERE v.view_id >= 1 GROUP BY v.model_id, v.view_id
"""

FOLD_MODEL_AGREEMENT_SQL = f"""
WITH p AS (SELECT * FROM ({_TEST_PREDICTIONS_SQL}) WHERE view_id = 0)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n,
       count(*) FILTER (WHERE a.predicted = b.predicted) AS agree,
       100.0 * count(*) FILTER (WHERE a.predicted = b.predicted) / count(*) AS rate
FROM p a JOIN p b ON a.sample_id = b.sample_id AND a.model_id < b.model_id
GROUP BY a.model_id, b.model_id
"""

SCORE_COVERAGE_REPORT_SQL = """
WITH raw AS (
  SELECT *, logits IS NOT NULL AND len(logits) = 500
            AND list_bool_and(list_transform(logits, lambda x: isfinite(x))) AS ok
  FROM model_scores WHERE sample_id IN (SELECT sample_id FROM test_manifest)
), k AS (
  SELECT model_id, view_id, sample_id, count(*) FILTER (WHERE ok) AS u,
         count(*) FILTER (WHERE NOT ok) AS bad
  FROM raw GROUP BY ALL
), c AS (
  SELECT model_id, view_id, count(*) FILTER (WHERE u > 0) AS n_scored,
         sum(bad)::BIGINT AS n_unusable, sum(greatest(u - 1, 0))::BIGINT AS n_extra
  FROM k GROUP BY ALL
), g AS (SELECT m AS model_id, v AS view_id FROM range(1, 6) t(m), range(0, 4) s(v))
SELECT g.model_id::INT AS model_id, g.view_id::INT AS view_id,
       coalesce(n_scored, 0) AS n_scored,
       (SELECT count(DISTINCT sample_id) FROM test_manifest) - coalesce(n_scored, 0) AS n_missing,
       coalesce(n_unusable, 0) AS n_unusable, coalesce(n_extra, 0) AS n_extra
FROM g LEFT JOIN c ON g.model_id = c.model_id AND g.view_id = c.view_id
"""
