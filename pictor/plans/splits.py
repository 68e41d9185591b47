"""Split and batch queries over the labelled training manifest (target in 0..499)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pictor.operators import splits as sp
from pictor.sources.manifests import labelled_rows
from pictor.tables import read_table

SEED = 42
K = 5


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_rows(read_table(spark, folder, "train_manifest")).select("sample_id", "target")


def stratified_kfold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled sample's fold in 1..5, balanced within every class."""
    return sp.stratified_kfold(labelled(spark, folder), "target", K, SEED).select(
        "sample_id", "target", "fold")


def stratified_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 split within each class with exact quotas."""
    return sp.stratified_split(labelled(spark, folder), "target", 0.2, SEED).select(
        "sample_id", "target", "split")


def fold_view_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Every fold's train and validation view of the labelled samples at once."""
    assigned = sp.stratified_kfold(labelled(spark, folder), "target", K, SEED)
    return sp.fold_views(assigned, K).select("cv_fold", "sample_id", "target", "role")


def batch_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffled batches of 256 for epoch 0, the last one short."""
    return sp.assign_batches(labelled(spark, folder), 256, SEED, 0).select(
        "sample_id", "position", "batch_id")


def fold_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest and most rows of each class in any fold."""
    assigned = sp.stratified_kfold(labelled(spark, folder), "target", K, SEED)
    return sp.fold_balance(assigned, "target", K)


# Reference SQL (DuckDB).
LABELLED_SQL = "SELECT sample_id, target FROM train_manifest WHERE target BETWEEN 0 AND 499"

STRATIFIED_KFOLD_ASSIGNMENT_SQL = f"""
SELECT sample_id, target,
  ((row_number() OVER (ORDER BY target, md5('42:' || sample_id), sample_id) - 1) % 5 + 1)::INT
    AS fold
FROM ({LABELLED_SQL})
"""

STRATIFIED_HOLDOUT_SPLIT_SQL = f"""
WITH l AS ({LABELLED_SQL}),
c AS (SELECT target, count(*) AS n, count(*) // 5 AS base, count(*) % 5 AS rem
      FROM l GROUP BY target),
t AS (SELECT *, row_number() OVER (ORDER BY rem DESC, target) AS rr,
             (SELECT (sum(n) + 4) // 5 FROM c) - (SELECT sum(base) FROM c) AS extra FROM c),
q AS (SELECT target, base + CASE WHEN rr <= extra THEN 1 ELSE 0 END AS quota FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY md5('42:' || sample_id),
             sample_id) AS rk FROM l)
SELECT r.sample_id, r.target, CASE WHEN r.rk <= q.quota THEN 'val' ELSE 'train' END AS split
FROM r JOIN q USING (target)
"""

FOLD_VIEW_EXPANSION_SQL = f"""
SELECT cv_fold::INT AS cv_fold, sample_id, target,
       CASE WHEN fold = cv_fold THEN 'val' ELSE 'train' END AS role
FROM ({STRATIFIED_KFOLD_ASSIGNMENT_SQL}), range(1, 6) t(cv_fold)
"""

BATCH_ASSIGNMENT_SQL = f"""
SELECT sample_id, row_number() OVER (ORDER BY md5('42:0:' || sample_id), sample_id) - 1
         AS position,
       (row_number() OVER (ORDER BY md5('42:0:' || sample_id), sample_id) - 1) // 256
         AS batch_id
FROM ({LABELLED_SQL})
"""

FOLD_BALANCE_REPORT_SQL = f"""
WITH a AS ({STRATIFIED_KFOLD_ASSIGNMENT_SQL}),
g AS (SELECT DISTINCT target FROM a),
cells AS (SELECT g.target, f.fold,
                 (SELECT count(*) FROM a WHERE a.target = g.target AND a.fold = f.fold) AS c
          FROM g, range(1, 6) f(fold))
SELECT target, sum(c)::BIGINT AS n_class, min(c)::BIGINT AS min_per_fold,
       max(c)::BIGINT AS max_per_fold, (max(c) - min(c))::BIGINT AS spread
FROM cells GROUP BY target
"""
