"""Building the training set, keeping its folds current, and checking what copies do to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.operators import duplicates as dup
from pictor.operators import splits as sp
from pictor.operators.components import connected_components
from pictor.operators.near_duplicates import near_duplicates
from pictor.plans.duplicates import training_files
from pictor.plans.evaluation import heldout_rows
from pictor.plans.ingest import train_manifest_paths
from pictor.session import materialize, run_dir
from pictor.sources.images import content_key, with_rgb
from pictor.sources.manifests import labelled_rows, normalise_train_manifest
from pictor.tables import read_table

FOLDS = 5
SEED = 42


def training_set_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validates the manifest, attaches images, drops cross-class copies and assigns folds.

    Writes the kept rows with their RGB pixels, separable by fold (``kept/fold=<n>``), and the dropped rows
    with a reason (``dropped``): that of the manifest check, ``no_image`` or ``copy``.  Pixels are never
    shuffled while Spark can send the narrow list of rows to them, and no file is deleted.
    """
    out = run_dir(spark, "training_set")
    files = training_files(spark, folder)
    copies = dup.find_duplicates(files).select(F.col("dup_path").alias("file_path"), F.lit(True).alias("copy"))
    found = files.select(F.col("rel_path").alias("image_path"), "file_path", "height", "width").join(
        copies, "file_path", "left")
    rows = normalise_train_manifest(read_table(spark, folder, "train_manifest")).join(found, "image_path", "left")
    judged = materialize(rows.withColumn("reason", F.coalesce(
        "reason", F.when(F.col("file_path").isNull(), "no_image"), F.when(F.col("copy"), "copy"))), "training_set")
    judged.where("reason IS NOT NULL").select(
        "sample_id", "class_name", "image_path", "target", "reason").write.parquet(f"{out}/dropped")
    kept = materialize(sp.stratified_kfold(judged.where("reason IS NULL"), "target", FOLDS, SEED).select(
        "sample_id", "class_name", "image_path", "target", "fold", "height", "width", "file_path"), "training_set")
    pictures = kept.drop("height", "width").join(
        files.select("file_path", "status", "height", "width", "n_channels", "data"), "file_path")
    with_rgb(pictures, ["sample_id", "class_name", "image_path", "target", "fold"]).write.partitionBy(
        "fold").parquet(f"{out}/kept")
    return kept.drop("file_path")


def merge_update(manifest: DataFrame, update: DataFrame) -> DataFrame:
    """All rows of both manifests; an updated row replaces the one of its sample_id, even without a label."""
    kept = manifest.join(update.select("sample_id").distinct(), "sample_id", "left_anti")
    return kept.unionByName(update.select(kept.columns))


def _folds(manifest: DataFrame) -> DataFrame:
    return sp.stratified_kfold(labelled_rows(manifest), "target", FOLDS, SEED).select("sample_id", "target", "fold")


def fold_changes(manifest: DataFrame, update: DataFrame) -> DataFrame:
    """Each sample with a fold before or after the update: fold_before, fold_after (0 for none), relabelled."""
    before = _folds(manifest).select("sample_id", F.col("target").alias("old"), F.col("fold").alias("fold_before"))
    after = _folds(merge_update(manifest, update)).withColumnRenamed("fold", "fold_after")
    return before.join(after, "sample_id", "full").select(
        "sample_id", *(F.coalesce(name, F.lit(0)).cast("int").alias(name) for name in ("fold_before", "fold_after")),
        F.coalesce(F.col("old") != F.col("target"), F.lit(False)).alias("relabelled"))


def stratified_kfold_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How many samples move between folds when the manifest's update arrives; writes each one's new fold."""
    manifest, update = (read_table(spark, folder, name).select("sample_id", "target")
                        for name in ("train_manifest", "train_manifest_update"))
    changes = materialize(fold_changes(manifest, update), "fold_changes")
    return changes.groupBy("fold_before", "fold_after").agg(
        F.count("*").alias("n"), F.count_if("relabelled").alias("n_relabelled"))


def stable_fold_update_job(spark: SparkSession, folder: str) -> DataFrame:
    """Adds the manifest's update to the existing folds; no sample that has a fold leaves it.

    Stored fold models can then be trained further without having seen their validation rows.  Writes the
    folds (``folds``) and the samples that had one but lost their label (``withdrawn``).
    """
    out = run_dir(spark, "stable_folds")
    manifest, update = (read_table(spark, folder, name).select("sample_id", "target")
                        for name in ("train_manifest", "train_manifest_update"))
    updated_folds(manifest, update).write.parquet(f"{out}/folds")
    folds = spark.read.parquet(f"{out}/folds")
    labelled_rows(manifest).join(folds, "sample_id", "left_anti").write.parquet(f"{out}/withdrawn")
    return folds


def updated_folds(manifest: DataFrame, update: DataFrame) -> DataFrame:
    """Each labelled sample after the update: sample_id, target, fold, is_new (had no fold before)."""
    old = _folds(manifest).select("sample_id", "fold")
    rows = materialize(labelled_rows(merge_update(manifest, update)).join(old, "sample_id", "left"), "stable_folds")
    kept = rows.where("fold IS NOT NULL")
    new = sp.extend_folds(kept, rows.where("fold IS NULL"), FOLDS, SEED)
    return kept.select("sample_id", "target", "fold", F.lit(False).alias("is_new")).unionByName(
        new.withColumn("is_new", F.lit(True)))


def copy_safe_fold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Folds that keep all exact and near copies of an image on one side of every split.

    Copies are followed through other copies.  Near copies are those of ``near_duplicates``.
    """
    files = training_files(spark, folder)
    contents = materialize(files.select(F.col("rel_path").alias("image_path"), "file_path", F.sha2(
        F.to_json(content_key()), 256).alias("content")), "copy_safe_folds")
    first = contents.groupBy("content").agg(F.min("file_path").alias("first"))
    near = near_duplicates(files, copies=False)
    linked = connected_components(near.select(F.col("path_a").alias("a"), F.col("path_b").alias("b")))
    rows = labelled_rows(train_manifest_paths(spark, folder)).join(contents, "image_path").join(first, "content").join(
        linked.withColumnRenamed("id", "first"), "first", "left").select(
        "sample_id", "target", F.coalesce("root", "first").alias("picture"))
    return sp.grouped_kfold(materialize(rows, "copy_safe_folds"), "picture", FOLDS, SEED).select(
        "sample_id", "target", "group_id", "fold")


def copy_leakage(rows: DataFrame) -> DataFrame:
    """Accuracy per model with and without the rows whose image has a copy in another model's rows.

    ``rows`` has sample_id, model_id, target, predicted and ``content``.  Each content is summed up by its
    models' first and last samples per target, so a very common image needs no pairing of its files.
    """
    spans = rows.groupBy("content", "target", "model_id").agg(
        F.min("sample_id").alias("first"), F.max("sample_id").alias("last"))
    holders = spans.groupBy("content").agg(F.collect_list(
        F.struct("target", "model_id", "first", "last")).alias("holders"))

    def elsewhere(holder):
        return (holder["model_id"] != F.col("model_id")) & (
            (holder["first"] != F.col("sample_id")) | (holder["last"] != F.col("sample_id")))
    copied = F.exists("holders", elsewhere)
    same = F.exists("holders", lambda holder: elsewhere(holder) & (holder["target"] == F.col("target")))
    right = F.col("predicted") == F.col("target")
    judged = rows.join(holders, "content").select("model_id", right.alias("right"), copied.alias("copied"),
                                                  same.alias("same"))
    return judged.groupBy("model_id").agg(
        F.count("*").alias("n"), F.count_if("same").alias("n_same"),
        F.count_if(F.col("copied") & ~F.col("same")).alias("n_other"),
        (100 * F.avg(F.col("right").cast("int"))).alias("accuracy"),
        (100 * F.avg(F.when(~F.col("copied"), F.col("right").cast("int")))).alias("accuracy_alone"))


def validation_copy_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """How far each fold model's accuracy rests on images whose exact copy it was trained on."""
    contents = training_files(spark, folder).select(
        F.col("rel_path").alias("image_path"), F.sha2(F.to_json(content_key()), 256).alias("content"))
    paths = train_manifest_paths(spark, folder).select("sample_id", "image_path")
    return copy_leakage(materialize(
        heldout_rows(spark, folder).select("sample_id", "model_id", "target", "predicted").join(
            paths, "sample_id").join(contents, "image_path"), "copy_leakage"))


STRATIFIED_KFOLD_DRIFT_SQL = """
WITH merged AS (
  SELECT sample_id, target FROM train_manifest
  WHERE sample_id NOT IN (SELECT sample_id FROM train_manifest_update)
  UNION ALL SELECT sample_id, target FROM train_manifest_update
), before AS (
  SELECT sample_id, target, (row_number() OVER (ORDER BY target, md5('42:' || sample_id), sample_id) - 1) % 5 + 1 AS fold
  FROM train_manifest WHERE target BETWEEN 0 AND 499
), after AS (
  SELECT sample_id, target, (row_number() OVER (ORDER BY target, md5('42:' || sample_id), sample_id) - 1) % 5 + 1 AS fold
  FROM merged WHERE target BETWEEN 0 AND 499
)
SELECT coalesce(b.fold, 0)::INT AS fold_before, coalesce(a.fold, 0)::INT AS fold_after, count(*) AS n,
       count(*) FILTER (WHERE a.target <> b.target) AS n_relabelled
FROM before b FULL JOIN after a USING (sample_id) GROUP BY ALL
"""

STABLE_FOLD_UPDATE_SQL = """
WITH old AS (
  SELECT sample_id, (row_number() OVER (ORDER BY target, md5('42:' || sample_id), sample_id) - 1) % 5 + 1 AS fold
  FROM train_manifest WHERE target BETWEEN 0 AND 499
), merged AS (
  SELECT sample_id, target FROM train_manifest
  WHERE sample_id NOT IN (SELECT sample_id FROM train_manifest_update)
  UNION ALL SELECT sample_id, target FROM train_manifest_update
), placed AS (
  SELECT sample_id, target, fold FROM merged LEFT JOIN old USING (sample_id) WHERE target BETWEEN 0 AND 499
), new AS (
  SELECT sample_id, target, row_number() OVER (PARTITION BY target ORDER BY md5('42:' || sample_id), sample_id) AS r
  FROM placed WHERE fold IS NULL
), sizes AS (
  SELECT target, f, count(*) FILTER (WHERE fold = f) AS held, count(*) FILTER (WHERE fold IS NULL) AS n
  FROM placed, range(1, 6) t(f) GROUP BY ALL
), places AS (
  SELECT target, f, row_number() OVER (PARTITION BY target ORDER BY level, (f + 4 - target % 5) % 5) AS r
  FROM (SELECT target, f, unnest(range(held, held + n)) AS level FROM sizes)
)
SELECT sample_id, target, fold::INT AS fold, false AS is_new FROM placed WHERE fold IS NOT NULL
UNION ALL SELECT sample_id, target, f::INT, true FROM new JOIN places USING (target, r)
"""
