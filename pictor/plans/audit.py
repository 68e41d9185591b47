"""Dataset audit queries: label consistency, class sizes, image shapes and class health.

Class-level tables are bounded by the number of classes (the model's output size),
so windows over them run in one small task; everything per row is distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pictor.plans.duplicates import cross_class_copies
from pictor.plans.ingest import missing_or_broken_images
from pictor.sources import manifests as man
from pictor.sources.images import STATUS_OK, describe_files
from pictor.tables import IMAGE_ROOT_URI, read_table


def usual_targets(rows: DataFrame, key: str = "class_name") -> DataFrame:
    """Most frequent target per ``key``, ties to the lowest: key, usual_target, n_agree."""
    counts = rows.groupBy(key, "target").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("target").alias("t")))
    return (counts.groupBy(key).agg(best.alias("_b"))
            .select(key, F.col("_b.t").alias("usual_target"), (-F.col("_b.neg_n")).alias("n_agree")))


def manifest_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows whose path carries conflicting targets or whose target is unusual."""
    rows = man.labelled_rows(man.normalise_train_manifest(
        read_table(spark, folder, "train_manifest"))).select(
        "sample_id", "image_path", "class_name", "target")
    per_path = rows.groupBy("image_path").agg(
        F.count_distinct("target").alias("_n_targets"))
    usual = usual_targets(rows).select("class_name", "usual_target")
    joined = (rows.join(per_path, "image_path", "left")
              .join(usual, rows["class_name"].eqNullSafe(usual["class_name"]), "left")
              .drop(usual["class_name"]))
    conflict = (F.when(F.col("_n_targets") > 1, F.lit("path_conflict"))
                .when(F.col("target") != F.col("usual_target"), F.lit("class_mismatch")))
    return joined.select("sample_id", "image_path", "class_name", "target", "usual_target",
                         conflict.alias("conflict")).where(F.col("conflict").isNotNull())


def class_index_map(spark: SparkSession, folder: str) -> DataFrame:
    """Class code to class index, with codes whose index is shared or disputed flagged."""
    raw = read_table(spark, folder, "train_manifest")
    rows = (raw.where(F.col("class_name").isNotNull() & F.col("target").between(0, 499))
            .select(man.normalise_class(F.col("class_name")).alias("class_name"), "target"))
    totals = rows.groupBy("class_name").agg(F.count(F.lit(1)).alias("n_rows"))
    codes = usual_targets(rows).join(totals, "class_name")
    by_target = Window.partitionBy("usual_target")
    by_code = Window.orderBy("class_name")
    return codes.select(
        "class_name", F.col("usual_target").alias("target"), "n_rows", "n_agree",
        (F.count(F.lit(1)).over(by_target) > 1).alias("shared"),
        (F.row_number().over(by_code) - 1).cast("int").alias("sorted_rank"))


def image_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded image sizes and channel layouts by root, class and channel count."""
    files = describe_files(read_table(spark, folder, "image_files"), IMAGE_ROOT_URI).where(
        F.col("status") == STATUS_OK)
    cls = F.when(F.col("root") == "train", F.col("class_name"))
    return (files.groupBy("root", cls.alias("class_name"), "n_channels")
            .agg(F.count(F.lit(1)).alias("n_images"),
                 F.min("height").alias("min_height"), F.max("height").alias("max_height"),
                 F.min("width").alias("min_width"), F.max("width").alias("max_width"),
                 F.avg(F.col("height").cast("double") * F.col("width")).alias("mean_pixels")))


def dataset_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest rows, labelled rows, distinct classes and rows with a bad target."""
    raw = read_table(spark, folder, "train_manifest")
    ok = F.col("target").between(0, 499)
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ok).alias("n_labelled"),
        F.count_distinct(F.when(ok, F.col("target"))).alias("n_classes"),
    ).withColumn("n_bad_target", F.col("n_rows") - F.col("n_labelled"))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows per class, their share, and the rank by size."""
    rows = man.labelled_rows(read_table(spark, folder, "train_manifest"))
    counts = rows.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    by_size = Window.orderBy(F.col("n").desc(), F.col("target"))
    return counts.select("target", "n", (F.col("n") / F.sum("n").over(everything)).alias("share"),
                         F.row_number().over(by_size).cast("int").alias("rank"))


def class_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: rows, bad targets, file problems, repeated paths and cross-class copies."""
    rows = man.normalise_train_manifest(read_table(spark, folder, "train_manifest"))
    problems = (missing_or_broken_images(spark, folder).where(F.col("root") == "train")
                .select("sample_id", F.lit(True).alias("_file_problem")))
    bad_target = F.col("target").isNull() | ~F.col("target").between(0, 499)
    per_class = (rows.join(problems, "sample_id", "left")
                 .groupBy("class_name")
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_if(bad_target).alias("n_bad_target"),
                      F.count_if(F.col("_file_problem").isNotNull()).alias("n_file_problem"),
                      F.count_if(F.col("reason") == man.REASON_REPEATED_PATH)
                      .alias("n_repeated_path")))
    copies = (cross_class_copies(spark, folder)
              .groupBy(F.lower(F.col("dup_class")).alias("class_name"))
              .agg(F.count(F.lit(1)).alias("n_copies")))
    joined = per_class.join(copies, per_class["class_name"].eqNullSafe(copies["class_name"]),
                            "left").drop(copies["class_name"])
    return joined.select("class_name", "n_rows", "n_bad_target", "n_file_problem",
                         "n_repeated_path", F.coalesce("n_copies", F.lit(0)).alias("n_copies"))


# Reference SQL (DuckDB).
DATASET_CLASS_COUNTS_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE target BETWEEN 0 AND 499) AS n_labelled,
       count(DISTINCT target) FILTER (WHERE target BETWEEN 0 AND 499) AS n_classes,
       count(*) - count(*) FILTER (WHERE target BETWEEN 0 AND 499) AS n_bad_target
FROM train_manifest
"""

CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT target, count(*) AS n FROM train_manifest
           WHERE target BETWEEN 0 AND 499 GROUP BY target)
SELECT target, n, n / sum(n) OVER () AS share,
       row_number() OVER (ORDER BY n DESC, target)::INT AS rank
FROM c
"""

CLASS_INDEX_MAP_SQL = """
WITH r AS (
  SELECT lower(regexp_replace(class_name, '^\\s+|\\s+$', '', 'g')) AS class_name, target
  FROM train_manifest WHERE class_name IS NOT NULL AND target BETWEEN 0 AND 499
), c AS (SELECT class_name, target, count(*) AS n FROM r GROUP BY ALL),
u AS (SELECT class_name, arg_min(target, (-n, target)) AS target,
             max(n) AS n_agree, sum(n) AS n_rows FROM c GROUP BY class_name)
SELECT class_name, target, n_rows, n_agree,
       count(*) OVER (PARTITION BY target) > 1 AS shared,
       (row_number() OVER (ORDER BY class_name) - 1)::INT AS sorted_rank
FROM u
"""

IMAGE_SHAPE_PROFILE_SQL = """
WITH f AS (
  SELECT split_part(substr(file_path, 12), '/', 1) AS root,
         CASE WHEN split_part(substr(file_path, 12), '/', 1) = 'train'
              THEN split_part(substr(file_path, 18), '/', 1) END AS class_name,
         image.height AS h, image.width AS w, image.nChannels AS n_channels
  FROM image_files WHERE image IS NOT NULL AND image.width > 0
)
SELECT root, class_name, n_channels, count(*) AS n_images, min(h) AS min_height,
       max(h) AS max_height, min(w) AS min_width, max(w) AS max_width,
       avg(h::DOUBLE * w) AS mean_pixels
FROM f GROUP BY ALL
"""

_NORMALISED_SQL = """
SELECT sample_id,
       coalesce(lower(regexp_replace(class_name, '^\\s+|\\s+$', '', 'g')),
                CASE WHEN strpos(p, '/') > 0 THEN split_part(p, '/', 1) END) AS class_name,
       p AS image_path, target
FROM (SELECT *, regexp_replace(replace(regexp_replace(image_path, '^\\s+|\\s+$', '', 'g'),
             '\\', '/'), '^\\./', '') AS p FROM train_manifest)
"""

MANIFEST_LABEL_CONFLICTS_SQL = f"""
WITH r AS (SELECT * FROM ({_NORMALISED_SQL}) WHERE target BETWEEN 0 AND 499),
c AS (SELECT class_name, target, count(*) AS n FROM r GROUP BY ALL),
u AS (SELECT class_name, arg_min(target, (-n, target)) AS usual_target FROM c GROUP BY ALL),
p AS (SELECT image_path, count(DISTINCT target) AS k FROM r GROUP BY ALL)
SELECT r.sample_id, r.image_path, r.class_name, r.target, u.usual_target,
  CASE WHEN p.k > 1 THEN 'path_conflict' ELSE 'class_mismatch' END AS conflict
FROM r LEFT JOIN u ON r.class_name IS NOT DISTINCT FROM u.class_name
       LEFT JOIN p ON r.image_path = p.image_path
WHERE p.k > 1 OR r.target <> u.usual_target
"""


def _class_health_sql() -> str:
    from pictor.plans.duplicates import CROSS_CLASS_COPIES_SQL
    from pictor.plans.ingest import INGEST_TRAIN_MANIFEST_SQL, MISSING_OR_BROKEN_IMAGES_SQL
    return f"""
WITH b AS ({INGEST_TRAIN_MANIFEST_SQL}),
p AS (SELECT sample_id FROM ({MISSING_OR_BROKEN_IMAGES_SQL}) WHERE root = 'train'),
c AS (SELECT lower(dup_class) AS class_name, count(*) AS n
      FROM ({CROSS_CLASS_COPIES_SQL}) GROUP BY 1)
SELECT b.class_name, count(*) AS n_rows,
       count(*) FILTER (WHERE b.target IS NULL OR b.target < 0 OR b.target > 499)
         AS n_bad_target,
       count(*) FILTER (WHERE b.sample_id IN (SELECT sample_id FROM p)) AS n_file_problem,
       count(*) FILTER (WHERE b.reason = 'repeated_path') AS n_repeated_path,
       coalesce(max(c.n), 0) AS n_copies
FROM b LEFT JOIN c ON b.class_name IS NOT DISTINCT FROM c.class_name
GROUP BY b.class_name
"""


CLASS_HEALTH_REPORT_SQL = _class_health_sql()
