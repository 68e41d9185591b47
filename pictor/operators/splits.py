"""Reproducible stratified splits, fold views and batches.

Randomness is an md5 key of the seed and sample id, so assignments do not depend on
partitioning, row order or retries.  Ranks are exact and computed per bucket of the
key (see ``pictor.operators.ranking``), so a dominant class is split over many tasks
instead of one window partition.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pictor.functions.draws import md5_key
from pictor.operators.ranking import hash_prefix_bucket, with_id_position, with_position


def _class_ranked(df: DataFrame, label: str, seed: int, name: str, within_class: bool
                  ) -> DataFrame:
    key = md5_key(seed, F.col("sample_id"))
    keyed = df.withColumn("_key", key)
    bucket = F.struct(F.col(label), hash_prefix_bucket(F.col("_key"), 2))
    within = [label] if within_class else []
    return with_position(keyed, [F.col(label), F.col("_key"), F.col("sample_id")], bucket,
                         name, within).drop("_key")


def stratified_kfold(df: DataFrame, label: str = "target", k: int = 5, seed: int = 42
                     ) -> DataFrame:
    """Adds ``fold`` in 1..k: rows ranked within class by md5('<seed>:<sample_id>'),
    classes laid end to end in label order, folds dealt round-robin.

    Folds then differ in size by at most 1 overall and within every class.
    """
    ranked = _class_ranked(df, label, seed, "_pos", within_class=False)
    return ranked.withColumn("fold", (F.col("_pos") % k + 1).cast("int")).drop("_pos")


def extend_folds(kept: DataFrame, new: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Places new samples into existing folds and returns them as (sample_id, target, fold).

    ``kept`` has target and fold (1..k), ``new`` has sample_id and target.  Within a target, the new samples
    go one after another (by md5('<seed>:<sample_id>')) to the fold that holds fewest rows of the
    target; ties go to the first fold from number ``target mod k + 1`` on, in a circle.  Filling folds
    this way raises the lowest ones level by level, so each sample's place follows from its rank alone.
    """
    held = kept.groupBy("target").agg(F.array(*(F.count_if(F.col("fold") == f + 1) for f in range(k))).alias("held"))
    ranked = _class_ranked(new.select("sample_id", "target"), "target", seed, "rank", within_class=True).join(
        held, "target", "left").withColumn("held", F.coalesce("held", F.array(*[F.lit(0).cast("long")] * k)))
    low = F.sort_array("held")
    # The level is full when the m lowest folds have taken up all samples before it, for each m.
    level = F.array_min(F.array(*(F.floor((F.col("rank") + sum((low[i] for i in range(m)), F.lit(0))) / m)
                                  for m in range(1, k + 1))))
    levelled = ranked.withColumn("level", level)
    below = sum((F.greatest(F.col("level") - F.col("held")[f], F.lit(0)) for f in range(k)), F.lit(0))
    circle = F.array(*((F.col("target") + f) % k + 1 for f in range(k)))
    still_open = F.filter(circle, lambda fold: F.get("held", fold - 1) <= F.col("level"))
    return levelled.select("sample_id", "target",
                           F.get(still_open, (F.col("rank") - below).cast("int")).cast("int").alias("fold"))


def grouped_kfold(df: DataFrame, group: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``group_id`` (smallest sample_id of the group) and ``fold``, one fold for each group.

    Groups of several rows are dealt round-robin from the largest down, so the folds' shares of them differ by
    the largest group at most.  All other rows are dealt as in ``stratified_kfold``.
    """
    groups = df.groupBy(group).agg(F.min("sample_id").alias("group_id"), F.count("*").alias("_n"))
    several = groups.where("_n > 1").select(group, "group_id", (-F.col("_n")).alias("_size"),
                                            md5_key(seed, F.col("group_id")).alias("_key"))
    dealt = with_position(several, ["_size", "_key", "group_id"],
                          F.struct("_size", hash_prefix_bucket(F.col("_key"))), "_pos").select(
        group, "group_id", (F.col("_pos") % k + 1).cast("int").alias("fold"))
    alone = df.join(groups.where("_n = 1").select(group, "group_id"), group)
    return df.join(dealt, group).unionByName(stratified_kfold(alone, "target", k, seed))


def holdout_quotas(counts: DataFrame, label: str, fraction: Fraction) -> DataFrame:
    """Validation rows per class: floor(n * f) each, then the remaining
    ceil(N * f) - sum go one each to the largest exact remainders (lower label first).

    ``counts`` has one row per class (label, n), so this is a class-sized table.
    """
    num, den = fraction.numerator, fraction.denominator
    staged = counts.select(label, "n", F.floor(F.col("n") * num / den).alias("base"),
                           ((F.col("n") * num) % den).alias("rem"))
    everything = Window.partitionBy()
    by_rem = Window.orderBy(F.col("rem").desc(), F.col(label).asc())
    total = F.sum("n").over(everything)
    target_v = F.floor((total * num + den - 1) / den)
    extra = target_v - F.sum("base").over(everything)
    return staged.select(
        label, (F.col("base") + F.when(F.row_number().over(by_rem) <= extra, 1).otherwise(0))
        .cast("long").alias("quota"))


def stratified_split(df: DataFrame, label: str = "target", fraction: float | Fraction = 0.2,
                     seed: int = 42) -> DataFrame:
    """Adds ``split``: 'val' for the first quota rows of each class (ranked as in
    ``stratified_kfold``) and 'train' for the rest, with exact quotas."""
    frac = Fraction(fraction).limit_denominator(1_000_000)
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    quotas = holdout_quotas(counts, label, frac)
    ranked = _class_ranked(df, label, seed, "_rank", within_class=True)
    # One quota per class: a class-sized table, broadcast to the rows when small.
    joined = ranked.join(quotas, label)
    split = F.when(F.col("_rank") < F.col("quota"), F.lit("val")).otherwise(F.lit("train"))
    return joined.withColumn("split", split).drop("_rank", "quota")


def fold_views(assigned: DataFrame, k: int = 5) -> DataFrame:
    """Every fold's train and validation view at once: one row per sample and cv_fold."""
    exploded = assigned.withColumn("cv_fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    role = F.when(F.col("fold") == F.col("cv_fold"), F.lit("val")).otherwise(F.lit("train"))
    return exploded.withColumn("role", role).withColumn("cv_fold", F.col("cv_fold").cast("int"))


def assign_batches(df: DataFrame, size: int = 256, seed: int = 42, epoch: int = 0,
                   shuffle: bool = True) -> DataFrame:
    """Adds ``position`` and ``batch_id = floor(position / size)``.

    Shuffled order is md5('<seed>:<epoch>:<sample_id>') then sample_id; unshuffled
    order is sample_id.  The last batch may be short.
    """
    if shuffle:
        keyed = df.withColumn("_key", md5_key(seed, epoch, F.col("sample_id")))
        ranked = with_position(keyed, [F.col("_key"), F.col("sample_id")],
                               hash_prefix_bucket(F.col("_key"), 3), "position").drop("_key")
    else:
        ranked = with_id_position(df, "sample_id", "position")
    return ranked.withColumn("batch_id", F.floor(F.col("position") / size).cast("long"))


def fold_balance(assigned: DataFrame, label: str = "target", k: int = 5) -> DataFrame:
    """Per class: rows, fewest and most rows in any fold (an empty fold counts 0), spread."""
    per_fold = assigned.groupBy(label, "fold").agg(F.count(F.lit(1)).alias("c"))
    out = per_fold.groupBy(label).agg(
        F.sum("c").alias("n_class"), F.min("c").alias("_min"), F.max("c").alias("max_per_fold"),
        F.count(F.lit(1)).alias("_folds"))
    min_per_fold = F.when(F.col("_folds") < k, F.lit(0)).otherwise(F.col("_min"))
    return out.select(label, F.col("n_class").cast("long").alias("n_class"),
                      min_per_fold.cast("long").alias("min_per_fold"),
                      F.col("max_per_fold").cast("long").alias("max_per_fold"),
                      (F.col("max_per_fold") - min_per_fold).cast("long").alias("spread"))


def select_samples(df: DataFrame, labelled: bool = True, image_col: str = "image") -> DataFrame:
    """Keeps the sample id with the image (and the label for training)."""
    cols = ["sample_id", image_col] + (["target"] if labelled else [])
    return df.select(*cols)
