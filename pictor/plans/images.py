"""Image-table queries: preprocessing, augmentation, edge maps, features, image training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.operators import images as im
from pictor.operators import splits as sp
from pictor.operators import training as tr
from pictor.plans.ingest import attach_files, attach_images, train_manifest_paths
from pictor.session import materialize, run_dir
from pictor.sources.images import decodable
from pictor.sources.manifests import labelled_rows
from pictor.tables import IMAGE_ROOT_URI, read_table

SEED = 42


def decoded_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return decodable(read_table(spark, folder, "image_files"), IMAGE_ROOT_URI, root)


def preprocess_images(spark: SparkSession, folder: str, size: int = 448) -> DataFrame:
    """Every decodable image resized to size x size, normalised, channels first."""
    return im.preprocess_images(decoded_files(spark, folder), "file_path", size)


def augment_images(spark: SparkSession, folder: str, copies: int = 2) -> DataFrame:
    """Two randomly augmented copies (flip, rotation, brightness, contrast) per training row."""
    return im.augment_images(attach_images(spark, folder), "sample_id", copies, SEED, "basic")


def policy_augment(spark: SparkSession, folder: str) -> DataFrame:
    """One view per decodable image with a randomly drawn two-step sub-policy applied."""
    policy = read_table(spark, folder, "aug_policy")
    return im.policy_augment(decoded_files(spark, folder), policy, "file_path", (1,), SEED)


def edge_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Line-drawing version of every decodable image."""
    return im.edge_maps(decoded_files(spark, folder), "file_path", 1.0)


def extract_features(spark: SparkSession, folder: str, augmented_views: int = 2) -> DataFrame:
    """Features of every decodable image (view 0) and of policy-augmented views 1..n of
    the training images, from one frozen backbone; written to the shared folder."""
    out = run_dir(spark, "features")
    backbone = im.ProjectionBackbone(dim=64, size=32)
    files = decoded_files(spark, folder)
    every_view = F.array(*[F.lit(v) for v in range(augmented_views + 1)])
    views = F.when(F.col("root") == "train", every_view).otherwise(F.array(F.lit(0)))
    features = im.extract_features(files, backbone, "file_path",
                                   policy=read_table(spark, folder, "aug_policy"),
                                   views=views, seed=SEED)
    features.write.parquet(out)
    return spark.read.parquet(out)


def cv_image_training_job(spark: SparkSession, folder: str, max_epochs: int = 30,
                          augmented_views: int = 1) -> DataFrame:
    """Five-fold training on resized, policy-augmented training images.

    The backbone is frozen (it is a fixed feature extractor), so each fold trains a
    linear head on its features: clean views of all labelled rows with a file, plus
    ``augmented_views`` augmented views of each training row, which only train.
    Writes history (``history``) and weights for every fold and epoch
    (``checkpoints``); returns per fold the sizes, chosen epoch, loss and accuracy.
    """
    out = run_dir(spark, "cv_image_training")
    labelled = labelled_rows(read_table(spark, folder, "train_manifest")).select(
        "sample_id", "target")
    folds = sp.stratified_kfold(labelled, "target", 5, SEED).select("sample_id", "fold")
    # Folds are joined to the narrow manifest, so pixels are joined only once.
    manifest = materialize(train_manifest_paths(spark, folder).join(folds, "sample_id"),
                           "image_training_manifest")
    images = attach_files(spark, folder, manifest)
    backbone = im.ProjectionBackbone(dim=64, size=32)
    feats = im.extract_features(images, backbone, "sample_id",
                                policy=read_table(spark, folder, "aug_policy"),
                                views=tuple(range(augmented_views + 1)), seed=SEED)
    meta = images.select("sample_id", "target", "fold")
    rows = (feats.join(meta, "sample_id")
            .select("sample_id", "target", "fold",
                    F.transform("features", lambda x: x.cast("double")).alias("features"),
                    (F.col("view_id") > 0).alias("augmented")))
    rows = tr.prepare_rows(rows, "image_training_rows")
    config = tr.HeadConfig(max_epochs=max_epochs)
    heads = [1, 2, 3, 4, 5]
    result = tr.fit_heads(rows, heads, config, run_id="cv_image",
                          checkpoint_path=f"{out}/checkpoints")
    tr.history_frame(spark, result).write.parquet(f"{out}/history")
    clean_rows = rows.where(~F.col("augmented"))
    sizes = clean_rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n_val"))
    total = clean_rows.count()
    rows.unpersist()
    chosen = [(f, int(result.best[h][0]), float(result.best[h][1]), float(result.best[h][2]))
              for h, f in enumerate(heads) if h in result.best]
    best = spark.createDataFrame(chosen, "fold int, best_epoch int, val_loss double, "
                                         "val_accuracy double")
    return best.join(sizes, "fold").select(
        "fold", (F.lit(total) - F.col("n_val")).alias("n_train"), "n_val", "best_epoch",
        "val_loss", "val_accuracy")
