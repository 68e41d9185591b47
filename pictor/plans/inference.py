"""Predicting the test images from their pixels with stored weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.operators import history as hs
from pictor.operators import inference
from pictor.operators.ranking import with_id_position
from pictor.plans.scoring import write_predictions
from pictor.session import materialize, run_dir
from pictor.sources.history import clean_history, val_history
from pictor.sources.images import decodable
from pictor.sources.manifests import normalise_path
from pictor.tables import IMAGE_ROOT_URI, read_table


def image_inference_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ensembles the stored fold models over clean and augmented views of every test image.

    Loads each fold's weights at the last epoch that set a strictly lower validation loss.  Writes
    the predictions as a headed CSV in ID order (``predictions``) and the test rows without a
    decodable file (``missing``).  Returns the predictions with their scores.
    """
    out = run_dir(spark, "image_inference")
    history = val_history(clean_history(read_table(spark, folder, "epoch_history")))
    chosen = hs.best_checkpoint(history).withColumnRenamed("best_epoch", "epoch")
    heads = inference.load_heads(read_table(spark, folder, "head_weights"), chosen)
    backbone = inference.load_backbone(read_table(spark, folder, "backbone_weights"))

    test = read_table(spark, folder, "test_manifest").select(
        "sample_id", "image_path", normalise_path(F.col("image_path")).alias("path"))
    files = decodable(read_table(spark, folder, "image_files"), IMAGE_ROOT_URI, "test").withColumnRenamed(
        "rel_path", "path")
    # The manifest is narrow: Spark sends it to the pixels while it is small enough.
    pictures = materialize(test).join(files, "path")
    scored = materialize(inference.ensemble_images(
        pictures, backbone, heads, read_table(spark, folder, "aug_policy")), "image_scores")
    test.join(scored, "sample_id", "left_anti").select("sample_id", "image_path").write.parquet(f"{out}/missing")
    numbered = materialize(with_id_position(
        test.select("sample_id", "image_path").join(scored, "sample_id"), "sample_id", "ID"), "image_predictions")
    write_predictions(numbered.select("ID", "image_path", "target"), f"{out}/predictions")
    return numbered.select("ID", "image_path", "target", "score", "clean_target", "clean_score")
