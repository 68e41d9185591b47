"""Jobs in a session without the recommended settings."""

import pytest
from pyspark.sql import functions as F

from pictor.plans import images, training

ARROW = "spark.sql.execution.arrow.pyspark.enabled"


@pytest.fixture
def plain(spark):
    spark.conf.set(ARROW, "false")
    yield spark
    spark.conf.set(ARROW, "true")


@pytest.mark.parametrize("job", [
    training.fit_linear_head, training.cv_head_training_job, training.holdout_baseline_job,
    images.cv_image_training_job])
def test_training_jobs_need_no_arrow_setting(plain, sf001, job):
    assert job(plain, sf001).count() > 0


def test_scan_of_one_root_is_pushed_down(spark, sf001, capsys):
    from pictor.sources.images import decodable
    from pictor.tables import IMAGE_ROOT_URI, read_table
    decodable(read_table(spark, sf001, "image_files"), IMAGE_ROOT_URI, "train").select(
        F.col("rel_path")).explain()
    assert "StringStartsWith(file_path" in capsys.readouterr().out
