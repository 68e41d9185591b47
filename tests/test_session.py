"""The shared working folder when the session names none."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
from pictor.session import materialize, shared_dir
assert spark.conf.get("spark.checkpoint.dir", None) in (None, "")
folder = shared_dir(spark)
assert folder and folder == shared_dir(spark)
print("rows", materialize(spark.range(7)).count())
spark.stop()
"""


def test_local_session_without_checkpoint_setting(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path))
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], env=env,
                         capture_output=True, text=True, timeout=300)
    assert "rows 7" in out.stdout, out.stderr[-2000:]


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from pictor.__main__ import jobs, main
    assert {"duplicate_audit_job", "cv_head_training_job", "streaming_duplicate_watch"} <= set(jobs())
    out = str(tmp_path / "per_class")
    assert main(["duplicates_per_class", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == duplicates_per_class_count(spark, sf001)


def duplicates_per_class_count(spark, folder):
    from pictor.plans import duplicates
    return duplicates.duplicates_per_class(spark, folder).count()
