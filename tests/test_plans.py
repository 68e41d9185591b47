"""Physical-plan properties: pushed filters, pruned columns, JVM-only operators."""

from __future__ import annotations

import pytest

from pictor.plans import audit, duplicates, evaluation, splits

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "AggregateInPandas", "PythonMapInArrow")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    evaluation.accuracy_by_group, evaluation.cross_entropy_by_group,
    evaluation.asymmetric_loss_by_group, evaluation.epoch_metrics_from_scores,
    evaluation.per_class_accuracy, evaluation.approx_per_class_loss_quantiles,
    splits.stratified_kfold_assignment, splits.stratified_holdout_split,
    splits.batch_assignment,
    audit.class_distribution,
])
def test_no_python_stage(spark, sf001, query):
    plan = executed_plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_duplicate_audit_runs_on_the_jvm(spark, sf001):
    plan = executed_plan(duplicates.duplicate_pairs(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scores_scan_prunes_and_pushes_view_filter(spark, sf001):
    plan = executed_plan(evaluation.accuracy_by_group(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "model_id" in line][0]
    assert "EqualTo(view_id,0)" in scan
    assert "ReadSchema: struct<sample_id:bigint,model_id:int,view_id:int,logits" in scan


def test_image_scan_reads_only_needed_fields(spark, sf001):
    plan = duplicates.training_files(spark, sf001).select("file_path", "height")
    scan = [line for line in executed_plan(plan).splitlines() if "FileScan" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert read_schema.startswith("struct<file_path:string,image:struct<height:int,width:int>>")
