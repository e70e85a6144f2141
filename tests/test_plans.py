"""Plan properties: no Python in item-level jobs, and scans read only the columns they need."""

import contextlib
import io

import pytest

from labelkit.plans import curation, evaluation, predictions, sampling

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def formatted(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    curation.trainable_class_ranking, curation.curation_funnel, curation.item_sampling_weights,
    evaluation.best_threshold, evaluation.multilabel_validation_report, evaluation.top_k_accuracy,
    predictions.average_views, predictions.ensemble_submission, sampling.weighted_sample, sampling.stratified_split,
])
def test_item_level_jobs_stay_in_the_jvm(spark, small, job):
    plan = formatted(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_ranking_scan_reads_one_column(spark, small):
    plan = formatted(curation.trainable_class_ranking(spark, small))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<LabelName:string>" in schemas


def test_confidence_filter_reaches_the_scan(spark, small):
    plan = formatted(curation.item_sampling_weights(spark, small))
    assert "EqualTo(Confidence,1.0)" in plan
