"""Evaluation jobs against their SQL statements, plus golden threshold cases."""

import os

import pytest
from pyspark.sql import functions as F

from labelkit.operators import metrics as met
from labelkit.plans import evaluation as ev
from tests.sqlcheck import assert_matches

JOBS = ["f2_at_threshold", "fbeta_curve", "best_threshold", "hit_counts", "top_k_accuracy",
        "multilabel_validation_report", "single_label_validation_report", "select_best_model", "weighted_bce",
        "weighted_cross_entropy", "label_count_mse", "softmax_focal_loss", "sigmoid_focal_loss", "tuning_targets",
        "cyclic_single_labels"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches(getattr(ev, name)(spark, odd), getattr(ev, f"{name.upper()}_SQL"), odd)


@pytest.mark.parametrize("name", ["best_threshold", "multilabel_validation_report", "top_k_accuracy"])
def test_job_matches_sql(spark, medium, name):
    assert_matches(getattr(ev, name)(spark, medium), getattr(ev, f"{name.upper()}_SQL"), medium)


@pytest.mark.parametrize("name", ["top_k_accuracy", "single_label_validation_report"])
def test_score_rows_that_list_no_class_count_as_misses(spark, small, scratch, name):
    for table in os.listdir(small):
        if table != "model_logits.parquet":
            os.symlink(f"{small}/{table}", f"{scratch}/{table}")
    scores = spark.read.parquet(f"{small}/model_logits.parquet")
    emptied = F.crc32(F.col("image_id")) % 4 == 0
    (scores.withColumn("label_codes", F.when(emptied, F.array().cast("array<string>")).otherwise(F.col("label_codes")))
     .withColumn("logits", F.when(emptied, F.array().cast("array<float>")).otherwise(F.col("logits")))
     .coalesce(1).write.parquet(f"{scratch}/written"))
    os.symlink(next(f"{scratch}/written/{f}" for f in os.listdir(f"{scratch}/written") if f.endswith(".parquet")),
               f"{scratch}/model_logits.parquet")
    assert_matches(getattr(ev, name)(spark, scratch), getattr(ev, f"{name.upper()}_SQL"), scratch)


def _cells(spark, rows):
    return spark.createDataFrame(rows, "model_id string, id string, label_code string, probability double, is_true boolean")


def test_lowest_of_tied_thresholds(spark):
    cells = _cells(spark, [("m", "x", "a", 0.9, True), ("m", "x", "b", 0.3, False)])
    items = spark.createDataFrame([("x", 1)], "id string, n_true long")
    models = spark.createDataFrame([("m",)], "model_id string")
    best = met.best_threshold(met.f2_curve(cells, items, models, met.SEARCH_GRID)).collect()[0]
    assert best.threshold == pytest.approx(0.30)
    assert best.f2 == pytest.approx(1.0, abs=1e-6)


def test_all_zero_scores_pick_lowest(spark):
    cells = _cells(spark, [("m", "x", "a", 0.001, True)])
    items = spark.createDataFrame([("x", 1), ("y", 0)], "id string, n_true long")
    models = spark.createDataFrame([("m",)], "model_id string")
    best = met.best_threshold(met.f2_curve(cells, items, models, met.SEARCH_GRID)).collect()[0]
    assert (best.threshold, best.f2) == (0.01, 0.0)


def test_curve_equals_direct_means(spark):
    rows = [("m", f"i{i}", c, p, t) for i, (c, p, t) in enumerate(
        [("a", 0.07, True), ("b", 0.55, False), ("a", 0.31, True), ("c", 0.95, True), ("b", 0.2, True)])]
    rows += [("m", "i0", "d", 0.6, False), ("m", "i2", "e", 0.05, True)]
    cells = _cells(spark, rows)
    items = spark.createDataFrame([(f"i{i}", n) for i, n in enumerate([1, 1, 2, 1, 1, 3])], "id string, n_true long")
    models = spark.createDataFrame([("m",)], "model_id string")
    curve = {round(r.threshold, 2): r.f2 for r in met.f2_curve(cells, items, models, met.CURVE_GRID).collect()}
    for t in met.CURVE_GRID:
        direct = met.f2_at(cells, items, models, F.lit(t)).collect()[0].f2
        assert curve[t] == pytest.approx(direct, abs=1e-12)
