"""Prediction and submission jobs against their SQL statements; file round trips."""

import pytest

from labelkit.plans import predictions as pr
from labelkit.sources import schemas
from labelkit.sources.sinks import submission_rows, write_submission
from labelkit.sources.tables import read_csv
from tests.sqlcheck import assert_matches

JOBS = ["sigmoid_probabilities", "softmax_probabilities", "average_views", "threshold_decode_labels",
        "predict_submission", "ensemble_submission", "top_three_predictions", "popularity_baseline_submission",
        "merge_shard_predictions", "score_store"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches(getattr(pr, name)(spark, odd), getattr(pr, f"{name.upper()}_SQL"), odd)


def test_write_submission_matches_sql(spark, medium):
    assert_matches(pr.write_submission_job(spark, medium), pr.WRITE_SUBMISSION_SQL, medium)


def test_softmax_rows_sum_to_one(spark, medium):
    sums = pr.softmax_probabilities(spark, medium).groupBy("image_id", "model_id", "view").sum("probability").collect()
    assert all(abs(r[3] - 1) < 1e-9 for r in sums)


def test_submission_keeps_empty_labels_and_ids(spark, scratch):
    template = spark.createDataFrame([("x1", "p"), ("x2", "p"), ("007", "p")], "image_id string, labels string")
    preds = spark.createDataFrame([("x1", ["a", "b"]), ("007", [])], "image_id string, labels array<string>")
    rows = submission_rows(template, preds)
    path = write_submission(rows, f"{scratch}/sub")
    back = {r.image_id: r.labels or "" for r in read_csv(spark, path, schemas.SUBMISSION_CSV).collect()}
    assert back == {"x1": "a b", "x2": "", "007": ""}


def test_unknown_predicted_id_fails(spark):
    template = spark.createDataFrame([("x1", "p")], "image_id string, labels string")
    preds = spark.createDataFrame([("nope", ["a"])], "image_id string, labels array<string>")
    with pytest.raises(Exception):
        submission_rows(template, preds).collect()


def test_concat_by_position(spark):
    a = spark.createDataFrame([(0, "x", "a"), (1, "y", ""), (2, "z", None)], "pos long, image_id string, labels string")
    b = spark.createDataFrame([(0, "q", "b c"), (1, "r", "d")], "pos long, image_id string, labels string")
    got = {r.image_id: r.labels for r in pr.concat_by_position(a, b).collect()}
    assert got == {"x": "a b c", "y": "d", "z": ""}


def test_submission_strings_survive_the_file(spark, scratch):
    from labelkit.sources.sinks import read_submission
    # made-up label strings with edge blanks, a tab and a line break
    rows = spark.createDataFrame([("a", "  x y "), ("b", "x\ty"), ("c", "x\ny"), ("d", "")], "image_id string, labels string")
    back = {r.image_id: r.labels for r in read_submission(spark, write_submission(rows, f"{scratch}/s")).collect()}
    assert back == {"a": "  x y ", "b": "x\ty", "c": "x\ny", "d": ""}
