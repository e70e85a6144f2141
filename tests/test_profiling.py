"""Profiling jobs against their SQL statements and approximate jobs against exact counts."""

import pytest

from labelkit.plans import profiling as prof
from tests.sqlcheck import assert_matches, connect

JOBS = ["vocabulary_slice", "label_coverage", "vocabulary_overlap", "label_eda_report", "top_labels_described",
        "described_class_counts", "known_item_overlap", "distinct_annotation_profile", "inverse_sqrt_class_weights",
        "minmax_sqrt_item_weights", "approx_top_classes"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, medium, name):
    assert_matches(getattr(prof, name)(spark, medium), getattr(prof, f"{name.upper()}_SQL"), medium)


@pytest.mark.parametrize("name", ["top_labels_described", "described_class_counts", "distinct_annotation_profile"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches(getattr(prof, name)(spark, odd), getattr(prof, f"{name.upper()}_SQL"), odd)


def test_approx_distinct_within_five_percent(spark, medium):
    exact = {r[0]: r for r in connect(medium).execute(prof.DISTINCT_ANNOTATION_PROFILE_SQL).fetchall()}
    for r in prof.approx_distinct_profile(spark, medium).collect():
        e = exact[r.source]
        assert r.rows == e[1]
        assert abs(r.labels - e[2]) <= 0.05 * e[2] and abs(r.images - e[3]) <= 0.05 * e[3]


def test_approx_images_per_class(spark, medium):
    sql = """SELECT LabelName, count(DISTINCT ImageID) FROM human_annotations WHERE Confidence = 1
             AND LabelName IN (SELECT label_code FROM class_vocab) AND ImageID NOT IN (SELECT ImageID FROM blocked_images)
             GROUP BY 1"""
    exact = dict(connect(medium).execute(sql).fetchall())
    got = {r.label_code: r.images for r in prof.approx_images_per_class(spark, medium).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert got[code] == n if n <= 100 else abs(got[code] - n) <= 0.1 * n


def test_label_quantiles_have_valid_ranks(spark, medium):
    sql = """SELECT count(*) FROM human_annotations WHERE Confidence = 1 AND LabelName IN (SELECT label_code FROM class_vocab)
             AND ImageID NOT IN (SELECT ImageID FROM blocked_images) GROUP BY ImageID"""
    values = sorted(v for (v,) in connect(medium).execute(sql).fetchall())
    n = len(values)
    last = 0
    for r in prof.approx_labels_per_item_quantiles(spark, medium).orderBy("q").collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1
        assert r.value >= last
        last = r.value


def test_score_quantiles_are_monotone(spark, medium):
    rows = prof.approx_score_quantiles(spark, medium).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model_id, []).append((r.q, r.value))
    for qs in by_model.values():
        vals = [v for _, v in sorted(qs)]
        assert vals == sorted(vals) and all(0 < v < 1 for v in vals)
