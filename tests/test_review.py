"""Review jobs against their SQL statements, their laws and a plain bootstrap."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelkit.operators import metrics as met
from labelkit.plans import annotation_review, model_review
from labelkit.plans.curation import Curated
from tests.sqlcheck import assert_matches

JOBS = [(annotation_review, "label_cooccurrence"), (annotation_review, "conflicting_annotations"), (annotation_review, "machine_label_precision"),
        (model_review, "class_error_report"), (model_review, "suspected_label_errors"), (model_review, "ensemble_threshold_search")]


@pytest.mark.parametrize("module,name", JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd, module, name):
    assert_matches(getattr(module, name)(spark, odd), getattr(module, f"{name.upper()}_SQL"), odd)


def test_gain_intervals_equal_a_plain_bootstrap(spark, odd):
    """The ends lie within the bounds of a bootstrap that draws image by image."""
    got = model_review.model_gain_intervals(spark, odd).collect()
    tuned = model_review.TunedModels(spark, odd)
    hits = tuned.predicted().groupBy("model_id", "id").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_true").alias("tp")).collect()
    true = {r.id: r.n_true for r in tuned.ev.items.collect()}
    place = {i: k for k, i in enumerate(true)}
    f2 = {r.model_id: np.zeros(len(true)) for r in tuned.models.collect()}
    for r in hits:
        p, c = r.tp / (r.n + met.EPS), r.tp / (true[r.id] + met.EPS)
        f2[r.model_id][place[r.id]] = 5 * p * c / (4 * p + c + met.EPS)
    assert [(r.model_a, r.model_b) for r in sorted(got)] == [(a, b) for a in sorted(f2) for b in sorted(f2) if a < b]
    rng = np.random.default_rng(5)
    for r in got:
        gain = f2[r.model_b] - f2[r.model_a]
        drawn = gain[rng.integers(0, len(gain), (20_000, len(gain)))].mean(axis=1)
        assert r.difference == pytest.approx(gain.mean(), abs=1e-9)
        low, high = np.percentile(drawn, [0.5, 6]), np.percentile(drawn, [94, 99.5])
        assert low[0] - 1e-9 <= r.low <= low[1] + 1e-9 and high[0] - 1e-9 <= r.high <= high[1] + 1e-9


def test_draws_do_not_depend_on_partitions(spark):
    groups = spark.createDataFrame([([float(i), 1.0], i + 1) for i in range(40)], "values array<double>, n long")
    one, many = [[(r.items, r.sums) for r in model_review.resampled_sums(groups.repartition(n), 2, 50).orderBy("resample").collect()] for n in (1, 7)]
    assert np.allclose([s for _, s in one], [s for _, s in many]) and [n for n, _ in one] == [n for n, _ in many]
    assert abs(np.mean([n for n, _ in one]) / 820 - 1) < 0.02


def test_delivering_again_changes_no_conflict(spark, odd):
    class Twice(Curated):
        @property
        def annotations(self):
            rows = self.ds.human_annotations
            return rows.unionByName(rows.withColumn("delivery_no", F.col("delivery_no") + 1))

    once = annotation_review.conflicting_annotations(spark, odd)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(annotation_review, "Curated", Twice)
        twice = annotation_review.conflicting_annotations(spark, odd)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0 and once.count() > 0
