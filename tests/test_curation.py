"""Curation operators on hand-made annotations and, through their SQL statements, on real tables."""

import pytest

from labelkit.operators import curation as cur
from labelkit.operators import vocabulary as voc
from labelkit.plans import curation as jobs
from labelkit.sources import schemas
from tests.sqlcheck import assert_matches


@pytest.fixture()
def edge(spark):
    ann = spark.createDataFrame(
        [("i1", "a", 1.0), ("i1", "b", 1.0), ("i2", "a", 1.0), ("i2", "c", 0.0), ("i3", "a", 1.0), ("i3", "z", 1.0),
         ("i4", "b", 1.0), ("i5", "c", 1.0)], "ImageID string, LabelName string, Confidence double")
    vocab = voc.Vocabulary(spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "label_code string"))
    blocked = cur.blocked_lookup(spark.createDataFrame([("i4", "test")], "ImageID string, reason string"))
    return ann, vocab, blocked


def test_counts_and_ranking_ties(edge):
    ann, vocab, _ = edge
    got = {r.label_code: (r.counts, r.class_idx) for r in voc.trainable_ranking(ann, vocab).collect()}
    assert got == {"a": (3, 0), "c": (2, 1), "b": (2, 2)}


def test_label_sets_and_statistics(edge):
    ann, vocab, blocked = edge
    pos = cur.positive_annotations(ann, vocab, blocked)
    sets = {r.ImageID: r.labels for r in cur.build_label_sets(pos).collect()}
    assert sets == {"i1": ["a", "b"], "i2": ["a"], "i3": ["a"], "i5": ["c"]}
    stats = {r.ImageID: (r.obj_num, r.total_counts, r.avg_counts, r.rare_counts)
             for r in cur.item_statistics(pos, voc.class_counts(ann, vocab), vocab).collect()}
    assert stats == {"i1": (2, 5, 2, 2), "i2": (1, 3, 3, 3), "i3": (1, 3, 3, 3), "i5": (1, 2, 2, 2)}


def test_funnel_never_grows(edge):
    ann, vocab, blocked = edge
    rows = {r.stage: (r.rows, r.classes, r.images) for r in cur.curation_funnel(ann, vocab, blocked).collect()}
    assert rows == {"all": (8, 4, 5), "known_class": (7, 3, 5), "confident": (6, 3, 5), "not_blocked": (5, 3, 4)}


@pytest.mark.parametrize("name, sql", [
    ("trainable_class_ranking", jobs.RANKED_CLASSES_SQL),
    ("tuning_class_ranking", jobs.TUNING_RANKED_CLASSES_SQL),
    ("tuning_item_statistics", jobs.TUNING_ITEM_STATISTICS_SQL),
    ("curation_funnel", jobs.CURATION_FUNNEL_SQL),
    ("parse_tuning_labels", jobs.PARSED_TUNING_LABELS_SQL),
    ("item_sampling_weights", jobs.ITEM_SAMPLING_WEIGHTS_SQL),
    ("class_loss_weights", jobs.CLASS_LOSS_WEIGHTS_SQL),
    ("delivery_quality_report", jobs.DELIVERY_QUALITY_SQL),
    ("annotation_ingest_validation", jobs.VALID_ANNOTATIONS_SQL),
])
def test_jobs_match_sql_on_odd_rows(spark, odd, name, sql):
    assert_matches(getattr(jobs, name)(spark, odd), sql, odd)


def test_curated_statistics_match_sql(spark, medium):
    stats = jobs.curate_training_set(spark, medium)
    cols = ["ImageID", "obj_num", "total_counts", "avg_counts", "rare_counts", "labels"]
    assert_matches(stats.select(*cols), jobs.CURATED_ITEM_STATISTICS_SQL, medium)
    n = stats.count()
    assert sorted(r.pos for r in stats.select("pos").collect()) == list(range(n))


def test_label_sets_positions_are_a_permutation(spark, small):
    sets = jobs.training_label_sets(spark, small)
    assert_matches(sets.drop("pos"), jobs.LABEL_SETS_SQL, small)
    n = sets.count()
    assert sorted(r.pos for r in sets.select("pos").collect()) == list(range(n))


def test_reloaded_delivery_replaces_its_rows(spark, scratch):
    """Made-up rows; an id or a code that ends in a line break is invalid."""
    def delivery(*rows):
        return spark.createDataFrame([(i, None, c, 1.0, None, d) for i, c, d in rows], schemas.HUMAN_ANNOTATIONS)
    a, b, c = "a" * 16, "b" * 16, "c" * 16
    jobs.load_annotations(delivery((a, "/m/1", 1), (a, "/m/1", 1), (b, "/m/1", 2), (b + "\n", "/m/1", 2), (b, "/m/1\n", 2)), scratch)
    assert sorted(r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == ["bad_image_id", "bad_label"]
    stored = jobs.load_annotations(delivery((b, "/m/1", 2), (c, "/m/2", 2)), scratch)
    assert sorted((r.ImageID, r.delivery_no) for r in stored.collect()) == [(a, 1), (b, 2), (c, 2)]
    # Delivery 2 has no invalid rows any more, and then no valid ones.
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 0
    stored = jobs.load_annotations(delivery((b + "\n", "/m/1", 2)), scratch)
    assert [(r.ImageID, r.delivery_no) for r in stored.collect()] == [(a, 1)]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["bad_image_id"]
