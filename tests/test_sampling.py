"""Shuffles, splits and weighted draws: permutations, exact split sizes and draw distributions."""

import math

import pytest
from pyspark.sql import functions as F

from labelkit.functions.weights import inverse_frequency_weight
from labelkit.operators import sampling as smp
from labelkit.plans import sampling as jobs
from tests.sqlcheck import assert_matches


def test_shuffle_is_a_permutation_independent_of_partitioning(spark):
    items = spark.range(5000).select(F.format_string("id%05d", "id").alias("k"))
    a = {r.k: r.pos for r in smp.seeded_shuffle(items, "k", 3).collect()}
    b = {r.k: r.pos for r in smp.seeded_shuffle(items.repartition(13), "k", 3).collect()}
    assert a == b and sorted(a.values()) == list(range(5000))
    c = {r.k: r.pos for r in smp.seeded_shuffle(items, "k", 4).collect()}
    assert c != a


def test_train_val_split_truncates(spark):
    items = spark.createDataFrame([(f"i{i}",) for i in range(19)], "ImageID string")
    split = smp.train_val_split(smp.seeded_shuffle(items, "ImageID"))
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 17, "val": 2}


def within(count, n, p):
    return abs(count - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1


def test_one_heavy_item_among_many_light_ones(spark):
    """Item 0 weighs as much as the 3,000 others together."""
    items = spark.range(3001).select(F.col("id").alias("item"), F.when(F.col("id") == 0, 3000.0).otherwise(1.0).alias("weight"))
    draws = smp.weighted_sample(items, "item", "weight", 7000, seed=11)
    assert sorted(r.draw_id for r in draws.select("draw_id").collect()) == list(range(7000))
    assert within(draws.filter("item = 0").count(), 7000, 0.5)
    assert within(draws.filter("item BETWEEN 1 AND 600").count(), 7000, 0.1)


def test_weighted_draws_do_not_depend_on_partitions(spark):
    items = spark.range(2500).select(F.col("id").alias("item"), (F.lit(0.25) + F.col("id") % 3).alias("weight"))
    one, other = (smp.weighted_sample(df, "item", "weight", 40_000, seed=5) for df in (items.coalesce(1), items.repartition(9)))
    assert one.exceptAll(other).count() == 0 and one.count() == 40_000
    total = sum(0.25 + i % 3 for i in range(2500))
    for k in range(3):
        assert within(one.filter(F.col("item") % 3 == k).count(), 40_000, sum(0.25 + k for i in range(2500) if i % 3 == k) / total)


def test_strata_of_one_two_and_seven(spark):
    items = spark.createDataFrame([(f"{name}{i}", name) for name, size in (("lone", 1), ("pair", 2), ("week", 7)) for i in range(size)], "id string, stratum string")
    got = smp.stratified_split(items, "id", "stratum", 3).collect()
    tests = {name: sum(r.split == "test" for r in got if r.stratum == name) for name in ("lone", "pair", "week")}
    assert len(got) == 10 and sum(tests.values()) == 3 and all(abs(tests[name] - 0.3 * size) < 1 for name, size in (("lone", 1), ("pair", 2), ("week", 7)))


def test_stratified_split_on_curated_images(spark, small):
    out = jobs.stratified_split(spark, small)
    n = out.count()
    tests = out.filter(F.col("split") == "test").count()
    assert tests == math.ceil(0.3 * n)
    for r in out.groupBy("stratum").agg(F.count("*").alias("m"), F.sum((F.col("split") == "test").cast("int")).alias("t")).collect():
        assert abs(r.t - 0.3 * r.m) < 1


def test_multi_hot_targets_match_sql(spark, odd):
    assert_matches(jobs.multi_hot_targets(spark, odd), jobs.MULTI_HOT_TARGETS_SQL, odd)


def test_missing_files_match_sql(spark, odd):
    assert_matches(jobs.missing_image_files(spark, odd), jobs.MISSING_IMAGE_FILES_SQL, odd)


def test_filtered_shuffle_ids(spark, small):
    out = jobs.filtered_shuffle(spark, small)
    assert_matches(out.select("ImageID"), jobs.FILTERED_SHUFFLE_IDS_SQL, small)
    assert sorted(r.pos for r in out.collect()) == list(range(out.count()))


def test_epoch_manifest_full_batches(spark, small):
    m = jobs.train_epoch_manifest(spark, small)
    assert m.count() == 102336
    assert m.agg(F.max("batch_id")).collect()[0][0] == 1065
    assert m.filter(F.col("num_target") != F.size("target_idx")).count() == 0


def test_single_label_choice_is_an_entry(spark, small):
    m = jobs.single_label_epoch_manifest(spark, small)
    targets = jobs.multi_hot_targets(spark, small).select("ImageID", "label_idx")
    bad = m.join(targets.withColumnRenamed("label_idx", "all"), "ImageID").filter(~F.array_contains("all", F.col("label_idx")))
    assert m.count() == 102336 and bad.count() == 0
    assert m.filter(F.col("label_count") > 3).count() == 0


def test_validation_subset_is_ordered_by_position(spark, small):
    v = jobs.validation_subset(spark, small).orderBy("row").collect()
    split = {r.ImageID: r.pos for r in jobs.train_val_split(spark, small).collect()}
    positions = [split[r.ImageID] for r in v]
    assert positions == sorted(positions) and [r.row for r in v] == list(range(len(v)))


def test_rarity_basis_is_one_coin(spark, small):
    out = jobs.rarity_resample(spark, small, epoch=3)
    assert out.select("basis").distinct().count() == 1
    assert out.select("basis").first()[0] == smp.rarity_basis(1234, 3)


@pytest.mark.parametrize("seed", [1, 2])
def test_histogram_counts_all_entries(spark, small, seed):
    h = jobs.sample_class_histogram(spark, small, n=5000, seed=seed)
    assert h.agg(F.sum("labels")).collect()[0][0] >= 5000


def test_split_sizes_on_curated_images(spark, small):
    out = jobs.train_val_split(spark, small)
    n = out.count()
    assert out.filter(F.col("split") == "train").count() == math.floor(0.9 * n)
    assert out.filter((F.col("split") == "train") != (F.col("pos") < math.floor(0.9 * n))).count() == 0


def test_histogram_equals_labels_of_drawn_images(spark, small):
    from labelkit.plans.curation import Curated
    c = Curated(spark, small)
    stats = c.item_statistics()
    weighted = stats.withColumn("weight", inverse_frequency_weight(F.col("rare_counts")))
    draws = smp.weighted_sample(weighted, "ImageID", "weight", 3000, 5)
    hist = smp.sample_histogram(draws, stats, "ImageID")
    total = hist.agg(F.sum("labels")).collect()[0][0]
    expected = draws.join(stats, "ImageID").agg(F.sum("obj_num")).collect()[0][0]
    assert total == expected


def test_draw_counts_add_up(spark, small):
    got = jobs.sample_draw_counts(spark, small, n=5000).collect()
    assert sum(r.draws for r in got) == 5000 and got == sorted(got, key=lambda r: (-r.draws, r.ImageID))
    assert {r.ImageID: r.draws for r in got} == {r.ImageID: r["count"] for r in jobs.weighted_sample(spark, small, n=5000).groupBy("ImageID").count().collect()}


def test_single_label_validation_set(spark, small):
    from labelkit.plans.curation import Curated
    labels = {r.ImageID: r.labels for r in Curated(spark, small).item_statistics().collect()}
    index = {r.label_code: r.class_idx for r in Curated(spark, small).ranking().collect()}
    val = {r.ImageID for r in jobs.train_val_split(spark, small).filter("split = 'val'").collect() if len(labels[r.ImageID]) <= 3}
    got = jobs.single_label_validation_set(spark, small, selected=5).collect()
    assert sorted((r.ImageID, r.val_index) for r in got) == sorted((i, v) for i in val for v in (0, 2))
    assert sorted({(r.row, r.selected) for r in got}) == [(i, i < 5) for i in range(len(val))]
    for r in got:
        own = labels[r.ImageID]
        assert (r.label_count, r.label_code, r.class_idx) == (len(own), own[r.val_index % len(own)], index[r.label_code])
