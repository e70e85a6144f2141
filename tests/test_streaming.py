"""Streaming delivery jobs: results equal the batch answers with a stop and restart in the middle."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labelkit.operators.curation import blocked_lookup
from labelkit.operators.vocabulary import Vocabulary
from labelkit.sources import schemas
from labelkit.sources.tables import DataSet
from labelkit.streaming import deliveries as dl
from tests.sqlcheck import assert_matches


def land(root, folder, lo, hi):
    """Write deliveries lo..hi of the annotation table as one file each, oldest first."""
    table = pq.read_table(f"{root}/human_annotations.parquet")
    os.makedirs(folder, exist_ok=True)
    for d in range(lo, hi + 1):
        part = table.filter(pc.equal(table.column("delivery_no"), pa.scalar(d, pa.int32())))
        if part.num_rows:
            path = f"{folder}/d{d:05d}.parquet"
            pq.write_table(part, path)
            os.utime(path, (1_000_000 + d, 1_000_000 + d))


@pytest.fixture()
def stream_parts(spark, small, scratch):
    def run(job):
        inbox = f"{scratch}/inbox"
        land(small, inbox, 1, 60)
        job(dl.read_deliveries(spark, inbox, 7))
        land(small, inbox, 61, 400)
        return job(dl.read_deliveries(spark, inbox, 50))
    return run


def test_class_counts_survive_restart(spark, small, scratch, stream_parts):
    vocab = Vocabulary(DataSet(spark, small).class_vocab)
    out = stream_parts(lambda s: dl.stream_class_counts(spark, s, vocab, f"{scratch}/state"))
    sql = """SELECT LabelName AS label_code, count(*)::BIGINT AS counts FROM human_annotations
             WHERE LabelName IN (SELECT label_code FROM class_vocab) GROUP BY 1"""
    assert_matches(out, sql, small)


def test_item_statistics_survive_restart(spark, small, scratch, stream_parts):
    ds = DataSet(spark, small)
    vocab, blocked = Vocabulary(ds.class_vocab), blocked_lookup(ds.blocked_images)
    out = stream_parts(lambda s: dl.stream_item_statistics(spark, s, vocab, blocked, f"{scratch}/state"))
    sql = """WITH positive AS (SELECT ImageID, LabelName FROM human_annotations WHERE Confidence = 1
               AND LabelName IN (SELECT label_code FROM class_vocab) AND ImageID NOT IN (SELECT ImageID FROM blocked_images)),
             counts AS (SELECT LabelName, count(*) AS c FROM human_annotations WHERE LabelName IN (SELECT label_code FROM class_vocab) GROUP BY 1)
             SELECT ImageID, count(*)::INT AS obj_num, sum(c)::BIGINT AS total_counts, (sum(c) // count(*))::BIGINT AS avg_counts,
                    min(c)::BIGINT AS rare_counts FROM positive JOIN counts USING (LabelName) GROUP BY ImageID"""
    assert_matches(out, sql, small)


def test_watermark_same_for_any_grouping(spark, small, scratch, stream_parts):
    one = stream_parts(lambda s: dl.stream_daily_counts(spark, s, f"{scratch}/a")[0])
    inbox = f"{scratch}/all"
    land(small, inbox, 1, 400)
    daily, quarantine = dl.stream_daily_counts(spark, dl.read_deliveries(spark, inbox, 13), f"{scratch}/b")
    assert one.exceptAll(daily).count() == 0 and daily.exceptAll(one).count() == 0
    assert quarantine.filter(F.col("labeled_at").isNotNull() & F.col("watermark").isNull()).count() == 0


def test_daily_activity_batch_equals_stream(spark, small, scratch, stream_parts):
    out = stream_parts(lambda s: dl.stream_daily_activity(spark, s, f"{scratch}/state"))
    batch = dl.daily_activity(DataSet(spark, small).human_annotations)
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def test_delivery_in_two_files_does_not_raise_its_own_watermark(spark, scratch):
    """Made-up rows: delivery 2 arrives as two files in two batches, the newer times first."""
    for delivery, day in [(1, 10), (2, 30), (2, 11), (3, 12)]:
        row = spark.createDataFrame([("i", "s", "/m/1", 1.0, delivery)], "ImageID string, Source string, LabelName string, Confidence double, delivery_no int")
        (row.withColumn("labeled_at", F.timestamp_seconds(F.lit(86_400 * day))).select(*schemas.HUMAN_ANNOTATIONS.names)
         .coalesce(1).write.mode("append").parquet(f"{scratch}/inbox"))
    _, quarantine = dl.stream_daily_counts(spark, dl.read_deliveries(spark, f"{scratch}/inbox", 1), f"{scratch}/state")
    assert [r.delivery_no for r in quarantine.collect()] == [3]


def test_days_are_utc_in_any_session_zone(spark):
    times = spark.createDataFrame([(86_400 * 3 - 1,), (86_400 * 3,), (-1,), (None,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            days = [r.d for r in times.select(dl.utc_day("t").cast("string").alias("d")).collect()]
            assert days == ["1970-01-03", "1970-01-04", "1969-12-31", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_statistics_of_a_batch_read_the_logs_once(spark, scratch):
    """Only images that gained a row or carry a changed class are returned, from one scan of each log."""
    from labelkit.operators.vocabulary import Vocabulary
    from labelkit.streaming.deliveries import changed_statistics

    vocab = Vocabulary(spark.createDataFrame([("x",), ("y",), ("z",)], "label_code string"))
    spark.createDataFrame([("a", ["x"], 0), ("b", ["y", "z"], 0), ("c", ["z"], 0), ("a", ["x", "x"], 1)],
                          "ImageID string, labels array<string>, batch_id long").write.parquet(f"{scratch}/sets")
    spark.createDataFrame([("x", 1, 0), ("y", 5, 0), ("z", 7, 0), ("x", 2, 1), ("y", 6, 1)],
                          "label_code string, counts long, batch_id long").write.parquet(f"{scratch}/counts")
    got = changed_statistics(spark.read.parquet(f"{scratch}/sets"), spark.read.parquet(f"{scratch}/counts"), vocab, 1)
    assert sorted(map(tuple, got.collect())) == [("a", 2, 4, 2, 2), ("b", 2, 13, 6, 6)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
