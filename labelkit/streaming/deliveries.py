"""Streaming jobs over human annotation deliveries.

Deliveries arrive as files in a folder, in ascending delivery number. All results are the same
whatever the grouping of deliveries into micro-batches and however often a job is stopped and
restarted with the same checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelkit.operators.common import BoundedLookup
from labelkit.operators.curation import drop_blocked, filter_confident
from labelkit.operators.vocabulary import Vocabulary, keep_classes
from labelkit.sources import schemas
from labelkit.streaming.logs import latest, read_log, write_batch

# A day is closed once the newest labelling time seen is this far past the day's end.
WATERMARK_DELAY = "2 days"


def read_deliveries(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Delivery files of a folder as a stream with the annotation schema (no inference)."""
    return (spark.readStream.schema(schemas.HUMAN_ANNOTATIONS).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


COUNTS = "label_code string, counts long"
LABEL_SETS = "ImageID string, labels array<string>, obj_num int"
STATS = "ImageID string, obj_num int, total_counts long, avg_counts long, rare_counts long"
DAY_COUNTS = "day date, Source string, rows long"
QUARANTINE = ("ImageID string, Source string, LabelName string, Confidence double, labeled_at timestamp, "
              "delivery_no int, watermark timestamp")
MAX_SEEN = "delivery_no int, max_seen timestamp"
DAY_IMAGES = "day date, ImageID string, rows long, positive_rows long"
DAYS = "day date, rows long, images long, positive_rows long"

DAY_SECONDS = 24 * 60 * 60


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY_SECONDS).cast("int"))


def stream_class_counts(spark: SparkSession, deliveries: DataFrame, vocab: Vocabulary, folder: str) -> DataFrame:
    """Keep per-class row counts current; each batch publishes the classes it changed.

    The running counts live in Spark's state store (stream-static semi-join with the broadcast
    vocabulary, then a streaming aggregation in update mode).
    """
    counts = (keep_classes(deliveries.select("LabelName"), vocab).groupBy(F.col("LabelName").alias("label_code"))
              .agg(F.count(F.lit(1)).alias("counts")))
    log = f"{folder}/counts_log"
    _run(counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, log, bid)),
         f"{folder}/checkpoint")
    return current_class_counts(spark, folder)


def current_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return latest(read_log(spark, f"{folder}/counts_log", _schema(COUNTS)), ["label_code"])


def _positives(df: DataFrame, vocab: Vocabulary, blocked: BoundedLookup) -> DataFrame:
    return drop_blocked(keep_classes(filter_confident(df), vocab), blocked).select("ImageID", "LabelName")


def stream_label_sets(spark: SparkSession, deliveries: DataFrame, vocab: Vocabulary, blocked: BoundedLookup,
                      folder: str) -> DataFrame:
    """Upsert per-image label sets: each batch writes the full new set of every image it changed."""
    sets = (_positives(deliveries, vocab, blocked).groupBy("ImageID")
            .agg(F.array_sort(F.collect_list("LabelName")).alias("labels"))
            .withColumn("obj_num", F.size("labels")))
    log = f"{folder}/label_sets_log"
    _run(sets.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, log, bid)),
         f"{folder}/checkpoint")
    return current_label_sets(spark, folder)


def current_label_sets(spark: SparkSession, folder: str) -> DataFrame:
    return latest(read_log(spark, f"{folder}/label_sets_log", _schema(LABEL_SETS)), ["ImageID"])


def changed_statistics(sets: DataFrame, counts: DataFrame, vocab: Vocabulary, batch_id: int) -> DataFrame:
    """Statistics of every image that gained a row in a batch or carries a class whose count it changed.

    ``sets`` and ``counts`` are the logs up to and including the batch. Each is read once; the label
    sets are grouped by image throughout, so they are shuffled once.
    """
    here = (F.col("batch_id") == batch_id)
    entries = latest(sets.withColumn("__gained", here), ["ImageID"]).select("ImageID", "__gained", F.explode("labels").alias("label_code"))
    current = latest(counts.withColumn("__changed", here), ["label_code"])
    return (entries.join(vocab.hint(current), "label_code").groupBy("ImageID")
            .agg(F.count(F.lit(1)).cast("int").alias("obj_num"), F.sum("counts").alias("total_counts"),
                 F.min("counts").alias("rare_counts"), F.max(F.col("__gained") | F.col("__changed")).alias("__affected"))
            .filter("__affected")
            .select("ImageID", "obj_num", "total_counts",
                    F.floor(F.col("total_counts") / F.col("obj_num")).cast("long").alias("avg_counts"), "rare_counts"))


def stream_item_statistics(spark: SparkSession, deliveries: DataFrame, vocab: Vocabulary, blocked: BoundedLookup,
                           folder: str) -> DataFrame:
    """Keep per-image rarity statistics current.

    Each batch adds its class counts to the running counts and its positive rows to the label sets,
    then recomputes the statistics of every image that gained a row or carries a class whose count
    changed, and upserts them. A batch reads the logs of earlier batches and what it wrote itself, so
    a replayed batch recomputes exactly the same output.
    """
    counts_log, sets_log, stats_log = (f"{folder}/{n}" for n in ("counts_log", "sets_log", "stats_log"))
    input_log = f"{folder}/input_log"

    def apply(stream_batch: DataFrame, bid: int) -> None:
        # The batch is staged as its own table first, so the plans below start from a plain scan.
        write_batch(stream_batch, input_log, bid)
        batch = read_log(spark, input_log, schemas.HUMAN_ANNOTATIONS).filter(F.col("batch_id") == bid).drop("batch_id")
        prev_counts = latest(read_log(spark, counts_log, _schema(COUNTS), before=bid), ["label_code"])
        added = (keep_classes(batch.select("LabelName"), vocab).groupBy(F.col("LabelName").alias("label_code"))
                 .agg(F.count(F.lit(1)).alias("__add")))
        changed = (added.join(prev_counts, "label_code", "left")
                   .select("label_code", (F.coalesce("counts", F.lit(0)) + F.col("__add")).alias("counts")))
        write_batch(changed, counts_log, bid)
        prev_sets = latest(read_log(spark, sets_log, _schema("ImageID string, labels array<string>"), before=bid),
                           ["ImageID"])
        new_rows = _positives(batch, vocab, blocked).groupBy("ImageID").agg(F.collect_list("LabelName").alias("__new"))
        grown = (new_rows.join(prev_sets, "ImageID", "left")
                 .select("ImageID", F.array_sort(F.concat(F.coalesce("labels", F.array().cast("array<string>")),
                                                          F.col("__new"))).alias("labels")))
        write_batch(grown, sets_log, bid)
        write_batch(changed_statistics(read_log(spark, sets_log, _schema("ImageID string, labels array<string>"), before=bid + 1),
                                       read_log(spark, counts_log, _schema(COUNTS), before=bid + 1), vocab, bid), stats_log, bid)

    _run(deliveries.writeStream.foreachBatch(apply), f"{folder}/checkpoint")
    return latest(read_log(spark, stats_log, _schema(STATS)), ["ImageID"])


def late_rows(batch: DataFrame, max_seen_before: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Flag rows that are late under the watermark of their delivery.

    The watermark of delivery d is the newest ``labeled_at`` of all earlier deliveries minus the
    delay (null for the first delivery). A row is late when ``labeled_at`` is null or its UTC day
    ends at or before that watermark. ``max_seen_before`` holds the newest time of each delivery in
    earlier batches; a delivery whose files arrive in several batches never raises its own watermark.
    The running maximum covers one row per delivery.
    """
    arrived = batch.groupBy("delivery_no").agg(F.max("labeled_at").alias("__newest"), F.lit(True).alias("__here"))
    before = Window.orderBy("delivery_no").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = (arrived.join(max_seen_before, "delivery_no", "full_outer")
                  .withColumn("watermark", F.max(F.greatest("__newest", "max_seen")).over(before) - F.expr(f"INTERVAL {delay}"))
                  .filter("__here").select("delivery_no", "watermark"))
    day_end = F.timestamp_seconds((F.floor(F.unix_seconds("labeled_at") / DAY_SECONDS) + 1) * DAY_SECONDS)
    return (batch.join(F.broadcast(watermarks), "delivery_no")
            .withColumn("late", F.col("labeled_at").isNull() | F.coalesce(day_end <= F.col("watermark"), F.lit(False))))


def stream_daily_counts(spark: SparkSession, deliveries: DataFrame, folder: str, delay: str = WATERMARK_DELAY):
    """Count rows per (UTC day of labelling, Source) with a watermark; late rows go to quarantine.

    Returns ``(daily_counts, quarantine)``: the sum of the per-batch count increments, and every
    late row with its watermark.
    """
    counts_log, quarantine_log, seen_log = (f"{folder}/{n}" for n in ("counts_log", "quarantine_log", "seen_log"))
    cols = [f.name for f in schemas.HUMAN_ANNOTATIONS.fields]

    def apply(batch: DataFrame, bid: int) -> None:
        seen = (read_log(spark, seen_log, _schema(MAX_SEEN), before=bid).groupBy("delivery_no")
                .agg(F.max("max_seen").alias("max_seen")))
        flagged = late_rows(batch, seen, delay)
        write_batch(flagged.filter("late").select(*cols, "watermark"), quarantine_log, bid)
        write_batch(flagged.filter(~F.col("late")).groupBy(utc_day("labeled_at").alias("day"), "Source")
                    .agg(F.count(F.lit(1)).alias("rows")), counts_log, bid)
        write_batch(batch.groupBy("delivery_no").agg(F.max("labeled_at").alias("max_seen")), seen_log, bid)

    _run(deliveries.writeStream.foreachBatch(apply), f"{folder}/checkpoint")
    daily = (read_log(spark, counts_log, _schema(DAY_COUNTS)).groupBy("day", "Source")
             .agg(F.sum("rows").cast("long").alias("rows")))
    quarantine = read_log(spark, quarantine_log, _schema(QUARANTINE)).drop("batch_id")
    return daily, quarantine


def daily_activity(annotations: DataFrame) -> DataFrame:
    """Per UTC day of labelling (null day for rows without a time): rows, distinct images, positive rows."""
    return annotations.groupBy(utc_day("labeled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ImageID").alias("images"),
        F.count_if(F.col("Confidence") == 1.0).alias("positive_rows"))


def stream_daily_activity(spark: SparkSession, deliveries: DataFrame, folder: str) -> DataFrame:
    """Daily activity kept current from the stream; a late row updates its own, already published day.

    State per (day, image) lives in Spark's state store. Each batch writes the (day, image) pairs it
    changed and publishes the days they belong to anew.
    """
    pairs = (deliveries.groupBy(utc_day("labeled_at").alias("day"), "ImageID")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Confidence") == 1.0).alias("positive_rows")))
    pairs_log, days_log = f"{folder}/pairs_log", f"{folder}/days_log"

    def publish(batch: DataFrame, bid: int) -> None:
        write_batch(batch, pairs_log, bid)
        log = read_log(spark, pairs_log, _schema(DAY_IMAGES)).filter(F.col("batch_id") <= bid)
        changed = log.filter(F.col("batch_id") == bid).select(F.col("day").alias("__day")).distinct()
        current = latest(log.join(changed, F.col("day").eqNullSafe(F.col("__day")), "left_semi"), ["day", "ImageID"])
        write_batch(current.groupBy("day").agg(
            F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("images"),
            F.sum("positive_rows").cast("long").alias("positive_rows")), days_log, bid)

    _run(pairs.writeStream.outputMode("update").foreachBatch(publish), f"{folder}/checkpoint")
    return latest(read_log(spark, days_log, _schema(DAYS)), ["day"])
