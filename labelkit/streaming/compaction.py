"""Label sets of a delivery stream, kept as one snapshot and a short log.

Every micro-batch logs the label entries and class rows that it brings. After a fixed number of
deliveries the newest snapshot and the log behind it are merged into the next snapshot, so what a
reader or a merge has to read grows with the table, not with the number of deliveries.

A snapshot is published by a row in the list of snapshots, after its tables are complete. It names the
last batch it covers; readers take the newest snapshot and only later batches of the log. A run that is
stopped at any point therefore loses nothing and counts nothing twice: an unfinished snapshot is not in
the list, and a batch that is run again either replaces its log or is covered already.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelkit.operators.common import BoundedLookup
from labelkit.operators.curation import drop_blocked, filter_confident
from labelkit.operators.vocabulary import Vocabulary, keep_classes
from labelkit.sources import schemas
from labelkit.streaming.logs import read_log, write_batch

SETS = "ImageID string, labels array<string>, changed_in int"
COUNTS = "label_code string, counts long"
STEPS = "deliveries int, last_delivery int"
SNAPSHOTS = "snapshot int, deliveries int, last_delivery int"


@dataclass
class Progress:
    """How far the stream has come: batches, different deliveries and the newest of them."""

    batch: int = -1
    deliveries: int = 0
    last_delivery: int | None = None


class CompactedLabelSets:
    """The state folder of one stream: ``log/*``, ``snapshots/*`` and the list of published snapshots."""

    def __init__(self, spark: SparkSession, folder: str, vocab: Vocabulary, every: int = 10):
        self.spark, self.folder, self.vocab, self.every = spark, folder, vocab, every
        self._written: list[str] = []  # parts of the log and snapshots of this run that a later snapshot replaces

    def _read(self, name: str, ddl: str) -> DataFrame:
        return read_log(self.spark, f"{self.folder}/{name}", StructType.fromDDL(ddl))

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        write_batch(df, f"{self.folder}/{name}", batch)
        self._written.append(f"{self.folder}/{name}/batch_id={batch}")

    def _newest(self, name: str, ddl: str, before: int | None) -> Progress:
        rows = self._read(name, ddl)
        rows = rows if before is None else rows.filter(F.col("batch_id") < before)
        row = rows.orderBy(F.desc("batch_id")).first()
        return Progress(row["batch_id"], row["deliveries"], row["last_delivery"]) if row else Progress()

    def published(self, before: int | None = None) -> Progress:
        """What the newest snapshot covers."""
        return self._newest("published", SNAPSHOTS, before)

    def progress(self, before: int | None = None) -> Progress:
        """What the log and the snapshots cover together."""
        return max(self.published(before), self._newest("log/steps", STEPS, before), key=lambda p: p.batch)

    def add(self, batch: DataFrame, batch_id: int, blocked: BoundedLookup) -> None:
        """Log one micro-batch, and compact if it completes a run of deliveries."""
        snapshot = self.published()
        if batch_id <= snapshot.batch:
            return  # run again after a stop; the snapshot has it
        before = self.progress(before=batch_id)
        batch = batch.persist()
        try:
            arrived = sorted(r["delivery_no"] for r in batch.select("delivery_no").distinct().collect())  # a row per delivery
            new = [d for d in arrived if before.last_delivery is None or d > before.last_delivery]
            # Number of the snapshot that first covers a delivery; a delivery's later files belong to it as well.
            at = max(1, -(-before.deliveries // self.every))
            number = F.lit(at)
            for i, delivery in enumerate(new, before.deliveries + 1):
                if i > at * self.every:
                    at += 1
                    number = F.when(F.col("delivery_no") >= delivery, at).otherwise(number)
            rows = drop_blocked(keep_classes(filter_confident(batch), self.vocab), blocked)
            sets = rows.groupBy("ImageID").agg(F.collect_list("LabelName").alias("labels"), F.max(number).cast("int").alias("changed_in"))
            counts = keep_classes(batch, self.vocab).groupBy(F.col("LabelName").alias("label_code")).agg(F.count(F.lit(1)).alias("counts"))
            self._write(sets, "log/sets", batch_id)
            self._write(counts, "log/counts", batch_id)
            now = Progress(batch_id, before.deliveries + len(new), max([*arrived, *([before.last_delivery] if before.deliveries else [])], default=None))
            self._write(self._row(STEPS, now.deliveries, now.last_delivery), "log/steps", batch_id)
        finally:
            batch.unpersist()
        if now.deliveries // self.every > snapshot.deliveries // self.every:
            self.compact(now)

    def _row(self, ddl: str, *values) -> DataFrame:
        return self.spark.createDataFrame([values], ddl).coalesce(1)

    def _merged(self, upto: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Label sets and class counts of the newest snapshot and the log behind it."""
        start = self.published().batch

        def both(name: str, ddl: str) -> DataFrame:
            log = self._read(f"log/{name}", ddl).filter(F.col("batch_id") > start)
            log = log if upto is None else log.filter(F.col("batch_id") <= upto)
            return self._read(f"snapshots/{name}", ddl).filter(F.col("batch_id") == start).unionByName(log).drop("batch_id")

        sets = both("sets", SETS).groupBy("ImageID").agg(F.array_sort(F.flatten(F.collect_list("labels"))).alias("labels"), F.max("changed_in").alias("changed_in"))
        return sets, both("counts", COUNTS).groupBy("label_code").agg(F.sum("counts").alias("counts"))

    def compact(self, upto: Progress) -> None:
        """Write and publish the next snapshot, then drop what this run wrote and the snapshot replaces."""
        replaced, self._written = self._written, []
        sets, counts = self._merged(upto.batch)
        self._write(sets, "snapshots/sets", upto.batch)
        self._write(counts, "snapshots/counts", upto.batch)
        number = -(-upto.deliveries // self.every)
        write_batch(self._row(SNAPSHOTS, number, upto.deliveries, upto.last_delivery), f"{self.folder}/published", upto.batch)
        for path in replaced:
            place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)

    def finish(self) -> None:
        """Compact what the log holds beyond the last snapshot, at the end of a stream."""
        now = self.progress()
        if now.batch > self.published().batch:
            self.compact(now)

    def statistics(self) -> DataFrame:
        """Label sets with their rarity under the class counts so far.

        Counts are joined when the table is read, so a delivery changes only the images it has rows for.
        """
        sets, counts = self._merged()
        entries = sets.select("ImageID", "changed_in", F.explode("labels").alias("label_code")).join(self.vocab.hint(counts), "label_code")
        return (entries.groupBy("ImageID")
                .agg(F.array_sort(F.collect_list("label_code")).alias("labels"), F.count(F.lit(1)).cast("int").alias("obj_num"),
                     F.sum("counts").alias("total_counts"), F.min("counts").alias("rare_counts"), F.max("changed_in").alias("changed_in"))
                .select("ImageID", "labels", "obj_num", "total_counts", F.floor(F.col("total_counts") / F.col("obj_num")).cast("long").alias("avg_counts"),
                        "rare_counts", "changed_in"))


def compact_deliveries(spark: SparkSession, deliveries: DataFrame, vocab: Vocabulary, blocked: BoundedLookup, folder: str, every: int = 10,
                       last: bool = True) -> CompactedLabelSets:
    """Take in all deliveries that have arrived, in ascending order, with a snapshot after each ``every`` of them.

    With ``last``, the stream has ended and a snapshot covers the rest too. Calling this again with the
    same folder goes on where the last run ended or was stopped. Snapshots and logs that a stopped run
    has left behind are ignored but not removed.
    """
    state = CompactedLabelSets(spark, folder, vocab, every)
    query = (deliveries.select(*schemas.HUMAN_ANNOTATIONS.names).writeStream.foreachBatch(lambda df, i: state.add(df, i, blocked))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if last:
        state.finish()
    return state


# DuckDB statement of the statistics once all deliveries are in, ten to a snapshot.
COMPACTED_LABEL_SETS_SQL = """
WITH positive AS (
  SELECT ImageID, LabelName, delivery_no FROM human_annotations
  WHERE Confidence = 1 AND LabelName IN (SELECT label_code FROM class_vocab) AND ImageID NOT IN (SELECT ImageID FROM blocked_images)),
counts AS (SELECT LabelName, count(*) AS c FROM human_annotations WHERE LabelName IN (SELECT label_code FROM class_vocab) GROUP BY 1),
snapshots AS (SELECT delivery_no, ((row_number() OVER (ORDER BY delivery_no) + 9) // 10)::INT AS snapshot FROM (SELECT DISTINCT delivery_no FROM human_annotations))
SELECT ImageID, list_sort(list(LabelName)) AS labels, count(*)::INT AS obj_num, sum(c)::BIGINT AS total_counts, (sum(c) // count(*))::BIGINT AS avg_counts,
       min(c)::BIGINT AS rare_counts, max(snapshot) AS changed_in
FROM positive JOIN counts USING (LabelName) JOIN snapshots USING (delivery_no) GROUP BY ImageID
"""
