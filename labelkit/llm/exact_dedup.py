"""Exact duplicates of texts, ignoring blanks, found with skew-safe combining.

Texts that are equal once every space, tab, line feed, vertical tab, form feed and carriage return
is deleted form a group. Grouping runs in three steps, each on the digest *and* the whole content,
so a digest collision never merges two texts:

1. every task combines the copies it reads (partial aggregation);
2. the tasks' winners meet in ``ways`` salted groups per text;
3. the salted winners are combined into one row per text.

A text that fills a third of the table therefore sends one row per task, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IDS = 1 << 64  # how many different 64-bit ids there are


def _whole(number: int) -> Column:
    return F.lit(str(number)).cast("decimal(20,0)")


def without_blanks(text: Column) -> Column:
    """The text with every ASCII blank deleted; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", "")


def _order(chars: Column, row_id: Column) -> Column:
    """One number that is smallest for the longest text, then for the smallest id.

    A decimal keeps the aggregation in Spark's hash maps, which a struct would not.
    """
    return (row_id.cast("decimal(20,0)") + _whole(_IDS // 2) - chars.cast("decimal(11,0)") * _whole(_IDS)).cast("decimal(38,0)")


def _id_of(order: Column) -> Column:
    return (F.pmod(order, _whole(_IDS).cast("decimal(38,0)")) - _whole(_IDS // 2)).cast("long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ways: int = 16) -> DataFrame:
    """For each row its group of equal texts and the row of that group that stays.

    Returns one row per input row: the id, ``keep_id`` (the longest original text of the group, then
    the smallest id), ``group_size``, ``kept`` and ``text_sha256`` of the text without blanks. Other
    input columns are ignored, whatever their names.

    Null texts equal empty ones. Ids are whole numbers; a row without id is counted in its group and
    is never kept unless the whole group has none, when ``keep_id`` is null. Rows that repeat an id
    and a text carry the same answer. An empty table gives an empty result.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("row_id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
        without_blanks(F.col(text_col)).alias("content"),
    ).withColumn("digest", F.sha2("content", 256))
    local = texts.select("digest", "content", _order(F.col("chars"), F.col("row_id")).alias("best"),
                         F.lit(1).cast("long").alias("copies"), F.pmod(F.spark_partition_id(), F.lit(ways)).alias("salt"))
    salted = local.groupBy("digest", "content", "salt").agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
    groups = salted.groupBy("digest", "content").agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
    # The rows find their group by digest, length and a second hash of the content, so texts need not move again.
    check = [F.xxhash64("content").alias("check"), F.length("content").alias("size")]
    winners = groups.select("digest", *check, _id_of(F.col("best")).alias("keep_id"), F.col("copies").alias("group_size"))
    return (texts.select("row_id", "digest", *check).join(winners, ["digest", "check", "size"])
            .select(F.col("row_id").alias(id_col), "keep_id", "group_size",
                    F.coalesce(F.col("row_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
                    F.col("digest").alias("text_sha256")))


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept,
       sha256(content) AS text_sha256
FROM texts
WINDOW best AS (PARTITION BY content ORDER BY chars DESC, doc_id)
"""
