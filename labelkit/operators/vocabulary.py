"""Class vocabularies: counting, ranking, slicing and coverage.

The class index of every later job is a class's rank: counts descending, ties by code descending.
Class-level tables have at most as many rows as the vocabulary, which does not grow with the data;
its size is checked once (``Vocabulary``) before any class table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelkit.functions.labels import parse_labels
from labelkit.operators.common import BROADCAST_ROW_LIMIT, BoundedLookup, values_table


class Vocabulary(BoundedLookup):
    """The allowed class codes (``label_code``), with a checked row count."""

    def __init__(self, codes: DataFrame, code_col: str = "label_code", limit: int = BROADCAST_ROW_LIMIT):
        super().__init__(codes.select(F.col(code_col).alias("label_code")), limit)

    @property
    def codes(self) -> DataFrame:
        return self.df


def keep_classes(df: DataFrame, vocab: Vocabulary, label_col: str = "LabelName") -> DataFrame:
    """Rows whose label equals an allowed code exactly (case and blanks matter)."""
    allowed = vocab.side().withColumnRenamed("label_code", label_col)
    return df.join(allowed, label_col, "left_semi")


def class_counts(annotations: DataFrame, vocab: Vocabulary, label_col: str = "LabelName") -> DataFrame:
    """Rows per allowed class over all annotation rows (any confidence, repeats, blocked images).

    Classes without a row are absent. The semi-join runs map-side against the broadcast vocabulary
    and the count is partially aggregated before the shuffle, so a hot class costs one row per task.
    """
    known = keep_classes(annotations.select(label_col), vocab, label_col)
    return known.groupBy(F.col(label_col).alias("label_code")).agg(F.count(F.lit(1)).alias("counts"))


def rank_classes(counts: DataFrame, count_col: str = "counts", code_col: str = "label_code",
                 idx_col: str = "class_idx") -> DataFrame:
    """Add the class index: position by count descending, ties by code descending, from 0.

    The window has no partition key; its input is a class table, bounded by the vocabulary.
    """
    order = Window.orderBy(F.desc(count_col), F.desc(code_col))
    return counts.withColumn(idx_col, (F.row_number().over(order) - 1).cast("int"))


def trainable_ranking(annotations: DataFrame, vocab: Vocabulary, label_col: str = "LabelName") -> DataFrame:
    """Ranked training vocabulary: ``label_code, counts, class_idx``."""
    return rank_classes(class_counts(annotations, vocab, label_col)).select("label_code", "counts", "class_idx")


def label_tokens(df: DataFrame, labels_col: str = "labels", id_col: str = "id", keep_position: bool = False) -> DataFrame:
    """One row per white-space token of a label string: ``id, token`` (and ``position`` from 0)."""
    if keep_position:
        return df.select(id_col, F.posexplode(parse_labels(F.col(labels_col))).alias("position", "token"))
    return df.select(id_col, F.explode(parse_labels(F.col(labels_col))).alias("token"))


def token_counts(df: DataFrame, labels_col: str = "labels", id_col: str = "id") -> DataFrame:
    """Occurrences of every token over all label strings (repeats within one string count)."""
    return label_tokens(df, labels_col, id_col).groupBy(F.col("token").alias("label_code")).agg(
        F.count(F.lit(1)).alias("counts"))


def tuning_ranking(tuning: DataFrame, vocab: Vocabulary, labels_col: str = "labels", id_col: str = "id") -> DataFrame:
    """Ranked tuning vocabulary: token counts of allowed codes, ranked after unknown tokens are removed."""
    tokens = keep_classes(label_tokens(tuning, labels_col, id_col), vocab, "token")
    counts = tokens.groupBy(F.col("token").alias("label_code")).agg(F.count(F.lit(1)).alias("counts"))
    return rank_classes(counts).select("label_code", "counts", "class_idx")


def slice_vocabulary(ranking: DataFrame, start: int, end: int, idx_col: str = "class_idx") -> DataFrame:
    """Half-open rank slice [start, end), re-indexed from 0."""
    return (ranking.filter((F.col(idx_col) >= start) & (F.col(idx_col) < end))
            .withColumn(idx_col, (F.col(idx_col) - start).cast("int")))


def class_lookup_counts(ranking: DataFrame, requested: DataFrame, code_col: str = "label_code") -> DataFrame:
    """Count of every requested class; a requested class missing from the ranking raises."""
    joined = requested.select(code_col).join(ranking, code_col, "left")
    return joined.withColumn(
        "counts",
        F.when(F.col("counts").isNull(), F.raise_error(F.concat(F.lit("unknown class: "), F.col(code_col))))
        .otherwise(F.col("counts")),
    )


def label_coverage(ranking: DataFrame, sizes=(100, 200, 500, 1000, 2000)) -> DataFrame:
    """Share of all ranked annotation rows held by the n most frequent classes, for each n."""
    spark = ranking.sparkSession
    ns = values_table(spark, [(int(n),) for n in sizes], "n int")
    total = ranking.agg(F.sum("counts").alias("__total"))
    held = (ns.join(ranking, F.col("class_idx") < F.col("n"), "left")
            .groupBy("n").agg(F.coalesce(F.sum("counts"), F.lit(0)).alias("__held")))
    return held.crossJoin(total).select("n", (F.col("__held") / F.col("__total")).alias("share"))


def vocabulary_overlap(ranking: DataFrame, tuning: DataFrame, sizes=(100, 200, 500, 1000, 2000),
                       labels_col: str = "labels", id_col: str = "id") -> DataFrame:
    """How many of the n top-ranked codes occur as a tuning token, for each n."""
    spark = ranking.sparkSession
    present = label_tokens(tuning, labels_col, id_col).select(F.col("token").alias("label_code")).distinct()
    hit = ranking.join(present, "label_code", "left_semi").select("class_idx")
    ns = values_table(spark, [(int(n),) for n in sizes], "n int")
    return (ns.join(hit, F.col("class_idx") < F.col("n"), "left")
            .groupBy("n").agg(F.count("class_idx").alias("overlap")))


def describe_classes(df: DataFrame, descriptions: DataFrame, code_col: str = "label_code") -> DataFrame:
    """Attach display names, keeping rows without a description."""
    return df.join(descriptions.select(code_col, "display_name"), code_col, "left")


def index_labels(label_sets: DataFrame, ranking: DataFrame, id_col: str = "ImageID",
                 labels_col: str = "labels") -> DataFrame:
    """Add ``label_idx`` (class index of every known entry, entry order, repeats kept, unknown
    codes dropped) and ``target_idx`` (its distinct values, ascending). ``ranking`` is pre-hinted."""
    ranked = ranking.select(F.col("label_code").alias("__code"), "class_idx")
    entries = label_sets.select(id_col, F.posexplode(labels_col).alias("__p", "__code")).join(ranked, "__code")
    per_item = entries.groupBy(id_col).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("__p", "class_idx"))), lambda s: s["class_idx"]).alias("label_idx"))
    return (label_sets.join(per_item, id_col, "left")
            .withColumn("label_idx", F.coalesce("label_idx", F.array().cast("array<int>")))
            .withColumn("target_idx", F.array_sort(F.array_distinct("label_idx"))))
