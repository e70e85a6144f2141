"""Curation: from raw annotations to per-image label sets and rarity statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.operators.common import BoundedLookup, values_table
from labelkit.operators.vocabulary import Vocabulary, keep_classes, label_tokens

# Valid annotation rows: 16 lower-case hex digits, codes like '/k/0x1y_z', confidence 0 or 1.
IMAGE_ID_PATTERN = r"^[0-9a-f]{16}\z"
LABEL_CODE_PATTERN = r"^/[a-z]/[a-z0-9_]+\z"


def filter_confident(df: DataFrame, conf_col: str = "Confidence") -> DataFrame:
    """Rows with confidence exactly 1 (null is not 1)."""
    return df.filter(F.col(conf_col) == F.lit(1.0))


def drop_blocked(df: DataFrame, blocked: BoundedLookup, id_col: str = "ImageID") -> DataFrame:
    """Remove rows of block-listed images (anti-join against the checked, broadcast block list)."""
    return df.join(blocked.side().select(id_col), id_col, "left_anti")


def blocked_lookup(blocked_images: DataFrame, id_col: str = "ImageID") -> BoundedLookup:
    return BoundedLookup(blocked_images.select(id_col))


def positive_annotations(annotations: DataFrame, vocab: Vocabulary, blocked: BoundedLookup,
                         id_col: str = "ImageID", label_col: str = "LabelName") -> DataFrame:
    """Known, confident, unblocked annotation rows (repeats kept): ``ImageID, LabelName``."""
    rows = filter_confident(annotations.select(id_col, label_col, "Confidence"))
    rows = keep_classes(rows, vocab, label_col)
    return drop_blocked(rows, blocked, id_col).select(id_col, label_col)


def build_label_sets(positives: DataFrame, id_col: str = "ImageID", label_col: str = "LabelName") -> DataFrame:
    """One row per image: its positive codes, one entry per row, ascending code-point order."""
    return positives.groupBy(id_col).agg(F.array_sort(F.collect_list(label_col)).alias("labels"))


def item_statistics(positives: DataFrame, counts: DataFrame, vocab: Vocabulary,
                    id_col: str = "ImageID", label_col: str = "LabelName") -> DataFrame:
    """Per image: obj_num (entries), total_counts, avg_counts (floored mean), rare_counts, labels.

    ``counts`` is a class table (``label_code, counts``) and is broadcast under the vocabulary check;
    the image grouping is the only shuffle.
    """
    lookup = vocab.hint(counts.select(F.col("label_code").alias(label_col), "counts"))
    joined = positives.join(lookup, label_col)
    stats = joined.groupBy(id_col).agg(
        F.count(F.lit(1)).cast("int").alias("obj_num"),
        F.sum("counts").cast("long").alias("total_counts"),
        F.min("counts").cast("long").alias("rare_counts"),
        F.array_sort(F.collect_list(label_col)).alias("labels"),
    )
    return stats.select(
        id_col, "obj_num", "total_counts",
        F.floor(F.col("total_counts") / F.col("obj_num")).cast("long").alias("avg_counts"),
        "rare_counts", "labels",
    )


def tuning_item_statistics(tuning: DataFrame, vocab: Vocabulary, id_col: str = "id",
                           labels_col: str = "labels") -> DataFrame:
    """Per tuning row: kept tokens (known codes, written order, repeats), their count and rarity.

    Class counts are taken over the kept tokens of all rows. Rows without a kept token have
    obj_num 0 and null statistics.
    """
    tokens = keep_classes(label_tokens(tuning, labels_col, id_col, keep_position=True), vocab, "token")
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("counts"))
    entries = tokens.join(vocab.hint(counts), "token")
    stats = entries.groupBy(id_col).agg(
        F.count(F.lit(1)).cast("int").alias("obj_num"),
        F.sum("counts").cast("long").alias("total_counts"),
        F.min("counts").cast("long").alias("rare_counts"),
        F.transform(F.array_sort(F.collect_list(F.struct("position", "token"))), lambda s: s["token"]).alias("labels"),
    )
    out = tuning.select(id_col).join(stats, id_col, "left")
    return out.select(
        id_col,
        F.coalesce(F.col("obj_num"), F.lit(0)).cast("int").alias("obj_num"),
        "total_counts",
        F.floor(F.col("total_counts") / F.col("obj_num")).cast("long").alias("avg_counts"),
        "rare_counts",
        F.coalesce(F.col("labels"), F.array().cast("array<string>")).alias("labels"),
    )


def dropped_token_count(tuning: DataFrame, vocab: Vocabulary, id_col: str = "id", labels_col: str = "labels") -> DataFrame:
    """Number of tuning tokens that are not allowed codes (one row)."""
    tokens = label_tokens(tuning, labels_col, id_col).withColumnRenamed("token", "label_code")
    return tokens.join(vocab.side(), "label_code", "left_anti").agg(F.count(F.lit(1)).alias("dropped_tokens"))


def curation_funnel(annotations: DataFrame, vocab: Vocabulary, blocked: BoundedLookup,
                    id_col: str = "ImageID", label_col: str = "LabelName") -> DataFrame:
    """Rows, distinct classes and distinct images after each cumulative curation filter.

    Each row gets the last stage it survives (0 .. 3). Rows are counted per stage, and classes and
    images are reduced to their highest stage by one grouping each (partially aggregated, so a hot
    class or image costs one row per task); a value survives stage s when its highest stage >= s.
    """
    known = vocab.side().select(F.col("label_code").alias(label_col), F.lit(True).alias("__known"))
    bl = blocked.side().select(F.col(id_col), F.lit(True).alias("__blocked"))
    flagged = (annotations.select(id_col, label_col, "Confidence")
               .join(known, label_col, "left").join(bl, id_col, "left"))
    k = F.col("__known").isNotNull()
    c = k & (F.col("Confidence") == F.lit(1.0))
    b = c & F.col("__blocked").isNull()
    level = flagged.select(id_col, label_col, F.when(b, 3).when(c, 2).when(k, 1).otherwise(0).alias("level"))
    rows = level.groupBy("level").agg(F.count(F.lit(1)).alias("rows"))
    classes = (level.filter(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.max("level").alias("level"))
               .groupBy("level").agg(F.count(F.lit(1)).alias("classes")))
    images = (level.groupBy(id_col).agg(F.max("level").alias("level"))
              .groupBy("level").agg(F.count(F.lit(1)).alias("images")))
    spark = annotations.sparkSession
    stages = values_table(spark, [(0, "all"), (1, "known_class"), (2, "confident"), (3, "not_blocked")],
                          "stage_no int, stage string")

    def reached(table: DataFrame, col: str) -> DataFrame:
        return (stages.join(table, F.col("level") >= F.col("stage_no"), "left")
                .groupBy("stage_no").agg(F.coalesce(F.sum(col), F.lit(0)).cast("long").alias(col)))

    return (stages.join(reached(rows, "rows"), "stage_no").join(reached(classes, "classes"), "stage_no")
            .join(reached(images, "images"), "stage_no")
            .select("stage", "rows", "classes", "images"))


def ingest_flags(annotations: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid row, else why it is invalid (first failing rule)."""
    reason = (F.when(F.col("ImageID").isNull() | ~F.col("ImageID").rlike(IMAGE_ID_PATTERN), F.lit("bad_image_id"))
              .when(F.col("LabelName").isNull() | ~F.col("LabelName").rlike(LABEL_CODE_PATTERN), F.lit("bad_label"))
              .when(F.col("Confidence").isNull() | ~F.col("Confidence").isin(0.0, 1.0), F.lit("bad_confidence")))
    return annotations.withColumn("reason", reason)


def valid_annotations(annotations: DataFrame) -> DataFrame:
    """Valid rows, each distinct row once (rows differing in any column, e.g. delivery, stay apart)."""
    return ingest_flags(annotations).filter(F.col("reason").isNull()).drop("reason").dropDuplicates()


def invalid_annotations(annotations: DataFrame) -> DataFrame:
    """Invalid rows with their reason, for the quarantine table."""
    return ingest_flags(annotations).filter(F.col("reason").isNotNull())


def delivery_quality(annotations: DataFrame, vocab: Vocabulary, delivery_col: str = "delivery_no") -> DataFrame:
    """Per delivery: rows, repeats, unknown labels, null confidence and invalid rows."""
    known = vocab.side().select(F.col("label_code").alias("LabelName"), F.lit(True).alias("__known"))
    flagged = ingest_flags(annotations).join(known, "LabelName", "left")
    cols = annotations.columns
    per_delivery = flagged.groupBy(delivery_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("__known").isNull()).alias("unknown_label"),
        F.count_if(F.col("Confidence").isNull()).alias("null_confidence"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid"),
    )
    distinct_rows = annotations.select(*cols).distinct().groupBy(delivery_col).agg(F.count(F.lit(1)).alias("__distinct"))
    return per_delivery.join(distinct_rows, delivery_col).select(
        delivery_col, "rows", (F.col("rows") - F.col("__distinct")).alias("repeats"),
        "unknown_label", "null_confidence", "invalid")


def filter_max_labels(stats: DataFrame, max_labels: int, count_col: str = "obj_num") -> DataFrame:
    """Items with at most ``max_labels`` label entries (10 for multi-label training, 3 for single-label)."""
    return stats.filter(F.col(count_col) <= max_labels)


def filter_has_class(label_sets: DataFrame, classes: DataFrame, vocab: Vocabulary, id_col: str = "ImageID",
                     labels_col: str = "labels") -> DataFrame:
    """Items with at least one label among ``classes`` (a class table with ``label_code``)."""
    hits = (label_sets.select(id_col, F.explode(labels_col).alias("label_code"))
            .join(vocab.hint(classes.select("label_code")), "label_code", "left_semi").select(id_col).distinct())
    return label_sets.join(hits, id_col, "left_semi")
