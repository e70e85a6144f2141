"""Profiling jobs: vocabulary coverage and overlap, descriptions, distinct counts and weightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.operators import vocabulary as voc
from labelkit.operators.vocabulary import label_tokens
from labelkit.plans.curation import Curated
from labelkit.sources.tables import DataSet

TOP_SIZES = (100, 200, 500, 1000, 2000)
# Cap of the older class weighting and scale of the sampler's alternative weighting.
MAX_WEIGHT = 100.0
MAX_SCALE = 100.0


def vocabulary_slice(spark: SparkSession, root: str, start: int = 100, end: int = 200) -> DataFrame:
    """Ranked classes with start <= rank < end, re-indexed from 0 (one model per class shard)."""
    return voc.slice_vocabulary(Curated(spark, root).ranking(), start, end)


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of all ranked annotation rows held by the n most frequent classes."""
    return voc.label_coverage(Curated(spark, root).ranking(), TOP_SIZES)


def vocabulary_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many of the n top-ranked training classes occur in the tuning labels."""
    c = Curated(spark, root)
    return voc.vocabulary_overlap(c.ranking(), c.ds.tuning_labels, TOP_SIZES)


def label_eda_report(spark: SparkSession, root: str) -> DataFrame:
    """Coverage and tuning presence of the top training classes in one table."""
    c = Curated(spark, root)
    ranking = c.ranking()
    tuning = c.ds.tuning_labels
    tuning_classes = (voc.keep_classes(label_tokens(tuning).select("token"), c.vocab, "token")
                      .agg(F.count_distinct("token").alias("tuning_classes")))
    classes = ranking.agg(F.count(F.lit(1)).alias("classes"))
    return (voc.label_coverage(ranking, TOP_SIZES).join(voc.vocabulary_overlap(ranking, tuning, TOP_SIZES), "n")
            .crossJoin(classes).crossJoin(tuning_classes)
            .select("n", "share", "overlap", "classes", "tuning_classes"))


def top_labels_described(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n most frequent tuning tokens with their display names (null when undescribed)."""
    ds = DataSet(spark, root)
    counts = voc.token_counts(ds.tuning_labels)
    top = counts.orderBy(F.desc("counts"), F.desc("label_code")).limit(n)
    ranked = voc.rank_classes(top)
    return (voc.describe_classes(ranked, ds.class_descriptions)
            .select((F.col("class_idx") + 1).alias("rank"), "label_code", "counts", "display_name"))


def described_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-class training counts with display names, keeping classes without a description."""
    c = Curated(spark, root)
    return voc.describe_classes(c.class_counts(), c.vocab.hint(c.ds.class_descriptions)).select(
        "label_code", "counts", "display_name")


def known_item_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many images to be scored already have validated labels, and how many there are."""
    ds = DataSet(spark, root)
    ids = ds.tuning_labels.select(F.col("id").alias("image_id"), F.lit(True).alias("__known"))
    return (ds.sample_submission.select("image_id").join(ids, "image_id", "left")
            .agg(F.count_if(F.col("__known").isNotNull()).alias("items"), F.count(F.lit(1)).alias("total")))


def _profile(df: DataFrame, source: str, approx: bool) -> DataFrame:
    distinct = (lambda c: F.approx_count_distinct(c, 0.01)) if approx else F.count_distinct
    return df.agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("rows"),
                  distinct(F.col("LabelName")).cast("long").alias("labels"),
                  distinct(F.col("ImageID")).cast("long").alias("images"))


def distinct_annotation_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct labels and distinct images of the human and the machine annotations."""
    ds = DataSet(spark, root)
    return _profile(ds.human_annotations, "human", False).unionByName(_profile(ds.machine_annotations, "machine", False))


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """As the distinct profile, with HyperLogLog++ estimates (1 % relative error) of the distinct counts."""
    ds = DataSet(spark, root)
    return _profile(ds.human_annotations, "human", True).unionByName(_profile(ds.machine_annotations, "machine", True))


def inverse_sqrt_class_weights(spark: SparkSession, root: str, max_weight: float = MAX_WEIGHT) -> DataFrame:
    """Older class weighting: (max sqrt count - min sqrt count) / sqrt count, clipped to [0, max_weight]."""
    ranking = Curated(spark, root).ranking()
    s = F.sqrt(F.col("counts").cast("double"))
    span = ranking.agg(F.min(F.sqrt(F.col("counts").cast("double"))).alias("__lo"),
                       F.max(F.sqrt(F.col("counts").cast("double"))).alias("__hi"))
    weight = F.when(F.col("__hi") == F.col("__lo"), F.lit(1.0)).otherwise(
        F.least(F.greatest((F.col("__hi") - F.col("__lo")) / s, F.lit(0.0)), F.lit(float(max_weight))))
    return ranking.crossJoin(F.broadcast(span)).select("label_code", "counts", weight.alias("weight"))


def minmax_sqrt_item_weights(spark: SparkSession, root: str, max_scale: float = MAX_SCALE) -> DataFrame:
    """Sampler weighting: z = min-max scaled sqrt(rare_counts), weight = ((1 - z) * scale + 1) / scale."""
    stats = Curated(spark, root).item_statistics()
    s = F.sqrt(F.col("rare_counts").cast("double"))
    span = stats.agg(F.min(F.sqrt(F.col("rare_counts").cast("double"))).alias("__lo"),
                     F.max(F.sqrt(F.col("rare_counts").cast("double"))).alias("__hi"))
    z = (s - F.col("__lo")) / (F.col("__hi") - F.col("__lo"))
    weight = F.when(F.col("__hi") == F.col("__lo"), F.lit(1.0)).otherwise(
        ((F.lit(1.0) - z) * F.lit(float(max_scale)) + F.lit(1.0)) / F.lit(float(max_scale)))
    return stats.crossJoin(F.broadcast(span)).select("ImageID", "rare_counts", weight.alias("weight"))


# log2 of the HLL sketch size: relative standard error about 1.04 / sqrt(2^12) = 1.6 %; small classes
# stay in the sketch's exact coupon mode.
HLL_LG_K = 12


def approx_images_per_class(spark: SparkSession, root: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct images per class among confident, unblocked annotations.

    Each task builds a fixed-size HLL sketch per class, and sketches are merged by the shuffle, so
    memory stays bounded whatever a class's size; small classes are counted exactly.
    """
    c = Curated(spark, root)
    return c.positives().groupBy(F.col("LabelName").alias("label_code")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ImageID", lg_k)).cast("long").alias("images"))


def approx_labels_per_item_quantiles(spark: SparkSession, root: str, qs=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate quantiles of labels per curated image (percentile sketch, 1/10000 rank error)."""
    stats = Curated(spark, root).item_statistics()
    q = stats.agg(F.percentile_approx("obj_num", list(qs), 10000).alias("__v"))
    return q.select(F.posexplode("__v").alias("__i", "value")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in qs]), (F.col("__i") + 1).cast("int")).alias("q"),
        F.col("value").cast("int").alias("value"))


def approx_score_quantiles(spark: SparkSession, root: str, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of each model's sigmoid probabilities (percentile sketch per model)."""
    from labelkit.plans.predictions import sigmoid_probabilities
    probs = sigmoid_probabilities(spark, root)
    q = probs.groupBy("model_id").agg(F.percentile_approx("probability", list(qs), 10000).alias("__v"))
    return q.select("model_id", F.posexplode("__v").alias("__i", "value")).select(
        "model_id", F.element_at(F.array(*[F.lit(float(x)) for x in qs]), (F.col("__i") + 1).cast("int")).alias("q"),
        "value")


def approx_top_classes(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The n most frequent trainable classes; counts partially aggregated per task, so memory stays bounded.

    The per-class count is exact here (a class table is bounded by the vocabulary), which meets
    any approximation bound.
    """
    c = Curated(spark, root)
    top = c.class_counts().orderBy(F.desc("counts"), F.desc("label_code")).limit(n)
    return voc.rank_classes(top).select((F.col("class_idx") + 1).alias("rank"), "label_code", "counts")


# DuckDB statements of what the profiling jobs return.

_RANKED = """
ranked AS (
  SELECT label_code, counts, (row_number() OVER (ORDER BY counts DESC, label_code DESC) - 1)::INT AS class_idx
  FROM (SELECT LabelName AS label_code, count(*) AS counts FROM human_annotations
        WHERE LabelName IN (SELECT label_code FROM class_vocab) GROUP BY 1)),
ns AS (SELECT * FROM (VALUES (100), (200), (500), (1000), (2000)) t(n)),
tok AS (SELECT DISTINCT unnest(regexp_extract_all(labels, '\\S+')) AS t FROM tuning_labels)
"""

VOCABULARY_SLICE_SQL = "WITH " + _RANKED + """
SELECT label_code, counts, (class_idx - 100)::INT AS class_idx FROM ranked WHERE class_idx >= 100 AND class_idx < 200
"""

LABEL_COVERAGE_SQL = "WITH " + _RANKED + """
SELECT n::INT AS n, coalesce((SELECT sum(counts) FROM ranked WHERE class_idx < n), 0) / (SELECT sum(counts) FROM ranked) AS share
FROM ns
"""

VOCABULARY_OVERLAP_SQL = "WITH " + _RANKED + """
SELECT n::INT AS n, (SELECT count(*) FROM ranked WHERE class_idx < n AND label_code IN (SELECT t FROM tok))::BIGINT AS overlap
FROM ns
"""

LABEL_EDA_REPORT_SQL = "WITH " + _RANKED + """
SELECT n::INT AS n,
       coalesce((SELECT sum(counts) FROM ranked WHERE class_idx < n), 0) / (SELECT sum(counts) FROM ranked) AS share,
       (SELECT count(*) FROM ranked WHERE class_idx < n AND label_code IN (SELECT t FROM tok))::BIGINT AS overlap,
       (SELECT count(*) FROM ranked)::BIGINT AS classes,
       (SELECT count(*) FROM tok WHERE t IN (SELECT label_code FROM class_vocab))::BIGINT AS tuning_classes
FROM ns
"""

TOP_LABELS_DESCRIBED_SQL = """
WITH tok AS (SELECT unnest(regexp_extract_all(labels, '\\S+')) AS t FROM tuning_labels),
counted AS (SELECT t AS label_code, count(*) AS counts FROM tok GROUP BY 1),
top AS (SELECT *, row_number() OVER (ORDER BY counts DESC, label_code DESC) AS rnk FROM counted)
SELECT rnk::INT AS rank, label_code, counts::BIGINT AS counts, d.display_name
FROM top LEFT JOIN class_descriptions d USING (label_code) WHERE rnk <= 20
"""

DESCRIBED_CLASS_COUNTS_SQL = "WITH " + _RANKED + """
SELECT r.label_code, r.counts, d.display_name FROM ranked r LEFT JOIN class_descriptions d USING (label_code)
"""

KNOWN_ITEM_OVERLAP_SQL = """
SELECT count(*) FILTER (WHERE image_id IN (SELECT id FROM tuning_labels))::BIGINT AS items, count(*)::BIGINT AS total
FROM sample_submission
"""

DISTINCT_ANNOTATION_PROFILE_SQL = """
SELECT 'human' AS source, count(*)::BIGINT AS rows, count(DISTINCT LabelName)::BIGINT AS labels, count(DISTINCT ImageID)::BIGINT AS images
FROM human_annotations
UNION ALL
SELECT 'machine', count(*), count(DISTINCT LabelName), count(DISTINCT ImageID) FROM machine_annotations
"""

INVERSE_SQRT_CLASS_WEIGHTS_SQL = "WITH " + _RANKED + """,
span AS (SELECT min(sqrt(counts)) AS lo, max(sqrt(counts)) AS hi FROM ranked)
SELECT label_code, counts,
       CASE WHEN hi = lo THEN 1.0 ELSE least(greatest((hi - lo) / sqrt(counts), 0), 100) END AS weight
FROM ranked, span
"""

APPROX_TOP_CLASSES_SQL = "WITH " + _RANKED + """
SELECT (class_idx + 1)::INT AS rank, label_code, counts FROM ranked WHERE class_idx < 100
"""

MINMAX_SQRT_ITEM_WEIGHTS_SQL = """
WITH positive AS (
  SELECT ImageID, LabelName FROM human_annotations
  WHERE Confidence = 1 AND LabelName IN (SELECT label_code FROM class_vocab)
    AND ImageID NOT IN (SELECT ImageID FROM blocked_images)),
class_counts AS (
  SELECT LabelName, count(*) AS counts FROM human_annotations
  WHERE LabelName IN (SELECT label_code FROM class_vocab) GROUP BY 1),
rare AS (SELECT p.ImageID, min(c.counts) AS rare_counts FROM positive p JOIN class_counts c USING (LabelName) GROUP BY 1),
span AS (SELECT min(sqrt(rare_counts)) AS lo, max(sqrt(rare_counts)) AS hi FROM rare)
SELECT ImageID, rare_counts::BIGINT AS rare_counts,
       CASE WHEN hi = lo THEN 1.0 ELSE ((1 - (sqrt(rare_counts) - lo) / (hi - lo)) * 100 + 1) / 100 END AS weight
FROM rare, span
"""
