"""Curation jobs: vocabularies, label sets, item statistics and ingest checks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.functions.labels import parse_labels
from labelkit.functions.weights import inverse_frequency_weight
from labelkit.operators import curation as cur
from labelkit.operators import sampling as smp
from labelkit.operators import vocabulary as voc
from labelkit.session import run_folder
from labelkit.sources.sinks import write_csv, write_table
from labelkit.sources.tables import DataSet


class Curated:
    """The shared pieces of a curation run over one data set, built lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.ds = DataSet(spark, root)
        self.vocab = voc.Vocabulary(self.ds.class_vocab)
        self.blocked = cur.blocked_lookup(self.ds.blocked_images)
        self._counts: DataFrame | None = None

    @property
    def annotations(self) -> DataFrame:
        return self.ds.human_annotations

    def share_class_counts(self) -> "Curated":
        """Write the class counts once; later counts and rankings of this run read that table
        instead of scanning the annotations again (used by jobs that need both)."""
        self._counts = self.stored(voc.class_counts(self.annotations, self.vocab), "class_counts")
        return self

    def class_counts(self) -> DataFrame:
        if self._counts is not None:
            return self._counts
        return voc.class_counts(self.annotations, self.vocab)

    def ranking(self) -> DataFrame:
        return voc.rank_classes(self.class_counts()).select("label_code", "counts", "class_idx")

    def positives(self) -> DataFrame:
        return cur.positive_annotations(self.annotations, self.vocab, self.blocked)

    def item_statistics(self) -> DataFrame:
        return cur.item_statistics(self.positives(), self.class_counts(), self.vocab)

    def shuffled_statistics(self) -> DataFrame:
        """Item statistics with ``pos`` from the seeded shuffle."""
        return smp.seeded_shuffle(self.item_statistics(), "ImageID")

    def curated_ids(self) -> DataFrame:
        return self.positives().select("ImageID").distinct()

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under a fresh run folder and read it back, so later plans scan it once
        instead of recomputing it for every branch that uses it."""
        spark = self.ds.spark
        return spark.read.parquet(write_table(df, f"{run_folder(spark, name)}/table"))


def trainable_class_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rows per trainable class over all annotation rows, ranked: ``label_code, counts, class_idx``."""
    return Curated(spark, root).ranking()


def tuning_class_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of trainable codes across the tuning label strings, ranked."""
    c = Curated(spark, root)
    return voc.tuning_ranking(c.ds.tuning_labels, c.vocab)


def training_label_sets(spark: SparkSession, root: str) -> DataFrame:
    """One shuffled label set per curated image: ``ImageID, labels, pos``; also written as a table."""
    c = Curated(spark, root)
    sets = smp.seeded_shuffle(cur.build_label_sets(c.positives()), "ImageID").select("ImageID", "labels", "pos")
    path = write_table(sets, f"{run_folder(spark, 'training_label_sets')}/label_sets")
    return spark.read.parquet(path)


def tuning_item_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per tuning row: kept tokens, their number and rarity; the dropped-token count is reported."""
    c = Curated(spark, root)
    out = cur.tuning_item_statistics(c.ds.tuning_labels, c.vocab)
    folder = run_folder(spark, "tuning_item_statistics")
    write_table(cur.dropped_token_count(c.ds.tuning_labels, c.vocab), f"{folder}/dropped_tokens")
    return out.select("id", "obj_num", "total_counts", "avg_counts", "rare_counts", "labels")


def curation_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows, classes and images left after each curation filter."""
    c = Curated(spark, root)
    return cur.curation_funnel(c.annotations, c.vocab, c.blocked)


def item_sampling_weights(spark: SparkSession, root: str) -> DataFrame:
    """Inverse-frequency weights of each curated image under its rarest and its average class count."""
    stats = Curated(spark, root).item_statistics()
    return stats.select(
        "ImageID", "rare_counts", "avg_counts",
        inverse_frequency_weight(F.col("rare_counts")).alias("rare_weight"),
        inverse_frequency_weight(F.col("avg_counts")).alias("avg_weight"))


def class_loss_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class weight of every ranked class, looked up by code (an unknown requested code raises)."""
    c = Curated(spark, root)
    ranking = c.ranking()
    counted = voc.class_lookup_counts(ranking, ranking.select("label_code"))
    return counted.select("class_idx", "label_code", "counts",
                          inverse_frequency_weight(F.col("counts")).alias("weight"))


def parse_tuning_labels(spark: SparkSession, root: str) -> DataFrame:
    """Tuning label strings as arrays of codes (written order, repeats and unknown codes kept)."""
    tuning = DataSet(spark, root).tuning_labels
    return tuning.select("id", parse_labels(F.col("labels")).alias("labels"))


def _loaded_before(annotations: DataFrame, table: str) -> set[int]:
    """Deliveries of this load that a table already holds; only its partition names are read."""
    spark = annotations.sparkSession
    try:
        held = spark.read.schema(annotations.schema).parquet(table).select("delivery_no").distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r["delivery_no"] for r in held.join(annotations.select("delivery_no").distinct(), "delivery_no").collect()}


def load_annotations(annotations: DataFrame, target: str) -> DataFrame:
    """Load deliveries into the tables ``valid`` and ``quarantine`` under ``target``; returns all valid rows.

    Both tables are partitioned by delivery, and a load replaces the partitions of its deliveries in
    both, also where a delivery now has no rows, so loading it again leaves only its new rows. Spark spreads large deliveries over several tasks
    and joins small ones into one file.
    """
    for name, rows in (("quarantine", cur.invalid_annotations(annotations)), ("valid", cur.valid_annotations(annotations))):
        before = _loaded_before(annotations, f"{target}/{name}")
        if before:
            for delivery in before - {r["delivery_no"] for r in rows.select("delivery_no").distinct().collect()}:
                rows.drop("delivery_no").limit(0).write.mode("overwrite").parquet(f"{target}/{name}/delivery_no={delivery}")
        (rows.hint("rebalance", "delivery_no").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("delivery_no").parquet(f"{target}/{name}"))
    return annotations.sparkSession.read.schema(annotations.schema).parquet(f"{target}/valid").select(*annotations.columns)


def annotation_ingest_validation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Valid annotation rows once each; invalid rows go to a quarantine table with their reason.

    ``target`` is the folder of the tables to load into; without it, a new one is made.
    """
    return load_annotations(DataSet(spark, root).human_annotations, target or run_folder(spark, "annotation_ingest"))


def delivery_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: rows, repeats, unknown labels, null confidence and invalid rows."""
    c = Curated(spark, root)
    return cur.delivery_quality(c.annotations, c.vocab)


def curate_training_set(spark: SparkSession, root: str) -> DataFrame:
    """The whole curation run.

    Writes the ranked trainable and tuning vocabularies (CSV, fixed column order), the shuffled
    training label sets, the training item statistics and the tuning item statistics, and returns
    the training statistics (read back from the written table).
    """
    c = Curated(spark, root).share_class_counts()
    folder = run_folder(spark, "curation")
    write_csv(c.ranking(), f"{folder}/trainable_vocabulary", ["label_code", "counts", "class_idx"])
    write_csv(voc.tuning_ranking(c.ds.tuning_labels, c.vocab), f"{folder}/tuning_vocabulary",
              ["label_code", "counts", "class_idx"])
    stats = c.shuffled_statistics().select(
        "ImageID", "obj_num", "total_counts", "avg_counts", "rare_counts", "labels", "pos")
    stats_path = write_table(stats, f"{folder}/train_item_statistics")
    stored = spark.read.parquet(stats_path)
    write_table(stored.select("ImageID", "labels", "pos"), f"{folder}/train_label_sets")
    write_table(cur.tuning_item_statistics(c.ds.tuning_labels, c.vocab), f"{folder}/tuning_item_statistics")
    return stored


# DuckDB statements of what the curation jobs return, over the tables registered as views by name.
# The tests compare the jobs with them.

RANKED_CLASSES_SQL = """
WITH counted AS (
  SELECT LabelName AS label_code, count(*) AS counts
  FROM human_annotations WHERE LabelName IN (SELECT label_code FROM class_vocab) GROUP BY 1)
SELECT label_code, counts, (row_number() OVER (ORDER BY counts DESC, label_code DESC) - 1)::INT AS class_idx
FROM counted
"""

TUNING_RANKED_CLASSES_SQL = """
WITH tok AS (SELECT unnest(regexp_extract_all(labels, '\\S+')) AS t FROM tuning_labels),
counted AS (SELECT t AS label_code, count(*) AS counts FROM tok WHERE t IN (SELECT label_code FROM class_vocab) GROUP BY 1)
SELECT label_code, counts, (row_number() OVER (ORDER BY counts DESC, label_code DESC) - 1)::INT AS class_idx
FROM counted
"""

_POSITIVE_ROWS = """
positive AS (
  SELECT ImageID, LabelName FROM human_annotations
  WHERE Confidence = 1 AND LabelName IN (SELECT label_code FROM class_vocab)
    AND ImageID NOT IN (SELECT ImageID FROM blocked_images)),
class_counts AS (
  SELECT LabelName, count(*) AS counts FROM human_annotations
  WHERE LabelName IN (SELECT label_code FROM class_vocab) GROUP BY 1)
"""

CURATED_ITEM_STATISTICS_SQL = "WITH " + _POSITIVE_ROWS + """
SELECT p.ImageID, count(*)::INT AS obj_num, sum(c.counts)::BIGINT AS total_counts,
       (sum(c.counts) // count(*))::BIGINT AS avg_counts, min(c.counts)::BIGINT AS rare_counts,
       list_sort(list(p.LabelName)) AS labels
FROM positive p JOIN class_counts c USING (LabelName) GROUP BY p.ImageID
"""

LABEL_SETS_SQL = "WITH " + _POSITIVE_ROWS + """
SELECT ImageID, list_sort(list(LabelName)) AS labels FROM positive GROUP BY ImageID
"""

ITEM_SAMPLING_WEIGHTS_SQL = "WITH " + _POSITIVE_ROWS + """,
stats AS (SELECT p.ImageID, min(c.counts) AS rare_counts, sum(c.counts) // count(*) AS avg_counts
          FROM positive p JOIN class_counts c USING (LabelName) GROUP BY 1)
SELECT ImageID, rare_counts::BIGINT AS rare_counts, avg_counts::BIGINT AS avg_counts,
       10000.0 / least(greatest(rare_counts, 50), 10000) AS rare_weight,
       10000.0 / least(greatest(avg_counts, 50), 10000) AS avg_weight
FROM stats
"""

CLASS_LOSS_WEIGHTS_SQL = "WITH ranked AS (" + RANKED_CLASSES_SQL + """)
SELECT class_idx, label_code, counts, 10000.0 / least(greatest(counts, 50), 10000) AS weight FROM ranked
"""

TUNING_ITEM_STATISTICS_SQL = """
WITH tok AS (
  SELECT id, unnest(regexp_extract_all(labels, '\\S+')) AS t, generate_subscripts(regexp_extract_all(labels, '\\S+'), 1) AS i
  FROM tuning_labels),
kept AS (SELECT * FROM tok WHERE t IN (SELECT label_code FROM class_vocab)),
counts AS (SELECT t, count(*) AS c FROM kept GROUP BY t),
stats AS (
  SELECT k.id, count(*) AS n, sum(c) AS total, min(c) AS rare, list(k.t ORDER BY k.i) AS labels
  FROM kept k JOIN counts USING (t) GROUP BY k.id)
SELECT l.id, coalesce(s.n, 0)::INT AS obj_num, s.total::BIGINT AS total_counts,
       (s.total // s.n)::BIGINT AS avg_counts, s.rare::BIGINT AS rare_counts,
       coalesce(s.labels, []::VARCHAR[]) AS labels
FROM tuning_labels l LEFT JOIN stats s USING (id)
"""

CURATION_FUNNEL_SQL = """
WITH f AS (
  SELECT ImageID, LabelName,
         LabelName IN (SELECT label_code FROM class_vocab) AS k,
         coalesce(Confidence = 1, false) AS c,
         ImageID NOT IN (SELECT ImageID FROM blocked_images) AS b
  FROM human_annotations)
SELECT 'all' AS stage, count(*)::BIGINT AS rows, count(DISTINCT LabelName)::BIGINT AS classes, count(DISTINCT ImageID)::BIGINT AS images FROM f
UNION ALL SELECT 'known_class', count(*), count(DISTINCT LabelName), count(DISTINCT ImageID) FROM f WHERE k
UNION ALL SELECT 'confident', count(*), count(DISTINCT LabelName), count(DISTINCT ImageID) FROM f WHERE k AND c
UNION ALL SELECT 'not_blocked', count(*), count(DISTINCT LabelName), count(DISTINCT ImageID) FROM f WHERE k AND c AND b
"""

PARSED_TUNING_LABELS_SQL = """
SELECT id, coalesce(regexp_extract_all(labels, '\\S+'), []::VARCHAR[]) AS labels FROM tuning_labels
"""

_VALID_RULE = """
  ImageID IS NOT NULL AND regexp_full_match(ImageID, '[0-9a-f]{16}')
  AND LabelName IS NOT NULL AND regexp_full_match(LabelName, '/[a-z]/[a-z0-9_]+')
  AND Confidence IN (0, 1)
"""

VALID_ANNOTATIONS_SQL = """
SELECT DISTINCT ImageID, Source, LabelName, Confidence, labeled_at, delivery_no FROM human_annotations WHERE
""" + _VALID_RULE

DELIVERY_QUALITY_SQL = """
SELECT delivery_no, count(*)::BIGINT AS rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM human_annotations d WHERE d.delivery_no = h.delivery_no)))::BIGINT AS repeats,
       count(*) FILTER (WHERE LabelName IS NULL OR LabelName NOT IN (SELECT label_code FROM class_vocab))::BIGINT AS unknown_label,
       count(*) FILTER (WHERE Confidence IS NULL)::BIGINT AS null_confidence,
       count(*) FILTER (WHERE NOT coalesce(""" + _VALID_RULE + """, false))::BIGINT AS invalid
FROM human_annotations h GROUP BY delivery_no
"""
