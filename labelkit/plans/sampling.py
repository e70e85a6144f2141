"""Sampling jobs: splits, weighted and balanced samples, epoch manifests and training targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelkit.functions.randomness import pick_cyclic_entry, pick_random_entry
from labelkit.functions.weights import inverse_frequency_weight
from labelkit.operators import sampling as smp
from labelkit.operators import vocabulary as voc
from labelkit.operators.curation import filter_has_class, filter_max_labels
from labelkit.plans.curation import Curated
from labelkit.session import run_folder
from labelkit.sources.sinks import write_table

SEED = smp.SHUFFLE_SEED
TOP_CLASSES = 500
MULTI_LABEL_CAP = 10
SINGLE_LABEL_CAP = 3
VALIDATION_ITEMS = 4000


def _split_statistics(c: Curated) -> DataFrame:
    return c.stored(smp.train_val_split(c.shuffled_statistics()), "split_statistics")


def train_val_split(spark: SparkSession, root: str) -> DataFrame:
    """Curated images split by shuffled position: the first 90 percent train, the rest validate."""
    return _split_statistics(Curated(spark, root)).select("ImageID", "pos", "split")


def weighted_sample(spark: SparkSession, root: str, n: int = smp.EPOCH_DRAWS, seed: int = SEED) -> DataFrame:
    """n draws with replacement, probability proportional to the rarest-class inverse-frequency weight."""
    c = Curated(spark, root)
    stats = c.stored(c.item_statistics(), "item_statistics")
    weighted = stats.withColumn("weight", inverse_frequency_weight(F.col("rare_counts")))
    return smp.weighted_sample(weighted, "ImageID", "weight", n, seed)


def _epoch_draws(items: DataFrame, epoch: int, seed: int, n: int) -> tuple[DataFrame, str]:
    basis = smp.rarity_basis(seed, epoch)
    weighted = items.withColumn("weight", inverse_frequency_weight(F.col(basis)))
    return smp.weighted_sample(weighted, "ImageID", "weight", n, seed * 1000003 + epoch), basis


def rarity_resample(spark: SparkSession, root: str, epoch: int = 0, seed: int = SEED,
                    n: int = smp.EPOCH_DRAWS) -> DataFrame:
    """One epoch's draws; a seeded coin per (seed, epoch) picks rarest or average class count as basis."""
    c = Curated(spark, root)
    draws, basis = _epoch_draws(c.stored(c.item_statistics(), "item_statistics"), epoch, seed, n)
    return draws.withColumn("basis", F.lit(basis))


def filtered_shuffle(spark: SparkSession, root: str, top: int = TOP_CLASSES, seed: int = SEED) -> DataFrame:
    """Every curated image with a positive label among the top classes, once, in seeded shuffled order."""
    c = Curated(spark, root)
    top_classes = c.ranking().filter(F.col("class_idx") < top)
    items = filter_has_class(cur_label_sets(c), top_classes, c.vocab).select("ImageID")
    return smp.seeded_shuffle(items, "ImageID", seed).select("ImageID", "pos")


def stratified_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """70/30 split of curated images, stratified by the code of each image's rarest positive label."""
    c = Curated(spark, root)
    counts = c.vocab.hint(c.class_counts().withColumnRenamed("label_code", "LabelName"))
    rarest = (c.positives().join(counts, "LabelName").groupBy("ImageID")
              .agg(F.min(F.struct("counts", "LabelName")).alias("__r"))
              .select("ImageID", F.col("__r.LabelName").alias("stratum")))
    return smp.stratified_split(rarest, "ImageID", "stratum", 3, seed).select("ImageID", "stratum", "split")


def _ranked_targets(c: Curated, stats: DataFrame) -> DataFrame:
    """Add ``label_idx`` (class index of every entry, code order) and ``target_idx`` (distinct, ascending)."""
    return voc.index_labels(stats, c.vocab.hint(c.ranking()))


def multi_hot_targets(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct class indices, their number, and the index of every positive entry per image."""
    c = Curated(spark, root).share_class_counts()
    t = _ranked_targets(c, c.item_statistics())
    return t.select("ImageID", "target_idx", F.size("target_idx").alias("num_target"), "label_idx")


def validation_subset(spark: SparkSession, root: str, n: int = VALIDATION_ITEMS,
                      max_labels: int = MULTI_LABEL_CAP) -> DataFrame:
    """The first n validation images by shuffled position with at most ``max_labels`` labels, with targets."""
    c = Curated(spark, root).share_class_counts()
    val = _split_statistics(c).filter((F.col("split") == "val") & (F.col("obj_num") <= max_labels))
    first = val.orderBy("pos").limit(n)
    numbered = first.withColumn("row", (F.row_number().over(Window.orderBy("pos")) - 1).cast("int"))
    t = _ranked_targets(c, numbered)
    return t.select("row", "ImageID", "target_idx", F.size("target_idx").alias("num_target"))


def train_epoch_manifest(spark: SparkSession, root: str, epoch: int = 0, seed: int = SEED,
                         n: int = smp.EPOCH_DRAWS, max_labels: int = MULTI_LABEL_CAP) -> DataFrame:
    """One multi-label epoch: weighted draws of train images cut into full batches, with multi-hot targets.

    Written partitioned by epoch (dynamic overwrite, so rewriting an epoch replaces it).
    """
    c = Curated(spark, root).share_class_counts()
    train = filter_max_labels(_split_statistics(c).filter(F.col("split") == "train"), max_labels)
    draws, _ = _epoch_draws(train, epoch, seed, n)
    batches = smp.cut_batches(draws, n)
    targets = _ranked_targets(c, train.select("ImageID", "labels")).select("ImageID", "target_idx")
    manifest = (batches.join(targets, "ImageID")
                .select("batch_id", "slot", "ImageID", "target_idx", F.size("target_idx").alias("num_target")))
    path = f"{run_folder(spark, 'train_epoch_manifest')}/manifest"
    (manifest.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))
    return spark.read.parquet(path).filter(F.col("epoch") == epoch).drop("epoch")


def single_label_epoch_manifest(spark: SparkSession, root: str, epoch: int = 0, seed: int = SEED,
                                n: int = smp.EPOCH_DRAWS, max_labels: int = SINGLE_LABEL_CAP) -> DataFrame:
    """One single-label epoch: weighted draws of train images with at most 3 labels, each carrying one
    uniformly chosen positive entry (repeats count as entries)."""
    c = Curated(spark, root).share_class_counts()
    train = filter_max_labels(_split_statistics(c).filter(F.col("split") == "train"), max_labels)
    targets = _ranked_targets(c, train.select("ImageID", "labels")).filter(F.size("label_idx") > 0)
    eligible = train.join(targets.select("ImageID"), "ImageID", "left_semi")
    draws, _ = _epoch_draws(eligible, epoch, seed, n)
    batches = smp.cut_batches(draws, n)
    pick = pick_random_entry(F.col("label_idx"), seed, F.lit("label"), F.lit(epoch), F.col("draw_id"))
    return (batches.join(targets.select("ImageID", "label_idx"), "ImageID")
            .select("batch_id", "slot", "ImageID", pick.alias("label_idx"),
                    F.size("label_idx").alias("label_count")))


def sample_class_histogram(spark: SparkSession, root: str, n: int = smp.EPOCH_DRAWS, seed: int = SEED) -> DataFrame:
    """Labels per class over one weighted epoch sample, to check how far resampling flattens the tail."""
    c = Curated(spark, root)
    stats = c.stored(c.item_statistics(), "item_statistics")
    weighted = stats.withColumn("weight", inverse_frequency_weight(F.col("rare_counts")))
    draws = smp.weighted_sample(weighted, "ImageID", "weight", n, seed)
    return smp.sample_histogram(draws, stats, "ImageID")


def sample_draw_counts(spark: SparkSession, root: str, n: int = smp.EPOCH_DRAWS, seed: int = SEED) -> DataFrame:
    """How often one weighted epoch sample draws each image, most frequent first, ties by id."""
    draws = weighted_sample(spark, root, n, seed)
    return draws.groupBy("ImageID").agg(F.count(F.lit(1)).alias("draws")).orderBy(F.desc("draws"), "ImageID")


def single_label_validation_set(spark: SparkSession, root: str, val_indices=(0, 2), max_labels: int = 3, selected: int = 3000,
                                seed: int = SEED) -> DataFrame:
    """Validation images with few labels in a shuffled order, each with its label at every validation index.

    An index beyond an image's labels starts again at the first. ``selected`` images are marked as those
    that a validation reads.
    """
    c = Curated(spark, root).share_class_counts()
    few = filter_max_labels(smp.train_val_split(c.shuffled_statistics()).filter("split = 'val'"), max_labels).select("ImageID", "labels")
    rows = smp.seeded_shuffle(few, "ImageID", seed).withColumn("val_index", F.explode(F.array(*[F.lit(int(i)) for i in val_indices])))
    targets = rows.withColumn("label_code", pick_cyclic_entry(F.col("labels"), F.col("val_index")))
    return targets.join(c.vocab.hint(c.ranking()), "label_code").select(
        "ImageID", "val_index", F.col("pos").alias("row"), (F.col("pos") < selected).alias("selected"), "label_code", "class_idx",
        F.size("labels").alias("label_count"))


def missing_image_files(spark: SparkSession, root: str, folder: str = "file:/data/images/train/") -> DataFrame:
    """Curated images whose expected training file path is not among the listed files."""
    c = Curated(spark, root)
    paths = c.ds.image_files.select("path")
    expected = c.curated_ids().withColumn("path", F.concat(F.lit(folder), F.col("ImageID"), F.lit(".png")))
    return expected.join(paths, "path", "left_anti").select("ImageID")


# DuckDB statements for the sampling jobs whose output is fixed.

_STATS = """
positive AS (
  SELECT ImageID, LabelName FROM human_annotations
  WHERE Confidence = 1 AND LabelName IN (SELECT label_code FROM class_vocab)
    AND ImageID NOT IN (SELECT ImageID FROM blocked_images)),
ranked AS (
  SELECT label_code, counts, (row_number() OVER (ORDER BY counts DESC, label_code DESC) - 1)::INT AS class_idx
  FROM (SELECT LabelName AS label_code, count(*) AS counts FROM human_annotations
        WHERE LabelName IN (SELECT label_code FROM class_vocab) GROUP BY 1))
"""

MULTI_HOT_TARGETS_SQL = "WITH " + _STATS + """
SELECT p.ImageID, list_sort(list(DISTINCT r.class_idx)) AS target_idx, count(DISTINCT r.class_idx)::INT AS num_target,
       list(r.class_idx ORDER BY p.LabelName) AS label_idx
FROM positive p JOIN ranked r ON r.label_code = p.LabelName GROUP BY p.ImageID
"""

MISSING_IMAGE_FILES_SQL = "WITH " + _STATS + """
SELECT DISTINCT ImageID FROM positive
WHERE 'file:/data/images/train/' || ImageID || '.png' NOT IN (SELECT path FROM image_files)
"""

FILTERED_SHUFFLE_IDS_SQL = "WITH " + _STATS + """
SELECT DISTINCT ImageID FROM positive WHERE LabelName IN (SELECT label_code FROM ranked WHERE class_idx < 500)
"""


def balanced_sample(spark: SparkSession, root: str, top: int = TOP_CLASSES) -> DataFrame:
    """Class-balanced sample by greedy shuffled passes (minimum 500, cap 800 labels per top class)."""
    from labelkit.operators.balanced import balanced_sample as sample
    c = Curated(spark, root)
    sets = write_table(cur_label_sets(c), f"{run_folder(spark, 'balanced_sample')}/label_sets")
    classes = c.ranking().filter(F.col("class_idx") < top).select("label_code", "class_idx")
    return sample(spark.read.parquet(sets), classes, run_folder(spark, "balanced_sample"))


def cur_label_sets(c: Curated) -> DataFrame:
    from labelkit.operators.curation import build_label_sets
    return build_label_sets(c.positives())
