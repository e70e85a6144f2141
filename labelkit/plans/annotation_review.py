"""Jobs that review the annotations themselves: classes seen together, contradictions, the automatic labeller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.operators.curation import drop_blocked
from labelkit.operators.vocabulary import keep_classes
from labelkit.plans.curation import Curated
from labelkit.sources.tables import DataSet


def label_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How many training images have both of two classes, and how much more that is than by chance.

    Pairs are formed image by image and summed in each task before they are shuffled by pair, so a
    class that most images have is spread over as many keys as it has partners.
    """
    c = Curated(spark, root)
    sets = c.stored(c.positives().groupBy("ImageID").agg(F.array_sort(F.collect_set("LabelName")).alias("labels")), "label-sets")
    per_class = sets.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    per_class = c.vocab.hint(c.stored(per_class, "images-per-class"))
    first = sets.filter(F.size("labels") > 1).select("labels", F.posexplode("labels").alias("i", "label_a"))
    later = F.slice("labels", F.col("i") + 2, F.size("labels"))
    pairs = first.select("label_a", F.explode(later).alias("label_b")).groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("images"))
    images = sets.agg(F.count(F.lit(1)).alias("all"))
    return (pairs.join(per_class.toDF("label_a", "n_a"), "label_a").join(per_class.toDF("label_b", "n_b"), "label_b").crossJoin(F.broadcast(images))
            .select("label_a", "label_b", "images", (F.col("images") * F.col("all") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def conflicting_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Images and classes that people judged both present and absent, with the number of judgements of each kind.

    A judgement that was delivered again is the same judgement. The different judgements of a pair
    are gathered while its rows are grouped, which takes one shuffle.
    """
    c = Curated(spark, root)
    judged = drop_blocked(keep_classes(c.annotations.filter(F.col("Confidence").isin(0.0, 1.0)), c.vocab), c.blocked)
    judgements = judged.groupBy("ImageID", "LabelName").agg(F.collect_set(F.struct("Source", "Confidence", "labeled_at")).alias("all"))
    kind = lambda value: F.size(F.filter("all", lambda j: j["Confidence"] == value)).cast("long")
    return (judgements.select("ImageID", "LabelName", kind(1.0).alias("present"), kind(0.0).alias("absent"),
                              F.array_max(F.transform("all", lambda j: j["labeled_at"])).alias("last_judged_at"))
            .filter("present > 0 AND absent > 0"))


def machine_label_precision(spark: SparkSession, root: str) -> DataFrame:
    """How often people confirm the automatic labeller's guesses, for each confidence that it states."""
    ds = DataSet(spark, root)
    pair = ["ImageID", "LabelName"]
    guesses = ds.machine_annotations.groupBy(*pair).agg(F.collect_set("Confidence").alias("levels"))
    people = (ds.human_annotations.filter(F.col("Confidence").isin(0.0, 1.0)).groupBy(*pair)
              .agg(F.bool_or(F.col("Confidence") == 1.0).alias("yes"), F.bool_or(F.col("Confidence") == 0.0).alias("no")))
    judged = guesses.join(people, pair, "left").select(F.explode("levels").alias("confidence"), "yes", "no")
    counts = judged.groupBy("confidence").agg(F.count(F.lit(1)).alias("guesses"), F.count_if(F.expr("yes AND NOT no")).alias("confirmed"),
                                              F.count_if(F.expr("no AND NOT yes")).alias("rejected"), F.count_if(F.expr("yes AND no")).alias("disputed"))
    sure = F.col("confirmed") + F.col("rejected")
    return counts.withColumn("precision", F.when(sure > 0, F.col("confirmed") / sure))


# DuckDB statements of what the jobs return (tables registered as views by name).

LABEL_COOCCURRENCE_SQL = """
WITH has AS (
  SELECT DISTINCT ImageID, LabelName AS label FROM human_annotations
  WHERE Confidence = 1 AND LabelName IN (SELECT label_code FROM class_vocab) AND ImageID NOT IN (SELECT ImageID FROM blocked_images)),
n AS (SELECT label, count(*) AS n FROM has GROUP BY 1),
pairs AS (SELECT a.label AS label_a, b.label AS label_b, count(*) AS images FROM has a JOIN has b ON a.ImageID = b.ImageID AND a.label < b.label GROUP BY ALL)
SELECT label_a, label_b, images, images * (SELECT count(DISTINCT ImageID) FROM has) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN n a ON a.label = label_a JOIN n b ON b.label = label_b
"""

CONFLICTING_ANNOTATIONS_SQL = """
WITH judgements AS (
  SELECT DISTINCT ImageID, Source, LabelName, Confidence, labeled_at FROM human_annotations
  WHERE Confidence IN (0, 1) AND LabelName IN (SELECT label_code FROM class_vocab) AND ImageID NOT IN (SELECT ImageID FROM blocked_images))
SELECT ImageID, LabelName, count(*) FILTER (Confidence = 1) AS present, count(*) FILTER (Confidence = 0) AS absent, max(labeled_at) AS last_judged_at
FROM judgements GROUP BY ALL HAVING present > 0 AND absent > 0
"""

MACHINE_LABEL_PRECISION_SQL = """
WITH judged AS (SELECT ImageID, LabelName, bool_or(Confidence = 1) AS yes, bool_or(Confidence = 0) AS no FROM human_annotations WHERE Confidence IN (0, 1) GROUP BY ALL),
guesses AS (SELECT DISTINCT ImageID, LabelName, Confidence AS confidence FROM machine_annotations)
SELECT confidence, count(*) AS guesses, count(*) FILTER (yes AND NOT no) AS confirmed, count(*) FILTER (no AND NOT yes) AS rejected,
       count(*) FILTER (yes AND no) AS disputed, confirmed / nullif(confirmed + rejected, 0) AS precision
FROM guesses LEFT JOIN judged USING (ImageID, LabelName) GROUP BY 1
"""
