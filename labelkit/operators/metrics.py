"""Evaluation aggregates: F-beta at thresholds, threshold curves and searches, hit counts, top-k.

Scores are evaluated in long form: one cell per (model, item, listed class) with its probability
and whether the class is true for the item. Items without cells still count in the means (they
score 0), so every mean divides by the number of evaluated items, not by the number of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.operators.common import values_table
from labelkit.operators.scores import as_score_precision
from labelkit.operators.vocabulary import label_tokens

EPS = 1e-9
# Fixed threshold grid of the F2 curve and hit counts.
CURVE_GRID = [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6]
# Candidates of the global threshold search: 0.01, 0.02, .. 0.99.
SEARCH_GRID = [round(j / 100, 2) for j in range(1, 100)]


def fbeta(tp: Column, predicted: Column, true: Column, beta: float = 2.0) -> Column:
    """Per-item F-beta with eps 1e-9 in precision, recall and the final ratio; empty sets give 0."""
    b2 = beta * beta
    p = tp / (predicted + F.lit(EPS))
    r = tp / (true + F.lit(EPS))
    return F.lit(1.0 + b2) * p * r / (F.lit(b2) * p + r + F.lit(EPS))


def fbeta_mean(items: DataFrame, beta: float = 2.0) -> DataFrame:
    """Mean F-beta of ``id, predicted array, truth array`` rows (any element type)."""
    tp = F.size(F.array_intersect(F.array_distinct("predicted"), F.array_distinct("truth")))
    return items.agg(F.avg(fbeta(tp, F.size(F.array_distinct("predicted")), F.size(F.array_distinct("truth")), beta)).alias("f"))


def tuning_truth(tuning: DataFrame, ranking: DataFrame, id_col: str = "id", labels_col: str = "labels") -> DataFrame:
    """Distinct ranked codes of each tuning row: ``id, label_code, class_idx`` (ranking pre-hinted)."""
    tokens = label_tokens(tuning, labels_col, id_col).withColumnRenamed("token", "label_code")
    return tokens.join(ranking.select("label_code", "class_idx"), "label_code").dropDuplicates([id_col, "label_code"])


def truth_sizes(tuning: DataFrame, truth: DataFrame, id_col: str = "id") -> DataFrame:
    """Every tuning row with its number of true classes (0 when none)."""
    sizes = truth.groupBy(id_col).agg(F.count(F.lit(1)).alias("n_true"))
    return (tuning.select(id_col).join(sizes, id_col, "left")
            .select(id_col, F.coalesce(F.col("n_true"), F.lit(0)).alias("n_true")))


def evaluation_cells(long: DataFrame, truth: DataFrame, id_col: str = "id") -> DataFrame:
    """Listed cells of tuning items: ``model_id, id, label_code, probability, is_true``.

    ``long`` holds only the codes to evaluate (already joined to the ranking) and only tuning items.
    """
    marks = truth.select(id_col, "label_code", F.lit(True).alias("__t"))
    cells = long.withColumnRenamed("image_id", id_col).join(marks, [id_col, "label_code"], "left")
    return cells.withColumn("is_true", F.col("__t").isNotNull()).drop("__t")


def _grid_index(p: Column, grid: list[float]) -> Column:
    """How many grid thresholds lie strictly below p, compared at the stored scores' precision."""
    cands = F.array(*[F.lit(float(t)).cast("float") for t in grid])
    pf = as_score_precision(p)
    return F.size(F.filter(cands, lambda c: c < pf))


def _f_from(cells: Column, j: Column, n_true: Column) -> Column:
    predicted = F.size(F.filter(cells, lambda c: c["k"] > j))
    tp = F.size(F.filter(cells, lambda c: (c["k"] > j) & c["t"]))
    return fbeta(tp.cast("double"), predicted.cast("double"), n_true.cast("double"))


def f2_curve(cells: DataFrame, items: DataFrame, models: DataFrame, grid: list[float],
             id_col: str = "id") -> DataFrame:
    """Mean F2 of every model at every grid threshold: ``model_id, threshold, f2``.

    Per item, F2 is a step function of the threshold that changes only where one of its cells stops
    passing. Each item emits its F2 at the first threshold and the change at each of its own step
    points (at most one row per listed class); a running sum over the grid per model then gives
    every threshold's total. Work is proportional to the cells, not to cells x grid size.
    """
    m = len(grid)
    staged = cells.withColumn("k", _grid_index(F.col("probability"), grid))
    per_item = (staged.groupBy("model_id", id_col)
                .agg(F.collect_list(F.struct(F.col("k"), F.col("is_true").alias("t"))).alias("cells"))
                .join(items, id_col))
    steps = F.array_union(F.array(F.lit(0)),
                          F.filter(F.array_distinct(F.transform("cells", lambda c: c["k"])),
                                   lambda k: (k >= 1) & (k < m)))
    points = per_item.select("model_id", "n_true", "cells", F.explode(steps).alias("j"))
    here = _f_from(F.col("cells"), F.col("j"), F.col("n_true"))
    before = _f_from(F.col("cells"), F.col("j") - 1, F.col("n_true"))
    deltas = (points.withColumn("d", F.when(F.col("j") == 0, here).otherwise(here - before))
              .groupBy("model_id", "j").agg(F.sum("d").alias("d")))
    spark = cells.sparkSession
    grid_df = values_table(spark, [(j, float(t)) for j, t in enumerate(grid)], "j int, threshold double")
    n_items = items.agg(F.count(F.lit(1)).alias("__n"))
    full = models.select("model_id").crossJoin(grid_df).join(deltas, ["model_id", "j"], "left")
    running = Window.partitionBy("model_id").orderBy("j").rowsBetween(Window.unboundedPreceding, 0)
    return (full.withColumn("__cum", F.sum(F.coalesce(F.col("d"), F.lit(0.0))).over(running))
            .crossJoin(F.broadcast(n_items))
            .select("model_id", "j", "threshold", (F.col("__cum") / F.col("__n")).alias("f2")))


def best_threshold(curve: DataFrame) -> DataFrame:
    """Per model, the threshold of the highest mean (rounded to 9 places), ties to the lowest."""
    rounded = curve.withColumn("__r", F.round("f2", 9))
    best = rounded.groupBy("model_id").agg(F.max("__r").alias("__best"))
    return (rounded.join(best, "model_id").filter(F.col("__r") == F.col("__best"))
            .groupBy("model_id").agg(F.min_by(F.struct("threshold", "f2"), F.col("j")).alias("__w"))
            .select("model_id", F.col("__w.threshold").alias("threshold"), F.col("__w.f2").alias("f2")))


def f2_at(cells: DataFrame, items: DataFrame, models: DataFrame, threshold: Column, id_col: str = "id") -> DataFrame:
    """Mean F2 per model with one threshold column (a literal or a per-cell column)."""
    pf = as_score_precision(F.col("probability"))
    per_item = (cells.groupBy("model_id", id_col)
                .agg(F.count_if(pf > threshold.cast("float")).alias("__pred"),
                     F.count_if((pf > threshold.cast("float")) & F.col("is_true")).alias("__tp"))
                .join(items, id_col)
                .withColumn("__f", fbeta(F.col("__tp").cast("double"), F.col("__pred").cast("double"),
                                         F.col("n_true").cast("double"))))
    sums = per_item.groupBy("model_id").agg(F.sum("__f").alias("__s"))
    n_items = items.agg(F.count(F.lit(1)).alias("__n"))
    return (models.select("model_id").join(sums, "model_id", "left").crossJoin(F.broadcast(n_items))
            .select("model_id", (F.coalesce(F.col("__s"), F.lit(0.0)) / F.col("__n")).alias("f2")))


def hit_counts(cells: DataFrame, items: DataFrame, models: DataFrame, grid: list[float]) -> DataFrame:
    """TP, FP, round(TP / (FP + 1), 3) half-even and all true cells, per model and grid threshold."""
    staged = cells.withColumn("k", _grid_index(F.col("probability"), grid))
    per_k = staged.groupBy("model_id", "k").agg(F.count_if("is_true").alias("__tp"),
                                               F.count_if(~F.col("is_true")).alias("__fp"))
    spark = cells.sparkSession
    grid_df = values_table(spark, [(j, float(t)) for j, t in enumerate(grid)], "j int, threshold double")
    positives = items.agg(F.sum("n_true").cast("long").alias("positives"))
    frame = models.select("model_id").crossJoin(grid_df)
    counted = (frame.join(per_k, (frame.model_id == per_k.model_id) & (per_k.k > frame.j), "left")
               .groupBy(frame.model_id, "j", "threshold")
               .agg(F.coalesce(F.sum("__tp"), F.lit(0)).cast("long").alias("tp"),
                    F.coalesce(F.sum("__fp"), F.lit(0)).cast("long").alias("fp")))
    return (counted.crossJoin(F.broadcast(positives))
            .select("model_id", "threshold", "tp", "fp",
                    F.bround(F.col("tp") / (F.col("fp") + 1), 3).alias("ratio"), "positives"))


def single_target(tuning: DataFrame, ranking: DataFrame, id_col: str = "id", labels_col: str = "labels") -> DataFrame:
    """The first ranked token of each tuning row, in written order: ``id, target, target_idx``."""
    tokens = label_tokens(tuning, labels_col, id_col, keep_position=True)
    ranked = tokens.join(ranking.select(F.col("label_code").alias("token"), "class_idx"), "token")
    first = ranked.groupBy(id_col).agg(F.min_by(F.struct("token", "class_idx"), F.col("position")).alias("__f"))
    return first.select(id_col, F.col("__f.token").alias("target"), F.col("__f.class_idx").alias("target_idx"))


def known_tokens(tuning: DataFrame, ranking: DataFrame, id_col: str = "id", labels_col: str = "labels") -> DataFrame:
    """Ranked tokens of each tuning row in written order, repeats kept: ``id, known`` (array of structs)."""
    tokens = label_tokens(tuning, labels_col, id_col, keep_position=True)
    ranked = tokens.join(ranking.select(F.col("label_code").alias("token"), "class_idx"), "token")
    return ranked.groupBy(id_col).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "token", "class_idx"))),
                    lambda s: F.struct(s["token"].alias("label_code"), s["class_idx"].alias("class_idx"))).alias("known"))
