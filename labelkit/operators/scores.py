"""Stored model scores: de-duplication, activations, view averaging, ensembling and decoding.

Scores arrive as one row per (image, model, view) with aligned ``label_codes`` and ``logits`` arrays.
Row-wise work (activations, softmax normalisers) is done on the arrays before they are exploded, and
the explode is followed by map-side joins against the broadcast class ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.functions.activations import array_max_value, log_sum_exp, sigmoid

ROW_KEY = ["image_id", "model_id", "view"]


def distinct_score_rows(logits: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """One row per (image, model, view); rows equal in the key are identical copies."""
    return logits.dropDuplicates(key)


def with_log_normaliser(rows: DataFrame, logits_col: str = "logits") -> DataFrame:
    """Add ``__lse``: ln(sum(exp(logits))) of the row, computed with its maximum subtracted."""
    return (rows.withColumn("__max", array_max_value(F.col(logits_col)))
            .withColumn("__lse", log_sum_exp(F.col(logits_col), F.col("__max"))).drop("__max"))


def long_scores(rows: DataFrame, activation: str | None = "sigmoid", keep: list[str] | None = None,
                keep_empty: bool = False) -> DataFrame:
    """One row per listed class: key columns, ``position``, ``label_code``, ``logit`` and ``probability``.

    ``activation`` is 'sigmoid' (independent per class), 'softmax' (over the row's listed classes)
    or None (no probability column). With ``keep_empty``, a row that lists no class gives one row
    without a code.
    """
    keep = list(keep or [])
    if activation == "softmax":
        rows = with_log_normaliser(rows)
        keep = keep + ["__lse"]
    cols = [c for c in ROW_KEY if c in rows.columns] + keep
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = rows.select(*cols, explode(F.arrays_zip(F.col("label_codes").alias("label_code"),
                                                       F.col("logits").alias("logit"))).alias("position", "__e"))
    out = exploded.select(*cols, "position", F.col("__e.label_code").alias("label_code"), F.col("__e.logit").alias("logit"))
    if activation == "sigmoid":
        out = out.withColumn("probability", sigmoid(F.col("logit")))
    elif activation == "softmax":
        out = out.withColumn("probability", F.exp(F.col("logit").cast("double") - F.col("__lse"))).drop("__lse")
    return out


def as_score_precision(p: Column) -> Column:
    """Probabilities are compared with thresholds at the precision of the stored scores (float)."""
    return p.cast("float")


def passes(p: Column, threshold) -> Column:
    """Strict ``p > threshold``, both rounded to the stored scores' precision."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return as_score_precision(p) > t.cast("float")


def average_views(long: DataFrame, value_col: str = "probability") -> DataFrame:
    """Mean over each (image, model)'s distinct views; a view not listing a class contributes 0.

    Build ``long`` with ``keep_empty``, so that views that list no class at all count as well.
    """
    views = long.groupBy("image_id", "model_id").agg(F.count_distinct("view").alias("__views"))
    sums = long.filter(F.col("label_code").isNotNull()).groupBy("image_id", "model_id", "label_code").agg(F.sum(value_col).alias("__sum"))
    return (sums.join(views, ["image_id", "model_id"])
            .select("image_id", "model_id", "label_code", (F.col("__sum") / F.col("__views")).alias(value_col)))


def ensemble_mean(per_model: DataFrame, models: list[str], value_col: str = "probability") -> DataFrame:
    """Unweighted mean over ``models``; a model not listing a class contributes 0."""
    chosen = per_model.filter(F.col("model_id").isin(models))
    return (chosen.groupBy("image_id", "label_code")
            .agg((F.sum(value_col) / F.lit(float(len(models)))).alias(value_col)))


def require_models(template: DataFrame, scores: DataFrame, models: list[str], id_col: str = "image_id") -> DataFrame:
    """The template ids, failing the job if any of them lacks scores of one of ``models``."""
    present = (scores.filter(F.col("model_id").isin(models)).select(id_col, "model_id").distinct()
               .groupBy(id_col).agg(F.count(F.lit(1)).alias("__models")))
    checked = template.select(id_col).join(present, id_col, "left")
    return checked.select(F.when(F.coalesce(F.col("__models"), F.lit(0)) < len(models),
                                 F.raise_error(F.concat(F.lit("image without scores of every model: "), F.col(id_col))))
                          .otherwise(F.col(id_col)).alias(id_col))


def decode_labels(long: DataFrame, ranking: DataFrame, keep: Column, group: list[str],
                  idx_col: str = "class_idx") -> DataFrame:
    """Label arrays in class-index order of the ranked codes for which ``keep`` holds.

    Every group present in ``long`` keeps its row, with an empty array if nothing passes. The
    ranking must already carry its broadcast hint.
    """
    joined = long.join(ranking.select("label_code", idx_col), "label_code", "left")
    picked = F.when(keep & F.col(idx_col).isNotNull(), F.struct(F.col(idx_col), F.col("label_code")))
    return (joined.groupBy(*group)
            .agg(F.transform(F.array_sort(F.collect_list(picked)), lambda s: s["label_code"]).alias("labels")))


def indexed_rows(rows: DataFrame, ranking: DataFrame, keep: tuple[str, ...] = ("count_pred",)) -> DataFrame:
    """Score rows with ``cells``: array of (position, label_code, logit, class_idx) in listed order.

    ``keep`` names the other columns of ``rows`` to carry along.

    Unranked codes get a null class index; a row that lists no class has no cells. The explode, the broadcast join and the regrouping all
    run on the row key, so after ``distinct_score_rows`` no further shuffle is added.
    """
    long = long_scores(rows, None, keep=list(keep), keep_empty=True)
    joined = long.join(ranking.select("label_code", "class_idx"), "label_code", "left")
    cell = F.when(F.col("position").isNotNull(), F.struct("position", "label_code", "logit", "class_idx"))
    return joined.groupBy(*ROW_KEY, *keep).agg(F.array_sort(F.collect_list(cell)).alias("cells"))


def target_rank(cells: Column, target_code: Column) -> Column:
    """1 + listed classes with a larger logit, or an equal logit and a lower class index.

    Null when the target is not listed. Unranked codes never win an equal-logit tie.
    """
    big = F.lit(2 ** 31 - 1)
    target = F.filter(cells, lambda c: c["label_code"] == target_code)
    t = F.try_element_at(target, F.lit(1))
    ahead = F.filter(cells, lambda c: (c["logit"] > t["logit"]) | (
        (c["logit"] == t["logit"]) & (F.coalesce(c["class_idx"], big) < F.coalesce(t["class_idx"], big))))
    return F.when(F.size(target) > 0, F.size(ahead) + 1)


def top_k_cells(cells: Column, k: int) -> Column:
    """The k best cells by logit descending, ties by class index (unranked last, then by code)."""
    big = F.lit(2 ** 31 - 1)
    keyed = F.transform(cells, lambda c: F.struct((-c["logit"]).alias("neg"),
                                                  F.coalesce(c["class_idx"], big).alias("idx"),
                                                  c["label_code"].alias("label_code"), c["logit"].alias("logit")))
    return F.slice(F.array_sort(keyed), 1, k)


def multi_hot(target_idx: Column, num_classes: int) -> Column:
    """Dense 0/1 vector of length ``num_classes`` from sparse class indices (only when a consumer
    needs the dense form; keep ``target_idx`` otherwise)."""
    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)),
                       lambda i: F.when(F.array_contains(target_idx, i), F.lit(1.0)).otherwise(F.lit(0.0)))


def override_known(predictions: DataFrame, known: DataFrame, id_col: str = "image_id",
                   labels_col: str = "labels") -> DataFrame:
    """Replace a prediction by the known labels where a non-null known value exists; adds no rows."""
    k = known.select(F.col(id_col), F.col(labels_col).alias("__known"))
    return (predictions.join(k, id_col, "left")
            .select(id_col, F.coalesce(F.col("__known"), F.col(labels_col)).alias(labels_col)))
