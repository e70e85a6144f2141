"""Evaluation jobs over stored model scores and the tuning set's validated labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelkit.functions.activations import bce_with_logits, sigmoid
from labelkit.functions.weights import inverse_frequency_weight
from labelkit.operators import metrics as met
from labelkit.operators.common import values_table
from labelkit.operators import scores as sc
from labelkit.operators import vocabulary as voc
from labelkit.operators.vocabulary import label_tokens
from labelkit.plans.curation import Curated
from labelkit.session import run_folder

# Positive-class weight of the weighted cross-entropy (20 + 1 for a true cell) and the share of the
# label-count error in the total loss.
POS_WEIGHT = 20.0
COUNT_LOSS_SHARE = 0.01
# Order in which the stored models were evaluated during training.
EVALUATION_ORDER = ["rn34_f0", "sx50_f0", "dn121_f1"]


class Evaluation(Curated):
    """Score rows, class ranking and tuning truth of one data set."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        # The ranking feeds many branches of one plan; it is written once (a class table, bounded
        # by the vocabulary) so the annotation table is scanned once for it.
        self._ranking = self.stored(voc.trainable_ranking(self.annotations, self.vocab), "ranking")
        self.ranked = self.vocab.hint(self._ranking)
        self.rows = sc.distinct_score_rows(self.ds.model_logits)
        self.tuning = self.ds.tuning_labels
        self.truth = met.tuning_truth(self.tuning, self.ranked)
        self.items = met.truth_sizes(self.tuning, self.truth)
        self.models = self.rows.select("model_id").distinct()

    def ranking(self) -> DataFrame:
        return self._ranking

    def class_counts(self) -> DataFrame:
        return self._ranking.select("label_code", "counts")

    def tuning_rows(self, view: int | None = 0) -> DataFrame:
        rows = self.rows if view is None else self.rows.filter(F.col("view") == view)
        return rows.join(self.tuning.select(F.col("id").alias("image_id")), "image_id", "left_semi")

    def cells(self, activation: str = "sigmoid", view: int = 0) -> DataFrame:
        """Ranked listed cells of tuning items with probability and truth flag."""
        long = sc.long_scores(self.tuning_rows(view), activation)
        ranked = long.join(self.ranked.select("label_code"), "label_code", "left_semi")
        return met.evaluation_cells(ranked, self.truth)

    def curve(self, grid, activation: str = "sigmoid") -> DataFrame:
        return met.f2_curve(self.cells(activation), self.items, self.models, grid)


def f2_at_threshold(spark: SparkSession, root: str, threshold: float = 0.2) -> DataFrame:
    """Mean per-image F2 of each model's plain view at a fixed threshold."""
    ev = Evaluation(spark, root)
    return met.f2_at(ev.cells(), ev.items, ev.models, F.lit(threshold))


def fbeta_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean F2 of each model at the fixed threshold grid, rounded half-even to 4 places."""
    curve = Evaluation(spark, root).curve(met.CURVE_GRID)
    return curve.select("model_id", "threshold", F.bround("f2", 4).alias("f2"))


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Best global threshold in 0.01 .. 0.99 by mean F2 (sigmoid scores), ties to the lowest."""
    return met.best_threshold(Evaluation(spark, root).curve(met.SEARCH_GRID))


def hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """TP, FP, their guarded ratio and all positives per model on the fixed threshold grid."""
    ev = Evaluation(spark, root)
    return met.hit_counts(ev.cells(), ev.items, ev.models, met.CURVE_GRID)


def top_k_accuracy(spark: SparkSession, root: str, ks=(1, 10)) -> DataFrame:
    """Items whose first ranked tuning label is among each model's k best classes."""
    ev = Evaluation(spark, root)
    target = met.single_target(ev.tuning, ev.ranked)
    rows = sc.indexed_rows(ev.tuning_rows(0), ev.ranked)
    joined = rows.join(target.withColumnRenamed("id", "image_id"), "image_id")
    ranked = joined.select("model_id", sc.target_rank(F.col("cells"), F.col("target")).alias("rank"))
    k_df = values_table(spark, [(int(k),) for k in ks], "k int")
    return (ranked.crossJoin(k_df).groupBy("model_id", "k")
            .agg(F.count_if(F.col("rank") <= F.col("k")).cast("long").alias("hits"),
                 F.count(F.lit(1)).cast("long").alias("items")))


def _multilabel_losses(ev: Evaluation) -> DataFrame:
    rows = ev.tuning_rows(0)
    long = sc.long_scores(rows, None)
    marks = ev.truth.select(F.col("id").alias("image_id"), "label_code", F.lit(1.0).alias("__y"))
    cells = long.join(marks, ["image_id", "label_code"], "left").withColumn("y", F.coalesce("__y", F.lit(0.0)))
    w = F.lit(POS_WEIGHT) * F.col("y") + F.lit(1.0)
    class_loss = cells.groupBy("model_id").agg(F.avg(w * bce_with_logits(F.col("logit"), F.col("y"))).alias("class_loss"))
    counts = (rows.join(ev.items.withColumnRenamed("id", "image_id"), "image_id")
              .groupBy("model_id").agg(F.avg(F.pow(F.col("count_pred").cast("double") - F.col("n_true"), 2)).alias("count_loss")))
    return class_loss.join(counts, "model_id", "full_outer")


def multilabel_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Total loss, tuned F2 and threshold (softmax scores), class loss and count loss per model."""
    ev = Evaluation(spark, root)
    tuned = met.best_threshold(ev.curve(met.SEARCH_GRID, activation="softmax"))
    losses = _multilabel_losses(ev)
    return (ev.models.join(tuned, "model_id", "left").join(losses, "model_id", "left")
            .select("model_id", (F.col("class_loss") + F.lit(COUNT_LOSS_SHARE) * F.col("count_loss")).alias("total_loss"),
                    "f2", "threshold", "class_loss", "count_loss"))


def select_best_model(spark: SparkSession, root: str, order: list[str] = EVALUATION_ORDER) -> DataFrame:
    """Mark evaluations that strictly beat every earlier one, and the last of them as the winner."""
    ev = Evaluation(spark, root)
    tuned = met.best_threshold(ev.curve(met.SEARCH_GRID, activation="softmax"))
    seq = values_table(spark, [(m, i) for i, m in enumerate(order)], "model_id string, seq int")
    scored = seq.join(tuned.select("model_id", F.col("f2").alias("score")), "model_id", "left")
    earlier = F.max(F.round("score", 9)).over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    marked = scored.withColumn("improved", F.round("score", 9) > F.coalesce(earlier, F.lit(0.0)))
    last = marked.filter("improved").agg(F.max("seq").alias("__last"))
    return (marked.crossJoin(last)
            .select("model_id", "seq", "score", "improved",
                    F.coalesce(F.col("seq") == F.col("__last"), F.lit(False)).alias("is_best")))


def _single_label_items(ev: Evaluation, target: DataFrame) -> DataFrame:
    """Tuning view-0 score rows with the single target: ``model_id, cells, count_pred, lse, target ...``."""
    rows = sc.with_log_normaliser(ev.tuning_rows(0))
    indexed = sc.indexed_rows(rows, ev.ranked, keep=("count_pred", "__lse"))
    return indexed.join(target.withColumnRenamed("id", "image_id"), "image_id")


def _target_logit(cells, target):
    return F.try_element_at(F.filter(cells, lambda c: c["label_code"] == target), F.lit(1))["logit"].cast("double")


def weighted_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Softmax cross-entropy against the first ranked tuning label, plain and class-weighted."""
    ev = Evaluation(spark, root)
    target = met.single_target(ev.tuning, ev.ranked).join(
        ev.ranked.select(F.col("label_code").alias("target"), "counts"), "target")
    items = _single_label_items(ev, target)
    x = _target_logit(F.col("cells"), F.col("target"))
    scored = items.withColumn("__x", x).filter(F.col("__x").isNotNull()).withColumn("nll", F.col("__lse") - F.col("__x"))
    w = inverse_frequency_weight(F.col("counts"))
    return scored.groupBy("model_id").agg(
        F.avg("nll").alias("loss"), (F.sum(w * F.col("nll")) / F.sum(w)).alias("loss_weighted"),
        F.count(F.lit(1)).cast("long").alias("items"))


def softmax_focal_loss(spark: SparkSession, root: str, gamma: float = 2.0, alpha: float | None = None) -> DataFrame:
    """Softmax focal loss -alpha_t (1 - p)^gamma ln p of the target class, and plain cross-entropy.

    Without ``alpha`` every class weighs 1; a scalar alpha weighs class index 0 by alpha and every
    other class by 1 - alpha.
    """
    ev = Evaluation(spark, root)
    items = _single_label_items(ev, met.single_target(ev.tuning, ev.ranked))
    scored = (items.withColumn("__x", _target_logit(F.col("cells"), F.col("target")))
              .filter(F.col("__x").isNotNull()).withColumn("nll", F.col("__lse") - F.col("__x")))
    p = F.exp(-F.col("nll"))
    at = F.lit(1.0) if alpha is None else F.when(F.col("target_idx") == 0, F.lit(alpha)).otherwise(F.lit(1 - alpha))
    return scored.groupBy("model_id").agg(F.avg(at * F.pow(1 - p, gamma) * F.col("nll")).alias("loss"),
                                          F.avg("nll").alias("ce"))


def sigmoid_focal_loss(spark: SparkSession, root: str, alpha: float = 0.25, gamma: float = 2.0) -> DataFrame:
    """One-hot sigmoid focal loss over every listed cell of items whose target is listed."""
    ev = Evaluation(spark, root)
    target = met.single_target(ev.tuning, ev.ranked).withColumnRenamed("id", "image_id")
    rows = ev.tuning_rows(0).join(target, "image_id")
    rows = rows.filter(F.array_contains("label_codes", F.col("target")))
    long = sc.long_scores(rows, None, keep=["target"])
    t = (F.col("label_code") == F.col("target")).cast("double")
    p = sigmoid(F.col("logit"))
    pt = F.when(t == 1.0, p).otherwise(1 - p)
    at = F.when(t == 1.0, F.lit(alpha)).otherwise(F.lit(1 - alpha))
    value = at * F.pow(1 - pt, gamma) * bce_with_logits(F.col("logit"), t)
    return long.groupBy("model_id").agg(F.avg(value).alias("loss"))


def weighted_bce(spark: SparkSession, root: str) -> DataFrame:
    """Positive-weighted binary cross-entropy of raw scores, plain and with class weights."""
    ev = Evaluation(spark, root)
    truth = (label_tokens(ev.tuning, "labels", "id").select(F.col("id").alias("image_id"), F.col("token").alias("label_code"))
             .distinct().withColumn("__y", F.lit(1.0)))
    long = sc.long_scores(ev.tuning_rows(0), None)
    counts = ev.vocab.hint(ev.class_counts())
    cells = (long.join(truth, ["image_id", "label_code"], "left").withColumn("y", F.coalesce("__y", F.lit(0.0)))
             .join(counts, "label_code", "left"))
    base = (F.lit(POS_WEIGHT) * F.col("y") + 1) * bce_with_logits(F.col("logit"), F.col("y"))
    cw = inverse_frequency_weight(F.coalesce(F.col("counts"), F.lit(0)))
    return cells.groupBy("model_id").agg(F.avg(base).alias("loss"), F.avg(base * cw).alias("loss_class_weighted"),
                                         F.count(F.lit(1)).cast("long").alias("cells"))


def label_count_mse(spark: SparkSession, root: str) -> DataFrame:
    """Squared error of the predicted label count against the number of true ranked labels, per view."""
    ev = Evaluation(spark, root)
    rows = ev.tuning_rows(None).join(ev.items.withColumnRenamed("id", "image_id"), "image_id")
    return rows.groupBy("model_id", "view").agg(
        F.avg(F.pow(F.col("count_pred").cast("double") - F.col("n_true"), 2)).alias("mse"),
        F.count(F.lit(1)).cast("long").alias("items"))


def single_label_validation_report(spark: SparkSession, root: str, val_indices=(0, 2)) -> DataFrame:
    """Top-10, top-1 and three losses per model, each the mean over the target indices 0 and 2."""
    ev = Evaluation(spark, root)
    known = met.known_tokens(ev.tuning, ev.ranked)
    v_df = values_table(spark, [(int(v),) for v in val_indices], "val_index int")
    targets = (known.crossJoin(v_df)
               .withColumn("__t", F.element_at("known", (F.pmod(F.col("val_index"), F.size("known")) + 1).cast("int")))
               .select("id", "val_index", F.col("__t.label_code").alias("target"),
                       F.size("known").alias("label_count")))
    items = _single_label_items(ev, targets)
    rank = sc.target_rank(F.col("cells"), F.col("target"))
    x = _target_logit(F.col("cells"), F.col("target"))
    per_v = (items.withColumn("__rank", rank).withColumn("__nll", F.col("__lse") - x)
             .groupBy("model_id", "val_index")
             .agg(F.avg(F.coalesce((F.col("__rank") <= 10).cast("double"), F.lit(0.0))).alias("top10"),
                  F.avg(F.coalesce((F.col("__rank") <= 1).cast("double"), F.lit(0.0))).alias("top1"),
                  F.avg("__nll").alias("class_loss"),
                  F.avg(F.pow(F.col("count_pred").cast("double") - F.col("label_count"), 2)).alias("count_loss"))
             .withColumn("total_loss", F.col("class_loss") + F.lit(COUNT_LOSS_SHARE) * F.col("count_loss")))
    return per_v.groupBy("model_id").agg(*[F.avg(c).alias(c) for c in
                                           ["top10", "top1", "total_loss", "class_loss", "count_loss"]])


def tuning_targets(spark: SparkSession, root: str) -> DataFrame:
    """Every tuning row with the distinct class indices of its ranked labels and their number."""
    ev = Evaluation(spark, root)
    idx = ev.truth.groupBy("id").agg(F.array_sort(F.collect_list("class_idx")).alias("target_idx"))
    out = ev.tuning.select("id").join(idx, "id", "left")
    target = F.coalesce(F.col("target_idx"), F.array().cast("array<int>"))
    return out.select("id", target.alias("target_idx"), F.size(target).alias("num_target"))


def cyclic_single_labels(spark: SparkSession, root: str, val_indices=(0, 2)) -> DataFrame:
    """For each val index, the known label at that index modulo the known-label count."""
    ev = Evaluation(spark, root)
    known = met.known_tokens(ev.tuning, ev.ranked)
    v_df = values_table(spark, [(int(v),) for v in val_indices], "val_index int")
    picked = known.crossJoin(v_df).withColumn(
        "__t", F.element_at("known", (F.pmod(F.col("val_index"), F.size("known")) + 1).cast("int")))
    return picked.select("id", "val_index", F.col("__t.label_code").alias("label_code"),
                         F.col("__t.class_idx").alias("class_idx"), F.size("known").alias("label_count"))


# DuckDB statements of what the evaluation jobs return (tables registered as views by name).

_BASE = """
ranked AS (
  SELECT label_code, counts, (row_number() OVER (ORDER BY counts DESC, label_code DESC) - 1)::INT AS class_idx
  FROM (SELECT LabelName AS label_code, count(*) AS counts FROM human_annotations
        WHERE LabelName IN (SELECT label_code FROM class_vocab) GROUP BY 1)),
score_rows AS (SELECT DISTINCT ON (image_id, model_id, view) * FROM model_logits),
models AS (SELECT DISTINCT model_id FROM model_logits),
tok AS (SELECT id, unnest(regexp_extract_all(labels, '\\S+')) AS t,
               generate_subscripts(regexp_extract_all(labels, '\\S+'), 1) AS i FROM tuning_labels),
truth AS (SELECT DISTINCT id, t AS label_code FROM tok WHERE t IN (SELECT label_code FROM ranked)),
items AS (SELECT l.id, count(tr.label_code) AS n_true FROM tuning_labels l LEFT JOIN truth tr USING (id) GROUP BY l.id),
listed AS (
  SELECT image_id, model_id, view, count_pred, unnest(label_codes) AS label_code, unnest(logits) AS logit
  FROM score_rows),
row_max AS (
  SELECT *, max(logit::DOUBLE) OVER (PARTITION BY image_id, model_id, view) AS mx FROM listed),
soft AS (
  SELECT * EXCLUDE (mx), exp(logit::DOUBLE - mx - ln(sum(exp(logit::DOUBLE - mx)) OVER (PARTITION BY image_id, model_id, view))) AS p_soft
  FROM row_max),
"""


def _cells_sql(prob: str) -> str:
    return f"""
cells AS (
  SELECT s.model_id, s.image_id AS id, s.label_code, {prob} AS p, tr.label_code IS NOT NULL AS is_true
  FROM soft s JOIN ranked r ON r.label_code = s.label_code
  LEFT JOIN truth tr ON tr.id = s.image_id AND tr.label_code = s.label_code
  WHERE s.view = 0 AND s.image_id IN (SELECT id FROM tuning_labels))
"""


def _curve_sql(grid: list[float], prob: str) -> str:
    values = ", ".join(f"({j}, {t}::DOUBLE)" for j, t in enumerate(grid))
    return "WITH " + _BASE + _cells_sql(prob) + f""",
grid AS (SELECT * FROM (VALUES {values}) g(j, threshold)),
per_item AS (
  SELECT c.model_id, g.j, g.threshold, c.id,
         count(*) FILTER (WHERE c.p::FLOAT > g.threshold::FLOAT) AS pred,
         count(*) FILTER (WHERE c.p::FLOAT > g.threshold::FLOAT AND c.is_true) AS tp
  FROM cells c CROSS JOIN grid g GROUP BY ALL),
f AS (
  SELECT p.model_id, p.j, p.id,
         (tp / (pred + 1e-9)) AS pr, (tp / (i.n_true + 1e-9)) AS rc
  FROM per_item p JOIN items i USING (id)),
curve AS (
  SELECT m.model_id, g.j, g.threshold,
         coalesce((SELECT sum(5 * pr * rc / (4 * pr + rc + 1e-9)) FROM f WHERE f.model_id = m.model_id AND f.j = g.j), 0)
           / (SELECT count(*) FROM tuning_labels) AS f2
  FROM models m CROSS JOIN grid g)
"""


_SIGMOID = "1 / (1 + exp(-s.logit::DOUBLE))"
_SEARCH = [round(j / 100, 2) for j in range(1, 100)]
_GRID = [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6]

F2_AT_THRESHOLD_SQL = _curve_sql([0.2], _SIGMOID) + "SELECT model_id, f2 FROM curve"

FBETA_CURVE_SQL = _curve_sql(_GRID, _SIGMOID) + "SELECT model_id, threshold, round_even(f2, 4) AS f2 FROM curve"

_BEST = """
SELECT model_id, arg_min(threshold, j) AS threshold, arg_min(f2, j) AS f2 FROM (
  SELECT *, max(round(f2, 9)) OVER (PARTITION BY model_id) AS best FROM curve) WHERE round(f2, 9) = best
GROUP BY model_id
"""

BEST_THRESHOLD_SQL = _curve_sql(_SEARCH, _SIGMOID) + _BEST

HIT_COUNTS_SQL = "WITH " + _BASE + _cells_sql(_SIGMOID) + f""",
grid AS (SELECT * FROM (VALUES {", ".join(f"({t}::DOUBLE)" for t in _GRID)}) g(threshold)),
hits AS (
  SELECT m.model_id, g.threshold,
         (SELECT count(*) FROM cells c WHERE c.model_id = m.model_id AND c.p::FLOAT > g.threshold::FLOAT AND c.is_true) AS tp,
         (SELECT count(*) FROM cells c WHERE c.model_id = m.model_id AND c.p::FLOAT > g.threshold::FLOAT AND NOT c.is_true) AS fp
  FROM models m CROSS JOIN grid g)
SELECT model_id, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, round_even(tp / (fp + 1), 3) AS ratio,
       (SELECT sum(n_true) FROM items)::BIGINT AS positives
FROM hits
"""

_TARGET = """
target AS (
  SELECT id, arg_min(t, i) AS target FROM tok WHERE t IN (SELECT label_code FROM ranked) GROUP BY id),
row_cells AS (
  SELECT l.*, r.class_idx FROM listed l LEFT JOIN ranked r USING (label_code) WHERE l.view = 0),
"""

TOP_K_ACCURACY_SQL = "WITH " + _BASE + _TARGET + """
ranks AS (
  SELECT c.model_id, c.image_id,
         1 + (SELECT count(*) FROM row_cells o WHERE o.model_id = c.model_id AND o.image_id = c.image_id
              AND (o.logit > c.logit OR (o.logit = c.logit AND coalesce(o.class_idx, 2147483647) < coalesce(c.class_idx, 2147483647)))) AS rnk
  FROM row_cells c JOIN target t ON t.id = c.image_id AND t.target = c.label_code),
scored AS (
  SELECT DISTINCT r.model_id, r.image_id FROM score_rows r JOIN target t ON t.id = r.image_id WHERE r.view = 0),
ks AS (SELECT * FROM (VALUES (1), (10)) k(k))
SELECT s.model_id, k.k::INT AS k,
       count(*) FILTER (WHERE rk.rnk <= k.k)::BIGINT AS hits, count(*)::BIGINT AS items
FROM scored s CROSS JOIN ks k LEFT JOIN ranks rk ON rk.model_id = s.model_id AND rk.image_id = s.image_id
GROUP BY ALL
"""

WEIGHTED_BCE_SQL = "WITH " + _BASE + """
alltruth AS (SELECT DISTINCT id, t AS label_code FROM tok),
cells AS (
  SELECT l.model_id, l.logit::DOUBLE AS x, CASE WHEN a.id IS NULL THEN 0.0 ELSE 1.0 END AS y,
         10000.0 / least(greatest(coalesce(r.counts, 0), 50), 10000) AS cw
  FROM listed l LEFT JOIN alltruth a ON a.id = l.image_id AND a.label_code = l.label_code
  LEFT JOIN ranked r ON r.label_code = l.label_code
  WHERE l.view = 0 AND l.image_id IN (SELECT id FROM tuning_labels))
SELECT model_id,
       avg((20 * y + 1) * (greatest(x, 0) - x * y + ln(1 + exp(-abs(x))))) AS loss,
       avg((20 * y + 1) * (greatest(x, 0) - x * y + ln(1 + exp(-abs(x)))) * cw) AS loss_class_weighted,
       count(*)::BIGINT AS cells
FROM cells GROUP BY model_id
"""

_TARGET_NLL = "WITH " + _BASE + _TARGET + """
nll AS (
  SELECT s.model_id, s.image_id, -ln(s.p_soft) AS nll, r.counts
  FROM soft s JOIN target t ON t.id = s.image_id AND t.target = s.label_code
  JOIN ranked r ON r.label_code = t.target
  WHERE s.view = 0)
"""

WEIGHTED_CROSS_ENTROPY_SQL = _TARGET_NLL + """
SELECT model_id, avg(nll) AS loss,
       sum(nll * 10000.0 / least(greatest(counts, 50), 10000)) / sum(10000.0 / least(greatest(counts, 50), 10000)) AS loss_weighted,
       count(*)::BIGINT AS items
FROM nll GROUP BY model_id
"""

SOFTMAX_FOCAL_LOSS_SQL = _TARGET_NLL + """
SELECT model_id, avg(pow(1 - exp(-nll), 2) * nll) AS loss, avg(nll) AS ce FROM nll GROUP BY model_id
"""

SIGMOID_FOCAL_LOSS_SQL = "WITH " + _BASE + _TARGET + """
items_t AS (
  SELECT DISTINCT l.model_id, l.image_id, t.target FROM listed l JOIN target t ON t.id = l.image_id AND t.target = l.label_code
  WHERE l.view = 0),
cells AS (
  SELECT l.model_id, l.logit::DOUBLE AS x, CASE WHEN l.label_code = it.target THEN 1.0 ELSE 0.0 END AS tt
  FROM listed l JOIN items_t it ON it.model_id = l.model_id AND it.image_id = l.image_id WHERE l.view = 0)
SELECT model_id,
       avg(CASE WHEN tt = 1 THEN 0.25 ELSE 0.75 END
           * pow(1 - CASE WHEN tt = 1 THEN 1 / (1 + exp(-x)) ELSE 1 - 1 / (1 + exp(-x)) END, 2)
           * (greatest(x, 0) - x * tt + ln(1 + exp(-abs(x))))) AS loss
FROM cells GROUP BY model_id
"""

LABEL_COUNT_MSE_SQL = "WITH " + _BASE + """
x AS (SELECT 1)
SELECT r.model_id, r.view, avg(pow(r.count_pred::DOUBLE - i.n_true, 2)) AS mse, count(*)::BIGINT AS items
FROM score_rows r JOIN items i ON i.id = r.image_id GROUP BY ALL
"""

MULTILABEL_VALIDATION_REPORT_SQL = _curve_sql(_SEARCH, "s.p_soft") + """,
best AS (""" + _BEST + """),
losses AS (
  SELECT l.model_id,
         avg((20 * y + 1) * (greatest(x, 0) - x * y + ln(1 + exp(-abs(x))))) AS class_loss
  FROM (SELECT l.model_id, l.logit::DOUBLE AS x, CASE WHEN tr.id IS NULL THEN 0.0 ELSE 1.0 END AS y
        FROM listed l LEFT JOIN truth tr ON tr.id = l.image_id AND tr.label_code = l.label_code
        WHERE l.view = 0 AND l.image_id IN (SELECT id FROM tuning_labels)) l GROUP BY l.model_id),
counts AS (
  SELECT r.model_id, avg(pow(r.count_pred::DOUBLE - i.n_true, 2)) AS count_loss
  FROM score_rows r JOIN items i ON i.id = r.image_id WHERE r.view = 0 GROUP BY r.model_id)
SELECT m.model_id, class_loss + 0.01 * count_loss AS total_loss, b.f2, b.threshold, class_loss, count_loss
FROM models m LEFT JOIN best b USING (model_id) LEFT JOIN losses USING (model_id) LEFT JOIN counts USING (model_id)
"""

SELECT_BEST_MODEL_SQL = _curve_sql(_SEARCH, "s.p_soft") + """,
best AS (""" + _BEST + """),
seq AS (SELECT * FROM (VALUES ('rn34_f0', 0), ('sx50_f0', 1), ('dn121_f1', 2)) s(model_id, seq)),
marked AS (
  SELECT s.model_id, s.seq::INT AS seq, b.f2 AS score,
         round(b.f2, 9) > coalesce(max(round(b.f2, 9)) OVER (ORDER BY s.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS improved
  FROM seq s LEFT JOIN best b USING (model_id))
SELECT model_id, seq, score, improved,
       coalesce(seq = (SELECT max(seq) FROM marked WHERE improved), false) AS is_best
FROM marked
"""

TUNING_TARGETS_SQL = "WITH " + _BASE + """
idx AS (SELECT tr.id, list_sort(list(r.class_idx)) AS target_idx FROM truth tr JOIN ranked r USING (label_code) GROUP BY tr.id)
SELECT l.id, coalesce(idx.target_idx, []::INT[]) AS target_idx, len(coalesce(idx.target_idx, []::INT[]))::INT AS num_target
FROM tuning_labels l LEFT JOIN idx USING (id)
"""

_KNOWN = "WITH " + _BASE + """
known AS (
  SELECT id, list(t ORDER BY i) AS codes FROM tok WHERE t IN (SELECT label_code FROM ranked) GROUP BY id),
picked AS (
  SELECT k.id, v.val_index, k.codes[(v.val_index % len(k.codes)) + 1] AS target, len(k.codes) AS label_count
  FROM known k CROSS JOIN (VALUES (0), (2)) v(val_index))
"""

CYCLIC_SINGLE_LABELS_SQL = _KNOWN + """
SELECT p.id, p.val_index::INT AS val_index, p.target AS label_code, r.class_idx, p.label_count::INT AS label_count
FROM picked p JOIN ranked r ON r.label_code = p.target
"""

SINGLE_LABEL_VALIDATION_REPORT_SQL = _KNOWN + """,
row_cells AS (SELECT l.*, r.class_idx FROM listed l LEFT JOIN ranked r USING (label_code) WHERE l.view = 0),
scored AS (
  SELECT r.model_id, p.id, p.val_index, p.target, p.label_count, r.count_pred
  FROM score_rows r JOIN picked p ON p.id = r.image_id WHERE r.view = 0),
tgt AS (
  SELECT s.model_id, s.id, s.val_index, -ln(so.p_soft) AS nll,
         1 + (SELECT count(*) FROM row_cells o WHERE o.model_id = s.model_id AND o.image_id = s.id
              AND (o.logit > so.logit OR (o.logit = so.logit AND coalesce(o.class_idx, 2147483647) < coalesce(c.class_idx, 2147483647)))) AS rnk
  FROM scored s JOIN soft so ON so.image_id = s.id AND so.model_id = s.model_id AND so.view = 0 AND so.label_code = s.target
  JOIN row_cells c ON c.image_id = s.id AND c.model_id = s.model_id AND c.label_code = s.target),
per_v AS (
  SELECT s.model_id, s.val_index,
         avg(CASE WHEN t.rnk <= 10 THEN 1.0 ELSE 0.0 END) AS top10,
         avg(CASE WHEN t.rnk <= 1 THEN 1.0 ELSE 0.0 END) AS top1,
         avg(t.nll) AS class_loss,
         avg(pow(s.count_pred::DOUBLE - s.label_count, 2)) AS count_loss
  FROM scored s LEFT JOIN tgt t ON t.model_id = s.model_id AND t.id = s.id AND t.val_index = s.val_index
  GROUP BY ALL)
SELECT model_id, avg(top10) AS top10, avg(top1) AS top1, avg(class_loss + 0.01 * count_loss) AS total_loss,
       avg(class_loss) AS class_loss, avg(count_loss) AS count_loss
FROM per_v GROUP BY model_id
"""


THRESHOLD_MODEL = "sx50_f0"


def _class_thresholds(ev: Evaluation, model: str):
    from labelkit.operators.thresholds import per_class_thresholds as search
    cells = (ev.cells("sigmoid").filter(F.col("model_id") == model)
             .join(ev.ranked.select("label_code", "class_idx"), "label_code"))
    classes = [r.class_idx for r in ev.ranking().select("class_idx").orderBy("class_idx").collect()]
    return search(cells, ev.items, classes, run_folder(cells.sparkSession, "per_class_thresholds"))


def per_class_thresholds(spark: SparkSession, root: str, model: str = THRESHOLD_MODEL) -> DataFrame:
    """One coordinate-ascent pass choosing a threshold per class, in class order, to raise mean F2."""
    ev = Evaluation(spark, root)
    th = _class_thresholds(ev, model)
    table = spark.createDataFrame(sorted(th.items()), "class_idx int, threshold double")
    return ev.ranked.select("class_idx", "label_code").join(table, "class_idx").select("class_idx", "label_code", "threshold")


def per_class_threshold_hits(spark: SparkSession, root: str, model: str = THRESHOLD_MODEL) -> DataFrame:
    """TP, FP, guarded ratio and positives when every class uses its own tuned threshold."""
    ev = Evaluation(spark, root)
    th = _class_thresholds(ev, model)
    table = F.broadcast(spark.createDataFrame(sorted(th.items()), "class_idx int, threshold double"))
    cells = (ev.cells("sigmoid").filter(F.col("model_id") == model)
             .join(ev.ranked.select("label_code", "class_idx"), "label_code").join(table, "class_idx"))
    on = sc.passes(F.col("probability"), F.col("threshold"))
    hits = cells.agg(F.count_if(on & F.col("is_true")).alias("tp"), F.count_if(on & ~F.col("is_true")).alias("fp"))
    positives = ev.items.agg(F.sum("n_true").cast("long").alias("positives"))
    return hits.crossJoin(positives).select(
        F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        F.bround(F.col("tp") / (F.col("fp") + 1), 3).alias("ratio"), "positives")
