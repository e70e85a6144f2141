"""Prediction jobs: activations, view averaging, thresholding, decoding and submission files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelkit.operators import metrics as met
from labelkit.operators import scores as sc
from labelkit.operators.vocabulary import label_tokens
from labelkit.plans.evaluation import _BEST, _SEARCH, Evaluation, _curve_sql
from labelkit.session import run_folder
from labelkit.sources.sinks import ScoreStore, read_submission, submission_rows, write_submission, write_table
from labelkit.sources.tables import DataSet, read_csv
from labelkit.sources import schemas

PREDICT_MODEL = "sx50_f0"
ENSEMBLE_MODELS = ["rn34_f0", "sx50_f0"]


def sigmoid_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Independent per-class probabilities, one row per listed class of each distinct score row."""
    rows = sc.distinct_score_rows(DataSet(spark, root).model_logits)
    return sc.long_scores(rows, "sigmoid").select("image_id", "model_id", "view", "label_code", "probability")


def softmax_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """A distribution over each score row's listed classes (the default activation)."""
    rows = sc.distinct_score_rows(DataSet(spark, root).model_logits)
    return sc.long_scores(rows, "softmax").select("image_id", "model_id", "view", "label_code", "probability")


def average_views(spark: SparkSession, root: str) -> DataFrame:
    """Softmax probabilities averaged over each model's views; stored by model for ensembling."""
    rows = sc.distinct_score_rows(DataSet(spark, root).model_logits)
    averaged = sc.average_views(sc.long_scores(rows, "softmax", keep_empty=True))
    store = ScoreStore(spark, f"{run_folder(spark, 'average_views')}/scores")
    store.store(averaged)
    return store.load().select("image_id", "model_id", "label_code", "probability")


def threshold_decode_labels(spark: SparkSession, root: str, model: str = PREDICT_MODEL,
                            threshold: float = 0.03) -> DataFrame:
    """Plain-view sigmoid probabilities of one model turned into label sets at a fixed threshold."""
    ev = Evaluation(spark, root)
    rows = ev.rows.filter((F.col("model_id") == model) & (F.col("view") == 0))
    long = sc.long_scores(rows, "sigmoid", keep_empty=True)
    return sc.decode_labels(long, ev.ranked, sc.passes(F.col("probability"), threshold), ["image_id"])


def _tuned_threshold(ev: Evaluation, model: str, activation: str) -> DataFrame:
    curve = met.f2_curve(ev.cells(activation).filter(F.col("model_id") == model), ev.items,
                         ev.models.filter(F.col("model_id") == model), met.SEARCH_GRID)
    return met.best_threshold(curve)


def predict_submission(spark: SparkSession, root: str, model: str = PREDICT_MODEL) -> DataFrame:
    """Whole prediction run for one model.

    Tunes a global threshold on the tuning set (plain view, softmax), reports it, stores the
    view-averaged probabilities, thresholds and decodes them in class order, and writes the
    submission CSV. A template image without scores of the model fails the job.
    """
    ev = Evaluation(spark, root)
    folder = run_folder(spark, "predict_submission")
    tuned = _tuned_threshold(ev, model, "softmax")
    write_table(tuned, f"{folder}/threshold")
    tuned = spark.read.parquet(f"{folder}/threshold")
    rows = ev.rows.filter(F.col("model_id") == model)
    store = ScoreStore(spark, f"{folder}/scores")
    store.store(sc.average_views(sc.long_scores(rows, "softmax", keep_empty=True)))
    averaged = store.load([model])
    template = ev.ds.sample_submission
    checked = sc.require_models(template, rows, [model])
    keep = sc.passes(F.col("probability"), F.col("threshold"))
    decoded = sc.decode_labels(averaged.crossJoin(F.broadcast(tuned.select("threshold"))), ev.ranked, keep, ["image_id"])
    out = submission_rows(checked, decoded)
    return read_submission(spark, write_submission(out, f"{folder}/submission"))


def ensemble_submission(spark: SparkSession, root: str, models: list[str] = ENSEMBLE_MODELS,
                        threshold: float = 0.3) -> DataFrame:
    """Mean of several models' view-averaged sigmoid probabilities, thresholded, one row per template image."""
    if threshold is None:
        raise ValueError("an ensemble needs a threshold")
    ev = Evaluation(spark, root)
    rows = ev.rows.filter(F.col("model_id").isin(models))
    per_model = sc.average_views(sc.long_scores(rows, "sigmoid", keep_empty=True))
    template = ev.ds.sample_submission
    checked = sc.require_models(template, rows, models)
    mean = sc.ensemble_mean(per_model, models)
    decoded = sc.decode_labels(mean, ev.ranked, sc.passes(F.col("probability"), threshold), ["image_id"])
    out = submission_rows(checked, decoded)
    return read_submission(spark, write_submission(out, f"{run_folder(spark, 'ensemble_submission')}/submission"))


def top_three_predictions(spark: SparkSession, root: str, model: str = PREDICT_MODEL, k: int = 3) -> DataFrame:
    """The k best-scored classes of each image, best first; ties to the lower class index."""
    ev = Evaluation(spark, root)
    rows = ev.rows.filter((F.col("model_id") == model) & (F.col("view") == 0))
    best = sc.indexed_rows(rows, ev.ranked).select("image_id", F.posexplode(sc.top_k_cells(F.col("cells"), k)).alias("__r", "__c"))
    return best.select("image_id", (F.col("__r") + 1).cast("int").alias("rank"),
                       F.col("__c.label_code").alias("label_code"), F.col("__c.logit").alias("logit"))


def popularity_baseline_submission(spark: SparkSession, root: str, top_n: int = 3) -> DataFrame:
    """Predict the most frequent tuning tokens for every image, keeping validated labels where known."""
    ds = DataSet(spark, root)
    tuning = ds.tuning_labels
    counts = label_tokens(tuning, "labels", "id").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.desc("token")).limit(top_n)

    def before(a, b):
        return (F.when(a["n"] > b["n"], -1).when(a["n"] < b["n"], 1)
                .when(a["token"] > b["token"], -1).when(a["token"] < b["token"], 1).otherwise(0))

    ordered = F.array_sort(F.collect_list(F.struct("n", "token")), before)
    popular = top.agg(F.array_join(F.transform(ordered, lambda s: s["token"]), " ").alias("__popular"))
    known = tuning.filter(F.col("labels").isNotNull() & (F.col("labels") != "")).select(
        F.col("id").alias("image_id"), "labels")
    baseline = (ds.sample_submission.select("image_id").crossJoin(F.broadcast(popular))
                .select("image_id", F.col("__popular").alias("labels")))
    out = sc.override_known(baseline, known)
    return read_submission(spark, write_submission(out, f"{run_folder(spark, 'popularity_baseline')}/submission"))


def merge_predictions(first: DataFrame, second: DataFrame, id_col: str = "image_id", distinct: bool = False) -> DataFrame:
    """One row per image of ``first``: its labels followed by those of ``second`` (repeats kept)."""
    other = second.select(F.col(id_col), F.col("labels").alias("__more"))
    joined = first.join(other, id_col, "left")
    merged = F.concat(F.col("labels"), F.coalesce(F.col("__more"), F.array().cast("array<string>")))
    return joined.select(id_col, (F.array_distinct(merged) if distinct else merged).alias("labels"))


def merge_shard_predictions(spark: SparkSession, root: str, model: str = PREDICT_MODEL,
                            threshold: float = 0.2, shards=((0, 100), (100, 200))) -> DataFrame:
    """Predictions of two class-range shards merged into one label list per image."""
    ev = Evaluation(spark, root)
    rows = ev.rows.filter((F.col("model_id") == model) & (F.col("view") == 0))
    long = sc.long_scores(rows, "sigmoid", keep_empty=True)

    def shard(lo: int, hi: int) -> DataFrame:
        ranked = ev.ranked.filter((F.col("class_idx") >= lo) & (F.col("class_idx") < hi))
        return sc.decode_labels(long, ranked, sc.passes(F.col("probability"), threshold), ["image_id"])

    (a_lo, a_hi), (b_lo, b_hi) = shards
    return merge_predictions(shard(a_lo, a_hi), shard(b_lo, b_hi))


def file_positions(df: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Row positions of a table read from files, in file-name then in-file order (0 ..).

    Rows are numbered inside each (file, input split) - the split is the upper bits of
    ``monotonically_increasing_id`` - and a small table of split sizes gives each split its offset,
    so no window holds more than one input split.
    """
    keyed = (df.withColumn("__file", F.input_file_name()).withColumn("__row", F.monotonically_increasing_id())
             .withColumn("__split", F.shiftright("__row", 33)))
    sizes = keyed.groupBy("__file", "__split").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    before = Window.orderBy("__file", "__first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).select("__file", "__split", "__off")
    inner = Window.partitionBy("__file", "__split").orderBy("__row")
    return (keyed.join(F.broadcast(offsets), ["__file", "__split"])
            .withColumn(pos_col, F.col("__off") + F.row_number().over(inner) - 1)
            .drop("__file", "__row", "__split", "__off"))


def concat_by_position(first: DataFrame, second: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Pair two prediction tables by position; labels joined with a blank under the first's ids.

    A missing or empty partner string adds nothing, and a missing first string is treated as empty.
    """
    b = second.select(pos_col, F.col("labels").alias("__b"))
    joined = first.join(b, pos_col, "left")
    parts = F.array_compact(F.array(F.nullif(F.col("labels"), F.lit("")), F.nullif(F.col("__b"), F.lit(""))))
    return joined.select(pos_col, "image_id", F.array_join(parts, " ").alias("labels"))


def concat_prediction_files(spark: SparkSession, root: str, models=("rn34_f0", "sx50_f0"),
                            threshold: float = 0.5) -> DataFrame:
    """Write two models' submissions in template-id order, read both back and pair them by row position."""
    ev = Evaluation(spark, root)
    folder = run_folder(spark, "concat_prediction_files")
    paths = []
    for model in models:
        rows = ev.rows.filter((F.col("model_id") == model) & (F.col("view") == 0))
        decoded = sc.decode_labels(sc.long_scores(rows, "sigmoid"), ev.ranked,
                                   sc.passes(F.col("probability"), threshold), ["image_id"])
        out = submission_rows(ev.ds.sample_submission, decoded).orderBy("image_id")
        paths.append(write_submission(out, f"{folder}/{model}"))
    first, second = (file_positions(read_csv(spark, p, schemas.SUBMISSION_CSV)) for p in paths)
    return concat_by_position(first, second).select("image_id", "labels")


def write_submission_job(spark: SparkSession, root: str, model: str = "rn34_f0", threshold: float = 0.5) -> DataFrame:
    """One template row per image with the model's plain-view labels; written as a headed CSV."""
    ev = Evaluation(spark, root)
    rows = ev.rows.filter((F.col("model_id") == model) & (F.col("view") == 0))
    decoded = sc.decode_labels(sc.long_scores(rows, "sigmoid"), ev.ranked,
                               sc.passes(F.col("probability"), threshold), ["image_id"])
    out = submission_rows(ev.ds.sample_submission, decoded)
    path = write_submission(out, f"{run_folder(spark, 'write_submission')}/submission")
    return read_csv(spark, path, schemas.SUBMISSION_CSV).select("image_id", F.coalesce("labels", F.lit("")).alias("labels"))


def score_store(spark: SparkSession, root: str) -> DataFrame:
    """Per-view sigmoid probabilities stored by model and loaded back; a rerun replaces the model's rows."""
    rows = sc.distinct_score_rows(DataSet(spark, root).model_logits)
    probs = rows.select("image_id", "model_id", "view", "label_codes",
                        F.transform("logits", lambda x: F.lit(1.0) / (F.lit(1.0) + F.exp(-x.cast("double")))).alias("probabilities"))
    store = ScoreStore(spark, f"{run_folder(spark, 'score_store')}/scores")
    store.store(probs)
    models = [r.model_id for r in rows.select("model_id").distinct().collect()]
    return store.load(models).select("image_id", "model_id", "view", "label_codes", "probabilities")


# DuckDB statements of what the prediction jobs return.

_RANKED = """
ranked AS (
  SELECT label_code, (row_number() OVER (ORDER BY counts DESC, label_code DESC) - 1)::INT AS class_idx
  FROM (SELECT LabelName AS label_code, count(*) AS counts FROM human_annotations
        WHERE LabelName IN (SELECT label_code FROM class_vocab) GROUP BY 1)),
score_rows AS (SELECT DISTINCT ON (image_id, model_id, view) * FROM model_logits),
listed AS (
  SELECT image_id, model_id, view, unnest(label_codes) AS label_code, unnest(logits) AS logit FROM score_rows),
sig AS (SELECT *, 1 / (1 + exp(-logit::DOUBLE)) AS p FROM listed),
row_max AS (SELECT *, max(logit::DOUBLE) OVER (PARTITION BY image_id, model_id, view) AS mx FROM listed),
soft AS (
  SELECT * EXCLUDE (mx), exp(logit::DOUBLE - mx - ln(sum(exp(logit::DOUBLE - mx)) OVER (PARTITION BY image_id, model_id, view))) AS p
  FROM row_max)
"""

SIGMOID_PROBABILITIES_SQL = "WITH " + _RANKED + "SELECT image_id, model_id, view, label_code, p AS probability FROM sig"

SOFTMAX_PROBABILITIES_SQL = "WITH " + _RANKED + "SELECT image_id, model_id, view, label_code, p AS probability FROM soft"

AVERAGE_VIEWS_SQL = "WITH " + _RANKED + """,
views AS (SELECT image_id, model_id, count(DISTINCT view) AS v FROM score_rows GROUP BY ALL)
SELECT s.image_id, s.model_id, s.label_code, sum(s.p) / any_value(v.v) AS probability
FROM soft s JOIN views v USING (image_id, model_id) GROUP BY ALL
"""

THRESHOLD_DECODE_LABELS_SQL = "WITH " + _RANKED + """
SELECT s.image_id,
       coalesce(list(s.label_code ORDER BY r.class_idx) FILTER (WHERE r.class_idx IS NOT NULL AND s.p::FLOAT > 0.03::FLOAT), []::VARCHAR[]) AS labels
FROM sig s LEFT JOIN ranked r USING (label_code) WHERE s.model_id = 'sx50_f0' AND s.view = 0 GROUP BY s.image_id
"""

ENSEMBLE_SUBMISSION_SQL = "WITH " + _RANKED + """,
views AS (SELECT image_id, model_id, count(DISTINCT view) AS v FROM score_rows GROUP BY ALL),
per_model AS (
  SELECT s.image_id, s.model_id, s.label_code, sum(s.p) / any_value(v.v) AS p
  FROM sig s JOIN views v USING (image_id, model_id) WHERE s.model_id IN ('rn34_f0', 'sx50_f0') GROUP BY ALL),
ens AS (SELECT image_id, label_code, sum(p) / 2 AS p FROM per_model GROUP BY ALL),
labels AS (
  SELECT e.image_id, list(e.label_code ORDER BY r.class_idx) AS labels
  FROM ens e JOIN ranked r USING (label_code) WHERE e.p::FLOAT > 0.3::FLOAT GROUP BY e.image_id)
SELECT t.image_id, coalesce(array_to_string(l.labels, ' '), '') AS labels
FROM sample_submission t LEFT JOIN labels l USING (image_id)
"""

TOP_THREE_PREDICTIONS_SQL = "WITH " + _RANKED + """,
ordered AS (
  SELECT l.image_id, l.label_code, l.logit,
         row_number() OVER (PARTITION BY l.image_id ORDER BY l.logit DESC, coalesce(r.class_idx, 2147483647), l.label_code) AS rnk
  FROM listed l LEFT JOIN ranked r USING (label_code) WHERE l.model_id = 'sx50_f0' AND l.view = 0)
SELECT image_id, rnk::INT AS rank, label_code, logit FROM ordered WHERE rnk <= 3
"""

POPULARITY_BASELINE_SUBMISSION_SQL = """
WITH tok AS (SELECT unnest(regexp_extract_all(labels, '\\S+')) AS t FROM tuning_labels),
top AS (SELECT t, count(*) AS n FROM tok GROUP BY t ORDER BY n DESC, t DESC LIMIT 3),
popular AS (SELECT string_agg(t, ' ' ORDER BY n DESC, t DESC) AS s FROM top)
SELECT s.image_id, coalesce(CASE WHEN l.labels <> '' THEN l.labels END, (SELECT s FROM popular)) AS labels
FROM sample_submission s LEFT JOIN tuning_labels l ON l.id = s.image_id
"""

MERGE_SHARD_PREDICTIONS_SQL = "WITH " + _RANKED + """,
cells AS (
  SELECT s.image_id, s.label_code, r.class_idx, s.p FROM sig s LEFT JOIN ranked r USING (label_code)
  WHERE s.model_id = 'sx50_f0' AND s.view = 0)
SELECT image_id,
       coalesce(list(label_code ORDER BY class_idx) FILTER (WHERE class_idx < 100 AND p::FLOAT > 0.2::FLOAT), []::VARCHAR[])
       || coalesce(list(label_code ORDER BY class_idx) FILTER (WHERE class_idx >= 100 AND class_idx < 200 AND p::FLOAT > 0.2::FLOAT), []::VARCHAR[]) AS labels
FROM cells GROUP BY image_id
"""

WRITE_SUBMISSION_SQL = "WITH " + _RANKED + """,
labels AS (
  SELECT s.image_id, list(s.label_code ORDER BY r.class_idx) AS labels
  FROM sig s JOIN ranked r USING (label_code) WHERE s.model_id = 'rn34_f0' AND s.view = 0 AND s.p::FLOAT > 0.5::FLOAT
  GROUP BY s.image_id)
SELECT t.image_id, coalesce(array_to_string(l.labels, ' '), '') AS labels
FROM sample_submission t LEFT JOIN labels l USING (image_id)
"""

SCORE_STORE_SQL = """
SELECT image_id, model_id, view, label_codes, list_transform(logits, lambda x: 1 / (1 + exp(-x::DOUBLE))) AS probabilities
FROM (SELECT DISTINCT ON (image_id, model_id, view) * FROM model_logits)
"""

PREDICT_SUBMISSION_SQL = _curve_sql(_SEARCH, "s.p_soft") + """,
best AS (""" + _BEST + """),
views AS (SELECT image_id, model_id, count(DISTINCT view) AS v FROM score_rows GROUP BY ALL),
averaged AS (
  SELECT s.image_id, s.label_code, sum(s.p_soft) / any_value(v.v) AS p
  FROM soft s JOIN views v USING (image_id, model_id) WHERE s.model_id = 'sx50_f0' GROUP BY ALL),
labels AS (
  SELECT a.image_id, list(a.label_code ORDER BY r.class_idx) AS labels
  FROM averaged a JOIN ranked r USING (label_code)
  WHERE a.p::FLOAT > (SELECT threshold FROM best WHERE model_id = 'sx50_f0')::FLOAT GROUP BY a.image_id)
SELECT t.image_id, coalesce(array_to_string(l.labels, ' '), '') AS labels
FROM sample_submission t LEFT JOIN labels l USING (image_id)
"""
