"""Jobs that compare stored models and use them to question labels: ensembles, errors, gains."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.operators import metrics as met
from labelkit.operators import scores as sc
from labelkit.operators.common import values_table
from labelkit.plans.evaluation import _BASE, _BEST, _SEARCH, _SIGMOID, EVALUATION_ORDER, Evaluation, _cells_sql, _curve_sql

RESAMPLES = 1000
_RESAMPLE_SEED = 7


def model_sets(models: list[str]) -> list[list[str]]:
    """Every non-empty set of the models, each in ascending order."""
    return [list(c) for n in range(1, len(models) + 1) for c in combinations(sorted(models), n)]


def ensemble_threshold_search(spark: SparkSession, root: str, models: list[str] = EVALUATION_ORDER) -> DataFrame:
    """Best global threshold and mean F2 of every combination of the models: ``models, threshold, f2``.

    The scores are read once: each cell (image, class) carries its probability under every model, and
    the sets' means are taken from that row. A set's name joins its models with '+'.
    """
    ev = Evaluation(spark, root)
    rows = ev.tuning_rows(None).filter(F.col("model_id").isin(models))
    means = sc.average_views(sc.long_scores(rows, "sigmoid", keep_empty=True)).join(ev.ranked.select("label_code"), "label_code", "left_semi")
    total = lambda held: sum((F.coalesce(F.col(m), F.lit(0.0)) for m in held[1:]), F.coalesce(F.col(held[0]), F.lit(0.0)))
    per_cell = means.groupBy("image_id", "label_code").pivot("model_id", sorted(models)).agg(F.sum("probability"))
    sets = F.explode(F.array(*[F.struct(F.lit("+".join(held)).alias("model_id"), (total(held) / float(len(held))).alias("probability"))
                               for held in model_sets(models)]))
    long = per_cell.select("image_id", "label_code", sets.alias("s")).select("image_id", "label_code", "s.*").filter("probability > 0")
    names = values_table(spark, [("+".join(held),) for held in model_sets(models)], "model_id string")
    curve = met.f2_curve(met.evaluation_cells(long, ev.truth), ev.items, names, met.SEARCH_GRID)
    return met.best_threshold(curve).withColumnRenamed("model_id", "models")


class TunedModels:
    """All models' plain-view cells, stored once, and each model's best global threshold."""

    def __init__(self, spark: SparkSession, root: str):
        self.ev = Evaluation(spark, root)
        cells = self.ev.cells("sigmoid").select("model_id", "id", "label_code", "probability", "is_true")
        self.cells = self.ev.stored(cells, "evaluation-cells")
        self.models = self.ev.stored(self.ev.models, "models")
        curve = met.f2_curve(self.cells, self.ev.items, self.models, met.SEARCH_GRID)
        self.thresholds = self.ev.stored(met.best_threshold(curve), "thresholds")

    def predicted(self) -> DataFrame:
        """The cells that their model predicts at its threshold."""
        tuned = F.broadcast(self.thresholds.select("model_id", "threshold"))  # a row per model
        return self.cells.join(tuned, "model_id").filter(sc.passes(F.col("probability"), F.col("threshold")))


def class_error_report(spark: SparkSession, root: str) -> DataFrame:
    """What each model finds, invents and misses of every ranked class at its best global threshold.

    Misses are the class's true images less those found, so images for which a model lists no score
    count as well. Classes without any count have a row with zeros.
    """
    tuned = TunedModels(spark, root)
    ev = tuned.ev
    hits = tuned.predicted().groupBy("model_id", "label_code").agg(
        F.count_if("is_true").alias("tp"), F.count_if(~F.col("is_true")).alias("fp"))
    true = ev.truth.groupBy("label_code").agg(F.count(F.lit(1)).alias("true"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    counted = (tuned.models.crossJoin(ev.ranked.select("label_code"))  # models times classes, whatever the data
               .join(ev.vocab.hint(true), "label_code", "left").join(hits, ["model_id", "label_code"], "left")
               .select("model_id", "label_code", zero("tp").alias("tp"), zero("fp").alias("fp"), (zero("true") - zero("tp")).alias("fn")))
    share = lambda of: F.when(of > 0, F.col("tp") / of)
    return counted.select("*", share(F.col("tp") + F.col("fp")).alias("precision"), share(F.col("tp") + F.col("fn")).alias("recall"))


def suspected_label_errors(spark: SparkSession, root: str) -> DataFrame:
    """Tuning labels that the models contradict: ``id, label_code, labelled, probability, usual``.

    A label is doubtful if the models score it lower than the class's images without it, and a missing
    one is suspected where they score it higher than the class's images with it, on average.
    """
    ev = Evaluation(spark, root)
    n_models = ev.models.agg(F.count(F.lit(1)).alias("n_models"))
    pairs = (ev.cells("sigmoid").groupBy("id", "label_code", F.col("is_true").alias("labelled")).agg(F.sum("probability").alias("total"))
             .crossJoin(F.broadcast(n_models)).select("id", "label_code", "labelled", (F.col("total") / F.col("n_models")).alias("probability")))
    pairs = ev.stored(pairs, "scored-labels")
    other = pairs.groupBy("label_code", (~F.col("labelled")).alias("labelled")).agg(F.avg("probability").alias("usual"))
    wrong = F.when(F.col("labelled"), F.col("probability") < F.col("usual")).otherwise(F.col("probability") > F.col("usual"))
    return (pairs.join(ev.vocab.hint(other), ["label_code", "labelled"]).filter(wrong)
            .select("id", "label_code", "labelled", "probability", "usual"))


def resampled_sums(groups: DataFrame, n_values: int, resamples: int = RESAMPLES, seed: int = _RESAMPLE_SEED) -> DataFrame:
    """Bootstrap sums of ``values`` (an array of doubles) over rows that stand for ``n`` equal items each.

    An item is drawn Poisson(1) times in each resample, so n equal items are drawn Poisson(n) times
    together. The draws depend on the seed and the values only. Every task adds up its rows' draws for
    all resamples at once and returns one row per resample: ``resample, items, sums``.
    """
    def draw(batches):
        items, sums = np.zeros(resamples), np.zeros((resamples, n_values))
        for batch in batches:
            values = batch.column(2).flatten().to_numpy().reshape(len(batch), n_values)
            for key, n, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), values):
                drawn = np.random.default_rng([seed, key & 0xFFFFFFFFFFFFFFFF]).poisson(n, resamples)
                items += drawn
                sums += drawn[:, None] * value
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(resamples)), pa.array(items), *map(pa.array, sums.T)],
                                         names=["resample", "items", *[f"s{i}" for i in range(n_values)]])

    schema = "resample long, items double, " + ", ".join(f"s{i} double" for i in range(n_values))
    drawn = groups.select(F.xxhash64("values").alias("key"), "n", "values").mapInArrow(draw, schema)
    return drawn.groupBy("resample").agg(F.sum("items").alias("items"), F.array(*[F.sum(f"s{i}") for i in range(n_values)]).alias("sums"))


def model_gain_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Mean F2 of every model less that of another, with the middle 95 percent over resampled tuning sets.

    Each model keeps its best global threshold. Images with the same F2 under all models are drawn as
    one group, so the resampling works on as many rows as there are different results, not images.
    """
    tuned = TunedModels(spark, root)
    names = sorted(r["model_id"] for r in tuned.models.collect())  # a row per model
    pairs = list(combinations(range(len(names)), 2))
    columns = "model_a string, model_b string, difference double, low double, high double"
    if not pairs:
        return spark.createDataFrame([], columns)
    found = tuned.predicted().groupBy("id").pivot("model_id", names).agg(
        F.count(F.lit(1)).cast("double").alias("predicted"), F.count_if("is_true").cast("double").alias("tp"))
    number = lambda c: F.coalesce(F.col(f"`{c}`"), F.lit(0.0))
    values = F.array(*[met.fbeta(number(f"{m}_tp"), number(f"{m}_predicted"), F.col("n_true").cast("double")) for m in names])
    groups = tuned.ev.items.join(found, "id", "left").groupBy(values.alias("values")).agg(F.count(F.lit(1)).alias("n"))
    groups = tuned.ev.stored(groups, "f2-groups")
    gain = lambda sums, i, j: sums[j] - sums[i]
    every = F.explode(F.array(*[F.struct(F.lit(names[i]).alias("model_a"), F.lit(names[j]).alias("model_b"),
                                         gain(F.col("sums"), i, j).alias("gain")) for i, j in pairs]))
    drawn = (resampled_sums(groups, len(names)).filter("items > 0").select("items", every.alias("p"))
             .groupBy("p.model_a", "p.model_b").agg(F.percentile(F.col("p.gain") / F.col("items"), F.array(F.lit(0.025), F.lit(0.975))).alias("ends")))
    mean = (groups.agg(F.sum("n").alias("items"), F.array(*[F.sum(F.col("n") * F.col("values")[i]) for i in range(len(names))]).alias("sums"))
            .select("items", every.alias("p")).select("p.model_a", "p.model_b", (F.col("p.gain") / F.col("items")).alias("difference")))
    return mean.join(drawn, ["model_a", "model_b"]).select("model_a", "model_b", "difference", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))


# DuckDB statements of what the jobs return (tables registered as views by name).

_TUNED = _curve_sql(_SEARCH, _SIGMOID) + f", tuned AS ({_BEST}), on_cells AS (SELECT c.* FROM cells c JOIN tuned t USING (model_id) WHERE c.p::FLOAT > t.threshold::FLOAT)"

CLASS_ERROR_REPORT_SQL = _TUNED + """,
hits AS (SELECT model_id, label_code, count(*) FILTER (is_true) AS tp, count(*) FILTER (NOT is_true) AS fp FROM on_cells GROUP BY ALL),
sizes AS (SELECT label_code, count(*) AS n FROM truth GROUP BY 1),
counted AS (
  SELECT m.model_id, r.label_code, coalesce(h.tp, 0) AS tp, coalesce(h.fp, 0) AS fp, coalesce(s.n, 0) - coalesce(h.tp, 0) AS fn
  FROM models m CROSS JOIN ranked r LEFT JOIN hits h ON h.model_id = m.model_id AND h.label_code = r.label_code
  LEFT JOIN sizes s ON s.label_code = r.label_code)
SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM counted
"""

SUSPECTED_LABEL_ERRORS_SQL = "WITH " + _BASE + _cells_sql(_SIGMOID) + """,
pairs AS (SELECT id, label_code, is_true AS labelled, sum(p) / (SELECT count(*) FROM models) AS probability FROM cells GROUP BY ALL),
usual AS (SELECT label_code, labelled, avg(probability) AS usual FROM pairs GROUP BY ALL)
SELECT p.id, p.label_code, p.labelled, p.probability, u.usual
FROM pairs p JOIN usual u ON u.label_code = p.label_code AND u.labelled <> p.labelled
WHERE CASE WHEN p.labelled THEN p.probability < u.usual ELSE p.probability > u.usual END
"""

_ENSEMBLE_CELLS = f"""
sets AS (SELECT * FROM (VALUES {", ".join(f"('{'+'.join(held)}', {held!r})" for held in model_sets(EVALUATION_ORDER))}) s(name, held)),
seen AS (SELECT image_id, model_id, count(DISTINCT view) AS views FROM score_rows GROUP BY ALL),
per_model AS (SELECT image_id, model_id, label_code, sum({_SIGMOID.replace("s.", "")}) / any_value(views) AS p FROM listed JOIN seen USING (image_id, model_id) GROUP BY ALL),
cells AS (
  SELECT s.name AS model_id, m.image_id AS id, m.label_code, sum(m.p) / len(any_value(s.held)) AS p, any_value(tr.id) IS NOT NULL AS is_true
  FROM per_model m JOIN sets s ON list_contains(s.held, m.model_id) JOIN ranked r ON r.label_code = m.label_code
  LEFT JOIN truth tr ON tr.id = m.image_id AND tr.label_code = m.label_code
  WHERE m.image_id IN (SELECT id FROM tuning_labels) GROUP BY s.name, m.image_id, m.label_code)"""

ENSEMBLE_THRESHOLD_SEARCH_SQL = (
    _curve_sql(_SEARCH, _SIGMOID).replace(_cells_sql(_SIGMOID), _ENSEMBLE_CELLS).replace("FROM models m CROSS JOIN grid g", "FROM (SELECT name AS model_id FROM sets) m CROSS JOIN grid g")
    + f"SELECT model_id AS models, threshold, f2 FROM ({_BEST})")
