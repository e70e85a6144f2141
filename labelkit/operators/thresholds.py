"""Per-class decision thresholds by one coordinate-ascent pass in class order.

Visiting classes one at a time is inherently sequential, but a class's decision only depends on the
earlier decisions that flip cells of its own items. All classes are therefore decided together under
an assumption about the others, and again as long as a decision differs from what was assumed: a
round computes, in one pass over the cells, the gain of every candidate threshold of every class as
if the assumed thresholds held for all earlier classes, and decides the classes in order from those
gains. Decisions up to the first one that was assumed wrongly are final. When nothing differs, every
class was decided under the final thresholds of the earlier ones, which is the result of visiting
the classes one by one. The number of rounds follows from how far decisions depend on each other,
not from the number of classes.

The cells are cached by item with the item's counts at the starting thresholds. Driver-side state is
one threshold and one gain table (a value per candidate) for each class of a block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelkit.operators.metrics import fbeta
from labelkit.operators.scores import as_score_precision
from labelkit.sources.sinks import write_table

START = 0.15
# Candidates 0.001 + 0.01 j, j = 0 .. 98.
CANDIDATES = [0.001 + 0.01 * j for j in range(99)]
UNCHANGED = -1  # the decision of a class that keeps the starting threshold


def _f(tp, pred, n):
    return fbeta(tp.cast("double"), pred.cast("double"), n.cast("double"))


def _gains(cells: DataFrame, assumed: np.ndarray, first: int, last: int, candidates: int) -> np.ndarray:
    """Change of the items' summed F2 for each class from ``first`` to before ``last`` and each candidate.

    Earlier classes have their ``assumed`` decisions, later ones the starting threshold.
    """
    moved = [(int(p), int(assumed[p])) for p in np.flatnonzero(assumed != UNCHANGED)]
    cells = cells.filter(F.col("place") < last)
    if moved:
        chosen = F.broadcast(cells.sparkSession.createDataFrame(moved, "place int, j int"))
        change = F.coalesce((F.col("k") > F.col("j")).cast("int") - F.col("on"), F.lit(0))
        earlier = Window.partitionBy("id", "n_true").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
        cells = (cells.join(chosen, "place", "left").withColumn("change", change)
                 .withColumn("tp", F.col("tp") + F.coalesce(F.sum(F.col("change") * F.col("y")).over(earlier), F.lit(0)))
                 .withColumn("pred", F.col("pred") + F.coalesce(F.sum("change").over(earlier), F.lit(0))))
    tp_x = F.col("tp") - F.col("y") * F.col("on")
    pred_x = F.col("pred") - F.col("on")
    f_on = _f(tp_x + F.col("y"), pred_x + 1, F.col("n_true"))
    f_off = _f(tp_x, pred_x, F.col("n_true"))
    f_cur = F.when(F.col("on") == 1, f_on).otherwise(f_off)
    sums = (cells.filter(F.col("place") >= first).groupBy("place", "k")
            .agg(F.sum((f_on - f_cur) * F.col("copies")).alias("d_on"), F.sum((f_off - f_cur) * F.col("copies")).alias("d_off"))
            .toArrow())
    at = sums["place"].to_numpy() - first, sums["k"].to_numpy()
    on, off = np.zeros((last - first, candidates + 1)), np.zeros((last - first, candidates + 1))
    on[at], off[at] = sums["d_on"].to_numpy(), sums["d_off"].to_numpy()
    # Candidate j predicts the cells with k > j and drops the others.
    return np.cumsum(off, axis=1)[:, :-1] + np.cumsum(on[:, ::-1], axis=1)[:, ::-1][:, 1:]


def per_class_thresholds(cells: DataFrame, items: DataFrame, classes: list[int], folder: str, block: int = 8192,
                         start: float = START, candidates: list[float] = CANDIDATES,
                         rounds: list | None = None) -> dict[int, float]:
    """Thresholds per class (dict class_idx -> threshold).

    ``cells``: ``id, class_idx, probability, is_true`` (listed classes of evaluated items);
    ``items``: ``id, n_true`` for every evaluated item. Classes are visited in the order given, at
    most ``block`` of them in a round. ``rounds`` receives the first open class of each round and how
    many classes it settled. The cells are written below ``folder``.
    """
    spark = cells.sparkSession
    order = [int(c) for c in classes]
    if not order:
        return {}
    cand = F.array(*[F.lit(float(t)).cast("float") for t in candidates])
    places = F.broadcast(spark.createDataFrame([(c, i) for i, c in enumerate(order)], "class_idx int, place int"))
    score = as_score_precision(F.col("probability"))
    staged = cells.join(places, "class_idx").select(
        "id", "place", F.col("is_true").cast("int").alias("y"),
        F.size(F.filter(cand, lambda c: c < score)).alias("k"),
        (score > F.lit(float(start)).cast("float")).cast("int").alias("on"))
    staged = spark.read.parquet(write_table(staged, f"{folder}/staged"))
    counts = staged.groupBy("id").agg(F.sum(F.col("y") * F.col("on")).alias("tp"), F.sum("on").alias("pred"))
    state = items.groupBy("id", "n_true").agg(F.count(F.lit(1)).alias("copies")).join(counts, "id", "left").select(
        "id", "n_true", "copies", F.coalesce("tp", F.lit(0)).alias("tp"), F.coalesce("pred", F.lit(0)).alias("pred"))
    state = spark.read.parquet(write_table(state, f"{folder}/items"))
    total = state.agg(F.sum("copies").alias("n"), F.sum(_f(F.col("tp"), F.col("pred"), F.col("n_true")) * F.col("copies")).alias("s")).first()
    n_items, settled_sum = total["n"], float(total["s"] or 0.0)
    by_item = staged.join(state, "id").repartition("id", "n_true").sortWithinPartitions("id", "n_true", "place").cache()
    decided = np.full(len(order), UNCHANGED)
    pos = 0
    while pos < len(order):
        end = min(pos + block, len(order))
        gains = _gains(by_item, decided, pos, end, len(candidates))
        score_sum, settled = settled_sum, None
        for place, gain in enumerate(gains, pos):
            choice, added = UNCHANGED, 0.0
            if gain.max() > 0:
                values = [round((score_sum + x) / n_items, 9) for x in gain.tolist()]
                best = max(values)
                if best > round(score_sum / n_items, 9):
                    choice = values.index(best)
                    added = float(gain[choice])
            score_sum += added
            if settled is None and choice != decided[place]:
                settled, settled_sum = place + 1, score_sum
            decided[place] = choice
        if settled is None:
            settled, settled_sum = end, score_sum
        if rounds is not None:
            rounds.append((pos, settled - pos))
        pos = settled
    by_item.unpersist()
    return {c: float(start if j == UNCHANGED else candidates[j]) for c, j in zip(order, decided.tolist())}
