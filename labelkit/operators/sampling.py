"""Reproducible shuffles, splits and weighted sampling with replacement.

Randomness comes from hashes of (seed, key), never from ``rand()``, so every result depends only on
the seed and the data, not on partitioning. Global positions use bucketed running sums
(``prefix_positions``) instead of a window over the whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.functions.randomness import seeded_below, seeded_hash
from labelkit.functions.weights import inverse_frequency_weight
from labelkit.operators.common import prefix_positions

SHUFFLE_SEED = 1234
EPOCH_DRAWS = 102_400
BATCH_SIZE = 96
# Weights are scaled to integers before summing so running sums do not depend on summation order.
WEIGHT_SCALE = 1 << 16


def seeded_shuffle(items: DataFrame, id_col: str, seed: int = SHUFFLE_SEED, pos_col: str = "pos") -> DataFrame:
    """Add ``pos``: a permutation 0 .. N-1 ordered by hash(seed, id), ties by id."""
    hashed = items.withColumn("__h", seeded_hash(seed, F.col(id_col)))
    return prefix_positions(hashed, "__h", id_col, pos_col).drop("__h")


def train_val_split(shuffled: DataFrame, pos_col: str = "pos", share: float = 0.9) -> DataFrame:
    """``split`` = 'train' for pos < floor(share * N), else 'val' (N rows counted lazily)."""
    n = shuffled.agg(F.count(F.lit(1)).alias("__n"))
    cut = F.floor(F.col("__n") * F.lit(share))
    return (shuffled.crossJoin(F.broadcast(n))
            .withColumn("split", F.when(F.col(pos_col) < cut, F.lit("train")).otherwise(F.lit("val")))
            .drop("__n"))


def coin_flip(seed: int, epoch: int) -> bool:
    """A fair coin that depends only on (seed, epoch)."""
    digest = hashlib.sha256(f"{seed}:{epoch}".encode()).digest()
    return digest[0] % 2 == 0


def rarity_basis(seed: int, epoch: int) -> str:
    """The class-count column an epoch's weights are based on: 'rare_counts' or 'avg_counts'."""
    return "rare_counts" if coin_flip(seed, epoch) else "avg_counts"


def with_inverse_frequency_weight(stats: DataFrame, basis_col: str, weight_col: str = "weight") -> DataFrame:
    return stats.withColumn(weight_col, inverse_frequency_weight(F.col(basis_col)))


def weighted_sample(items: DataFrame, id_col: str, weight_col: str, n: int, seed: int,
                    draw_col: str = "draw_id") -> DataFrame:
    """``n`` independent draws with replacement, item i drawn with probability w_i / sum(w).

    Each item owns the half-open interval [cum - w, cum) of the integer-scaled weight line, in hash
    order; draw j is the point hash(seed, j) mod W. The interval-point join is an equi-join on cells
    of width about W / min(n, N) plus a range filter, so no item or draw is compared with more than
    a few cells' worth of partners. Output: ``draw_id, <id_col>`` for draw_id 0 .. n-1.
    """
    spark = items.sparkSession
    scaled = (items.select(id_col, weight_col)
              .withColumn("__w", F.greatest(F.round(F.col(weight_col) * WEIGHT_SCALE).cast("long"), F.lit(1)))
              .withColumn("__h", seeded_hash(seed, F.lit("order"), F.col(id_col))))
    cum = prefix_positions(scaled, "__h", id_col, "__pos", weight_col="__w", cum_col="__hi")
    totals = F.broadcast(items.agg(F.count(F.lit(1)).alias("__n"))
                         .crossJoin(scaled.agg(F.sum("__w").alias("__total_w")))
                         .withColumn("__width", F.greatest(
                             F.ceil(F.col("__total_w") / F.greatest(F.least(F.col("__n"), F.lit(n)), F.lit(1))),
                             F.lit(1)).cast("long")))
    intervals = (cum.crossJoin(totals)
                 .withColumn("__lo", F.col("__hi") - F.col("__w"))
                 .withColumn("__cell", F.explode(F.sequence(F.floor(F.col("__lo") / F.col("__width")),
                                                            F.floor((F.col("__hi") - 1) / F.col("__width")))))
                 .select(id_col, "__lo", "__hi", "__cell"))
    draws = (spark.range(n).withColumnRenamed("id", draw_col).crossJoin(totals)
             .withColumn("__pt", seeded_below(seed, F.col("__total_w"), F.lit("draw"), F.col(draw_col)))
             .withColumn("__cell", F.floor(F.col("__pt") / F.col("__width")))
             .select(draw_col, "__pt", "__cell"))
    matched = draws.join(intervals, "__cell").filter((F.col("__pt") >= F.col("__lo")) & (F.col("__pt") < F.col("__hi")))
    return matched.select(F.col(draw_col).cast("long").alias(draw_col), id_col)


def stratified_split(items: DataFrame, id_col: str, stratum_col: str, test_tenths: int = 3,
                     seed: int = SHUFFLE_SEED) -> DataFrame:
    """Split items so each stratum holds its share of test rows (largest-remainder quotas).

    Per stratum of m items the quota is floor(s m) or that plus one; the extra rows go to the strata
    with the largest remainders until the total is ceil(s N). Items are taken in hash order within
    their stratum; the quota table has one row per stratum.
    """
    sizes = items.groupBy(stratum_col).agg(F.count(F.lit(1)).alias("__m"))
    sizes = (sizes.withColumn("__base", F.floor(F.col("__m") * test_tenths / 10).cast("long"))
             .withColumn("__rem", F.pmod(F.col("__m") * test_tenths, F.lit(10))))
    total = items.agg(F.ceil(F.count(F.lit(1)) * test_tenths / 10).cast("long").alias("__need"))
    base_sum = sizes.agg(F.sum("__base").alias("__based"))
    ranked = prefix_positions(
        sizes.withColumn("__key", -F.col("__rem")), "__key", stratum_col, "__extra_rank", bits=1)
    quotas = (ranked.crossJoin(total).crossJoin(base_sum)
              .withColumn("__quota", F.col("__base") + F.when(
                  F.col("__extra_rank") < F.col("__need") - F.col("__based"), 1).otherwise(0))
              .select(stratum_col, "__quota"))
    hashed = items.withColumn("__h", seeded_hash(seed, F.lit("stratify"), F.col(id_col)))
    placed = prefix_positions(hashed, "__h", id_col, "__rank", group_cols=[stratum_col])
    return (placed.join(quotas, stratum_col)
            .withColumn("split", F.when(F.col("__rank") < F.col("__quota"), F.lit("test")).otherwise(F.lit("train")))
            .drop("__h", "__rank", "__quota"))


def cut_batches(draws: DataFrame, n: int, draw_col: str = "draw_id", batch_size: int = BATCH_SIZE) -> DataFrame:
    """Cut i.i.d. draws (already in random order) into full batches; the partial batch is dropped."""
    full = (n // batch_size) * batch_size
    return (draws.filter(F.col(draw_col) < full)
            .withColumn("batch_id", (F.col(draw_col) / batch_size).cast("int"))
            .withColumn("slot", F.pmod(F.col(draw_col), F.lit(batch_size)).cast("int")))


def sample_histogram(draws: DataFrame, label_sets: DataFrame, id_col: str, labels_col: str = "labels") -> DataFrame:
    """Labels per class over all draws (an item's repeated entries count each time), most first."""
    per_item = label_sets.select(id_col, F.explode(labels_col).alias("label_code"))
    item_draws = draws.groupBy(id_col).agg(F.count(F.lit(1)).alias("__d"))
    return (item_draws.join(per_item, id_col).groupBy("label_code").agg(F.sum("__d").cast("long").alias("labels"))
            .orderBy(F.desc("labels"), "label_code"))
