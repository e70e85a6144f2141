"""Shards that all carry the corpus mixture: proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked; a row's fractional rank is its
place in its source on a scale from 0 to 1. Sorting all rows by fractional rank spreads every source
evenly over the whole order, so equal cuts of it hold every source in proportion.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.operators.common import prefix_positions


def interleaved_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", source_col: str = "source",
                       seed: int = 7, rows_per_range: int = 4096) -> DataFrame:
    """The input rows with ``shard`` (0 .. shards - 1) and ``slot``, the gapless place in the shard.

    Shard sizes differ by at most one row, and a source's rows per shard by about one from its exact
    share. Both rankings cut the rows into hash ranges of about ``rows_per_range`` rows, so neither a
    hot source nor the whole table passes through one task.

    Null sources form a source of their own. Ids order the rows and may repeat or be null; such ties
    fall in any order. Input columns called ``shard`` or ``slot`` are replaced. With fewer rows than
    shards, some shards stay empty.
    """
    total = docs.count()
    # 2^16 ranges at most: their offsets go to every task, and larger ranges spill instead.
    bits = min(16, max(1, math.ceil(math.log2(max(total, 1) / rows_per_range + 1))))
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    keyed = docs.select(
        row,
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("shuffled"),
        F.col(id_col).alias("tie"),
    )
    ranked = prefix_positions(keyed, "shuffled", "tie", pos_col="rank", group_cols=["stratum"], bits=bits)
    sizes = keyed.groupBy("stratum").agg(F.count(F.lit(1)).alias("rows"))
    # Spread 0 .. 1 over the signed 64-bit range, the scale on which the ranges are cut.
    placed = ranked.join(sizes, "stratum").select(
        "row", "stratum", F.struct("stratum", "rank").alias("tie"),
        (((F.col("rank") + 0.5) / F.col("rows") - 0.5) * float(1 << 63) * 2).cast("long").alias("fraction"))
    ordered = prefix_positions(placed, "fraction", "tie", pos_col="position", bits=bits)
    shard = F.floor(F.col("position") * shards / F.lit(max(total, 1))).cast("int")
    start = F.ceil(F.col("shard") * F.lit(max(total, 1)) / F.lit(shards)).cast("long")
    return (ordered.withColumn("shard", shard).withColumn("slot", F.col("position") - start)
            .select("row.*", "shard", "slot"))
