"""Shared helpers: size-checked broadcasts and global positions without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count of a lookup table that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


class BoundedLookup:
    """A small table whose row count has been checked once.

    ``side()`` returns it with a broadcast hint when the count is within ``limit``; otherwise it is
    returned unchanged and the planner uses a shuffle join. Tables derived from it by semi-joins or
    aggregation have at most as many rows, so ``hint(df)`` may broadcast them under the same check.
    """

    def __init__(self, df: DataFrame, limit: int = BROADCAST_ROW_LIMIT):
        self.df = df
        self.limit = limit
        self.rows = df.limit(limit + 1).count()
        self.small = self.rows <= limit

    def side(self) -> DataFrame:
        return self.hint(self.df)

    def hint(self, derived: DataFrame) -> DataFrame:
        return F.broadcast(derived) if self.small else derived


def bucket_of(hash_col: Column, bits: int) -> Column:
    """Contiguous hash range of a signed 64-bit hash: 0 .. 2^bits - 1, increasing with the hash."""
    return (F.shiftright(hash_col, 64 - bits) + F.lit(1 << (bits - 1))).cast("int")


def prefix_positions(
    df: DataFrame,
    hash_col: str,
    tiebreak_col: str,
    pos_col: str = "pos",
    weight_col: str | None = None,
    cum_col: str | None = None,
    group_cols: list[str] | None = None,
    bits: int = 12,
    sums: dict[str, str] | None = None,
) -> DataFrame:
    """Dense position (0 ..) of each row ordered by (hash_col, tiebreak_col), optionally within groups.

    A plain ``row_number()`` over the whole table runs in one task. Here rows are cut into 2^bits
    contiguous hash ranges; a small per-range table gives each range its offset (a running sum over
    at most groups x 2^bits rows) and ``row_number()`` runs inside each range. A hot group is split
    across its ranges as well. ``sums`` maps integer columns to names for their running
    sums up to and including the row, in the same order (``weight_col``/``cum_col`` is the one-column form). The result does not
    depend on ``bits``.
    """
    sums = dict(sums or {})
    if weight_col:
        sums[weight_col] = cum_col or "cum"
    groups = list(group_cols or [])
    bucket = "__bucket"
    staged = df.withColumn(bucket, bucket_of(F.col(hash_col), bits))
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, col in enumerate(sums):
        aggs.append(F.sum(col).alias(f"__s{i}"))
    sizes = staged.groupBy(*groups, bucket).agg(*aggs)
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    keep = [*groups, bucket, "__off"]
    for i, _ in enumerate(sums):
        offsets = offsets.withColumn(f"__o{i}", F.coalesce(F.sum(f"__s{i}").over(before), F.lit(0)))
        keep.append(f"__o{i}")
    offsets = offsets.select(*keep)
    if not groups:
        offsets = F.broadcast(offsets)  # at most 2^bits rows
    joined = staged.join(offsets, [*groups, bucket])
    inner = Window.partitionBy(*groups, bucket).orderBy(hash_col, tiebreak_col)
    out = joined.withColumn(pos_col, (F.col("__off") + F.row_number().over(inner) - 1).cast("long"))
    running = inner.rowsBetween(Window.unboundedPreceding, 0)
    for i, (col, name) in enumerate(sums.items()):
        out = out.withColumn(name, (F.col(f"__o{i}") + F.sum(col).over(running)).cast("long"))
    return out.drop(bucket, "__off", *[f"__o{i}" for i in range(len(sums))])


def values_table(spark, rows: list[tuple], ddl: str) -> DataFrame:
    """A small constant table (grid values, stage names, ...) planned as a local relation.

    Unlike ``createDataFrame`` on a Python list, this needs no Python-side RDD and no extra job.
    """
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(ddl)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
