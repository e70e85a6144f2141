"""Seeded, partitioning-independent randomness.

``rand(seed)`` depends on how rows are partitioned; these expressions depend only on the seed and
key columns, so a job gives the same rows on any cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def seeded_hash(seed: int, *keys: Column) -> Column:
    """64-bit hash of (seed, keys)."""
    return F.xxhash64(F.lit(int(seed)), *keys)


def seeded_uniform(seed: int, *keys: Column) -> Column:
    """A uniform double in [0, 1) determined by (seed, keys): the top 53 hash bits over 2^53."""
    return F.shiftrightunsigned(seeded_hash(seed, *keys), 11).cast("double") / F.lit(_TWO_POW_53)


def seeded_below(seed: int, bound: Column, *keys: Column) -> Column:
    """A uniform integer in [0, bound) determined by (seed, keys); bound is a positive long."""
    return F.pmod(seeded_hash(seed, *keys), bound)


def pick_random_entry(values: Column, seed: int, *keys: Column) -> Column:
    """One entry of an array, each position equally likely, chosen by hash(seed, keys); null if empty."""
    u = seeded_uniform(seed, *keys)
    return F.try_element_at(values, (F.floor(u * F.size(values)) + 1).cast("int"))


def pick_cyclic_entry(values: Column, index: Column) -> Column:
    """The entry at ``index`` modulo the array length (positions from 0); null if empty."""
    n = F.size(values)
    return F.when(n > 0, F.try_element_at(values, (F.pmod(index, F.greatest(n, F.lit(1))) + 1).cast("int")))
