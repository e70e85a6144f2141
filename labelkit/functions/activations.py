"""Activations over raw scores, for single values and for per-row score arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(x: Column) -> Column:
    """Logistic function in double precision: 1 / (1 + exp(-x))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x.cast("double")))


def softplus_neg_abs(x: Column) -> Column:
    """ln(1 + exp(-|x|)), the overflow-free tail of the logistic losses."""
    return F.log1p(F.exp(-F.abs(x.cast("double"))))


def bce_with_logits(x: Column, y: Column) -> Column:
    """Binary cross-entropy of a raw score x against a 0/1 target y, stable for large |x|."""
    xd = x.cast("double")
    return F.greatest(xd, F.lit(0.0)) - xd * y.cast("double") + softplus_neg_abs(xd)


def array_max_value(scores: Column) -> Column:
    """Largest entry of a score array, as double."""
    return F.array_max(F.transform(scores, lambda v: v.cast("double")))


def log_sum_exp(scores: Column, row_max: Column) -> Column:
    """ln(sum(exp(x))) of a score array, shifted by its (precomputed) maximum so it cannot overflow."""
    total = F.aggregate(scores, F.lit(0.0), lambda acc, v: acc + F.exp(v.cast("double") - row_max))
    return row_max + F.log(total)
