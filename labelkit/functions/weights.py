"""Sampling and loss weights derived from class counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inverse-frequency weighting: numerator and the clip bounds of the count.
INVERSE_FREQUENCY_NUMERATOR = 10000.0
COUNT_CLIP_LOW = 50
COUNT_CLIP_HIGH = 10000


def inverse_frequency_weight(
    counts: Column,
    numerator: float = INVERSE_FREQUENCY_NUMERATOR,
    low: int = COUNT_CLIP_LOW,
    high: int = COUNT_CLIP_HIGH,
) -> Column:
    """``numerator / clip(counts, low, high)``: 200 for counts up to 50, 1 from 10000 on (defaults)."""
    clipped = F.least(F.greatest(counts.cast("double"), F.lit(float(low))), F.lit(float(high)))
    return F.lit(float(numerator)) / clipped
