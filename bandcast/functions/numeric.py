"""Numeric helpers. The library always represents missing values as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def double_literal(value: float | None) -> Column:
    """Create a literal of type double, even when the value is None."""
    return F.lit(None if value is None else float(value)).cast("double")


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def uniform_hash(seed: int, *key: Column | str) -> Column:
    """Hash the seed and key to a uniform pseudorandom number in [0, 1).

    Unlike ``rand``, the result is deterministic across partitionings and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(2**53)


def equal_width_bin(value: Column, low: float, high: float, n_bins: int) -> Column:
    """Return the equal-width bin index within [low, high]; the last bin includes ``high``."""
    if low == high:
        return F.when(value.isNotNull(), 0)
    bin_index = F.floor((value - low) / (high - low) * n_bins)
    return F.when(value.isNotNull(), F.least(bin_index, F.lit(n_bins - 1)).cast("int"))


def steady_mean(value: Column) -> Column:
    """Compute the mean, avoiding floating-point error when all values are equal."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def steady_std(value: Column, population: bool = False) -> Column:
    """Compute the standard deviation, returning exactly 0 when all values are equal.

    Scaling to unit variance would otherwise amplify floating-point error into a spurious signal.
    """
    stddev = F.stddev_pop(value) if population else F.stddev_samp(value)
    return stddev * indicator(F.min(value) != F.max(value))
