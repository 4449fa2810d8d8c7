"""Rounding for values used as grouping keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_PLACES = 7
_VELTKAMP_SPLIT_FACTOR = float(2**27 + 1)
_MAX_EXACT_INTEGER = float(2**53)


def round_exact(value: Column, places: int) -> Column:
    """Round a double half to even based on its exact binary value, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead, so they treat 0.015
    and 0.025 as ties even though the first is slightly below the midpoint and the second slightly above.

    Scaling can only cause incorrect rounding when the product is exactly halfway between two integers.
    The sign of the product's rounding error then gives the correct direction. That error is computed
    exactly by splitting the value into high and low parts (Dekker, 1971).
    """
    if not 0 <= places <= _MAX_PLACES:
        raise ValueError(f"places must be between 0 and {_MAX_PLACES}")
    scale = float(10**places)
    scaled = value * scale
    split_product = value * _VELTKAMP_SPLIT_FACTOR
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    tie_correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) * 0.5
    ).otherwise(0.0)
    return F.when(
        F.abs(scaled) < _MAX_EXACT_INTEGER, F.rint(scaled + tie_correction) / scale
    ).otherwise(value)
