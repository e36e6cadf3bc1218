"""Round doubles to decimal places without converting every value to a string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this magnitude, a scaled value's error is under 1e-6, so its nearest integer is reliable.
_MAX_SCALED_VALUE = 1e9
_NEAR_TIE_THRESHOLD = 0.4999


def rounded(value: Column, places: int) -> Column:
    """Round with decimal ties going away from zero, matching ``F.round`` for 0 to 15 places.

    Spark converts every double to a decimal string to round it. Only values near a tie need that.
    """
    scale = float(10**places)
    scaled = value * scale
    nearest_int = F.rint(scaled)
    use_fast_path = (F.abs(scaled) < _MAX_SCALED_VALUE) & (
        F.abs(scaled - nearest_int) < _NEAR_TIE_THRESHOLD
    )
    # Adding zero normalises -0.0 to 0.0, since decimals have no negative zero.
    return F.when(use_fast_path, nearest_int / scale + 0.0).otherwise(
        F.round(value, places)
    )
