"""Null-aware range checks and reproducible rounding.

A mean that is mathematically a rounding tie can fall slightly above or below it in floating point,
depending on summation order. Both rounding functions treat any value within ``HALF_TOLERANCE`` of a
midpoint as a tie, so published figures don't depend on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, lit, nanvl, when

from sensorlake.rules import Range

HALF_TOLERANCE = 1e-9


def nan_to_null(number: Column | str) -> Column:
    """Normalise NaN to null and negative zero to 0.0."""
    return nanvl(number, lit(None)) + 0.0


def is_in_range(number: Column, bounds: Range) -> Column:
    """Check whether the number is non-null and inside the range. Never returns null."""
    return number.isNotNull() & number.between(*bounds)


def is_out_of_range(number: Column, bounds: Range) -> Column:
    """Check whether the number is non-null and outside the range. Never returns null."""
    return number.isNotNull() & ~number.between(*bounds)


def clip(number: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a number to a range. Preserves nulls, unlike ``least`` and ``greatest``."""
    return when(number < low, low).when(number > high, high).otherwise(number)


def round_half_away_sql(number: str, places: int) -> str:
    """Build SQL that rounds the SQL expression ``number``, with ties away from zero."""
    return f"round({number} + sign({number}) * {HALF_TOLERANCE}, {places})"


def rounded_mean_sql(column: str, places: int = 2) -> str:
    """Build SQL for the mean of a column's non-null values, rounded as in the gold layer."""
    return round_half_away_sql(f"avg({column})", places)


def round_half_even(number: Column, places: int) -> Column:
    """Round with ties to even (banker's rounding)."""
    nearest = F.round(number, places + 1)
    snapped = when(F.abs(number - nearest) <= HALF_TOLERANCE, nearest).otherwise(number)
    return bround(snapped, places)
