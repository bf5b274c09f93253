"""Rules for classifying critical alerts and detecting anomalous daily alert counts.

The anomaly rules are SQL strings because the catalog views and DataFrame jobs share them. They
compare totals instead of means, in exact arithmetic, so a rounding error never pushes a count that
equals its threshold above it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from sensorlake.rules import CRITICAL_ALERT_TYPES, HIGH_FACTOR, MEDIUM_FACTOR

IS_CRITICAL_SQL = f"alert_type IN ({', '.join(map(repr, CRITICAL_ALERT_TYPES))})"


def is_critical() -> Column:
    """Check whether a cleaned event has a critical alert type, regardless of its alert flag."""
    return expr(IS_CRITICAL_SQL)


def is_offline_alert() -> Column:
    """Check whether a cleaned event has the offline alert type, regardless of its alert flag."""
    return col("alert_type") == "offline"


def anomaly_level_sql(
    alert_count: str,
    critical_count: str,
    *,
    alert_sum: str,
    critical_sum: str,
    days: str,
) -> str:
    """Build SQL for a day's anomaly level from its counts and their ``days``-day baseline sums."""
    return f"""
        CASE WHEN {critical_count} * {days} > {HIGH_FACTOR} * {critical_sum} THEN 'HIGH'
             WHEN {alert_count} * {days} > {MEDIUM_FACTOR} * {alert_sum} THEN 'MEDIUM'
             ELSE 'NORMAL' END"""


def alert_spike_sql(alert_count: str, *, alert_sum: str, days: str) -> str:
    """Build SQL for the percentage by which a day's alerts exceed the mean; 0 if no baseline."""
    return f"zeroifnull(try_divide(100 * ({alert_count} * {days} - {alert_sum}), {alert_sum}))"
