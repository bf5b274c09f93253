"""Restate the inactive-device flag on stored events after the device registry changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from sensorlake.functions.columns import is_one_of, alias_columns
from sensorlake.operators.joins import join_on
from sensorlake.plans.silver.events import flag_inactive
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import Table, distinct_values

_SITE_DAY = ["event_date", "site_id"]
_INACTIVE_FLAG_COLUMN = "device_is_inactive"


def restate_status(table: Table, devices: DataFrame) -> DataFrame:
    """Recompute each event's inactive flag from current device status, as a full rebuild would.

    Scans four columns to find date partitions with stale flags and rewrites only those.
    Returns the total, flagged, newly flagged and newly cleared row counts per date and site.
    """
    table.require_schema()
    table.recover()
    devices = materialise(devices.select("device_id", "status"), "statuses")
    stored = table.read().withColumnRenamed(_INACTIVE_FLAG_COLUMN, "was_flagged")
    is_flagged = col(_INACTIVE_FLAG_COLUMN)
    flag_counts = stored.groupBy(*_SITE_DAY, "device_id", "was_flagged").count()
    stale_flags = flag_inactive(flag_counts, devices).filter(
        ~is_flagged.eqNullSafe(col("was_flagged"))
    )
    changes = stale_flags.groupBy(*_SITE_DAY).agg(
        F.sum(when(is_flagged, col("count"))).alias("newly_flagged"),
        F.sum(when(~is_flagged, col("count"))).alias("newly_cleared"),
    )
    changes = materialise(changes, "flag-changes")
    if stale_dates := distinct_values(changes, "event_date"):
        table.swap_partitions(
            flag_inactive(stored.filter(is_one_of("event_date", stale_dates)), devices)
        )

    counts = alias_columns(row_count=count("*"), inactive_rows=count_if(is_flagged))
    restated_counts = table.read().groupBy(*_SITE_DAY).agg(*counts)
    return join_on(
        restated_counts, changes, _SITE_DAY, "left", match_nulls=True
    ).fillna(0)
