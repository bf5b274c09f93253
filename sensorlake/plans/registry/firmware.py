"""Compare critical alert rates before and after firmware changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    try_divide,
    when,
)

from sensorlake.functions.alerts import is_critical
from sensorlake.functions.columns import alias_columns
from sensorlake.operators.timelines import with_neighbours
from sensorlake.plans.registry.history import with_adjacent_states, state_changes
from sensorlake.sources.scratch import materialise

_DEVICE_TIME_KEYS = ["device_id", "event_ts"]


def _firmware_periods(devices: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each firmware ``period`` with its ``since``, ``until`` and ``previous`` version."""
    changes = state_changes(devices, updates, "firmware_version")
    period = struct("since", "until", "previous", "firmware_version").alias("period")
    periods = with_adjacent_states(changes, later={"until": col("since")})
    return periods.select("device_id", col("since").alias("event_ts"), period)


def _count_events_by_period(
    events: DataFrame, devices: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count ``events`` and ``critical`` alerts per device and firmware period."""
    timeline = (
        events.filter(isnotnull("device_id"))
        .groupBy(*_DEVICE_TIME_KEYS)
        .agg(*alias_columns(events=count("*"), critical=count_if(is_critical())))
        .join(_firmware_periods(devices, updates), _DEVICE_TIME_KEYS, "full")
    )
    timeline = materialise(timeline, "firmware-moments")
    return (
        with_neighbours(
            timeline, ["device_id"], "event_ts", earlier={"running": col("period")}
        )
        .groupBy("device_id", coalesce("period", "running").alias("during"))
        .agg(*alias_columns(events=F.sum("events"), critical=F.sum("critical")))
        .select("device_id", "during.*", "events", "critical")
    )


def firmware_changes(
    events: DataFrame, devices: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compare the same devices' events before and after each firmware version transition.

    Each side covers the full period in which the device ran that version. A device's change is
    *paired* if it has events on both sides, and only paired changes contribute to event counts.
    ``rate_change`` is their mean difference in critical alert rate (after minus before).
    """
    periods = materialise(
        _count_events_by_period(events, devices, updates), "firmware-periods"
    )

    def select_counts(suffix: str, *columns: Column | str) -> DataFrame:
        counts = (
            col(name).alias(f"{name}_{suffix}") for name in ("events", "critical")
        )
        return periods.select("device_id", *columns, *counts)

    versions = alias_columns(
        from_version=col("previous.firmware_version"),
        to_version=col("firmware_version"),
    )
    counts_before = select_counts("before", col("until").alias("since"))
    changes = select_counts("after", "since", *versions).join(
        counts_before, ["device_id", "since"]
    )

    rate_before, rate_after = (
        try_divide(f"critical_{suffix}", f"events_{suffix}")
        for suffix in ("before", "after")
    )
    is_paired = (rate_after - rate_before).isNotNull()
    count_columns = (
        "events_before",
        "critical_before",
        "events_after",
        "critical_after",
    )
    return changes.groupBy("from_version", "to_version").agg(
        *alias_columns(
            paired_changes=count_if(is_paired), unpaired_changes=count_if(~is_paired)
        ),
        *(
            F.sum(when(is_paired, col(name)).otherwise(0)).alias(name)
            for name in count_columns
        ),
        avg(rate_after - rate_before).alias("rate_change"),
    )
