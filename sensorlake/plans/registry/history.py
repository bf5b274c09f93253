"""SCD Type 2 device history and point-in-time status lookups."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    last,
    lit,
    nullif,
    struct,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.functions.times import SECONDS_PER_HOUR
from sensorlake.operators.dedup import keep_last
from sensorlake.operators.reshape import union_all
from sensorlake.operators.timelines import with_neighbours
from sensorlake.schemas import INT, STRING, TIMESTAMP_NTZ, schema

DEVICE_HISTORY = schema(
    device_id=STRING,
    version=INT,
    site_id=STRING,
    firmware_version=STRING,
    status=STRING,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
)

_TRACKED_COLUMNS = ("site_id", "firmware_version", "status")

# Sentinel earlier than any real timestamp, so the baseline registry row sorts before all updates.
_MIN_VALID_FROM = "0000-01-01"

# Slice by hour: with sub-second timestamps, one device could have very many updates in a day.
with_adjacent_states = partial(
    with_neighbours, keys=["device_id"], time="since", slice_seconds=SECONDS_PER_HOUR
)


def _states(devices: DataFrame, updates: DataFrame, *columns: str) -> DataFrame:
    """Union the baseline rows and updates, keeping one row per device and effective timestamp."""
    deduplicated_updates = keep_last(
        updates.select("device_id", "updated_at", "update_no", *columns),
        ["device_id", "updated_at"],
        ["update_no"],
    )
    return (
        devices.select(
            "device_id",
            lit(_MIN_VALID_FROM).cast(TIMESTAMP_NTZ).alias("since"),
            *columns
        )
        .union(deduplicated_updates.select("device_id", "updated_at", *columns))
        .filter(isnotnull("device_id"))
    )


def state_changes(devices: DataFrame, updates: DataFrame, *columns: str) -> DataFrame:
    """Return each device's initial state and every change to ``columns``, effective at ``since``.

    ``previous`` is a struct of the prior values, or null in a device's first row.
    """
    state = struct(*columns)
    with_previous = with_adjacent_states(
        _states(devices, updates, *columns), earlier={"previous": state}
    )
    return with_previous.filter(~state.eqNullSafe(col("previous")))


def validity_periods(devices: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each device's SCD Type 2 history of site, firmware and status, with no gaps or overlaps.

    An update that changes no tracked column does not create a version. Open-ended bounds are null.
    """
    changes = state_changes(devices, updates, *_TRACKED_COLUMNS)
    since = col("since")
    return (
        with_adjacent_states(changes, later={"valid_to": since}, position="version")
        .withColumn(
            "valid_from", nullif(since, lit(_MIN_VALID_FROM).cast(TIMESTAMP_NTZ))
        )
        .withColumn("version", col("version").cast(INT))
        .select(*DEVICE_HISTORY.names)
    )


def events_by_status(
    events: DataFrame, devices: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count each device's events by its status at event time, which is null if it had none yet.

    Implements an as-of join as a union and forward fill. Status changes and events are sorted
    together within each day, then aggregated to one row per status. The row for events before the
    day's first change is then forward-filled from earlier days.
    """
    counts_by_timestamp = (
        events.filter(isnotnull("device_id"))
        .groupBy("device_id", "event_ts")
        .agg(*alias_columns(event_count=count("*"), alert_count=count_if("alert_flag")))
        .withColumns(
            dict.fromkeys(("since", "first_event_ts", "last_event_ts"), col("event_ts"))
        )
    )
    aggregations = alias_columns(
        event_count=F.sum("event_count"),
        alert_count=F.sum("alert_count"),
        first_event_ts=F.min("first_event_ts"),
        last_event_ts=F.max("last_event_ts"),
    )
    # The default window frame includes ties, so a change applies to events at the same timestamp.
    last_known_status = last("status", ignorenulls=True)
    day_window = Window.partitionBy("device_id", "day").orderBy("since")
    device_window = Window.partitionBy("device_id").orderBy("until")
    return (
        union_all([counts_by_timestamp, _states(devices, updates, "status")])
        .withColumn("day", col("since").cast("date"))
        .withColumn("status", last_known_status.over(day_window))
        .groupBy("device_id", "day", "status")
        .agg(*aggregations, F.max("since").alias("until"))
        .withColumn("status", last_known_status.over(device_window))
        .groupBy("device_id", "status")
        .agg(*aggregations)
        .filter(isnotnull("event_count"))
    )
