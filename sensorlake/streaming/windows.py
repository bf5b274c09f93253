"""Count events and alerts per site in 24-hour sliding windows that start every hour on the hour.

A sliding window on the stream itself would copy every event 24 times. The stream pre-aggregates by
hour instead, and after each batch the windows around the changed hours are recomputed from those
counts.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, unix_date, window

from sensorlake.functions.alerts import IS_CRITICAL_SQL
from sensorlake.functions.columns import alias_columns
from sensorlake.operators.dedup import deduplicate_stream
from sensorlake.plans.gold.views import HOUR_SQL
from sensorlake.plans.silver.events import repair_readings, parse_event_timestamps
from sensorlake.schemas import EVENT_COLUMNS
from sensorlake.sources.tables import distinct_values, empty_dataframe
from sensorlake.streaming.runner import StreamJob, StreamTarget

ALLOWED_DELAY = timedelta(hours=3)

_COUNTS = {
    "event_count": "count(*)",
    "alert_count": "count_if(alert_flag)",
    "critical_alerts": f"count_if({IS_CRITICAL_SQL})",
}


def sliding_daily_counts(hourly_counts: DataFrame) -> DataFrame:
    """Sum hourly counts per site and sliding window, adding each window's ``start_date``."""
    bounds = alias_columns(
        window_start=col("window.start"), window_end=col("window.end")
    )
    return (
        hourly_counts.withColumn("window", window("hour", "24 hours", "1 hour"))
        .groupBy("site_id", *bounds)
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
        .withColumn("start_date", col("window_start").cast("date"))
    )


def _matches_date_offset(column: str, dates: Iterable[date], *offsets: int) -> Column:
    """Check whether a date column equals any of ``dates`` plus any of ``offsets``, in days."""
    epoch = date(1970, 1, 1)
    epoch_days = {(day - epoch).days + offset for day in dates for offset in offsets}
    return unix_date(column).isin(epoch_days)


def start_sliding_day_counts(
    raw_events: DataFrame,
    target: StreamTarget,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> StreamJob:
    """Maintain counts per site and window, and quarantine late rows in a separate table.

    A row is late if it was received more than ``allowed_delay`` after its event time. This uses
    the row's own timestamps, not a watermark, which would depend on micro-batch boundaries.
    """
    parsed_events = parse_event_timestamps(raw_events)
    is_late = col("received_at") > col("event_ts") + lit(allowed_delay)
    on_time_events = parsed_events.filter(~is_late & isnotnull("site_id")).select(
        *EVENT_COLUMNS
    )
    hourly_counts = (
        repair_readings(deduplicate_stream(on_time_events))
        .groupBy("event_date", expr(HOUR_SQL).alias("hour"), "site_id")
        .agg(*(expr(count_sql).alias(name) for name, count_sql in _COUNTS.items()))
    )
    hourly_table = target.table("site_hour_counts", hourly_counts, ("event_date",))
    empty_windows = sliding_daily_counts(
        empty_dataframe(hourly_table.spark, hourly_table.schema)
    )
    windows_table = target.table("site_alert_windows", empty_windows, ("start_date",))
    late_rows_table = target.table("late_rows", parsed_events)

    def merge_batch(changed_hours: DataFrame) -> None:
        hourly_table.upsert(changed_hours, ["site_id", "hour"])
        dates = distinct_values(changed_hours, "event_date")
        nearby_hours = hourly_table.read_or_empty().filter(
            _matches_date_offset("event_date", dates, -1, 0, 1)
        )
        windows_table.replace_partitions(
            sliding_daily_counts(nearby_hours).filter(
                _matches_date_offset("start_date", dates, -1, 0)
            )
        )

    queries = [
        target.on_changes(hourly_counts, windows_table.location, merge_batch),
        target.append(parsed_events.filter(is_late), late_rows_table),
    ]
    return StreamJob(
        queries,
        lambda: windows_table.read_or_empty().drop("start_date"),
        late_rows_table.read_or_empty,
    )
