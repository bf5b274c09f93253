"""Sessionization of events by key. A session ends after more than ``gap`` seconds of inactivity.

Events in the same ``gap``-second time bucket always share a session, so they are pre-aggregated
into one span per bucket. The number of rows a task sorts per key is then bounded by the time range
(48 spans a day for a 30-minute gap) rather than by the number of events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, when

from sensorlake.functions.columns import alias_columns
from sensorlake.functions.times import seconds_between, time_bucket
from sensorlake.operators.joins import lookup


def aggregate_bucket_spans(
    events: DataFrame, keys: Sequence[str], time: str, seconds: int
) -> DataFrame:
    """Return one span (``started_at``, ``ended_at``, ``events``) per key and non-empty time bucket."""
    return (
        events.groupBy(*keys, time_bucket(time, seconds).alias("slot"))
        .agg(
            *alias_columns(
                started_at=F.min(time), ended_at=F.max(time), events=count("*")
            )
        )
        .drop("slot")
    )


def _session_start_value(value_col: str, keys: Sequence[str], gap: int) -> Column:
    """Return ``value_col`` from the first span of the session. Spans may overlap."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    latest_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = seconds_between(latest_end, "started_at")
    start_value = when(idle_seconds.isNull() | (idle_seconds > gap), col(value_col))
    return last(start_value, ignorenulls=True).over(window)


def sessionize(
    events: DataFrame, keys: Sequence[str], time: str, gap: int
) -> DataFrame:
    """Return one row per session with its keys, ``started_at``, ``ended_at`` and ``events`` count."""
    return (
        aggregate_bucket_spans(events, keys, time, gap)
        .withColumn("started_at", _session_start_value("started_at", keys, gap))
        .groupBy(*keys, "started_at")
        .agg(*alias_columns(ended_at=F.max("ended_at"), events=F.sum("events")))
    )


def label_sessions(
    spans: DataFrame, keys: Sequence[str], gap: int, label_from: str, name: str
) -> DataFrame:
    """Add a session label column called ``name`` to the spans. It is null for null keys.

    Each span must lie within one session, as those from :func:`aggregate_bucket_spans` do for
    buckets of at most ``gap``. The label is the minimum ``label_from`` in the session's first bucket.
    """
    bucketed_df = spans.withColumn("slot", time_bucket("started_at", gap))
    buckets = bucketed_df.groupBy(*keys, "slot").agg(
        *alias_columns(
            started_at=F.min("started_at"),
            ended_at=F.max("ended_at"),
            label=F.min(label_from),
        )
    )
    labels = buckets.select(
        *keys, "slot", _session_start_value("label", keys, gap).alias(name)
    )
    return lookup(bucketed_df, labels, [*keys, "slot"]).drop("slot")
