"""Sessionise each site's stream of critical alerts into alert storms.

Spark's session windows need a watermark, which drops late alerts, and would collect a storm's
devices in one task. This job stores one *member* row per storm and device instead, however long the
storm lasts. After each batch it regroups and writes only the storms that the new alerts can affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from sensorlake.functions.columns import alias_columns
from sensorlake.operators.joins import lookup
from sensorlake.operators.sessions import label_sessions, aggregate_bucket_spans
from sensorlake.schemas import BIGINT, STRING, TIMESTAMP_NTZ, schema
from sensorlake.sources.scratch import create_scratch_folder
from sensorlake.sources.snapshots import CHANGE_NO, LoggedTable
from sensorlake.sources.tables import Table
from sensorlake.streaming.feeds import critical_alert_stream
from sensorlake.streaming.runner import StreamJob, StreamTarget

# A site's storms are keyed by start time. A member spans its device's first to last alert.
_STORM = schema(site_id=STRING, storm=TIMESTAMP_NTZ, storm_end=TIMESTAMP_NTZ)
_STORMS = schema(_STORM, alert_count=BIGINT, device_count=BIGINT)
_MEMBERS = schema(
    _STORM,
    device_id=STRING,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    events=BIGINT,
)


def _drop_superseded_rows(rows: DataFrame) -> DataFrame:
    """Drop rows superseded by a later change, which holds all of a site's storms in its period."""
    bounds = alias_columns(since=F.min("storm"), until=F.max("storm_end"))
    periods = rows.filter(col(CHANGE_NO) > 0).groupBy("site_id", CHANGE_NO).agg(*bounds)
    periods = periods.withColumnsRenamed(
        {"site_id": "changed_site", CHANGE_NO: "later_change"}
    )
    is_superseded = [
        col("site_id") == col("changed_site"),
        col(CHANGE_NO) < col("later_change"),
        col("storm").between(col("since"), col("until")),
    ]
    return rows.join(periods, is_superseded, "anti")


def _regroup_storms(
    members: DataFrame, alerts: DataFrame, gap_seconds: int
) -> DataFrame:
    """Recompute the member rows of the storms that new alerts extend, start or merge."""
    margin = expr(f"INTERVAL {gap_seconds} SECONDS")
    bounds = alias_columns(
        since=F.min("event_ts") - margin, until=F.max("event_ts") + margin
    )
    # Use a literal bound so that predicate pushdown can skip files containing only older storms.
    min_event_ts = alerts.agg(F.min("event_ts").cast("string")).first()[0]
    recent = members.filter(
        col("storm_end") >= lit(min_event_ts).cast(TIMESTAMP_NTZ) - margin
    )
    affected = lookup(
        recent, alerts.groupBy("site_id").agg(*bounds), ["site_id"], "inner"
    )
    affected = affected.filter("storm_end >= since AND storm <= until")

    new_spans = aggregate_bucket_spans(
        alerts, ["site_id", "device_id"], "event_ts", gap_seconds
    )
    spans = affected.select(*new_spans.columns).union(new_spans)
    regrouped = (
        label_sessions(
            spans, ["site_id"], gap_seconds, label_from="started_at", name="storm"
        )
        .groupBy("site_id", "storm", "device_id")
        .agg(
            *alias_columns(started_at=F.min("started_at"), ended_at=F.max("ended_at")),
            F.sum("events").alias("events"),
        )
    )
    storm_ends = regrouped.groupBy("site_id", "storm").agg(
        F.max("ended_at").alias("storm_end")
    )
    return lookup(regrouped, storm_ends, ["site_id", "storm"])


def _aggregate_storms(members: DataFrame) -> DataFrame:
    counts = alias_columns(alert_count=F.sum("events"), device_count=count("device_id"))
    return members.groupBy(*_STORM.names).agg(*counts)


def start_storms(
    raw_events: DataFrame, target: StreamTarget, gap_seconds: int = 900
) -> StreamJob:
    """Maintain one row per storm, merging two storms when a late alert bridges their gap."""
    spark = raw_events.sparkSession
    members = LoggedTable(
        spark, f"{target.location}/storm_members", _MEMBERS, _drop_superseded_rows
    )
    storms = LoggedTable(
        spark, f"{target.location}/storms", _STORMS, _drop_superseded_rows
    )
    staging_table = Table(spark, create_scratch_folder(spark, "regrouped"), _MEMBERS)

    def merge_batch(new_alerts: DataFrame, batch_id: int) -> None:
        # Each batch commits once per table, so table versions show which writes a replay can skip.
        if members.version() > batch_id:
            return
        staging_table.overwrite(
            _regroup_storms(members.read(), new_alerts, gap_seconds)
        )
        if storms.version() <= batch_id:
            storms.apply(_aggregate_storms(staging_table.read()))
        members.apply(staging_table.read())

    def read_storms() -> DataFrame:
        return storms.read().withColumnsRenamed(
            {"storm": "started_at", "storm_end": "ended_at"}
        )

    alerts = critical_alert_stream(raw_events.filter(isnotnull("site_id")))
    return StreamJob(
        [target.on_batches(alerts, storms.location, merge_batch)], read_storms
    )
