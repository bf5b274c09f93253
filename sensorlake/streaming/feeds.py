"""Append-only streams: raw CSV lines, cleaned events and critical alerts.

They write the same plain tables as the batch jobs and join registries per micro-batch, where
adaptive query execution can broadcast a small registry or handle device skew against a large one.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from sensorlake.functions.text import normalise
from sensorlake.operators.dedup import deduplicate_stream
from sensorlake.operators.joins import lookup
from sensorlake.plans.bronze import landing
from sensorlake.plans.maintenance.arrivals import dates_to_compare, filter_new_events
from sensorlake.plans.silver.events import (
    has_invalid_timestamp,
    repair_readings,
    parse_event_timestamps,
)
from sensorlake.plans.silver.layer import SilverLayer
from sensorlake.rules import CRITICAL_ALERT_TYPES
from sensorlake.schemas import (
    BIGINT,
    EVENT_COLUMNS,
    LOADED_BY,
    SILVER_EVENTS,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from sensorlake.session import run_concurrently
from sensorlake.sources.filesystem import read_state_file, write_note
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import Table
from sensorlake.streaming.runner import StreamJob, StreamTarget

_ALERT_FEED = schema(
    event_id=STRING,
    event_ts=TIMESTAMP_NTZ,
    **dict.fromkeys(
        ("device_id", "site_id", "alert_type", "site_name", "device_type"), STRING
    ),
    batch_no=BIGINT,
)


def _deduplicate_event_stream(raw_events: DataFrame) -> DataFrame:
    return deduplicate_stream(parse_event_timestamps(raw_events).select(*EVENT_COLUMNS))


def event_stream(raw_events: DataFrame) -> DataFrame:
    """Deduplicate and repair events. Battery levels aren't imputed: a median needs all events."""
    return repair_readings(_deduplicate_event_stream(raw_events))


def critical_alert_stream(raw_events: DataFrame) -> DataFrame:
    """Return deduplicated critical alerts. Filtering first keeps other events out of the state."""
    return event_stream(
        raw_events.filter(normalise("alert_type").isin(*CRITICAL_ALERT_TYPES))
    )


def start_landing(lines: DataFrame, target: StreamTarget) -> StreamJob:
    """Append lines unchanged to ``raw/<entity>`` in one landing partition alongside batch loads."""
    spark = lines.sparkSession
    raw_location = f"{target.location}/raw"
    tables = landing.get_landing_tables(spark, raw_location)
    state_path = f"{target.location}/_landing"
    if not read_state_file(spark, state_path):
        used_ids = [
            int(value)
            for table in tables.values()
            for value in table.partition_values()
        ]
        write_note(spark, state_path, str(max(used_ids, default=0) + 1))
    landing_id = int(read_state_file(spark, state_path))

    def append_entity_lines(batch: DataFrame, entity: str, is_replay: bool) -> None:
        entity_lines = landing.filter_entity_lines(batch, entity).withColumn(
            "landing", lit(landing_id)
        )
        tables[entity].recover()
        if is_replay:
            existing_lines = (
                tables[entity].read_or_empty().filter(col("landing") == landing_id)
            )
            entity_lines = entity_lines.join(
                existing_lines, ["file_name", "line_id"], "anti"
            )
        tables[entity].append(entity_lines)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        is_replay = target.begin_batch(spark, raw_location, batch_id)
        run_concurrently(
            spark,
            (
                partial(append_entity_lines, batch, entity, is_replay)
                for entity in tables
            ),
        )

    query = target.on_batches(lines, raw_location, append_batch, "append")
    return StreamJob([query], lambda: landing.read_landed_lines(spark, raw_location))


def start_silver_events(
    raw_events: DataFrame, silver: SilverLayer, target: StreamTarget
) -> StreamJob:
    """Append cleaned events to the silver table and quarantine rows with invalid timestamps.

    The state store deduplicates events this stream has already written. Events from other writers
    or an interrupted batch are looked up in the table, skipping the files covered by the state.
    If a batch's dates contain no such events, it is written without another aggregation.
    """
    table = silver.open_for_events()

    def append_batch(events: DataFrame, batch_id: int) -> None:
        stream_tag = f"stream {target.query_id(silver.spark, table.location)}"
        batch_tag = f"{stream_tag} {batch_id:012}"
        not_in_state = (col(LOADED_BY) < stream_tag) | (col(LOADED_BY) >= batch_tag)
        untracked_events = table.read().filter(not_in_state | isnull(LOADED_BY))
        dates = (
            dates_to_compare(events, untracked_events)
            if table.partition_values()
            else {}
        )
        new_events = filter_new_events(
            events, untracked_events, dates=dates, are_distinct=True
        )
        table.append(silver.as_stored(new_events, batch_tag))

    quarantine_table = target.table("bad_timestamps", raw_events)
    queries = [
        target.on_batches(
            _deduplicate_event_stream(raw_events),
            table.location,
            append_batch,
            "append",
        ),
        target.append(raw_events.filter(has_invalid_timestamp()), quarantine_table),
    ]
    return StreamJob(
        queries,
        lambda: table.read().select(*SILVER_EVENTS.names),
        quarantine_table.read_or_empty,
    )


def start_critical_alerts(
    raw_events: DataFrame, devices: DataFrame, sites: DataFrame, target: StreamTarget
) -> StreamJob:
    """Append each critical alert to a feed, enriched with site name and device type."""
    site_names = materialise(sites.select("site_id", "site_name"), "site-names")
    device_types = materialise(
        devices.select("device_id", "device_type"), "device-types"
    )
    location = f"{target.location}/critical_alerts"
    feed = Table(
        raw_events.sparkSession, location, _ALERT_FEED, ("batch_no",), presorted=True
    )

    def append_batch(alerts: DataFrame, batch_id: int) -> None:
        enriched = lookup(
            lookup(alerts, site_names, ["site_id"]), device_types, ["device_id"]
        )
        feed.replace_partitions(enriched.withColumn("batch_no", lit(batch_id)))

    query = target.on_batches(
        critical_alert_stream(raw_events), location, append_batch, "append"
    )
    return StreamJob([query], lambda: feed.read_or_empty().drop("batch_no"))
