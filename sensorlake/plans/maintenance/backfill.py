"""Backfill late events into the silver table, rewriting only the affected date partitions."""

from pyspark.sql import DataFrame

from sensorlake.plans.maintenance.arrivals import filter_new_events
from sensorlake.plans.silver.events import parse_event_timestamps
from sensorlake.plans.silver.layer import SilverLayer
from sensorlake.sources.scratch import materialise


def backfill(raw_events: DataFrame, silver: SilverLayer) -> DataFrame:
    """Insert missing events into the silver table, creating it if needed, and return the table.

    Date partitions that gain events are rewritten in full and all others are untouched, so resent
    events and repeated backfills are no-ops. Missing battery readings in the inserted events are
    flagged but not imputed, which keeps dates independent of each other.
    """
    table = silver.open_for_events()
    late_events = filter_new_events(parse_event_timestamps(raw_events), table.read())
    table.insert(materialise(silver.as_stored(late_events, "backfill"), "late-events"))
    return table.read()
