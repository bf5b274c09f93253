"""Duplicate detection by event id, as opposed to the silver layer's full-row deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sensorlake.functions.columns import alias_columns, true_condition_names
from sensorlake.operators.dedup import keep_first
from sensorlake.plans.silver.events import replace_nans_with_null
from sensorlake.schemas import EVENT_COLUMNS
from sensorlake.sources.scratch import materialise


def first_copy_by_id(raw_events: DataFrame) -> DataFrame:
    """Return the first raw row received for each event id, with its row count as ``copies``."""
    return keep_first(
        replace_nans_with_null(raw_events),
        ["event_id"],
        ["received_at"],
        copies=count("*"),
    )


def _has_conflicting_values(column: str) -> Column:
    partly_null = count(column).between(1, count("*") - 1)
    return partly_null | (F.min(column) != F.max(column))


def repeated_ids(raw_events: DataFrame) -> DataFrame:
    """Return duplicate event ids. One version means a redelivery; more mean conflicting readings.

    Duplicate ids are rare, so they are found first and only their rows are compared by column.
    """
    duplicate_ids = (
        raw_events.groupBy("event_id").count().filter("count > 1").select("event_id")
    )
    duplicates = replace_nans_with_null(raw_events).join(
        materialise(duplicate_ids, "repeated-ids"), "event_id", "semi"
    )
    # Rebalance to avoid skew; otherwise Spark would aggregate a hot key's rows in a single task.
    duplicates = duplicates.hint("rebalance")
    versions = duplicates.groupBy(*EVENT_COLUMNS).agg(
        *alias_columns(
            copies=count("*"), first=F.min("received_at"), last=F.max("received_at")
        )
    )
    conflicts = {
        name: _has_conflicting_values(name)
        for name in EVENT_COLUMNS
        if name != "event_id"
    }
    return versions.groupBy("event_id").agg(
        *alias_columns(
            copies=F.sum("copies"),
            versions=count("*"),
            differing_columns=true_condition_names(conflicts),
            first_received_at=F.min("first"),
            last_received_at=F.max("last"),
        )
    )
