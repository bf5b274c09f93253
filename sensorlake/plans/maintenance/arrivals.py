"""Deduplicate incoming events against the silver table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from sensorlake.functions.columns import is_one_of
from sensorlake.operators.reshape import union_all
from sensorlake.plans.silver.events import repair_keeping_originals, undo_repairs
from sensorlake.schemas import EVENT_COLUMNS, LOAD_DATE

# Maximum number of ID hashes (8 bytes each) broadcast to find duplicate candidates on sparse dates.
MAX_SPARSE_DATE_ROWS = 1_000_000


def _count_rows_by_date(incoming: DataFrame) -> dict[date, int]:
    return dict(incoming.groupBy(col("event_ts").cast("date")).count().collect())


def dates_to_compare(incoming: DataFrame, stored: DataFrame) -> dict[date, int]:
    """Return incoming row counts by event date, or ``{}`` if no such date has stored events."""
    date_counts = _count_rows_by_date(incoming)
    return (
        {}
        if stored.filter(is_one_of("event_date", date_counts)).isEmpty()
        else date_counts
    )


def _find_duplicate_candidates(
    incoming: DataFrame,
    stored: DataFrame,
    date_counts: dict[date, int],
    max_sparse_rows: int,
) -> DataFrame:
    """Return the stored events that the incoming rows might duplicate.

    Duplicates share an event date, so only the incoming dates are read. For sparse dates (those
    with few incoming rows), a broadcast semi join on the ID hash keeps unmatched events out of
    the shuffle.
    """
    incoming = incoming.withColumn("event_date", col("event_ts").cast("date"))
    sparse_dates = {
        day
        for day, count in date_counts.items()
        if count * len(date_counts) <= max_sparse_rows
    }
    is_sparse_date = is_one_of("event_date", sparse_dates)
    id_hash = xxhash64("event_id")
    sparse_hashes = broadcast(
        incoming.filter(is_sparse_date).select(id_hash.alias("stray_hash"))
    )
    id_matches = stored.filter(is_sparse_date).join(
        sparse_hashes, id_hash == col("stray_hash"), "semi"
    )
    return stored.filter(
        is_one_of("event_date", date_counts.keys() - sparse_dates)
    ).union(id_matches)


def classify_incoming_events(
    incoming: DataFrame,
    stored: DataFrame,
    max_sparse_rows: int = MAX_SPARSE_DATE_ROWS,
    *,
    dates: dict[date, int] | None = None,
    are_distinct: bool = False,
) -> DataFrame:
    """Deduplicate and repair incoming events, adding a load date and an ``is_new`` flag.

    ``incoming`` must have parsed timestamps. The load date is the stored one if present, otherwise
    the earliest date the event was received. A single shuffle deduplicates the incoming rows and
    matches them against stored events.

    Callers may pass the result of :func:`dates_to_compare` as ``dates``. If it is empty and
    ``are_distinct`` is true, every incoming row is a new event and the shuffle is skipped.
    """
    dates = _count_rows_by_date(incoming) if dates is None else dates
    candidates = undo_repairs(
        _find_duplicate_candidates(incoming, stored, dates, max_sparse_rows)
    )
    candidates = candidates.select(*EVENT_COLUMNS, LOAD_DATE)
    candidates = candidates.withColumns(
        {"is_stored": lit(True), "received_at": lit(None)}
    )
    combined = union_all([incoming, candidates])
    if are_distinct and not dates:
        load_columns = col("received_at").cast("date").alias(LOAD_DATE), lit(
            True
        ).alias("is_new")
        return repair_keeping_originals(combined.select(*EVENT_COLUMNS, *load_columns))
    load_date = coalesce(F.min(LOAD_DATE), F.min("received_at").cast("date")).alias(
        LOAD_DATE
    )
    is_new = F.count("is_stored") == 0
    is_incoming = F.count("is_stored") < F.count("*")
    events = combined.groupBy(*EVENT_COLUMNS)
    events = events.agg(
        load_date, is_new.alias("is_new"), is_incoming.alias("is_offered")
    )
    return repair_keeping_originals(events.filter("is_offered").drop("is_offered"))


def filter_new_events(
    incoming: DataFrame,
    stored: DataFrame,
    max_sparse_rows: int = MAX_SPARSE_DATE_ROWS,
    *,
    dates: dict[date, int] | None = None,
    are_distinct: bool = False,
) -> DataFrame:
    """Return the events from :func:`classify_incoming_events` that are not stored yet."""
    events = classify_incoming_events(
        incoming, stored, max_sparse_rows, dates=dates, are_distinct=are_distinct
    )
    return events.filter("is_new").drop("is_new")
