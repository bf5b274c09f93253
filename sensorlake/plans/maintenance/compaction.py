"""Compact the small files that streams and daily loads leave in the event table's partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    pmod,
    when,
    xxhash64,
)

from sensorlake.functions.columns import is_one_of, alias_columns, row_hash
from sensorlake.sources.tables import FILE_NO, Table, create_small_dataframe

# Roughly 250 MB of events.
ROWS_PER_FILE = 8_000_000


class CompactionError(RuntimeError):
    """Raised when the compacted rows don't match the originals. The original files are kept."""


def count_files_by_date(table: Table) -> DataFrame:
    """Return the number of data ``files`` and the ``row_count`` for each ``event_date``."""
    counts = alias_columns(
        files=count_distinct("_metadata.file_name"), row_count=count("*")
    )
    return table.read().groupBy("event_date").agg(*counts)


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite date partitions that have more files than needed, without changing the data.

    Compacted files are staged and validated against the originals before replacing them, and a
    restart completes an interrupted swap. Returns ``files_before`` for each date.
    """
    table.require_schema()
    table.recover()
    target_files = ceil(col("row_count") / rows_per_file)
    file_counts = (
        count_files_by_date(table).select("event_date", "files", target_files).collect()
    )
    plan = create_small_dataframe(
        table.spark, file_counts, "event_date date, files_before long, wanted long"
    )
    if fragmented_dates := [
        day for day, actual, target in file_counts if actual > target
    ]:
        original = table.read().filter(is_one_of("event_date", fragmented_dates))

        def validate_checksums(staged: DataFrame) -> None:
            if _checksums(staged) != _checksums(original):
                raise CompactionError(f"{table.location} was left as it is")

        # Distribute rows by file position rather than value, so duplicates are spread out too.
        hashed = original.withColumn(
            "place", xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        with_plan = hashed.join(broadcast(plan), "event_date")
        table.swap_partitions(
            with_plan.withColumn(FILE_NO, pmod("place", "wanted")), validate_checksums
        )
    return plan.drop("wanted")


def summarise_by_date(table: Table) -> DataFrame:
    """Return ``files_after``, ``row_count``, ``distinct_rows`` and ``alert_count`` per date."""
    distinct_by_date = (
        table.read().groupBy(*table.schema.names).count().groupBy("event_date")
    )
    alert_count = F.sum(when(col("alert_flag"), col("count")).otherwise(0))
    counts = distinct_by_date.agg(
        *alias_columns(distinct_rows=count("*"), alert_count=alert_count)
    )
    return (
        count_files_by_date(table)
        .withColumnRenamed("files", "files_after")
        .join(counts, "event_date")
    )


def _checksums(df: DataFrame) -> set[tuple]:
    checksum = F.sum(row_hash(*df.columns).cast("decimal(20, 0)"))
    return set(df.groupBy("event_date").agg(count("*"), checksum).collect())
