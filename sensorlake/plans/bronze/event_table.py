"""The bronze event table: every event row ever delivered, typed but not cleaned."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from sensorlake.functions.columns import alias_columns
from sensorlake.plans.bronze.landing import filter_entity_lines
from sensorlake.plans.bronze.parsing import file_headers, parse_entity
from sensorlake.schemas import BIGINT, EVENT, INT, STRING, schema
from sensorlake.sources.csv_files import read_csv, write_csv
from sensorlake.sources.csv_records import DATE_PATTERN
from sensorlake.sources.filesystem import list_names, write_note
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import Table

log = logging.getLogger(__name__)

_ENTITY = "sensor_events"
_LOADED_ROWS = schema(EVENT, file_name=STRING)
_LOADED_FILES = schema(
    file_name=STRING, checksum=STRING, records=BIGINT, left_out=BIGINT
)


class DeliveryError(ValueError):
    """Raised when appending a delivery would lose some of its data."""


def _delivery_date() -> Column:
    return (
        regexp_extract("file_name", f"^({DATE_PATTERN})/", 1)
        .try_cast("date")
        .alias("delivery_date")
    )


@dataclass(frozen=True)
class BronzeEvents:
    """An append-only table with one partition per load, and a ledger of the files loaded.

    A load becomes visible once its commit marker is written. An interrupted load therefore never
    exposes partial data, and the next load overwrites it.
    """

    spark: SparkSession
    location: str

    def read(self) -> DataFrame:
        """Return committed rows with ``load_no``, plus ``file_name`` and ``delivery_date`` if known."""
        return self._finished(self.location, _LOADED_ROWS).select("*", _delivery_date())

    def deliveries(self) -> DataFrame:
        """Count files, loaded records and skipped malformed records per ``delivery_date``."""
        files_by_date = self._finished(self._ledger, _LOADED_FILES).groupBy(
            _delivery_date()
        )
        totals = alias_columns(
            files=count("*"), records=F.sum("records"), left_out=F.sum("left_out")
        )
        return files_by_date.agg(*totals).orderBy("delivery_date")

    def append(self, events: DataFrame) -> None:
        """Append typed event rows unchanged, including duplicates."""
        self._next(self.location, _LOADED_ROWS).overwrite(
            events.withColumn("file_name", lit(None))
        )
        self._next(self._ledger, _LOADED_FILES).clear()
        self._finish_load()

    def append_delivery(self, lines: DataFrame, *, strict: bool = False) -> None:
        """Append the valid event records from files that have not been loaded yet.

        Raises :class:`DeliveryError`, and commits nothing, if a file was already loaded under the
        same name with different content. With ``strict``, also raises if any record is malformed.
        """
        new_files = self._new_files(filter_entity_lines(lines, _ENTITY))
        if new_files.isEmpty():
            return
        partition = self._next(self.location, _LOADED_ROWS)
        partition.overwrite(
            parse_entity(lines, new_files, _ENTITY).filter(isnull("reason"))
        )

        record_counts = (
            partition.read().groupBy("file_name").agg(count("*").alias("records"))
        )
        file_stats = new_files.join(record_counts, "file_name", "left").fillna(
            {"records": 0}
        )
        ledger = self._next(self._ledger, _LOADED_FILES)
        ledger.overwrite(
            file_stats.withColumn("left_out", col("data_lines") - col("records"))
        )
        if strict and (invalid_file := ledger.read().filter("left_out > 0").first()):
            raise DeliveryError(
                f"{invalid_file.file_name} has {invalid_file.left_out} unreadable records"
            )
        self._finish_load()
        for day, record_count in (
            ledger.read().groupBy(_delivery_date()).sum("records").collect()
        ):
            log.info(
                "Read %d records of the delivery of %s",
                record_count,
                day or "no stated date",
            )

    def _new_files(self, lines: DataFrame) -> DataFrame:
        checksum = F.sum(xxhash64("line").cast("decimal(20, 0)")).cast("string")
        loaded_files = self._finished(self._ledger, _LOADED_FILES)
        loaded_files = loaded_files.select("file_name", col("checksum").alias("known"))
        incoming_files = file_headers(lines, [_ENTITY], checksum=checksum)
        files = materialise(
            incoming_files.join(loaded_files, "file_name", "left"), "headers"
        )
        if changed_file := files.filter("checksum != known").first():
            raise DeliveryError(
                f"{changed_file.file_name} was loaded before with other content."
                " If this is a new delivery, put it in a folder named after its date."
            )
        return files.filter("known IS NULL")

    @property
    def _ledger(self) -> str:
        return f"{self.location}/_ledger/files"

    def _finished(self, location: str, columns: StructType) -> DataFrame:
        loads = Table(self.spark, location, schema(columns, load_no=INT))
        return loads.read_or_empty().filter(col("load_no") <= self._last_load())

    def _next(self, location: str, columns: StructType) -> Table:
        return Table(self.spark, f"{location}/load_no={self._last_load() + 1}", columns)

    def _finish_load(self) -> None:
        write_note(
            self.spark, f"{self.location}/_loads/{self._last_load() + 1}", "complete"
        )

    def _last_load(self) -> int:
        return max(
            map(int, list_names(self.spark, f"{self.location}/_loads")), default=0
        )


def count_rows_by_site(bronze_df: DataFrame) -> DataFrame:
    """Count each site's bronze rows: those loaded from a table, those added from files, and the total."""
    return bronze_df.groupBy("site_id").agg(
        count_if(isnull("file_name")).alias("rows_before"),
        count("file_name").alias("rows_added"),
        count("*").alias("rows_after"),
    )


def export_events(raw_events: DataFrame, location: str) -> DataFrame:
    """Overwrite ``<location>/sensor_events`` with the events as CSV and read them back."""
    output_dir = f"{location}/sensor_events"
    write_csv(raw_events.select(*EVENT.names), output_dir)
    return read_csv(raw_events.sparkSession, output_dir, EVENT)
