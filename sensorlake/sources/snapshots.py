"""Versioned tables that stay readable during writes. Concurrent writers are not supported."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sensorlake.operators.dedup import keep_last
from sensorlake.schemas import BIGINT, schema
from sensorlake.sources.filesystem import list_names, read_state_file, write_note
from sensorlake.sources.tables import Table, empty_dataframe

CHANGE_NO = "change_no"


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully replaced on each write.

    Snapshots alternate between two directories. A snapshot is committed by writing its version
    file, so an interrupted write leaves the previous snapshot active.
    """

    spark: SparkSession
    location: str
    schema: StructType

    def version(self) -> int:
        """Return the current version, which is the number of committed changes."""
        return self._slots()[0][0]

    def read(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if none has been published."""
        version, slot = self._slots()[0]
        return slot.read() if version else empty_dataframe(self.spark, self.schema)

    def publish(self, df: DataFrame) -> None:
        """Publish ``df`` as the new snapshot. It may be derived from :meth:`read`."""
        self._write_snapshot(df, self.version() + 1)

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        _, inactive_slot = self._slots()[1]
        inactive_slot.overwrite(df)
        write_note(self.spark, f"{inactive_slot.location}/_version", str(version))

    def _slots(self) -> list[tuple[int, Table]]:
        """Return ``(version, table)`` for both snapshot slots, with the active slot first."""
        slots = [
            Table(self.spark, f"{self.location}/slot-{i}", self.schema) for i in (0, 1)
        ]
        versions = [
            int(read_state_file(self.spark, f"{slot.location}/_version") or 0)
            for slot in slots
        ]
        return sorted(zip(versions, slots), key=lambda pair: -pair[0])


@dataclass(frozen=True)
class LoggedTable(SnapshotTable):
    """A merge-on-read table: a snapshot plus a change log, so updates write only changed rows.

    ``resolve`` takes the union of both, tagged with ``change_no``, and returns the current rows.
    After ``max_changes`` commits, the log is compacted into a new snapshot.
    """

    resolve: Callable[[DataFrame], DataFrame]
    max_changes: int = 50

    def version(self) -> int:
        """Return the snapshot version plus the number of changes committed since."""
        return super().version() + len(list_names(self.spark, f"{self._log}/done"))

    def read(self) -> DataFrame:
        """Return the current rows by merging the snapshot with the committed changes."""
        snapshot, version = super().read(), self.version()
        if version == super().version():
            return snapshot
        log_schema = schema(self.schema, **{CHANGE_NO: BIGINT})
        changes = Table(self.spark, f"{self._log}/rows", log_schema).read()
        changes = changes.filter(col(CHANGE_NO) <= version)
        combined_df = snapshot.withColumn(CHANGE_NO, lit(0)).union(changes)
        return self.resolve(combined_df).select(*self.schema.names)

    def apply(self, changes: DataFrame) -> None:
        """Write a log entry and its commit marker. The next call overwrites an uncommitted entry."""
        change_no = self.version() + 1
        Table(
            self.spark, f"{self._log}/rows/{CHANGE_NO}={change_no}", self.schema
        ).overwrite(changes)
        write_note(self.spark, f"{self._log}/done/{change_no}", "applied")
        if change_no - super().version() >= self.max_changes:
            self._write_snapshot(self.read(), change_no)

    @property
    def _log(self) -> str:
        return f"{self._slots()[0][1].location}/_log"


def latest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a resolver that keeps the latest row per key, for logs of full-row upserts."""
    return lambda df: keep_last(df, keys, [CHANGE_NO])
