"""Retain recent events in full detail and roll up older ones to one row per device and day.

Expired partitions are moved out of the event table into its ``_expired`` directory. This module
never deletes them; the table owner decides whether and when to reclaim the space.
Resent events can't be deduplicated once archived, so retention must exceed the feed's resend window.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from sensorlake.functions.alerts import is_critical
from sensorlake.functions.columns import is_one_of, alias_columns
from sensorlake.functions.numbers import round_half_away_sql
from sensorlake.operators.reshape import union_with_label
from sensorlake.schemas import BIGINT, DATE, DOUBLE, INT, STRING, schema
from sensorlake.sources.filesystem import list_names, write_note
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import Table

_DEVICE_DAY = schema(event_date=DATE, device_id=STRING, site_id=STRING)
_MEANS = {
    "avg_signal_strength_dbm": "signal_strength",
    "avg_temperature_c": "temperature_c",
    "avg_battery_pct": "battery_pct",
}
_TOTALS = schema(
    **dict.fromkeys(("total_events", "total_alerts", "critical_alerts"), BIGINT),
    **{f"{reading}_sum": DOUBLE for reading in _MEANS.values()},
    **{f"{reading}_count": BIGINT for reading in _MEANS.values()},
)


def _event_aggregates() -> list[Column]:
    finite_readings = {
        name: when(F.abs(name) < float("inf"), col(name)) for name in _MEANS.values()
    }
    return alias_columns(
        total_events=count("*"),
        total_alerts=count_if("alert_flag"),
        critical_alerts=count_if(is_critical()),
        **{
            f"{reading}_sum": F.sum(values)
            for reading, values in finite_readings.items()
        },
        **{
            f"{reading}_count": count(values)
            for reading, values in finite_readings.items()
        },
    )


def _rollup_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TOTALS.names]


@dataclass(frozen=True)
class TieredEvents:
    """A date-partitioned ``events`` table and an aggregated archive of its expired partitions."""

    events: Table
    archive_location: str

    def archive(self) -> DataFrame:
        """Return archived counts and sums per date, device and site."""
        return (
            self._archive.read_or_empty()
            .groupBy(*_DEVICE_DAY.names)
            .agg(*_rollup_aggregates())
        )

    def expire(self, keep_days: int = 7) -> list[date]:
        """Archive and move out partitions before the last ``keep_days`` days; return their dates.

        Archive rows are tagged with a run number. Retrying an interrupted run replaces that run's
        rows, while late events for an archived date are added by a later run.
        """
        if keep_days < 1:
            raise ValueError("At least one day must be kept.")
        spark = self.events.spark
        marker_dir = f"{self.archive_location}/_finished"
        self.events.require_schema()
        self.events.recover()
        dates = [*map(date.fromisoformat, self.events.partition_values())]
        expired = [day for day in dates if (max(dates) - day).days >= keep_days]

        run_no = len(list_names(spark, marker_dir))
        expired_dir = f"{self.events.location}/_expired/{run_no}"
        moved_partitions = list_names(spark, expired_dir)
        if pending := [
            day for day in expired if f"event_date={day}" not in moved_partitions
        ]:
            expired_events = self.events.read().filter(is_one_of("event_date", pending))
            totals = expired_events.groupBy(*_DEVICE_DAY.names).agg(
                *_event_aggregates()
            )
            totals = materialise(
                totals.withColumn("run_no", lit(run_no)), "device-days"
            )
            self._archive.upsert(totals, ["event_date", "run_no"])
            self.events.set_aside(pending, expired_dir)
        if pending or moved_partitions:
            write_note(spark, f"{marker_dir}/{run_no}", "finished")
        return (
            pending if pending == expired else sorted(pending + self.expire(keep_days))
        )

    def site_days(self) -> DataFrame:
        """Return daily metrics per site, labelled with the source ``tier`` (detail or archive)."""
        detail = (
            self.events.read().groupBy(*_DEVICE_DAY.names).agg(*_event_aggregates())
        )
        tiers = {
            "detail": detail.withColumn("rows_held", col("total_events")),
            "archive": self.archive().withColumn("rows_held", lit(1)),
        }
        counts = alias_columns(
            rows_held=F.sum("rows_held"), unique_devices_reporting=count("device_id")
        )
        by_site_day = union_with_label("tier", tiers).groupBy(
            "event_date", "site_id", "tier"
        )
        return by_site_day.agg(*counts, *_rollup_aggregates()).selectExpr(
            *("event_date", "site_id", "tier", "rows_held", "total_events"),
            *("unique_devices_reporting", "total_alerts", "critical_alerts"),
            *(
                f"{round_half_away_sql(f'try_divide({reading}_sum, {reading}_count)', 2)} AS {name}"
                for name, reading in _MEANS.items()
            ),
        )

    @property
    def _archive(self) -> Table:
        archive_schema = schema(_DEVICE_DAY, _TOTALS, run_no=INT)
        return Table(
            self.events.spark, self.archive_location, archive_schema, ("event_date",)
        )
