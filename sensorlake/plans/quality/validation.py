"""Validate raw events against the data quality rules and quarantine the rows that fail."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from sensorlake.functions.columns import (
    prevent_filter_pushdown,
    alias_columns,
    true_condition_names,
)
from sensorlake.functions.numbers import nan_to_null, is_out_of_range, is_in_range
from sensorlake.functions.text import category
from sensorlake.plans.silver.events import has_invalid_timestamp
from sensorlake.rules import ALERT_TYPES, DEFAULT_LIMITS, ReadingLimits
from sensorlake.schemas import RAW_TABLES, READING_COLUMNS, STRING, schema
from sensorlake.session import unless_configured
from sensorlake.sources.tables import Table

_RAW_EVENTS = RAW_TABLES["sensor_events"]

# One concurrent writer per outcome avoids buffering rows to sort them by the partition column.
# Spark falls back to sorting as soon as the limit is reached, so use the outcome count plus one.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def failure_conditions(limits: ReadingLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Map each rule name to a condition that is true when a raw event violates the rule."""
    temperature, battery, signal = map(nan_to_null, READING_COLUMNS)
    has_known_type = category("alert_type", ALERT_TYPES).isNotNull()
    return {
        "bad_timestamp": has_invalid_timestamp(),
        "missing_device": isnull("device_id"),
        "missing_site": isnull("site_id"),
        "missing_battery": battery.isNull(),
        "battery_range": is_out_of_range(battery, limits.battery_pct),
        "invalid_signal": ~is_in_range(signal, limits.signal_strength),
        "temperature_range": is_out_of_range(temperature, limits.temperature_c),
        "unlisted_alert_type": isnotnull("alert_type") & ~has_known_type,
        "flag_type_mismatch": col("alert_flag").eqNullSafe(True) != has_known_type,
    }


@dataclass(frozen=True)
class ValidatedEvents:
    """The accepted and quarantine tables, stored under ``<location>/validated_events``."""

    spark: SparkSession
    location: str

    def write(
        self, raw_events: DataFrame, limits: ReadingLimits = DEFAULT_LIMITS
    ) -> None:
        """Overwrite both tables in a single write, so that each row goes to exactly one."""
        failed_rules = prevent_filter_pushdown(
            true_condition_names(failure_conditions(limits))
        )
        outcome = when(size("failed_rules") == 0, "accepted").otherwise("quarantined")
        validated = raw_events.withColumn("failed_rules", failed_rules).withColumn(
            "outcome", outcome
        )
        writer = validated.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        with unless_configured(raw_events.sparkSession, _WRITE_UNSORTED):
            writer.partitionBy("outcome").parquet(self._folder)

    def accepted(self) -> DataFrame:
        """Return the rows that passed every rule."""
        return Table(
            self.spark, f"{self._folder}/outcome=accepted", _RAW_EVENTS
        ).read_or_empty()

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation, unmodified, with all their ``failed_rules``."""
        quarantine_schema = schema(_RAW_EVENTS, failed_rules=ArrayType(STRING))
        return Table(
            self.spark, f"{self._folder}/outcome=quarantined", quarantine_schema
        ).read_or_empty()

    def rule_report(self) -> DataFrame:
        """Count the stored rows that failed each rule, and those that failed ``any`` rule."""
        events = self.quarantined().unionByName(
            self.accepted(), allowMissingColumns=True
        )
        rules = failure_conditions().keys()
        failure_counts = {
            rule: count_if(array_contains("failed_rules", rule)) for rule in rules
        }
        return (
            events.agg(
                *alias_columns(
                    **failure_counts, any=count("failed_rules"), checked_rows=count("*")
                )
            )
            .unpivot("checked_rows", None, "rule", "failed_rows")
            .select("rule", "failed_rows", "checked_rows")
        )

    @property
    def _folder(self) -> str:
        return f"{self.location}/validated_events"
