"""Run the data quality reports on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.sampling import deterministic_sample
from sensorlake.plans.quality import consistency, lateness, profile, recovery, repeats
from sensorlake.plans.quality.reconciliation import FillPolicy, reconcile
from sensorlake.plans.quality.validation import ValidatedEvents
from sensorlake.plans.silver.events import distinct_events, first_arrivals
from sensorlake.plans.silver.frames import open_telemetry
from sensorlake.sources.raw import read_raw, read_raw_entities
from sensorlake.sources.scratch import scratch_location


def event_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of raw events, in random order, for manual inspection."""
    return deterministic_sample(read_raw(spark, data_dir, "sensor_events"), size, seed)


def raw_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw events with each known defect."""
    devices = open_telemetry(spark, data_dir).devices()
    return profile.defect_summary(read_raw(spark, data_dir, "sensor_events"), devices)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, range and maximum length of every raw column."""
    return profile.column_profile(read_raw_entities(spark, data_dir))


def unlisted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical values that cleaning replaces, to help maintain the allowlists."""
    return profile.unlisted_values(read_raw_entities(spark, data_dir))


def events_dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row received for each event id, with that id's row count."""
    return repeats.first_copy_by_id(read_raw(spark, data_dir, "sensor_events"))


def event_id_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event ids and the columns in which their rows conflict."""
    return repeats.repeated_ids(read_raw(spark, data_dir, "sensor_events"))


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw events into accepted and quarantined rows and report on each rule."""
    validated = ValidatedEvents(spark, scratch_location(spark, "validated"))
    validated.write(read_raw(spark, data_dir, "sensor_events"))
    return validated.rule_report()


def inactive_device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that still send events although their registry status is not active."""
    telemetry = open_telemetry(spark, data_dir)
    return consistency.inactive_activity(telemetry.events(), telemetry.devices())


def event_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity: unknown devices, unknown sites and device-site mismatches."""
    telemetry = open_telemetry(spark, data_dir)
    events = telemetry.events()
    devices = telemetry.devices()
    sites = telemetry.sites()
    return consistency.registry_mismatches(events, devices, sites)


def event_site_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which site to attribute events to when their site id is missing or unknown."""
    telemetry = open_telemetry(spark, data_dir)
    return recovery.recovered_sites(
        telemetry.events(), telemetry.devices(), telemetry.sites()
    )


def site_daily_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repaired events and events from inactive devices, per site and day."""
    events = distinct_events(read_raw(spark, data_dir, "sensor_events"))
    return consistency.daily_repairs(events, open_telemetry(spark, data_dir).devices())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and the latest arrival time, per site and day."""
    return lateness.arrival_delays(
        first_arrivals(read_raw(spark, data_dir, "sensor_events"))
    )


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a stream's output table against its source feed, per event date."""
    source, target = (
        read_raw(spark, data_dir, name) for name in ("relay_events", "stored_events")
    )
    return reconcile(
        source, open_telemetry(spark, data_dir).devices(), target, FillPolicy.NONE
    )
