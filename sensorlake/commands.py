"""CLI commands that run the pipeline jobs.

Each takes a SparkSession and string arguments, and may return a DataFrame to show. The first line
of a docstring is the command's help summary, and keyword-only parameters become options.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sensorlake import catalogue
from sensorlake.plans import full_run
from sensorlake.plans.bronze import landing, parsing
from sensorlake.plans.bronze.event_table import BronzeEvents, export_events
from sensorlake.plans.dashboard.report import refresh_report
from sensorlake.plans.gold import catalog
from sensorlake.plans.gold.extract import write_extract
from sensorlake.plans.gold.views import ABNORMAL_ACTIVITY
from sensorlake.plans.maintenance import backfill as dated_events
from sensorlake.plans.maintenance import compaction
from sensorlake.plans.maintenance.incremental_gold import IncrementalDailyCounts
from sensorlake.plans.maintenance.incremental_silver import IncrementalSilver
from sensorlake.plans.maintenance.restatement import restate_status
from sensorlake.plans.maintenance.retention import TieredEvents
from sensorlake.plans.maintenance.schema_repair import repair_event_table
from sensorlake.plans.quality import reconciliation
from sensorlake.plans.quality.reconciliation import FillPolicy
from sensorlake.plans.quality.validation import ValidatedEvents
from sensorlake.plans.registry.upsert import CurrentDevices, current_devices
from sensorlake.plans.silver.frames import silver_with_registries
from sensorlake.plans.silver.from_files import build_silver_from_files
from sensorlake.plans.silver.layer import SilverLayer, build_silver, store
from sensorlake.plans.silver.registries import clean_devices, standardise_devices
from sensorlake.sources.csv_files import read_csv_lines
from sensorlake.sources.csv_records import read_csv_records
from sensorlake.sources.raw import read_raw
from sensorlake.streaming.runner import StreamTarget


class CommandError(Exception):
    """A command failure that is reported to the user without a stack trace."""


def _find_query(name: str, *categories: str) -> catalogue.Query:
    queries_by_name = catalogue.queries(*categories)
    if name not in queries_by_name:
        raise CommandError(
            f"Unknown name {name!r}. Choose from: {', '.join(queries_by_name)}"
        )
    return queries_by_name[name]


def _require_silver_layer(spark: SparkSession, location: str) -> SilverLayer:
    silver = SilverLayer(spark, location)
    if not silver.is_built():
        raise CommandError(f"{location} holds no complete silver layer")
    return silver


def _resolve_end_date(through: str | None) -> date:
    return date.fromisoformat(through) if through else date.today() - timedelta(days=1)


def run(
    spark: SparkSession,
    csv_dir: str,
    lake: str,
    *,
    database: str = catalog.DEFAULT_DATABASE,
) -> DataFrame:
    """Run the raw, silver, gold and report stages on the CSV files in CSV_DIR, writing to LAKE.

    If interrupted, rerun the same command to resume at the first incomplete stage.
    """
    full_run.run_all(read_csv_lines(spark, csv_dir), lake, database)
    activity_df = spark.table(f"{database}.{ABNORMAL_ACTIVITY.name}")
    return activity_df.orderBy(*ABNORMAL_ACTIVITY.reading_order())


def land(spark: SparkSession, csv_dir: str, lake: str) -> DataFrame:
    """Land the CSV files in CSV_DIR unchanged under LAKE/raw."""
    return landing.land(read_csv_lines(spark, csv_dir), lake)


def quarantine(spark: SparkSession, raw: str, target: str) -> DataFrame:
    """Write malformed lines from the landed or plain CSV files in RAW to TARGET."""
    return parsing.quarantine(landing.read_raw_folders(spark, raw), target)


def append(
    spark: SparkSession, csv_dir: str, table: str, *, unit: str = "record"
) -> DataFrame:
    """Append the event files in CSV_DIR to the bronze TABLE, unless already ingested.

    Put deliveries that reuse file names in subdirectories named by date. Quoted fields may span
    lines, and nothing is appended if any record is malformed. For corrupt files, set UNIT to
    "line": files directly in CSV_DIR are read as one record per line, skipping malformed lines.
    """
    bronze = BronzeEvents(spark, table)
    if unit == "record":
        bronze.append_delivery(
            read_csv_records(spark, csv_dir, "sensor_events"), strict=True
        )
    elif unit == "line":
        bronze.append_delivery(read_csv_lines(spark, csv_dir))
    else:
        raise CommandError('UNIT must be "record" or "line"')
    return bronze.deliveries()


def export(spark: SparkSession, data_dir: str, target: str) -> None:
    """Export the raw events in DATA_DIR to TARGET/sensor_events as CSV files with headers."""
    export_events(read_raw(spark, data_dir, "sensor_events"), target)


def clean_files(
    spark: SparkSession, raw: str, silver: str, *, fallback: str | None = None
) -> DataFrame:
    """Build the tables in SILVER from the landed or plain CSV files in RAW.

    If RAW is unreachable or is missing an entity, the files in FALLBACK are read instead.
    """
    return build_silver_from_files(spark, raw, silver, fallback)


def clean_tables(spark: SparkSession, data_dir: str, silver: str) -> DataFrame:
    """Build the tables in SILVER from the typed raw tables in DATA_DIR."""
    return build_silver(spark, data_dir, silver)


def publish(
    spark: SparkSession, silver: str, *, database: str = catalog.DEFAULT_DATABASE
) -> None:
    """Register the tables in SILVER and the four gold views in the session's catalog."""
    catalog.publish(_require_silver_layer(spark, silver), database)


def report(spark: SparkSession, silver: str, target: str) -> DataFrame:
    """Write the dashboard's chart series from SILVER as JSON to TARGET/charts."""
    return refresh_report(spark, _require_silver_layer(spark, silver).location, target)


def extract(spark: SparkSession, silver: str, target: str) -> None:
    """Materialise the four gold views over SILVER as tables under TARGET for BI tools."""
    write_extract(_require_silver_layer(spark, silver), target)


def validate(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Split the raw events in DATA_DIR into accepted and quarantined rows under TARGET."""
    validated = ValidatedEvents(spark, target)
    validated.write(read_raw(spark, data_dir, "sensor_events"))
    return validated.rule_report()


def reconcile(
    spark: SparkSession, data_dir: str, silver: str, *, fills: str = "median"
) -> None:
    """Reconcile SILVER against the raw events in DATA_DIR and fail on any mismatch.

    FILLS is the expected imputation for missing battery readings: "median" after a full build,
    "none" after a streaming load, or "any" for a table written by several job types.
    """
    raw_df = read_raw(spark, data_dir, "sensor_events")
    layer = _require_silver_layer(spark, silver)
    report_df = reconciliation.reconcile(
        raw_df, layer.devices.read(), layer.events.read(), FillPolicy(fills)
    )
    if mismatched_dates := sorted(
        str(row.event_date) for row in report_df.filter("NOT reconciled").collect()
    ):
        raise CommandError(
            f"Silver differs from the raw events on {', '.join(mismatched_dates)}"
        )


def load_events(
    spark: SparkSession, data_dir: str, silver: str, *, through: str | None = None
) -> None:
    """Incrementally load new daily deliveries from DATA_DIR into the event table in SILVER.

    THROUGH is the last complete day (yyyy-MM-dd, default yesterday). Each day is loaded once.
    """
    job = IncrementalSilver(silver_with_registries(spark, data_dir, silver))
    job.load(read_raw(spark, data_dir, "sensor_events"), _resolve_end_date(through))


def load_counts(
    spark: SparkSession, data_dir: str, silver: str, *, through: str | None = None
) -> None:
    """Update the daily counts in SILVER/site_days with new daily deliveries from DATA_DIR.

    THROUGH is the last complete day (yyyy-MM-dd, default yesterday). Each day is applied once.
    """
    job = IncrementalDailyCounts(silver_with_registries(spark, data_dir, silver))
    job.load(read_raw(spark, data_dir, "sensor_events"), _resolve_end_date(through))


def merge_devices(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Upsert the registry updates in DATA_DIR into TABLE, seeded from the devices in DATA_DIR."""
    device_table = CurrentDevices(spark, table)
    device_table.start_from(clean_devices(read_raw(spark, data_dir, "devices")))
    device_table.upsert(
        standardise_devices(read_raw(spark, data_dir, "device_updates"))
    )
    return device_table.read()


def backfill(spark: SparkSession, data_dir: str, silver: str) -> None:
    """Backfill SILVER from the raw events in DATA_DIR, overwriting only dates with new events."""
    layer = silver_with_registries(spark, data_dir, silver)
    dated_events.backfill(read_raw(spark, data_dir, "sensor_events"), layer)


def compact(spark: SparkSession, silver: str) -> DataFrame:
    """Compact the small files in each date partition of the event table in SILVER."""
    events = _require_silver_layer(spark, silver).events
    pre_compaction_df = compaction.compact(events)
    return pre_compaction_df.join(
        compaction.count_files_by_date(events), "event_date"
    ).orderBy("event_date")


def restate(spark: SparkSession, data_dir: str, silver: str) -> DataFrame:
    """Apply the updates in DATA_DIR to the devices in SILVER and restate their event flags."""
    layer = _require_silver_layer(spark, silver)
    registry_dfs = (
        read_raw(spark, data_dir, name) for name in ("devices", "device_updates")
    )
    return restate_status(
        layer.events, store(layer.devices, current_devices(*registry_dfs))
    )


def expire(spark: SparkSession, silver: str, *, keep: str = "7") -> DataFrame:
    """Roll up all but the last KEEP days of events in SILVER into SILVER/device_archive.

    Files from expired partitions are retained in the event table's _expired directory.
    """
    tiered_events = TieredEvents(
        _require_silver_layer(spark, silver).events, f"{silver}/device_archive"
    )
    tiered_events.expire(int(keep))
    return tiered_events.site_days()


def repair(spark: SparkSession, source: str, target: str) -> None:
    """Create TARGET from the silver event files in SOURCE, cast to the declared schema."""
    repair_event_table(spark, source, target)


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> DataFrame | None:
    """Run the query NAME on the raw or silver tables in DATA_DIR.

    Show the first rows, or write the full result as Parquet to OUTPUT, which must not exist yet.
    """
    result_df = _find_query(name)(spark, data_dir)
    return result_df.write.parquet(output) if output else result_df


def stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    target: str,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Run the streaming query NAME on DATA_DIR, writing its tables and checkpoints under TARGET.

    By default it processes all available data and exits. With a trigger INTERVAL such as
    "1 minute", it runs until stopped.
    """
    return _find_query(name, "Streams")(spark, data_dir, StreamTarget(target, interval))


COMMANDS = (
    run,
    land,
    quarantine,
    append,
    export,
    clean_files,
    clean_tables,
    publish,
    report,
    extract,
    validate,
    reconcile,
    load_events,
    load_counts,
    merge_devices,
    backfill,
    compact,
    restate,
    expire,
    repair,
    query,
    stream,
)
