"""Replay a feed into one published silver table, using each type of writer in sequence."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from sensorlake.functions.columns import is_one_of
from sensorlake.operators.reshape import union_with_label
from sensorlake.plans.dashboard.report import refresh_report
from sensorlake.plans.gold.catalog import publish
from sensorlake.plans.gold.views import SITE_DAILY_KPIS
from sensorlake.plans.maintenance.backfill import backfill
from sensorlake.plans.maintenance.incremental_silver import IncrementalSilver
from sensorlake.plans.silver.events import parse_event_timestamps
from sensorlake.plans.silver.layer import SilverLayer, write_silver
from sensorlake.sources.filesystem import exists
from sensorlake.sources.raw import read_raw_entities, stream_raw
from sensorlake.sources.scratch import materialise
from sensorlake.streaming.feeds import start_silver_events
from sensorlake.streaming.runner import StreamTarget


def _refresh_daily_view(
    snapshot: DataFrame, daily: DataFrame, changed_files: set[str]
) -> DataFrame:
    """Refresh a daily view snapshot, given the event files added or removed since it was taken.

    Each date's rows depend only on that date's events, so only changed partitions are reread.
    """
    partitions = {path.split("/")[-2] for path in changed_files}
    dates = (
        date.fromisoformat(partition.removeprefix("event_date="))
        for partition in partitions
    )
    has_changed = is_one_of("date", dates)
    return daily.filter(has_changed).unionByName(snapshot.filter(~has_changed))


def run_maintenance(
    spark: SparkSession, data_dir: str, lake: str, database: str
) -> DataFrame:
    """Build silver from historical rows, then add newer ones by daily loads, stream and backfill.

    Rows are assigned to stages by how many days before the latest event date they were received:
    more than six for the build, three to six for the daily loads and zero to two for the stream.
    Rows received after that date are backfilled. The tables are published once, and the report is
    written at the end.

    Returns a snapshot of the published daily view after each ``stage``. Each snapshot also marks
    its stage as completed, so the job can resume after an interruption. All stages are idempotent.
    """
    raw = read_raw_entities(spark, data_dir)
    silver = SilverLayer(spark, f"{lake}/silver")
    events = raw["sensor_events"]
    latest_day = (
        parse_event_timestamps(events)
        .agg(unix_date(F.max("event_ts").cast("date")))
        .first()[0]
    )
    age_days = lit(latest_day) - unix_date(col("received_at").cast("date"))

    def run_initial_load() -> None:
        write_silver(raw | {"sensor_events": events.filter(age_days > 6)}, silver)
        publish(silver, database)

    # Daily loads and backfills scan their input repeatedly, so materialise it to read the feed once.
    def run_daily_loads() -> None:
        IncrementalSilver(silver).load(
            materialise(events.filter(age_days.between(3, 6)), "daily-rows")
        )

    def run_backfill() -> None:
        backfill(materialise(events.filter(age_days < 0), "late-rows"), silver)

    def run_stream() -> None:
        event_stream = stream_raw(spark, data_dir, "sensor_events").filter(
            age_days.between(0, 2)
        )
        start_silver_events(event_stream, silver, StreamTarget(f"{lake}/stream")).wait()

    stages: dict[str, Callable[[], object]] = {
        "build": run_initial_load,
        "incremental": run_daily_loads,
        "stream": run_stream,
        "backfill": run_backfill,
    }
    silver.events.require_schema()
    if silver.is_built():
        # Without a metastore, catalog entries don't persist across sessions.
        publish(silver, database)
    snapshots = {}
    previous_stage = None
    previous_files = set()
    for name, run_stage in stages.items():
        snapshot_path = f"{lake}/daily_view_after/{name}"
        if not exists(spark, f"{snapshot_path}/_SUCCESS"):
            run_stage()
            daily = spark.table(f"{database}.{SITE_DAILY_KPIS.name}")
            files = set(daily.inputFiles())
            # Only reuse snapshots from this run, since the table may have changed between runs.
            if previous_stage:
                daily = _refresh_daily_view(
                    snapshots[previous_stage], daily, files ^ previous_files
                )
            daily.write.parquet(snapshot_path, "overwrite")
            previous_stage, previous_files = name, files
        snapshots[name] = spark.read.parquet(snapshot_path)
    refresh_report(spark, silver.location, f"{lake}/report")
    return union_with_label("stage", snapshots)
