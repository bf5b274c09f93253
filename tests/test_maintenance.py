"""Tests for incremental loads, backfills and schema repair, including interruptions and reruns."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import day, lit

from sensorlake.crosscheck import build_query_sql
from sensorlake.plans.gold.catalog import scratch_database
from sensorlake.plans.maintenance.arrivals import filter_new_events
from sensorlake.plans.maintenance.backfill import backfill
from sensorlake.plans.maintenance.deliveries import DeliveryLedger
from sensorlake.plans.maintenance.incremental_gold import IncrementalDailyCounts
from sensorlake.plans.maintenance.incremental_silver import IncrementalSilver
from sensorlake.plans.maintenance.partitioning import write_hourly_partitions
from sensorlake.plans.maintenance.schema_repair import (
    RepairError,
    repair_event_table,
    repair_schema,
)
from sensorlake.plans.silver.events import parse_event_timestamps
from sensorlake.plans.silver.layer import SilverLayer
from sensorlake.schemas import BIGINT, DATE, INT, TIMESTAMP_NTZ, schema
from sensorlake.sources.raw import read_raw
from sensorlake.sources.tables import Table
from tests.building import START, at, build_clean_events, list_data_files, event, raw
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.stopping import stopped_at


@pytest.fixture
def silver(spark, tmp_path):
    return SilverLayer(spark, str(tmp_path))


@pytest.mark.parametrize("max_strays", [0, 2, 100], ids=["by date", "mixed", "by id"])
def test_resent_events_are_deduplicated_on_dense_and_sparse_dates(
    spark, silver, max_strays
):
    old_event = event(at(days=0))
    recent_event = event(at(days=9))
    new_event = event(at(days=9))
    existing_df = backfill(
        raw(spark, "sensor_events", [old_event, event(at(days=0)), recent_event]),
        silver,
    )
    incoming_df = parse_event_timestamps(
        raw(spark, "sensor_events", [old_event, recent_event, new_event])
    )
    result_df = filter_new_events(incoming_df, existing_df, max_strays)
    assert [row.event_id for row in result_df.collect()] == [new_event["event_id"]]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (IncrementalSilver, "incrementally_loaded_events"),
        (IncrementalDailyCounts, "incremental_daily_counts"),
    ],
)
def test_incremental_load_result_is_independent_of_batching_and_interruptions(
    spark, awkward_dir, tmp_path, silver, job, expected
):
    events_df = read_raw(spark, awkward_dir, "sensor_events")
    loader = job(silver)
    assert loader.load(events_df, through=date(2025, 3, 1)) == [
        date(2025, 2, 28),
        date(2025, 3, 1),
    ]
    with stopped_at(DeliveryLedger, "record"):
        loader.load(events_df, through=date(2025, 3, 9))
    assert loader.load(events_df, through=date(2025, 3, 2)) == [date(2025, 3, 2)]
    loader.load(events_df)
    files_before = list_data_files(tmp_path)
    assert loader.load(events_df) == []
    assert list_data_files(tmp_path) == files_before
    assert_matches_sql(
        loader.read(), build_query_sql("plans.maintenance", expected), awkward_dir
    )


def test_late_events_update_only_affected_site_days(spark, tmp_path, silver):
    daily_counts = IncrementalDailyCounts(silver)
    resent_event = event(at(days=1))
    on_time_events = [event(START), event(START, site_id="SITE_2"), resent_event]
    daily_counts.load(raw(spark, "sensor_events", on_time_events))
    second_day_files = list_data_files(tmp_path / "site_days" / "date=2025-03-02")

    late_events = [
        row | {"received_at": at(days=3)} for row in (event(START), resent_event)
    ]
    daily_counts.load(raw(spark, "sensor_events", on_time_events + late_events))

    assert (
        list_data_files(tmp_path / "site_days" / "date=2025-03-02") == second_day_files
    )
    columns = (
        day("date"),
        "site_id",
        "total_events",
        "delivery_count",
        day("last_changed"),
    )
    expected = [(1, "SITE_1", 2, 2, 4), (1, "SITE_2", 1, 1, 1), (2, "SITE_1", 1, 1, 2)]
    assert_same_rows(daily_counts.read().select(*columns), expected)


def test_backfill_overwrites_only_partitions_with_new_events(spark, silver):
    location = silver.events.location
    dirty_values = {
        "temperature_c": 655.35,
        "signal_strength": 999.0,
        "alert_type": "OFFLINE",
    }
    first = event(at(days=0), **dirty_values)
    second = event(at(days=1), **dirty_values)
    backfill(raw(spark, "sensor_events", [first, second]), silver)
    first_day_files = list_data_files(f"{location}/event_date=2025-03-01")

    # The two versions of the second event differ only in a value that cleaning replaces.
    late_df = raw(
        spark, "sensor_events", [first, second, second | {"signal_strength": -999.0}]
    )
    with stopped_at(Table, "replace_partitions"):
        backfill(late_df, silver)
    result_df = backfill(late_df, silver)

    assert_same_rows(result_df.groupBy(day("event_date")).count(), [(1, 1), (2, 2)])
    assert list_data_files(f"{location}/event_date=2025-03-01") == first_day_files
    files_before = list_data_files(location)
    backfill(late_df, silver)
    assert list_data_files(location) == files_before


def test_date_filter_prunes_partitions_and_rerun_drops_stale_partitions(
    spark, tmp_path
):
    database = scratch_database()

    def write_events(*hours):
        events_df = build_clean_events(spark, [event(at(hours=hour)) for hour in hours])
        flagged_df = events_df.withColumn("device_is_inactive", lit(False))
        return write_hourly_partitions(flagged_df, str(tmp_path), database)

    write_events(5)
    partitioned_df = write_events(0, 23, 24)
    assert spark.sql(f"SHOW PARTITIONS {database}.silver_sensor_events").count() == 3
    (pruned_file,) = tmp_path.rglob("event_date=2025-03-02/*/*.parquet")
    pruned_file.write_text("made unreadable for the test")
    assert partitioned_df.filter("event_date = '2025-03-01'").count() == 2


def write_files(directory, **files):
    directory.mkdir()
    for name, row in files.items():
        pq.write_table(pa.Table.from_pylist([row]), directory / f"{name} file.parquet")
    return str(directory)


def test_schema_repair_rewrites_mismatched_files_to_target_schema(spark, tmp_path):
    target_schema = schema(event_ts=TIMESTAMP_NTZ, event_date=DATE, event_hour=INT)
    valid_fields = {"event_ts": at(hours=7), "event_date": START.date()}
    source = write_files(
        tmp_path / "mixed",
        old={"event_ts": at(hours=5), "event_date": "2025-03-01"},
        new=valid_fields | {"event_hour": pa.scalar(7, pa.int32())},
    )
    files_before = list_data_files(source)
    target = tmp_path / "100% repaired+"
    repaired_df = repair_event_table(spark, source, str(target), target_schema)
    expected = [
        (at(hours=5), START.date(), 5, True),
        (at(hours=7), START.date(), 7, False),
    ]
    assert sorted(to_tuples(repaired_df)) == expected
    assert list_data_files(source) == files_before
    valid_file_bytes = (tmp_path / "mixed" / "new file.parquet").read_bytes()
    assert valid_file_bytes in [path.read_bytes() for path in target.glob("*.parquet")]


def test_schema_repair_preserves_partitions_and_flags_only_mismatched_files(
    spark, tmp_path, silver
):
    existing_df = backfill(
        raw(spark, "sensor_events", [event(at(days=n)) for n in range(3)]), silver
    )
    unchanged_df = repair_event_table(
        spark, silver.events.location, f"{tmp_path}/healthy"
    )
    assert_same_rows(unchanged_df, existing_df.withColumn("repaired", lit(False)))

    old_schema_df = existing_df.filter("event_date = '2025-03-02'").drop(
        "event_hour", "_as_sent"
    )
    old_schema_df.write.parquet(silver.events.location, "append", ["event_date"])
    target_silver = SilverLayer(spark, f"{tmp_path}/renewed")
    repaired_df = repair_event_table(
        spark, silver.events.location, target_silver.events.location
    )
    result_df = repaired_df.select(day("event_date"), "event_hour", "repaired")
    assert_same_rows(
        result_df, [(1, 0, False), (2, 0, False), (2, 0, True), (3, 0, False)]
    )
    assert (
        target_silver.open_for_events().partition_values()
        == silver.events.partition_values()
    )


def test_schema_repair_rejects_invalid_casts_missing_columns_and_overlapping_paths(
    spark, tmp_path
):
    source = write_files(tmp_path / "mixed", old={"n": "many"})
    with pytest.raises(PySparkException, match="is no bigint"):
        repair_schema(spark, source, f"{tmp_path}/first", schema(n=BIGINT))
    with pytest.raises(RepairError, match="lack total"):
        repair_schema(spark, source, f"{tmp_path}/second", schema(total=BIGINT))
    for overlapping_path in (f"file:{source}/", f"{source}/inside", str(tmp_path)):
        with pytest.raises(RepairError, match="location of its own"):
            repair_schema(spark, source, overlapping_path, schema(n=BIGINT))
