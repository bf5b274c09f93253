"""Tests for event table maintenance: sequential writers, compaction, restatement and retention."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from sensorlake.crosscheck import build_query_sql
from sensorlake.plans.gold import catalog
from sensorlake.plans.maintenance import upkeep
from sensorlake.plans.maintenance.backfill import backfill
from sensorlake.plans.maintenance.compaction import (
    CompactionError,
    compact,
    count_files_by_date,
)
from sensorlake.plans.maintenance.deliveries import DeliveryLedger
from sensorlake.plans.maintenance.incremental_silver import IncrementalSilver
from sensorlake.plans.maintenance.restatement import restate_status
from sensorlake.plans.maintenance.retention import TieredEvents
from sensorlake.plans.maintenance.upkeep import run_maintenance
from sensorlake.plans.silver.layer import BY_DATE, SilverLayer
from sensorlake.plans.silver.registries import clean_devices
from sensorlake.schemas import SILVER_EVENTS
from sensorlake.sources import tables
from sensorlake.sources.raw import stream_raw
from sensorlake.sources.tables import SchemaMismatchError, Table
from sensorlake.streaming.feeds import start_silver_events
from sensorlake.streaming.runner import StreamTarget
from tests.building import (
    at,
    list_data_files,
    make_device,
    event,
    raw,
    make_silver_event,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.counting import with_row_counter
from tests.stopping import stopped_at


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/silver_sensor_events", SILVER_EVENTS, BY_DATE)


def add(table, *rows):
    table.append(raw(table.spark, "stored_events", list(rows)))


def list_partition_files(table, day):
    return list_data_files(f"{table.location}/event_date=2025-03-{day:02}")


def test_writers_resume_after_interruptions_without_losing_or_duplicating_events(
    spark, awkward_dir, tmp_path
):
    job_args = (spark, awkward_dir, str(tmp_path), catalog.scratch_database())
    with stopped_at(DeliveryLedger, "record"):
        run_maintenance(*job_args)
    first_day_files = list_data_files(
        tmp_path / "silver" / "silver_sensor_events" / "event_date=2025-03-01"
    )
    with stopped_at(
        Table, "replace_partitions", lambda table, _: table.partition_by == BY_DATE
    ):
        run_maintenance(*job_args)
    views = run_maintenance(*job_args).drop(
        "region", "site_category", "avg_battery_pct"
    )
    assert_matches_sql(
        views, build_query_sql("plans.maintenance", "daily_view_by_stage"), awkward_dir
    )
    assert (
        list_partition_files(SilverLayer(spark, f"{tmp_path}/silver").events, 1)
        == first_day_files
    )
    assert list((tmp_path / "report" / "charts").glob("*.json"))


def test_later_stages_scan_feed_once_and_read_only_changed_partitions(spark, tmp_path):
    # Synthetic rows with duplicates, a shared ID, null keys and an invalid timestamp.
    # The row for the streaming stage is a resent event.
    resent = event(at(days=5))
    null_key_event = event(at(days=2), site_id=None, device_id=None)
    feed = [
        *(
            null_key_event,
            null_key_event,
            event(at(days=1)),
            resent,
            resent | {"battery_pct": None},
        ),
        event(at(days=1), received_at=at(days=5), site_id=None),
        event(at(days=5), event_ts=None),
        *(resent | {"received_at": at(days=day)} for day in (9, 11)),
        *(event(at(days=day), received_at=at(days=11)) for day in (1, 10)),
        event(at(days=11), event_ts="0001-01-01 00:00:00"),
    ]
    data_dir = write_tables(tmp_path / "raw", sensor_events=feed)
    entities = upkeep.read_raw_entities(spark, data_dir)
    entities["sensor_events"], rows_read = with_row_counter(entities["sensor_events"])

    def corrupt_completed_partition(silver):
        (file,) = tmp_path.glob(
            "silver/silver_sensor_events/event_date=2025-03-03/*.parquet"
        )
        file.write_text("made unreadable for the test")
        return IncrementalSilver(silver)

    with (
        patch.object(upkeep, "read_raw_entities", return_value=entities),
        patch.object(upkeep, "IncrementalSilver", corrupt_completed_partition),
        patch.object(upkeep, "refresh_report"),
    ):
        views = run_maintenance(
            spark, data_dir, str(tmp_path), catalog.scratch_database()
        )
    views = views.drop("region", "site_category", "avg_battery_pct")
    assert_matches_sql(
        views, build_query_sql("plans.maintenance", "daily_view_by_stage"), data_dir
    )
    # Five scans: one for the latest date, two for the build, one for the loads, one for the backfill.
    assert rows_read.value == 5 * len(feed)


def test_writers_reject_schema_mismatch_without_modifying_table(
    spark, empty_dir, tmp_path, table
):
    add(table, make_silver_event())
    silver = SilverLayer(spark, str(tmp_path))
    files = list_data_files(tmp_path)
    events = raw(spark, "sensor_events", [event()])
    stream = stream_raw(spark, empty_dir, "sensor_events")
    writers = [
        lambda: backfill(events, silver),
        lambda: IncrementalSilver(silver).load(events),
        lambda: start_silver_events(stream, silver, StreamTarget(str(tmp_path))),
        lambda: compact(silver.events),
    ]
    for write in writers:
        with pytest.raises(SchemaMismatchError, match="_as_sent"):
            write()
    assert list_data_files(tmp_path) == files


def test_compaction_recovers_from_interruption_and_skips_compacted_partitions(table):
    duplicate_event = make_silver_event(at(days=0), battery_pct=float("nan"))
    add(table, make_silver_event(at(days=1)))
    for _ in range(3):
        add(table, *[duplicate_event] * 10)
    rows = to_tuples(table.read())
    second_day_files = list_partition_files(table, 2)

    with stopped_at(Table, "replace_partitions"):
        compact(table, rows_per_file=20)
    compact(table, rows_per_file=20)
    assert_same_rows(table.read(), rows)
    assert (
        len(list_partition_files(table, 1)) <= 2
        and list_partition_files(table, 2) == second_day_files
    )

    compact(table)
    files = list_data_files(table.location)
    assert to_tuples(count_files_by_date(table).select("files").distinct()) == [(1,)]
    compact(table)
    assert list_data_files(table.location) == files


def test_compaction_keeps_original_files_if_compacted_rows_differ(table):
    add(table, make_silver_event())
    add(table, make_silver_event())
    files = list_partition_files(table, 1)
    overwrite = Table.overwrite
    lossy_overwrite = patch.object(
        Table, "overwrite", lambda self, df: overwrite(self, df.limit(1))
    )
    with lossy_overwrite, pytest.raises(CompactionError):
        compact(table)
    table.recover()
    assert list_partition_files(table, 1) == files


def test_restatement_rewrites_only_partitions_with_incorrect_flags(spark, table):
    devices = clean_devices(
        raw(spark, "devices", [make_device("ON"), make_device("OFF", status=None)])
    )
    flags = [
        ("OFF", False),
        ("OFF", None),
        ("OFF", True),
        ("ON", True),
        (None, None),
        ("NEW", False),
    ]
    add(
        table,
        *(
            make_silver_event(device_id=device_id, device_is_inactive=flag)
            for device_id, flag in flags
        ),
    )
    add(table, make_silver_event(at(days=1), device_id="ON"))
    second_day_files = list_partition_files(table, 2)

    report = (
        restate_status(table, devices)
        .orderBy("event_date")
        .drop("event_date", "site_id")
    )
    assert to_tuples(report) == [(6, 3, 2, 2), (1, 0, 0, 0)]
    assert list_partition_files(table, 2) == second_day_files
    files = list_data_files(table.location)
    assert (
        restate_status(table, devices)
        .filter("newly_flagged + newly_cleared > 0")
        .isEmpty()
    )
    assert list_data_files(table.location) == files

    with stopped_at(Table, "replace_partitions"):
        restate_status(table, devices.limit(0))
    restate_status(table, devices.limit(0))
    assert to_tuples(table.read().groupBy("device_is_inactive").count()) == [(False, 7)]


def test_retention_recovers_from_interruption_and_archives_late_rows(
    spark, tmp_path, table
):
    tiers = TieredEvents(table, f"{tmp_path}/archive")
    table_name = f"{catalog.scratch_database()}_events"
    add(
        table,
        *(make_silver_event(at(days=day), battery_pct=10.0) for day in (0, 0, 1, 2, 8)),
    )
    table.register(table_name)
    oldest_files = list_partition_files(table, 1)
    retained_files = list_partition_files(table, 3)

    with stopped_at(tables, "move", lambda _, source, __: source.endswith("03-02")):
        tiers.expire()
    add(
        table,
        make_silver_event(at(days=0), battery_pct=40.0),
        make_silver_event(at(days=1), battery_pct=None),
    )
    assert tiers.expire() == [date(2025, 3, 1), date(2025, 3, 2)]

    actual = tiers.site_days().select(
        F.day("event_date"), "tier", "rows_held", "total_events", "avg_battery_pct"
    )
    archived = [(1, "archive", 1, 3, 20.0), (2, "archive", 1, 2, 10.0)]
    assert_same_rows(
        actual, [*archived, (3, "detail", 1, 1, 10.0), (9, "detail", 1, 1, 10.0)]
    )
    assert (
        spark.table(table_name).count() == 2
        and list_partition_files(table, 3) == retained_files
    )
    assert (
        list_data_files(f"{table.location}/_expired/0/event_date=2025-03-01")
        == oldest_files
    )
    files = list_data_files(tmp_path)
    assert tiers.expire() == [] and list_data_files(tmp_path) == files
