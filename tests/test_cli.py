"""End-to-end CLI tests, from raw CSV files to reports. The input files are synthetic."""

import re
from pathlib import Path

import pytest

from sensorlake import catalogue
from sensorlake.cli import main
from sensorlake.plans.gold.catalog import scratch_database
from tests.building import (
    HEADERS,
    add_file,
    at,
    list_data_files,
    event,
    update,
    write_tables,
)


@pytest.fixture
def sensorlake(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""

    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_command_and_docs_describe_every_query(sensorlake):
    listed = {
        line.split()[0]
        for line in sensorlake("list").splitlines()
        if line.endswith(".")
    }
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = set(re.findall(r"^\| `(\w+)`", documentation, re.MULTILINE))
    assert listed == documented == set(catalogue.queries())


def test_run_ingests_csv_into_lake_for_downstream_commands(spark, sensorlake, tmp_path):
    event_line = "EVT_1,2025-03-01 08:00:00,DEV_1,SITE_1,21.5,,-60,True,Offline"
    lines_by_entity = {
        "site_master": ['SITE_1,"Hub, East",town,north,office'],
        "devices": ["DEV_1,SITE_1,camera,2024-01-31,v1,active"],
        "sensor_events": [event_line, event_line, "cut short"],
    }
    for entity, lines in lines_by_entity.items():
        (tmp_path / f"{entity}.csv").write_text("\n".join([HEADERS[entity], *lines]))
    lake_dir = tmp_path / "lake"

    assert "Hub, East" in sensorlake(
        "run", tmp_path, lake_dir, "--database", scratch_database()
    )
    assert "field_count" in sensorlake(
        "quarantine", lake_dir / "raw", lake_dir / "quarantine"
    )
    assert "DEV_1 (camera)" in sensorlake(
        "query", "dashboard_top_devices", lake_dir / "silver"
    )
    sensorlake(
        "query",
        "dashboard_kpi_cards",
        lake_dir / "silver",
        "--output",
        tmp_path / "cards",
    )
    assert spark.read.parquet(f"{tmp_path}/cards").first().total_events == 1


def test_reconcile_fails_when_silver_is_stale(sensorlake, tmp_path):
    data_dir = write_tables(tmp_path, sensor_events=[event()])
    silver_dir = tmp_path / "silver"
    assert "rows_out" in sensorlake("clean-tables", data_dir, silver_dir)
    sensorlake("reconcile", data_dir, silver_dir)
    add_file(data_dir, "sensor_events", [event(at(days=1))])
    with pytest.raises(SystemExit, match=r"on 2025-03-02$"):
        sensorlake("reconcile", data_dir, silver_dir)


def test_loads_and_streams_write_tables_under_target_dir(sensorlake, tmp_path):
    data_dir = write_tables(tmp_path, sensor_events=[event(), event(at(days=1))])
    sensorlake("load-counts", data_dir, tmp_path / "counts", "--through", "2025-03-01")
    assert len(list_data_files(tmp_path / "counts" / "site_days")) == 1
    stream_dir = tmp_path / "live"
    assert "DEV_1" in sensorlake(
        "stream", "stream_device_alert_totals", data_dir, stream_dir
    )
    assert list_data_files(stream_dir / "device_alert_totals")


def test_exported_csv_can_be_appended_to_bronze(spark, sensorlake, tmp_path):
    data_dir = write_tables(
        tmp_path, sensor_events=[event(), event(alert_type='a "b",\r\nc')]
    )
    sensorlake("export", data_dir, tmp_path / "csv")
    sensorlake("append", tmp_path / "csv", tmp_path / "bronze")
    bronze_df = spark.read.parquet(f"{tmp_path}/bronze")
    assert {row.alert_type for row in bronze_df.collect()} == {None, 'a "b",\r\nc'}


def test_append_requires_dated_dir_for_reused_name_and_line_mode_for_malformed_csv(
    sensorlake, tmp_path
):
    def write_delivery(subdir, *lines):
        (tmp_path / subdir).mkdir(parents=True)
        text = "\n".join([HEADERS["sensor_events"], *lines])
        (tmp_path / subdir / "sensor_events.csv").write_text(text)
        return tmp_path / subdir.split("/")[0], tmp_path / "bronze"

    sensorlake("append", *write_delivery("first", "EVT_1,,,,,,,,"))
    with pytest.raises(SystemExit, match="loaded before with other content"):
        sensorlake("append", *write_delivery("second", "EVT_2,,,,,,,,"))
    write_delivery("daily/2025-03-01", "EVT_2,,,,,,,,")
    daily_args = write_delivery("daily/2025-03-02", "EVT_2,,,,,,,,", "EVT_3,,,,,,,,")
    sensorlake("append", *daily_args)
    assert re.search(r"2025-03-02\| +1\| +2\| +0", sensorlake("append", *daily_args))

    malformed_dir, _ = write_delivery("damaged", '"open', "EVT_4,,,,,,,,")
    with pytest.raises(SystemExit, match="1 unreadable"):
        sensorlake("append", malformed_dir, tmp_path / "other")
    assert re.search(
        r"1\| +1\| +1",
        sensorlake("append", malformed_dir, tmp_path / "other", "--unit", "line"),
    )


def test_writers_and_maintenance_jobs_share_one_silver_layer(sensorlake, tmp_path):
    updates = [update(at(days=1), status="inactive")]
    data_dir = write_tables(tmp_path, device_updates=updates)
    silver_dir = tmp_path / "silver"
    write_commands = [["load-events"], ["stream", "stream_silver_events"], ["backfill"]]
    for day, command in enumerate(write_commands):
        add_file(data_dir, "sensor_events", [event(at(days=0)), event(at(days=day))])
        sensorlake(*command, data_dir, silver_dir)
    sensorlake("reconcile", data_dir, silver_dir)
    assert "files_before" in sensorlake("compact", silver_dir)
    assert "newly_flagged" in sensorlake("restate", data_dir, silver_dir)
    sensorlake("reconcile", data_dir, silver_dir)
    assert "archive" in sensorlake("expire", silver_dir, "--keep", "1")
    assert re.search(
        r"\n\| +1\|", sensorlake("query", "dashboard_kpi_cards", silver_dir)
    )


def test_merge_devices_upserts_into_device_table(sensorlake, tmp_path):
    data_dir = write_tables(tmp_path, device_updates=[update(at(days=1))])
    assert "inserted" in sensorlake("merge-devices", data_dir, tmp_path / "current")


def test_user_errors_exit_with_clear_message(sensorlake, tmp_path):
    with pytest.raises(SystemExit, match="Unknown name 'silver_sites'"):
        sensorlake("stream", "silver_sites", tmp_path, tmp_path / "live")
    with pytest.raises(
        SystemExit, match="no file for: site_master, devices, sensor_events"
    ):
        sensorlake("land", tmp_path, tmp_path / "lake")
    with pytest.raises(SystemExit, match="no complete silver layer"):
        sensorlake("report", tmp_path, tmp_path / "report")
