"""Tests for landing, parsing and appending CSV deliveries. The malformed lines are synthetic."""

import logging

import pytest

from sensorlake.plans.bronze import event_table, landing, parsing
from sensorlake.sources.raw import read_raw
from tests.building import (
    HEADERS,
    list_data_files,
    make_csv_line_rows,
    delivery,
    event,
    raw,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.stopping import stopped_at

VALID_LINE = "EVT_1,2025-03-01 00:00:00,DEV_1,SITE_2,1.5,NA,-3e1,TRUE,"


def test_landing_is_idempotent_and_preserves_lines(spark, awkward_dir, tmp_path):
    lines_df = read_raw(spark, awkward_dir, "csv_lines")
    first_manifest = to_tuples(landing.land(lines_df, str(tmp_path)))
    assert_same_rows(landing.land(lines_df, str(tmp_path)), first_manifest)
    landed_df = landing.read_landed_lines(spark, f"{tmp_path}/raw").select(
        *lines_df.columns
    )
    assert_same_rows(landed_df, lines_df.filter("entity <> 'weather'"))
    assert {entity_dir.name for entity_dir in (tmp_path / "raw").iterdir()} == set(
        HEADERS
    )


def test_later_delivery_overwrites_only_files_with_same_name(spark, tmp_path):
    def land_device_files(*files):
        lines = delivery() + make_csv_line_rows(*(("devices", *file) for file in files))
        manifest_df = landing.land(raw(spark, "csv_lines", lines), str(tmp_path))
        return {
            row.file_name for row in manifest_df.filter("entity = 'devices'").collect()
        }

    land_device_files(("monday", ["m"]), ("tuesday", ["wrong", "too long"]))
    assert land_device_files(("tuesday", ["t"]), ("friday", ["f"])) == {
        "devices.csv",
        "tuesday",
        "friday",
    }
    landed_df = landing.read_landed_lines(spark, f"{tmp_path}/raw").filter(
        "file_name LIKE '%day'"
    )
    expected = [("monday", "m", 1), ("tuesday", "t", 1), ("friday", "f", 2)]
    assert_same_rows(landed_df.select("file_name", "line", "landing"), expected)


def test_landing_writes_nothing_when_entity_is_missing(spark, tmp_path):
    lines = [line for line in delivery() if line["entity"] != "sensor_events"]
    with pytest.raises(landing.MissingEntityError, match="sensor_events"):
        landing.land(raw(spark, "csv_lines", lines), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_lines_are_parsed_or_quarantined_with_first_error(spark, tmp_path, caplog):
    malformed_lines = {
        "bad_quoting": '"open,1',
        "field_count": VALID_LINE.replace("1.5", "warm") + ",",
        "bad_value": VALID_LINE.replace("1.5", "warm"),
    }
    lines_df = raw(
        spark,
        "csv_lines",
        delivery(sensor_events=["", VALID_LINE, *malformed_lines.values()]),
    )
    with caplog.at_level(logging.INFO, "sensorlake"):
        parsed_df = parsing.read_entity(lines_df, "sensor_events")
    assert [row[5:] for row in to_tuples(parsed_df)] == [(1.5, None, -30.0, True, None)]
    assert "read 1 rows, left out 3 lines" in caplog.text
    parsing.quarantine(lines_df, str(tmp_path))
    quarantined_df = parsing.quarantine(lines_df, str(tmp_path))
    assert_same_rows(quarantined_df.select("reason", "line"), malformed_lines.items())


def test_entity_without_files_returns_no_rows(spark):
    assert parsing.read_entity(raw(spark, "csv_lines", []), "devices").isEmpty()


def test_header_drift_reports_missing_extra_and_reordered_columns(spark):
    header = 'city,"site_id",Region,city,site_category'
    lines_df = raw(
        spark, "csv_lines", make_csv_line_rows(("site_master", "f", [header, "", "x"]))
    )
    expected = (
        "site_master",
        "f",
        ["site_name", "region"],
        ["Region", "city"],
        True,
        1,
    )
    assert to_tuples(parsing.header_drift(lines_df)) == [expected]


def test_file_is_appended_exactly_once_across_crashes_and_reruns(spark, tmp_path):
    bronze = event_table.BronzeEvents(spark, str(tmp_path))
    bronze.append(raw(spark, "sensor_events", [event()] * 2))
    first_file = delivery(sensor_events=[VALID_LINE, VALID_LINE, "broken"])
    second_file = make_csv_line_rows(
        ("sensor_events", "later", [HEADERS["sensor_events"], VALID_LINE])
    )

    with stopped_at(event_table, "write_note"):
        bronze.append_delivery(raw(spark, "csv_lines", first_file))
    assert bronze.read().count() == 2
    bronze.append_delivery(raw(spark, "csv_lines", first_file))
    bronze.append_delivery(raw(spark, "csv_lines", first_file + second_file))
    files_before_rerun = list_data_files(tmp_path)
    bronze.append_delivery(raw(spark, "csv_lines", second_file))

    assert list_data_files(tmp_path) == files_before_rerun
    expected = [("SITE_1", 2, 0, 2), ("SITE_2", 0, 3, 3)]
    assert_same_rows(event_table.count_rows_by_site(bronze.read()), expected)
