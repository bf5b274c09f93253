"""Tests for tables, CSV files and scratch storage. All file contents are synthetic."""

import math
import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from sensorlake.schemas import EVENT, INT, STRING, schema
from sensorlake.sources.csv_files import read_csv, read_csv_lines, write_csv
from sensorlake.sources.csv_records import OpenQuoteError, read_csv_records
from sensorlake.sources.scratch import materialise, scratch_location
from sensorlake.sources.snapshots import LoggedTable, SnapshotTable, latest_by
from sensorlake.sources.tables import SchemaMismatchError, Table
from tests.building import HEADERS, list_data_files, event, create_df, raw
from tests.comparing import assert_same_rows, to_tuples
from tests.stopping import stopped_at

TEST_SCHEMA = schema(key=STRING, value=INT, part=INT)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(
        spark, "key string, value int, part int", list(values)
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    partitioned_table = Table(spark, str(tmp_path), TEST_SCHEMA, ("part",))
    partitioned_table.overwrite(rows(("a", 1, 1), (None, 2, 1), ("c", 3, 2)))
    return partitioned_table


def test_upsert_rewrites_only_affected_partitions(table, rows, tmp_path):
    unaffected_files = list_data_files(tmp_path / "part=2")
    table.upsert(rows((None, 20, 1), ("d", 4, 3)), ["key"])
    assert_same_rows(
        table.read(), [("a", 1, 1), (None, 20, 1), ("c", 3, 2), ("d", 4, 3)]
    )
    assert list_data_files(tmp_path / "part=2") == unaffected_files


def test_next_upsert_recovers_partition_lost_by_interrupted_upsert(table, rows):
    with stopped_at(Table, "replace_partitions"):
        table.upsert(rows(("a", 10, 1)), ["key"])
    Table(table.spark, f"{table.location}/part=1", TEST_SCHEMA).overwrite(rows())
    table.upsert(rows(("c", 30, 2)), ["key"])
    assert_same_rows(table.read(), [("a", 10, 1), (None, 2, 1), ("c", 30, 2)])


def test_overwrite_removes_all_old_partitions(table, rows):
    table.overwrite(rows(("z", 9, 9)))
    assert to_tuples(table.read()) == [("z", 9, 9)]


def test_failed_publish_keeps_previous_snapshot(spark, tmp_path, rows):
    snapshots = SnapshotTable(spark, str(tmp_path), TEST_SCHEMA)
    assert snapshots.read().isEmpty()
    snapshots.publish(rows(("a", 1, 0)))
    snapshots.publish(snapshots.read().withColumn("value", col("value") + 1))
    with pytest.raises(PySparkException, match="made to fail"):
        snapshots.publish(
            snapshots.read().withColumn("value", raise_error("made to fail"))
        )
    assert to_tuples(snapshots.read()) == [("a", 2, 0)]
    snapshots.publish(snapshots.read().withColumn("value", col("value") + 1))
    assert to_tuples(snapshots.read()) == [("a", 3, 0)]


def test_append_ignores_temporary_files_from_killed_write(table, rows, tmp_path):
    committed_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202503010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "part=2", committed_task_dir / "part=9")
    table.append(rows(("d", 4, 3)))
    assert table.partition_values() == ["1", "2", "3"]


def test_mismatched_partition_columns_are_rejected(table):
    table.require_schema()
    with pytest.raises(SchemaMismatchError, match="not split by"):
        replace(table, partition_by=("value",)).require_schema()


def test_logged_table_writes_only_changes_until_compaction(spark, tmp_path, rows):
    table = LoggedTable(
        spark, str(tmp_path), TEST_SCHEMA, latest_by("key"), max_changes=2
    )
    table.publish(rows(("a", 0, 0), ("b", 0, 0)))
    snapshot_files = list_data_files(tmp_path)
    for value in (5, 4, 3, 2, 1):
        table.apply(rows(("a", value, 0)))
        assert_same_rows(table.read(), [("a", value, 0), ("b", 0, 0)])
        assert (snapshot_files <= list_data_files(tmp_path)) == (value > 2)
    assert table.version() == 6


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_read_across_file_splits(new_session, tmp_path, line_end):
    fields = [
        "plain",
        '"a\nb"',
        '"say ""x""\r\n\n,"',
        '""',
        '"' + "long\n" * 300 + '"',
        '"\r"',
    ]
    records = [f"{n},{fields[n % len(fields)]}" for n in range(40)]
    (tmp_path / "devices.csv").write_bytes((line_end.join(records) + line_end).encode())
    session = new_session({"spark.sql.files.maxPartitionBytes": "600"})
    actual = read_csv_records(session, str(tmp_path), "devices")
    assert sorted(to_tuples(actual.select("line_id", "line"))) == list(
        enumerate(records)
    )


def test_unclosed_quote_raises_before_consuming_rest_of_file(spark, tmp_path):
    # Deliberately malformed: the second record has an unclosed quote.
    lines = ["header", '1,"open', *(f"{n},plain" for n in range(2, 500))]
    (tmp_path / "devices.csv").write_text("\n".join(lines))
    with pytest.raises(OpenQuoteError, match="record 2 of devices.csv"):
        read_csv_records(spark, str(tmp_path), "devices", longest_record=1_000)


def test_record_size_limit_is_exact_across_splits(new_session, tmp_path):
    record = '1,"' + "short\n" * 200 + "x" * 150 + '"'
    (tmp_path / "devices.csv").write_text(f"header\n{record}\n2,plain\n")
    session = new_session({"spark.sql.files.maxPartitionBytes": "500"})
    assert (
        read_csv_records(session, str(tmp_path), "devices", len(record) + 1).count()
        == 3
    )
    with pytest.raises(OpenQuoteError, match=f"record 2 .* {len(record) + 1} bytes"):
        read_csv_records(session, str(tmp_path), "devices", len(record))


def test_empty_duplicate_and_unterminated_records_are_preserved(new_session, tmp_path):
    # Deliberately malformed: the last record has an unclosed quote.
    records = [
        "header",
        "",
        ",",
        '1,"\n\n"',
        '1,"\n\n"',
        "1,a",
        "1,a",
        "",
        '2,"open\n\n3,b',
    ]
    (tmp_path / "devices.csv").write_text("\n".join(records))
    (tmp_path / "devices-empty.csv").touch()
    session = new_session({"spark.sql.files.maxPartitionBytes": "7"})
    actual = read_csv_records(session, str(tmp_path), "devices")
    assert sorted(to_tuples(actual.select("line_id", "line"))) == list(
        enumerate(records)
    )


def test_line_order_is_preserved_across_file_splits(new_session, tmp_path):
    files = {
        "devices 1+2.csv": [f"line {n}, ü" if n % 7 else "" for n in range(900)],
        "devices[3].csv": ["header", " padded "],
        "devices/last.csv": ["header"],
    }
    (tmp_path / "devices").mkdir()
    (tmp_path / "devices" / "notes.txt").write_text("not delivered")
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n", encoding="utf-8")
    session = new_session({"spark.sql.files.maxPartitionBytes": "1500"})
    actual = read_csv_lines(session, str(tmp_path)).orderBy("line_id").drop("line_id")
    expected = [
        ("devices", Path(name).name, line) for name in files for line in files[name]
    ]
    assert to_tuples(actual) == expected


def test_csv_export_round_trips_and_every_file_has_header(spark, tmp_path):
    texts = [
        'a,"b"',
        "one\ntwo",
        "one\r\ntwo",
        "\r",
        " padded\t",
        "NA",
        "#",
        "\\",
        '\\"',
        "Дом",
    ]
    events = [
        event(event_id=text, alert_type=text, temperature_c=0.1 + 0.2) for text in texts
    ]
    incomplete_event = event(alert_type="", battery_pct=math.nan, alert_flag=None)
    location = str(tmp_path)
    write_csv(raw(spark, "sensor_events", [event()]).select(*EVENT.names), location)
    write_csv(
        raw(spark, "sensor_events", [*events, incomplete_event]).select(*EVENT.names),
        location,
        1,
    )

    expected_events = [
        *events,
        incomplete_event | {"alert_type": None, "battery_pct": None},
    ]
    expected = [map(row.get, EVENT.names) for row in expected_events]
    assert_same_rows(read_csv(spark, location, EVENT), expected)
    contents = [path.read_text(encoding="utf-8") for path in tmp_path.glob("*.csv")]
    assert {content.partition("\n")[0] for content in contents} == {
        HEADERS["sensor_events"]
    }
    assert sum(",True," in content for content in contents) == len(events)
    assert sum(content.endswith(",,-60.0,,\n") for content in contents) == 1


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialised_df = materialise(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialised_df.inputFiles()
    )
    assert materialised_df.count() == 3


def test_cluster_without_checkpoint_dir_is_rejected():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch_location(session, "numbers")
