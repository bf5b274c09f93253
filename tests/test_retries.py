"""Tests for jobs whose tasks fail partway through and are retried, as after executor loss."""

from pyspark import TaskContext

from sensorlake.crosscheck import build_query_sql
from sensorlake.plans.bronze.landing import land
from sensorlake.plans.quality.validation import ValidatedEvents
from sensorlake.plans.silver.layer import SilverLayer, record_counters, write_silver
from sensorlake.sources.raw import read_raw, read_raw_entities, stream_raw
from sensorlake.streaming.runner import StreamTarget
from sensorlake.streaming.totals import start_device_totals
from tests.comparing import assert_matches_sql


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it yields all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_landing_writes_each_line_exactly_once(spark, small_dir, tmp_path):
    manifest = land(
        fail_first_task_attempt(read_raw(spark, small_dir, "csv_lines")), str(tmp_path)
    )
    assert_matches_sql(
        manifest, build_query_sql("plans.bronze", "landed_files"), small_dir
    )


def test_validation_writes_each_row_exactly_once(spark, small_dir, tmp_path):
    validated = ValidatedEvents(spark, str(tmp_path))
    validated.write(
        fail_first_task_attempt(read_raw(spark, small_dir, "sensor_events"))
    )
    expected = build_query_sql("plans.quality", "rule_failures")
    assert_matches_sql(validated.rule_report(), expected, small_dir)


def test_silver_load_counts_each_row_exactly_once(spark, small_dir, tmp_path):
    raw = read_raw_entities(spark, small_dir)
    silver = SilverLayer(spark, str(tmp_path))
    raw["sensor_events"] = fail_first_task_attempt(raw["sensor_events"])
    write_silver(raw, silver)
    expected = build_query_sql("plans.silver", "load_counters")
    assert_matches_sql(record_counters(raw, silver), expected, small_dir)


def test_stream_counts_each_event_exactly_once(spark, small_dir, tmp_path):
    events = fail_first_task_attempt(stream_raw(spark, small_dir, "sensor_events"))
    totals = start_device_totals(events, StreamTarget(str(tmp_path))).wait()
    assert_matches_sql(totals, build_query_sql("streaming", "device_totals"), small_dir)
