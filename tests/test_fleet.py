"""Tests for the fleet reports against hand-computed results."""

from datetime import datetime, timedelta
from random import Random

from sensorlake.crosscheck import build_query_sql
from sensorlake.plans.fleet import status, wear
from sensorlake.plans.fleet.queries import device_hourly_series
from tests.building import at, build_clean_events, event, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples


def test_latest_state_resolves_each_column_independently(spark):
    events = [
        event(at(hours=1), battery_pct=80.0, alert_flag=True, received_at=at(days=9)),
        event(at(hours=2), battery_pct=None, temperature_c=31.0, signal_strength=999.0),
        event(
            at(hours=2),
            battery_pct=None,
            temperature_c=30.0,
            signal_strength=0.0,
            site_id=None,
        ),
    ]
    expected = [("DEV_1", at(hours=2), "SITE_1", 30.0, 80.0, -60.0, at(hours=1))]
    assert to_tuples(status.latest_state(build_clean_events(spark, events))) == expected


def test_gaps_exceed_one_day_and_open_gaps_end_at_latest_fleet_event(spark):
    timestamps = [at(days=0), at(days=1), at(days=2, seconds=1)]
    events_df = build_clean_events(
        spark, [*map(event, timestamps), event(at(days=4), device_id=None)]
    )
    expected = [
        ("DEV_1", timestamps[1], timestamps[2], 86_401, False),
        ("DEV_1", timestamps[2], at(days=4), 2 * 86_400 - 1, True),
    ]
    assert_same_rows(status.reporting_gaps(events_df), expected)


def test_drain_rate_is_measured_since_last_battery_replacement(spark):
    battery_by_hour = {0: 10.0, 1: 30.0, 2: 5.0, 24: 95.0, 36: 255.0, 72: 75.0}
    events_df = build_clean_events(
        spark,
        [
            event(at(hours=hour), battery_pct=pct)
            for hour, pct in battery_by_hour.items()
        ],
    )
    expected = [("DEV_1", 1, at(hours=24), at(hours=72), 75.0, 10.0, 7.5)]
    assert_same_rows(wear.battery_outlook(events_df), expected)


def test_temperature_baseline_excludes_outliers(spark):
    events_df = build_clean_events(
        spark, [event(temperature_c=value) for value in [20.1] * 30 + [655.35, None]]
    )
    assert to_tuples(wear.temperature_baselines(events_df)) == [
        ("DEV_1", 31, 30, 1, 20.1, 0.0)
    ]


def test_hourly_series_matches_reference_sql_with_bursts_and_gaps(spark, tmp_path):
    rng, events = Random(7), []
    ranges = {
        "temperature_c": (-60, 110),
        "battery_pct": (-5, 105),
        "signal_strength": (-125, -15),
    }
    gap_seconds = [0, 1, 599, 600, 1_800, 3_600, 7_200] * 3 + [86_399, 86_400, 86_401]
    for device_id, non_null_rate, count in [
        ("BUSY", 0.8, 6_000),
        ("PATCHY", 0.2, 600),
        (None, 1, 9),
    ]:
        event_ts = datetime(1969, 12, 1)
        for _ in range(count):
            event_ts += timedelta(seconds=rng.choice(gap_seconds))
            event_ts = (
                event_ts.replace(minute=0, second=0) if rng.random() < 0.1 else event_ts
            )
            readings = {
                name: rng.uniform(*bounds) if rng.random() < non_null_rate else None
                for name, bounds in ranges.items()
            }
            events += [event(event_ts, device_id=device_id, **readings)] * rng.choice(
                [1, 1, 2]
            )
    data_dir = write_tables(tmp_path, sensor_events=events)
    reference_sql = build_query_sql("plans.fleet", "hourly_series")
    assert_matches_sql(device_hourly_series(spark, data_dir), reference_sql, data_dir)
