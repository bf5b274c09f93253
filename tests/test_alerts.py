"""Tests for alert grouping on hand-computed cases, and for incidents against brute force."""

from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sensorlake.crosscheck import with_shared_ctes
from sensorlake.plans.alerts import anomalies, grouping
from sensorlake.plans.alerts.availability import daily_availability
from sensorlake.plans.alerts.queries import (
    site_alert_incidents,
    site_daily_availability,
)
from sensorlake.plans.silver.registries import clean_devices
from tests.building import at, build_clean_events, make_device, event, raw, write_tables
from tests.comparing import (
    assert_same_rows,
    find_connected_components,
    run_sql,
    to_tuples,
)


def test_episode_is_not_split_by_midnight_or_other_events(spark):
    alerts = [
        event(at(minutes=minute), alert_type="offline") for minute in (-10, 20, 51)
    ]
    events_df = build_clean_events(spark, [*alerts, event(at(minutes=5))])
    result_df = grouping.episodes(events_df).select(
        "started_at", "alert_count", "duration_seconds"
    )
    assert_same_rows(result_df, [(at(minutes=-10), 2, 1_800), (at(minutes=51), 1, 0)])


@pytest.fixture
def flaky_device(spark):
    """Events for a device offline from 18:00 on day 1 to 06:00 on day 3, then again from noon."""
    offline_alerts = [
        event(at(hours=hour), alert_type="offline") for hour in (18, 30, 60)
    ]
    return build_clean_events(
        spark, [*offline_alerts, *(event(at(hours=hour)) for hour in (0, 30, 54))]
    )


def test_outage_ends_at_first_timestamp_without_offline_alert(flaky_device):
    expected = [
        ("DEV_1", at(hours=18), 2, at(hours=54), 36 * 3_600),
        ("DEV_1", at(hours=60), 1, None, None),
    ]
    assert_same_rows(grouping.outages(flaky_device), expected)


def test_availability_splits_outages_across_days(spark, flaky_device):
    devices_df = clean_devices(
        raw(spark, "devices", [make_device("DEV_1"), make_device("DEV_2")])
    )
    availability_df = daily_availability(
        flaky_device, devices_df, expr("TIMESTAMP_NTZ '2025-03-03 18:00:00'")
    )
    result_df = availability_df.select(F.day("date"), "outages_started", "availability")
    assert_same_rows(
        result_df, [(1, 1, 1 - 6 / 48), (2, 0, 1 - 24 / 48), (3, 1, 1 - 12 / 48)]
    )


def test_availability_includes_days_without_events_and_caps_open_outage_at_feed_end(
    spark, tmp_path
):
    offline_alerts = [
        event(at(days=day, hours=12), alert_type="offline") for day in (0, 6)
    ]
    other_events = [
        event(at(days=3, hours=12)),
        event(at(days=8, hours=6), device_id="DEV_unlisted"),
    ]
    data_dir = write_tables(
        tmp_path, sensor_events=offline_alerts + other_events, devices=[make_device()]
    )
    availability_df = site_daily_availability(spark, data_dir)
    expected = {1: 0.5, 2: 0.0, 3: 0.0, 4: 0.5, 7: 0.5, 8: 0.0, 9: 0.75}
    assert_same_rows(
        availability_df.select(F.day("date"), "availability"), expected.items()
    )


def test_baseline_covers_seven_calendar_days_excluding_current_day(spark):
    events_df = build_clean_events(
        spark, [event(at(days=day), alert_type="offline") for day in (0, 7, 7, 15)]
    )
    history_df = anomalies.site_grade_history(events_df)
    result_df = history_df.select(
        F.day("date"), "baseline_days", "avg_critical_7d", "anomaly_level"
    )
    assert_same_rows(
        result_df,
        [(1, 0, None, "NORMAL"), (8, 1, 1.0, "HIGH"), (16, 0, None, "NORMAL")],
    )


def _are_alerts_linked(first, second):
    (event_ts, device_id, site_id, alert_type), (
        other_ts,
        other_device_id,
        *other_site_and_type,
    ) = (first, second)
    gap_seconds = abs(event_ts - other_ts).total_seconds()
    same_site_and_type = (
        site_id is not None and [site_id, alert_type] == other_site_and_type
    )
    return (device_id == other_device_id and gap_seconds <= 3_600) or (
        same_site_and_type and gap_seconds <= 300
    )


def _summarize_incident(alerts):
    timestamps, device_ids, site_ids, _ = zip(*alerts, strict=True)
    started_at, first_device = min(zip(timestamps, device_ids, strict=True))
    counts = len(alerts), len(set(device_ids)), len(set(site_ids) - {None})
    return first_device, started_at, max(timestamps), *counts


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_incidents_match_connected_components_of_linked_alerts(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    critical_alerts_sql = """
        SELECT event_ts, device_id, site_id, alert_type
        FROM repaired WHERE critical AND device_id IS NOT NULL"""
    alerts = to_tuples(run_sql(with_shared_ctes(critical_alerts_sql), data_dir))
    pairs = combinations_with_replacement(range(len(alerts)), 2)
    components = find_connected_components(
        (a, b) for a, b in pairs if _are_alerts_linked(alerts[a], alerts[b])
    )
    expected = [
        _summarize_incident([alerts[index] for index in component])
        for component in components
    ]
    assert any(alert_count > 1 for _, _, _, alert_count, _, _ in expected)
    assert_same_rows(site_alert_incidents(spark, data_dir), expected)
