"""Tests for reports on a small synthetic fleet, with hand-computed expected values."""

from operator import attrgetter

import pytest

from sensorlake.plans.alerts import queries as alerts
from sensorlake.plans.dashboard import queries as dashboard
from sensorlake.plans.fleet import queries as fleet
from sensorlake.plans.gold import queries as gold
from sensorlake.plans.quality import queries as quality
from sensorlake.plans.sites import queries as sites
from sensorlake.schemas import EVENT_COLUMNS
from sensorlake.streaming import queries as streaming
from tests.building import at, make_device, event, site, write_tables
from tests.comparing import assert_same_rows, to_tuples

FIRST, LAST = at(days=0).date(), at(days=2).date()
T1 = at(hours=8)
T2 = at(days=2, hours=8)
T3 = at(days=2, hours=9)
T4 = at(hours=9)


def make_reading(
    time, event_id, device_id, site_id, temperature_c, battery_pct, **overrides
):
    ids = {"event_id": event_id, "device_id": device_id, "site_id": site_id}
    return event(
        time, **ids, temperature_c=temperature_c, battery_pct=battery_pct, **overrides
    )


RESENT_EVENT = make_reading(
    T1, "E1", "D1", "A", 10.0, 40.0, received_at=at(hours=8, seconds=60)
)
OFFLINE = make_reading(T2, "E2", "D1", "A", 30.0, None, alert_type="offline")
FAULTY_EVENT = make_reading(
    T3, "E3", "D2", "B", 200.0, 80.0, signal_strength=999.0, received_at=at(hours=81)
)
UNREGISTERED_DEVICE_EVENT = make_reading(
    T4, "E3", "D9", "Z", 20.0, 10.0, alert_type="smoke"
)
TABLES = {
    "sensor_events": [
        RESENT_EVENT,
        RESENT_EVENT | {"received_at": at(days=1)},
        OFFLINE,
        FAULTY_EVENT,
        UNREGISTERED_DEVICE_EVENT,
    ],
    "site_master": [
        site("A", site_name="Alpha"),
        site("B", site_name="Beta", region="north ", site_category="factory"),
    ],
    "devices": [
        make_device("D1", site_id="A"),
        make_device("D2", site_id="A", firmware_version="v2", status="retired"),
        make_device("D3", site_id="B", device_type="gateway"),
    ],
}
BUSY_HOURS = {
    ("A", 8): (2, 1, 1.0, 20.0, True),
    ("B", 9): (1, 0, 1.0, 100.0, True),
    ("Z", 9): (1, 1, 1.0, 20.0, True),
}

EXPECTED = {
    sites.region_category_rollup: [
        ("region_category", "North", "office", 2, 1, 1, 1),
        ("region_category", "North", "unknown", 1, 0, 1, 1),
        ("region", "North", None, 3, 1, 2, 2),
        ("category", None, "office", 2, 1, 1, 1),
        ("category", None, "unknown", 1, 0, 1, 1),
        *(
            (level, None, None, 1, 1, 1, 1)
            for level in ("region_category", "region", "category")
        ),
        ("total", None, None, 4, 2, 3, 3),
    ],
    sites.site_hour_profile: [
        (site_id, hour, *BUSY_HOURS.get((site_id, hour), (0, 0, 0.0, None, False)))
        for site_id in "ABZ"
        for hour in range(24)
    ],
    fleet.site_fleet_coverage: [
        ("A", "Alpha", 2, 1, 2, 0, 0),
        ("B", "Beta", 1, 1, 0, 1, 1),
    ],
    fleet.firmware_reliability: [
        ("camera", "v1", 1, 2, 1, 0.5, 1.5),
        ("camera", "v2", 1, 1, 0, 0.0, 0.0),
        ("gateway", "v1", 1, 0, 0, None, None),
    ],
    alerts.device_abnormal_activity: [
        ("D1", 1, 1, 1, 0.5, 0.5, 100.0, "HIGH"),
        ("D2", 1, 0, 0, 0.0, 0.0, 0.0, "NORMAL"),
    ],
    quality.late_arrival_report: [
        (FIRST, "A", 1, 0, 60.0, 60.0, at(hours=8, seconds=60)),
        (FIRST, "Z", 1, 0, 0.0, 0.0, T4),
        (LAST, "A", 1, 0, 0.0, 0.0, T2),
        (LAST, "B", 1, 1, 86_400.0, 86_400.0, at(hours=81)),
    ],
    quality.raw_quality_summary: [(5, 1, 1, 1, 1, 2)],
    quality.unlisted_values: [
        ("site_master", "site_category", "factory", 1),
        ("devices", "status", "retired", 1),
        ("sensor_events", "alert_type", "smoke", 1),
    ],
    quality.events_dedup_by_id: [
        (*row.values(), copies)
        for row, copies in [
            (RESENT_EVENT, 2),
            (OFFLINE, 1),
            (UNREGISTERED_DEVICE_EVENT, 2),
        ]
    ],
    quality.event_id_repeats: [
        ("E1", 2, 1, [], at(hours=8, seconds=60), at(days=1)),
        ("E3", 2, 2, list(EVENT_COLUMNS[1:]), T4, at(hours=81)),
    ],
    quality.event_reference_check: [
        ("D2", "B", "A", False, False, True, 1),
        ("D9", "Z", None, True, True, False, 1),
    ],
    quality.inactive_device_activity: [("D2", "A", "unknown", 1, 0, T3, T3)],
    quality.site_daily_data_quality: [
        (FIRST, "A", 1, 0, 0, 0, 0, 1, 1.0),
        (FIRST, "Z", 1, 0, 0, 0, 0, 1, 1.0),
        (LAST, "A", 1, 1, 0, 0, 0, 0, 0.0),
        (LAST, "B", 1, 0, 1, 1, 1, 0, 0.0),
    ],
    gold.gold_previews: [
        ("vw_site_hourly_health", 1, T3, None, "B", 1, 0),
        ("vw_site_hourly_health", 2, T2, None, "A", 1, 1),
        ("vw_site_hourly_health", 3, T4, None, "Z", 1, 1),
        ("vw_site_hourly_health", 4, T1, None, "A", 1, 0),
        ("vw_site_daily_kpis", 1, at(days=2), None, "A", 1, 1),
        ("vw_site_daily_kpis", 2, at(days=2), None, "B", 1, 0),
        ("vw_site_daily_kpis", 3, at(days=0), None, "A", 1, 0),
        ("vw_site_daily_kpis", 4, at(days=0), None, "Z", 1, 1),
        ("vw_device_alert_summary", 1, None, "D1", "A", 2, 1),
        ("vw_device_alert_summary", 2, None, "D9", "Z", 1, 1),
        ("vw_device_alert_summary", 3, None, "D2", "B", 1, 0),
    ],
    gold.bi_extract: [
        ("total_events", None, None, 4.0),
        ("total_alerts", None, None, 2.0),
        *(("daily_events", name, FIRST, 1.0) for name in ("Alpha", None)),
        *(("daily_events", name, LAST, 1.0) for name in ("Alpha", "Beta")),
        *(
            ("top_devices", device_id, None, count)
            for device_id, count in {"D1": 1.0, "D2": 0.0, "D9": 1.0}.items()
        ),
        ("battery_by_type", "camera", None, 60.0),
        ("battery_by_type", None, None, 10.0),
    ],
    streaming.stream_silent_devices: [("D3", "B", None, None)],
    streaming.stream_abnormal_activity: [
        ("A", LAST, 1, 1, "HIGH"),
        ("B", LAST, 0, 0, "NORMAL"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny-fleet"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=attrgetter("__name__"))
def test_query_returns_expected_rows(
    request, side_by_side, new_session, data_dir, query
):
    side_by_side(
        request,
        lambda query: assert_same_rows(query(new_session(), data_dir), EXPECTED[query]),
    )


def test_profiles_numeric_boolean_and_string_columns(spark, data_dir):
    profile = {
        row[:2]: row[2:]
        for row in to_tuples(quality.raw_column_profile(spark, data_dir))
    }
    assert len(profile) == 20
    assert profile["sensor_events", "battery_pct"] == (5, 1, 3, 10.0, 80.0, None)
    assert profile["sensor_events", "alert_flag"] == (5, 0, 2, None, None, None)
    assert profile["site_master", "region"] == (2, 0, 2, None, None, 6)


def test_daily_trend_is_sorted_by_date(spark, data_dir):
    trend = [
        row[:2] for row in to_tuples(dashboard.dashboard_daily_trend(spark, data_dir))
    ]
    assert trend == [(FIRST, "A"), (FIRST, "Z"), (LAST, "A"), (LAST, "B")]


def test_abnormal_sites_are_sorted_by_spike_descending(spark, tmp_path):
    flags = {"A": (True, True), "B": (False, True), "C": (True, False)}
    events = [
        event(at(days=day), site_id=site_id, alert_flag=flags[site_id][day])
        for site_id in flags
        for day in (0, 1)
    ]
    data_dir = write_tables(tmp_path, sensor_events=events)
    actual = gold.gold_abnormal_activity(spark, data_dir).collect()
    assert [(row.site_id, row.alert_spike_pct) for row in actual] == [
        ("B", 100),
        ("A", 0),
        ("C", -100),
    ]


def test_device_is_flagged_silent_only_after_more_than_one_day(spark, tmp_path):
    last_seen = {"LATE": at(seconds=-1), "JUST": at(seconds=0), "OTHER": at(days=1)}
    events = [event(time, device_id=device_id) for device_id, time in last_seen.items()]
    data_dir = write_tables(
        tmp_path,
        sensor_events=events,
        devices=[make_device("LATE"), make_device("JUST")],
    )
    silent_devices = streaming.stream_silent_devices(spark, data_dir)
    assert to_tuples(silent_devices) == [("LATE", "SITE_1", at(seconds=-1), 86_401)]


def test_hourly_series_interpolates_gaps_up_to_one_day_per_metric(spark, tmp_path):
    def make_measurement(minutes, temperature, battery=None):
        values = {
            "temperature_c": temperature,
            "battery_pct": battery,
            "signal_strength": 999.0,
        }
        return event(at(minutes=minutes), **values)

    events = [
        make_measurement(30, 0.0, 101.0),
        make_measurement(30, 20.0),
        make_measurement(150, 30.0, 50.0),
    ]
    events += [make_measurement(60, None, 80.0), make_measurement(27 * 60, 5.0)]
    series = fleet.device_hourly_series(
        spark, write_tables(tmp_path, sensor_events=events)
    )
    expected = [(1, 15.0, 80.0), (2, 25.0, 60.0), (27, 5.0, None)]
    assert_same_rows(
        series, [("DEV_1", at(hours=hour), *values, None) for hour, *values in expected]
    )
