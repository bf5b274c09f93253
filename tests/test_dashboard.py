"""Tests for the dashboard report job against hand-computed results."""

import json
import logging

from sensorlake.plans.dashboard.report import refresh_report
from sensorlake.plans.silver.layer import build_silver
from tests.building import at, make_device, event, site, write_tables


def test_report_writes_all_series_to_single_json_file(spark, tmp_path, caplog):
    events = [
        event(at(days=0), battery_pct=52.4, alert_type="offline"),
        event(at(days=2), battery_pct=52.5, alert_type="Offline"),
        event(at(days=2), site_id="SITE_2", device_id="DEV_9", alert_type="temp_high"),
        event(at(days=1), site_id="SITE_unlisted", device_id=None, battery_pct=10.0),
    ]
    sites = [site("SITE_1"), site("SITE_2")]
    data_dir = write_tables(
        tmp_path, sensor_events=events, devices=[make_device()], site_master=sites
    )
    build_silver(spark, data_dir, f"{tmp_path}/silver")
    charts_dir = tmp_path / "charts"
    charts_dir.mkdir()
    (charts_dir / "outdated.json").write_text("{}")

    with caplog.at_level(logging.INFO, "sensorlake"):
        refresh_report(spark, f"{tmp_path}/silver", str(tmp_path))

    assert (tmp_path / "silver").exists()
    (report_path,) = charts_dir.glob("*.json")
    series = [json.loads(line) for line in report_path.read_text().splitlines()]
    assert all(row["generated_at"] for row in series)
    assert {
        (row["chart"], row["series"]): list(zip(row["labels"], row["data"]))
        for row in series
    } == {
        ("kpi", None): [
            ("total_events", 4),
            ("total_alerts", 3),
            ("alert_rate", 75),
            ("unique_devices", 2),
        ],
        ("trend", "Depot"): [("2025-03-01", 1), ("2025-03-02", 0), ("2025-03-03", 2)],
        ("top_devices", None): [("DEV_1 (camera)", 2), ("DEV_9 (?)", 1)],
        ("alert_breakdown", None): [("offline", 2), ("temp_high", 1)],
        ("battery_by_type", None): [("camera", 52.4)],
        ("battery_by_site", None): [(None, 10), ("Depot", 50), ("Depot", 52.4)],
    }
    assert "4 rows of silver_sensor_events" in caplog.text
