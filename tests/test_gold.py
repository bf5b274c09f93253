"""Tests for the gold views, covering hand-computed results and the catalog lifecycle."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from sensorlake.plans.gold import catalog, queries, views
from sensorlake.plans.gold.extract import write_extract
from sensorlake.plans.silver.layer import SilverLayer, write_silver
from tests.building import at, event, create_df, raw, site, write_tables
from tests.comparing import assert_same_rows, to_tuples


def write_silver_table(spark, location, events):
    silver = SilverLayer(spark, str(location))
    tables = {"site_master": [site()], "devices": [], "sensor_events": events}
    write_silver(
        {name: raw(spark, name, rows) for name, rows in tables.items()}, silver
    )
    return silver


def test_daily_kpis_register_view_and_sort_by_date_and_event_count_desc(
    spark, tmp_path
):
    events = [
        event(at(days=0), battery_pct=10.0),
        event(at(days=1), site_id=None, battery_pct=30.0),
        event(at(days=1), battery_pct=20.0, signal_strength=-72.0, alert_flag=True),
        event(at(days=1), battery_pct=None, signal_strength=-72.25, device_id=None),
        event(
            at(days=1), battery_pct=None, signal_strength=999.0, alert_type=" Offline"
        ),
    ]
    data_dir = write_tables(tmp_path, sensor_events=events, site_master=[site()])
    matched_site = ("SITE_1", "Depot", "North", "office")
    unmatched_site = (None,) * 4
    expected = [
        (date(2025, 3, 2), *matched_site, 3, 1, 2, 1, -72.13, 20.0, 16.67),
        (date(2025, 3, 2), *unmatched_site, 1, 1, 0, 0, -60.0, 20.0, 30.0),
        (date(2025, 3, 1), *matched_site, 1, 1, 0, 0, -60.0, 20.0, 10.0),
    ]
    assert to_tuples(queries.gold_site_daily_kpis(spark, data_dir)) == expected
    assert_same_rows(spark.sql("SELECT * FROM vw_site_daily_kpis"), expected)


def test_site_anomaly_baseline_uses_all_days_including_latest(spark):
    site_days = {
        "high": [(1, 2, 0), (9, 6, 4)],
        "medium": [(1, 2, 1), (9, 6, 3)],
        "on the threshold": [(1, 7, 1), (9, 13, 3)],
        "quiet": [(9, 0, 0)],
        "gone": [(1, 5, 5)],
        None: [(1, 0, 0), (9, 6, 4)],
    }
    rows = [
        (site_id, date(2025, 3, day), *counts)
        for site_id in site_days
        for day, *counts in site_days[site_id]
    ]
    daily_df = create_df(
        spark,
        "site_id string, date date, total_alerts long, critical_alerts long",
        rows,
    ).selectExpr(
        "*", "'' AS site_name", "20L AS total_events", "50D AS avg_battery_pct"
    )
    anomalies_df = views.abnormal_activity(daily_df)
    assert_same_rows(
        anomalies_df.select(
            "site_id", "avg_daily_alerts_7d", "alert_spike_pct", "anomaly_level"
        ),
        [
            ("high", 4.0, 50.0, "HIGH"),
            ("medium", 4.0, 50.0, "MEDIUM"),
            ("on the threshold", 10.0, 30.0, "NORMAL"),
            ("quiet", 0.0, 0.0, "NORMAL"),
            (None, None, 0.0, "NORMAL"),
        ],
    )


def test_published_views_reflect_reloaded_data_without_republishing(spark, tmp_path):
    relative_location = os.path.relpath(tmp_path / "it's silver")
    silver = write_silver_table(spark, relative_location, [event(at(days=0))])
    database = catalog.scratch_database()
    catalog.publish(silver, database)
    catalog.publish(silver, database)
    daily_kpis_sql = f"SELECT date, total_events FROM {database}.vw_site_daily_kpis"
    assert to_tuples(spark.sql(daily_kpis_sql)) == [(date(2025, 3, 1), 1)]

    write_silver_table(spark, silver.location, [event(at(days=1)), event(at(days=1))])
    assert to_tuples(spark.sql(daily_kpis_sql)) == [(date(2025, 3, 2), 2)]
    (event_file,) = tmp_path.rglob("event_date=*/*.parquet")
    assert pq.read_metadata(event_file).row_group(0).column(0).compression == "SNAPPY"

    with pytest.raises(ValueError, match="already exists"):
        catalog.publish(SilverLayer(spark, f"{tmp_path}/elsewhere"), database)


def test_drop_database_preserves_silver_files(spark, tmp_path):
    silver = write_silver_table(spark, tmp_path / "silver", [event()])
    database = catalog.scratch_database()
    catalog.publish(silver, database)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert silver.is_built()


def test_publish_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="plain database name"):
        catalog.publish(SilverLayer(spark, str(tmp_path)), "two words")


def test_write_extract_overwrites_previous_extract(spark, tmp_path):
    silver = write_silver_table(spark, tmp_path / "silver", [event()])
    write_extract(silver, f"{tmp_path}/extract")
    extract = write_extract(silver, f"{tmp_path}/extract")
    row_counts = {name: df.count() for name, df in extract.items()}
    assert row_counts == {view.name: 1 for view in views.GOLD_VIEWS}
