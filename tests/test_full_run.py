"""End-to-end pipeline tests on synthetic CSV input, including resuming interrupted runs."""

from datetime import date

import pytest

from sensorlake.plans import full_run
from sensorlake.plans.bronze.landing import MissingEntityError
from sensorlake.plans.gold.catalog import scratch_database
from sensorlake.sources.tables import Table
from tests.building import delivery, raw
from tests.comparing import to_tuples
from tests.stopping import stopped_at


def create_delivery_df(spark, event_count):
    events = [
        f"EVT_{n},2025-03-01 08:00:00,DEV_1,SITE_1,,,,False,"
        for n in range(event_count)
    ]
    return raw(
        spark,
        "csv_lines",
        delivery(sensor_events=events, site_master=["SITE_1,Hub,,,"]),
    )


def test_pipeline_resumes_from_first_incomplete_stage(spark, tmp_path):
    lines_df = create_delivery_df(spark, 2)
    database = scratch_database()
    daily_kpis_sql = (
        f"SELECT date, site_name, total_events FROM {database}.vw_site_daily_kpis"
    )

    def run_pipeline(lines_df):
        return full_run.run_all(lines_df, str(tmp_path), database)

    with stopped_at(
        Table, "insert", lambda table, _: table.location.endswith("sensor_events")
    ):
        run_pipeline(lines_df)
    with stopped_at(
        Table, "overwrite", lambda table, _: table.location.endswith("sensor_events")
    ):
        run_pipeline(lines_df)
    assert run_pipeline(lines_df) == ["silver", "publish", "report"]
    assert run_pipeline(lines_df) == []
    assert to_tuples(spark.sql(daily_kpis_sql)) == [(date(2025, 3, 1), "Hub", 2)]

    spark.sql(f"DROP VIEW {database}.vw_site_hourly_health")
    assert run_pipeline(lines_df) == ["publish"]

    assert run_pipeline(create_delivery_df(spark, 3)) == [
        "land",
        "silver",
        "publish",
        "report",
    ]
    assert to_tuples(spark.sql(daily_kpis_sql)) == [(date(2025, 3, 1), "Hub", 3)]


def test_pipeline_writes_nothing_when_entity_is_missing(spark, tmp_path):
    with pytest.raises(MissingEntityError, match="devices"):
        full_run.run_all(
            create_delivery_df(spark, 1).filter("entity <> 'devices'"), str(tmp_path)
        )
    assert not any(tmp_path.iterdir())
