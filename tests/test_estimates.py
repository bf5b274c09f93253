"""Compare sketch estimates with exact results on test datasets and high-cardinality synthetic data."""

from collections import Counter, defaultdict

import pytest

from sensorlake.crosscheck import with_shared_ctes
from sensorlake.plans.estimates import queries, sketches
from sensorlake.schemas import READING_COLUMNS
from tests.comparing import run_sql, to_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_reference_events(data_dir, *columns):
    query = with_shared_ctes(f"SELECT {', '.join(columns)} FROM repaired")
    return to_tuples(run_sql(query, data_dir))


def assert_close_to_exact_device_counts(estimates, events):
    devices_by_group = defaultdict(set)
    for day, site_id, device_id in events:
        devices_by_group["site", day.toordinal(), site_id].add(device_id)
        devices_by_group["all", day.toordinal(), None].add(device_id)
    estimates = {
        (row[0], row[1].toordinal(), row[2]): row[3:] for row in to_tuples(estimates)
    }
    assert estimates.keys() == devices_by_group.keys()
    for (scope, day, site_id), estimate in estimates.items():
        daily_devices = [
            devices_by_group.get((scope, day - lag, site_id), set()) for lag in range(7)
        ]
        exact_counts = len(daily_devices[0] - {None}), len(
            set().union(*daily_devices) - {None}
        )
        assert estimate == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_approx_unique_devices_on_test_datasets(spark, data_dir):
    events = query_reference_events(data_dir, "event_date", "site_id", "device_id")
    assert_close_to_exact_device_counts(
        queries.approx_unique_devices(spark, data_dir), events
    )


def test_approx_unique_devices_at_high_cardinality(spark):
    events_df = spark.range(120_000).selectExpr(
        "date_add(DATE '2025-03-01', int(id % 3) * 4) AS event_date",
        "string(id % 2) AS site_id",
        "string(id % 70001) AS device_id",
    )
    assert_close_to_exact_device_counts(
        sketches.unique_devices(events_df), to_tuples(events_df)
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for site_id, *readings in query_reference_events(
        data_dir, "site_id", *READING_COLUMNS
    ):
        for measure, value in zip(READING_COLUMNS, readings, strict=True):
            if site_id is not None and value is not None:
                values[site_id, measure].append(value)
    estimates = {
        row[:2]: row[2:]
        for row in to_tuples(queries.approx_site_quantiles(spark, data_dir))
    }
    assert estimates.keys() == values.keys()
    for group, (count, *quantiles) in estimates.items():
        assert count == len(values[group])
        for rank, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert (
                sum(x < estimate for x in values[group]) <= (rank + 0.002) * count + 1
            )
            assert (
                sum(x > estimate for x in values[group])
                <= (1 - rank + 0.002) * count + 1
            )


def assert_finds_heavy_hitters(estimates_df, device_ids):
    exact_counts = Counter(
        device_id for (device_id,) in device_ids if device_id is not None
    )
    total = exact_counts.total()
    heavy_hitters = to_tuples(estimates_df)
    assert {row[0] for row in heavy_hitters} >= {
        key for key, count in exact_counts.items() if count > 0.001 * total
    }
    for device_id, estimate, total_rows in heavy_hitters:
        assert total_rows == total
        assert exact_counts[device_id] >= 0.0005 * total
        assert abs(estimate - exact_counts[device_id]) <= 0.00025 * total


def test_heavy_hitters_on_test_datasets(spark, data_dir):
    device_ids = to_tuples(run_sql("SELECT device_id FROM sensor_events", data_dir))
    assert_finds_heavy_hitters(
        queries.approx_heavy_devices(spark, data_dir), device_ids
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(new_session):
    session = new_session(
        {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 9}
    )
    df = session.range(300_000, numPartitions=3).selectExpr("""
        CASE WHEN id % 991 = 0 THEN 'just above' WHEN id % 2003 = 0 THEN 'just below'
             WHEN id % 3 = 0 THEN 'flood' ELSE string(id) END AS device_id""")
    assert_finds_heavy_hitters(sketches.find_heavy_hitter_devices(df), to_tuples(df))
