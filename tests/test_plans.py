"""Tests for the physical plan properties that keep the jobs scalable."""

import re
from itertools import dropwhile
from operator import attrgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from sensorlake import catalogue
from sensorlake.functions.text import WHITE_SPACE
from sensorlake.operators import joins
from sensorlake.operators.joins import lookup, measured_lookup, salted_lookup
from sensorlake.plans.bronze.parsing import file_headers, parse_entity
from sensorlake.plans.dashboard import queries as dashboard
from sensorlake.plans.fleet import queries as fleet
from sensorlake.plans.fleet.series import hourly_series
from sensorlake.plans.gold import views
from sensorlake.plans.maintenance.deliveries import DeliveryLedger
from sensorlake.plans.quality.queries import event_sample
from sensorlake.plans.silver.frames import open_silver
from sensorlake.schemas import EVENT_COLUMNS
from sensorlake.sources.csv_records import read_csv_records
from sensorlake.sources.raw import read_raw
from sensorlake.sources.scratch import materialise
from tests.building import START, at, build_clean_events, event, raw

WRITE_JOBS = ("gold_catalog_publish", "bi_extract", "dashboard_refresh")
REPORTS = [
    query
    for name, query in catalogue.queries(
        "Gold", "Dashboard", "Fleet", "Alerts", "Sites"
    ).items()
    if name not in WRITE_JOBS
]


def get_executed_plan_lines(df):
    """Execute a DataFrame and return the lines of its final physical plan."""
    df.collect()
    nodes, initial_plan_depth = [], None
    # The plan prints the whitespace characters that cleaning trims, including line breaks.
    plan = df._jdf.queryExecution().executedPlan().toString().replace(WHITE_SPACE, "")
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if node == "== Initial Plan ==" else None
            nodes.append(node)
    return nodes


def count_full_event_shuffles(nodes):
    shuffles = [node for node in nodes if node.startswith("Exchange hashpartitioning")]
    return sum(all(name in node for name in EVENT_COLUMNS) for node in shuffles)


@pytest.fixture(scope="module")
def session(new_session):
    return new_session({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize("query", REPORTS, ids=attrgetter("__name__"))
def test_reports_shuffle_full_events_at_most_once_and_avoid_cross_joins(
    request, side_by_side, session, small_dir, query
):
    def check_plan(query):
        nodes = get_executed_plan_lines(query(session, small_dir))
        assert count_full_event_shuffles(nodes) <= 1
        assert not re.search("CartesianProduct|NestedLoop|Python", "\n".join(nodes))

    side_by_side(request, check_plan)


def test_events_are_deduplicated_only_where_needed(session, small_dir):
    kpi_nodes = get_executed_plan_lines(
        dashboard.dashboard_kpi_cards(session, small_dir)
    )
    assert count_full_event_shuffles(kpi_nodes) == 1
    for query in (
        fleet.device_latest_state,
        fleet.device_reporting_gaps,
        fleet.battery_drain,
    ):
        assert (
            count_full_event_shuffles(
                get_executed_plan_lines(query(session, small_dir))
            )
            == 0
        )


def test_filter_is_pushed_down_through_cleaning_to_raw_scan(session, small_dir):
    nodes = get_executed_plan_lines(dashboard.dashboard_top_devices(session, small_dir))
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(alert_flag,true\)", "\n".join(nodes)
    )


def test_view_prunes_partitions_and_columns(session, small_dir):
    silver = open_silver(session, small_dir)
    daily = views.site_daily_kpis(silver.events.read(), silver.sites.read())
    nodes = get_executed_plan_lines(
        daily.filter("date = '2025-03-01'").select("site_id", "total_alerts")
    )
    (scan,) = [node for node in nodes if "silver_sensor_events" in node]
    assert re.search(r"PartitionFilters: \[[^]]*= 2025-03-01", scan)
    assert scan.endswith("ReadSchema: struct<site_id:string,alert_flag:boolean>")


def test_line_parsing_does_not_shuffle(session, small_dir):
    lines = read_raw(session, small_dir, "csv_lines")
    parsed = parse_entity(
        lines, materialise(file_headers(lines), "headers"), "sensor_events"
    )
    assert not [
        node for node in get_executed_plan_lines(parsed) if node.startswith("Exchange")
    ]


def test_multiline_records_are_not_reassembled_on_each_read(session, tmp_path):
    (tmp_path / "devices.csv").write_text('header\n1,"two\nlines"\n2,plain\n')
    records = read_csv_records(session, str(tmp_path), "devices")
    assert not [
        node for node in get_executed_plan_lines(records) if node.startswith("Exchange")
    ]
    assert records.count() == 3


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(new_session):
    session = new_session(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = session.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    totals = df.groupBy("key").agg(count("*").alias("total"))
    nodes = get_executed_plan_lines(
        lookup(df, totals, ["key"]).agg(F.sum(col("id") * col("total")))
    )
    assert any("skew=true" in node for node in nodes)


@pytest.mark.parametrize("broadcast_limit", [0, 2**20], ids=["salted", "broadcast"])
def test_measured_lookup_distributes_hot_key_without_aqe(new_session, broadcast_limit):
    session = new_session(
        {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 8}
    )
    df = session.range(8_000, numPartitions=8).selectExpr("'hot' AS key", "id")
    lookup_df = df.groupBy("key").count()
    joined = measured_lookup(df, lookup_df, ["key"], broadcast_limit=broadcast_limit)
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000
    assert max(partition_sizes) < 2_000


def test_salting_replicates_only_hot_key_rows(spark, monkeypatch):
    recorded_counts, join_on = [], joins.join_on

    def spy_join_on(df, replicated_df, *args, **kwargs):
        recorded_counts.append(
            dict(replicated_df.groupBy(col("key") == 0).count().collect())
        )
        return join_on(df, replicated_df, *args, **kwargs)

    monkeypatch.setattr(joins, "join_on", spy_join_on)
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    salted_lookup(df, spark.range(2_000_000).selectExpr("id AS key"), ["key"])
    (row_counts,) = recorded_counts
    assert (
        row_counts[True] == joins.NUM_SALT_BUCKETS
        and row_counts[False] < 1.2 * 2_000_000
    )


def test_daily_load_scans_only_requested_date_partitions(session, small_dir):
    ledger = DeliveryLedger(open_silver(session, small_dir), "daily_load")
    incoming_events = raw(session, "sensor_events", [event()])
    nodes = get_executed_plan_lines(ledger.brought_by(incoming_events, [START.date()]))
    scans = [node for node in nodes if "silver_sensor_events" in node]
    assert scans and all(
        re.search(r"PartitionFilters: \[[^]]*= 2025-03-01", scan) for scan in scans
    )


def test_sampling_does_not_shuffle(session, small_dir):
    nodes = get_executed_plan_lines(event_sample(session, small_dir))
    assert not [node for node in nodes if node.startswith("Exchange")]


def test_hourly_series_explodes_rows_only_after_last_shuffle(session):
    events = materialise(
        build_clean_events(session, [event(at(days=day)) for day in range(3)]), "events"
    )
    series = hourly_series(events)
    upstream_nodes = list(
        dropwhile(lambda node: "Exchange" not in node, get_executed_plan_lines(series))
    )
    assert upstream_nodes and not re.search(
        "Generate|Expand", "\n".join(upstream_nodes)
    )
    assert series.count() == 49
