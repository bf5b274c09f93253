"""Report job that writes every chart's labels and values as JSON."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    current_timestamp,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from sensorlake.functions.columns import alias_columns
from sensorlake.operators.ranking import numbered_few
from sensorlake.operators.reshape import union_with_label
from sensorlake.plans.dashboard import datasets
from sensorlake.plans.silver.layer import SilverLayer
from sensorlake.schemas import DOUBLE, INT, STRING, schema
from sensorlake.sources.tables import conform_to_schema

log = logging.getLogger(__name__)

CHART_SERIES = schema(
    chart=STRING,
    series_no=INT,
    series=STRING,
    labels=ArrayType(STRING),
    data=ArrayType(DOUBLE),
)


def _parallel_arrays(
    label_col: str, value_col: str, order_by: str = "position"
) -> list[Column]:
    """Aggregate a chart's points into aligned ``labels`` and ``data`` arrays, preserving nulls."""
    point = struct(
        *alias_columns(order=col(order_by), label=col(label_col), value=col(value_col))
    )
    points = sort_array(collect_list(point))
    return alias_columns(
        labels=points["label"].cast("array<string>"),
        data=points["value"].cast("array<double>"),
    )


def chart_series(
    device_aggs: DataFrame, site_aggs: DataFrame, devices: DataFrame, sites: DataFrame
) -> DataFrame:
    """Build one row per dashboard chart series from the shared aggregates."""
    kpis = datasets.kpi_cards(device_aggs)
    trend = datasets.top_sites_trend(datasets.daily_trend(site_aggs, sites))
    by_series = trend.groupBy(
        *alias_columns(series_no=col("position"), series=col("site_name"))
    )
    battery_by_type = datasets.battery_by_type(device_aggs, devices)
    # The bars are collected into one row, so distributed row numbering has no benefit.
    battery_by_site = datasets.battery_by_site(site_aggs, sites, numbered_few)
    bar_charts = {
        "top_devices": (
            datasets.top_devices(device_aggs, devices),
            "label",
            "alert_count",
        ),
        "alert_breakdown": (datasets.alert_breakdown(site_aggs), "alert_type", "count"),
        "battery_by_type": (battery_by_type, "device_type", "avg_battery_pct"),
        "battery_by_site": (battery_by_site, "site_name", "avg_battery_pct"),
    }
    charts = {
        "kpi": kpis.select(
            *alias_columns(labels=lit(kpis.columns), data=array(*kpis.columns))
        ),
        "trend": by_series.agg(
            *_parallel_arrays("event_date", "event_count", order_by="event_date")
        ),
    }
    for chart, (points, label_col, value_col) in bar_charts.items():
        charts[chart] = points.agg(*_parallel_arrays(label_col, value_col))
    return conform_to_schema(
        union_with_label("chart", charts).fillna({"series_no": 1}), CHART_SERIES
    )


def refresh_report(
    spark: SparkSession, silver_location: str, report_location: str
) -> DataFrame:
    """Overwrite ``<report_location>/charts`` with one JSON line per series, and return the series.

    Each line also includes the report timestamp as ``generated_at``.
    """
    silver = SilverLayer(spark, silver_location)
    charts_path = f"{report_location}/charts"
    sites = silver.sites.read()
    devices = silver.devices.read()
    device_aggs, site_aggs = datasets.compute_shared_aggregates(silver.events.read())
    counts = (
        sites.groupBy().count(),
        devices.groupBy().count(),
        site_aggs.groupBy().sum("events"),
    )
    row_counts = union_with_label(
        "name", {name: df.toDF("count") for name, df in zip(silver.tables, counts)}
    )
    for name, count in row_counts.collect():
        log.info("Reporting on %d rows of %s", count or 0, name)
    series = chart_series(device_aggs, site_aggs, devices, sites)
    series = series.withColumn("generated_at", current_timestamp())
    # There are at most a dozen rows, and the dashboard page expects a single file.
    series.repartition(1).write.json(
        charts_path, mode="overwrite", ignoreNullFields=False
    )
    return spark.read.schema(CHART_SERIES).json(charts_path)
