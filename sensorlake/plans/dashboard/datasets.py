"""Dashboard datasets computed from silver DataFrames.

Datasets take *partial aggregates*: rows that each represent some number of events. They can
therefore be computed from individual events or from a pre-aggregation shared by several charts.

Events are aggregated before they are joined to the dimension tables. Unlike the gold views, the
charts exclude events with a null grouping key and use half-even rounding.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    format_string,
    grouping,
    ifnull,
    isnotnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.functions.numbers import round_half_even
from sensorlake.operators.ranking import numbered, numbered_few, top_n
from sensorlake.sources.scratch import materialise

TOP_COUNT = 5


def to_unit_aggregates(events: DataFrame) -> DataFrame:
    """Convert each event to a partial aggregate with an event count of one."""
    battery_pct = col("battery_pct")
    metrics = {
        "events": lit(1),
        "levels": battery_pct.isNotNull().cast("int"),
        "level_sum": battery_pct,
    }
    return events.withColumns(metrics)


def compute_shared_aggregates(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate events by device and alert flag, and by date, site and alert type, in one scan."""
    device_keys = ["device_id", "alert_flag"]
    site_keys = ["event_date", "site_id", "alert_type"]
    sums = [F.sum(name).alias(name) for name in ("events", "levels", "level_sum")]
    grouped = to_unit_aggregates(events).groupingSets(
        [device_keys, site_keys], *device_keys, *site_keys
    )
    aggregates = materialise(
        grouped.agg(grouping("device_id").alias("is_by_site"), *sums), "tallies"
    )
    return aggregates.filter("is_by_site = 0"), aggregates.filter("is_by_site = 1")


def _with_site_name(df: DataFrame, sites: DataFrame) -> DataFrame:
    site_names = sites.select("site_id", "site_name")
    return df.join(site_names, "site_id", "left").select(*df.columns, "site_name")


def kpi_cards(aggregates: DataFrame) -> DataFrame:
    """Return one row of headline KPIs. All reporting devices are counted, regardless of status."""
    total_events = zeroifnull(F.sum("events"))
    total_alerts = zeroifnull(F.sum(when(col("alert_flag"), col("events"))))
    return aggregates.agg(
        *alias_columns(
            total_events=total_events,
            total_alerts=total_alerts,
            alert_rate=round_half_even(try_divide(100 * total_alerts, total_events), 1),
            unique_devices=count_distinct("device_id"),
        )
    )


def top_devices(
    aggregates: DataFrame, devices: DataFrame, limit: int = TOP_COUNT
) -> DataFrame:
    """Return the top devices by alert count, with their registered type, site and chart label."""
    alerts = aggregates.filter(col("alert_flag") & isnotnull("device_id"))
    alert_counts = alerts.groupBy("device_id").agg(F.sum("events").alias("alert_count"))
    label = format_string("%s (%s)", "device_id", ifnull("device_type", lit("?")))
    return (
        top_n(alert_counts, limit, desc("alert_count"), "device_id")
        .join(devices, "device_id", "left")
        .select("position", "device_id", "alert_count", "device_type", "site_id")
        .withColumn("label", label)
    )


def daily_trend(aggregates: DataFrame, sites: DataFrame) -> DataFrame:
    """Count events per date and site, and add the site name."""
    by_site_day = aggregates.filter(isnotnull("site_id")).groupBy(
        "event_date", "site_id"
    )
    return _with_site_name(by_site_day.agg(F.sum("events").alias("event_count")), sites)


def top_sites_trend(trend: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Build gap-filled series for the busiest site names from the output of :func:`daily_trend`.

    Sites with the same name are combined into one series. Every series has a point for each date
    on which any site reported, with missing counts filled with 0.
    """
    event_count = F.sum("event_count").alias("event_count")
    counts_by_date = map_from_entries(collect_list(struct("event_date", "event_count")))
    site_totals = (
        trend.groupBy("site_name", "event_date")
        .agg(event_count)
        .groupBy("site_name")
        .agg(event_count, counts_by_date.alias("by_date"))
        .filter(isnotnull("site_name"))
    )
    date_axis = trend.agg(sort_array(collect_set("event_date"))).scalar()
    count_on_date = zeroifnull(try_element_at("by_date", "event_date"))
    return (
        top_n(site_totals, limit, desc("event_count"), "site_name")
        .withColumn("date_axis", date_axis)
        .withColumn("event_date", explode("date_axis"))
        .select(
            "position", "site_name", "event_date", count_on_date.alias("event_count")
        )
    )


def alert_breakdown(aggregates: DataFrame) -> DataFrame:
    """Count events per alert type, ranked by descending count."""
    counts = aggregates.filter(isnotnull("alert_type")).groupBy("alert_type")
    counts = counts.agg(F.sum("events").alias("count"))
    return numbered_few(counts, desc("count"), "alert_type")


def _avg_battery_by_key(aggregates: DataFrame, key: str) -> DataFrame:
    """Compute the rounded ``avg_battery_pct`` for each non-null key.

    The null group is filtered out by its key count. Spark would push a predicate on the key itself
    down to the scan, and events cleaned on the fly would be shuffled again for their fill values.
    """
    mean = try_divide(F.sum("level_sum"), F.sum("levels"))
    agg_exprs = alias_columns(
        avg_battery_pct=round_half_even(mean, 1), keyed=count(key)
    )
    return aggregates.groupBy(key).agg(*agg_exprs).filter("keyed > 0").drop("keyed")


def battery_by_type(aggregates: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the event-weighted mean battery level per device type, ranked lowest first."""
    device_totals = aggregates.groupBy("device_id").agg(
        *alias_columns(level_sum=F.sum("level_sum"), levels=F.sum("levels"))
    )
    means = _avg_battery_by_key(
        device_totals.join(devices, "device_id", "left"), "device_type"
    )
    return numbered_few(means, asc_nulls_last("avg_battery_pct"), "device_type")


def battery_by_site(
    aggregates: DataFrame,
    sites: DataFrame,
    rank_fn: Callable[..., DataFrame] = numbered,
) -> DataFrame:
    """Compute the event-weighted mean battery level per site, ranked lowest first."""
    means = _avg_battery_by_key(aggregates, "site_id")
    return rank_fn(
        _with_site_name(means, sites), asc_nulls_last("avg_battery_pct"), "site_id"
    )
