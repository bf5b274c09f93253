"""Site activity aggregations that supplement the gold views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.operators.joins import lookup


def region_category_totals(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Count events, alerts, sites and devices by region and category, with subtotals and a total.

    ``level`` distinguishes subtotal nulls from nulls caused by events with no matching site.
    """
    site_device_counts = events.groupBy("site_id", "device_id").agg(
        *alias_columns(events=count("*"), alerts=count_if("alert_flag"))
    )
    grouping_levels = lit(["region_category", "region", "category", "total"])
    aggregations = {
        "event_count": F.sum("events"),
        "alert_count": F.sum("alerts"),
        "site_count": count_distinct("site_id"),
        "device_count": count_distinct("device_id"),
    }
    return (
        lookup(site_device_counts, sites, ["site_id"])
        .cube("region", "site_category")
        .agg(
            *alias_columns(
                level=get(grouping_levels, grouping_id().cast("int")), **aggregations
            )
        )
        .select("level", "region", "site_category", *aggregations)
    )


def hour_profiles(events: DataFrame) -> DataFrame:
    """Return 24 hourly rows of events, alerts and mean temperature per site, flagging the peak."""
    metrics = struct("event_count", "alert_count", "avg_temperature_c")
    site_window = Window.partitionBy("site_id")
    rank = row_number().over(site_window.orderBy(desc("event_count"), "event_hour"))
    return (
        events.filter(isnotnull("site_id"))
        .groupBy("site_id", "event_hour")
        .agg(
            *alias_columns(event_count=count("*"), alert_count=count_if("alert_flag")),
            avg("temperature_c").alias("avg_temperature_c"),
        )
        .groupBy("site_id")
        .agg(
            map_from_entries(collect_list(struct("event_hour", metrics))).alias(
                "by_hour"
            )
        )
        .withColumn("event_hour", explode(sequence(lit(0), lit(23))))
        .withColumn("figures", try_element_at("by_hour", "event_hour"))
        .select("site_id", "event_hour", "figures.*")
        .fillna(0, ["event_count", "alert_count"])
        .select(
            "site_id",
            "event_hour",
            "event_count",
            "alert_count",
            (col("event_count") / F.sum("event_count").over(site_window)).alias(
                "event_share"
            ),
            "avg_temperature_c",
            (rank == 1).alias("is_peak"),
        )
    )
