"""Daily device downtime and availability per site."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.functions.times import SECONDS_PER_DAY, epoch_seconds
from sensorlake.operators.joins import lookup
from sensorlake.operators.reshape import union_all
from sensorlake.plans.alerts.grouping import outages


def _status_transition(time: str, delta: int) -> Column:
    """Build an offline (+1) or recovery (-1) transition with its effect on that day's downtime."""
    remaining_seconds = SECONDS_PER_DAY - pmod(
        epoch_seconds(time), lit(SECONDS_PER_DAY)
    )
    return struct(
        *alias_columns(
            date=col(time).cast("date"),
            change=lit(delta),
            seconds=delta * remaining_seconds,
        )
    )


def daily_availability(
    events: DataFrame, devices: DataFrame, as_of: Column
) -> DataFrame:
    """Compute each site's daily availability as the uptime fraction of its registered devices.

    Returns one row per site and date on which any of its devices reported or was in an outage.
    Ongoing outages count up to ``as_of``. Outages are never split by day: a running sum of their
    starts and ends gives the number open at the start of each day.
    """
    registered_devices = devices.dropna(subset=["device_id", "site_id"]).select(
        "device_id", "site_id"
    )
    outage_spans = outages(events).withColumn(
        "ended_at", coalesce("recovered_at", as_of)
    )
    transitions = inline(
        array(_status_transition("offline_at", 1), _status_transition("ended_at", -1))
    )
    device_activity = union_all(
        [
            outage_spans.select("device_id", transitions),
            events.select("device_id", col("event_date").alias("date")).distinct(),
        ]
    )
    site_days = (
        lookup(device_activity.fillna(0), registered_devices, ["device_id"], "inner")
        .groupBy("site_id", "date")
        .agg(
            count_if(col("change") > 0).alias("outages_started"),
            *alias_columns(change=F.sum("change"), seconds=F.sum("seconds")),
        )
    )
    device_counts = registered_devices.groupBy("site_id").agg(
        count("*").alias("device_count")
    )
    downtime_ratio = col("offline_seconds") / (col("device_count") * SECONDS_PER_DAY)
    return (
        _daily_offline_seconds(site_days)
        .join(device_counts, "site_id")
        .select("date", "site_id", "device_count", "outages_started", "offline_seconds")
        .withColumn("availability", 1 - downtime_ratio)
    )


def _daily_offline_seconds(site_days: DataFrame) -> DataFrame:
    """Compute offline seconds per site and date, filling in outage dates that have no events."""
    site_window = Window.partitionBy("site_id").orderBy("date")
    open_outages = col("still_open")
    is_original_date = col("days_on") == 0
    days_to_fill = when(open_outages > 0, datediff("next_date", "date") - 1).otherwise(
        0
    )
    original_date_seconds = (open_outages - col("change")) * SECONDS_PER_DAY + col(
        "seconds"
    )
    filled_date_seconds = open_outages * SECONDS_PER_DAY
    return (
        site_days.withColumn("still_open", F.sum("change").over(site_window))
        .withColumn("next_date", lead("date").over(site_window))
        .withColumn("days_on", explode(sequence(lit(0), days_to_fill)))
        .select(
            "site_id",
            *alias_columns(
                date=date_add("date", "days_on"),
                outages_started=when(
                    is_original_date, col("outages_started")
                ).otherwise(0),
                offline_seconds=when(is_original_date, original_date_seconds).otherwise(
                    filled_date_seconds
                ),
            ),
        )
    )
