"""Streaming aggregations that maintain running totals and update them when late events arrive.

Totals are kept in Spark's state store. Each batch emits the new values of the totals it changed,
so replaying a batch after a restart is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, isnotnull

from sensorlake.operators.ranking import top_n
from sensorlake.plans.dashboard.datasets import TOP_COUNT
from sensorlake.plans.gold.views import DEVICE_COUNTS, HOUR_SQL, HOURLY_MEASURES
from sensorlake.sources.snapshots import LoggedTable, latest_by
from sensorlake.streaming.feeds import event_stream
from sensorlake.streaming.runner import StreamJob, StreamTarget


def start_hourly_health(raw_events: DataFrame, target: StreamTarget) -> StreamJob:
    """Upsert event counts, alert counts and mean readings per hour and site."""
    hourly_health = (
        event_stream(raw_events)
        .groupBy("event_date", expr(HOUR_SQL).alias("hour"), "site_id")
        .agg(*map(expr, HOURLY_MEASURES))
    )
    table = target.table("site_hourly_health", hourly_health, ("event_date",))
    query = target.upsert(hourly_health, table, ["hour", "site_id"])
    return StreamJob([query], lambda: table.read_or_empty().drop("event_date"))


def start_device_totals(raw_events: DataFrame, target: StreamTarget) -> StreamJob:
    """Maintain event and alert totals per device, ranking the top devices in ``top_position``."""
    events = event_stream(raw_events.filter(isnotnull("device_id")))
    totals = events.groupBy("device_id").agg(*map(expr, DEVICE_COUNTS))
    location = f"{target.location}/device_alert_totals"
    table = LoggedTable(
        raw_events.sparkSession, location, totals.schema, latest_by("device_id")
    )

    def read_ranked_totals() -> DataFrame:
        current_totals = table.read()
        alerting_devices = current_totals.filter("total_alerts > 0")
        top_devices = top_n(
            alerting_devices, TOP_COUNT, desc("total_alerts"), "device_id"
        )
        ranks = top_devices.select("device_id", col("position").alias("top_position"))
        return current_totals.join(broadcast(ranks), "device_id", "left")

    return StreamJob(
        [target.on_changes(totals, location, table.apply)], read_ranked_totals
    )
