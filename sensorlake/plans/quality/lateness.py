"""Late-arrival metrics, used to determine when a day's data is complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from sensorlake.functions.columns import alias_columns
from sensorlake.functions.times import exact_seconds_between
from sensorlake.operators.joins import join_on
from sensorlake.operators.medians import compress_tails, weighted_median
from sensorlake.sources.scratch import materialise

_SITE_DAY = ["event_date", "site_id"]


def arrival_delays(arrivals: DataFrame) -> DataFrame:
    """Compute delay metrics per date and site from events with their earliest ``received_at``.

    Nearly every delay is distinct, so median candidates for a high-volume site are narrowed down
    across multiple tasks.
    """
    delays = arrivals.select(
        col("event_ts").cast("date").alias("event_date"),
        "site_id",
        "received_at",
        *alias_columns(
            value=exact_seconds_between("event_ts", "received_at"), weight=lit(1)
        ),
    )
    delays = materialise(delays, "delays")
    totals = delays.groupBy(*_SITE_DAY).agg(
        *alias_columns(
            event_count=count("*"),
            after_day_end=count_if(col("received_at").cast("date") > col("event_date")),
            max_delay_s=F.max("value"),
            complete_at=F.max("received_at"),
        )
    )
    compressed = compress_tails(delays, _SITE_DAY).groupBy(*_SITE_DAY)
    medians = compressed.agg(weighted_median().alias("median_delay_s"))
    return join_on(totals, medians, _SITE_DAY, "inner", match_nulls=True).select(
        *_SITE_DAY,
        "event_count",
        "after_day_end",
        "median_delay_s",
        "max_delay_s",
        "complete_at",
    )
