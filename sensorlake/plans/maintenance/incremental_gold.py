"""Incrementally update a table of daily site counts as deliveries arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from sensorlake.functions.columns import is_one_of, alias_columns
from sensorlake.operators.joins import measured_lookup
from sensorlake.plans.gold.views import DAILY_COUNTS
from sensorlake.plans.maintenance.deliveries import DeliveryLedger
from sensorlake.plans.silver.layer import SilverLayer
from sensorlake.schemas import BIGINT, DATE, LOAD_DATE, STRING, schema
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import Table, distinct_values

_SITE_DAYS = schema(
    date=DATE,
    site_id=STRING,
    total_events=BIGINT,
    unique_devices_reporting=BIGINT,
    total_alerts=BIGINT,
    critical_alerts=BIGINT,
    delivery_count=BIGINT,
    last_changed=DATE,
)


class IncrementalDailyCounts:
    """Maintains counts per date and site, updating each site-day that receives new events.

    Distinct device counts are not additive across deliveries, so new events are appended to the
    silver table and each affected site-day is recomputed from its date partition. This also makes
    each batch idempotent.
    """

    def __init__(self, silver: SilverLayer) -> None:
        self._silver = silver
        self._applied = DeliveryLedger(silver, "daily_counts")
        self._site_days = Table(
            silver.spark, f"{silver.location}/site_days", _SITE_DAYS, ("date",)
        )

    def read(self) -> DataFrame:
        """Return one row of counts per date and site."""
        return self._site_days.read_or_empty()

    def load(self, raw_events: DataFrame, through: date | None = None) -> list[date]:
        """Apply pending deliveries up to ``through`` and return their dates."""
        return self._applied.load(raw_events, through, self._store_and_count)

    def _store_and_count(self, batch_events: DataFrame, _: list[date]) -> None:
        self._applied.store(batch_events)
        updated_counts = materialise(self._revised_site_days(batch_events), "site-days")
        self._site_days.upsert(updated_counts, ["date", "site_id"])

    def _revised_site_days(self, batch_events: DataFrame) -> DataFrame:
        """Recompute the counts for each site-day in ``batch_events``."""
        join_keys = ["event_date", "site_id"]
        dates = distinct_values(batch_events, "event_date")
        affected_keys = batch_events.select(
            *join_keys, lit(True).alias("is_revised")
        ).distinct()
        stored_events = self._silver.events.read().filter(
            is_one_of("event_date", dates)
        )
        load_metrics = alias_columns(
            delivery_count=count_distinct(LOAD_DATE), last_changed=F.max(LOAD_DATE)
        )
        return (
            measured_lookup(stored_events, affected_keys, join_keys, match_nulls=True)
            .filter("is_revised")
            .groupBy(col("event_date").alias("date"), "site_id")
            .agg(*map(expr, DAILY_COUNTS), *load_metrics)
        )
