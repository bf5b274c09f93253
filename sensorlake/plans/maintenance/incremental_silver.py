"""Incrementally load daily deliveries into the silver event table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
)

from sensorlake.operators.medians import running_medians
from sensorlake.plans.maintenance.deliveries import DeliveryLedger
from sensorlake.plans.silver.layer import SilverLayer
from sensorlake.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    EVENT_COLUMNS,
    LOAD_DATE,
    STRING,
    schema,
)
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import Table

_BATTERY_HISTOGRAM_SCHEMA = schema(
    site_id=STRING, value=DOUBLE, weight=BIGINT, load_date=DATE
)


class IncrementalSilver:
    """Appends each delivery to the silver event table as new files. Existing rows never change.

    A missing battery reading is imputed with its site's median as of the load date. A histogram
    of each delivery's battery levels is stored alongside the events, so computing the median
    never requires scanning historical events.
    """

    def __init__(self, silver: SilverLayer) -> None:
        self._silver = silver
        self._loaded = DeliveryLedger(silver, "daily_load")
        histogram_path = f"{self._loaded.location}/battery_levels"
        self._levels = Table(
            silver.spark, histogram_path, _BATTERY_HISTOGRAM_SCHEMA, ("load_date",)
        )

    def read(self) -> DataFrame:
        """Return one row per stored event, with its delivery date as ``load_date``."""
        load_date = col(LOAD_DATE).alias("load_date")
        return self._silver.events.read().select(
            *EVENT_COLUMNS, "battery_pct_is_null", load_date
        )

    def load(self, raw_events: DataFrame, through: date | None = None) -> list[date]:
        """Load pending deliveries and return their dates.

        Each delivery is loaded only once, so set ``through`` to the last complete day. A delivery
        is marked as completed after its events are written; a restart appends only missing events.
        """
        return self._loaded.load(raw_events, through, self._fill_and_store)

    def _fill_and_store(self, events: DataFrame, deliveries: list[date]) -> None:
        events = events.withColumn("load_date", col(LOAD_DATE))
        self._levels.replace_partitions(_battery_histogram(events))
        events = events.join(
            self._medians(deliveries), ["site_id", "load_date"], "left"
        )
        self._loaded.store(
            events.withColumn("battery_pct", coalesce("battery_pct", "median"))
        )

    def _medians(self, deliveries: list[date]) -> DataFrame:
        """Return each site's running median battery level after each delivery."""
        dates = lit(deliveries)
        load_date = col("load_date")
        # Previously loaded deliveries map to step 0, so they count towards every median.
        step = greatest(array_position(dates, load_date) - 1, lit(0))
        histogram = (
            self._levels.read_or_empty()
            .filter(load_date.isin(self._loaded.finished() + deliveries))
            .withColumn("step", step)
        )
        medians = running_medians(histogram, "site_id", len(deliveries))
        daily_medians = medians.select(
            "site_id", get(dates, "step").alias("load_date"), "median"
        )
        return materialise(daily_medians, "medians")


def _battery_histogram(events: DataFrame) -> DataFrame:
    readings = events.dropna(subset=["site_id", "battery_pct"])
    by_level = readings.groupBy(
        "site_id", "load_date", col("battery_pct").alias("value")
    )
    return by_level.agg(count("*").alias("weight"))
