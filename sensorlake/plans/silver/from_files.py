"""Build the silver layer from CSV file deliveries."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from sensorlake.plans.bronze.landing import (
    MissingEntityError,
    read_raw_folders,
    require_entities,
)
from sensorlake.plans.bronze.parsing import read_entities
from sensorlake.plans.silver.layer import SilverLayer, record_counters, write_silver
from sensorlake.rules import DEFAULT_LIMITS, ReadingLimits

log = logging.getLogger(__name__)


def _open_delivery(
    spark: SparkSession, location: str, fallback: str | None
) -> DataFrame:
    try:
        lines = read_raw_folders(spark, location)
        require_entities(lines)
    except (MissingEntityError, Py4JJavaError, PySparkException) as error:
        if fallback is None:
            raise
        log.warning(
            "Can't read %s (%s); using %s", location, type(error).__name__, fallback
        )
        return _open_delivery(spark, fallback, None)
    return lines


def build_silver_from_files(
    spark: SparkSession,
    raw_location: str,
    silver_location: str,
    fallback_location: str | None = None,
    limits: ReadingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Clean a delivery, write it to ``silver_location`` and return the load counters.

    ``raw_location`` holds landed deliveries or plain CSV files. If it is unreadable or missing an
    entity, the whole delivery is read from ``fallback_location``; the two are never mixed.
    """
    lines = _open_delivery(spark, raw_location, fallback_location)
    line_no = struct("landing", "line_id")
    raw = {
        name: df.withColumn("line_no", line_no)
        for name, df in read_entities(lines).items()
    }
    silver = SilverLayer(spark, silver_location)
    write_silver(raw, silver, limits)
    return record_counters(raw, silver)
