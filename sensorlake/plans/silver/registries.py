"""Deduplicate and standardise the site master and the device registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorlake.functions.text import category, strip, title_case
from sensorlake.functions.times import parse_date
from sensorlake.operators.dedup import keep_first, keep_last
from sensorlake.rules import (
    ACTIVE,
    DEVICE_STATUSES,
    DEVICE_TYPES,
    SITE_CATEGORIES,
    UNKNOWN,
)
from sensorlake.schemas import DEVICE


def clean_sites(raw_sites: DataFrame) -> DataFrame:
    """Return one standardised row per site, keeping the first record by ``line_no``."""
    return keep_first(raw_sites, ["site_id"], ["line_no"]).select(
        "site_id",
        strip("site_name").alias("site_name"),
        title_case(strip("city")).alias("city"),
        title_case(strip("region")).alias("region"),
        category("site_category", SITE_CATEGORIES, UNKNOWN).alias("site_category"),
    )


def standardise_devices(df: DataFrame) -> DataFrame:
    """Standardise the device columns of registry records or updates, without dropping rows."""
    return df.withColumns(
        {
            "device_type": category("device_type", DEVICE_TYPES, UNKNOWN),
            "install_date": parse_date(col("install_date")),
            "firmware_version": strip("firmware_version"),
            "status": category("status", DEVICE_STATUSES, UNKNOWN),
        }
    )


def clean_devices(raw_devices: DataFrame) -> DataFrame:
    """Return one standardised row per device, keeping the entire last record by ``line_no``."""
    latest = keep_last(raw_devices, ["device_id"], ["line_no"])
    return standardise_devices(latest).select(*DEVICE.names)


def inactive_devices(devices: DataFrame) -> DataFrame:
    """Return the cleaned devices that are not active, including those with unknown status."""
    return devices.filter(col("device_id").isNotNull() & (col("status") != ACTIVE))
