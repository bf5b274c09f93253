"""Infer the site of events whose ids have no match in the registries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from sensorlake.functions.text import normalise
from sensorlake.operators.joins import lookup


def _site_lookup_by_normalised_id(
    registry: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Map each normalised id to its ``site_id`` as ``output_col``, or null if it is not unique."""
    by_normalised_id = registry.groupBy(normalise(key).alias(f"{key}_spelling"))
    unambiguous_site = when(count("*") == 1, F.min("site_id"))
    return by_normalised_id.agg(unambiguous_site.alias(output_col))


def recovered_sites(
    events: DataFrame, devices: DataFrame, sites: DataFrame
) -> DataFrame:
    """Infer the most likely site for events with a missing or unknown site id.

    Returns one row per device and reported site. ``recovered_by`` is ``spelling`` if the id matches
    a known site ignoring case and padding, or else ``registry`` if the device is registered at a
    known site. Otherwise no site is recovered, and the label is ``missing_from_site_file`` if the
    device registry has the same unknown site as the events, or null if it does not.
    """
    pairs = events.groupBy("device_id", "site_id").agg(count("*").alias("event_count"))
    unmatched = lookup(pairs, sites, ["site_id"], "anti").withColumns(
        {f"{key}_spelling": normalise(key) for key in ("device_id", "site_id")}
    )
    lookup_tables = {
        "site_id_spelling": _site_lookup_by_normalised_id(
            sites, "site_id", "listed_site"
        ),
        "device_id": devices.select("device_id", col("site_id").alias("own_site")),
        "device_id_spelling": _site_lookup_by_normalised_id(
            devices, "device_id", "likely_site"
        ),
    }
    for key, lookup_table in lookup_tables.items():
        unmatched = lookup(unmatched, lookup_table, [key])
    unmatched = unmatched.withColumn(
        "registered_site", coalesce("own_site", "likely_site")
    )
    known_sites = sites.select(
        col("site_id").alias("registered_site"), col("site_id").alias("home")
    )
    unmatched = lookup(unmatched, known_sites, ["registered_site"])
    recovered_site = coalesce("listed_site", "home")
    recovery_method = (
        when(isnotnull("listed_site"), "spelling")
        .when(isnotnull("home"), "registry")
        .when(col("registered_site") == col("site_id"), "missing_from_site_file")
    )
    return unmatched.select(
        "device_id",
        "site_id",
        recovered_site.alias("recovered_site_id"),
        recovery_method.alias("recovered_by"),
        "event_count",
    )
