"""Data profiling of the raw tables, before any cleaning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    ifnull,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from sensorlake import rules
from sensorlake.functions.columns import alias_columns
from sensorlake.functions.numbers import nan_to_null
from sensorlake.functions.text import normalise
from sensorlake.operators.reshape import union_with_label, union_all
from sensorlake.plans.silver.events import replace_nans_with_null
from sensorlake.plans.silver.registries import inactive_devices
from sensorlake.schemas import DOUBLE, ENTITIES, EVENT_COLUMNS, STRING

# (table, column, allowed values, nullable)
_CATEGORY_COLUMNS = (
    ("site_master", "site_category", rules.SITE_CATEGORIES, False),
    ("devices", "device_type", rules.DEVICE_TYPES, False),
    ("devices", "status", rules.DEVICE_STATUSES, False),
    ("sensor_events", "alert_type", rules.ALERT_TYPES, True),
)


def defect_summary(raw_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return a single row with the raw event count for each known defect type."""

    def count_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")))

    distinct = (
        replace_nans_with_null(raw_events)
        .groupBy(*EVENT_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    by_device = distinct.groupBy("device_id").agg(
        *alias_columns(
            copies=F.sum("copies"),
            no_battery=count_rows(isnull("battery_pct")),
            sentinel=count_rows(col("signal_strength").isin(*rules.SIGNAL_SENTINELS)),
            repeated=F.sum(col("copies") - 1),
            alerts=count_rows(col("alert_flag")),
        )
    )
    totals = {
        "raw_rows": F.sum("copies"),
        "non_active_device_rows": count_rows(isnotnull("status")),
        "missing_battery_rows": F.sum("no_battery"),
        "sentinel_signal_rows": F.sum("sentinel"),
        "duplicate_rows": F.sum("repeated"),
        "alert_rows": F.sum("alerts"),
    }
    flagged = by_device.join(inactive_devices(devices), "device_id", "left")
    return flagged.agg(*alias_columns(**totals)).fillna(0)


def unlisted_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the invalid categorical values that cleaning would replace, with their row counts."""
    frames = []
    for table, column, allowed, nullable in _CATEGORY_COLUMNS:
        values = tables[table].select(
            *alias_columns(
                table_name=lit(table), column_name=lit(column), value=normalise(column)
            )
        )
        is_valid = ifnull(col("value").isin(*allowed), lit(nullable))
        frames.append(values.filter(~is_valid))
    by_value = union_all(frames).groupBy("table_name", "column_name", "value")
    return by_value.agg(count("*").alias("row_count"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each entity column's null count, exact distinct count, range and maximum length."""
    return union_with_label(
        "table_name",
        {name: _profile_columns(tables[name], ENTITIES[name]) for name in ENTITIES},
    )


def _to_generic_value(field: StructField) -> Column:
    """Wrap a column of any type in a common struct of ``text``, ``number`` and ``other``."""
    value = col(field.name)
    fields = {"text": lit(None), "number": lit(None), "other": lit(None)}
    if field.dataType == STRING:
        fields["text"] = value
    elif field.dataType == DOUBLE:
        fields["number"] = nan_to_null(value)
    else:
        fields["other"] = value
    return struct(*alias_columns(**fields)).cast(
        "struct<text: string, number: double, other: string>"
    )


def _profile_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Profile all columns in one scan by computing per-column value counts first."""
    unpivoted = df.select(posexplode(array(*map(_to_generic_value, schema)))).select(
        "pos", "col.*"
    )
    is_missing = isnull("text") & isnull("number") & isnull("other")
    profiles = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("pos")
        .agg(
            *alias_columns(
                row_count=F.sum("count"),
                null_count=F.sum(when(is_missing, col("count"))),
                distinct_count=count_if(~is_missing),
                min_number=F.min("number"),
                max_number=F.max("number"),
                max_length=F.max(length("text")),
            )
        )
    )
    column_names = df.sparkSession.tvf.posexplode(lit(schema.names)).toDF(
        "pos", "column_name"
    )
    count_cols = ["row_count", "null_count", "distinct_count"]
    return column_names.join(profiles, "pos", "left").drop("pos").fillna(0, count_cols)
