"""Impute missing battery readings with exact medians."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    ROW_OVERHEAD_BYTES,
    join_on,
    salted_lookup,
)
from sensorlake.operators.medians import (
    MAX_GROUP_VALUES,
    compress_tails,
    weighted_median,
)
from sensorlake.sources.scratch import materialise

# Partial aggregates that allow imputed values to be added to a group's mean battery level later.
BATTERY_TOTALS_SQL = "struct(sum(battery_pct) AS level_sum, count(battery_pct) AS levels, count(*) AS events)"


@dataclass(frozen=True)
class CardinalityHints:
    """Flags that enable low-cardinality optimisations. All are disabled by default."""

    few_levels: bool = False
    few_sites: bool = False


def measure_cardinality(df: DataFrame) -> CardinalityHints:
    """Estimate whether the distinct battery levels fit in one task and the sites in a broadcast.

    This scans two columns without a shuffle. Raw rows are valid input, because cleaning does not
    increase the cardinality of either column.
    """
    level_count, site_count, max_id_bytes = df.agg(
        approx_count_distinct("battery_pct", 0.1),
        approx_count_distinct("site_id", 0.1),
        zeroifnull(F.max(octet_length("site_id"))),
    ).first()
    return CardinalityHints(
        few_levels=level_count <= MAX_GROUP_VALUES,
        few_sites=site_count * (max_id_bytes + ROW_OVERHEAD_BYTES)
        <= BROADCAST_LIMIT_BYTES,
    )


def battery_fill_values(events: DataFrame, hints: CardinalityHints) -> DataFrame:
    """Return the battery fill value and its source for each ``site_id``, including null.

    Uses the site median, falling back to the global median of all events after imputing the other
    sites. The fallback is computed from value counts, without imputing individual events.
    """
    level_counts = events.groupBy("site_id", col("battery_pct").alias("value")).agg(
        count("*").alias("weight")
    )
    site_level_counts = level_counts
    if not hints.few_levels:
        level_counts = materialise(level_counts, "battery-levels")
        site_level_counts = compress_tails(level_counts, ["site_id"])
    site_stats = site_level_counts.groupBy("site_id").agg(
        F.sum("weight").alias("event_count"),
        F.sum(when(isnull("value"), col("weight")).otherwise(0)).alias("missing_count"),
        when(isnotnull("site_id"), weighted_median()).alias("site_median"),
    )

    # Selecting the site columns in their original order lets Spark reuse the aggregation's shuffle.
    global_counts = level_counts.select("weight", "value").union(
        site_stats.select("missing_count", "site_median")
    )
    global_counts = global_counts.groupBy("value").agg(F.sum("weight").alias("weight"))
    if not hints.few_levels:
        global_counts = compress_tails(
            materialise(global_counts.withColumn("pool", lit(0)), "pool"), ["pool"]
        )
    fill_value = coalesce("site_median", global_counts.agg(weighted_median()).scalar())
    fill_source = when(isnotnull("site_median"), "site").when(
        isnotnull("fill_value"), "global"
    )
    return site_stats.select("*", *alias_columns(fill_value=fill_value)).withColumn(
        "fill_source", fill_source
    )


def _with_fill_value(
    df: DataFrame, events: DataFrame, hints: CardinalityHints
) -> DataFrame:
    sites_to_impute = battery_fill_values(events, hints).filter("missing_count > 0")
    fill_values = sites_to_impute.select("site_id", "fill_value")
    if hints.few_sites:
        return join_on(
            df, broadcast(fill_values), ["site_id"], "left", match_nulls=True
        )
    return salted_lookup(df, fill_values, ["site_id"], match_nulls=True)


def fill_battery(events: DataFrame, hints: CardinalityHints) -> DataFrame:
    """Impute each missing ``battery_pct`` with its site's fill value."""
    battery_pct = coalesce("battery_pct", "fill_value")
    return (
        _with_fill_value(events, events, hints)
        .withColumn("battery_pct", battery_pct)
        .drop("fill_value")
    )


def fill_totals(
    groups: DataFrame, totals_column: str, events: DataFrame, hints: CardinalityHints
) -> DataFrame:
    """Add imputed battery readings to ``totals_column``. Each group must belong to a single site.

    Gives the same means as imputing before aggregation, but joins one row per group, not per event.
    """
    totals = col(totals_column)
    fill_value = col("fill_value")
    level_sum = (
        zeroifnull(totals["level_sum"])
        + (totals["events"] - totals["levels"]) * fill_value
    )
    imputed_totals = totals.withField("level_sum", level_sum).withField(
        "levels", totals["events"]
    )
    final_totals = when(
        fill_value.isNotNull() & (totals["levels"] < totals["events"]), imputed_totals
    ).otherwise(totals)
    return (
        _with_fill_value(groups, events, hints)
        .withColumn(totals_column, final_totals)
        .drop("fill_value")
    )
