"""Cluster devices by behaviour for maintenance planning."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    zeroifnull,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.sources.scratch import materialise

_ROUNDING_DIGITS = 9


def device_features(events: DataFrame) -> DataFrame:
    """Compute the alert rate and mean readings of each device."""
    return (
        events.filter(isnotnull("device_id"))
        .groupBy("device_id")
        .agg(
            *alias_columns(
                alert_rate=count_if("alert_flag") / count("*"),
                avg_temperature_c=avg("temperature_c"),
                avg_battery_pct=avg("battery_pct"),
                avg_signal_strength_dbm=avg("signal_strength"),
            )
        )
    )


def _standardise(name: str, mean: float, stddev: float) -> Column:
    return zeroifnull(F.round((col(name) - mean) / stddev, _ROUNDING_DIGITS))


def segment_devices(
    events: DataFrame, num_segments: int = 5, seed: int = 42, num_partitions: int = 64
) -> DataFrame:
    """Return device features with a ``segment`` assigned by k-means on their standardised values.

    The result is deterministic: floating-point summation error is rounded off, and rows are
    repartitioned into a fixed ``num_partitions`` and sorted by device id before the seeded
    initialisation samples them. Like the seed, the partition count affects the initial centroids.
    """
    features = materialise(device_features(events), "device-features")
    names = features.columns[1:]
    moments = features.agg(
        *(struct(avg(name), stddev_pop(name)) for name in names)
    ).first()
    scaled_cols = [
        _standardise(name, mean, stddev)
        for name, (mean, stddev) in zip(names, moments, strict=True)
        if round(stddev or 0.0, _ROUNDING_DIGITS) > 0
    ]
    if not scaled_cols:
        return features.withColumn("segment", lit(0))

    points = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    partitioned = points.repartition(num_partitions, "device_id")
    # The block solver fails if there are fewer distinct devices than segments.
    k_means = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005, solver="row")
    model = k_means.setPredictionCol("segment").fit(
        partitioned.sortWithinPartitions("device_id")
    )
    return model.transform(points).drop("features")
