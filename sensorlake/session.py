"""SparkSession setup with tuned defaults, and helpers for running jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join partition is worth the extra shuffle that it sometimes causes.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Applies to runtime statistics only. A registry this size is cheaper to broadcast than shuffle.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Medians and sketches are grouped by site; keep hash aggregation for a few thousand groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The jobs run many small plans that share their cleaning steps; compile each step only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "sensorlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The recommended settings affect performance only, not results."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that aren't already set. Queries started in the block keep them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that a small job doesn't leave the cluster idle.

    Waits for all jobs to finish, then returns their results or raises the first error in job order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
