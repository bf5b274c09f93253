"""Resumable end-to-end pipeline, from delivered files to the report."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from sensorlake.plans.bronze.landing import land, require_entities
from sensorlake.plans.dashboard.report import refresh_report
from sensorlake.plans.gold import catalog
from sensorlake.plans.gold.views import SITE_DAILY_KPIS
from sensorlake.plans.silver.from_files import build_silver_from_files
from sensorlake.plans.silver.layer import SilverLayer
from sensorlake.schemas import DELIVERED_LINES
from sensorlake.sources.filesystem import read_state_file, write_note
from sensorlake.sources.raw import read_raw
from sensorlake.sources.scratch import scratch_location

log = logging.getLogger(__name__)


def _fingerprint(lines: DataFrame) -> str:
    """Fingerprint a delivery by line count and checksum, for change detection."""
    count, checksum = lines.agg(
        F.count("*"), bit_xor(xxhash64(*DELIVERED_LINES.names))
    ).first()
    return f"delivery:{count}:{checksum}"


def run_all(
    lines: DataFrame, base_location: str, database: str = catalog.DEFAULT_DATABASE
) -> list[str]:
    """Land a delivery, build silver, publish gold and write the report; return the stages run.

    Each stage overwrites its entire output and is checkpointed only on completion. A rerun with
    the same delivery resumes at the first incomplete stage, so no stage reads partially written
    data. A different delivery restarts from the first stage.
    """
    require_entities(lines)
    spark = lines.sparkSession
    silver = SilverLayer(spark, f"{base_location}/silver")
    stages: dict[str, Callable[[], object]] = {
        "land": lambda: land(lines, base_location),
        "silver": lambda: build_silver_from_files(
            spark, f"{base_location}/raw", silver.location
        ),
        "publish": lambda: catalog.publish(silver, database),
        "report": lambda: refresh_report(
            spark, silver.location, f"{base_location}/report"
        ),
    }

    state_path = f"{base_location}/_finished_stages"
    fingerprint = _fingerprint(lines)
    completed = read_state_file(spark, state_path).split()
    if fingerprint not in completed:
        completed = [fingerprint]
        write_note(spark, state_path, fingerprint)
    if "publish" in completed and not catalog.is_published(spark, database):
        # Without a metastore, catalog entries are lost when the publishing session ends.
        completed.remove("publish")

    pending = [name for name in stages if name not in completed]
    for name in pending:
        log.info("Running stage %s", name)
        stages[name]()
        completed.append(name)
        write_note(spark, state_path, "\n".join(completed))
    return pending


def csv_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV delivery and return the published daily view."""
    database = catalog.scratch_database()
    run_all(
        read_raw(spark, data_dir, "csv_lines"),
        scratch_location(spark, "lake"),
        database,
    )
    return spark.table(f"{database}.{SITE_DAILY_KPIS.name}")
