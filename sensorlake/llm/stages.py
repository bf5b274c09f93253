"""Run document pipeline stages with checkpointing, so that an interrupted run can resume."""

import json
import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64

from sensorlake.sources.filesystem import read_state_file, escape_glob, write_note

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_PROGRESS_FILE = "progress.json"

log = logging.getLogger(__name__)


def _fingerprint(docs: DataFrame) -> str:
    """Compute an order-independent fingerprint that changes when any row changes."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
    count, checksum = docs.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{count}:{checksum}"


def _load_completed_stages(
    spark: SparkSession, checkpoint_dir: str, fingerprint: str
) -> list[tuple[str, str]]:
    """Return the last run's completed (stage, table) pairs if its input fingerprint matches."""
    progress = json.loads(
        read_state_file(spark, f"{checkpoint_dir}/{_PROGRESS_FILE}") or "{}"
    )
    return (
        list(progress["tables"].items())
        if progress.get("source") == fingerprint
        else []
    )


def materialise_stages(
    docs: DataFrame, stages: Sequence[Stage], data_dir: str, checkpoint_dir: str
) -> dict[str, str]:
    """Run the stages in order and return each stage's output path under ``checkpoint_dir``.

    A rerun with the same documents resumes after the last completed stage. Stages are identified by
    name and position, so changing a stage's code or config requires a new name or directory.
    Each attempt writes a separate table, and nothing in ``checkpoint_dir`` is ever deleted.
    """
    spark = docs.sparkSession
    fingerprint = _fingerprint(docs)
    completed = _load_completed_stages(spark, checkpoint_dir, fingerprint)
    tables = {}
    for name, stage in stages:
        if completed and completed[0][0] == name:
            tables[name] = completed.pop(0)[1]
        else:
            log.info("Running stage %s", name)
            completed, tables[name] = [], f"{name}-{uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(
                f"{checkpoint_dir}/{tables[name]}"
            )
            progress = json.dumps({"source": fingerprint, "tables": tables}, indent=1)
            write_note(spark, f"{checkpoint_dir}/{_PROGRESS_FILE}", progress)
        docs = spark.read.parquet(escape_glob(f"{checkpoint_dir}/{tables[name]}"))
    return {name: f"{checkpoint_dir}/{table}" for name, table in tables.items()}
