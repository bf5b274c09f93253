"""Builders for small test inputs. All rows are synthetic."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.plans.silver.events import distinct_events, repair_readings
from sensorlake.schemas import ENTITIES, RAW_TABLES

START = datetime(2025, 3, 1)
HEADERS = {entity: ",".join(schema.names) for entity, schema in ENTITIES.items()}

_id_counter = count(1)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``START``, such as ``at(days=1, seconds=30)``."""
    return START + timedelta(**offset)


def event(time: datetime = START, **values) -> dict:
    """Build a valid raw event with a unique ID and no arrival delay; ``values`` override fields."""
    return {
        "event_id": f"EVT_{next(_id_counter):010}",
        "event_ts": f"{time:%Y-%m-%d %H:%M:%S}",
        "device_id": "DEV_1",
        "site_id": "SITE_1",
        "temperature_c": 20.0,
        "battery_pct": 50.0,
        "signal_strength": -60.0,
        "alert_flag": values.get("alert_type") is not None,
        "alert_type": None,
        "received_at": time,
    } | values


def make_silver_event(time: datetime = START, **values) -> dict:
    """Build a valid silver row, as a stream's first batch would have written it."""
    flags = dict.fromkeys(
        ("battery_pct_is_null", "signal_strength_is_invalid", "device_is_inactive"),
        False,
    )
    metadata = {"row_id": next(_id_counter), "batch_no": 0, "event_date": time.date()}
    return (
        event(time)
        | flags
        | metadata
        | {"event_ts": time, "event_hour": time.hour}
        | values
    )


def make_device(device_id: str | None = "DEV_1", **values) -> dict:
    """Build a device registry row with an auto-incrementing ``line_no``."""
    return {
        "line_no": next(_id_counter),
        "device_id": device_id,
        "site_id": "SITE_1",
        "device_type": "camera",
        "install_date": "2024-01-31",
        "firmware_version": "v1",
        "status": "active",
    } | values


def update(time: datetime, device_id: str | None = "DEV_1", **values) -> dict:
    """Build a device registry update with an auto-incrementing ``update_no``."""
    return {"update_no": next(_id_counter), "updated_at": time} | make_device(
        device_id, **values
    )


def site(site_id: str | None = "SITE_1", **values) -> dict:
    """Build a site master row with an auto-incrementing ``line_no``."""
    return {
        "line_no": next(_id_counter),
        "site_id": site_id,
        "site_name": "Depot",
        "city": "Town",
        "region": "North",
        "site_category": "office",
    } | values


def make_csv_line_rows(*files: tuple[str, str, list[str]]) -> list[dict]:
    """Build ``csv_lines`` rows from files given as ``(entity, file_name, lines)``."""
    return [
        {
            "line_id": next(_id_counter),
            "entity": entity,
            "file_name": name,
            "line": line,
        }
        for entity, name, lines in files
        for line in lines
    ]


def delivery(**data_lines: list[str]) -> list[dict]:
    """Build the rows of one CSV file per entity: a header, then that entity's data lines."""
    return make_csv_line_rows(
        *(
            (entity, f"{entity}.csv", [header, *data_lines.get(entity, [])])
            for entity, header in HEADERS.items()
        )
    )


def _to_arrow_table(rows: list[dict], columns: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(columns))


def create_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def raw(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named raw table."""
    return spark.createDataFrame(
        _to_arrow_table(rows, RAW_TABLES[name]), RAW_TABLES[name]
    )


def build_clean_events(spark: SparkSession, raw_events: list[dict]) -> DataFrame:
    """Return deduplicated, repaired events, as the reports expect them."""
    return repair_readings(distinct_events(raw(spark, "sensor_events", raw_events)))


def add_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to a raw table as one Parquet file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, RAW_TABLES[name]), table_dir / f"{uuid4().hex}.parquet"
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables. Omitted tables are empty, except ``csv_lines``, which gets headers."""
    for name, rows in (
        dict.fromkeys(RAW_TABLES, []) | {"csv_lines": delivery()} | tables
    ).items():
        add_file(data_dir, name, rows)
    return str(data_dir)


def list_data_files(directory: Path | str) -> set[str]:
    """List the Parquet files under a directory. Spark never reuses a file name on rewrite."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }
