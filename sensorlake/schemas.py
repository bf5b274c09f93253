"""Explicit schemas for the raw inputs and silver tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SITE = schema(
    site_id=STRING, site_name=STRING, city=STRING, region=STRING, site_category=STRING
)
DEVICE = schema(
    device_id=STRING,
    site_id=STRING,
    device_type=STRING,
    install_date=STRING,
    firmware_version=STRING,
    status=STRING,
)
EVENT = schema(
    event_id=STRING,
    event_ts=STRING,
    device_id=STRING,
    site_id=STRING,
    temperature_c=DOUBLE,
    battery_pct=DOUBLE,
    signal_strength=DOUBLE,
    alert_flag=BOOLEAN,
    alert_type=STRING,
)

ENTITIES = {"site_master": SITE, "devices": DEVICE, "sensor_events": EVENT}
EVENT_COLUMNS = tuple(EVENT.names)
READING_COLUMNS = ("temperature_c", "battery_pct", "signal_strength")

DELIVERED_LINES = schema(line_id=BIGINT, entity=STRING, file_name=STRING, line=STRING)

PARSED_EVENT = schema(
    **{
        field.name: TIMESTAMP_NTZ if field.name == "event_ts" else field.dataType
        for field in EVENT
    }
)

SILVER_SITES = SITE
SILVER_DEVICES = schema(
    **{
        field.name: DATE if field.name == "install_date" else field.dataType
        for field in DEVICE
    }
)
SILVER_EVENTS = schema(
    PARSED_EVENT,
    battery_pct_is_null=BOOLEAN,
    signal_strength_is_invalid=BOOLEAN,
    event_date=DATE,
    event_hour=INT,
    device_is_inactive=BOOLEAN,
)

# Audit columns stored with each row of the silver tables.
LOADED_AT = "_silver_loaded_at"
LOADED_BY = "_loaded_by"
LOAD_DATE = "_load_date"
ORIGINAL_VALUES = "_as_sent"

LOAD_TIME = schema(**{LOADED_AT: TIMESTAMP})
REPAIRABLE = schema(temperature_c=DOUBLE, signal_strength=DOUBLE, alert_type=STRING)
EVENT_AUDIT_FIELDS = schema(
    LOAD_TIME, **{LOADED_BY: STRING, LOAD_DATE: DATE, ORIGINAL_VALUES: REPAIRABLE}
)
STORED_EVENTS = schema(SILVER_EVENTS, EVENT_AUDIT_FIELDS)

RAW_TABLES = {
    "site_master": schema(schema(line_no=BIGINT), SITE),
    "devices": schema(schema(line_no=BIGINT), DEVICE),
    "device_updates": schema(
        schema(update_no=BIGINT, updated_at=TIMESTAMP_NTZ), DEVICE
    ),
    "sensor_events": schema(EVENT, received_at=TIMESTAMP_NTZ),
    "relay_events": schema(EVENT, received_at=TIMESTAMP_NTZ),
    "stored_events": schema(schema(row_id=BIGINT, batch_no=BIGINT), SILVER_EVENTS),
    "csv_lines": DELIVERED_LINES,
}
