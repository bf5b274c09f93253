"""Parsing of delivered lines as CSV files with headers, using declared schemas.

Each file is parsed using its own header, so files may differ in column order, quoting style and
extra or missing columns. Each non-empty data line is either parsed or rejected with a reason.
"""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    when,
)

from sensorlake.functions.columns import prevent_filter_pushdown, alias_columns
from sensorlake.functions.csv import any_malformed, parse_record_values, split_record
from sensorlake.operators.reshape import union_all
from sensorlake.plans.bronze.landing import filter_entity_lines
from sensorlake.schemas import BIGINT, ENTITIES, STRING, schema
from sensorlake.session import run_concurrently
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import Table

log = logging.getLogger(__name__)

QUARANTINE = schema(
    line_id=BIGINT, entity=STRING, file_name=STRING, reason=STRING, line=STRING
)


def file_headers(
    lines: DataFrame, entities: Collection[str] = tuple(ENTITIES), **extra_aggs: Column
) -> DataFrame:
    """Return each file's ``header_id``, column ``names``, ``data_lines`` count and extra aggregates."""
    files = (
        lines.filter(col("entity").isin(*entities))
        .groupBy("entity", "file_name")
        .agg(
            *alias_columns(
                header_id=F.min("line_id"),
                header=min_by("line", "line_id"),
                **extra_aggs,
            ),
            count_if(col("line") != "").alias("filled_lines"),
        )
    )
    has_header = col("header") != ""
    header_names = when(has_header, split_record(col("header")))
    return files.select(
        "entity",
        "file_name",
        "header_id",
        coalesce(header_names, array()).alias("names"),
        (col("filled_lines") - has_header.cast("int")).alias("data_lines"),
        *extra_aggs,
    )


def parse_entity(lines: DataFrame, headers: DataFrame, entity: str) -> DataFrame:
    """Parse the files in ``headers`` into typed rows, with a ``reason`` for each malformed line.

    Pass materialised headers so that Spark knows their size when planning the join. The lines are
    then shuffled only if there are too many files for a broadcast join.
    """
    entity_schema = ENTITIES[entity]
    index_exprs = [
        f"int(array_position(names, '{name}') - 1) AS place_of_{name}"
        for name in entity_schema.names
    ]
    layouts = filter_entity_lines(headers, entity).selectExpr(
        "file_name", "header_id", "size(names) AS width", *index_exprs
    )
    raw_values = {
        field: expr(f"get(fields, place_of_{field.name})") for field in entity_schema
    }
    reason = (
        when(isnull("fields"), "bad_quoting")
        .when(size("fields") != col("width"), "field_count")
        .when(
            any_malformed((raw, field.dataType) for field, raw in raw_values.items()),
            "bad_value",
        )
    )
    typed_cols = [
        raw.try_cast(field.dataType).alias(field.name)
        for field, raw in raw_values.items()
    ]
    return (
        filter_entity_lines(lines, entity)
        .join(layouts, "file_name")
        .filter("line_id > header_id AND line <> ''")
        .withColumn("fields", prevent_filter_pushdown(parse_record_values(col("line"))))
        .select(*lines.columns, reason.alias("reason"), *typed_cols)
    )


def read_entity(lines: DataFrame, entity: str) -> DataFrame:
    """Return an entity's valid rows with their ``line_id`` and log the number of rejected lines.

    The parsed rows are materialised, so repeated reads of the result do not parse them again.
    """
    headers = materialise(file_headers(lines, [entity]), "headers")
    parsed_df = parse_entity(lines, headers, entity).drop("entity", "file_name", "line")
    parsed_df = materialise(parsed_df, entity)
    total_count, rejected_count = parsed_df.agg(count("*"), count("reason")).first()
    log.info(
        "%s: read %d rows, left out %d lines",
        entity,
        total_count - rejected_count,
        rejected_count,
    )
    return parsed_df.filter("reason IS NULL").drop("reason")


def read_entities(lines: DataFrame) -> dict[str, DataFrame]:
    """Return the valid rows of all three entities, keyed by entity."""
    jobs = (partial(read_entity, lines, entity) for entity in ENTITIES)
    return dict(zip(ENTITIES, run_concurrently(lines.sparkSession, jobs), strict=True))


def quarantine(lines: DataFrame, location: str) -> DataFrame:
    """Overwrite ``<location>/unreadable_lines`` with the raw malformed lines and return them."""
    headers = materialise(file_headers(lines), "headers")
    parsed_df = union_all(
        parse_entity(lines, headers, entity).select(*QUARANTINE.names)
        for entity in ENTITIES
    )
    table = Table(lines.sparkSession, f"{location}/unreadable_lines", QUARANTINE)
    table.overwrite(parsed_df.filter(isnotnull("reason")))
    return table.read()


def header_drift(lines: DataFrame) -> DataFrame:
    """Report schema drift between each file's header and its entity's declared columns."""
    header_names = col("names")
    expected_names = coalesce(
        *(
            when(col("entity") == entity, lit(struct.names))
            for entity, struct in ENTITIES.items()
        )
    )

    def is_extra(name: Column, index: Column) -> Column:
        return ~array_contains(expected_names, name) | (
            array_position(header_names, name) <= index
        )

    in_header_order = array_intersect(header_names, expected_names)
    return file_headers(lines).select(
        "entity",
        "file_name",
        array_except(expected_names, header_names).alias("missing_columns"),
        F.filter(header_names, is_extra).alias("extra_columns"),
        (in_header_order != array_intersect(expected_names, header_names)).alias(
            "reordered"
        ),
        "data_lines",
    )
