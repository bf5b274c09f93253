"""Splittable reader for CSV files with multiline quoted fields.

A line ends a record if the cumulative quote count at its end is even. Quotes are counted within
each file split, and a summary of the splits determines which start inside a quoted field.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from sensorlake.functions.columns import alias_columns
from sensorlake.operators.reshape import union_all
from sensorlake.schemas import DELIVERED_LINES
from sensorlake.sources.csv_files import find_entity_paths, url_decode
from sensorlake.sources.filesystem import list_names
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import conform_to_schema, empty_dataframe

# Daily input directories have names that end with the date.
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
MAX_RECORD_BYTES = 2**26
_SPLIT_KEYS = ["file_name", "split_start"]


class OpenQuoteError(ValueError):
    """Raised when an unclosed quote makes a record too large for a single task."""


def read_csv_records(
    spark: SparkSession,
    folder: str,
    entity: str,
    longest_record: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read an entity's CSV records into the ``DELIVERED_LINES`` schema, numbered within each file.

    Files are read from ``folder`` and from daily subdirectories such as ``2025-03-01``. Names may
    repeat across days, so the ``file_name`` of a daily file is prefixed with its date and a slash.

    An unclosed quote can turn the rest of a file into one record. :class:`OpenQuoteError` is
    raised, before any records are assembled, if a multiline one exceeds ``longest_record`` bytes.
    """
    date_dirs = [
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if re.search(f"{DATE_PATTERN}$", name)
    ]
    date_prefix = regexp_extract(
        "_metadata.file_path", f"({DATE_PATTERN}/)(?:{entity}/)?[^/]+$", 1
    )
    line_dfs = [
        _read_physical_lines(spark, paths, prefix)
        for dirs, prefix in (([folder], lit("")), (date_dirs, date_prefix))
        if (
            paths := [
                path
                for dir_path in dirs
                for path in find_entity_paths(spark, dir_path, entity)
            ]
        )
    ]
    if not line_dfs:
        return empty_dataframe(spark, DELIVERED_LINES)
    records = _assemble_records(union_all(line_dfs), longest_record)
    return conform_to_schema(records.withColumn("entity", lit(entity)), DELIVERED_LINES)


def _read_physical_lines(
    spark: SparkSession, paths: list[str], prefix: Column
) -> DataFrame:
    return spark.read.text(paths, lineSep="\n", pathGlobFilter="*.csv").select(
        concat(prefix, url_decode("_metadata.file_name")).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        *alias_columns(row=monotonically_increasing_id(), line=col("value")),
    )


def _with_running_counts(lines: DataFrame) -> DataFrame:
    """Add running quote parity and line counts per split, and size statistics on its last line."""
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("row")
    quote_count = octet_length("line") - octet_length(replace("line", lit('"')))
    parity = col("odd")
    size = octet_length("line") + 1
    odd_line_count = F.sum(parity).over(split_window)
    running_cols = {
        "flips": parity != lag(parity, default=0).over(split_window),
        "odd_lines": odd_line_count,
        "even_lines": count("*").over(split_window) - odd_line_count,
        "is_last": lead("row").over(split_window).isNull(),
    }
    size_aggs = {
        "all_bytes": F.sum(size),
        "odd_bytes": F.sum(size * parity),
        "longest_line": F.max(size),
    }
    return (
        lines.withColumn("odd", F.sum(quote_count).over(split_window) % 2)
        .withColumns(
            running_cols
            | {name: agg.over(split_window) for name, agg in size_aggs.items()}
        )
        .withColumns({name: when(col("is_last"), col(name)) for name in size_aggs})
    )


def _completed_record_count() -> Column:
    """Count a split's records so far. If it starts inside a quoted field, they end on odd parity."""
    return when(col("opens_inside") == 1, col("odd_lines")).otherwise(col("even_lines"))


def _split_summary(lines_with_counts: DataFrame) -> DataFrame:
    """Return each split's initial quote state, preceding record count and record size bound.

    ``size_bound`` is the size of the file's lines so far that end inside a quoted field, plus one
    closing line. Only the last line of each split is needed, so the scan skips most Parquet pages.
    """
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    parity = col("odd")
    record_count = _completed_record_count()
    open_quote_bytes = expr("if(opens_inside = 1, all_bytes - odd_bytes, odd_bytes)")
    running_totals = alias_columns(
        earlier=F.sum(record_count).over(file_window) - record_count,
        size_bound=F.sum(open_quote_bytes).over(file_window) + col("longest_line"),
    )
    return (
        lines_with_counts.filter("is_last")
        .withColumn("opens_inside", (F.sum(parity).over(file_window) - parity) % 2)
        .select(*_SPLIT_KEYS, "opens_inside", *running_totals)
    )


def _assemble_records(lines: DataFrame, longest_record: int) -> DataFrame:
    """Assemble lines into one row per record, with its index in the file as ``line_id``.

    Multiline records are materialised, so they aren't reassembled each time the result is read.
    """
    lines_with_counts = materialise(_with_running_counts(lines), "csv-lines")
    splits = materialise(_split_summary(lines_with_counts), "splits")
    is_record_end = col("odd") == col("opens_inside")
    line_id = col("earlier") + _completed_record_count() - is_record_end.cast("int")
    numbered_lines = lines_with_counts.join(splits, _SPLIT_KEYS).withColumn(
        "line_id", line_id
    )

    is_single_line = is_record_end & ~col("flips")
    sorted_lines = sort_array(collect_list(struct("split_start", "row", "line")))[
        "line"
    ]
    fragments = numbered_lines.filter(~is_single_line).groupBy("file_name", "line_id")
    record_sizes = fragments.agg(F.sum(octet_length("line") + 1).alias("size"))
    may_exceed_limit = not splits.filter(col("size_bound") > longest_record).isEmpty()
    if may_exceed_limit and (
        oversized := record_sizes.filter(col("size") > longest_record).first()
    ):
        raise OpenQuoteError(
            f"A quote in record {oversized.line_id + 1} of {oversized.file_name}"
            f" stays open over {oversized.size} bytes."
        )
    multiline_df = materialise(
        fragments.agg(array_join(sorted_lines, "\n").alias("line")), "csv-records"
    )
    records = (
        numbered_lines.filter(is_single_line)
        .select(*multiline_df.columns)
        .union(multiline_df)
    )
    return records.withColumn("line", regexp_replace("line", r"\r\z", ""))
