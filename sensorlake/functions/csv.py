"""Strict RFC 4180 parsing of individual CSV lines.

Spark's CSV source maps columns by position, assumes one header for all files and tolerates
malformed quoting. Deliveries need mapping by name, per-file headers and strict quoting, so their
lines are parsed with these functions.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType

from sensorlake.rules import MISSING_VALUE_TOKENS
from sensorlake.schemas import BOOLEAN, DOUBLE

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_VALUE_PATTERNS = {
    DOUBLE: r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z",
    BOOLEAN: r"^(?i:true|false)\z",
}


def split_record(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if the quoting is malformed.

    Most lines contain no quotes and take a fast path that skips regex matching.
    """
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fast_path = when(~line.contains('"'), split(line, ","))
    return fast_path.when(line.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_record_values(line: Column) -> Column:
    """Split a line with :func:`split_record` and replace missing-value tokens with null."""
    return transform(
        split_record(line),
        lambda field: when(~field.isin(*MISSING_VALUE_TOKENS), field),
    )


def any_malformed(values: Iterable[tuple[Column, DataType]]) -> Column:
    """Check whether any non-null value has an invalid format for its declared type."""
    mismatches = (
        ~value.rlike(_VALUE_PATTERNS[dtype])
        for value, dtype in values
        if dtype in _VALUE_PATTERNS
    )
    return reduce(or_, mismatches, lit(False)).eqNullSafe(True)
