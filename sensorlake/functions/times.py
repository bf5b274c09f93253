"""Strict parsing and arithmetic for timestamps without a time zone (``TIMESTAMP_NTZ``).

These functions don't use the session time zone, so daylight saving time never shifts a reading.
"""

from collections.abc import Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, when

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, or return null if invalid."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, or return null if invalid."""
    return when(
        text.rlike(rf"^{_DATE_PATTERN} \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def _elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed interval. Avoids ``timestamp_diff``, which uses the session time zone."""
    start, end = (col(time) if isinstance(time, str) else time for time in (start, end))
    return end - start


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``."""
    return _elapsed(start, end).cast("bigint")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return seconds from ``start`` to ``end``, including the fractional part."""
    return _elapsed(start, end).cast("decimal(20, 6)").cast("double")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional days from ``start`` to ``end``, at 86,400 seconds per day."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def epoch_seconds(time: Column | str) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), time)


def time_bucket(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``time``."""
    return floor(epoch_seconds(time) / bucket_seconds)


def is_on_dates(time: str, dates: Iterable[date]) -> Column:
    """Check whether a timestamp is on any of the dates, using ranges that allow file skipping."""
    consecutive_groups = groupby(
        enumerate(sorted(dates)), lambda pair: pair[1].toordinal() - pair[0]
    )
    range_predicates = [
        f"{time} BETWEEN TIMESTAMP_NTZ '{days[0]}' AND TIMESTAMP_NTZ '{days[-1]} 23:59:59.999999'"
        for days in ([day for _, day in group] for _, group in consecutive_groups)
    ]
    return expr(" OR ".join(range_predicates) or "false")
