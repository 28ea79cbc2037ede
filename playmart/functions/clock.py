"""Date and time expressions for timezone-naive timestamps.

Telemetry timestamps have no time zone. Spark's ``date_trunc``, ``timestampdiff`` and
``unix_timestamp`` use the session time zone and give incorrect results around DST transitions, so
these helpers use offsets from a fixed origin. The ``*_sql`` variants are for view definitions.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, datediff, lit, timestamp_seconds, trunc

from playmart.functions import ColumnOrName, as_column

SECOND = 1
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Midnight on a Monday. No parseable timestamp is earlier, so truncating offsets always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Matches a date with an optional time. A zone suffix is allowed only after a time and is discarded.
_TIMESTAMP_PATTERN = (
    r"^ *(?!0000)(\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?|(?= *\z)))"
    r"(?:Z|[+-]\d\d:\d\d)? *\z"
)
# Fast path for the common format, which needs no regex extraction.
_PLAIN_TIMESTAMP_PATTERN = r"^[12]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d(?:\z|\.\d{1,6}\z)"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a timestamp string, ignoring its zone; invalid input yields null."""
    extracted = f"regexp_extract({expr}, r'{_TIMESTAMP_PATTERN}', 1)"
    return f"try_cast(if({expr} RLIKE r'{_PLAIN_TIMESTAMP_PATTERN}', {expr}, {extracted}) AS timestamp_ntz)"


def time_bucket_sql(timestamp: str, unit_seconds: int) -> str:
    """Return the SQL equivalent of :func:`time_bucket`."""
    return f"(cast({timestamp} - {_ORIGIN} AS bigint) div {unit_seconds})"


def time_bucket(timestamp: ColumnOrName, unit_seconds: int) -> Column:
    """Return the index of the bucket of width ``unit_seconds`` that contains ``timestamp``.

    The difference between two indexes is the number of bucket boundaries crossed.
    """
    offset_seconds = (as_column(timestamp) - F.expr(_ORIGIN)).cast("bigint")
    return call_function("div", offset_seconds, lit(unit_seconds))


def time_bucket_start(bucket: ColumnOrName, unit_seconds: int) -> Column:
    """Return the start timestamp for a bucket index."""
    return F.expr(_ORIGIN) + duration(unit_seconds) * as_column(bucket)


def truncate(timestamp: ColumnOrName, unit_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its time bucket."""
    return time_bucket_start(time_bucket(timestamp, unit_seconds), unit_seconds)


def duration(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds}' SECOND")


def next_microsecond(timestamp: ColumnOrName) -> Column:
    """Return the next representable timestamp, one microsecond later."""
    return as_column(timestamp) + F.expr("INTERVAL 1 MICROSECOND")


def microseconds(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds from the fixed origin to ``timestamp``."""
    return (seconds_between(F.expr(_ORIGIN), timestamp) * 1_000_000).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds as a decimal, so sums are exact regardless of order."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar days between two dates or timestamps."""
    return datediff(end, start).cast("bigint")


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def week_of(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(date_of(timestamp), "week")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def as_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Interpret a naive timestamp as UTC, since watermarks require timezone-aware timestamps."""
    return timestamp_seconds(seconds_between(F.expr(_EPOCH), timestamp))
