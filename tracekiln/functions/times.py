"""Arithmetic on timezone-naive timestamps (`timestamp_ntz`).

`date_format`, `date_trunc` and `timestamp_diff` convert naive timestamps through the session time
zone, which shifts wall-clock times in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName, as_column

UNIX_EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Group 1 captures the local date and time; the UTC offset is optional.
_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"
)


def naive_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-style timestamp, dropping any offset without converting; null if invalid."""
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def timestamp_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in seconds as a decimal, so sums do not depend on row order."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in fractional seconds."""
    return exact_seconds(start, end).cast("double")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in microseconds."""
    return (exact_seconds(start, end) * 1_000_000).cast("long")


def whole_periods(start: ColumnOrName, end: ColumnOrName, seconds: int) -> Column:
    """Count the complete periods of length `seconds` between `start` and `end`."""
    return F.floor((as_column(end) - as_column(start)).cast("long") / seconds)


def seconds_to_hours(seconds: ColumnOrName) -> Column:
    """Convert seconds to fractional hours."""
    return as_column(seconds).cast("double") / SECONDS_PER_HOUR


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add `seconds` to a timestamp."""
    return as_column(time) + F.make_dt_interval(secs=F.lit(seconds))


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time))


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday of the week containing the timestamp."""
    return F.trunc(as_column(time).cast("date"), "week")


def days_covered(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the dates overlapping the non-empty, half-open interval [start, end)."""
    return F.sequence(as_column(start).cast("date"), _last_day(end))


def months_covered(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the first day of each month overlapping the non-empty interval [start, end)."""
    first_month = F.trunc(as_column(start).cast("date"), "month")
    return F.sequence(
        first_month, F.trunc(_last_day(end), "month"), F.expr("INTERVAL 1 MONTH")
    )


def _last_day(end: ColumnOrName) -> Column:
    return (as_column(end) - F.expr("INTERVAL 1 MICROSECOND")).cast("date")


def iso_timestamp(time: ColumnOrName) -> Column:
    """Format as YYYY-MM-DDThh:mm:ss, adding six fractional digits if microseconds are nonzero."""
    text = F.replace(as_column(time).cast("string"), F.lit(" "), F.lit("T"))
    has_fraction = F.date_part(F.lit("SECOND"), as_column(time)) != F.second(time)
    return F.rpad(text, F.when(has_fraction, 26).otherwise(19), F.lit("0"))


def plain_seconds(seconds: ColumnOrName) -> Column:
    """Format seconds to microsecond precision, e.g. 86400.0 or -0.25.

    The result has no exponent or redundant trailing zeros.
    """
    whole_seconds = as_column(seconds).cast("long")
    decimal_text = F.rtrim(
        as_column(seconds).cast("decimal(18,6)").cast("string"), F.lit("0")
    )
    is_whole = as_column(seconds) == whole_seconds
    return F.when(
        is_whole, F.concat(whole_seconds.cast("string"), F.lit(".0"))
    ).otherwise(decimal_text)
