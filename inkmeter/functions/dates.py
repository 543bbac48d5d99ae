"""Date, week and duration expressions for ``timestamp_ntz`` columns stored in UTC.

Values are never converted to Spark's time-zone-aware timestamp type, so the session time zone has no effect.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    convert_timezone,
    date_add,
    date_format,
    date_sub,
    datediff,
    expr,
    extract,
    floor,
    format_string,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from inkmeter.periods import DateRange, LocalClock

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
REFERENCE_MONDAY = date(1970, 1, 5)


def instant(timestamp: datetime) -> Column:
    """Convert a UTC datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def in_time_range(
    ts_col: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is in ``[start, end)``. A bound of ``None`` leaves that side unbounded."""
    ts_col = col(ts_col) if isinstance(ts_col, str) else ts_col
    after_start = ts_col.isNotNull() if start is None else ts_col >= instant(start)
    return after_start if end is None else after_start & (ts_col < instant(end))


def in_date_range(day: Column | str, date_range: DateRange) -> Column:
    day = col(day) if isinstance(day, str) else day
    return (day >= lit(date_range.start)) & (day < lit(date_range.end))


def utc_day(ts_col: str = "timestamp") -> Column:
    return col(ts_col).cast("date")


def format_event_day(ts_col: str = "timestamp") -> Column:
    """Format the UTC date as ``YYYY-MM-DD``."""
    return utc_day(ts_col).cast("string")


def local_time(ts_col: str, clock: LocalClock) -> Column:
    """Convert a UTC timestamp to local time in the time zone of ``clock``.

    ``convert_timezone`` resolves both zone names for every row, which is several times slower than adding a
    fixed offset. It is only used as a fallback for older timestamps and days with an offset transition (DST).
    """
    fixed_offset_cases = [
        when(in_time_range(ts_col, start, end), col(ts_col) + interval_literal(offset))
        for start, end, offset in clock.steady_spans()
    ]
    return coalesce(
        *fixed_offset_cases, convert_timezone(lit("UTC"), lit(clock.zone), ts_col)
    )


def local_day(ts_col: str, clock: LocalClock) -> Column:
    return local_time(ts_col, clock).cast("date")


def week_start(day: Column | str, aligned_to: date = REFERENCE_MONDAY) -> Column:
    """Return the first day of the week containing ``day``. Weeks start on the weekday of ``aligned_to``."""
    return date_sub(day, pmod(datediff(day, lit(aligned_to)), lit(7)))


def days_spanned(start: Column, end: Column) -> Column:
    """Return an array of the dates from ``start`` to ``end``, inclusive."""
    start_date = start.cast("date")
    end_date = end.cast("date")
    return transform(
        sequence(lit(0), datediff(end_date, start_date)),
        lambda offset: date_add(start_date, offset),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds as a decimal."""
    return (end - start).cast("decimal(18,6)")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the complete 24-hour periods between ``start`` and a later ``end``."""
    return extract(lit("DAY"), end - start)


def epoch_micros(ts_col: str) -> Column:
    return (seconds_between(instant(EPOCH), col(ts_col)) * 1_000_000).cast("long")


def time_bucket(ts_col: str, width: timedelta = timedelta(minutes=15)) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp. ``width`` must be in whole seconds."""
    seconds = (col(ts_col) - instant(datetime.min)).cast("long")
    return call_function("div", seconds, lit(int(width.total_seconds())))


def format_period_label(first_day: Column, last_day: Column) -> Column:
    """For example ``July 28 - August 03, 2025``."""
    return concat(
        date_format(first_day, "MMMM dd"),
        lit(" - "),
        date_format(last_day, "MMMM dd, yyyy"),
    )


def format_day_label(day: Column) -> Column:
    """For example ``Thursday, July 31, 2025``."""
    return date_format(day, "EEEE, MMMM dd, yyyy")


def format_duration(seconds: Column) -> Column:
    """Format seconds as ``m:ss``, rounding down. Minutes can exceed 59, and null input returns null."""
    minutes = floor(seconds / 60)
    remaining_seconds = pmod(floor(seconds), lit(60))
    return when(
        seconds.isNotNull(), format_string("%d:%02d", minutes, remaining_seconds)
    )
