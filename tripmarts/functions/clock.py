"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``timestamp_diff`` and ``unix_timestamp`` use the session time zone and give incorrect
results around daylight saving transitions. These expressions are independent of the time zone.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofweek,
    expr,
    format_string,
    hour,
    lit,
    make_dt_interval,
    month,
    trunc,
    unix_date,
    year,
)

from tripmarts.functions.columns import ColumnOrName, any_of, as_column

MINUTES_PER_DAY = 1440
HOURS_PER_WEEK = 168


def date_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(date_of(time), "month")


def format_month(time: ColumnOrName) -> Column:
    """Format the month as YYYY-MM."""
    return format_string("%04d-%02d", year(time), month(time))


def truncate_to_day(time: ColumnOrName) -> Column:
    return date_of(time).cast("timestamp_ntz")


def hour_start(time: ColumnOrName) -> Column:
    return truncate_to_day(time) + make_dt_interval(hours=hour(time))


def hours_since(start_date: date, time: ColumnOrName) -> Column:
    """Return the number of whole wall-clock hours since the start of ``start_date``."""
    return datediff(date_of(time), lit(start_date)) * 24 + hour(time)


def epoch_minute(time: ColumnOrName) -> Column:
    """Return the number of whole wall-clock minutes since 1970-01-01 00:00."""
    minute_of_day = (
        (as_column(time) - truncate_to_day(time)).cast("interval minute").cast("bigint")
    )
    return unix_date(date_of(time)).cast("bigint") * MINUTES_PER_DAY + minute_of_day


def day_of_week(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_of(time)) - 1


def is_weekend(time: ColumnOrName) -> Column:
    return day_of_week(time).isin(0, 6)


def within_dates(time: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Build a filter for timestamps in an inclusive date range. Supports Parquet predicate pushdown."""
    start, end = (
        lit(bound).cast("timestamp_ntz")
        for bound in (f"{start_date} 00:00:00", f"{end_date} 23:59:59.999999")
    )
    return as_column(time).between(start, end)


def date_ranges(dates: Iterable[date]) -> list[tuple[date, date]]:
    """Merge consecutive dates into inclusive (start, end) ranges."""
    ranges = []
    for day in sorted(dates):
        start_date = (
            ranges.pop()[0] if ranges and (day - ranges[-1][1]).days <= 1 else day
        )
        ranges.append((start_date, day))
    return ranges


def on_dates(time: ColumnOrName, dates: Iterable[date]) -> Column:
    """Build a filter for timestamps on any of the given dates. Supports Parquet predicate pushdown."""
    return any_of(
        [
            within_dates(time, start_date, end_date)
            for start_date, end_date in date_ranges(dates)
        ]
    )


def from_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to ``timestamp_ntz``."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL 1 MICROSECOND") * micros


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes from ``start`` to ``end``, with microsecond precision."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / 60
