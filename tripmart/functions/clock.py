"""Date and time arithmetic on wall-clock timestamps.

Trip times are ``timestamp_ntz`` values recorded by the taxi meter. ``date_format``, ``date_trunc``
and ``timestampdiff`` convert such values through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    btrim,
    coalesce,
    concat,
    expr,
    get,
    greatest,
    hour,
    lit,
    octet_length,
    pmod,
    raise_error,
    regexp_extract_all,
    struct,
    substring,
    substring_index,
    trunc,
    weekday,
    when,
    year,
)

from tripmart.functions.values import ColumnOrName, as_column
from tripmart.months import FILE_MONTH_PATTERN

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
# Offset in days to the same weekday a year earlier.
DAYS_IN_52_WEEKS = 52 * 7

# The epoch is a midnight before every timestamp, so truncating an offset always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def calendar_date(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def date_parts(time: ColumnOrName) -> Column:
    """Return a struct of a timestamp's ``year``, ``date`` and ``hour`` (0 to 23)."""
    return struct(
        year(time).alias("year"),
        calendar_date(time).alias("date"),
        hour(time).alias("hour"),
    )


def iso_weekday(time: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    return weekday(time) + 1


def is_weekend(time: ColumnOrName) -> Column:
    """Return whether a timestamp or date falls on a Saturday or Sunday."""
    return weekday(time) >= 5


def month_key(time: ColumnOrName) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return substring(calendar_date(time).cast("string"), 1, len("YYYY-MM"))


def month_bounds(month: ColumnOrName) -> tuple[Column, Column]:
    """Return the inclusive start and exclusive end timestamps of a ``YYYY-MM`` month."""
    first_day = calendar_date(month)
    return first_day.cast("timestamp_ntz"), add_months(first_day, 1).cast(
        "timestamp_ntz"
    )


def is_in_month(time: ColumnOrName, month: ColumnOrName) -> Column:
    """Return whether a timestamp falls in a ``YYYY-MM`` month."""
    return trunc(calendar_date(time), "month") == calendar_date(month)


def shift_month(month: ColumnOrName, months: ColumnOrName | int) -> Column:
    """Add ``months`` to a month and return the result as ``YYYY-MM``."""
    return month_key(add_months(calendar_date(month), months))


def calendar_months_between(
    end_month: ColumnOrName, start_month: ColumnOrName
) -> Column:
    """Count the calendar months from ``start_month`` to ``end_month`` (both ``YYYY-MM``)."""
    end = calendar_date(end_month)
    start = calendar_date(start_month)
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def month_from_path(path: ColumnOrName, strict: bool = False) -> Column:
    """Extract the month directly before ``.parquet`` in a file name.

    If there is no month, return null, or fail the query if ``strict``. Standard names, which end in
    the month and have no other dot, are parsed by position; other names fall back to a regex.
    """

    def substring_from_end(offset: int, length: int) -> Column:
        return substring(as_column(path).cast("binary"), -offset, length).cast("string")

    stem_bytes = octet_length(path) - len(".parquet")
    is_standard_name = (
        substring_from_end(11, 11).isin(
            [f"-{month_num:02d}.parquet" for month_num in range(1, 13)]
        )
        & (btrim(substring_from_end(15, 4), lit("0123456789")) == "")
        & (octet_length(substring_index(path, ".", 1)) == greatest(stem_bytes, lit(7)))
    )
    regex_match = get(regexp_extract_all(path, lit(FILE_MONTH_PATTERN)), 0)
    month = when(is_standard_name, substring_from_end(15, 7)).otherwise(regex_match)
    if not strict:
        return month
    return coalesce(month, raise_error(concat(lit("No month in file name: "), path)))


def timestamp_to_seconds(time: ColumnOrName) -> Column:
    """Return whole seconds since ``_ORIGIN``; multiples of ``SECONDS_PER_DAY`` fall on midnight."""
    return (as_column(time) - expr(_ORIGIN)).cast("long")


def seconds_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert seconds since ``_ORIGIN`` to a timestamp; the inverse of ``timestamp_to_seconds``."""
    return expr(_ORIGIN) + as_column(seconds).cast("interval second")


def floor_to_multiple(seconds: ColumnOrName, step: int) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    return as_column(seconds) - pmod(seconds, lit(step))


def truncate_to_second(time: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return seconds_to_timestamp(timestamp_to_seconds(time))


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return seconds_to_timestamp(
        floor_to_multiple(timestamp_to_seconds(time), SECONDS_PER_HOUR)
    )
