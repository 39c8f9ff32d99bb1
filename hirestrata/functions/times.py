"""Timestamp parsing and calendar month helpers.

All timestamps are UTC wall-clock values (`timestamp_ntz`), and nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 calendar, week or ordinal date with an optional time and zone, with or without separators. Capture groups:
# year, rest of the date, hour, minute, second, decimal fraction of the last time component present, and zone.
_ISO_8601 = (
    r"^(\d{4})(-\d\d-\d\d|\d{4}|-W\d\d-[1-7]|W\d\d[1-7]|-?\d{3})"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d))?)?(?:[.,](\d+))?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_VALID_UTC_OFFSET = r"^[+-]((0\d|1[0-7])(:?[0-5]\d)?|18(:?00)?)$"
# Fast path: nearly all timestamps use this format, which only needs a cast.
_PLAIN_UTC = r"^\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\dZ?\z"


def utc_timestamp_literal(value: datetime | str) -> Column:
    """Create a UTC timestamp literal. Avoids `lit(datetime)`, which would apply the system time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO-8601 string to UTC, or null if invalid. The zone defaults to UTC and the time to midnight."""
    text = F.col(text) if isinstance(text, str) else text

    def build_timestamp(parts: Column) -> Column:
        hour, minute, second = (
            F.zeroifnull(parts[i].try_cast("int")) for i in (2, 3, 4)
        )
        unit_seconds = (
            F.when(parts[4] != "", 1).when(parts[3] != "", 60).otherwise(3600)
        )
        seconds = (
            hour * 3600
            + minute * 60
            + second
            + F.substring(parts[5], 1, 8).cast("decimal(7, 6)") * unit_seconds
        )
        is_valid_time = (minute < 60) & (second < 60) & (seconds <= 86_400)
        midnight = F.when(
            is_valid_time,
            _parse_date_in_year(parts[0], F.translate(parts[1], "-", "")).cast(
                "timestamp_ntz"
            ),
        )
        zone = F.when(parts[6].rlike(_VALID_UTC_OFFSET), parts[6]).when(
            parts[6].isin("", "Z"), "Z"
        )
        return F.convert_timezone(
            zone, F.lit("Z"), midnight + seconds.cast("interval second")
        )

    parts = F.split(F.regexp_replace(text, _ISO_8601, "$1|$2|$3|$4|$5|0.$6|$7"), r"\|")
    fallback_timestamp = F.when(
        text.rlike(_ISO_8601), F.transform(F.array(parts), build_timestamp)[0]
    )
    return F.when(text.rlike(_PLAIN_UTC), text.try_cast("timestamp_ntz")).otherwise(
        fallback_timestamp
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, including fractional seconds."""
    return (timestamp - utc_timestamp_literal("1970-01-01")).cast("decimal(19, 6)")


def truncate_to_week(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its week (Monday 00:00)."""
    return F.date_sub(F.to_date(timestamp), F.weekday(timestamp)).cast("timestamp_ntz")


def format_year_month(timestamp: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM', which sorts chronologically."""
    return F.substring(F.to_date(timestamp).cast("string"), 1, 7)


def to_month_index(year_month: Column | str) -> Column:
    """Convert a 'yyyy-MM' month to a sequential month index for use in ranges and lags."""
    return (
        F.substring(year_month, 1, 4).cast("int") * 12
        + F.substring(year_month, 6, 2).cast("int")
        - 1
    )


def from_month_index(month_index: Column) -> Column:
    """Convert a month index back to 'yyyy-MM'. Inverse of `to_month_index`."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def format_quarter(year_month: Column | str) -> Column:
    """Format a 'yyyy-MM' month as its quarter, such as '2026-Q1'."""
    quarter = F.ceil(F.substring(year_month, 6, 2).cast("int") / 3)
    return F.concat(F.substring(year_month, 1, 4), F.lit("-Q"), quarter.cast("string"))


def shift_month(year_month: str, months: int) -> str:
    """Add `months` months to a 'yyyy-MM' month."""
    year, month = divmod(_parse_month_index(year_month) + months, 12)
    return f"{year:04d}-{month + 1:02d}"


def month_range(start: str, end: str) -> list[str]:
    """Return the 'yyyy-MM' months from `start` to `end`, inclusive."""
    return [
        shift_month(start, offset)
        for offset in range(_parse_month_index(end) - _parse_month_index(start) + 1)
    ]


def _parse_date_in_year(year: Column, date_part: Column) -> Column:
    """Parse 'MMDD', 'WwwD' or 'DDD' as a date in `year`, returning null if the date does not exist."""
    year_start = year.try_cast("date")
    day_number = F.substring(date_part, -3, 3).try_cast("int")
    # ISO week 1 is the week that contains January 4.
    jan_4 = F.date_add(year_start, 3)
    week = (day_number / 10).cast("int")
    week_date = F.date_add(
        jan_4, (week - 1) * 7 + day_number % 10 - 1 - F.weekday(jan_4)
    )
    ordinal_date = F.date_add(year_start, day_number - 1)
    return (
        F.when(
            date_part.startswith("W"),
            F.when(F.weekofyear(week_date) == week, week_date),
        )
        .when(
            F.length(date_part) == 3,
            F.when(F.dayofyear(ordinal_date) == day_number, ordinal_date),
        )
        .otherwise(
            F.concat_ws(
                "-", year, date_part.substr(1, 2), date_part.substr(3, 2)
            ).try_cast("date")
        )
    )


def _parse_month_index(year_month: str) -> int:
    year, month = year_month.split("-")
    return int(year) * 12 + int(month) - 1
