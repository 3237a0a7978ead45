"""Vendor timestamp parsing and date arithmetic in UTC.

Nothing here depends on the session's time zone.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.json_values import quoted

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# Python dates only cover years 1 to 9999, and a UTC offset can push a vendor timestamp out of that range.
Day = date | np.datetime64

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Accepted formats: epoch seconds, or a year-first date with optional time and time zone.
_EPOCH_SECONDS_PATTERN = r"^[0-9]{1,10}\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_DATETIME_PATTERN = rf"^{_DATE_PATTERN}(?:{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?\z"

# Maximum number of time ranges that a date filter pushes down to the Parquet reader.
_MAX_TIME_RANGES = 8


def parse_timestamp(text_expr: str) -> str:
    """Return SQL that parses the SQL expression ``text_expr`` as a timestamp, or null if it is invalid.

    Values without a time zone are treated as UTC. Spark's cast alone is too lenient (it gives
    ``03:04:05`` today's date), so the format is validated first. The local time is then padded to
    include seconds and cast, which rejects invalid dates, and the UTC offset is subtracted.
    """
    time_padding = f"""CASE WHEN length({text_expr}) = 10 THEN ' 00:00:00'
                             WHEN substr({text_expr}, 17, 1) = ':' THEN '' ELSE ':00' END"""
    seconds = f"substring_index(substring_index(replace(substr({text_expr}, 17), 'Z'), '+', 1), '-', 1)"
    local_time = f"concat(replace(substr({text_expr}, 1, 16), '/', '-'), {time_padding}, {seconds}, 'Z')"
    offset = f"if({_has_offset(text_expr)}, try_cast(right({text_expr}, 6) AS interval hour to minute), INTERVAL '0' MINUTE)"
    return f"""CASE WHEN {text_expr} RLIKE {quoted(_DATETIME_PATTERN)}
                    THEN try_cast({local_time} AS timestamp_ltz) - {offset}
                    WHEN {text_expr} RLIKE {quoted(_EPOCH_SECONDS_PATTERN)}
                    THEN timestamp_seconds(try_cast({text_expr} AS bigint)) END"""


def time_form(text_expr: str, timestamp_expr: str) -> str:
    """Return SQL that classifies the format of ``text_expr``, given its parsed value ``timestamp_expr``."""
    return f"""CASE WHEN coalesce({text_expr}, '') = '' THEN 'missing'
                    WHEN {timestamp_expr} IS NULL THEN 'unreadable'
                    WHEN {_has_timezone(text_expr)} THEN 'zoned'
                    WHEN length({text_expr}) > 10 THEN 'local'
                    WHEN {text_expr} RLIKE {quoted(_EPOCH_SECONDS_PATTERN)} THEN 'epoch'
                    ELSE 'date' END"""


def _has_timezone(text_expr: str) -> str:
    return f"(endswith({text_expr}, 'Z') OR {_has_offset(text_expr)})"


def _has_offset(text_expr: str) -> str:
    return f"(length({text_expr}) > 16 AND substr({text_expr}, -6, 1) IN ('+', '-'))"


def utc_date(timestamp_col: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def day_number(day: Day) -> int:
    """Return the number of days since 1970-01-01."""
    return int(np.datetime64(day, "D").astype(int))


def collect_distinct_dates(
    df: DataFrame, timestamp_col: Column | str
) -> list[np.datetime64]:
    """Collect the sorted, distinct UTC dates of a timestamp column, at most one row per calendar day."""
    rows = (
        df.select(F.unix_date(utc_date(timestamp_col)).alias("day"))
        .dropna()
        .distinct()
        .collect()
    )
    return sorted(np.datetime64(epoch_day, "D") for (epoch_day,) in rows)


def get_date_bounds(df: DataFrame, day: str) -> tuple[Column, Column]:
    """Return the minimum and maximum of a date column as literals, or nulls if it has no values."""
    bounds = df.agg(F.unix_date(F.min(day)), F.unix_date(F.max(day))).first()
    return tuple(
        F.date_from_unix_date(F.lit(epoch_day).cast("int")) for epoch_day in bounds
    )


def utc_month(timestamp_col: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp_col), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))


def is_on_dates(timestamp_col: str, dates: Collection[Day]) -> Column:
    """Return a predicate that is true when ``timestamp_col`` falls on one of the UTC ``dates``.

    The exact check is combined with a few enclosing time ranges to enable Parquet predicate pushdown.
    """
    if not dates:
        return F.lit(False)
    epoch_days = sorted(set(map(day_number, dates)))
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in zip(epoch_days, epoch_days[1:])
        if next_day > prev_day + 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    )
    range_starts = [epoch_days[0], *(next_day for _, next_day in largest_gaps)]
    range_ends = [*(prev_day for prev_day, _ in largest_gaps), epoch_days[-1]]
    range_filter = " OR ".join(
        f"({timestamp_col} >= timestamp_seconds({start * SECONDS_PER_DAY})"
        f" AND {timestamp_col} < timestamp_seconds({(end + 1) * SECONDS_PER_DAY}))"
        for start, end in zip(range_starts, range_ends)
    )
    epoch_day_expr = f"floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY})"
    return F.expr(
        f"({range_filter}) AND {epoch_day_expr} IN ({', '.join(map(str, epoch_days))})"
    )


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def utc_or_now(timestamp: datetime | None) -> datetime:
    return datetime.now(UTC) if timestamp is None else to_utc(timestamp)


def timestamp_literal(timestamp: datetime) -> Column:
    return F.timestamp_micros(F.lit(to_epoch_micros(timestamp)))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_epoch_micros(timestamp: datetime) -> int:
    return to_micros(to_utc(timestamp) - _EPOCH)


def from_epoch_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)
