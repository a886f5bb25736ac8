"""Date and time arithmetic on UTC timestamps, independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff`` convert a ``timestamp_ntz`` through the
session time zone, which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_COMPACT_TIMESTAMP_PATTERN = r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
_PULL_FILE_NAME_PATTERN = r"^\d{8}-\d{4}[0-5]\d\.json\z"
# The 1-based start position and length of the year, month, day, hour, minute and second in a pull file name.
_PULL_NAME_FIELDS = ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def midnight(day: date) -> datetime:
    """Return the datetime at the start of ``day``."""
    return datetime.combine(day, time.min)


def inclusive_date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + offset * DAY for offset in range((end_date - start_date).days + 1)
    ]


def in_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return value.replace(tzinfo=None) - (value.utcoffset() or timedelta())


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{in_utc(value)}'")


def lookup_timestamp(
    date_col: str, timestamps_by_date: Mapping[date | str, datetime]
) -> Column:
    """Look up the value of ``date_col`` in ``timestamps_by_date``, which must not be empty."""
    map_entries = ", ".join(
        f"DATE '{day}', TIMESTAMP_NTZ '{in_utc(value)}'"
        for day, value in timestamps_by_date.items()
    )
    return F.expr(f"map({map_entries})[{date_col}]")


def day_of(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_column(moment).cast("date")


def week_of(moment: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(day_of(moment), "week")


def month_of(moment: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(day_of(moment), "month")


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp at the start of a date."""
    return _to_column(day).cast("timestamp_ntz")


def start_of_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return start_of_day(day_of(moment)) + F.hour(moment).cast("interval hour")


def start_of_next_day(moment: Column | str) -> Column:
    """Return the timestamp at the start of the next UTC day."""
    return start_of_day(F.date_add(day_of(moment), 1))


def time_window(
    moment: Column | str, duration: timedelta, slide: timedelta | None = None
) -> Column:
    """Assign a tumbling window (``start``, ``end``) or, with ``slide``, produce one row per matching sliding window."""
    return F.window(
        moment,
        f"{duration.total_seconds():f} seconds",
        f"{(slide or duration).total_seconds():f} seconds",
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)").cast("double")


def is_in_dates(date_col: str, dates: Iterable[date | str]) -> Column:
    """Check that ``date_col`` is one of ``dates``, using literals so that Spark can prune the scan."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{date_col} IN ({literals})") if literals else F.lit(False)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text with a zone offset into a UTC timestamp; null for other input, including invalid dates."""
    local_time = text.try_cast("timestamp_ntz")
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.when(text.endswith("Z"), local_time).otherwise(local_time - offset),
    )


def parse_compact_timestamp(text: Column) -> Column:
    """Parse a ``YYYYMMDDHHMMSS`` timestamp as used in file names; null for other formats and invalid times."""
    iso_text = F.regexp_replace(text, _COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(
        text.rlike(_COMPACT_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz")
    )


def parse_pull_time(file_name_col: str) -> Column:
    """Parse the pull time from a column of ``YYYYMMDD-HHMMSS.json`` file names; null for any other name."""
    fields = ", ".join(
        f"CAST(substr({file_name_col}, {start}, {length}) AS INT)"
        for start, length in _PULL_NAME_FIELDS
    )
    return F.when(
        F.expr(file_name_col).rlike(_PULL_FILE_NAME_PATTERN),
        F.expr(f"try_make_timestamp_ntz({fields})"),
    )
