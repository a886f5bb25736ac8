"""Rules for converting raw ID strings to numeric user IDs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_ID_DIGITS = 4

IdRule = Callable[[Column], Column]


def short_user_id(raw_id: Column | str) -> Column:
    """Return an ID's first four ASCII digits as an integer ('user-007351' gives 73), or null if it has no digits.

    This is the default rule for raw ingestion. It yields only 10,000 distinct IDs, so different users
    collide; ``footfall.audits.raw_ids`` measures how often.
    """
    return F.substring(
        F.regexp_replace(raw_id, "[^0-9]+", ""), 1, SHORT_ID_DIGITS
    ).try_cast("bigint")


def hashed_user_id(raw_id: Column) -> Column:
    """Return a 63-bit hash of the full ID, or null if it is empty. This keeps accounts and devices distinct."""
    return F.when(raw_id != "", F.shiftrightunsigned(F.xxhash64(raw_id), 1))


def parse_numeric_user_id(raw_id: Column) -> Column:
    """Parse an ID as an integer; null unless it contains only ASCII digits and fits in a bigint."""
    return F.when(raw_id.rlike(r"^[0-9]+\z"), raw_id.try_cast("bigint"))
