"""Checks for the event key (user ID and event time), which is required to load a row into the event table."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_key() -> Column:
    """Check that a row has both a user ID and an event time."""
    return F.expr("distinct_id IS NOT NULL AND event_time IS NOT NULL")


def missing_key_reason() -> Column:
    """Return 'no_id', 'no_time' or 'no_id_no_time' for an incomplete key, or null for a complete one."""
    reason_sql = "concat_ws('_', IF(distinct_id IS NULL, 'no_id', NULL), IF(event_time IS NULL, 'no_time', NULL))"
    return F.when(~has_key(), F.expr(reason_sql))
