"""Sessionization: split a user's events into sessions wherever inactivity exceeds a gap.

Events in the same tumbling window of the gap's length always share a session. They are therefore
pre-aggregated into one *partial session* per user and window, and only those, at most 48 per user and day,
are sorted and merged. ``session_window`` would instead shuffle all of a user's events to one task.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import time_window
from footfall.operators.counting import count_events

SESSION_GAP = timedelta(minutes=30)


def build_partial_sessions(
    events: DataFrame,
    *aggregates: Column,
    owner: Sequence[str] = ("distinct_id",),
    gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per ``owner`` and tumbling window, with session_start, session_end, events and ``aggregates``."""
    partial_sessions = events.groupBy(*owner, time_window("event_time", gap)).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        count_events(),
        *aggregates,
    )
    return partial_sessions.drop("window")


def merge_partial_sessions(
    partial_sessions: DataFrame,
    *aggregates: Column,
    owner: Sequence[str] = ("distinct_id",),
    gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each ``owner``'s partial sessions that are at most ``gap`` apart, and number the resulting sessions."""
    owner_window = Window.partitionBy(*owner).orderBy("session_start")
    idle_time = F.col("session_start") - F.lag("session_end").over(owner_window)
    numbered = partial_sessions.withColumn(
        "opens", F.coalesce(idle_time > F.lit(gap), F.lit(True))
    ).withColumn(
        "session_number",
        F.count_if("opens")
        .over(owner_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int"),
    )
    return numbered.groupBy(*owner, "session_number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        *aggregates,
    )
