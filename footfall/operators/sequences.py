"""Skew-resistant ``lead`` operations that avoid sorting a user's full history in a single task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, time_window

# Bucket size for ``with_next_within``, as a multiple of the gap. About one row in this many is duplicated.
_GAPS_PER_BUCKET = 8


def with_hour(df: DataFrame, time: str = "event_time") -> DataFrame:
    """Add ``hour``, the timestamp truncated to the hour."""
    return df.withColumn("hour", time_window(time, HOUR)["start"])


def user_hour_window() -> WindowSpec:
    """Return a window partitioned by user and ``hour``, ordered by event time."""
    return Window.partitionBy("distinct_id", "hour").orderBy("event_time")


def with_next(
    df: DataFrame,
    *value_cols: str,
    owner: Sequence[str] = ("distinct_id",),
    time: str = "event_time",
) -> DataFrame:
    """Add ``next_<column>`` for ``time`` and each of ``value_cols``, taken from the next row with the same ``owner``.

    Equivalent to ``lead`` partitioned by ``owner``; timestamps must be unique per owner. Rows are first
    sorted within each hour. Only the first and last row of each hour enter the second, cross-hour window,
    so that step processes at most 48 rows per owner and day, even for a shared login or a bot.
    """

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"next_{column}": F.lead(column).over(window)
            for column in (time, *value_cols)
        }

    hour_window = Window.partitionBy(*owner, "hour").orderBy(time)
    within_hour = with_hour(df, time).withColumns(
        {
            **build_lead_columns(hour_window),
            "is_first": F.row_number().over(hour_window) == 1,
        }
    )
    is_last = F.isnull(f"next_{time}")
    boundary_rows = within_hour.filter(F.col("is_first") | is_last).withColumn(
        "is_last", is_last
    )
    cross_hour = (
        boundary_rows.withColumns(
            build_lead_columns(Window.partitionBy(*owner).orderBy(time))
        )
        .filter("is_last")
        .drop("is_last")
    )
    return within_hour.filter(~is_last).unionByName(cross_hour).drop("hour", "is_first")


def with_next_within(events: DataFrame, gap: timedelta, value_col: str) -> DataFrame:
    """Add ``next_<value_col>`` from the user's next event if it is at most ``gap`` later, otherwise null.

    The bounded lookahead allows a single pass: events are bucketed by time, and those within ``gap`` of
    the start of a bucket are duplicated into the previous bucket.
    """
    time = F.col("event_time")
    bucket_size = gap * _GAPS_PER_BUCKET
    bucket = F.col("own_stretch")
    buckets = F.when(
        time - bucket < F.lit(gap), F.array(bucket, bucket - F.lit(bucket_size))
    ).otherwise(F.array(bucket))
    bucket_window = Window.partitionBy("distinct_id", "stretch").orderBy(time)
    is_within_gap = F.lead(time).over(bucket_window) - time <= F.lit(gap)
    return (
        events.withColumn("own_stretch", time_window(time, bucket_size)["start"])
        .withColumn("stretch", F.explode(buckets))
        .withColumn(
            f"next_{value_col}",
            F.when(is_within_gap, F.lead(value_col).over(bucket_window)),
        )
        .filter(F.col("stretch") == bucket)
        .drop("own_stretch", "stretch")
    )
