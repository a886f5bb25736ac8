"""Funnel analysis: how far users progress through ordered steps within a conversion window.

Of all attempts that have reached a step, the one that started last has the most time left, so it is the
only one that needs tracking. Events are pre-aggregated per user and hour into:

* ``start_k``: the latest start of an attempt that completes steps 0 to k within the hour;
* ``done_j_k``: the earliest time by which steps j to k are completed in order within the hour.

These summaries, one row per user and hour regardless of event volume, are then chained across hours.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, month_of
from footfall.operators.sequences import with_hour, user_hour_window


def _summarize_by_hour(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    df = with_hour(
        events.filter(F.col("event").isin(*steps)).select(
            "distinct_id", "event_time", "event"
        )
    )
    preceding = user_hour_window().rowsBetween(Window.unboundedPreceding, -1)
    time = F.col("event_time")
    aggregates = []
    for last, step_name in enumerate(steps):
        # On a step k row, chain_j_k is the latest step j timestamp from which the steps lead in order to that row.
        start_times = [
            F.max(f"chain_{first}_{last - 1}").over(preceding) for first in range(last)
        ] + [time]
        is_step = F.col("event") == step_name
        df = df.withColumns(
            {
                f"chain_{first}_{last}": F.when(is_step, ts)
                for first, ts in enumerate(start_times)
            }
        )
        aggregates.append(F.max(f"chain_0_{last}").alias(f"start_{last}"))
        for first in range(1, last + 1):
            aggregates.append(
                F.min(F.when(F.isnotnull(f"chain_{first}_{last}"), time)).alias(
                    f"done_{first}_{last}"
                )
            )
    return df.groupBy("distinct_id", "hour").agg(*aggregates)


def compute_funnel_depth(
    events: DataFrame, steps: Sequence[str], time_limit: timedelta
) -> DataFrame:
    """Return the maximum funnel ``depth``, in steps, per user and ``event_month`` in which an attempt started.

    The steps of an attempt must have strictly increasing timestamps, with the last at most ``time_limit`` after the first.
    """
    if time_limit < HOUR:
        raise ValueError("a funnel's time limit must be at least an hour")
    start_months = F.sequence(
        month_of(F.col("hour") - F.lit(time_limit)),
        month_of("hour"),
        F.expr("INTERVAL 1 MONTH"),
    )
    hourly = _summarize_by_hour(events, steps).withColumn(
        "event_month", F.explode(start_months)
    )
    month_window = Window.partitionBy("distinct_id", "event_month").orderBy("hour")
    preceding = month_window.rowsBetween(Window.unboundedPreceding, -1)

    hourly = hourly.withColumns(
        {"may_start": month_of("hour") == F.col("event_month"), "depth": F.lit(0)}
    )
    for last in range(len(steps)):
        # open_k is the latest start of an attempt that completed step k before this hour.
        new_start = F.when(F.col("may_start"), F.col(f"start_{last}"))
        resumed_starts = [
            F.when(
                F.col(f"done_{done + 1}_{last}") - F.col(f"open_{done}")
                <= F.lit(time_limit),
                F.col(f"open_{done}"),
            )
            for done in range(last)
        ]
        hourly = hourly.withColumn(
            "best", F.array_max(F.array(new_start, *resumed_starts))
        ).withColumns(
            {
                f"open_{last}": F.max("best").over(preceding),
                "depth": F.when(F.isnotnull("best"), last + 1).otherwise(
                    F.col("depth")
                ),
            }
        )
    return (
        hourly.groupBy("distinct_id", "event_month")
        .agg(F.max("depth").alias("depth"))
        .filter("depth > 0")
    )
