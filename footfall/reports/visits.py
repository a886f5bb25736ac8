"""Session reports: sessionization, concurrent users, event transitions and funnels."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import DAY, day_of, start_of_day, time_window
from footfall.operators.counting import count_users
from footfall.operators.funnel import compute_funnel_depth
from footfall.operators.sequences import with_next_within
from footfall.operators.sessions import (
    SESSION_GAP,
    merge_partial_sessions,
    build_partial_sessions,
)
from footfall.reports.activities import filter_named_events
from footfall.sources.extracts import read_events

ORDER_FUNNEL = ("listing_view", "cart_add", "checkout_start", "order_placed")


def user_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, numbered per user, with its start, end, event count, and entry and exit events."""
    partial_sessions = build_partial_sessions(
        events,
        F.min_by("event", "event_time").alias("entry_event"),
        F.max_by("event", "event_time").alias("exit_event"),
        gap=gap,
    )
    return merge_partial_sessions(
        partial_sessions,
        F.min_by("entry_event", "session_start").alias("entry_event"),
        F.max_by("exit_event", "session_end").alias("exit_event"),
        gap=gap,
    )


def _get_concurrency_deltas(events: DataFrame, linger: timedelta) -> DataFrame:
    """Return the net ``change`` in concurrent users at each ``moment``, starting from zero on every ``event_date``.

    A session that spans midnight emits another +1 at 00:00, so each day can be computed independently.
    """
    sessions = merge_partial_sessions(
        build_partial_sessions(events, gap=linger), gap=linger
    )
    session_days = sessions.withColumn(
        "offline", F.col("session_end") + F.lit(linger)
    ).withColumn(
        "event_date", F.explode(F.sequence(day_of("session_start"), day_of("offline")))
    )
    start_delta = F.struct(
        F.greatest("session_start", start_of_day("event_date")).alias("moment"),
        F.lit(1).alias("change"),
    )
    end_delta = F.struct(F.col("offline").alias("moment"), F.lit(-1).alias("change"))
    deltas = session_days.select(
        "event_date", "session_end", F.inline(F.array(start_delta, end_delta))
    )
    return (
        deltas.filter(day_of("moment") == F.col("event_date"))
        .groupBy("event_date", "moment")
        .agg(F.sum("change").alias("change"), F.max("session_end").alias("last_event"))
    )


def peak_concurrent_users(
    events: DataFrame, linger: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each day's peak concurrent user count and the time it was first reached.

    A user counts as online for ``linger`` after each event. The running total is computed within each minute
    first, then across a day's minutes, so no window partition holds more than a minute of raw deltas.
    """
    minute_window = Window.partitionBy("minute").orderBy("moment")
    minute_stats = (
        _get_concurrency_deltas(events, linger)
        .withColumn("minute", time_window("moment", timedelta(minutes=1))["start"])
        .withColumn("gain", F.sum("change").over(minute_window))
        .groupBy("event_date", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.max("gain").alias("top_gain"),
            F.min_by("moment", F.struct(-F.col("gain"), "moment")).alias("top_moment"),
            F.max("last_event").alias("last_event"),
        )
    )
    users_at_minute_start = F.sum("change").over(
        Window.partitionBy("event_date").orderBy("minute")
    ) - F.col("change")
    daily_peaks = (
        minute_stats.withColumn("users", users_at_minute_start + F.col("top_gain"))
        .groupBy("event_date")
        .agg(
            F.max("users").alias("peak_users"),
            F.min_by("top_moment", F.struct(-F.col("users"), "top_moment")).alias(
                "peak_time"
            ),
            F.max("last_event").alias("last_event"),
        )
    )
    return daily_peaks.filter(F.col("last_event") >= start_of_day("event_date")).drop(
        "last_event"
    )


def with_next_event(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return distinct_id, event and ``successor`` (the next event, or null at session end) for named events."""
    event_pairs = with_next_within(filter_named_events(events), gap, "event")
    return event_pairs.select(
        "distinct_id", "event", F.col("next_event").alias("successor")
    )


def activity_transitions(events: DataFrame) -> DataFrame:
    """Count transitions and distinct users for each pair of consecutive events within a session."""
    event_pairs = with_next_event(events).filter(F.col("successor").isNotNull())
    counts = event_pairs.groupBy(
        F.col("event").alias("from_event"), F.col("successor").alias("to_event")
    ).agg(F.count("*").alias("transitions"), count_users())
    return counts.withColumn(
        "share",
        F.col("transitions")
        / F.sum("transitions").over(Window.partitionBy("from_event")),
    )


def activity_funnel(
    events: DataFrame, steps: Sequence[str] = ORDER_FUNNEL, limit: timedelta = DAY
) -> DataFrame:
    """Count the users who reach each of ``steps`` in order within ``limit``, by month of the first step."""
    depth_counts = (
        compute_funnel_depth(events, steps, limit)
        .groupBy("event_month", "depth")
        .count()
    )
    exploded_steps = depth_counts.select(
        "*", F.posexplode(F.lit(list(steps))).alias("index", "event")
    )
    user_count = F.sum(
        F.when(F.col("depth") > F.col("index"), F.col("count")).otherwise(0)
    )
    return exploded_steps.groupBy(
        "event_month", (F.col("index") + 1).alias("step"), "event"
    ).agg(user_count.alias("users"), (user_count / F.sum("count")).alias("conversion"))


def run_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events in an extract."""
    return user_sessions(read_events(spark, data_dir))


def run_peak_concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent users for an extract."""
    return peak_concurrent_users(read_events(spark, data_dir))


def run_activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between events in an extract."""
    return activity_transitions(read_events(spark, data_dir))


def run_activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an extract's monthly funnel from listing view to order, with a one-day conversion window."""
    return activity_funnel(read_events(spark, data_dir))
