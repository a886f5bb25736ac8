"""Audits of late-arriving events and their impact on published counts.

A *load* is all rows with the same load date. Only the load timestamps currently in the table are considered.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import DAY, HOUR, day_of, parse_pull_time
from footfall.operators.counting import count_events, count_users
from footfall.operators.periods import explode_by_grain
from footfall.sources.extracts import read_events

# Exclusive upper bounds. A delay is assigned to the first matching band.
DELAY_BANDS = {
    "future": timedelta(),
    "under_1h": HOUR,
    "under_1d": DAY,
    "under_7d": 7 * DAY,
}

# An event time more than a day after its pull time, or more than 180 days before it, indicates clock skew.
PLAUSIBLE_DELAY_RANGE = (-DAY, 180 * DAY)


def touched_periods(events: DataFrame) -> DataFrame:
    """List the days and months affected by each load, with the rows loaded and the cumulative rows recounted."""
    daily = events.groupBy("load_date", "event_date").count()
    periods = (
        explode_by_grain(daily)
        .groupBy("load_date", "grain", "period")
        .agg(F.sum("count").alias("loaded_rows"))
    )
    load_window = Window.partitionBy("grain", "period").orderBy("load_date")
    return periods.withColumn("period_rows", F.sum("loaded_rows").over(load_window))


def lateness_profile(events: DataFrame) -> DataFrame:
    """Count each load's events and users, bucketed by the delay between event time and pull time."""
    delay = F.col("delay")
    band = F.when(delay.isNull(), "unknown")
    for name, upper_bound in DELAY_BANDS.items():
        band = band.when(delay < F.lit(upper_bound), name)
    band_counts = (
        events.withColumn("delay", parse_pull_time("file") - F.col("event_time"))
        .groupBy("load_date", band.otherwise("older").alias("delay_band"))
        .agg(count_events(), count_users())
    )
    return band_counts.withColumn(
        "share", F.col("events") / F.sum("events").over(Window.partitionBy("load_date"))
    )


def active_user_restatements(events: DataFrame) -> DataFrame:
    """List every DAU and MAU revision, with its load date and the number of users it added."""
    users = (
        explode_by_grain(events)
        .groupBy("grain", "period", "distinct_id")
        .agg(F.min("load_date").alias("load_date"))
    )
    revisions = users.groupBy("grain", "period", "load_date").agg(
        F.count("*").alias("added_users")
    )
    load_window = Window.partitionBy("grain", "period").orderBy("load_date")
    return revisions.withColumns(
        {
            "known_users": F.sum("added_users").over(load_window),
            "revision": F.row_number().over(load_window),
        }
    )


def users_by_lag(events: DataFrame) -> DataFrame:
    """Count ``users`` by ``event_date`` and ``lag_days``, the days until their activity was first loaded."""
    user_days = events.groupBy("event_date", "distinct_id").agg(
        F.min("load_date").alias("known_on")
    )
    lag_days = F.datediff("known_on", "event_date").alias("lag_days")
    return user_days.groupBy("event_date", lag_days).agg(F.count("*").alias("users"))


def dau_completeness(events: DataFrame) -> DataFrame:
    """Compute the cumulative share of daily active users loaded, by lag in days."""
    by_lag = users_by_lag(events).groupBy("lag_days")
    lag_counts = by_lag.agg(
        F.sum("users").alias("user_days"), F.count("*").alias("event_days")
    )
    running_window = Window.orderBy("lag_days")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lag_counts.withColumn(
        "known_share",
        F.sum("user_days").over(running_window) / F.sum("user_days").over(total_window),
    )


def clock_corrected_dau(events: DataFrame) -> DataFrame:
    """Compare recorded DAU with DAU after reassigning clock-skewed events to their pull date.

    ``moved_out`` and ``moved_in`` count the events reassigned from and to each date.
    """
    has_clock_skew = ~(F.col("pulled") - F.col("event_time")).between(
        *map(F.lit, PLAUSIBLE_DELAY_RANGE)
    )
    corrected_date = (
        F.when(has_clock_skew, day_of("pulled"))
        .otherwise(F.col("event_date"))
        .alias("corrected")
    )
    user_days = events.withColumn("pulled", parse_pull_time("file")).groupBy(
        "distinct_id", "event_date", corrected_date
    )
    exploded = user_days.agg(F.count_if(has_clock_skew).alias("moved")).select(
        "distinct_id",
        "moved",
        F.posexplode(F.array("event_date", "corrected")).alias("view", "day"),
    )
    view_filters = [F.col("view") == view for view in (0, 1)]
    dau, corrected_dau = [
        F.count_distinct(F.when(in_view, F.col("distinct_id")))
        for in_view in view_filters
    ]
    moved_out, moved_in = [
        F.sum(F.when(in_view, F.col("moved")).otherwise(0)) for in_view in view_filters
    ]
    return exploded.groupBy(F.col("day").alias("event_date")).agg(
        dau.alias("dau"),
        corrected_dau.alias("corrected_dau"),
        moved_out.alias("moved_out"),
        moved_in.alias("moved_in"),
    )


def run_touched_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days and months affected by each load in an extract."""
    return touched_periods(read_events(spark, data_dir))


def run_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event lateness for each load in an extract."""
    return lateness_profile(read_events(spark, data_dir))


def run_active_user_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active-user restatements caused by each load in an extract."""
    return active_user_restatements(read_events(spark, data_dir))


def run_dau_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU completeness by load lag for an extract."""
    return dau_completeness(read_events(spark, data_dir))


def run_clock_corrected_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of device clock skew on an extract's DAU."""
    return clock_corrected_dau(read_events(spark, data_dir))
