"""User growth, retention and churn reports.

Events are aggregated to a user's active days, weeks or months before any per-user sort, so the
number of calendar periods bounds the size of every window partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import week_of
from footfall.operators.counting import count_events, most_frequent
from footfall.operators.periods import day_mask
from footfall.sources.extracts import read_events


def _get_user_weeks(events: DataFrame) -> DataFrame:
    return events.select(
        "distinct_id", week_of("event_date").alias("week_start")
    ).distinct()


def growth_accounting(events: DataFrame) -> DataFrame:
    """Split each week's active users into new, retained and returning, and count lapsed users."""
    prev_active_week = F.lag("week_start").over(
        Window.partitionBy("distinct_id").orderBy("week_start")
    )
    weekly_counts = (
        _get_user_weeks(events)
        .withColumn("days_away", F.datediff("week_start", prev_active_week))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("days_away").isNull()).alias("new"),
            F.count_if(F.col("days_away") == 7).alias("retained"),
        )
    )
    # Also emit each week's counts for the following week, which may have no events of its own.
    shifted_counts = weekly_counts.withColumn("shift", F.explode(F.lit([0, 7])))
    active, new, retained, prev_active = [
        F.sum(F.when(F.col("shift") == offset_days, F.col(count_col)).otherwise(0))
        for offset_days, count_col in (
            (0, "active"),
            (0, "new"),
            (0, "retained"),
            (7, "active"),
        )
    ]
    return shifted_counts.groupBy(
        F.date_add("week_start", "shift").alias("week_start")
    ).agg(
        active.alias("active_users"),
        new.alias("new_users"),
        retained.alias("retained_users"),
        (active - new - retained).alias("returning_users"),
        (prev_active - retained).alias("lapsed_users"),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    user_weeks = _get_user_weeks(events).withColumn(
        "cohort_week", F.min("week_start").over(Window.partitionBy("distinct_id"))
    )
    week_number = (
        (F.datediff("week_start", "cohort_week") / 7).cast("int").alias("week_number")
    )
    active_counts = user_weeks.groupBy("cohort_week", week_number).agg(
        F.count("*").alias("active_users")
    )
    cohorts = active_counts.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn("retention", F.col("active_users") / F.col("cohort_size"))


def active_days_histogram(events: DataFrame) -> DataFrame:
    """Count each month's users by their number of active days."""
    user_months = events.groupBy("event_month", "distinct_id").agg(
        F.bit_count(day_mask()).alias("active_days")
    )
    histogram = user_months.groupBy("event_month", "active_days").agg(
        F.count("*").alias("users")
    )
    month_window = Window.partitionBy("event_month")
    return histogram.withColumns(
        {
            "users_at_least": F.sum("users").over(
                month_window.orderBy(F.desc("active_days"))
            ),
            "share": F.col("users") / F.sum("users").over(month_window),
        }
    )


def user_lifetimes(events: DataFrame) -> DataFrame:
    """Return one row per user with first and last event times, longest streak and absence, and most frequent event."""
    user_days = events.groupBy("distinct_id", "event_date").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count_events(),
    )
    user_window = Window.partitionBy("distinct_id").orderBy("event_date")
    gap_days = F.datediff("event_date", F.lag("event_date").over(user_window)) - 1
    streak_start = F.max(
        F.when(~F.col("absence").eqNullSafe(0), F.col("event_date"))
    ).over(user_window)
    lifetime_stats = (
        user_days.withColumn("absence", gap_days)
        .withColumn("streak", F.datediff("event_date", streak_start) + 1)
        .groupBy("distinct_id")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
            F.count("*").cast("int").alias("active_days"),
            F.max("streak").alias("longest_streak"),
            F.coalesce(F.max("absence"), F.lit(0)).alias("longest_absence"),
        )
    )
    event_counts = events.groupBy("distinct_id", "event").agg(count_events())
    top_events = event_counts.groupBy("distinct_id").agg(
        most_frequent("event", "events").alias("top_event")
    )
    return lifetime_stats.join(top_events, "distinct_id")


def run_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an extract's new, retained, returning and lapsed users per week."""
    return growth_accounting(read_events(spark, data_dir))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for an extract."""
    return cohort_retention(read_events(spark, data_dir))


def run_active_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an extract's monthly users by their number of active days."""
    return active_days_histogram(read_events(spark, data_dir))


def run_user_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lifetime activity in an extract, with one row per user."""
    return user_lifetimes(read_events(spark, data_dir))
