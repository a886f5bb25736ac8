"""Exact active user counts by day, month and trailing window, plus growth metrics.

Periods are based on ``event_time`` in UTC. No adjustment is made for late-arriving rows or device clock skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.counting import active_users, count_users
from footfall.operators.periods import explode_by_grain, day_mask
from footfall.sources.extracts import read_events

TRAILING_DAYS = (1, 7, 30)

MIN_BASELINE = 5
SPIKE_RATIO = 1.5
DIP_RATIO = 0.5


def daily_active_users(events: DataFrame) -> DataFrame:
    """Count distinct users as ``cnt`` for every ``event_date`` with events."""
    return active_users(events, "event_date")


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Count distinct users as ``cnt`` for every ``event_month`` with events."""
    return active_users(events, "event_month")


def active_user_growth(events: DataFrame) -> DataFrame:
    """Compare daily and monthly active users with the previous calendar period, and count new and cumulative users."""
    active_counts = active_users(explode_by_grain(events), "grain", "period")
    first_active_days = events.groupBy("distinct_id").agg(
        F.min("event_date").alias("event_date")
    )
    new_user_counts = (
        explode_by_grain(first_active_days)
        .groupBy("grain", "period")
        .agg(F.count("*").alias("new_users"))
    )
    counts = active_counts.join(new_user_counts, ["grain", "period"], "left").fillna(
        {"new_users": 0}
    )

    period_window = Window.partitionBy("grain").orderBy("period")
    previous_period = F.when(
        F.col("grain") == "day", F.date_sub("period", 1)
    ).otherwise(F.add_months("period", -1))
    previous_count = F.when(
        F.lag("period").over(period_window) == previous_period,
        F.lag("cnt").over(period_window),
    ).otherwise(0)
    change = F.col("cnt") - F.col("previous_cnt")
    return counts.withColumn("previous_cnt", previous_count).select(
        "grain",
        "period",
        "cnt",
        "previous_cnt",
        change.alias("change"),
        F.try_divide(change, "previous_cnt").alias("growth_rate"),
        "new_users",
        F.sum("new_users").over(period_window).alias("total_users"),
    )


def rolling_active_users(
    events: DataFrame, spans: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Count exact distinct users over trailing windows of ``spans`` days, for every date with a non-empty window.

    Each user-day covers the dates until that user's next active day, so a user is counted at most once per
    date. This turns distinct counts into sums, and only daily aggregates need to be exploded across dates.
    """
    user_days = events.select("distinct_id", "event_date").distinct()
    next_active_day = F.lead("event_date").over(
        Window.partitionBy("distinct_id").orderBy("event_date")
    )
    days_covered = F.least(F.datediff(next_active_day, "event_date"), F.lit(max(spans)))
    coverage_counts = (
        user_days.withColumn("reach", days_covered)
        .groupBy("event_date", "reach")
        .agg(F.count("*").alias("users"))
    )
    exploded = coverage_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
    )
    return exploded.groupBy(F.date_add("event_date", "age").alias("as_of_date")).agg(
        *[
            F.sum(F.when(F.col("age") < span, F.col("users")).otherwise(0)).alias(
                f"users_{span}d"
            )
            for span in spans
        ]
    )


def stickiness_by_country(events: DataFrame) -> DataFrame:
    """Compute average DAU / MAU per month and country. DAU is averaged over days with events in any country."""
    user_masks = events.groupBy(
        "event_month", F.col("geoip_country_code").alias("country_code"), "distinct_id"
    ).agg(day_mask().alias("days"))
    country_totals = user_masks.groupBy("event_month", "country_code").agg(
        F.count("*").alias("mau"),
        F.sum(F.bit_count("days")).alias("user_days"),
        F.bit_or("days").alias("days"),
    )
    return (
        country_totals.withColumn(
            "observed_days",
            F.bit_count(F.bit_or("days").over(Window.partitionBy("event_month"))),
        )
        .withColumn("avg_dau", F.col("user_days") / F.col("observed_days"))
        .withColumn("stickiness", F.col("avg_dau") / F.col("mau"))
        .drop("days")
    )


def country_dau(events: DataFrame) -> DataFrame:
    """Count distinct users as ``dau`` per non-null ``country_code`` and ``event_date``."""
    events_with_country = events.filter(F.col("geoip_country_code").isNotNull())
    return events_with_country.groupBy(
        F.col("geoip_country_code").alias("country_code"), "event_date"
    ).agg(count_users("dau"))


def dau_anomalies(events: DataFrame) -> DataFrame:
    """Flag DAU spikes and dips per country against the median of the same weekday over the previous four weeks.

    Days without events count as 0, so a full outage is detected. Days on or after the latest load date are
    still incomplete and are excluded.
    """
    week_offsets = range(5)
    exploded = country_dau(events).withColumn(
        "weeks_back", F.explode(F.lit(list(week_offsets)))
    )
    target_date = F.date_add("event_date", F.col("weeks_back") * 7).alias("event_date")
    dau, *prior_daus = [
        F.sum(F.when(F.col("weeks_back") == offset, F.col("dau")).otherwise(0))
        for offset in week_offsets
    ]
    sorted_daus = F.sort_array(F.array(*prior_daus))
    dau_with_baseline = exploded.groupBy("country_code", target_date).agg(
        dau.alias("dau"), ((sorted_daus[1] + sorted_daus[2]) / 2).alias("baseline")
    )
    flag = (
        F.when(F.col("baseline") < MIN_BASELINE, "no_baseline")
        .when(F.col("dau") >= SPIKE_RATIO * F.col("baseline"), "spike")
        .when(F.col("dau") <= DIP_RATIO * F.col("baseline"), "dip")
        .otherwise("normal")
    )
    is_complete_day = F.col("event_date") < events.agg(F.max("load_date")).scalar()
    return (
        dau_with_baseline.filter("dau > 0 OR baseline > 0")
        .filter(is_complete_day)
        .withColumn("flag", flag)
    )


def run_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily active users for an extract."""
    return daily_active_users(read_events(spark, data_dir))


def run_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly active users for an extract."""
    return monthly_active_users(read_events(spark, data_dir))


def run_active_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-over-day and month-over-month active user growth for an extract."""
    return active_user_growth(read_events(spark, data_dir))


def run_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an extract's active users over the trailing 1, 7 and 30 days."""
    return rolling_active_users(read_events(spark, data_dir))


def run_stickiness_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stickiness (average DAU / MAU) per country and month for an extract."""
    return stickiness_by_country(read_events(spark, data_dir))


def run_dau_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag DAU spikes and dips per country for an extract."""
    return dau_anomalies(read_events(spark, data_dir))
