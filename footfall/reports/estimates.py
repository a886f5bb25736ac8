"""Approximate metrics from sketches, whose memory and shuffle size don't grow with the number of users."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import month_of, parse_pull_time, seconds_between
from footfall.operators.counting import count_events
from footfall.operators.periods import explode_by_grain
from footfall.sources.extracts import read_events

# 2^14 registers: at most 16 kB per sketch and a standard error of 0.8%. Small counts are nearly exact.
SKETCH_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

HEAVY_USER_SHARE = 0.015


def user_sketch() -> Column:
    """Aggregate user ids into a HyperLogLog ``sketch``. Sketches can be merged without double counting."""
    return F.hll_sketch_agg("distinct_id", SKETCH_PRECISION).alias("sketch")


def estimate_distinct_users(sketch_col: Column | str = "sketch") -> Column:
    """Merge a group's sketches and estimate its distinct user count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def approx_active_users(events: DataFrame) -> DataFrame:
    """Return exact event and approximate user counts per country by day, week and month, using daily sketches."""
    daily_sketches = events.groupBy(
        "event_date", F.col("geoip_country_code").alias("country_code")
    ).agg(count_events(), user_sketch())
    by_period = explode_by_grain(daily_sketches, ("day", "week", "month")).groupBy(
        "grain", "period", "country_code"
    )
    return by_period.agg(
        F.sum("events").alias("events"), estimate_distinct_users().alias("approx_users")
    )


def approx_lateness_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median and tail event-to-pull latency in seconds, per load month and country."""
    delays = events.select(
        month_of("load_date").alias("load_month"),
        F.col("geoip_country_code").alias("country_code"),
        seconds_between("event_time", parse_pull_time("file")).alias("delay"),
    )
    quantiles = F.percentile_approx(
        "delay", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    delay_stats = delays.groupBy("load_month", "country_code").agg(
        F.count("delay").alias("events"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )
    return delay_stats.filter(F.col("events") > 0)


def heavy_users(events: DataFrame, share: float = HEAVY_USER_SHARE) -> DataFrame:
    """Find users with roughly ``share`` or more of a day's events, using one frequent-items sketch per day.

    The sketch is sized to keep the estimation error below ``share / 10`` of the day's events.
    """
    top_k = F.expr(
        f"approx_top_k(distinct_id, {math.ceil(2 / share)}, {math.ceil(40 / share)})"
    )
    daily_top_k = events.groupBy("event_date").agg(
        F.count("*").alias("day_events"), top_k.alias("leaders")
    )
    candidates = daily_top_k.select(
        "event_date",
        "day_events",
        F.inline("leaders").alias("distinct_id", "approx_events"),
    )
    heavy_hitters = candidates.filter(
        F.col("approx_events") >= share * F.col("day_events")
    )
    return heavy_hitters.select(
        "event_date", "distinct_id", "day_events", "approx_events"
    )


def run_approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users per country for an extract."""
    return approx_active_users(read_events(spark, data_dir))


def run_approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event-to-pull latency quantiles for an extract."""
    return approx_lateness_quantiles(read_events(spark, data_dir))


def run_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter accounts in an extract."""
    return heavy_users(read_events(spark, data_dir))
