"""Anomaly detection for bots and shared logins.

There are no labels, so each account is compared with the population on four signals. A signal contributes
only its excess over the 95th percentile, scaled by the spread between the median and that percentile.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import start_of_hour, seconds_between
from footfall.operators.counting import count_events
from footfall.operators.periods import explode_by_grain
from footfall.operators.sequences import with_next
from footfall.scratch import materialize
from footfall.sources.extracts import read_events

# Maps each signal to its minimum spread on a log scale, so that a small deviation
# in a low-variance population isn't treated as an outlier.
SIGNALS = {
    "events_per_day": 0.5,
    "hours_per_day": 0.4,
    "place_changes": 0.1,
    "regularity": 0.15,
}
BASELINE_QUANTILE = 0.95
AUTOMATION_THRESHOLD = 0.5

# Pseudo-counts added to the signal denominators, so accounts with short histories score low.
_PRIOR_EVENTS = 20
_PRIOR_DAYS = 2
# Maximum relative difference for two consecutive inter-event intervals to count as regular.
_INTERVAL_TOLERANCE = 0.02


def account_signals(events: DataFrame) -> DataFrame:
    """Compute the ``events`` count and the ``SIGNALS`` for each account.

    The signals are events and active clock hours per active day, the share of events followed by a
    location change, and the share followed by two nearly equal intervals of any length.
    """
    location = F.struct(
        "geoip_country_code", "geoip_subdivision_1_code", "geoip_city_name"
    )
    pairs = with_next(
        events.select(
            "distinct_id", "event_date", "event_time", location.alias("place")
        ),
        "place",
    )
    differences = [
        F.col(f"place.{part}") != F.col(f"next_place.{part}")
        for part in pairs.select("place.*").columns
    ]
    intervals = pairs.select(
        "distinct_id",
        "event_date",
        "event_time",
        seconds_between("event_time", "next_event_time").alias("pause"),
        F.greatest(*differences).alias("has_moved"),
        start_of_hour("event_time")
        .eqNullSafe(start_of_hour("next_event_time"))
        .alias("hour_goes_on"),
    )
    is_regular = F.abs(
        F.col("pause") - F.col("next_pause")
    ) <= _INTERVAL_TOLERANCE * F.col("next_pause")
    daily_counts = (
        with_next(intervals, "pause")
        .groupBy("distinct_id", "event_date")
        .agg(
            count_events(),
            F.count_if(~F.col("hour_goes_on")).alias("hours"),
            F.count_if("has_moved").alias("moves"),
            F.count_if(is_regular).alias("beats"),
        )
    )
    smoothed_days = F.count("*") + _PRIOR_DAYS
    smoothed_events = F.sum("events") + _PRIOR_EVENTS
    return daily_counts.groupBy("distinct_id").agg(
        F.sum("events").alias("events"),
        (F.sum("events") / smoothed_days).alias("events_per_day"),
        (F.sum("hours") / smoothed_days).alias("hours_per_day"),
        (F.sum("moves") / smoothed_events).alias("place_changes"),
        (F.sum("beats") / smoothed_events).alias("regularity"),
    )


def _excess_over_baseline(signal: str, quantiles: list[float] | None) -> Column:
    median, baseline = quantiles or (0.0, 0.0)
    return F.greatest(
        (F.log1p(signal) - baseline) / max(baseline - median, SIGNALS[signal]),
        F.lit(0.0),
    )


def automated_account_scores(events: DataFrame) -> DataFrame:
    """Return each account's signals, a ``score`` from 0 to 1, its ``main_signal``, and ``is_automated``.

    The score is 0.5 when the combined excess over the baselines (L2 norm) equals two spreads.
    """
    accounts = materialize(account_signals(events), "accounts")
    stats = accounts.agg(
        *[
            F.percentile_approx(F.log1p(signal), [0.5, BASELINE_QUANTILE])
            for signal in SIGNALS
        ]
    ).first()
    excesses = {
        signal: _excess_over_baseline(signal, quantiles)
        for signal, quantiles in zip(SIGNALS, stats, strict=True)
    }
    strongest = F.greatest(
        *[
            F.struct(col.alias("by"), F.lit(name).alias("name"))
            for name, col in excesses.items()
        ]
    )
    score = 1 - F.pow(0.5, sum(excess**2 for excess in excesses.values()) / 4)
    return accounts.withColumns(
        {
            "score": score,
            "main_signal": F.when(strongest["by"] > 0, strongest["name"]),
            "is_automated": score >= AUTOMATION_THRESHOLD,
        }
    )


def human_active_users(events: DataFrame) -> DataFrame:
    """Count daily and monthly users and events, with and without automated accounts."""
    user_counts = (
        explode_by_grain(events).groupBy("grain", "period", "distinct_id").count()
    )
    is_human = ~F.col("is_automated")
    return (
        user_counts.join(
            automated_account_scores(events).select("distinct_id", "is_automated"),
            "distinct_id",
        )
        .groupBy("grain", "period")
        .agg(
            F.count("*").alias("users"),
            F.count_if(is_human).alias("human_users"),
            F.sum("count").alias("events"),
            F.sum(F.when(is_human, F.col("count")).otherwise(0)).alias("human_events"),
        )
    )


def run_automated_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the automation score for each account in an extract."""
    return automated_account_scores(read_events(spark, data_dir))


def run_human_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an extract's active users with and without bots and shared logins."""
    return human_active_users(read_events(spark, data_dir))
