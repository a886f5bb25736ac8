"""Forecast of daily active users per country: a level with a damped trend, times a weekday seasonal factor.

All three components are fitted to the full history with exponentially decaying weights.
"""

import math
import sys
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.reports.active_users import country_dau
from footfall.scratch import materialize
from footfall.sources.extracts import read_events

# Only countries with an event within this many days before the cutoff get a forecast.
ACTIVE_DAYS = 28
HORIZON_DAYS = 14
HALF_LIFE_DAYS = 14

# Fraction of the fitted trend that is extrapolated.
TREND_DAMPING = 0.5
# Prior strength, in users per weekday, for shrinking a country's weekday factors towards the global ones.
POOLED_USERS = 100


def _build_country_dau_series(
    events: DataFrame, cutoff: date, horizon: int, half_life: float
) -> DataFrame:
    """Build a zero-filled ``dau`` series for each recently active country, covering every day since its first.

    ``day`` is the offset from the cutoff. ``weight`` is the training weight, which is 0 from the cutoff on.
    A bad clock can date the first event centuries back, so days whose weight would underflow a double are excluded.
    """
    day = F.datediff("event_date", F.lit(cutoff))
    min_day = math.floor(half_life * sys.float_info.min_exp)
    observed = country_dau(events.filter(day.between(min_day, horizon - 1))).withColumn(
        "day", day
    )
    countries = observed.groupBy("country_code").agg(
        F.min("day").alias("first_day"),
        F.bool_or(F.col("day").between(-ACTIVE_DAYS, -1)).alias("is_active"),
    )
    calendar_expr = (
        f"explode(sequence(least(first_day, -{ACTIVE_DAYS}), {horizon - 1})) AS day"
    )
    date_spine = countries.filter("is_active").selectExpr("country_code", calendar_expr)
    series = date_spine.join(observed, ["country_code", "day"], "left")
    weight_expr = f"IF(day < 0, pow(2, day / {half_life}D), 0) AS weight"
    return series.selectExpr(
        "country_code",
        "day",
        "pmod(day, 7) AS weekday",
        "coalesce(dau, 0) AS dau",
        weight_expr,
    )


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    return F.sum(F.col("weight") * value).over(window) / F.sum("weight").over(window)


def dau_forecast(
    events: DataFrame,
    cutoff: date,
    horizon: int = HORIZON_DAYS,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return ``forecast_dau`` from ``cutoff`` on, with ``actual_dau`` and the weekly seasonal ``naive_dau`` baseline."""
    series = materialize(
        _build_country_dau_series(events, cutoff, horizon, half_life), "country-days"
    )
    country_window = Window.partitionBy("country_code")
    weekday_window = Window.partitionBy("country_code", "weekday")
    day, dau, weight, deseasonalized, median = map(
        F.col, ("day", "dau", "weight", "even", "median")
    )

    weekdays = series.groupBy("weekday").agg(
        ((F.sum(weight * dau) + 1) / F.sum(weight)).alias("users")
    )
    pooled = weekdays.select(
        "weekday",
        (F.col("users") / F.avg("users").over(Window.partitionBy())).alias("pooled"),
    )
    expected = _weighted_mean(dau, country_window) * F.sum(weight).over(weekday_window)
    factor = (
        F.sum(weight * dau).over(weekday_window) + POOLED_USERS * F.col("pooled")
    ) / (expected + POOLED_USERS)

    # Clip values to a band around the weighted median so that outages and campaigns don't distort the trend.
    in_upper_half = 2 * F.sum(weight).over(
        country_window.orderBy(deseasonalized)
    ) >= F.sum(weight).over(country_window)
    band = 0.2 * median + 2 * F.sqrt(median + 1)
    clipped = F.greatest(median - band, F.least(deseasonalized, median + band))
    offset = F.col("offset")
    slope = _weighted_mean(offset * clipped, country_window) / _weighted_mean(
        offset * offset, country_window
    )
    level = _weighted_mean(clipped, country_window) + TREND_DAMPING * slope * offset
    return (
        series.join(F.broadcast(pooled), "weekday")
        .withColumns(
            {"factor": factor, "offset": day - _weighted_mean(day, country_window)}
        )
        .withColumn("even", dau / F.col("factor"))
        .withColumn("in_upper_half", in_upper_half)
        .withColumn(
            "median",
            F.min(F.when(F.col("in_upper_half"), deseasonalized)).over(country_window),
        )
        .select(
            "country_code",
            F.date_add(F.lit(cutoff), day).alias("event_date"),
            dau.alias("actual_dau"),
            F.max_by(dau, F.when(day < 0, day)).over(weekday_window).alias("naive_dau"),
            (F.greatest(level, F.lit(0.0)) * F.col("factor")).alias("forecast_dau"),
        )
        .filter(F.col("event_date") >= cutoff)
    )


def run_dau_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 11, 10)
) -> DataFrame:
    """Return a two-week DAU forecast for each country in an extract, along with the actuals."""
    return dau_forecast(read_events(spark, data_dir), cutoff)
