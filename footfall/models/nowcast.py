"""Nowcast of the final values of recent daily counts, accounting for late-arriving events.

Uses the chain-ladder method: earlier days give the development factor by which a count grows with each
load after the first, and a recent day's count is multiplied by its remaining factors. Age is measured
in loads rather than days, so a skipped nightly load doesn't distort the estimate. All earlier days
contribute, with exponentially decaying weights.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.actions import calendar_values, local_frame
from footfall.functions.times import (
    DAY,
    inclusive_date_range,
    in_utc,
    timestamp_literal,
)
from footfall.scratch import materialize
from footfall.sources.extracts import read_events

RECENT_DAYS = 14
HALF_LIFE_DAYS = 45


def _count_user_arrivals(events: DataFrame, as_of: datetime) -> DataFrame:
    """Count ``users`` by ``event_date`` and first load date, ``known_on``, which is null if not loaded by ``as_of``."""
    first_load_date = F.min(
        F.when(F.col("dl_updated_at") <= timestamp_literal(as_of), F.col("load_date"))
    )
    history = events.filter(F.col("event_date") < as_of.date())
    user_days = history.groupBy("event_date", "distinct_id").agg(
        first_load_date.alias("known_on")
    )
    return user_days.groupBy("event_date", "known_on").agg(F.count("*").alias("users"))


def _estimate_remaining_growth(arrivals: DataFrame) -> DataFrame:
    """Estimate the remaining ``growth`` factor at each ``age`` from user counts by arrival ``step``."""
    by_step = arrivals.withColumn("at", F.explode(F.sequence("step", "age"))).groupBy(
        "at"
    )
    previous_total = F.sum(F.when(F.col("step") < F.col("at"), F.col("users")))
    factors = by_step.agg(
        F.try_divide(F.sum("users"), previous_total).alias("ratio")
    ).dropna()
    remaining_factors = factors.withColumn(
        "age", F.explode(F.sequence(F.lit(1), F.col("at") - 1))
    )
    return remaining_factors.groupBy("age").agg(F.product("ratio").alias("growth"))


def dau_nowcast(
    events: DataFrame,
    as_of: datetime,
    recent_days: int = RECENT_DAYS,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Estimate the final DAU for the ``recent_days`` days before ``as_of``.

    Returns ``known_dau`` (loaded by ``as_of``), ``estimated_dau``, and ``final_dau`` (from all available events).
    """
    as_of = in_utc(as_of)
    arrivals = materialize(_count_user_arrivals(events, as_of), "arrivals")
    load_dates = F.lit(calendar_values(arrivals, "known_on")).cast("array<date>")

    def count_loads(end_date: Column) -> Column:
        loads_since_event = F.filter(
            load_dates, lambda load: (load > F.col("event_date")) & (load <= end_date)
        )
        return F.greatest(F.size(loads_since_event), F.lit(1))

    age = count_loads(F.lit(as_of.date()))
    weighted = F.col("users") * F.pow(
        0.5, F.datediff(F.lit(as_of.date()), "event_date") / half_life
    )
    loaded = arrivals.dropna().withColumns(
        {"step": count_loads(F.col("known_on")), "age": age, "users": weighted}
    )
    # Exclude days that predate the first load: only their late arrivals were observed, which would inflate growth.
    growth = _estimate_remaining_growth(
        loaded.filter(F.col("event_date") >= F.date_sub(F.array_min(load_dates), 1))
    )

    date_rows = [
        (day,)
        for day in inclusive_date_range(
            as_of.date() - recent_days * DAY, as_of.date() - DAY
        )
    ]
    counts = arrivals.groupBy("event_date").agg(
        F.sum(F.when(F.isnotnull("known_on"), F.col("users"))).alias("known_dau"),
        F.sum("users").alias("final_dau"),
    )
    days = (
        local_frame(events.sparkSession, date_rows, "event_date date")
        .join(counts, "event_date", "left")
        .fillna(0)
    )
    estimate = F.col("known_dau") * F.coalesce("growth", F.lit(1.0))
    return (
        days.withColumn("age", age)
        .join(growth, "age", "left")
        .select("event_date", "known_dau", "final_dau", estimate.alias("estimated_dau"))
    )


def run_dau_nowcast(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2022, 10, 15)
) -> DataFrame:
    """Return an extract's known, estimated and final DAU for the two weeks before ``as_of``."""
    return dau_nowcast(read_events(spark, data_dir), as_of)
