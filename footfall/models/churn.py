"""Churn prediction: which active users will be inactive for the next four weeks.

A logistic regression estimates the probability that a user is inactive for one more week. Every week before
the cutoff yields training examples, weighted by recency, so less than four weeks of history is enough.
The churn probability is the product over four consecutive weeks, each with a longer preceding inactivity.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.scratch import materialize
from footfall.sources.extracts import read_events

HORIZON_DAYS = 28
# Half-life of the exponential decay applied to a user's active days and to the training weights.
HALF_LIFE_DAYS = 42


def _build_activity_history(
    events: DataFrame, cutoff: date, half_life: float
) -> DataFrame:
    """Return each user's active days before the cutoff, with the decayed activity rate (``habit``) up to each.

    ``day`` and ``next_day``, the next active day, are offsets from the cutoff.
    """
    user_days = events.select(
        "distinct_id", F.datediff("event_date", F.lit(cutoff)).alias("day")
    ).distinct()
    user_window = Window.partitionBy("distinct_id").orderBy("day")
    day = F.col("day")
    decay = 0.5 ** (1 / half_life)
    weight = F.pow(decay, F.abs(day))
    activity = F.coalesce(
        F.try_divide(F.sum(weight).over(user_window), weight), F.lit(1.0)
    )
    exposure = (1 - F.pow(decay, day - F.min(day).over(user_window) + 1)) / (1 - decay)
    return user_days.withColumns(
        {
            "activity": activity,
            "habit": activity / (exposure + 7),
            "active_days": F.count_if(day >= -HORIZON_DAYS)
            .over(user_window)
            .cast("int"),
            "next_day": F.lead(day).over(user_window),
        }
    ).filter(day < 0)


def _with_weekly_features(history: DataFrame, week_starts: Column) -> DataFrame:
    """Explode to one row per week in ``week_starts``, with the user's ``features`` at the start of that week."""
    inactive_days = F.col("week") - F.col("day") - 1
    activity_rate = F.col("habit")
    features = F.array(
        F.log("activity"),
        F.log(activity_rate),
        F.log1p(inactive_days),
        F.log1p(activity_rate * inactive_days),
    )
    return history.withColumn("week", F.explode(week_starts)).withColumn(
        "features", array_to_vector(features)
    )


def _build_training_weeks(history: DataFrame, half_life: float) -> DataFrame:
    """Build labelled, weighted user-weeks before the cutoff, limited to the inactivity range seen in scoring."""
    day = F.col("day")
    week = F.col("week")
    next_day = F.coalesce("next_day", F.lit(0))
    weeks = _with_weekly_features(
        history,
        F.sequence(day + 7 - F.pmod(day, 7), day + 2 * HORIZON_DAYS - 7, F.lit(7)),
    )
    training_columns = {
        "label": (next_day >= week + 7).cast("double"),
        "weight": F.pow(0.5, -week / half_life),
    }
    return (
        weeks.filter((week < 0) & (week <= next_day))
        .withColumns(training_columns)
        .filter("weight > 0")
    )


def churn_scores(
    events: DataFrame, cutoff: date, half_life: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Predict the ``churn_probability`` of every user active in the four weeks before ``cutoff``.

    Events on or after the cutoff are used only for ``churned``, the ground truth for evaluation.
    If the training data lacks either class, no model is fitted and the smoothed weekly base rate is used.
    """
    history = materialize(
        _build_activity_history(events, cutoff, half_life), "standings"
    )
    training = _build_training_weeks(history, half_life)
    latest_activity = history.filter(
        f"day >= -{HORIZON_DAYS} AND coalesce(next_day, 0) >= 0"
    )
    future_weeks = _with_weekly_features(
        latest_activity, F.lit(list(range(0, HORIZON_DAYS, 7)))
    )
    num_inactive, num_returned = training.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if num_inactive and num_returned:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, weightCol="weight"
        )
        predictions = regression.fit(training).transform(future_weeks)
    else:
        predictions = future_weeks.withColumn(
            "prediction", F.lit((num_inactive + 1) / (num_inactive + num_returned + 2))
        )
    churned = (F.coalesce("next_day", F.lit(HORIZON_DAYS)) >= HORIZON_DAYS).alias(
        "churned"
    )
    by_user = predictions.groupBy(
        "distinct_id", "active_days", (-F.col("day")).alias("days_since_last"), churned
    )
    return by_user.agg(F.product("prediction").alias("churn_probability"))


def run_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 10, 27)
) -> DataFrame:
    """Return churn scores for an extract's users as of ``cutoff``, along with the actual outcomes."""
    return churn_scores(read_events(spark, data_dir), cutoff)
