"""Next-activity prediction from the most frequent historical transition for each activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.counting import most_frequent
from footfall.operators.lookup import skew_aware_lookup
from footfall.operators.sequences import with_next
from footfall.reports.activities import filter_named_events
from footfall.scratch import materialize
from footfall.sources.extracts import read_events


def _with_actual_next(events: DataFrame) -> DataFrame:
    """Label each named event with the user's next event name as ``actual_next``, dropping those without one."""
    pairs = with_next(filter_named_events(events), "event")
    return pairs.selectExpr(
        "distinct_id", "event_time", "event", "next_event AS actual_next"
    ).dropna()


def predict_next_activity(training: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``predicted_next`` to ``events``.

    Activities with no successor in ``training`` fall back to the most frequent training activity.
    """
    transitions = _with_actual_next(training).groupBy("event", "actual_next").count()
    rules = transitions.groupBy("event").agg(
        most_frequent("actual_next", "count").alias("predicted_next"),
        F.sum("count").alias("support"),
    )
    predicted = skew_aware_lookup(
        events,
        materialize(rules, "rules"),
        "event",
        value="predicted_next",
        weight="support",
    )
    fallback = (
        training.groupBy("event").count().agg(most_frequent("event", "count")).scalar()
    )
    return predicted.withColumn(
        "predicted_next", F.coalesce("predicted_next", fallback)
    )


def next_activity(events: DataFrame, cutoff: date) -> DataFrame:
    """Train on the events before ``cutoff``, and return the predicted and actual next activity for the rest."""
    is_training = F.col("event_date") < cutoff
    return predict_next_activity(
        events.filter(is_training), _with_actual_next(events.filter(~is_training))
    )


def run_next_activity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 11, 1)
) -> DataFrame:
    """Return the predicted and actual next activity for an extract's events on or after ``cutoff``."""
    return next_activity(read_events(spark, data_dir), cutoff)
