"""Order conversion probability per activity, modelled as a Markov chain over the transitions within visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.absorption import compute_absorption_probability
from footfall.reports.visits import ORDER_FUNNEL, with_next_event
from footfall.scratch import materialize
from footfall.sources.extracts import read_events


def activity_conversion_odds(
    events: DataFrame, goal: str = ORDER_FUNNEL[-1]
) -> DataFrame:
    """Return each activity's event count, exit rate, and the probability that the visit reaches ``goal``."""
    transitions = materialize(
        with_next_event(events)
        .groupBy(F.col("event").alias("state"), "successor")
        .count(),
        "flows",
    )
    exits = F.sum(F.when(F.isnull("successor"), F.col("count")).otherwise(0))
    states = transitions.groupBy("state").agg(
        F.sum("count").alias("events"), (exits / F.sum("count")).alias("exit_share")
    )
    return states.join(compute_absorption_probability(transitions, goal), "state").toDF(
        "event", "events", "exit_share", "order_probability"
    )


def run_activity_conversion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of an order after each activity in an extract."""
    return activity_conversion_odds(read_events(spark, data_dir))
