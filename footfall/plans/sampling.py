"""Deterministic sampling of users with their full event histories, for low-cost exploratory analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.times import day_of
from footfall.operators.counting import count_events
from footfall.sources.extracts import read_events
from footfall.sources.tables import Layout, Table
from footfall.sources.warehouse import EVENT_MONTH_FROM_TIME, Warehouse

SAMPLE_RATE = 0.1

SAMPLED_EVENTS = Layout(
    "sampled_events",
    schemas.EVENT,
    key=schemas.EVENT_KEY,
    partitions=(EVENT_MONTH_FROM_TIME,),
    cluster_by=schemas.EVENT_KEY,
)


def is_sampled(rate: float = SAMPLE_RATE) -> Column:
    """Return whether a row's user is sampled, based only on a hash of the ID. A higher rate yields a superset."""
    if not 0 <= rate <= 1:
        raise ValueError(f"a sample rate lies between 0 and 1, not at {rate}")
    normalized_hash = F.xxhash64(F.lit("user sample"), "distinct_id") / 2.0**64 + 0.5
    return normalized_hash <= rate


def write_user_sample(
    warehouse: Warehouse, events: DataFrame, rate: float = SAMPLE_RATE
) -> Table:
    """Write all events of the sampled users, overwriting the previous sample."""
    table = warehouse.table(SAMPLED_EVENTS)
    table.replace(events.filter(is_sampled(rate)))
    return table


def run_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of an extract's users, and summarize each user from the stored sample."""
    sample = write_user_sample(
        Warehouse.in_scratch(spark), read_events(spark, data_dir)
    ).read()
    return sample.groupBy("distinct_id").agg(
        count_events(),
        F.count_distinct(day_of("event_time")).cast("int").alias("active_days"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
