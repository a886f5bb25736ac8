"""Aggregations shared by most reports. All of them use map-side partial aggregation before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_events() -> Column:
    """Return an aggregate expression for the row count, aliased as ``events``."""
    return F.count("*").alias("events")


def count_users(alias: str = "users") -> Column:
    """Return an aggregate expression for the exact number of distinct users.

    Spark shuffles by group and user first, so large groups are spread across partitions.
    """
    return F.count_distinct("distinct_id").alias(alias)


def active_users(activity: DataFrame, *period: str) -> DataFrame:
    """Count the distinct users per period as ``cnt``."""
    return activity.groupBy(*period).agg(count_users("cnt"))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null value with the highest count; ties go to the first in code-point order."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]
