"""Lookup joins against a table of unknown size on a potentially skewed join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.schemas import EVENT_KEY

# Number of hot keys to broadcast. Any other key then has at most 0.1% of the total weight.
MAX_HOT_KEYS = 1000
# Broadcast threshold for narrow rows (a few numeric columns), equivalent to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def skew_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    value: str,
    weight: str,
    spread_by: Sequence[str] = EVENT_KEY,
) -> DataFrame:
    """Add the ``value`` column from ``lookup_df``, which must be unique on ``key``. Unmatched rows get null.

    Hot keys, those with the highest ``weight``, are resolved by a broadcast join. Their rows are then salted
    on the ``spread_by`` columns so they stay evenly distributed across tasks in the shuffle join.
    """
    hot_keys = (
        lookup_df.orderBy(F.desc(weight), key)
        .limit(MAX_HOT_KEYS)
        .select(key, F.struct(value).alias("heavy"))
    )
    salt = F.when(F.isnull("heavy"), F.hash(key)).otherwise(F.hash(*spread_by))
    return (
        df.join(F.broadcast(hot_keys), key, "left")
        .withColumn("salt", salt)
        .join(
            lookup_df.select(key, F.hash(key).alias("salt"), value),
            [key, "salt"],
            "left",
        )
        .select(*df.columns, F.coalesce(f"heavy.{value}", value).alias(value))
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``max_rows``. It should be narrow and materialized."""
    return F.broadcast(df) if df.count() <= max_rows else df
