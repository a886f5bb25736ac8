"""Deduplication by event key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.keys import has_key
from footfall.schemas import EVENT_KEY, RECORD_COLUMNS

# Rows with the same key are sorted by these columns, nulls last, and the first is kept.
TIEBREAK_COLUMNS = ("file", "uuid", "event")


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str] = EVENT_KEY, ahead: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, ordered by the sort expressions in ``ahead``, then by ``TIEBREAK_COLUMNS``.

    The other columns break remaining ties, so the result is deterministic across retries. Spark applies the
    one-row limit within each task before the shuffle, so a heavily duplicated key doesn't cause skew.
    """
    other_cols = [
        column for column in df.columns if column not in (*key_cols, *TIEBREAK_COLUMNS)
    ]
    order_by = ", ".join(
        [
            *ahead,
            *[f"{column} NULLS LAST" for column in (*TIEBREAK_COLUMNS, *other_cols)],
        ]
    )
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_by})"
    )
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def latest_per_key(staged: DataFrame) -> DataFrame:
    """Keep the first row of each key's latest ``batch_date``, matching the result of daily incremental loads."""
    return deduplicate_by_key(
        staged.filter(has_key()).selectExpr(*RECORD_COLUMNS, "batch_date"),
        ahead=["batch_date DESC"],
    )
