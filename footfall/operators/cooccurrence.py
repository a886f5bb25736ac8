"""Co-occurrence counts for pairs of items within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of a group's items that one row pairs with the subsequent items.
FIRST_ITEMS_PER_ROW = 32


def count_cooccurrences(
    df: DataFrame, group_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Count the ``groups`` that contain both ``first`` and ``second``, two strings in code-point order.

    An item paired with itself gives the number of groups containing it; the (null, null) pair counts all groups.

    Each group is reduced to a sorted item set, bounded by the vocabulary size. Large sets are split into
    several rows, each covering a few ``first`` items, which are repartitioned across all tasks. Pairs are
    aggregated map-side as they are generated, so only their counts are shuffled.
    """
    itemsets = (
        df.dropna(subset=item_col)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_set(item_col)).alias("items"))
    )
    chunk_starts = itemsets.selectExpr(
        "items", f"explode(sequence(1, size(items), {FIRST_ITEMS_PER_ROW})) AS start"
    )
    suffixes = chunk_starts.selectExpr(
        "slice(items, start, size(items)) AS tail", "start = 1 AS is_whole"
    )
    # An explicit partition count stops AQE from coalescing these small partitions.
    repartitioned = suffixes.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    first_items_expr = f"concat(slice(tail, 1, {FIRST_ITEMS_PER_ROW}), IF(is_whole, array(NULL), array()))"
    first_items = repartitioned.selectExpr(
        "tail", f"posexplode({first_items_expr}) AS (place, first)"
    )
    second_items_expr = (
        "IF(first IS NULL, array(NULL), slice(tail, place + 1, size(tail)))"
    )
    pairs = first_items.selectExpr("first", f"explode({second_items_expr}) AS second")
    return pairs.groupBy("first", "second").agg(F.count("*").alias("groups"))
