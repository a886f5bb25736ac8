"""Keyed inserts and upserts for Parquet tables. All are idempotent, so retries are safe."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import is_in_dates
from footfall.scratch import materialized
from footfall.session import bounding_write_tasks
from footfall.sources.tables import Table, with_file_metadata
from footfall.sources.versioned import VersionedTable

# Maximum number of keys an upsert broadcasts. Keys are counted first; days over the budget use a shuffle join.
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class UpsertCounts:
    """Number of keys inserted and updated by an upsert."""

    inserted: int
    updated: int


def insert_missing(
    table: Table, rows: DataFrame, days: Collection[str] | None = None
) -> None:
    """Append the ``rows`` (unique by key) whose key is not in the table. Existing rows and files are never modified.

    Only keys from the ``days`` covered by the rows are read; passing ``days`` saves a scan.
    """
    table.restore()
    existing = table.read_days(table.days_of(rows) if days is None else days)
    table.append(rows.join(existing, list(table.layout.key), "left_anti"))


def upsert(
    table: VersionedTable, rows: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> UpsertCounts:
    """Atomically upsert ``rows`` (unique by key) into a table. An existing row with the same key is fully replaced.

    Only keys from the days covered by the rows are read, and only files containing a matching key are
    rewritten. Keys are broadcast for the days with the fewest incoming rows, typically late-arriving
    events, so existing data for those days is not shuffled.
    """
    table.restore()
    key_cols = list(table.layout.key)
    day_col = table.layout.partition_columns[-1]
    # Upstream deduplication sorts each task's entire input, so computing the rows needs the same task limits as a write.
    with bounding_write_tasks(rows.sparkSession), materialized(
        table.conform(rows), "merge"
    ) as incoming:
        day_stats = table.extent_of(incoming)
        broadcast_days, budget = set(), broadcast_keys
        for count, day in sorted((count, day) for day, (count, _) in day_stats.items()):
            if (budget := budget - count) >= 0:
                broadcast_days.add(day)

        def join_incoming_keys(files: dict[str, list[str]], how: str) -> DataFrame:
            """Semi- or anti-join the rows in ``files`` against the incoming keys, keeping their ``file_name``."""

            def join_days(days: set[str], hint: str) -> DataFrame:
                existing = with_file_metadata(
                    table.read_files({day: files[day] for day in days})
                )
                incoming_keys = (
                    incoming.filter(is_in_dates(day_col, days))
                    .selectExpr(*key_cols)
                    .hint(hint)
                )
                return existing.selectExpr(*incoming.columns, "details.file_name").join(
                    incoming_keys, key_cols, how
                )

            joined = join_days(files.keys() & broadcast_days, "broadcast")
            shuffle_days = files.keys() - broadcast_days
            return (
                joined.unionByName(join_days(shuffle_days, "merge"))
                if shuffle_days
                else joined
            )

        matched = join_incoming_keys(table.files(day_stats), "left_semi")
        match_counts = (
            matched.groupBy(F.col(day_col).cast("string"), "file_name")
            .count()
            .collect()
        )
        files_to_rewrite = defaultdict(list)
        for day, file_name, _ in match_counts:
            files_to_rewrite[day].append(file_name)
        if day_stats:
            unmatched = join_incoming_keys(files_to_rewrite, "left_anti").drop(
                "file_name"
            )
            table.exchange(
                files_to_rewrite,
                table.rebalanced(incoming).unionByName(unmatched),
                day_stats,
            )
    updated = sum(count for _, _, count in match_counts)
    return UpsertCounts(
        inserted=sum(count for count, _ in day_stats.values()) - updated,
        updated=updated,
    )


def upsert_periods(table: Table, rows: DataFrame) -> None:
    """Upsert rows into a small table with one row per period, overwriting only the affected partitions."""
    table.restore()
    partition_cols = table.layout.partition_columns
    key_cols = table.layout.key
    existing = table.read().withColumn("is_new", F.lit(False))
    combined = existing.unionByName(
        table.conform(rows).withColumn("is_new", F.lit(True))
    )
    is_affected = F.max("is_new").over(Window.partitionBy(*partition_cols))
    is_latest = F.col("is_new") == F.max("is_new").over(
        Window.partitionBy(*partition_cols, *key_cols)
    )
    table.replace_partitions(
        combined.withColumn("keep", is_affected & is_latest).filter("keep"),
        rebalance=False,
    )
