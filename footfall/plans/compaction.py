"""Small-file compaction for the event table. Every load adds a file to each date that receives late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.actions import calendar_values
from footfall.operators.counting import count_events, count_users
from footfall.operators.lookup import broadcast_if_small
from footfall.schemas import EVENT_KEY
from footfall.scratch import materialize, materialized
from footfall.session import tune_for_small_files
from footfall.sources.extracts import read_events
from footfall.sources.tables import with_file_metadata
from footfall.sources.versioned import VersionedTable
from footfall.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024
ROWS_PER_IMPORT_TASK = 2_000_000


def file_inventory(events: DataFrame) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per date in an event table scan. Reads no data columns."""
    files = (
        with_file_metadata(events)
        .filter("details.row_index = 0")
        .select("event_date", "details.file_size")
    )
    return files.groupBy("event_date").agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def _repartition_by_task_range(
    df: DataFrame, task_ranges: DataFrame, *group_cols: str
) -> DataFrame:
    """Hash-partition each group's rows by event key across its task range, from ``start`` to ``end``.

    ``task_ranges`` should be materialized. Its bounds may be fractional, so small groups can share a task.
    """
    num_tasks = task_ranges.agg(F.round(F.max("end")).cast("int")).first()[0] or 1
    fraction = (F.pmod(F.hash(*EVENT_KEY), 2**16) + 0.5) / 2**16
    task_id = F.floor(F.col("start") + fraction * (F.col("end") - F.col("start"))).cast(
        "int"
    )
    return df.join(broadcast_if_small(task_ranges), list(group_cols)).repartitionById(
        num_tasks, task_id
    )


def _allocate_task_ranges(events: DataFrame, dates: DataFrame) -> DataFrame:
    """Allocate ``wanted`` tasks to each date, split across its ordered load timestamps in proportion to row count."""
    tasks = dates.select(
        "event_date",
        "wanted",
        F.sum("wanted").over(Window.orderBy("event_date")).alias("last"),
    )
    date_window = Window.partitionBy("event_date")
    row_count = F.sum("count")
    tasks_per_row = F.col("wanted") / row_count.over(date_window)
    end = (
        F.col("last")
        - (
            row_count.over(date_window)
            - row_count.over(date_window.orderBy("dl_updated_at"))
        )
        * tasks_per_row
    )
    loads = (
        events.groupBy("event_date", "dl_updated_at").count().join(tasks, "event_date")
    )
    start = end - F.col("count") * tasks_per_row
    return loads.select(
        "event_date", "dl_updated_at", start.alias("start"), end.alias("end")
    )


def compact(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite date partitions with more files than their size requires, and return the pre-compaction inventory.

    A date's new files are clustered by load timestamp and overlap in at most one, so a scan for one load can
    skip the rest. Within a timestamp, rows are hash-partitioned by key to avoid skew from a large load or user.
    Files superseded by earlier loads are also deleted. Old files are removed only after all new ones are written;
    if the job is killed at that point, reads of that date fail until the next write job restores it.
    """
    table.restore()
    with tune_for_small_files(table.spark):
        inventory = materialize(file_inventory(table.read()), "inventory")
        targets = inventory.withColumn("wanted", F.ceil(F.col("bytes") / target_bytes))
        stored_counts = file_inventory(table.read_folder()).selectExpr(
            "event_date", "files AS stored"
        )
        fragmented = targets.join(stored_counts, "event_date").filter(
            "stored > least(files, wanted)"
        )
        dates = materialize(
            fragmented.withColumn("wanted", F.least("files", "wanted")), "untidy-dates"
        )
        if days := calendar_values(dates, "event_date"):
            events = table.read_days(days)
            with materialized(
                _allocate_task_ranges(events, dates), "shares"
            ) as task_ranges:
                repartitioned = _repartition_by_task_range(
                    events, task_ranges, "event_date", "dl_updated_at"
                )
                table.rewrite_partitions_of(days, repartitioned, rebalance=False)
    return inventory


def append_by_load(table: VersionedTable, events: DataFrame) -> None:
    """Append events in the layout incremental loads would produce: separate files per load timestamp and date."""
    loads = events.groupBy("dl_updated_at").agg(
        F.ceil(F.count("*") / ROWS_PER_IMPORT_TASK).alias("tasks")
    )
    range_ends = loads.withColumn(
        "end", F.sum("tasks").over(Window.orderBy("dl_updated_at"))
    )
    with materialized(
        range_ends.selectExpr("dl_updated_at", "`end` - tasks AS start", "`end`"),
        "shares",
    ) as task_ranges:
        table.exchange(
            {},
            _repartition_by_task_range(events, task_ranges, "dl_updated_at"),
            table.extent_of(events),
        )


def run_event_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an extract's events load by load, compact them, and return per-date statistics of the resulting table."""
    table = Warehouse.in_scratch(spark).events
    append_by_load(table, read_events(spark, data_dir))
    before = compact(table).selectExpr("event_date", "files AS files_before")
    events = table.read()
    after = file_inventory(events).selectExpr("event_date", "files AS files_after")
    daily_stats = events.groupBy("event_date").agg(
        count_events(),
        count_users(),
        F.count_distinct("dl_updated_at").alias("loads"),
        F.min("dl_updated_at").alias("oldest_stamp"),
        F.max("dl_updated_at").alias("newest_stamp"),
    )
    return daily_stats.join(before, "event_date").join(after, "event_date")
