"""Load staged rows into the event table, deduplicated by user and event time.

Late-arriving events are always accepted. Each loaded row gets its run time as ``dl_updated_at``, which the
metric refresh later uses to find the days and months to recompute.
"""

from collections.abc import Collection, Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.actions import concurrently
from footfall.functions.keys import has_key, missing_key_reason
from footfall.functions.times import in_utc, lookup_timestamp, is_in_dates
from footfall.operators.dedup import latest_per_key
from footfall.operators.upsert import UpsertCounts, upsert
from footfall.plans.gate import Gate
from footfall.sources.extracts import get_extract_path
from footfall.sources.feeds import CsvFeed, Feed
from footfall.sources.run_log import Run
from footfall.sources.warehouse import REJECTED_ROWS, Warehouse


def get_rejected_rows(staged: DataFrame) -> DataFrame:
    """Return rows missing a user ID or event time, with a ``reason`` and any raw text retained by the feed."""
    missing_cols = {
        field.name: F.lit(None)
        for field in REJECTED_ROWS.schema
        if field.name not in staged.columns
    }
    return (
        staged.filter(~has_key())
        .withColumns(missing_cols)
        .withColumn("reason", F.coalesce("reason", missing_key_reason()))
    )


def _filter_after_watermarks(
    staged: DataFrame, watermarks: Mapping[date, int]
) -> DataFrame:
    """Return the rows of the days in ``watermarks`` whose ``intake`` exceeds that day's watermark.

    The per-day lookup can't be pushed down, so also filter on the minimum watermark to skip files from older intakes.
    """
    map_entries = ", ".join(
        f"DATE '{day}', {watermark}L" for day, watermark in watermarks.items()
    )
    is_after_watermark = f"intake > {min(watermarks.values())}L AND intake > map({map_entries})[batch_date]"
    return staged.filter(is_in_dates("batch_date", watermarks)).filter(
        is_after_watermark
    )


def load_runs(
    warehouse: Warehouse,
    feed: Feed,
    runs: Collection[Run],
    gate: Gate | None = None,
    watermarks: Mapping[date, int] | None = None,
) -> UpsertCounts:
    """Upsert the batch days of ``runs`` into the event table in one step, as if they were loaded sequentially.

    If the feed has an ``intake`` column, rows at or below their day's watermark aren't upserted again. A day's
    rejected rows overwrite those quarantined by an earlier load of that day.
    """
    run_time_by_day = {run.batch_day: run.run_time for run in sorted(runs)}
    staged = pending = feed.rows(run_time_by_day)
    if watermarks and "intake" in staged.columns:
        # Scan never-loaded days separately, or their watermark of 0 would disable file skipping for the other days.
        existing_watermarks = {
            day: watermarks[day] for day in run_time_by_day if day in watermarks
        }
        initial_watermarks = {
            day: 0 for day in run_time_by_day if day not in watermarks
        }
        pending = reduce(
            DataFrame.union,
            [
                _filter_after_watermarks(staged, group)
                for group in (existing_watermarks, initial_watermarks)
                if group
            ],
        )
    if gate:
        gate.check_keys(pending, max(run_time_by_day.values()))
    deduplicated = latest_per_key(pending).withColumn(
        "dl_updated_at", lookup_timestamp("batch_date", run_time_by_day)
    )
    warehouse.rejected_rows.restore()
    counts, _ = concurrently(
        warehouse.spark,
        lambda: upsert(warehouse.events, deduplicated),
        lambda: warehouse.rejected_rows.replace_partitions(get_rejected_rows(staged)),
    )
    return counts


def load_day(
    warehouse: Warehouse, feed: Feed, batch_day: date, run_time: datetime
) -> UpsertCounts:
    """Upsert one batch day into the event table, with ``run_time`` as its ``dl_updated_at``."""
    return load_runs(warehouse, feed, [Run(batch_day, in_utc(run_time))])


def run_load_day(
    spark: SparkSession, data_dir: str, batch_day: date = date(2022, 11, 24)
) -> DataFrame:
    """Load one day of an extract's CSV batches into a copy of its event table, and return that table."""
    warehouse = Warehouse.from_extract(spark, data_dir, "event_data")
    feed = CsvFeed(spark, get_extract_path(data_dir, "staged_files"))
    load_day(warehouse, feed, batch_day, Run.scheduled(batch_day).run_time)
    return warehouse.events.rows()
