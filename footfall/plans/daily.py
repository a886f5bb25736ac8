"""The daily job: merge staged rows into the event table, then refresh the affected metrics.

Both steps are idempotent and checkpointed in the run log, so the job can resume from storage alone.
The log also keeps a watermark per batch day, so rows that are staged later cause their day to be reprocessed.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.actions import concurrently
from footfall.functions.times import DAY, in_utc, midnight
from footfall.operators.upsert import UpsertCounts
from footfall.plans.gate import Gate
from footfall.plans.ingest import ingest_pending, unpack_to_scratch
from footfall.plans.load import load_runs
from footfall.plans.metrics import (
    get_earliest_valid_run_time,
    rebuild_metrics,
    refresh_metrics,
)
from footfall.sources.extracts import get_extract_path, read_staged
from footfall.sources.feeds import CsvFeed, Feed, StagingFeed, TableFeed
from footfall.sources.raw_records import read_raw_files
from footfall.sources.run_log import Run, Step
from footfall.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Outcome:
    """Changes made by one or more runs. No periods are listed for a metric table whose guard rejected the runs."""

    keys: UpsertCounts
    days: list[str]
    months: list[str]


def merge_staged_events(
    warehouse: Warehouse,
    feed: Feed,
    runs: Collection[Run],
    gate: Gate | None = None,
    consumed_marks: Mapping[date, int] | None = None,
    marks: Mapping[date, int] | None = None,
) -> UpsertCounts:
    """Upsert the staged rows of ``runs`` into the event table, or only those past ``consumed_marks`` if given.

    Passing the feed's current watermarks for all these days as ``marks`` saves a scan of the feed.
    """
    if not runs:
        return UpsertCounts(inserted=0, updated=0)
    warehouse.run_log.record(runs, Step.STARTED)
    if marks is None or any(run.batch_day not in marks for run in runs):
        marks = feed.marks(min(runs).batch_day, max(runs).batch_day)
    counts = load_runs(warehouse, feed, runs, gate, consumed_marks)
    warehouse.run_log.record(runs, Step.MERGED, marks)
    return counts


def process_days(
    warehouse: Warehouse,
    feed: Feed,
    batch_days: Collection[date],
    run_time: datetime,
    gate: Gate | None = None,
    rebuild: bool = False,
) -> Outcome:
    """Process whole days in one run, loaded before or not. Events are merged even if the metrics reject ``run_time``.

    With ``rebuild``, the metric tables are fully recomputed and the result lists no periods.
    """
    runs = [Run(day, in_utc(run_time)) for day in batch_days]
    periods = [[], []]
    counts = merge_staged_events(warehouse, feed, runs, gate)
    if rebuild:
        rebuild_metrics(warehouse, warehouse.events.read(), run_time, gate)
    else:
        periods = refresh_metrics(warehouse, [run_time], gate)
    warehouse.run_log.record(runs, Step.FINISHED)
    return Outcome(counts, *periods)


def process_day(
    warehouse: Warehouse,
    feed: Feed,
    batch_day: date,
    run_time: datetime,
    gate: Gate | None = None,
) -> Outcome:
    """Run ``process_days`` for a single day."""
    return process_days(warehouse, feed, [batch_day], run_time, gate)


def get_pending_runs(
    warehouse: Warehouse,
    feed: Feed,
    first_day: date = date.min,
    last_day: date = date.max,
    run_time: datetime | None = None,
    marks: Mapping[date, int] | None = None,
) -> dict[Run, Step | None]:
    """Return the pending runs, each mapped to the step it has reached.

    Includes all unfinished runs, with their original run times, and a new run for every batch day in the range
    that was never loaded after it ended, or has changed since. New runs use ``run_time``. If it is omitted,
    days after the last loaded day use their scheduled time, and all others use the latest run time in use.
    The feed's watermarks for the range are fetched unless passed as ``marks``.
    """
    progress = warehouse.run_log.read()
    consumed_marks = warehouse.run_log.consumed()
    if marks is None:
        marks = feed.marks(first_day, last_day)
    loaded_days = {run.batch_day for run in progress if run.sees_whole_day}
    unmerged_days = {
        run.batch_day for run, step in progress.items() if step == Step.STARTED
    }
    pending_days = [
        day
        for day in marks
        if day not in loaded_days
        or day not in unmerged_days
        and marks[day] != consumed_marks.get(day)
    ]
    backfill_days = [
        day
        for day in pending_days
        if run_time or day <= max(loaded_days, default=date.min)
    ]
    runs = [Run.scheduled(day) for day in pending_days if day not in backfill_days]
    if backfill_days:
        backfill_time = run_time or get_earliest_valid_run_time(
            warehouse, max(run.run_time for run in [*progress, *runs])
        )
        runs += [Run(day, in_utc(backfill_time)) for day in backfill_days]
    return {
        run: step for run, step in progress.items() if step != Step.FINISHED
    } | dict.fromkeys(runs)


def catch_up(
    warehouse: Warehouse,
    feed: Feed,
    first_day: date = date.min,
    last_day: date = date.max,
    run_time: datetime | None = None,
    gate: Gate | None = None,
) -> Outcome:
    """Complete all pending runs with one merge and one metric refresh. The result matches running day by day."""
    marks = feed.marks(first_day, last_day)
    runs = get_pending_runs(warehouse, feed, first_day, last_day, run_time, marks)
    unmerged_runs = [run for run, step in runs.items() if step != Step.MERGED]
    counts = merge_staged_events(
        warehouse, feed, unmerged_runs, gate, warehouse.run_log.consumed(), marks
    )
    periods = refresh_metrics(warehouse, [run.run_time for run in runs], gate)
    warehouse.run_log.record(runs, Step.FINISHED)
    return Outcome(counts, *periods)


def raw_to_metrics(
    warehouse: Warehouse,
    raw_dir: str,
    first_day: date = date.min,
    last_day: date = date.max,
    run_time: datetime | None = None,
    gate: Gate | None = None,
) -> Outcome:
    """Run a range of pull days end to end: create tables, ingest new and overwritten files, load, refresh metrics."""
    start = None if first_day == date.min else midnight(first_day)
    end = None if last_day == date.max else midnight(last_day + DAY)
    concurrently(
        warehouse.spark,
        warehouse.create,
        lambda: ingest_pending(warehouse, raw_dir, start, end),
    )
    return catch_up(
        warehouse, StagingFeed(warehouse), first_day, last_day, run_time, gate
    )


def run_daily_job(
    spark: SparkSession, data_dir: str, batch_day: date = date(2022, 11, 24)
) -> DataFrame:
    """Process one day of an extract's CSV batches on copies of its tables, and return both metric tables."""
    warehouse = Warehouse.from_extract(spark, data_dir)
    feed = CsvFeed(spark, get_extract_path(data_dir, "staged_files"))
    process_day(warehouse, feed, batch_day, Run.scheduled(batch_day).run_time)
    return warehouse.metrics()


def run_daily_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pending batch days of an extract on copies of its tables, and return both metric tables."""
    warehouse = Warehouse.from_extract(spark, data_dir)
    catch_up(warehouse, TableFeed(read_staged(spark, data_dir)))
    return warehouse.metrics()


def run_raw_to_metrics(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 10, 1),
    last_day: date = date(2022, 11, 30),
) -> DataFrame:
    """Populate an empty warehouse from an extract's raw files, and return both metric tables."""
    warehouse = Warehouse.in_scratch(spark)
    raw_to_metrics(
        warehouse,
        unpack_to_scratch(read_raw_files(spark, data_dir)),
        first_day,
        last_day,
    )
    return warehouse.metrics()
