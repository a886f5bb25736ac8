"""Failure and recovery drills for the daily job, run on copies of an extract's tables.

Each shows an operator what to expect before doing the same in production: recovering from a crash,
reading during a merge, backfilling out of order, reloading a partially loaded day,
ingesting late-arriving files, and loading with data quality checks.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.actions import local_frame
from footfall.functions.times import DAY, HOUR, timestamp_literal, is_in_dates, midnight
from footfall.operators.counting import count_events, count_users
from footfall.operators.periods import explode_by_grain
from footfall.plans.daily import (
    catch_up,
    merge_staged_events,
    get_pending_runs,
    process_day,
    process_days,
    raw_to_metrics,
)
from footfall.plans.gate import CheckFailed, Gate
from footfall.plans.ingest import unpack_to_scratch
from footfall.plans.load import load_day
from footfall.plans.metrics import refresh_tables
from footfall.scratch import materialize
from footfall.sources.extracts import read_extract, read_staged
from footfall.sources.feeds import TableFeed
from footfall.sources.pull_files import write_pull_files
from footfall.sources.raw_records import read_raw_files
from footfall.sources.run_log import Run
from footfall.sources.versioned import VersionedTable
from footfall.sources.warehouse import EVENTS, Warehouse

# The latest day first, then an older day at its scheduled run time, then that day again at a current run time.
BACKFILL_RUNS = (
    Run(date(2022, 11, 30), datetime(2022, 12, 1)),
    Run(date(2022, 11, 25), datetime(2022, 11, 26)),
    Run(date(2022, 11, 25), datetime(2022, 12, 1)),
)
LATE_FILE_RUNS = (datetime(2022, 12, 1), datetime(2022, 12, 2), datetime(2022, 12, 3))


def get_daily_snapshot(warehouse: Warehouse) -> DataFrame:
    """Return the event count, latest load timestamp, and stored DAU and MAU for every date with events."""
    events_by_day = warehouse.events.read().groupBy("event_month", "event_date")
    return (
        events_by_day.agg(count_events(), F.max("dl_updated_at").alias("newest_stamp"))
        .join(
            warehouse.dau.read().selectExpr("event_date", "cnt AS dau"),
            "event_date",
            "left",
        )
        .join(
            warehouse.mau.read().selectExpr("event_month", "cnt AS mau"),
            "event_month",
            "left",
        )
        .drop("event_month")
    )


def run_restart(
    spark: SparkSession, data_dir: str, stop_on: date = date(2022, 11, 26)
) -> DataFrame:
    """Interrupt the run for ``stop_on`` between its merge and metric refresh, restart, and return the final state."""
    warehouse = Warehouse.from_extract(spark, data_dir)
    feed = TableFeed(read_staged(spark, data_dir))
    catch_up(warehouse, feed, last_day=stop_on - DAY)
    marks = feed.marks(last_day=stop_on)
    merge_staged_events(
        warehouse,
        feed,
        get_pending_runs(warehouse, feed, last_day=stop_on, marks=marks),
        marks=marks,
    )

    restarted = Warehouse(spark, warehouse.root)
    catch_up(restarted, feed)
    return get_daily_snapshot(restarted)


def run_backfill(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = BACKFILL_RUNS
) -> DataFrame:
    """Execute ``runs`` in the given order and report each one's rejected rows, upserted keys and refreshed periods."""
    warehouse = Warehouse.from_extract(spark, data_dir)
    feed = TableFeed(read_staged(spark, data_dir))
    report = []
    for run_number, run in enumerate(runs, start=1):
        result = process_day(warehouse, feed, run.batch_day, run.run_time)
        rejected_count = warehouse.rejected_rows.read_days([run.batch_day]).count()
        counts = result.keys
        report.append(
            (
                run_number,
                rejected_count,
                counts.inserted,
                counts.updated,
                len(result.days),
                len(result.months),
            )
        )
    return local_frame(
        spark,
        report,
        "run_number int, rejected_rows bigint, inserted_keys bigint, updated_keys bigint, "
        "dau_rows_applied bigint, mau_rows_applied bigint",
    )


def run_early_load_topup(
    spark: SparkSession, data_dir: str, batch_day: date = date(2022, 11, 25)
) -> DataFrame:
    """Load a day after its first hour and again after it ends, and return the DAU rows written by each run."""
    warehouse = Warehouse.from_extract(spark, data_dir, "event_data", "dau_stored")
    staged = read_staged(spark, data_dir)
    before = read_extract(spark, data_dir, "dau_stored")
    changes = []
    for run_number, run_time in enumerate(
        [midnight(batch_day) + HOUR, midnight(batch_day + DAY)], start=1
    ):
        load_day(
            warehouse,
            TableFeed(
                staged.filter(F.col("batch_start") < timestamp_literal(run_time))
            ),
            batch_day,
            run_time,
        )
        (days,) = refresh_tables([warehouse.dau], warehouse.events.read(), [run_time])
        after = materialize(warehouse.dau.rows(), "dau")
        written = after.filter(is_in_dates("event_date", days)).withColumn(
            "run_number", F.lit(run_number)
        )
        changes.append(
            written.join(
                before.selectExpr("event_date", "cnt AS previous_cnt"),
                "event_date",
                "left",
            )
        )
        before = after
    return reduce(DataFrame.unionByName, changes).select(
        "run_number", "event_date", "cnt", "previous_cnt"
    )


def run_late_file_reload(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = LATE_FILE_RUNS
) -> DataFrame:
    """Run the pipeline on an extract's raw files, rerun it as late files arrive, and return each run's restated metrics.

    Each rerun picks up the files that arrived before its run time; the last one picks up all remaining files.
    """
    warehouse = Warehouse.in_scratch(spark)
    raw_dir = unpack_to_scratch(read_raw_files(spark, data_dir))
    pending_files = read_extract(spark, data_dir, "late_files")
    before = warehouse.metrics()
    key_cols, changes = ["grain", "period"], []
    for run_number, run_time in enumerate(run_times, start=1):
        if run_number > 1:
            has_arrived = F.lit(run_number == len(run_times)) | (
                F.col("arrived_at") < timestamp_literal(run_time)
            )
            latest_files = (
                pending_files.filter(has_arrived)
                .groupBy("path")
                .agg(F.max_by("content", "arrived_at").alias("content"))
            )
            write_pull_files(latest_files, raw_dir)
            pending_files = pending_files.filter(~has_arrived)
        raw_to_metrics(warehouse, raw_dir, run_time=run_time)
        after = materialize(warehouse.metrics(), "metrics")
        event_counts = (
            explode_by_grain(warehouse.events.read())
            .groupBy(key_cols)
            .agg(count_events())
        )
        restated = after.filter(
            F.col("dl_updated_at") == timestamp_literal(run_time)
        ).withColumn("run_number", F.lit(run_number))
        changes.append(
            restated.join(event_counts, key_cols).join(
                before.selectExpr(*key_cols, "cnt AS previous_cnt"), key_cols, "left"
            )
        )
        before = after
    return (
        reduce(DataFrame.unionByName, changes)
        .select("run_number", *key_cols, "events", "cnt", "previous_cnt")
        .fillna(0)
    )


class _SimulatedFailure(Exception):
    """Raised to simulate a job crash."""


class _FailingPublisher(VersionedTable):
    def publish(self, *_: object) -> None:
        raise _SimulatedFailure


def run_stopped_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2022, 12, 1)
) -> DataFrame:
    """Fail a merge of all staged rows just before it commits, retry it, and report what three readers see.

    'stopped' reads before the retry, 'overlapping' opens the table before it and fetches after it, 'after' reads last.
    """
    warehouse = Warehouse.from_extract(spark, data_dir, "event_data")
    feed = TableFeed(read_staged(spark, data_dir))

    def read_daily_stats(reader: str) -> DataFrame:
        return (
            warehouse.events.read()
            .groupBy(F.lit(reader).alias("reader"), "event_date")
            .agg(
                count_events(),
                count_users(),
                F.count_if(F.col("dl_updated_at") == timestamp_literal(run_time)).alias(
                    "loaded_rows"
                ),
                F.max("dl_updated_at").alias("newest_stamp"),
            )
        )

    failing_warehouse = Warehouse(spark, warehouse.root)
    failing_warehouse.events = _FailingPublisher(spark, warehouse.root, EVENTS)
    with suppress(_SimulatedFailure):
        merge_staged_events(
            failing_warehouse,
            feed,
            get_pending_runs(failing_warehouse, feed, run_time=run_time),
        )
    stopped = materialize(read_daily_stats("stopped"), "reader")
    overlapping = read_daily_stats("overlapping")
    merge_staged_events(
        warehouse, feed, get_pending_runs(warehouse, feed, run_time=run_time)
    )
    return stopped.union(overlapping).union(read_daily_stats("after"))


def run_gated_load(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2022, 12, 1)
) -> DataFrame:
    """Try three quality-gated loads of all staged rows, and report the failed check and table totals after each.

    The second attempt only warns about rows with a missing key, and the third also rebuilds the metrics.
    """
    warehouse = Warehouse.from_extract(spark, data_dir)
    feed = TableFeed(read_staged(spark, data_dir))
    days, report = feed.marks(), []
    for severities, rebuild in (
        ({}, False),
        ({"keys": "warn"}, False),
        ({"keys": "warn"}, True),
    ):
        gate = Gate(warehouse, severities)
        failed_check = None
        try:
            process_days(warehouse, feed, days, run_time, gate, rebuild)
        except CheckFailed as error:
            failed_check = error.check
        metric_totals = [
            table.read().agg(F.sum("cnt")).first()[0] or 0
            for table in (warehouse.dau, warehouse.mau)
        ]
        report.append(
            (
                gate.attempt,
                failed_check,
                warehouse.events.read().count(),
                *metric_totals,
            )
        )
    schema = "attempt int, failed_check string, event_rows bigint, dau_sum bigint, mau_sum bigint"
    return local_frame(spark, report, schema)
