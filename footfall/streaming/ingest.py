"""Streaming jobs that read raw pull files."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.actions import cached, concurrently
from footfall.functions.keys import has_key
from footfall.functions.times import day_of, timestamp_literal, parse_pull_time
from footfall.operators.dedup import latest_per_key
from footfall.operators.lookup import broadcast_if_small
from footfall.operators.upsert import insert_missing, upsert, upsert_periods
from footfall.plans.gate import CheckFailed, Gate
from footfall.plans.ingest import stage_files
from footfall.plans.metrics import get_earliest_valid_run_time, recompute_days
from footfall.schemas import EVENT_DATE, EVENT_KEY, EVENT_MONTH, USER_ID, USER_COUNT
from footfall.scratch import materialized, create_scratch_folder
from footfall.session import tune_for_small_files
from footfall.sources.extracts import with_batch_date, with_periods
from footfall.sources.pull_files import (
    Folders,
    get_mounted_root,
    record_arrivals,
    read_empty_files,
    stream_pull_files,
)
from footfall.sources.raw_records import (
    classify_files,
    parse_files,
    select_records,
    get_skipped_files,
    get_rejected_records,
)
from footfall.sources.run_log import Run
from footfall.sources.tables import Layout, Period, Table
from footfall.sources.warehouse import (
    EVENT_MONTH_FROM_DATE,
    EVENT_YEAR_FROM_MONTH,
    Warehouse,
    union_metrics,
)
from footfall.streaming.job import StreamJob
from footfall.streaming.replay import replay_raw_files
from footfall.streaming.state import KeySet, StateTable

LIVE_DAU = Layout(
    "live_dau",
    StructType([EVENT_DATE, USER_COUNT]),
    ("event_date",),
    (EVENT_MONTH_FROM_DATE,),
)
LIVE_MAU = Layout(
    "live_mau",
    StructType([EVENT_MONTH, USER_COUNT]),
    ("event_month",),
    (EVENT_YEAR_FROM_MONTH,),
)

_log = logging.getLogger(__name__)


def _get_skipped_empty_files(
    spark: SparkSession, raw: str, folders: Folders
) -> DataFrame:
    return get_skipped_files(classify_files(read_empty_files(spark, raw, folders)))


def quarantine_empty_files(
    warehouse: Warehouse, raw: str, folders: Folders = None
) -> None:
    """Quarantine zero-byte pull files, optionally limited to ``folders``. The streaming source skips these files."""
    with tune_for_small_files(warehouse.spark), cached(
        _get_skipped_empty_files(warehouse.spark, raw, folders)
    ) as files_df:
        if days := warehouse.quarantined_files.days_of(files_df):
            insert_missing(warehouse.quarantined_files, files_df, days)


class RawStreamJob(StreamJob):
    """Base class for raw file streams. If the ``raw`` path is set, each micro-batch checks its folders for empty files."""

    def __init__(
        self, warehouse: Warehouse, raw: str | None = None, *state_tables: StateTable
    ):
        super().__init__(warehouse, *state_tables)
        self.raw = raw

    def catch_up(self) -> None:
        """Process all files added to ``raw`` since the last run, then stop."""
        arrivals_path = f"{self.warehouse.root}/progress/{self.name}/arrivals"
        if get_mounted_root(self.spark, self.raw):
            with tune_for_small_files(self.spark):
                record_arrivals(self.spark, self.raw, arrivals_path)
        self.drain(stream_pull_files(self.spark, self.raw, arrivals_path))

    def follow(self, interval: timedelta) -> None:
        """Process new files in ``raw`` every ``interval`` until the job is stopped."""
        if not get_mounted_root(self.spark, self.raw):
            with tune_for_small_files(self.spark):
                self.start(
                    stream_pull_files(self.spark, self.raw), interval
                ).awaitTermination()
            return
        while True:
            next_poll_time = time.monotonic() + interval.total_seconds()
            self.catch_up()
            time.sleep(max(0, next_poll_time - time.monotonic()))

    def with_records(
        self, batch_df: DataFrame, callback: Callable[[DataFrame, list[str]], None]
    ) -> None:
        """Parse a micro-batch and pass its records and pull dates to ``callback`` while quarantining invalid input."""
        warehouse = self.warehouse
        with cached(parse_files(batch_df, warehouse.user_id)) as parsed_df:
            days = warehouse.staging.days_of(parsed_df)
            records_df = select_records(parsed_df)
            skipped_df = get_skipped_files(parsed_df)

            def quarantine_files() -> None:
                unreadable_df = (
                    skipped_df.union(
                        _get_skipped_empty_files(self.spark, self.raw, days)
                    )
                    if self.raw
                    else skipped_df
                )
                insert_missing(warehouse.quarantined_files, unreadable_df, days)

            if days:
                quarantine_records = partial(
                    insert_missing,
                    warehouse.rejected_records,
                    get_rejected_records(records_df),
                    days,
                )
                concurrently(
                    self.spark,
                    quarantine_files,
                    quarantine_records,
                    partial(callback, records_df, days),
                )


class IngestStream(RawStreamJob):
    """Stages cleaned records from raw files as they arrive, using the same tables as the batch ingest."""

    name = "ingest"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        days = stage_files(self.warehouse, batch_df)
        if self.raw:
            quarantine_empty_files(self.warehouse, self.raw, days)


class ActiveUserStream(RawStreamJob):
    """Updates daily and monthly active users directly from raw files, however late a record arrives.

    Each user is stored once per day and once per month, so a period's user count equals its row count.
    """

    name = "active_users"

    def __init__(self, warehouse: Warehouse, raw: str | None = None):
        month_partition = Period("month", "month", "event_month")
        self.user_days = KeySet(
            warehouse, "live_user_days", [EVENT_DATE, USER_ID], EVENT_MONTH_FROM_DATE
        )
        self.user_months = KeySet(
            warehouse, "live_user_months", [EVENT_MONTH, USER_ID], month_partition
        )
        self.dau = warehouse.table(LIVE_DAU)
        self.mau = warehouse.table(LIVE_MAU)
        super().__init__(warehouse, raw, self.user_days, self.user_months)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.with_records(
            batch_df,
            lambda records_df, _: self._count(
                with_periods(records_df.filter(has_key()))
            ),
        )

    def metrics(self) -> DataFrame:
        """Return the union of the DAU and MAU tables, with columns ``grain``, ``period`` and ``cnt``."""
        return union_metrics(self.dau.rows(), self.mau.rows())

    def _count(self, activity_df: DataFrame) -> None:
        def update_counts(
            users: KeySet, metric_table: Table, periods: set[str]
        ) -> None:
            insert_missing(
                users, activity_df.select(*users.layout.key).distinct(), periods
            )
            upsert_periods(
                metric_table,
                users.read_days(periods)
                .groupBy(*metric_table.layout.key)
                .agg(F.count("*").alias("cnt")),
            )

        days = self.user_days.days_of(activity_df)
        concurrently(
            self.spark,
            partial(update_counts, self.user_days, self.dau, set(days)),
            partial(
                update_counts,
                self.user_months,
                self.mau,
                set(map(EVENT_MONTH_FROM_DATE.first_day, days)),
            ),
        )


class RawToMetricsStream(RawStreamJob):
    """Updates the daily job's event, DAU and MAU tables directly from raw files.

    Keeps the first row from the latest pull date for each key. A stored row's pull date is parsed from ``file``,
    so the job needs no state table. If ``severities`` is set (see ``Gate``), a failed check blocks the
    micro-batch's metric update, and the next micro-batch that passes recomputes those metrics too.
    """

    name = "raw_to_metrics"

    def __init__(
        self,
        warehouse: Warehouse,
        raw: str | None = None,
        severities: Mapping[str, str] | None = None,
    ):
        super().__init__(warehouse, raw)
        self.severities = severities
        self._counted_version = warehouse.note("stream_counted_version")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.create()
        self.with_records(batch_df, self._load)

    def events_with_counts(self) -> DataFrame:
        """Return the stored events joined with the ``dau`` for their day and the ``mau`` for their month."""
        return (
            self.warehouse.events.read()
            .join(
                self.warehouse.dau.read().selectExpr("event_date", "cnt AS dau"),
                "event_date",
                "left",
            )
            .join(
                self.warehouse.mau.read().selectExpr("event_month", "cnt AS mau"),
                "event_month",
                "left",
            )
            .select(*EVENT_KEY, "event", "uuid", "file", "dl_updated_at", "dau", "mau")
        )

    def _load(self, records_df: DataFrame, pull_days: list[str]) -> None:
        events = self.warehouse.events
        events.restore()
        self._counted_version.write(self._counted_version.read(events.version()))
        run_time = get_earliest_valid_run_time(
            self.warehouse, Run.scheduled(date.fromisoformat(pull_days[-1])).run_time
        )
        with materialized(
            latest_per_key(with_batch_date(records_df)), "delivery"
        ) as incoming_df:
            keys_df = broadcast_if_small(incoming_df.select(*EVENT_KEY))
            matched_df = events.read_days(events.days_of(incoming_df)).join(
                keys_df, list(EVENT_KEY), "left_semi"
            )
            existing_df = matched_df.withColumn(
                "batch_date", day_of(parse_pull_time("file"))
            ).select(incoming_df.columns)
            changes_df = latest_per_key(incoming_df.union(existing_df)).subtract(
                existing_df
            )
            upsert(
                events,
                changes_df.withColumn("dl_updated_at", timestamp_literal(run_time)),
            )

        gate = (
            None if self.severities is None else Gate(self.warehouse, self.severities)
        )
        try:
            if gate:
                gate.check_keys(records_df, run_time)
                gate.check_freshness(run_time)
            recompute_days(
                self.warehouse,
                events.days_changed_since(self._counted_version.read()),
                run_time,
                gate,
            )
            self._counted_version.write(events.version())
        except CheckFailed as error:
            _log.error("metrics held back: %s", error)


def _run_replay(
    job_cls: type[RawStreamJob], spark: SparkSession, data_dir: str
) -> RawStreamJob:
    """Replay all of an extract's raw files through a new job on a scratch warehouse, and return the job."""
    job = job_cls(Warehouse.in_scratch(spark), create_scratch_folder(spark, "raw").uri)
    replay_raw_files(spark, data_dir, job.raw, job.catch_up)
    return job


def run_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an extract's raw files into staging, and return the staged records."""
    staged_df = _run_replay(IngestStream, spark, data_dir).warehouse.staging.read()
    return staged_df.select(
        "path", "position", "batch_start", "distinct_id", "event_time", "event", "uuid"
    )


def run_stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an extract's raw files into the DAU and MAU tables, and return their union."""
    return _run_replay(ActiveUserStream, spark, data_dir).metrics()


def run_stream_raw_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an extract's raw files into new tables, and return the stored events with their DAU and MAU counts."""
    return _run_replay(RawToMetricsStream, spark, data_dir).events_with_counts()
