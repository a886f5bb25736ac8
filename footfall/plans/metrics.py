"""Keep the daily and monthly active user (DAU/MAU) tables correct when events arrive late."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.actions import concurrently
from footfall.functions.times import (
    in_utc,
    timestamp_literal,
    lookup_timestamp,
    is_in_dates,
)
from footfall.operators.counting import active_users
from footfall.operators.upsert import upsert_periods
from footfall.plans.gate import Gate
from footfall.plans.user_days import refresh_user_days
from footfall.scratch import materialized
from footfall.session import bounding_write_tasks
from footfall.sources.extracts import read_events
from footfall.sources.tables import Table
from footfall.sources.warehouse import EVENT_MONTH_FROM_DATE, Warehouse

_log = logging.getLogger(__name__)

# Takes a period column and period start dates, and returns the rows for those days or months.
ActivityReader = Callable[[str, Collection[str]], DataFrame]


def newest_stamp(table: Table) -> datetime | None:
    """Return the latest ``dl_updated_at`` in a metric table, or ``None`` if it is empty."""
    table.restore()
    return table.read().agg(F.max("dl_updated_at")).first()[0]


def get_earliest_valid_run_time(warehouse: Warehouse, run_time: datetime) -> datetime:
    """Return the earliest time at or after ``run_time`` that no metric table rejects as stale."""
    latest_timestamps = concurrently(
        warehouse.spark,
        *[partial(newest_stamp, table) for table in (warehouse.dau, warehouse.mau)],
    )
    return max(filter(None, [in_utc(run_time), *latest_timestamps]))


def admitted_runs(table: Table, run_times: Collection[datetime]) -> list[datetime]:
    """Return the run times allowed to write to a metric table: those at or after its latest ``dl_updated_at``.

    This guard prevents a stale run from overwriting newer counts. An empty table has no timestamp to compare
    against and rejects all runs; it must be created with its sentinel row or rebuilt.
    """
    latest_timestamp = newest_stamp(table)
    admitted = sorted(
        time
        for time in map(in_utc, run_times)
        if latest_timestamp is not None and time >= latest_timestamp
    )
    if rejected_count := len(run_times) - len(admitted):
        _log.warning(
            "%s refuses %d of the runs: its newest stamp is %s",
            table.path,
            rejected_count,
            latest_timestamp,
        )
    return admitted


def _get_load_dates(run_times: Collection[datetime]) -> set[date]:
    """Return the UTC dates of the runs. A run covers all events loaded on its date, at any hour."""
    return {in_utc(time).date() for time in run_times}


def _get_affected_days(
    events: DataFrame, run_times: Collection[datetime]
) -> dict[str, date]:
    """Map each event date with rows loaded on a run date to the latest such load date."""
    loaded_events = events.filter(is_in_dates("load_date", _get_load_dates(run_times)))
    return dict(
        loaded_events.groupBy(F.col("event_date").cast("string"))
        .agg(F.max("load_date"))
        .collect()
    )


def _count_active_users(
    read_activity: ActivityReader, requested_periods: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return ``period``, ``first_day`` and ``cnt`` for ``requested_periods``, which maps period columns to start dates.

    Each row is read once, even if both its day and its month are requested.
    """
    days = requested_periods.get("event_date", ())
    months = requested_periods.get("event_month", ())
    days_outside_months = [
        day for day in days if EVENT_MONTH_FROM_DATE.first_day(day) not in months
    ]
    activity = read_activity("event_month", months).unionByName(
        read_activity("event_date", days_outside_months)
    )
    is_day = F.col("period") == "event_date"
    is_requested = F.when(is_day, is_in_dates("first_day", days)).otherwise(
        is_in_dates("first_day", months)
    )
    by_period = activity.unpivot(
        "distinct_id", list(requested_periods), "period", "first_day"
    )
    return active_users(by_period.filter(is_requested), "period", "first_day")


def _recompute_and_upsert(
    tables: Sequence[Table],
    read_activity: ActivityReader,
    get_affected_days: Callable[[], Mapping[str, date]],
    run_times: Collection[datetime],
    gate: Gate | None = None,
) -> list[list[str]]:
    """Recompute and upsert the periods containing the affected days, and return those periods per table.

    Each period is recomputed from all its activity, regardless of load time. Its ``dl_updated_at`` is the time of
    the last run that affected it, so passing several run times is equivalent to refreshing for each in order.
    """
    spark = tables[0].spark
    load_date_by_day, *admitted_per_table = concurrently(
        spark,
        get_affected_days,
        *[partial(admitted_runs, table, run_times) for table in tables],
    )
    update_times = {}
    for table, admitted_times in zip(tables, admitted_per_table, strict=True):
        (period,), run_time_by_date = table.layout.key, {
            time.date(): time for time in admitted_times
        }
        to_period_start = (
            str if period == "event_date" else EVENT_MONTH_FROM_DATE.first_day
        )
        days_in_load_order = sorted(load_date_by_day, key=load_date_by_day.get)
        update_times[period] = {
            to_period_start(day): run_time_by_date[load_date_by_day[day]]
            for day in days_in_load_order
            if load_date_by_day[day] in run_time_by_date
        }
    tables_to_update = {
        period: table
        for period, table in zip(update_times, tables, strict=True)
        if update_times[period]
    }

    # Size the recompute's tasks as for a table write, whether the result is materialized first or written directly.
    with bounding_write_tasks(spark), ExitStack() as stack:
        counts_by_table = {}
        if tables_to_update:
            recomputed = _count_active_users(
                read_activity,
                {period: update_times[period] for period in tables_to_update},
            )
            if gate or len(tables_to_update) > 1:
                recomputed = stack.enter_context(materialized(recomputed, "recount"))
            for period, table in tables_to_update.items():
                period_counts = recomputed.filter(F.col("period") == period).selectExpr(
                    f"first_day AS {period}", "cnt"
                )
                counts_by_table[table] = period_counts.withColumn(
                    "dl_updated_at", lookup_timestamp(period, update_times[period])
                )
        if gate:
            gate.check_counts(
                *(
                    _preview_upsert(table, counts_by_table.get(table))
                    for table in tables
                ),
                max(run_times),
            )
        concurrently(
            spark,
            *[partial(upsert_periods, *update) for update in counts_by_table.items()],
        )
    return [sorted(period_starts) for period_starts in update_times.values()]


def _preview_upsert(table: Table, counts: DataFrame | None) -> DataFrame:
    """Return the rows a metric table would contain after upserting ``counts``, without writing them."""
    existing = table.rows()
    return (
        existing
        if counts is None
        else existing.join(counts, list(table.layout.key), "left_anti").unionByName(
            counts
        )
    )


def _get_activity_reader(warehouse: Warehouse) -> ActivityReader:
    """Return a reader for the events or, if it exists, the cheaper user-day rollup, which is refreshed first."""
    if not warehouse.user_days.is_created():
        return warehouse.events.read_periods
    refresh_user_days(warehouse)
    return warehouse.user_days.read_periods


def refresh_tables(
    tables: Sequence[Table], events: DataFrame, run_times: Collection[datetime]
) -> list[list[str]]:
    """Recompute, upsert and return the periods in which ``events`` has rows loaded on a run date."""

    def read_activity(period: str, period_starts: Collection[str]) -> DataFrame:
        return events.filter(is_in_dates(period, period_starts))

    return _recompute_and_upsert(
        tables, read_activity, partial(_get_affected_days, events, run_times), run_times
    )


def refresh_metrics(
    warehouse: Warehouse, run_times: Collection[datetime], gate: Gate | None = None
) -> list[list[str]]:
    """Refresh both metric tables from the event table, and return the days and the months upserted.

    The event table tracks which days were loaded since the earliest run date, so only those are scanned for changes.
    """
    if not run_times:
        return [[], []]
    events = warehouse.events
    events.restore()
    if gate:
        gate.check_freshness(max(run_times))
    loaded_events = events.read_days(
        events.days_loaded_since(min(_get_load_dates(run_times)))
    )
    get_affected_days = partial(_get_affected_days, loaded_events, run_times)
    return _recompute_and_upsert(
        [warehouse.dau, warehouse.mau],
        _get_activity_reader(warehouse),
        get_affected_days,
        run_times,
        gate,
    )


def recompute_days(
    warehouse: Warehouse,
    days: Collection[str],
    run_time: datetime,
    gate: Gate | None = None,
) -> None:
    """Recompute and upsert the given days and their months, regardless of when their events were loaded."""
    get_affected_days = partial(dict.fromkeys, days, in_utc(run_time).date())
    _recompute_and_upsert(
        [warehouse.dau, warehouse.mau],
        _get_activity_reader(warehouse),
        get_affected_days,
        [run_time],
        gate,
    )


def rebuild_metrics(
    warehouse: Warehouse,
    events: DataFrame,
    run_time: datetime,
    gate: Gate | None = None,
) -> None:
    """Fully overwrite both metric tables with counts recomputed from all ``events``, bypassing the stale-run guard.

    Both results are materialized before either is written, so a failed recompute or check leaves the tables unchanged.
    """
    spark = warehouse.spark
    tables = (warehouse.dau, warehouse.mau)
    if gate:
        gate.check_freshness(run_time)
    with ExitStack() as stack:

        def recompute(table: Table) -> DataFrame:
            recomputed = active_users(events, *table.layout.key).withColumn(
                "dl_updated_at", timestamp_literal(run_time)
            )
            return stack.enter_context(materialized(recomputed, "recount"))

        counts = concurrently(spark, *[partial(recompute, table) for table in tables])
        if gate:
            gate.check_counts(*counts, run_time)
        concurrently(
            spark,
            *[
                partial(table.replace, df)
                for table, df in zip(tables, counts, strict=True)
            ],
        )


def repair_metrics(warehouse: Warehouse, events: DataFrame, run_time: datetime) -> None:
    """Upsert missing or incorrect counts, such as those left by runs that were rejected as stale.

    Unlike a rebuild, this respects the stale-run guard and preserves correct counts with their timestamps,
    sentinel rows, and periods whose events are no longer stored.
    """

    def repair(table: Table) -> None:
        if admitted_runs(table, [run_time]):
            key_cols = table.layout.key
            corrections = active_users(events, *key_cols).join(
                table.read(), [*key_cols, "cnt"], "left_anti"
            )
            upsert_periods(
                table,
                corrections.withColumn("dl_updated_at", timestamp_literal(run_time)),
            )

    concurrently(
        warehouse.spark, partial(repair, warehouse.dau), partial(repair, warehouse.mau)
    )


def run_dau_refresh(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2022, 11, 24, 6, 30),
) -> DataFrame:
    """Refresh a copy of an extract's DAU table for one run, and return that table."""
    table = Warehouse.from_extract(spark, data_dir, "dau_stored").dau
    refresh_tables([table], read_events(spark, data_dir), [run_time])
    return table.rows()


def run_mau_refresh(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2022, 11, 24, 6, 30),
) -> DataFrame:
    """Refresh a copy of an extract's MAU table for one run, and return that table."""
    table = Warehouse.from_extract(spark, data_dir, "mau_stored").mau
    refresh_tables([table], read_events(spark, data_dir), [run_time])
    return table.rows()


def run_metrics_full_rebuild(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2022, 11, 25)
) -> DataFrame:
    """Rebuild copies of an extract's metric tables from all its events, and return both."""
    warehouse = Warehouse.from_extract(spark, data_dir, "dau_stored", "mau_stored")
    rebuild_metrics(warehouse, read_events(spark, data_dir), run_time)
    return warehouse.metrics()


def run_metrics_repair(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2022, 11, 25)
) -> DataFrame:
    """Repair copies of an extract's metric tables from all its events, and return both."""
    warehouse = Warehouse.from_extract(spark, data_dir, "dau_stored", "mau_stored")
    repair_metrics(warehouse, read_events(spark, data_dir), run_time)
    return warehouse.metrics()
