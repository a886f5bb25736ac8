"""Account erasure requests: hard-delete the accounts' rows and recompute the affected metrics."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.actions import concurrently
from footfall.functions.times import timestamp_literal, is_in_dates
from footfall.operators.counting import active_users
from footfall.operators.lookup import broadcast_if_small
from footfall.operators.periods import explode_by_grain
from footfall.scratch import materialized
from footfall.sources.extracts import read_events, read_staged, read_stored_metrics
from footfall.sources.tables import Table
from footfall.sources.warehouse import (
    EVENT_MONTH_FROM_DATE,
    STAGING,
    Warehouse,
    union_metrics,
)

_PENDING_RECOMPUTE_DAYS = "erased_days"


def _delete_account_rows(table: Table, accounts: DataFrame) -> None:
    """Delete the accounts' rows by rewriting every partition where any file, current or superseded, contains one."""
    table.restore()
    if days := table.days_of(
        table.read_folder().join(accounts, "distinct_id", "left_semi")
    ):
        table.rewrite_partitions_of(
            days,
            table.read_partitions_of(days).join(accounts, "distinct_id", "left_anti"),
        )


def _recompute_periods(
    warehouse: Warehouse, table: Table, periods: Sequence[str], run_time: datetime
) -> None:
    """Recompute the counts for ``periods`` regardless of their load timestamps. Periods with no events are deleted."""
    table.restore()
    (period_col,) = table.layout.key
    counts = active_users(
        warehouse.events.read_periods(period_col, periods), period_col
    )
    unaffected = table.read_partitions_of(periods).filter(
        ~is_in_dates(period_col, periods)
    )
    restated = table.conform(
        counts.withColumn("dl_updated_at", timestamp_literal(run_time))
    ).unionByName(unaffected)
    with materialized(restated, "restated") as df:
        table.rewrite_partitions_of(periods, df)


def erase_accounts(
    warehouse: Warehouse, accounts: DataFrame, run_time: datetime
) -> list[str]:
    """Delete all rows for the ``distinct_id`` values in ``accounts``, and return the days whose counts were recomputed.

    This covers the events, staging, the rejected rows and records, and the user-day rollup. Raw files, CSV
    batches, samples and streaming state are not covered. Null, duplicate and unknown IDs are ignored.
    The days to recompute are checkpointed before any deletion, so the next call completes an interrupted job.
    """
    events = warehouse.events
    checkpoint = warehouse.note(_PENDING_RECOMPUTE_DAYS)
    tables = [
        events,
        warehouse.staging,
        warehouse.rejected_rows,
        warehouse.rejected_records,
        warehouse.user_days,
    ]
    events.restore()
    with materialized(
        accounts.select("distinct_id").dropna().distinct(), "accounts"
    ) as unique_accounts:
        account_ids = broadcast_if_small(unique_accounts)
        days = sorted(
            {
                *checkpoint.read([]),
                *events.days_of(
                    events.read().join(account_ids, "distinct_id", "left_semi")
                ),
            }
        )
        checkpoint.write(days)
        concurrently(
            warehouse.spark,
            *[partial(_delete_account_rows, table, account_ids) for table in tables],
        )
    if days:
        _recompute_periods(warehouse, warehouse.dau, days, run_time)
        _recompute_periods(
            warehouse,
            warehouse.mau,
            sorted(set(map(EVENT_MONTH_FROM_DATE.first_day, days))),
            run_time,
        )
        checkpoint.write([])
    return days


def run_account_erasure(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2022, 12, 1)
) -> DataFrame:
    """Erase accounts that edited their profile from copies of an extract's tables, and return a per-period report."""
    warehouse = Warehouse.from_extract(spark, data_dir)
    staged = read_staged(spark, data_dir)
    warehouse.staging = warehouse.table(
        replace(STAGING, schema=schemas.STAGED_EVENT, key=())
    )
    warehouse.staging.create(staged)
    erase_accounts(warehouse, staged.filter("event = 'profile_edit'"), run_time)

    key_cols = ["grain", "period"]
    before = (
        explode_by_grain(read_events(spark, data_dir))
        .groupBy(key_cols)
        .agg(F.count("*").alias("before"))
    )
    after = (
        explode_by_grain(warehouse.events.read())
        .groupBy(key_cols)
        .agg(F.count("*").alias("events"))
    )
    periods = before.join(
        union_metrics(*read_stored_metrics(spark, data_dir)).select(key_cols),
        key_cols,
        "full",
    )
    report = (
        periods.join(after, key_cols, "left")
        .fillna(0)
        .join(warehouse.metrics(), key_cols, "left")
    )
    return report.selectExpr(
        *key_cols, "before - events AS erased_events", "events", "cnt", "dl_updated_at"
    )
