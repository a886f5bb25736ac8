"""Data quality checks that report violations without failing the job."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import DAY, timestamp_literal
from footfall.operators.counting import count_users
from footfall.operators.periods import explode_by_grain
from footfall.schemas import EVENT_KEY
from footfall.sources.extracts import read_events, read_staged, read_stored_metrics
from footfall.sources.warehouse import is_sentinel, union_metrics

MAX_LOAD_AGE = timedelta(hours=24)


@dataclass(frozen=True)
class Check:
    """A named data quality rule, with an aggregate that counts failing rows and the severity to report."""

    name: str
    failures: Column
    severity: str = "error"


def not_null(column: str, severity: str = "error") -> Check:
    """Build a check that ``column`` contains no nulls."""
    return Check(f"{column}_not_null", F.count_if(F.isnull(column)), severity)


def unique_key(key_columns: Sequence[str], severity: str = "error") -> Check:
    """Build a uniqueness check that counts rows beyond the first per key, ignoring keys that contain nulls."""
    key_not_null = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    )
    return Check(
        "key_unique",
        F.count_if(key_not_null) - F.count_distinct(*key_columns),
        severity,
    )


def holds(name: str, condition: Column, severity: str = "error") -> Check:
    """Build a check that fails rows where ``condition`` is false. Rows where it is null pass."""
    return Check(name, F.count_if(~condition), severity)


def check_table(table_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run checks in one pass, returning one row each: table_name, check_name, checked_rows, failed_rows, status."""
    results = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(check.name).alias("check_name"),
            F.count("*").alias("checked_rows"),
            check.failures.alias("failed_rows"),
            F.when(check.failures == 0, "pass")
            .otherwise(check.severity)
            .alias("status"),
        )
        for check in checks
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _metric_checks(period: str) -> list[Check]:
    return [
        not_null(period, "warn"),
        holds("cnt_at_least_1", (F.col("cnt") >= 1) | is_sentinel(period)),
    ]


def quality_checks(
    staged: DataFrame, events: DataFrame, dau: DataFrame, mau: DataFrame
) -> DataFrame:
    """Run the standard checks: non-null required columns, unique keys, and counts of at least one."""
    reports = [
        check_table(
            "staged_events", staged, [*map(not_null, EVENT_KEY), unique_key(EVENT_KEY)]
        ),
        check_table("event_data", events, [unique_key(EVENT_KEY)]),
        check_table("dau_stored", dau, _metric_checks("event_date")),
        check_table("mau_stored", mau, _metric_checks("event_month")),
    ]
    return reduce(DataFrame.unionByName, reports)


def source_freshness(
    events: DataFrame,
    first_check: datetime,
    checks: int = 1,
    interval: timedelta = DAY,
    max_age: timedelta = MAX_LOAD_AGE,
) -> DataFrame:
    """Report the latest load and its age as of each check, with status 'error' if it is missing or stale.

    Each load timestamp is assigned to the first check at or after it, so the window sorts only one row per check.
    """
    start = timestamp_literal(first_check)
    step = F.lit(interval)
    until_last_check = timestamp_literal(first_check + (checks - 1) * interval) - F.col(
        "dl_updated_at"
    )
    check_index = F.greatest(
        checks - 1 - F.call_function("div", until_last_check, step), F.lit(0)
    ).alias("check")
    load_times = (
        events.select("dl_updated_at")
        .distinct()
        .filter(until_last_check >= F.lit(timedelta()))
    )
    timeline = load_times.select(check_index, "dl_updated_at").unionByName(
        events.sparkSession.range(checks, numPartitions=1).toDF("check"),
        allowMissingColumns=True,
    )
    latest_load_time = F.max(F.max("dl_updated_at")).over(Window.orderBy("check"))
    age = F.col("checked_at") - F.col("newest_stamp")
    return (
        timeline.groupBy("check")
        .agg(
            (start + step * F.col("check")).alias("checked_at"),
            latest_load_time.alias("newest_stamp"),
        )
        .withColumn("age_seconds", age.cast("bigint"))
        .withColumn("status", F.when(age <= F.lit(max_age), "pass").otherwise("error"))
        .drop("check")
    )


def metrics_reconciliation(
    events: DataFrame, dau: DataFrame, mau: DataFrame
) -> DataFrame:
    """Reconcile stored counts against a full recount: 'ok', 'wrong', 'missing', or 'orphan' (no events).

    ``pending_rows`` counts the period's events loaded after its count was stored. The stored
    counts are small enough to broadcast, with one row per day or month.
    """
    period_keys = ["grain", "period"]
    stored = (
        union_metrics(dau, mau)
        .filter(~is_sentinel("period"))
        .selectExpr(*period_keys, "cnt AS stored_cnt", "dl_updated_at AS counted_at")
    )
    is_pending = F.col("counted_at").isNull() | (
        F.col("dl_updated_at") > F.col("counted_at")
    )
    recomputed = (
        explode_by_grain(events)
        .join(F.broadcast(stored), period_keys, "left")
        .groupBy(*period_keys)
        .agg(count_users("actual_cnt"), F.count_if(is_pending).alias("pending_rows"))
    )
    status = (
        F.when(F.col("counted_at").isNull(), "missing")
        .when(F.col("actual_cnt") == 0, "orphan")
        .when(F.col("stored_cnt") == F.col("actual_cnt"), "ok")
        .otherwise("wrong")
    )
    joined = recomputed.join(stored, period_keys, "full").fillna(
        {"actual_cnt": 0, "pending_rows": 0}
    )
    return joined.select(
        *period_keys, "stored_cnt", "actual_cnt", status.alias("status"), "pending_rows"
    )


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard checks on an extract's staged, event and metric tables."""
    tables = (
        read_staged(spark, data_dir),
        read_events(spark, data_dir),
        *read_stored_metrics(spark, data_dir),
    )
    return quality_checks(*tables)


def run_source_freshness(
    spark: SparkSession,
    data_dir: str,
    first_check: datetime = datetime(2022, 8, 1, 12),
    last_check: datetime = datetime(2022, 11, 30, 12),
) -> DataFrame:
    """Simulate daily freshness checks on an extract's event table."""
    return source_freshness(
        read_events(spark, data_dir), first_check, (last_check - first_check) // DAY + 1
    )


def run_metrics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an extract's stored counts against counts recomputed from its events."""
    return metrics_reconciliation(
        read_events(spark, data_dir), *read_stored_metrics(spark, data_dir)
    )
