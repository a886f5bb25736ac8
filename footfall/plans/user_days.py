"""Maintain the user-day rollup, which has one row per user and active day.

It serves all active user queries at a fraction of the event table's size. Loads
never delete events, so updates to the rollup are append-only. Once it is built, the
metric refresh keeps it up to date and recomputes counts from it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.keys import has_key
from footfall.functions.times import day_of, start_of_next_day
from footfall.operators.upsert import insert_missing
from footfall.sources.extracts import read_events, read_staged
from footfall.sources.filesystem import Note
from footfall.sources.tables import Table
from footfall.sources.warehouse import Warehouse


def _aggregate_user_days(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "distinct_id").agg(
        F.min("dl_updated_at").alias("first_loaded_at")
    )


def build_user_days(table: Table, events: DataFrame) -> None:
    """Rebuild the rollup from the full event history."""
    table.replace(_aggregate_user_days(events))


def refresh_user_days(warehouse: Warehouse) -> None:
    """Insert missing user-days for days changed by any job since the last refresh, regardless of ``dl_updated_at``."""
    events = warehouse.events
    checkpoint = Note(warehouse.user_days.folder / "_events_version")
    version = events.version()
    if changed_days := events.days_changed_since(checkpoint.read(0)):
        insert_missing(
            warehouse.user_days,
            _aggregate_user_days(events.read_days(changed_days)),
            changed_days,
        )
        checkpoint.write(version)


def add_staged_rows(table: Table, staged: DataFrame) -> None:
    """Insert missing user-days from staged rows, using the midnight after their first batch day as the load time."""
    derived_cols = {
        "event_date": day_of("event_time"),
        "dl_updated_at": start_of_next_day("batch_start"),
    }
    insert_missing(
        table, _aggregate_user_days(staged.filter(has_key()).withColumns(derived_cols))
    )


def month_to_date_users(user_days: DataFrame) -> DataFrame:
    """Return each day's DAU, users active for the first time that month, month-to-date users and MAU."""
    daily_counts = user_days.groupBy("event_month", "event_date").agg(
        F.count("*").alias("dau")
    )
    first_active_days = user_days.groupBy("event_month", "distinct_id").agg(
        F.min("event_date").alias("event_date")
    )
    first_active_counts = first_active_days.groupBy("event_date").agg(
        F.count("*").alias("first_in_month")
    )
    month_window = Window.partitionBy("event_month")
    return (
        daily_counts.join(first_active_counts, "event_date", "left")
        .fillna({"first_in_month": 0})
        .withColumn(
            "month_to_date",
            F.sum("first_in_month").over(month_window.orderBy("event_date")),
        )
        .withColumn("mau", F.sum("first_in_month").over(month_window))
        .drop("event_month")
    )


def run_user_day_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rollup from an extract's events, add its staged rows, and return the table."""
    table = Warehouse.in_scratch(spark).user_days
    build_user_days(table, read_events(spark, data_dir))
    add_staged_rows(table, read_staged(spark, data_dir))
    return table.rows()


def run_month_to_date_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rollup from an extract's events and compute month-to-date users from it."""
    table = Warehouse.in_scratch(spark).user_days
    build_user_days(table, read_events(spark, data_dir))
    return month_to_date_users(table.read())
