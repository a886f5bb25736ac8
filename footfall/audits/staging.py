"""Dry-run audits of how pending loads would change the event table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.actions import calendar_values
from footfall.functions.keys import has_key
from footfall.functions.times import day_of, start_of_next_day, is_in_dates
from footfall.operators.dedup import TIEBREAK_COLUMNS, deduplicate_by_key
from footfall.schemas import EVENT_KEY, RECORD_COLUMNS
from footfall.sources.extracts import read_events, read_staged

_KEY_PER_BATCH_DAY = ["batch_date", *EVENT_KEY]


def staged_dedup(staged: DataFrame) -> DataFrame:
    """Deduplicate staged rows by batch date and event key. ``copies`` is the row count before deduplication."""
    valid_rows = staged.filter(has_key()).select("batch_date", *RECORD_COLUMNS)
    key_counts = valid_rows.groupBy(*_KEY_PER_BATCH_DAY).agg(
        F.count("*").alias("copies")
    )
    deduplicated = deduplicate_by_key(valid_rows, _KEY_PER_BATCH_DAY)
    return deduplicated.join(key_counts.hint("merge"), _KEY_PER_BATCH_DAY).select(
        *valid_rows.columns, "copies"
    )


def merge_change_feed(staged: DataFrame, events: DataFrame) -> DataFrame:
    """List the inserts and updates that merging the daily batches in order would make, with old and new values."""
    valid_rows = staged.filter(has_key()).select(*_KEY_PER_BATCH_DAY, *TIEBREAK_COLUMNS)
    existing = events.filter(
        is_in_dates("event_date", calendar_values(valid_rows, day_of("event_time")))
    )
    existing_versions = existing.select(
        *EVENT_KEY, F.struct("event", "uuid", "dl_updated_at").alias("stored")
    )
    version = F.struct(
        "event", "uuid", start_of_next_day("batch_date").alias("dl_updated_at")
    )
    changes = (
        deduplicate_by_key(valid_rows, _KEY_PER_BATCH_DAY)
        .withColumn(
            "earlier",
            F.lag(version).over(Window.partitionBy(*EVENT_KEY).orderBy("batch_date")),
        )
        .join(existing_versions.hint("merge"), list(EVENT_KEY), "left")
    )
    old_version = F.coalesce("earlier", "stored")
    return changes.select(
        *_KEY_PER_BATCH_DAY,
        F.when(old_version.isNull(), "insert").otherwise("update").alias("change_type"),
        old_version["event"].alias("old_event"),
        old_version["uuid"].alias("old_uuid"),
        old_version["dl_updated_at"].alias("old_stamp"),
        F.col("event").alias("new_event"),
        F.col("uuid").alias("new_uuid"),
    )


def key_collision_loss(staged: DataFrame) -> DataFrame:
    """Count, per event type, the distinct events dropped for sharing a user id and event time with another."""
    distinct_events = (
        staged.filter(has_key())
        .groupBy(*EVENT_KEY, "uuid", "event")
        .agg(F.min("file").alias("file"))
    )
    indicators = distinct_events.selectExpr(
        "event", "1 AS sent", "0 AS kept"
    ).unionByName(
        deduplicate_by_key(distinct_events).selectExpr(
            "event", "0 AS sent", "1 AS kept"
        )
    )
    totals = indicators.groupBy("event").agg(
        F.sum("sent").alias("sent"), F.sum("kept").alias("kept")
    )
    return totals.withColumn("lost", F.col("sent") - F.col("kept"))


def run_staged_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an extract's staged rows by batch date, user id and event time."""
    return staged_dedup(read_staged(spark, data_dir))


def run_merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes that an extract's pending loads would make to its event table."""
    return merge_change_feed(read_staged(spark, data_dir), read_events(spark, data_dir))


def run_key_collision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged events in an extract that would be lost to event key collisions."""
    return key_collision_loss(read_staged(spark, data_dir))
