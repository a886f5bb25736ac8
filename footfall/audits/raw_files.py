"""Raw feed audits: unreadable files, invalid records, schema drift and missing pulls."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import json_text
from footfall.functions.keys import has_key
from footfall.functions.times import day_of
from footfall.operators.sequences import with_next
from footfall.operators.upsert import insert_missing
from footfall.schemas import EVENT_KEY, RECORD_COLUMNS
from footfall.scratch import materialize
from footfall.sources.extracts import read_extract
from footfall.sources.pull_files import pull_time
from footfall.sources.raw_records import (
    classify_files,
    read_raw_files,
    read_raw_records,
    get_skipped_files,
    get_rejected_records,
)
from footfall.sources.warehouse import Warehouse

PULL_INTERVAL = timedelta(minutes=1)
JSON_TYPES = ("array", "boolean", "null", "number", "object", "string")


def quarantine_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Quarantine unreadable files and return the path, status, records and content_bytes of every file."""
    classified = classify_files(files).select(
        "path",
        "status",
        F.coalesce(F.array_size("objects"), F.lit(0)).cast("bigint").alias("records"),
        F.octet_length("content").cast("bigint").alias("content_bytes"),
        "version",
        "batch_start",
        "skipped_content",
    )
    materialized = materialize(classified, "verdicts")
    insert_missing(warehouse.quarantined_files, get_skipped_files(materialized))
    return materialized.drop("version", "batch_start", "skipped_content")


def quarantine_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Quarantine raw records that can't be loaded into the event table."""
    insert_missing(
        warehouse.rejected_records,
        materialize(get_rejected_records(records), "rejected"),
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Profile each raw top-level key: target column, presence in the schema, counts, types and first/last pull."""
    marked_objects = json_text.parse_objects(F.col("marked_text"))
    parsed = classify_files(files).withColumns(
        {
            "pull_time": pull_time(),
            "marked_text": json_text.mark_strings(F.col("content")),
        }
    )
    records = parsed.select(
        "path",
        "pull_time",
        F.inline(F.arrays_zip("objects", marked_objects.alias("marked"))),
    )
    entries = json_text.deduplicate_entries(
        F.map_keys("objects"), F.map_values("marked")
    )
    exploded = records.withColumn("entries", entries).selectExpr(
        "path", "pull_time", "inline_outer(entries)"
    )
    entry_counts = exploded.groupBy(
        "key", "path", "pull_time", F.substring("value", 1, 1).alias("initial")
    ).count()
    observed_types = [
        F.when(F.bool_or(json_text.json_type_of(F.col("initial")) == name), name)
        for name in JSON_TYPES
    ]
    by_key = entry_counts.dropna(subset="key").groupBy(F.col("key").alias("raw_key"))
    key_stats = by_key.agg(
        F.sum("count").alias("records"),
        F.count_distinct("path").alias("files"),
        F.concat_ws(",", *observed_types).alias("json_types"),
        F.min("pull_time").alias("first_pull"),
        F.max("pull_time").alias("last_pull"),
    )
    normalized_key = F.replace("raw_key", F.lit("$"))
    column_name = F.when(normalized_key == "timestamp", "event_time").otherwise(
        normalized_key
    )
    in_schema = column_name.isin([name for name in RECORD_COLUMNS if name != "file"])
    return key_stats.select(
        "raw_key",
        column_name.alias("column_name"),
        in_schema.alias("declared"),
        *key_stats.columns[1:]
    )


def pull_gaps(files: DataFrame, interval: timedelta = PULL_INTERVAL) -> DataFrame:
    """Find gaps between pulls longer than ``interval``, with the size in bytes of the first pull after each gap."""
    sizes = files.select(
        pull_time().alias("pull"), F.octet_length("content").alias("bytes")
    )
    pulls = with_next(
        sizes.dropna().groupBy("pull").agg(F.sum("bytes").alias("bytes")),
        "bytes",
        owner=(),
        time="pull",
    )
    duration = F.col("next_pull") - F.col("pull")
    gaps = pulls.filter(duration > F.lit(interval)).select(
        "pull", "next_pull", duration.cast("bigint"), "next_bytes"
    )
    return gaps.toDF("gap_start", "gap_end", "gap_seconds", "backlog_bytes")


def missed_hour_losses(records: DataFrame, missed_hour: int = 23) -> DataFrame:
    """Measure event and user loss per event date if ingestion skips the ``missed_hour`` pulls every day.

    An event is lost only if it appears in no pull from another hour.
    """
    is_lost = F.bool_and(F.hour("batch_start") == missed_hour)
    events = records.filter(has_key()).groupBy(*EVENT_KEY).agg(is_lost.alias("is_lost"))
    user_days = events.groupBy(
        day_of("event_time").alias("event_date"), "distinct_id"
    ).agg(F.count("*").alias("sent"), F.count_if("is_lost").alias("lost"))
    return user_days.groupBy("event_date").agg(
        F.sum("sent").alias("events"),
        F.sum("lost").alias("lost_events"),
        F.count("*").alias("dau"),
        F.count_if(F.col("lost") < F.col("sent")).alias("dau_without_last_hour"),
    )


def run_raw_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw file in an extract and quarantine the unreadable ones."""
    return quarantine_files(
        Warehouse.in_scratch(spark), read_raw_files(spark, data_dir)
    )


def run_raw_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine an extract's raw records that lack a user id or event time, and return the quarantined rows."""
    warehouse = Warehouse.in_scratch(spark)
    quarantine_records(warehouse, read_raw_records(spark, data_dir))
    return warehouse.rejected_records.read().select(
        "path", "position", "reason", "raw_id", "raw_timestamp"
    )


def run_raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in an extract's raw records."""
    return schema_drift(read_raw_files(spark, data_dir))


def run_pull_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pull outages in an extract."""
    return pull_gaps(read_extract(spark, data_dir, "pull_files"))


def run_last_hour_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data loss from skipping each day's last hour when ingesting an extract."""
    return missed_hour_losses(read_raw_records(spark, data_dir))
