"""Ingest raw pull files into cleaned records staged for the daily load.

``ingest_interval`` writes one hour as a CSV batch. ``ingest_pending`` writes any number of hours
to the staging table in one pass. Both quarantine unreadable files instead of failing on them.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.actions import cached, concurrently
from footfall.functions.times import DAY, HOUR, inclusive_date_range
from footfall.operators.counting import count_users
from footfall.operators.upsert import insert_missing
from footfall.schemas import RECORD_COLUMNS
from footfall.scratch import materialized, create_scratch_folder
from footfall.session import tune_for_small_files
from footfall.sources.extracts import get_extract_path
from footfall.sources.pull_files import (
    get_folders_between,
    list_pull_files,
    is_pulled_between,
    pull_time,
    read_listed_files,
    read_pull_files,
    write_pull_files,
)
from footfall.sources.raw_records import (
    STATUS_OK,
    get_file_statuses,
    parse_files,
    read_raw_files,
    select_records,
    get_skipped_files,
)
from footfall.sources.staged_csv import (
    format_batch_name,
    read_staged_files,
    parse_well_formed_rows,
    write_batch,
)
from footfall.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedBatch:
    """Result of ingesting one interval. If ``records`` is 0, no batch was written."""

    name: str
    records: int
    skipped_files: int


def ingest_interval(
    warehouse: Warehouse, raw_dir: str, start: datetime, end: datetime
) -> StagedBatch:
    """Stage the files pulled from ``start`` up to ``end`` as one CSV batch, overwriting any previous attempt."""
    folders = get_folders_between(warehouse.spark, raw_dir, start, end)
    files = read_pull_files(warehouse.spark, raw_dir, folders).filter(
        is_pulled_between(start, end)
    )
    with tune_for_small_files(warehouse.spark), cached(
        parse_files(files, warehouse.user_id)
    ) as parsed:
        counts = parsed.agg(F.count("position"), F.count("skipped_content")).first()
        batch = StagedBatch(format_batch_name(start, end), *counts)
        quarantine = warehouse.quarantined_files
        if batch.skipped_files:
            insert_missing(quarantine, get_skipped_files(parsed))
            _log.warning(
                "%s: %d files skipped, see %s",
                batch.name,
                batch.skipped_files,
                quarantine.path,
            )
        if batch.records:
            write_batch(select_records(parsed), warehouse.csv_folder, batch.name)
    return batch


def stage_files(warehouse: Warehouse, files: DataFrame) -> list[str]:
    """Parse files once, stage their records, quarantine unreadable files, log every file, and return their days.

    All writes are idempotent, so retrying after a failure neither loses nor duplicates rows. Rows get an
    ``intake`` number higher than any logged for their days, which the daily job uses to detect new rows.
    """
    with cached(parse_files(files, warehouse.user_id)) as parsed:
        days = warehouse.staging.days_of(parsed)
        if days:
            ingest_log = warehouse.ingested_files
            intake = F.lit(
                1
                + (
                    ingest_log.read_partitions_of(days).agg(F.max("intake")).first()[0]
                    or 0
                )
            )
            concurrently(
                warehouse.spark,
                lambda: insert_missing(
                    warehouse.staging,
                    select_records(parsed).withColumn("intake", intake),
                    days,
                ),
                lambda: insert_missing(
                    warehouse.quarantined_files, get_skipped_files(parsed), days
                ),
            )
            insert_missing(
                ingest_log, get_file_statuses(parsed).withColumn("intake", intake), days
            )
    return days


def ingest_pending(
    warehouse: Warehouse,
    raw_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Stage the files pulled from ``start`` up to ``end`` that are new, or were overwritten since they were logged.

    Only the interval's folders are listed and only its monthly log partitions are read. Files are identified by
    name, size and modification time, so a partially written file is retried once it has changed.
    """
    spark = warehouse.spark
    folders = get_folders_between(warehouse.spark, raw_dir, start, end)
    ingest_log = warehouse.ingested_files
    ingested = (
        ingest_log.read_partitions_of(
            inclusive_date_range(start.date() - DAY, end.date() + DAY)
        )
        if start and end
        else ingest_log.read()
    )
    with tune_for_small_files(spark):
        listed_files = list_pull_files(spark, raw_dir, folders).filter(
            is_pulled_between(start, end) & pull_time().isNotNull()
        )
        with materialized(
            listed_files.join(ingested, ["path", "version"], "left_anti"), "pending"
        ) as pending:
            stage_files(warehouse, read_listed_files(pending, raw_dir))


def build_hourly_ingest_report(warehouse: Warehouse) -> DataFrame:
    """Count files, skipped files, staged records and users per ingested hour, using each file's latest version."""
    latest_cols = [
        F.max_by(column, "intake").alias(column) for column in ("version", "status")
    ]
    latest_files = (
        warehouse.ingested_files.read().groupBy("path", "batch_start").agg(*latest_cols)
    )
    files_by_hour = latest_files.groupBy("batch_start")
    records_by_hour = (
        warehouse.staging.read()
        .join(latest_files, ["path", "version"], "left_semi")
        .groupBy("batch_start")
    )
    file_counts = files_by_hour.agg(
        F.count("*").alias("files"),
        F.count_if(F.col("status") != STATUS_OK).alias("skipped_files"),
    )
    record_counts = records_by_hour.agg(
        F.count("*").alias("records"),
        F.count_if(F.isnull("distinct_id")).alias("records_without_id"),
        F.count_if(F.isnull("event_time")).alias("records_without_time"),
        count_users(),
    )
    return file_counts.join(record_counts, "batch_start", "left").fillna(0)


def unpack_to_scratch(files: DataFrame) -> str:
    """Unpack archived files into their original date folders under a scratch directory, and return its URI."""
    raw_dir = create_scratch_folder(files.sparkSession, "raw").uri
    write_pull_files(files, raw_dir)
    return raw_dir


def run_ingest_hour(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2022, 10, 31, 23)
) -> DataFrame:
    """Ingest one hour of an extract's raw files and return the rows read back from the CSV batch."""
    warehouse = Warehouse.in_scratch(spark)
    padded_dates = inclusive_date_range(start.date() - DAY, (start + HOUR).date() + DAY)
    raw_dir = unpack_to_scratch(
        read_pull_files(spark, get_extract_path(data_dir, "pull_files"), padded_dates)
    )
    batch = ingest_interval(warehouse, raw_dir, start, start + HOUR)
    return parse_well_formed_rows(
        read_staged_files(spark, warehouse.csv_folder, [batch.name])
    ).select(*RECORD_COLUMNS)


def run_ingest_catchup(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2022, 11, 1)
) -> DataFrame:
    """Ingest an extract's raw files up to ``stop_at``, resume with the rest, and return the hourly report."""
    warehouse = Warehouse.in_scratch(spark)
    raw_dir = unpack_to_scratch(read_raw_files(spark, data_dir))
    ingest_pending(warehouse, raw_dir, end=stop_at)
    ingest_pending(warehouse, raw_dir)
    return build_hourly_ingest_report(warehouse)
