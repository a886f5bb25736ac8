"""Tests for write task sizing. Each task sorts all of its output, so file size is a proxy for its memory use."""

from contextlib import ExitStack
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators.upsert import UpsertCounts, upsert
from footfall.plans.daily import catch_up, process_day
from footfall.plans.gate import Gate
from footfall.session import bounding_write_tasks
from footfall.sources.extracts import with_batch_date
from footfall.sources.feeds import TableFeed
from footfall.sources.warehouse import Warehouse
from tests.builders import (
    to_datetime,
    event,
    make_events_df,
    make_staged_df,
    staged_row,
)

ROW_COUNT = 20_000


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse whose session config, unless overridden, assigns an entire table to one task."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return Warehouse(session, str(tmp_path))


@pytest.fixture
def busy_day(warehouse):
    """Return 80 MB of poorly compressible synthetic events with the same event time."""
    column_exprs = {
        "distinct_id": "id",
        "event_time": "TIMESTAMP_NTZ '2022-10-01'",
        "elements": "concat_ws('', transform(sequence(1, 32), part -> sha2(concat(id, '-', part), 512)))",
        "dl_updated_at": "TIMESTAMP_NTZ '2022-10-02'",
    }
    select_exprs = [
        f"{column_exprs.get(name, 'NULL')} AS {name}" for name in schemas.EVENT.names
    ]
    return warehouse.spark.range(ROW_COUNT, numPartitions=8).selectExpr(*select_exprs)


def assert_written_in_multiple_files(table):
    file_sizes = [
        Path(uri.removeprefix("file://")).stat().st_size
        for uri in table.read().inputFiles()
    ]
    assert max(file_sizes) < sum(file_sizes) / 2
    assert table.read().count() == ROW_COUNT


def test_large_partition_is_written_by_multiple_tasks(warehouse, busy_day):
    original_conf = warehouse.spark.conf.getAll
    warehouse.events.create(busy_day)
    assert_written_in_multiple_files(warehouse.events)
    assert warehouse.spark.conf.getAll == original_conf


def test_upsert_rewrites_large_file_in_multiple_tasks(warehouse, busy_day):
    warehouse.events.append(busy_day.repartition(1), rebalance=False)
    counts = upsert(
        warehouse.events, make_events_df(warehouse.spark, [event(7, "2022-10-01")])
    )
    assert counts == UpsertCounts(inserted=0, updated=1)
    assert_written_in_multiple_files(warehouse.events)


def test_task_size_limits_apply_until_last_concurrent_write_finishes(warehouse):
    session = warehouse.spark
    original_conf = session.conf.getAll
    with ExitStack() as long_write:
        with bounding_write_tasks(session):
            long_write.enter_context(bounding_write_tasks(session))
            bounded_conf = session.conf.getAll
        assert session.conf.getAll == bounded_conf != original_conf
    assert session.conf.getAll == original_conf


def test_quality_gated_load_rewrites_all_matched_files_in_multiple_tasks(
    warehouse, busy_day
):
    warehouse.events.create(busy_day)
    redelivered_rows = [
        staged_row(user, "2022-10-01", "2022-10-05")
        for user in range(0, ROW_COUNT, 1000)
    ]
    feed = TableFeed(make_staged_df(warehouse.spark, redelivered_rows))
    result = process_day(
        warehouse, feed, date(2022, 10, 5), to_datetime("2022-10-06"), Gate(warehouse)
    )
    assert result.keys == UpsertCounts(inserted=0, updated=len(redelivered_rows))
    assert_written_in_multiple_files(warehouse.events)


def test_catch_up_deduplicates_large_backlog_in_multiple_tasks(warehouse, busy_day):
    backlog_path = f"{warehouse.root}/backlog"
    busy_day.withColumnRenamed("dl_updated_at", "batch_start").to(
        schemas.STAGED_EVENT
    ).write.parquet(backlog_path)
    # Tag each row with its input partition ID, since the task that reads a row is the first to sort it.
    staged_df = warehouse.spark.read.parquet(backlog_path).withColumn(
        "file", F.spark_partition_id().cast("string")
    )
    # Run the steps sequentially so the upsert can't inherit the task size limits set by the quarantine write.
    with patch(
        "footfall.plans.load.concurrently", lambda _, *steps: [step() for step in steps]
    ):
        result = catch_up(warehouse, TableFeed(with_batch_date(staged_df)))
    assert result.keys == UpsertCounts(inserted=ROW_COUNT, updated=0)
    assert (
        warehouse.events.read().groupBy("file").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 2
    )
