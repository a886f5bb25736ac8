"""Test that streaming jobs produce the same tables regardless of micro-batch order, boundaries or replays."""

import json
import os
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from footfall.operators.upsert import upsert
from footfall.sources.extracts import (
    read_events,
    read_extract,
    read_staged,
    with_periods,
)
from footfall.sources.pull_files import (
    record_arrivals,
    read_pull_files,
    stream_pull_files,
    write_pull_files,
)
from footfall.sources.warehouse import Warehouse
from footfall.streaming.events import EventStream
from footfall.streaming.ingest import (
    ActiveUserStream,
    IngestStream,
    RawToMetricsStream,
    run_stream_active_users,
    run_stream_raw_to_metrics,
)
from footfall.streaming.job import stream_staged_rows
from footfall.streaming.late_events import DayCloseStream, LateCorrectionStream
from footfall.streaming.users import SessionStream, UserStateStream
from footfall.streaming.windows import SlidingUserStream
from tests.builders import (
    to_datetime,
    list_data_files,
    pull_path,
    record,
    make_staged_df,
    staged_row,
    write_extract,
    write_pull,
)
from tests.support import assert_matches_sql, assert_rows, failing_once


def deliver_out_of_order(job, df):
    """Deliver rows in three micro-batches split by hash, replaying one before a compaction and one after."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(3))
    with patch("footfall.streaming.job.DELIVERIES_PER_COMPACTION", 2):
        for batch_id in (0, 1, 1, 2, 2):
            job.deliver(df.filter(bucket == batch_id), batch_id)


@pytest.fixture
def staged(spark, awkward_extract):
    return with_periods(read_staged(spark, awkward_extract))


@pytest.mark.parametrize(
    "name, stream, result",
    [
        ("stream_day_close", DayCloseStream, lambda job: job.days.rows()),
        ("stream_sliding_users", SlidingUserStream, lambda job: job.windows.rows()),
        ("stream_sessions", SessionStream, SessionStream.sessions),
        ("stream_user_state", UserStateStream, UserStateStream.users),
    ],
)
def test_stream_is_order_independent_and_idempotent(
    warehouse, awkward_extract, staged, name, stream, result
):
    job = stream(warehouse)
    deliver_out_of_order(job, staged)
    assert_matches_sql(result(job), awkward_extract, name)


def test_late_correction_stream_is_order_independent_and_idempotent(
    spark, warehouse, awkward_extract, staged
):
    job = LateCorrectionStream(warehouse, read_events(spark, awkward_extract))
    deliver_out_of_order(job, staged)
    assert_matches_sql(job.report.rows(), awkward_extract, "stream_late_corrections")


def test_event_stream_is_order_independent_and_idempotent(
    spark, awkward_extract, staged
):
    job = EventStream(Warehouse.from_extract(spark, awkward_extract, "event_data"))
    deliver_out_of_order(job, staged)
    assert_matches_sql(
        job.warehouse.events.rows(), awkward_extract, "stream_event_upsert"
    )
    assert (
        job.rejected.read().count()
        == staged.filter("distinct_id IS NULL OR event_time IS NULL").count()
    )


def test_event_upsert_scans_only_same_or_newer_loads_for_conflicts(spark, warehouse):
    job = EventStream(warehouse)

    def deliver_batch(batch_id, batch_day, days):
        """Deliver a micro-batch and return the event partitions its upsert source reads and that source's plan."""
        with patch("footfall.streaming.events.upsert", wraps=upsert) as upsert_spy:
            job.deliver(
                make_staged_df(spark, [staged_row(1, day, batch_day) for day in days]),
                batch_id,
            )
        updates_df = upsert_spy.call_args.args[1]
        event_files = [
            file for file in updates_df.inputFiles() if warehouse.events.path in file
        ]
        scanned_days = [
            day
            for day in days
            if any(f"event_date={day}" in file for file in event_files)
        ]
        return scanned_days, updates_df._jdf.queryExecution().optimizedPlan().toString()

    days = ["2022-10-01", "2022-10-02"]
    deliver_batch(0, "2022-11-01", days)
    scanned_days, plan = deliver_batch(1, "2022-11-02", days[1:])
    assert not scanned_days and "Window" not in plan
    scanned_days, plan = deliver_batch(2, "2022-11-02", days)
    assert scanned_days == days[1:] and ">= 2022-11-03" in plan
    assert_rows(
        warehouse.events.read().select("dl_updated_at"),
        [(to_datetime("2022-11-03"),)] * 2,
    )


def test_event_upsert_replaces_row_only_with_higher_precedence_row(spark, warehouse):
    def make_row(user, batch_day, uuid):
        return staged_row(user, "2022-10-01", batch_day) | {"uuid": uuid}

    job = EventStream(warehouse)
    job.deliver(
        make_staged_df(
            spark, [make_row(user, "2022-11-02", "b") for user in (1, 2, 3, 4)]
        ),
        0,
    )
    resent_rows = [
        make_row(1, "2022-11-02", "a"),
        make_row(2, "2022-11-02", None),
        make_row(3, "2022-11-03", None),
    ]
    job.deliver(
        make_staged_df(
            spark, [*resent_rows, *resent_rows, make_row(None, "2022-11-02", "a")]
        ),
        1,
    )
    older_df = make_staged_df(
        spark, [make_row(4, "2022-11-01", "a"), make_row(5, "2022-11-09", "a")]
    )
    job.deliver(
        older_df.withColumn(
            "batch_date", F.expr("IF(distinct_id = 4, NULL, batch_date)")
        ),
        2,
    )
    job.deliver(older_df, 3)
    job.deliver(make_staged_df(spark, []), 4)
    expected = [
        (1, "a", "03"),
        (2, "b", "03"),
        (3, None, "04"),
        (4, "b", "03"),
        (5, "a", "10"),
    ]
    assert_rows(
        warehouse.events.read().select("distinct_id", "uuid", "dl_updated_at"),
        [(user, uuid, to_datetime(f"2022-11-{day}")) for user, uuid, day in expected],
    )
    assert job.rejected.read().count() == 1


def test_active_user_stream_is_order_independent_and_idempotent(
    spark, warehouse, awkward_extract
):
    job = ActiveUserStream(warehouse)
    deliver_out_of_order(job, read_extract(spark, awkward_extract, "pull_files"))
    assert_matches_sql(job.metrics(), awkward_extract, "stream_active_users")
    rejected_df = warehouse.rejected_records.read().select(
        "path", "position", "reason", "raw_id", "raw_timestamp"
    )
    assert_matches_sql(rejected_df, awkward_extract, "raw_rejected_records")


def test_raw_to_metrics_stream_is_order_independent_and_idempotent(
    spark, warehouse, awkward_extract
):
    job = RawToMetricsStream(warehouse)
    files_df = read_extract(spark, awkward_extract, "pull_files")
    deliver_out_of_order(job, files_df)
    assert_matches_sql(
        job.events_with_counts().drop("dl_updated_at"),
        awkward_extract,
        "stream_raw_to_metrics",
    )
    files_before = [
        list_data_files(table.path)
        for table in (warehouse.events, warehouse.dau, warehouse.mau)
    ]
    job.deliver(files_df, 3)
    assert [
        list_data_files(table.path)
        for table in (warehouse.events, warehouse.dau, warehouse.mau)
    ] == files_before


@pytest.mark.parametrize("extract", ["sample_extract", "empty_extract"])
def test_raw_to_metrics_stream_produces_events_and_metrics_across_restart(
    spark, request, extract
):
    data_dir = request.getfixturevalue(extract)
    events_df = run_stream_raw_to_metrics(spark, data_dir)
    assert_matches_sql(
        events_df.dropna(subset="dl_updated_at").drop("dl_updated_at"),
        data_dir,
        "stream_raw_to_metrics",
    )


def test_metrics_blocked_by_quality_check_are_published_with_next_valid_batch(
    spark, warehouse, tmp_path
):
    job = RawToMetricsStream(warehouse, severities={})
    write_pull(
        tmp_path, "2022-10-01", [record("1", "2022-10-01T00:00:00Z"), record("2", None)]
    )
    write_pull(tmp_path, "2022-10-02", [record("1", "2022-10-02T00:00:00Z")])
    for batch_id, expected_days in enumerate([0, 2]):
        job.deliver(
            read_pull_files(spark, str(tmp_path), [f"2022-10-0{batch_id + 1}"]),
            batch_id,
        )
        assert warehouse.dau.read().filter("cnt = 1").count() == expected_days


def test_user_days_are_deduplicated_across_batches(spark, warehouse, tmp_path):
    job = ActiveUserStream(warehouse)
    write_pull(tmp_path, "2022-10-01", [record("1", "2022-10-01T00:00:00Z")] * 100)
    for batch_id in range(3):
        job.deliver(read_pull_files(spark, str(tmp_path)), batch_id)
    assert job.user_days.read().count() == job.user_months.read().count() == 1


@pytest.mark.parametrize("stream", [SessionStream, UserStateStream, EventStream])
def test_single_row_batch_does_not_rewrite_other_date_partitions(
    spark, warehouse, stream
):
    job = stream(warehouse)
    rows = [staged_row(1, f"2022-10-0{day}", "2022-11-01") for day in (1, 2, 3)]
    job.deliver(make_staged_df(spark, rows), 0)
    unaffected_files = {
        file for file in list_data_files(warehouse.root) if "2022-10-03" not in file
    }
    job.deliver(
        make_staged_df(spark, [staged_row(1, "2022-10-03 00:10", "2022-11-02")]), 1
    )
    assert unaffected_files < list_data_files(warehouse.root)


def test_late_event_merges_two_sessions_across_midnight(spark, warehouse):
    job = SessionStream(warehouse)
    rows_one_hour_apart = [
        staged_row(1, time, "2022-11-01")
        for time in ("2022-10-31 23:20", "2022-11-01 00:20")
    ]
    job.apply(make_staged_df(spark, rows_one_hour_apart), 0)
    assert job.sessions().count() == 2
    job.apply(
        make_staged_df(spark, [staged_row(1, "2022-10-31 23:50", "2022-12-20")]), 1
    )
    assert_rows(
        job.sessions(),
        [(1, to_datetime("2022-10-31 23:20"), to_datetime("2022-11-01 00:20"), 3)],
    )


def test_partially_failed_batch_is_retried_without_duplicates(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    job = DayCloseStream(warehouse)
    rows = [
        staged_row(1, "2022-10-01", "2022-10-02 23:00"),
        *[staged_row(2, "2022-10-01", "2022-10-03")] * 2,
    ]
    make_staged_df(spark, rows).write.parquet(input_dir)
    with failing_once(job.days, "replace_partitions"):
        job.drain(stream_staged_rows(spark, input_dir))
    DayCloseStream(warehouse).drain(stream_staged_rows(spark, input_dir))
    assert_rows(job.days.rows(), [(date(2022, 10, 1), 1, 2, True)])
    assert job.too_late.read().count() == 2


def test_running_ingest_picks_up_new_files_and_quarantines_malformed_ones(
    spark, warehouse, tmp_path
):
    raw_dir = tmp_path / "raw"
    write_pull(raw_dir, "2022-10-02", [record("1", None)])
    # Synthetic malformed pull files.
    write_pull(raw_dir, "2022-10-02 00:01", "<html>")
    write_pull(raw_dir, "2022-10-02 00:02", "")
    query = IngestStream(warehouse, str(raw_dir)).start(
        stream_pull_files(spark, str(raw_dir)), timedelta(milliseconds=200)
    )
    try:
        query.processAllAvailable()
        write_pull(tmp_path, "2021-01-01", [record("2", None)])
        (tmp_path / "2021-01-01").rename(raw_dir / "2021-01-01")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(warehouse.staging.read().select("distinct_id"), [(1,), (2,)])
    assert_rows(
        warehouse.quarantined_files.read().select("content"), [("<html>",), ("",)]
    )


def test_ingest_streams_from_parquet_archive(spark, warehouse, tmp_path):
    write_pull(tmp_path / "raw", "2022-10-02", [record("1", None)])
    archive_path = str(tmp_path / "raw.parquet")
    source_df = stream_pull_files(spark, archive_path)
    write_pull_files(read_pull_files(spark, str(tmp_path / "raw")), archive_path)
    IngestStream(warehouse).drain(source_df)
    assert_rows(warehouse.staging.read().select("distinct_id"), [(1,)])


@pytest.fixture
def unindexed_extract(tmp_path):
    """Yield an extract with ten days of synthetic pulls, failing the test if any raw file uses Spark's file index."""
    days = [f"2022-10-{day}" for day in range(10, 20)]
    pulls = [
        {
            "path": pull_path(day),
            "content": json.dumps([record("1", f"{day}T00:00:00Z")]),
        }
        for day in days
    ]
    with patch(
        "footfall.sources.pull_files._described",
        side_effect=AssertionError("indexed on the driver"),
    ):
        yield write_extract(tmp_path, pull_files=pulls)


def test_raw_to_metrics_stream_processes_backlog_without_file_index(
    spark, unindexed_extract
):
    events_df = run_stream_raw_to_metrics(spark, unindexed_extract)
    assert_matches_sql(
        events_df.drop("dl_updated_at"), unindexed_extract, "stream_raw_to_metrics"
    )


def test_active_user_stream_processes_backlog_without_file_index(
    spark, unindexed_extract
):
    assert_matches_sql(
        run_stream_active_users(spark, unindexed_extract),
        unindexed_extract,
        "stream_active_users",
    )


def test_new_files_are_staged_exactly_once_across_restart_regardless_of_mtime(
    warehouse, tmp_path
):
    raw_dir = tmp_path / "raw"
    for day in range(1, 6):
        write_pull(raw_dir, f"2022-10-0{day}", [record(str(day), None)])
    write_pull(raw_dir, "2022-10-01 00:01", "")
    job = IngestStream(warehouse, str(raw_dir))
    with patch(
        "footfall.sources.pull_files._described",
        side_effect=AssertionError("indexed on the driver"),
    ):
        with failing_once(warehouse.ingested_files, "append"):
            job.catch_up()

    write_pull(raw_dir, "2022-10-02 00:01", [record("6", None)])
    os.utime(raw_dir / pull_path("2022-10-02 00:01"), (1, 1))
    with patch("footfall.streaming.ingest.time") as mock_time, failing_once(
        mock_time, "sleep"
    ):
        mock_time.monotonic.return_value = 0
        job.follow(timedelta(minutes=1))
    assert_rows(
        warehouse.staging.read().select("distinct_id"),
        [(user,) for user in range(1, 7)],
    )
    assert_rows(warehouse.quarantined_files.read().select("content"), [("",)])

    files_before = list_data_files(warehouse.root)
    job.catch_up()
    assert list_data_files(warehouse.root) == files_before


def test_active_user_stream_counts_single_day_arrivals_without_file_index(
    spark, warehouse, tmp_path
):
    raw_dir = tmp_path / "raw"
    arrivals_dir = str(tmp_path / "arrivals")
    job = ActiveUserStream(warehouse)
    with patch(
        "footfall.sources.pull_files._described",
        side_effect=AssertionError("files were indexed"),
    ):
        for user in (1, 2):
            write_pull(
                raw_dir,
                f"2022-10-05 00:0{user}",
                [record(str(user), "2022-10-05T00:00:00Z")],
            )
            record_arrivals(spark, str(raw_dir), arrivals_dir)
        job.drain(stream_pull_files(spark, str(raw_dir), arrivals_dir))
    assert spark.read.parquet(arrivals_dir).count() == 2
    assert_rows(
        job.metrics(), [("day", date(2022, 10, 5), 2), ("month", date(2022, 10, 1), 2)]
    )


def test_single_day_batch_quarantines_empty_files_without_file_index(
    warehouse, tmp_path
):
    raw_dir = tmp_path / "raw"
    write_pull(raw_dir, "2022-10-05", [record("1", None)])
    # Simulate an interrupted pull that left a zero-byte file.
    write_pull(raw_dir, "2022-10-05 00:01", "")
    with patch(
        "footfall.sources.pull_files._described",
        side_effect=AssertionError("files were indexed"),
    ):
        IngestStream(warehouse, str(raw_dir)).catch_up()
    assert_rows(warehouse.staging.read().select("distinct_id"), [(1,)])
    assert_rows(
        warehouse.quarantined_files.read().select("path", "content"),
        [(pull_path("2022-10-05 00:01"), "")],
    )
