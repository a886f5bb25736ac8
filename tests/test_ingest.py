"""Tests for hourly and catch-up ingestion. All files are synthetic, and some are deliberately corrupt."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from footfall.audits.raw_files import quarantine_files
from footfall.plans.ingest import (
    StagedBatch,
    build_hourly_ingest_report,
    ingest_interval,
    ingest_pending,
)
from footfall.sources import pull_files
from footfall.sources.feeds import CsvFeed
from footfall.sources.pull_files import (
    list_pull_files,
    read_listed_files,
    read_pull_files,
)
from tests.builders import to_datetime, list_data_files, pull_path, record, write_pull
from tests.support import assert_rows, failing_once

PULLS = {
    "2022-10-31 22:59:59": [record("1", "2022-10-31T22:00:00Z")],
    "2022-10-31 23:00:00": [record("2", "2022-09-01T00:00:00Z")] * 2,
    "2022-10-31 23:10:00": '[{"distinct_id": "9"}, {"dist',
    "2022-10-31 23:20:00": "",
    "2022-10-31 23:30:00": [],
    "2022-10-31 23:59:59": record("x", "never"),
    "2022-11-01 00:00:00": [record("4", "2022-10-31T23:59:59Z")],
    "2022-11-01 05:00:00": [1, 2],
}
EXPECTED_QUARANTINED = [
    (pull_path("2022-10-31 23:10"), "invalid_json", PULLS["2022-10-31 23:10:00"]),
    (pull_path("2022-10-31 23:20"), "invalid_json", ""),
    (pull_path("2022-11-01 05:00"), "wrong_shape", "[1, 2]"),
]
EXPECTED_HOURLY_REPORT = [
    (to_datetime("2022-10-31 22:00"), 1, 0, 1, 0, 0, 1),
    (to_datetime("2022-10-31 23:00"), 5, 2, 3, 1, 1, 1),
    (to_datetime("2022-11-01 00:00"), 1, 0, 1, 0, 0, 1),
    (to_datetime("2022-11-01 05:00"), 1, 1, 0, 0, 0, 0),
]


@pytest.fixture
def raw(tmp_path):
    for pull_time, content in PULLS.items():
        write_pull(tmp_path / "raw", pull_time, content)
    return str(tmp_path / "raw")


def read_quarantined_files(warehouse):
    return warehouse.quarantined_files.read().select("path", "reason", "content")


def read_staged_users(warehouse):
    return (
        CsvFeed(warehouse.spark, warehouse.csv_folder)
        .rows([date(2022, 10, 31)])
        .select("distinct_id")
    )


def test_ingests_last_hour_of_day_and_quarantines_invalid_files(warehouse, raw):
    batch = ingest_interval(
        warehouse, raw, to_datetime("2022-10-31 23:00"), to_datetime("2022-11-01")
    )
    assert batch == StagedBatch(
        "output_20221031230000_20221101000000.csv", records=3, skipped_files=2
    )
    assert_rows(read_staged_users(warehouse), [(2,), (2,), (None,)])
    assert_rows(read_quarantined_files(warehouse), EXPECTED_QUARANTINED[:2])


def test_rerun_overwrites_only_its_own_batch(warehouse, raw):
    ingest_interval(
        warehouse, raw, to_datetime("2022-10-31 22:00"), to_datetime("2022-10-31 23:00")
    )
    ingest_interval(
        warehouse, raw, to_datetime("2022-10-31 23:00"), to_datetime("2022-11-01")
    )
    write_pull(Path(raw), "2022-10-31 23:40", [record("5", None)])
    ingest_interval(
        warehouse,
        raw,
        datetime.fromisoformat("2022-11-01T06:00+07:00"),
        to_datetime("2022-11-01"),
    )
    assert_rows(read_staged_users(warehouse), [(1,), (2,), (2,), (None,), (5,)])
    assert_rows(read_quarantined_files(warehouse), EXPECTED_QUARANTINED[:2])


@pytest.mark.parametrize(
    "start, end",
    [("2022-11-01 05:00", "2022-11-01 06:00"), ("2023-01-01", "2023-01-01 01:00")],
)
def test_hour_without_records_writes_no_batch(warehouse, raw, start, end):
    assert (
        ingest_interval(warehouse, raw, to_datetime(start), to_datetime(end)).records
        == 0
    )
    assert not Path(warehouse.csv_folder).exists()


def test_missing_raw_directory_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_pending(warehouse, str(tmp_path / "mistyped"))


@pytest.mark.parametrize("table", ["staging", "quarantined_files", "ingested_files"])
def test_next_run_recovers_from_failed_write(warehouse, raw, table):
    with failing_once(getattr(warehouse, table), "append"):
        ingest_pending(warehouse, raw)
    ingest_pending(warehouse, raw)
    assert_rows(build_hourly_ingest_report(warehouse), EXPECTED_HOURLY_REPORT)
    assert_rows(read_quarantined_files(warehouse), EXPECTED_QUARANTINED)


def test_repeated_catch_up_ingests_only_new_files(warehouse, raw):
    ingest_pending(warehouse, raw)
    before = list_data_files(warehouse.root)
    ingest_pending(warehouse, raw)
    assert list_data_files(warehouse.root) == before

    write_pull(Path(raw), "2022-10-31 22:00", [record("1", None)])
    ingest_pending(warehouse, raw)
    assert_rows(
        build_hourly_ingest_report(warehouse),
        [
            (to_datetime("2022-10-31 22:00"), 2, 0, 2, 0, 1, 1),
            *EXPECTED_HOURLY_REPORT[1:],
        ],
    )


def test_hourly_file_listing_does_not_grow_with_history(warehouse, raw):
    for day in range(1, 20):
        write_pull(Path(raw), f"2022-09-{day:02}", [record("1", None)])
    with patch.object(
        pull_files, "indexed_files", wraps=pull_files.indexed_files
    ) as listing_spy:
        ingest_pending(
            warehouse, raw, to_datetime("2022-10-31 23:00"), to_datetime("2022-11-01")
        )
    assert [len(call.args[0].inputFiles()) for call in listing_spy.call_args_list] == [
        len(PULLS)
    ]
    ingest_pending(warehouse, raw)
    assert len(warehouse.staging.read_days(["2022-09-05"]).inputFiles()) == 1


def test_quarantine_is_idempotent_and_preserves_file_content(spark, warehouse, raw):
    for _ in range(2):
        quarantine_files(warehouse, read_pull_files(spark, raw))
    assert_rows(read_quarantined_files(warehouse), EXPECTED_QUARANTINED)


def test_reading_many_directories_without_driver_file_index_matches_indexed_read(
    spark, raw
):
    for day in range(1, 7):
        write_pull(Path(raw), f"2022-09-{day:02}", [record("1", None)])
    Path(raw, pull_path("2022-09-01 01:00")).write_bytes(b"\xff\x00 no UTF-8")
    Path(raw, "2022-09-01/.attempt-1").write_text("[")
    Path(raw, "2022-09-07").mkdir()
    columns = ("path", "hex(content)", "version")
    indexed_rows = read_pull_files(spark, raw).selectExpr(*columns).collect()
    with patch.object(
        pull_files, "_scan", side_effect=AssertionError("listed on the driver")
    ):
        assert_rows(
            read_listed_files(list_pull_files(spark, raw), raw).selectExpr(*columns),
            indexed_rows,
        )
    assert len(indexed_rows) == len(PULLS) + 7
