"""Tests for the daily job: loading, late-arriving events, the stale-write guard and restarts."""

from datetime import date
from pathlib import Path

import pytest

from footfall import schemas
from footfall.functions.ids import hashed_user_id
from footfall.plans.daily import catch_up, get_pending_runs, process_day, raw_to_metrics
from footfall.plans.gate import CHECK_RESULTS, CheckFailed, Gate
from footfall.plans.load import load_day
from footfall.plans.metrics import rebuild_metrics
from footfall.plans.user_days import add_staged_rows, build_user_days
from footfall.sources.feeds import CsvFeed, TableFeed
from footfall.sources.run_log import Run, Step
from footfall.sources.warehouse import SENTINEL_ROW, Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    to_datetime,
    to_csv_text,
    list_data_files,
    event,
    make_events_df,
    make_df,
    record,
    make_staged_df,
    staged_row,
    write_pull,
)
from tests.support import assert_rows, failing_once, collect_sorted_rows

FIRST = Run.scheduled(date(2022, 9, 30))
SECOND = Run.scheduled(date(2022, 10, 13))
SENTINEL_METRICS = [("day", *SENTINEL_ROW), ("month", *SENTINEL_ROW)]
EXPECTED_AFTER_FIRST_RUN = [
    ("day", date(2022, 9, 22), 1, FIRST.run_time),
    ("day", date(2022, 9, 30), 2, FIRST.run_time),
    ("month", date(2022, 9, 1), 2, FIRST.run_time),
]
EXPECTED_AFTER_BOTH_RUNS = [
    ("day", date(2022, 9, 22), 2, SECOND.run_time),
    ("day", date(2022, 9, 30), 2, FIRST.run_time),
    ("day", date(2022, 10, 1), 1, SECOND.run_time),
    ("month", date(2022, 9, 1), 3, SECOND.run_time),
    ("month", date(2022, 10, 1), 1, SECOND.run_time),
]


@pytest.fixture
def staged(spark):
    rows = [
        staged_row(1, "2022-09-22 08:00", "2022-09-30 00:00"),
        staged_row(1, "2022-09-30 23:59:59.999", "2022-09-30 23:00"),
        staged_row(2, "2022-09-30 10:00", "2022-09-30 10:00"),
        staged_row(None, "2022-09-30 10:00", "2022-09-30 10:00"),
        staged_row(3, "2022-09-22 11:09", "2022-10-13 03:00"),
        staged_row(1, "2022-10-01 00:00", "2022-10-13 03:00"),
    ]
    return make_staged_df(spark, rows)


def process_run(warehouse, staged, run):
    return process_day(warehouse, TableFeed(staged), run.batch_day, run.run_time)


def test_late_event_restates_only_its_day_and_month(warehouse, staged):
    warehouse.create()
    process_run(warehouse, staged, FIRST)
    assert_rows(warehouse.metrics(), SENTINEL_METRICS + EXPECTED_AFTER_FIRST_RUN)
    result = process_run(warehouse, staged, SECOND)
    assert (result.days, result.months) == (
        ["2022-09-22", "2022-10-01"],
        ["2022-09-01", "2022-10-01"],
    )
    assert_rows(warehouse.metrics(), SENTINEL_METRICS + EXPECTED_AFTER_BOTH_RUNS)


def test_existing_rollup_is_updated_and_produces_same_counts(warehouse, staged):
    warehouse.create()
    process_run(warehouse, staged, FIRST)
    build_user_days(warehouse.user_days, warehouse.events.read())
    process_run(warehouse, staged, SECOND)
    assert_rows(warehouse.metrics(), SENTINEL_METRICS + EXPECTED_AFTER_BOTH_RUNS)
    assert warehouse.user_days.read().count() == 5


def test_rollup_includes_events_loaded_without_metrics_refresh(warehouse, staged):
    warehouse.create()
    build_user_days(warehouse.user_days, warehouse.events.read())
    load_day(warehouse, TableFeed(staged), FIRST.batch_day, FIRST.run_time)
    process_run(warehouse, staged, SECOND)
    assert_rows(
        warehouse.metrics(),
        SENTINEL_METRICS
        + [row for row in EXPECTED_AFTER_BOTH_RUNS if row[-1] == SECOND.run_time],
    )


def test_rollup_includes_rows_with_out_of_order_load_timestamps(
    spark, warehouse, staged
):
    warehouse.create()
    build_user_days(warehouse.user_days, warehouse.events.read())
    process_run(warehouse, staged, FIRST)
    warehouse.events.append(make_events_df(spark, [event(9, "2022-09-01")]))
    process_run(warehouse, staged, SECOND)
    assert warehouse.mau.read_days(["2022-09-01"]).first().cnt == 4


def test_retry_is_idempotent(warehouse, staged):
    warehouse.create()
    tables = [warehouse.events, warehouse.dau, warehouse.mau, warehouse.rejected_rows]
    process_run(warehouse, staged, FIRST)
    before = [collect_sorted_rows(table.rows()) for table in tables]
    process_run(warehouse, staged, FIRST)
    assert [collect_sorted_rows(table.rows()) for table in tables] == before


def test_stale_run_merges_events_without_updating_metrics(warehouse, staged):
    warehouse.create()
    process_run(warehouse, staged, SECOND)
    before = list_data_files(warehouse.dau.path), list_data_files(warehouse.mau.path)
    result = process_run(warehouse, staged, FIRST)
    assert (result.keys.inserted, result.days, result.months) == (3, [], [])
    assert (
        list_data_files(warehouse.dau.path),
        list_data_files(warehouse.mau.path),
    ) == before


def test_metrics_table_without_sentinel_is_not_updated_until_rebuilt(warehouse, staged):
    process_run(warehouse, staged, FIRST)
    assert warehouse.metrics().isEmpty()
    rebuild_metrics(warehouse, warehouse.events.read(), FIRST.run_time)
    process_run(warehouse, staged, SECOND)
    assert_rows(warehouse.metrics(), EXPECTED_AFTER_BOTH_RUNS)


def test_failed_merge_writes_no_metrics_and_is_retried_with_original_run_time(
    warehouse, staged
):
    warehouse.create()
    late_run = Run(FIRST.batch_day, to_datetime("2022-10-01 06:30:00.25"))
    with failing_once(warehouse.events, "publish"):
        process_run(warehouse, staged, late_run)
    assert_rows(warehouse.metrics(), SENTINEL_METRICS)
    catch_up(
        Warehouse(warehouse.spark, warehouse.root),
        TableFeed(staged),
        last_day=FIRST.batch_day,
    )
    assert_rows(
        warehouse.metrics(),
        SENTINEL_METRICS
        + [(*row[:3], late_run.run_time) for row in EXPECTED_AFTER_FIRST_RUN],
    )


def test_restart_after_merge_only_refreshes_metrics(warehouse, staged):
    warehouse.create()
    with failing_once(warehouse.mau, "replace_partitions"):
        catch_up(warehouse, TableFeed(staged))
    merged_files = list_data_files(warehouse.events.path)
    restarted = Warehouse(warehouse.spark, warehouse.root)
    assert get_pending_runs(restarted, TableFeed(staged)) == {
        FIRST: Step.MERGED,
        SECOND: Step.MERGED,
    }
    catch_up(restarted, TableFeed(staged))
    assert_rows(warehouse.metrics(), SENTINEL_METRICS + EXPECTED_AFTER_BOTH_RUNS)
    assert list_data_files(warehouse.events.path) == merged_files
    assert not get_pending_runs(restarted, TableFeed(staged))


def test_run_log_ignores_truncated_line(warehouse):
    warehouse.run_log.record([FIRST], Step.MERGED)
    Path(warehouse.root, "run_log", "00000001.log").write_text(
        "2022-09-30 2022-10-01T00:00:00 fini"
    )
    warehouse.run_log.record([SECOND], Step.STARTED)
    assert warehouse.run_log.read() == {FIRST: Step.MERGED, SECOND: Step.STARTED}


def test_day_loaded_early_remains_pending(warehouse, staged):
    warehouse.create()
    process_run(
        warehouse,
        staged.filter("hour(batch_start) = 0"),
        Run(FIRST.batch_day, to_datetime("2022-09-30 01:00")),
    )
    catch_up(warehouse, TableFeed(staged))
    assert_rows(warehouse.metrics(), SENTINEL_METRICS + EXPECTED_AFTER_BOTH_RUNS)
    assert warehouse.events.read().count() == 5


def test_catch_up_matches_sequential_daily_runs(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3, newest_daily_stamp="2022-11-26")
    staged = make_staged_df(spark, tables["staged_events"]).filter(
        "batch_date BETWEEN '2022-11-24' AND '2022-11-26'"
    )
    bulk, sequential = (
        Warehouse(spark, str(tmp_path / name)) for name in ("at_once", "day_by_day")
    )
    for warehouse in (bulk, sequential):
        warehouse.events.create(make_df(spark, tables["event_data"], schemas.EVENT))
        warehouse.dau.create(make_df(spark, tables["dau_stored"], schemas.DAU))
        warehouse.create()
    catch_up(bulk, TableFeed(staged))
    for pending_run in get_pending_runs(sequential, TableFeed(staged)):
        process_run(sequential, staged, pending_run)
    for table in ("events", "dau", "mau", "rejected_rows"):
        assert_rows(
            getattr(bulk, table).rows(),
            collect_sorted_rows(getattr(sequential, table).rows()),
        )


def test_load_keeps_first_duplicate_and_quarantines_invalid_rows_with_raw_text(
    warehouse, tmp_path
):
    event_time = "2022-09-30T10:00:00Z"
    duplicates = [
        ("1", event_time, "", "a"),
        ("1", event_time, "2.json", "a"),
        ("1", event_time, "1.json", "z"),
        ("1", event_time, "1.json", ""),
    ]
    # Synthetic malformed records.
    malformed = {
        "no_id": ("x", event_time, "", ""),
        "no_time": ("1", "", "", ""),
        "no_id_no_time": ("",) * 4,
    }
    malformed["field_count"] = ("1",)
    text = to_csv_text(
        [
            ("distinct_id", "event_time", "file", "uuid"),
            *duplicates,
            *malformed.values(),
        ]
    )
    (tmp_path / "output_20220930100000_20220930110000.csv").write_bytes(text.encode())
    load_day(
        warehouse,
        CsvFeed(warehouse.spark, str(tmp_path)),
        FIRST.batch_day,
        FIRST.run_time,
    )
    assert_rows(
        warehouse.events.read().select("file", "uuid", "dl_updated_at"),
        [("1.json", "z", FIRST.run_time)],
    )
    assert_rows(
        warehouse.rejected_rows.read().select("reason", "csv_record"),
        [(reason, to_csv_text([row]).strip()) for reason, row in malformed.items()],
    )


def test_pipeline_builds_metrics_from_raw_files_and_is_idempotent(warehouse, tmp_path):
    raw = tmp_path / "raw"
    write_pull(
        raw,
        "2022-09-30 23:59:59",
        [record("11112", "2022-09-30T10:00:00Z"), record("none", "soon")],
    )
    write_pull(raw, "2022-10-13 03:01:29", [record("11113", "2022-09-30T10:00:00Z")])
    write_pull(raw, "2022-10-14 00:00:00", [record("2", "2022-09-30T10:00:00Z")])
    raw_to_metrics(warehouse, str(raw), FIRST.batch_day, SECOND.batch_day)
    expected = [
        ("day", date(2022, 9, 30), 1, SECOND.run_time),
        ("month", date(2022, 9, 1), 1, SECOND.run_time),
    ]
    assert_rows(warehouse.metrics(), SENTINEL_METRICS + expected)
    rejected = warehouse.rejected_rows.read().select(
        "reason", "raw_id", "raw_timestamp"
    )
    assert_rows(rejected, [("no_id_no_time", "none", "soon")])

    before = list_data_files(warehouse.root)
    raw_to_metrics(warehouse, str(raw), FIRST.batch_day, SECOND.batch_day)
    assert list_data_files(warehouse.root) == before


def test_late_and_repaired_files_update_metrics_on_next_regular_run(
    warehouse, tmp_path
):
    raw = tmp_path / "raw"
    days = (date(2022, 10, 1), date(2022, 10, 2))
    write_pull(
        raw,
        "2022-10-01 08:00",
        [record("1", "2022-10-01T07:00:00Z"), record("1", "2022-09-30T07:00:00Z")],
    )
    # Simulate a partially written pull file.
    write_pull(raw, "2022-10-01 09:00", '[{"distinct_id": "2", "time')
    raw_to_metrics(warehouse, str(raw), *days)
    for pull_time, user in [
        ("2022-10-01 09:00", "2"),
        ("2022-10-01 23:59:30", "3"),
        ("2022-10-02 08:00", "4"),
    ]:
        write_pull(raw, pull_time, [record(user, "2022-10-01T07:00:00Z")])

    result = raw_to_metrics(warehouse, str(raw), *days)
    assert (result.keys.inserted, result.keys.updated, result.days) == (
        3,
        0,
        ["2022-10-01"],
    )
    restated = [
        (grain, days[0], 4, to_datetime("2022-10-03")) for grain in ("day", "month")
    ]
    assert_rows(warehouse.metrics().filter("period = '2022-10-01'"), restated)
    before = list_data_files(warehouse.root), warehouse.run_log.read()
    raw_to_metrics(warehouse, str(raw), *days)
    assert (list_data_files(warehouse.root), warehouse.run_log.read()) == before


@pytest.mark.parametrize("in_time", ["distinct_id <> 2", "batch_date > '2022-09-30'"])
def test_backfill_uses_run_time_that_passes_stale_write_guard(
    warehouse, staged, in_time
):
    warehouse.create()
    catch_up(warehouse, TableFeed(staged.filter(in_time)))
    assert get_pending_runs(warehouse, TableFeed(staged)) == {
        Run(FIRST.batch_day, SECOND.run_time): None
    }
    catch_up(warehouse, TableFeed(staged))
    assert_rows(
        warehouse.metrics(),
        SENTINEL_METRICS
        + [(*row[:3], SECOND.run_time) for row in EXPECTED_AFTER_BOTH_RUNS],
    )


def test_warehouse_rejects_mismatched_user_id_function(warehouse, tmp_path):
    assert warehouse.user_id
    with pytest.raises(ValueError, match="short_user_id, not hashed_user_id"):
        raw_to_metrics(
            Warehouse(warehouse.spark, warehouse.root, hashed_user_id), str(tmp_path)
        )


def test_failed_quality_checks_block_downstream_writes(spark, warehouse, staged):
    invalid_mau_row = {
        "event_month": date(2022, 8, 1),
        "cnt": 0,
        "dl_updated_at": to_datetime("2022-09-01"),
    }
    warehouse.mau.create(make_df(spark, [invalid_mau_row], schemas.MAU))
    warehouse.create()
    before = collect_sorted_rows(warehouse.metrics())

    def run_with_gate(*warn_checks):
        gate = Gate(warehouse, dict.fromkeys(warn_checks, "warn"))
        catch_up(warehouse, TableFeed(staged), last_day=FIRST.batch_day, gate=gate)

    for warn_checks, failed_check, event_count in [
        ((), "keys", 0),
        (("keys",), "counts", 3),
    ]:
        with pytest.raises(CheckFailed, match=failed_check):
            run_with_gate(*warn_checks)
        assert (
            warehouse.events.read().count(),
            collect_sorted_rows(warehouse.metrics()),
        ) == (event_count, before)
    run_with_gate("counts")
    assert_rows(warehouse.metrics(), before + EXPECTED_AFTER_FIRST_RUN)
    assert_rows(
        warehouse.table(CHECK_RESULTS)
        .read()
        .filter("status <> 'pass'")
        .select("attempt", "check_name", "status"),
        [
            (1, "keys", "error"),
            (2, "keys", "warn"),
            (2, "counts", "error"),
            (3, "counts", "warn"),
        ],
    )


def test_adding_batch_day_to_rollup_is_idempotent(spark, warehouse, staged):
    table = warehouse.user_days
    build_user_days(table, make_events_df(spark, [event(1, "2022-09-22 07:00")]))
    for _ in range(2):
        add_staged_rows(table, staged.filter("batch_date = '2022-09-30'"))
        assert_rows(
            table.rows(),
            [
                (date(2022, 9, 22), 1, to_datetime("2022-09-23")),
                (date(2022, 9, 30), 1, FIRST.run_time),
                (date(2022, 9, 30), 2, FIRST.run_time),
            ],
        )
