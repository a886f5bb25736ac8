"""Test that the daily job avoids redundant reads without affecting its results."""

from datetime import date
from unittest.mock import patch

import pytest

from footfall import schemas
from footfall.operators.counting import active_users
from footfall.operators.dedup import latest_per_key
from footfall.operators.upsert import upsert_periods
from footfall.plans.daily import catch_up, raw_to_metrics
from footfall.plans.metrics import refresh_metrics, refresh_tables
from footfall.sources.feeds import TableFeed
from footfall.sources.run_log import Run, Step
from tests.builders import (
    to_datetime,
    event,
    make_events_df,
    make_df,
    record,
    make_staged_df,
    staged_row,
    write_pull,
)
from tests.support import assert_rows
from tests.test_scale import get_executed_operators


def count_scanned_rows(*dfs):
    """Execute the DataFrames and return the total number of rows output by their Parquet scans."""
    operators = [operator for df in dfs for operator in get_executed_operators(df)]
    scans = [
        operator
        for operator in operators
        if operator.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_refresh_computes_dau_and_mau_from_single_event_scan(spark, warehouse):
    late_events = [event(user, "2022-10-01", loaded="2022-11-05") for user in (1, 2)]
    warehouse.create()
    warehouse.events.append(
        make_events_df(
            spark, [*late_events, event(3, "2022-10-02"), event(4, "2022-09-30")]
        )
    )
    with (
        patch(
            "footfall.plans.metrics.active_users", wraps=active_users
        ) as active_users_spy,
        patch(
            "footfall.plans.metrics.upsert_periods", wraps=upsert_periods
        ) as upsert_spy,
    ):
        refresh_metrics(warehouse, [to_datetime("2022-11-05")])
    assert (
        count_scanned_rows(*[call.args[0] for call in active_users_spy.call_args_list])
        == 3
    )
    assert not [
        file
        for call in upsert_spy.call_args_list
        for file in call.args[1].inputFiles()
        if "event_data" in file
    ]
    expected = [
        ("day", date(2022, 10, 1), 2, to_datetime("2022-11-05")),
        ("month", date(2022, 10, 1), 3, to_datetime("2022-11-05")),
    ]
    assert_rows(warehouse.metrics().filter("cnt > 0"), expected)


@pytest.mark.parametrize("ahead", ["day", "month"])
def test_each_metric_table_refreshes_only_periods_from_its_eligible_runs(
    spark, warehouse, ahead
):
    first_run = to_datetime("2022-11-05")
    second_run = to_datetime("2022-11-06")
    table, schema = (
        (warehouse.dau, schemas.DAU) if ahead == "day" else (warehouse.mau, schemas.MAU)
    )
    table.create(
        make_df(
            spark,
            [dict(zip(schema.names, (date(2022, 8, 1), 1, second_run), strict=True))],
            schema,
        )
    )
    warehouse.create()
    events = [event(user, "2022-10-01", loaded=second_run) for user in (1, 1, 2, None)]
    events += [
        event(3, "2022-10-02", loaded=first_run),
        event(None, "2022-09-01", loaded=first_run),
        event(4, "2022-10-03"),
    ]
    refresh_tables(
        [warehouse.dau, warehouse.mau],
        make_events_df(spark, events),
        [first_run, second_run],
    )

    second_run_rows = [
        ("day", date(2022, 10, 1), 2, second_run),
        ("month", date(2022, 10, 1), 4, second_run),
    ]
    first_run_rows = [
        ("day", date(2022, 10, 2), 1),
        ("day", date(2022, 9, 1), 0),
        ("month", date(2022, 9, 1), 0),
    ]
    expected = second_run_rows + [
        (*row, first_run) for row in first_run_rows if row[0] != ahead
    ]
    assert_rows(warehouse.metrics().filter("period > '2022-08-01'"), expected)


def test_reload_merges_late_files_without_rescanning_previously_staged_rows(
    warehouse, tmp_path
):
    raw_dir = tmp_path / "raw"
    event_time = "2022-10-01T07:00:00Z"
    first_run, second_run, third_run = (
        to_datetime(f"2022-10-0{day}") for day in (3, 4, 5)
    )

    def reload(run_time, pulls):
        """Write the pull files, run the pipeline and return the number of staged rows scanned for the merge."""
        for pull_time, users in pulls.items():
            write_pull(raw_dir, pull_time, [record(user, event_time) for user in users])
        with patch(
            "footfall.plans.load.latest_per_key", wraps=latest_per_key
        ) as dedup_spy:
            raw_to_metrics(warehouse, str(raw_dir), run_time=run_time)
        return count_scanned_rows(dedup_spy.call_args.args[0])

    assert reload(first_run, {"2022-10-01 08:00": ["1", "2", None]}) == 3
    assert (
        reload(
            second_run,
            {"2022-10-01 09:00": ["2", "2", None], "2022-10-02 08:00": ["3"]},
        )
        == 4
    )
    assert reload(third_run, {"2022-10-01 10:00": [], "2022-10-02 09:00": ["4"]}) == 1
    expected = [(1, first_run), (2, second_run), (3, second_run), (4, third_run)]
    assert_rows(
        warehouse.events.read().select("distinct_id", "dl_updated_at"), expected
    )
    assert warehouse.rejected_rows.read().count() == 2


@pytest.fixture
def feed(spark):
    rows = [staged_row(user, "2022-10-01", "2022-10-01") for user in (1, 1, None)]
    return TableFeed(
        make_staged_df(spark, [*rows, staged_row(2, "2022-10-01", "2022-10-02")])
    )


def test_catch_up_reads_feed_watermarks_once(warehouse, feed):
    with patch.object(
        TableFeed, "marks", autospec=True, side_effect=TableFeed.marks
    ) as marks_spy:
        catch_up(warehouse, feed)
    assert marks_spy.call_count == 1
    assert warehouse.run_log.consumed() == {date(2022, 10, 1): 3, date(2022, 10, 2): 1}


def test_catch_up_records_watermark_for_unfinished_run_outside_date_range(
    warehouse, feed
):
    warehouse.run_log.record([Run.scheduled(date(2022, 10, 1))], Step.STARTED)
    catch_up(warehouse, feed, first_day=date(2022, 10, 2))
    assert warehouse.run_log.consumed() == {date(2022, 10, 1): 3, date(2022, 10, 2): 1}
