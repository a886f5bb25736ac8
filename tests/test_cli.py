"""End-to-end CLI tests, from raw file ingestion to reports."""

import inspect
from datetime import date
from functools import wraps

import pytest

from footfall import cli
from tests.builders import to_datetime, record, make_staged_df, staged_row, write_pull
from tests.support import assert_rows


@pytest.fixture
def footfall(warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: warehouse.spark)
    return lambda command: cli.main(["--warehouse", warehouse.root, *command.split()])


@pytest.fixture
def raw(tmp_path):
    write_pull(
        tmp_path / "raw",
        "2022-10-01 23:30",
        [record(user, "2022-10-01T10:00:00Z") for user in ("1", "2")],
    )
    write_pull(
        tmp_path / "raw", "2022-10-02 08:00", [record("3", "2022-10-01T11:00:00Z")]
    )
    return tmp_path / "raw"


def test_hourly_batches_update_metrics_and_dashboard(
    spark, warehouse, footfall, raw, capsys
):
    footfall("create")
    footfall(f"ingest-hour --raw {raw} --start 2022-10-01T23:00")
    footfall(f"run-day --day 2022-10-01 --csv {warehouse.csv_folder}")
    footfall("build-user-days")
    footfall("sketch-users")
    footfall(f"ingest-hour --raw {raw} --start 2022-10-02T08:00")
    footfall(f"catch-up --last-day 2022-10-02 --csv {warehouse.csv_folder}")
    footfall(f"sketch-users --day 2022-10-02 --csv {warehouse.csv_folder}")
    footfall("compact")
    footfall("publish-dashboard")
    assert_rows(
        spark.read.parquet(f"{warehouse.root}/dashboard"),
        [(date(2022, 10, 1), 3, 3, 3, "tap", None)],
    )

    footfall(f"report month_to_date_users --output {warehouse.root}/out")
    assert_rows(
        spark.read.parquet(f"{warehouse.root}/out"), [(date(2022, 10, 1), 3, 3, 3, 3)]
    )
    footfall(f"report sketch_rolling_users --output {warehouse.root}/estimates")
    assert_rows(
        spark.read.parquet(f"{warehouse.root}/estimates"),
        [(date(2022, 10, 1), 3, 3, 3)],
    )
    footfall("check --run-time 2022-10-03T12:00")
    assert "error" not in capsys.readouterr().out


def test_streamed_files_can_be_loaded_sampled_and_reaggregated(
    spark, warehouse, footfall, raw
):
    footfall(f"stream ingest --source {raw}")
    footfall(f"raw-to-metrics --raw {raw} --first-day 2022-10-01 --last-day 2022-10-02")
    make_staged_df(spark, [staged_row(4, "2022-10-01", "2022-10-03")]).write.parquet(
        f"{warehouse.root}/inbox"
    )
    footfall(f"stream events --source {warehouse.root}/inbox")
    footfall("refresh-metrics --run-time 2022-10-04T01:00")
    assert warehouse.dau.read().filter("cnt = 4").count() == 1
    footfall("rebuild-metrics --run-time 2022-10-05")
    assert_rows(
        warehouse.mau.rows(), [(date(2022, 10, 1), 4, to_datetime("2022-10-05"))]
    )
    footfall("sample-users --rate 1")
    assert spark.read.parquet(f"{warehouse.root}/sampled_events").count() == 4


@pytest.mark.parametrize("option, users", [("", 1), ("--full-ids", 3)])
def test_full_ids_avoid_four_digit_id_collisions(
    warehouse, footfall, tmp_path, option, users
):
    write_pull(
        tmp_path,
        "2022-10-01",
        [
            record(user, "2022-10-01T00:00:00Z")
            for user in ("11112", "11113", "abc", "")
        ],
    )
    footfall("create")
    footfall(f"{option} ingest-hour --raw {tmp_path} --start 2022-10-01")
    footfall(f"run-day --day 2022-10-01 --csv {warehouse.csv_folder}")
    assert warehouse.dau.read_days(["2022-10-01"]).first().cnt == users


def test_checks_fail_command_only_with_gate_flag(footfall):
    footfall("check")
    with pytest.raises(SystemExit, match="1 of the checks failed"):
        footfall("check --gate")
    with pytest.raises(SystemExit, match="freshness"):
        footfall("run-day --day 2022-10-01 --gate")
    footfall("run-day --day 2022-10-01 --gate --warn freshness")


def test_report_error_names_missing_option(footfall):
    with pytest.raises(SystemExit, match="pull_gaps needs --raw"):
        footfall("report pull_gaps")


@pytest.mark.parametrize("name", cli.REPORTS)
def test_every_report_receives_required_arguments(footfall, raw, monkeypatch, name):
    @wraps(cli.REPORTS[name])
    def report_stub(*args):
        inspect.signature(report_stub).bind(*args)

    monkeypatch.setitem(cli.REPORTS, name, report_stub)
    footfall(f"report {name} --raw {raw} --day 2022-10-02")
