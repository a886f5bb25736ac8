"""Test boundary conditions in checks and reports against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall.audits.lateness import clock_corrected_dau, lateness_profile
from footfall.audits.quality import (
    check_table,
    holds,
    not_null,
    source_freshness,
    unique_key,
)
from footfall.reports.places import local_time_usage
from footfall.reports.visits import peak_concurrent_users, user_sessions
from footfall.schemas import EVENT_KEY
from tests.builders import (
    to_datetime,
    event,
    make_events_df,
    make_staged_df,
    staged_row,
)
from tests.support import assert_rows


def test_checks_count_failures_and_report_their_severity(spark):
    rows = [
        staged_row(user, "2022-10-01", "2022-10-01")
        for user in (1, 1, 1, 2, None, None)
    ]
    checks = [
        not_null("distinct_id", "warn"),
        unique_key(EVENT_KEY),
        holds("positive", F.col("distinct_id") > 0),
    ]
    assert_rows(
        check_table("rows", make_staged_df(spark, rows), checks).drop("table_name"),
        [
            ("distinct_id_not_null", 6, 2, "warn"),
            ("key_unique", 6, 2, "error"),
            ("positive", 6, 0, "pass"),
        ],
    )


def test_freshness_threshold_is_exactly_one_day(spark):
    load_times = [
        to_datetime("2022-10-02 12:00"),
        to_datetime("2022-10-04 11:59:59.5"),
        to_datetime("2022-10-05 12:00:00.000001"),
    ]
    events = make_events_df(
        spark,
        [
            event(user, "2022-10-01", loaded=load_time)
            for user, load_time in enumerate(load_times)
        ],
    )
    assert_rows(
        source_freshness(events, to_datetime("2022-10-01 12:00"), checks=5),
        [
            (to_datetime("2022-10-01 12:00"), None, None, "error"),
            (to_datetime("2022-10-02 12:00"), load_times[0], 0, "pass"),
            (to_datetime("2022-10-03 12:00"), load_times[0], 86400, "pass"),
            (to_datetime("2022-10-04 12:00"), load_times[1], 0, "pass"),
            (to_datetime("2022-10-05 12:00"), load_times[1], 86400, "error"),
        ],
    )


@pytest.mark.parametrize(
    "file, band",
    [
        ("20221001-115959.json", "future"),
        ("20221001-120000.json", "under_1h"),
        ("20221001-130000.json", "under_1d"),
        ("20221008-120000.json", "older"),
        ("20221001-125960.json", "unknown"),
        ("20221001-240000.json", "unknown"),
    ],
)
def test_delay_band_excludes_upper_bound(spark, file, band):
    events = make_events_df(spark, [event(1, "2022-10-01 12:00", file=file)])
    assert_rows(lateness_profile(events).select("delay_band"), [(band,)])


def test_reassigns_clock_skewed_events_to_pull_date_but_not_late_events(spark):
    times = {1: "1970-01-01", 2: "2022-09-01", 3: "2022-10-01"}
    events = make_events_df(
        spark,
        [
            event(user, time, file="20221001-120000.json")
            for user, time in times.items()
        ],
    )
    assert_rows(
        clock_corrected_dau(events),
        [
            (date(1970, 1, 1), 1, 0, 1, 0),
            (date(2022, 9, 1), 1, 1, 0, 0),
            (date(2022, 10, 1), 1, 2, 0, 1),
        ],
    )


def test_gap_of_exactly_30_minutes_continues_session(spark):
    times = [
        to_datetime("2022-10-01 23:45"),
        to_datetime("2022-10-02 00:15"),
        to_datetime("2022-10-02 00:45:00.000001"),
    ]
    events = make_events_df(
        spark,
        [
            event(1, time, name)
            for time, name in zip(times, [None, "b", "c"], strict=True)
        ],
    )
    assert_rows(
        user_sessions(events),
        [(1, 1, *times[:2], 2, None, "b"), (1, 2, times[2], times[2], 1, "c", "c")],
    )


def test_concurrency_spans_midnight_and_adjacent_sessions_do_not_overlap(spark):
    times = {1: "2022-10-01 23:40", 2: "2022-10-01 23:50", 3: "2022-10-02 00:10"}
    events = make_events_df(spark, [event(user, time) for user, time in times.items()])
    assert_rows(
        peak_concurrent_users(events),
        [
            (date(2022, 10, 1), 2, to_datetime("2022-10-01 23:50")),
            (date(2022, 10, 2), 2, to_datetime("2022-10-02 00:00")),
        ],
    )


def test_local_time_merges_repeated_dst_hour_and_requires_exact_zone_names(spark):
    zones = [
        ("07:30", "America/Denver"),
        ("08:30", "America/Denver"),
        ("06:30", "EST"),
        ("18:15", "Asia/Kathmandu"),
    ]
    zones += [
        ("00:00", zone)
        for zone in ("PST", "UTC+7", "SystemV/EST5", "america/denver", None)
    ]
    rows = [
        event(user, f"2022-11-06 {time}", geoip_time_zone=zone)
        for user, (time, zone) in enumerate(zones)
    ]
    assert_rows(
        local_time_usage(make_events_df(spark, rows)),
        [(7, 1, 3, 3), (1, 0, 1, 1), (None, None, 5, 5)],
    )
