"""Edge-case tests for reports and audits, using small synthetic inputs and hand-computed expected results."""

import json
import math
from datetime import date

import pytest

from footfall.audits import events as event_audits
from footfall.audits import lateness, quality, raw_files, raw_ids, staging
from footfall.plans import metrics
from footfall.reports import active_users, activities, identities, places, retention
from footfall.streaming import late_events, users, windows
from tests.builders import (
    to_datetime,
    event,
    pull_path,
    record,
    staged_row,
    write_extract,
)
from tests.support import assert_rows

SEPTEMBER = date(2022, 9, 1)
OCTOBER = date(2022, 10, 1)


def october(day):
    return date(2022, 10, day)


def noon_event(user, day, name="tap", **overrides):
    return event(user, f"{october(day)} 12:00", name, **overrides)


def make_pull_file(pulled_at, *records):
    return {"path": pull_path(pulled_at), "content": json.dumps(records)}


def metric_row(period_col, period_start, cnt, updated_at):
    return {
        period_col: period_start,
        "cnt": cnt,
        "dl_updated_at": to_datetime(updated_at),
    }


@pytest.fixture
def on(spark, tmp_path):
    """Return a function that runs a query on an extract containing only the given rows."""
    return lambda query, events=(), **tables: query(
        spark, write_extract(tmp_path, event_data=events, **tables)
    )


# 3, 10 and 17 October are Mondays.
WEEKLY_EVENTS = [
    event(1, "2022-10-09 23:59:59.999999"),
    event(1, "2022-10-10"),
    noon_event(2, 3),
    noon_event(2, 4),
    noon_event(2, 17),
]


def test_growth_accounting_splits_weeks_at_monday_midnight(on):
    assert_rows(
        on(retention.run_growth_accounting, WEEKLY_EVENTS),
        [
            (october(3), 2, 2, 0, 0, 0),
            (october(10), 1, 0, 1, 0, 1),
            (october(17), 1, 0, 0, 1, 1),
            (october(24), 0, 0, 0, 0, 1),
        ],
    )


def test_cohort_retention_counts_users_returning_after_inactivity(on):
    expected = [
        (october(3), 0, 2, 2, 1.0),
        (october(3), 1, 1, 2, 0.5),
        (october(3), 2, 1, 2, 0.5),
    ]
    assert_rows(on(retention.run_cohort_retention, WEEKLY_EVENTS), expected)


def test_active_days_histogram_counts_distinct_dates_per_month(on):
    result_df = on(
        retention.run_active_days_histogram,
        [*WEEKLY_EVENTS, noon_event(1, 10), event(1, "2022-09-30 23:59")],
    )
    assert_rows(
        result_df,
        [(SEPTEMBER, 1, 1, 1, 1.0), (OCTOBER, 2, 1, 2, 0.5), (OCTOBER, 3, 1, 1, 0.5)],
    )


def test_user_lifetimes_count_streaks_across_months_and_break_ties_by_code_point(on):
    rows = [
        event(1, "2022-09-30", "a"),
        noon_event(1, 1, "B"),
        noon_event(1, 5, None),
        noon_event(2, 1, None),
    ]
    noon = to_datetime("2022-10-01 12:00")
    expected = [
        (
            1,
            to_datetime("2022-09-30"),
            to_datetime("2022-10-05 12:00"),
            3,
            3,
            2,
            3,
            "B",
        ),
        (2, noon, noon, 1, 1, 1, 0, None),
    ]
    assert_rows(on(retention.run_user_lifetimes, rows), expected)


def test_active_user_growth_compares_with_previous_calendar_period(on):
    assert_rows(
        on(
            active_users.run_active_user_growth,
            [noon_event(1, 1), noon_event(2, 1), noon_event(1, 2), noon_event(3, 4)],
        ),
        [
            ("day", october(1), 2, 0, 2, None, 2, 2),
            ("day", october(2), 1, 2, -1, -0.5, 0, 2),
            ("day", october(4), 1, 0, 1, None, 1, 3),
            ("month", OCTOBER, 3, 0, 3, None, 3, 3),
        ],
    )


def test_rolling_windows_span_seven_and_thirty_days(on):
    expected = [(october(day), int(day <= 2), int(day <= 8), 1) for day in range(1, 32)]
    assert_rows(
        on(active_users.run_rolling_active_users, [noon_event(1, 1), noon_event(1, 2)]),
        expected,
    )


def test_stickiness_divides_by_active_days_across_all_countries(on):
    rows = [
        noon_event(1, 1, geoip_country_code="XA"),
        noon_event(1, 2, geoip_country_code="XA"),
        noon_event(1, 3),
        noon_event(2, 4),
    ]
    expected = [(OCTOBER, "XA", 1, 2, 4, 0.5, 0.5), (OCTOBER, None, 2, 2, 4, 0.5, 0.25)]
    assert_rows(on(active_users.run_stickiness_by_country, rows), expected)


def test_dau_anomalies_use_inclusive_thresholds_and_flag_full_outages(on):
    latest_dau_by_country = {"spike": 9, "normal": 8, "dip": 3, "outage": 0}
    rows = [
        noon_event(100 * country_index + user, day, geoip_country_code=country)
        for country_index, (country, latest_dau) in enumerate(
            latest_dau_by_country.items()
        )
        for day, count in {1: 0, 8: 5, 15: 7, 22: 20, 29: latest_dau}.items()
        for user in range(count)
    ]
    result_df = on(active_users.run_dau_anomalies, rows).filter(
        "event_date >= '2022-10-29'"
    )
    expected = [
        (country, october(29), dau, 6.0, country.replace("outage", "dip"))
        for country, dau in latest_dau_by_country.items()
    ]
    assert_rows(result_df, expected)


def test_top_ten_activities_break_ties_by_code_point(on):
    names = ["z", "z", None, "", "$a", "A", *"abcdefg"]
    result_df = on(
        activities.run_top_activities,
        [noon_event(1, day, name) for day, name in enumerate(names, start=1)],
    )
    tied_rows = [
        (rank, name, 1, 1, 1 / 12)
        for rank, name in enumerate(["", "$a", "A", *"abcdef"], start=2)
    ]
    assert_rows(result_df, [(1, "z", 2, 1, 2 / 12), *tied_rows])


def test_top_three_activities_per_country_rank_by_users_then_events_then_name(on):
    user_activities = [
        (1, "z"),
        (2, "z"),
        (1, "y"),
        (1, "y"),
        (1, "y"),
        (1, "b"),
        (1, "a"),
        (3, None),
    ]
    rows = [
        noon_event(user, day, name)
        for day, (user, name) in enumerate(user_activities, start=1)
    ]
    expected = [(1, "z", 2, 2, 1.0), (2, "y", 1, 3, 0.5), (3, "a", 1, 1, 0.5)]
    assert_rows(
        on(activities.run_top_activities_by_country, rows),
        [(OCTOBER, None, *row) for row in expected],
    )


def test_cube_distinguishes_null_values_from_totals(on):
    cube_df = on(
        activities.run_active_users_cube,
        [noon_event(1, 1, "a"), noon_event(1, 2, None)],
    )
    by_event_df = cube_df.filter("NOT by_month AND NOT by_country").select(
        "by_event", "event", "events", "users"
    )
    assert_rows(
        by_event_df, [(True, "a", 1, 1), (True, None, 1, 1), (False, None, 2, 1)]
    )
    assert cube_df.count() == 12


def test_tap_target_is_first_element_of_valid_json_array(on):
    button = '{"tag_name": "a", "text": "\\u00e9"}'
    payloads = [
        f"[{button}, {button}, {{}}]",
        f"[5, {button}]",
        f"[{button}",
        button,
        "[{'tag_name': 'a'}]",
    ]
    result_df = on(
        activities.run_tapped_elements,
        [
            noon_event(user, 1, elements=payload)
            for user, payload in enumerate(payloads)
        ],
    )
    assert_rows(result_df, [("a", "é", 3, 1, 2), (None, None, 1, 0, 1)])


def test_location_rollup_separates_same_name_cities_and_counts_distinct_users(on):
    rows = [
        noon_event(1, day, geoip_subdivision_1_code=code, geoip_city_name="Port")
        for day, code in [(1, "N"), (2, None)]
    ]
    result_df = on(places.run_activity_by_place, rows).drop(
        "continent_code", "country_code"
    )
    subdivision_and_city_rows = [
        (3, "N", None, 1, 1),
        (3, None, None, 1, 1),
        (4, "N", "Port", 1, 1),
        (4, None, "Port", 1, 1),
    ]
    assert_rows(
        result_df,
        [
            *[(level, None, None, 2, 1) for level in range(3)],
            *subdivision_and_city_rows,
        ],
    )


def test_map_cells_round_down_and_include_boundary_coordinates(on):
    points = [
        (-0.1, 0.0),
        (90.0, 180.0),
        (0.0, 0.0),
        (90.1, 0.0),
        (math.nan, 1.0),
        (None, 1.0),
    ]
    rows = [
        noon_event(user, 1, geoip_latitude=lat, geoip_longitude=lon)
        for user, (lat, lon) in enumerate(points)
    ]
    expected = [(OCTOBER, -1, 0, 1, 1, None), (OCTOBER, 180, 360, 1, 1, None)]
    assert_rows(on(places.run_activity_map_cells, rows), expected)


def test_country_is_only_forward_filled(on):
    rows = [
        noon_event(1, 1),
        noon_event(1, 2, geoip_country_code="", loaded="2022-12-01"),
        noon_event(1, 30),
        noon_event(2, 30),
    ]
    expected = [
        (october(1), None, 0),
        (october(2), "", 0),
        (october(30), "", 1),
        (october(30), None, 0),
    ]
    assert_rows(
        on(places.run_dau_by_filled_country, rows).drop("users", "events"), expected
    )


def test_location_history_skips_null_locations_and_starts_new_interval_on_return(on):
    cities = ["Port", None, "Port", "Hill", "Port"]
    rows = [
        noon_event(1, day, geoip_country_code="XA", geoip_city_name=city)
        for day, city in enumerate(cities, start=1)
    ]
    first_seen_at, moved_at, returned_at = (
        rows[index]["event_time"] for index in (0, 3, 4)
    )
    assert_rows(
        on(places.run_user_place_history, rows).select(
            "valid_from", "valid_to", "city_name", "events"
        ),
        [
            (first_seen_at, moved_at, "Port", 2),
            (moved_at, returned_at, "Hill", 1),
            (returned_at, None, "Port", 1),
        ],
    )


def test_impossible_travel_uses_great_circle_and_requires_distance_and_speed_thresholds(
    on,
):
    longitude_by_time = {
        "00:00": 175.0,
        "00:30": 0.0,
        "01:00": -175.0,
        "01:01": -171.0,
        "03:01": -161.0,
    }
    rows = [
        event(1, f"2022-10-01 {time}", geoip_latitude=0.0, geoip_longitude=lon)
        for time, lon in longitude_by_time.items()
    ]
    ten_degrees_km = 6371 * math.radians(10)
    expected = [
        (
            1,
            to_datetime("2022-10-01"),
            to_datetime("2022-10-01 01:00"),
            ten_degrees_km,
            ten_degrees_km,
        )
    ]
    assert_rows(on(places.run_impossible_travel, rows), expected)


def test_identity_stitching_uses_sign_ins_without_timestamps(on):
    activity_records = [
        record(user, "2022-10-01T00:00:00Z")
        for user in ("phone", "laptop", "Phone", "")
    ]
    sign_ins = [
        record("7", None, **{"$previous_id": device}) for device in ("phone", "laptop")
    ]
    result_df = on(
        identities.run_stitched_active_users,
        pull_files=[make_pull_file("2022-11-01", *activity_records, *sign_ins)],
    )
    assert_rows(result_df, [("day", OCTOBER, 3, 2), ("month", OCTOBER, 3, 2)])


STORED_DAU_ROWS = [
    metric_row("event_date", date(2022, 1, 1), 0, "2022-01-01"),
    metric_row("event_date", october(1), 1, "2022-10-02"),
    metric_row("event_date", october(2), None, "2022-10-02"),
    metric_row("event_date", october(9), 4, "2022-11-25"),
]


def test_metrics_repair_respects_per_table_watermark_and_preserves_timestamps_of_correct_rows(
    on,
):
    newer_mau_rows = [metric_row("event_month", OCTOBER, 9, "2022-11-25 00:00:01")]
    rows = [noon_event(1, day) for day in (1, 2, 3)]
    assert_rows(
        on(
            metrics.run_metrics_repair,
            rows,
            dau_stored=STORED_DAU_ROWS,
            mau_stored=newer_mau_rows,
        ),
        [
            ("day", date(2022, 1, 1), 0, to_datetime("2022-01-01")),
            ("day", october(1), 1, to_datetime("2022-10-02")),
            ("day", october(2), 1, to_datetime("2022-11-25")),
            ("day", october(3), 1, to_datetime("2022-11-25")),
            ("day", october(9), 4, to_datetime("2022-11-25")),
            ("month", OCTOBER, 9, to_datetime("2022-11-25 00:00:01")),
        ],
    )


def test_reconciliation_reports_each_status(on):
    assert_rows(
        on(
            quality.run_metrics_reconciliation,
            [noon_event(1, day) for day in (1, 2, 3)],
            dau_stored=STORED_DAU_ROWS,
        ),
        [
            ("day", october(1), 1, 1, "ok", 0),
            ("day", october(2), None, 1, "wrong", 1),
            ("day", october(3), None, 1, "missing", 1),
            ("day", october(9), 4, 0, "orphan", 0),
            ("month", OCTOBER, None, 1, "missing", 3),
        ],
    )


def test_change_feed_compares_with_previous_batch_day_and_falls_back_to_table(on):
    deliveries = [
        (1, 24, "new"),
        (1, 26, "new"),
        (2, 24, None),
        (2, 24, "named"),
        (None, 24, "lost"),
    ]
    staged = [
        staged_row(user, "2022-10-01 12:00", f"2022-11-{day}", name)
        for user, day, name in deliveries
    ]
    changes_df = on(
        staging.run_merge_change_feed,
        [noon_event(1, 1, "old", loaded="2023-01-01")],
        staged_events=staged,
    )
    assert_rows(
        changes_df.select(
            "distinct_id", "change_type", "old_event", "old_stamp", "new_event"
        ),
        [
            (1, "update", "old", to_datetime("2023-01-01"), "new"),
            (1, "update", "new", to_datetime("2022-11-25"), "new"),
            (2, "insert", None, None, "named"),
        ],
    )


def test_duplicate_delivery_is_not_a_key_collision(on):
    deliveries = [("a", "2.json"), ("a", "3.json"), ("b", "1.json"), (None, None)]
    staged = [
        staged_row(1, "2022-10-01", "2022-11-24", name, file=file)
        for name, file in deliveries
    ]
    expected = [("a", 1, 0, 1), ("b", 1, 1, 0), (None, 1, 0, 1)]
    assert_rows(on(staging.run_key_collision_loss, staged_events=staged), expected)


def test_repeated_uuid_first_user_is_lowest_id_at_earliest_event_time(on):
    occurrences = [
        (5, 1, "u"),
        (3, 1, "u"),
        (1, 2, "u"),
        (1, 3, "U"),
        (1, 4, ""),
        (1, 5, ""),
        (1, 6, None),
        (1, 7, None),
    ]
    result_df = on(
        event_audits.run_repeated_uuids,
        [noon_event(user, day, uuid=uuid) for user, day, uuid in occurrences],
    )
    assert_rows(
        result_df,
        [
            (
                "u",
                3,
                3,
                2,
                to_datetime("2022-10-01 12:00"),
                to_datetime("2022-10-02 12:00"),
                3,
            )
        ],
    )


def test_column_profile_distinguishes_null_empty_and_whitespace(on):
    names = [None, "", " ", "\U0001f41f" * 2, " "]
    profile_df = on(
        event_audits.run_event_column_profile,
        [noon_event(user, 1, name) for user, name in enumerate(names)],
    )
    expected = [(OCTOBER, "event", 5, 1, 1, 3, 2), (OCTOBER, "uuid", 5, 5, 0, 0, None)]
    assert_rows(profile_df.filter("column_name IN ('event', 'uuid')"), expected)


EVENTS_WITH_LOAD_TIMES = [
    event(1, "2022-10-01 01:00", loaded="2022-10-02"),
    event(2, "2022-10-01 02:00", loaded="2022-10-02 06:30"),
    event(1, "2022-10-01 03:00", loaded="2022-10-03"),
    event(3, "2022-10-01 04:00", loaded="2022-10-05"),
    event(3, "2022-10-04", loaded="2022-10-02"),
]


def test_load_timestamps_on_same_date_count_as_one_load(on):
    daily_df = (
        on(lateness.run_touched_periods, EVENTS_WITH_LOAD_TIMES)
        .filter("grain = 'day'")
        .drop("grain")
    )
    expected = [(2, 1, 2, 2), (3, 1, 1, 3), (5, 1, 1, 4), (2, 4, 1, 1)]
    assert_rows(
        daily_df,
        [
            (october(load_day), october(event_day), *counts)
            for load_day, event_day, *counts in expected
        ],
    )


def test_load_without_new_users_is_not_a_restatement(on):
    monthly_df = (
        on(lateness.run_active_user_restatements, EVENTS_WITH_LOAD_TIMES)
        .filter("grain = 'month'")
        .drop("grain", "period")
    )
    assert_rows(monthly_df, [(october(2), 3, 3, 1)])


def test_dau_completeness_preserves_negative_lags(on):
    assert_rows(
        on(lateness.run_dau_completeness, EVENTS_WITH_LOAD_TIMES),
        [(-2, 1, 1, 0.25), (1, 2, 1, 0.75), (4, 1, 1, 1.0)],
    )


def test_pull_gaps_report_intervals_over_one_minute_regardless_of_file_content(on):
    files = [
        make_pull_file("2022-10-01 23:58:30"),
        make_pull_file("2022-10-01 23:59:30"),
    ]
    files += [{"path": pull_path("2022-10-02") + ".tmp", "content": ""}]
    files += [{"path": pull_path("2022-10-02 00:00:31"), "content": "é"}]
    expected = [
        (to_datetime("2022-10-01 23:59:30"), to_datetime("2022-10-02 00:00:31"), 61, 2)
    ]
    assert_rows(on(raw_files.run_pull_gaps, pull_files=files), expected)


def test_last_hour_event_is_lost_only_if_absent_from_other_hours(on):
    record_1, record_2, record_3 = (
        record(user, "2022-10-01T23:30:00Z") for user in "123"
    )
    files = [
        make_pull_file("2022-10-01 22:59:59", record_1),
        make_pull_file("2022-10-01 23:00", record_1, record_2, record_2),
        make_pull_file("2022-10-02", record_3),
    ]
    assert_rows(
        on(raw_files.run_last_hour_recovery, pull_files=files), [(OCTOBER, 3, 1, 3, 2)]
    )


ID_FORMAT_VARIANTS = [
    make_pull_file(
        "2022-10-01",
        *(
            record(raw_id, "2022-10-01T00:00:00Z")
            for raw_id in (123, "123", "0123", "9", "abc", "")
        ),
    )
]


def test_numeric_and_string_forms_count_as_one_raw_id(on):
    assert_rows(
        on(raw_ids.run_user_id_collisions, pull_files=ID_FORMAT_VARIANTS),
        [(123, 2, 3, "123", 2)],
    )


def test_id_without_digits_counts_only_as_full_id(on):
    expected = [("day", OCTOBER, 4, 2), ("month", OCTOBER, 4, 2)]
    assert_rows(
        on(raw_ids.run_active_users_full_id, pull_files=ID_FORMAT_VARIANTS), expected
    )


def test_event_is_late_if_it_arrives_at_or_after_next_midnight(on):
    batches = [
        (1, "2022-10-02"),
        (2, "2022-10-02"),
        (2, "2022-10-09"),
        (3, "2022-10-01 23:00"),
    ]
    staged = [
        staged_row(user, "2022-10-01 23:59", batch_start)
        for user, batch_start in batches
    ]
    result_df = on(
        late_events.run_stream_late_corrections,
        [noon_event(1, 1), noon_event(4, 1)],
        staged_events=staged,
    )
    assert_rows(result_df, [(OCTOBER, 2, 2, 1, 2, to_datetime("2022-10-09"))])


def test_sliding_window_includes_start_and_excludes_end(on):
    result_df = on(
        windows.run_stream_sliding_users,
        staged_events=[staged_row(1, "2022-10-01 10:00", "2022-11-24")] * 2,
    )
    window_starts = [
        to_datetime(f"2022-10-01 {time}")
        for time in ("09:15", "09:30", "09:45", "10:00")
    ]
    assert_rows(
        result_df.drop("window_end"), [(start, 1, 1) for start in window_starts]
    )


def test_user_state_keeps_latest_non_null_values_by_event_time_then_code_point(on):
    deliveries = [
        ("10-02", "a", None, 24),
        ("10-02", "B", None, 25),
        ("10-03", None, None, 25),
        ("10-01", "late", "XA", 26),
    ]
    staged = [
        staged_row(
            1, f"2022-{day}", f"2022-11-{batch_day}", name, geoip_country_code=country
        )
        for day, name, country, batch_day in deliveries
    ]
    expected = [(1, to_datetime("2022-10-01"), to_datetime("2022-10-03"), 3, "B", "XA")]
    assert_rows(on(users.run_stream_user_state, staged_events=staged), expected)
