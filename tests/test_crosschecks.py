"""Cross-check every exact query against its DuckDB SQL on sample, edge-case and empty data."""

from functools import partial

import pytest

from footfall.actions import concurrently
from footfall.audits import events, lateness, quality, raw_files, raw_ids, staging
from footfall.plans import (
    daily,
    dashboard,
    drills,
    erasure,
    ingest,
    load,
    metrics,
    setup,
    user_days,
)
from footfall.reports import (
    active_users,
    activities,
    identities,
    places,
    retention,
    visits,
)
from footfall.sources import raw_records, staged_csv
from footfall.streaming import late_events, users, windows
from footfall.streaming import events as event_stream
from footfall.streaming import ingest as raw_streams
from tests.awkward import generate_edge_case_tables
from tests.builders import write_extract
from tests.support import assert_matches_sql

QUERIES = {
    "raw_records_parse": raw_records.run_raw_records_parse,
    "staged_csv_read": staged_csv.run_staged_csv_read,
    "create_tables": setup.run_create_tables,
    "ingest_hour": ingest.run_ingest_hour,
    "ingest_catchup": ingest.run_ingest_catchup,
    "late_file_reload": drills.run_late_file_reload,
    "atomic_event_merge": drills.run_stopped_merge,
    "gated_load": drills.run_gated_load,
    "account_erasure": erasure.run_account_erasure,
    "load_day": load.run_load_day,
    "dau_refresh": metrics.run_dau_refresh,
    "mau_refresh": metrics.run_mau_refresh,
    "metrics_full_rebuild": metrics.run_metrics_full_rebuild,
    "metrics_repair": metrics.run_metrics_repair,
    "daily_run": daily.run_daily_job,
    "daily_catchup": daily.run_daily_catchup,
    "raw_to_metrics": daily.run_raw_to_metrics,
    "daily_run_restart": drills.run_restart,
    "backfill_old_run": drills.run_backfill,
    "early_load_topup": drills.run_early_load_topup,
    "user_day_upsert": user_days.run_user_day_upsert,
    "month_to_date_users": user_days.run_month_to_date_users,
    "dashboard_extract": dashboard.run_dashboard_extract,
    "quality_checks": quality.run_quality_checks,
    "source_freshness": quality.run_source_freshness,
    "metrics_reconciliation": quality.run_metrics_reconciliation,
    "raw_file_quarantine": raw_files.run_raw_file_quarantine,
    "raw_rejected_records": raw_files.run_raw_rejected_records,
    "raw_schema_drift": raw_files.run_raw_schema_drift,
    "pull_gaps": raw_files.run_pull_gaps,
    "last_hour_recovery": raw_files.run_last_hour_recovery,
    "user_id_collisions": raw_ids.run_user_id_collisions,
    "active_users_full_id": raw_ids.run_active_users_full_id,
    "staged_dedup": staging.run_staged_dedup,
    "merge_change_feed": staging.run_merge_change_feed,
    "key_collision_loss": staging.run_key_collision_loss,
    "repeated_uuids": events.run_repeated_uuids,
    "event_column_profile": events.run_event_column_profile,
    "touched_periods": lateness.run_touched_periods,
    "lateness_profile": lateness.run_lateness_profile,
    "active_user_restatements": lateness.run_active_user_restatements,
    "dau_completeness": lateness.run_dau_completeness,
    "clock_corrected_dau": lateness.run_clock_corrected_dau,
    "daily_active_users": active_users.run_daily_active_users,
    "monthly_active_users": active_users.run_monthly_active_users,
    "active_user_growth": active_users.run_active_user_growth,
    "rolling_active_users": active_users.run_rolling_active_users,
    "stickiness_by_country": active_users.run_stickiness_by_country,
    "dau_anomalies": active_users.run_dau_anomalies,
    "growth_accounting": retention.run_growth_accounting,
    "cohort_retention": retention.run_cohort_retention,
    "active_days_histogram": retention.run_active_days_histogram,
    "user_lifetimes": retention.run_user_lifetimes,
    "top_activities": activities.run_top_activities,
    "top_activities_by_country": activities.run_top_activities_by_country,
    "active_users_cube": activities.run_active_users_cube,
    "activity_affinity": activities.run_activity_affinity,
    "tapped_elements": activities.run_tapped_elements,
    "user_sessions": visits.run_user_sessions,
    "peak_concurrent_users": visits.run_peak_concurrent_users,
    "activity_funnel": visits.run_activity_funnel,
    "activity_transitions": visits.run_activity_transitions,
    "activity_by_place": places.run_activity_by_place,
    "activity_map_cells": places.run_activity_map_cells,
    "local_time_usage": places.run_local_time_usage,
    "dau_by_filled_country": places.run_dau_by_filled_country,
    "user_place_history": places.run_user_place_history,
    "impossible_travel": places.run_impossible_travel,
    "identity_clusters": identities.run_identity_clusters,
    "stitched_active_users": identities.run_stitched_active_users,
    "stream_ingest": raw_streams.run_stream_ingest,
    "stream_active_users": raw_streams.run_stream_active_users,
    "stream_event_upsert": event_stream.run_stream_event_upsert,
    "stream_late_corrections": late_events.run_stream_late_corrections,
    "stream_day_close": late_events.run_stream_day_close,
    "stream_sliding_users": windows.run_stream_sliding_users,
    "stream_sessions": users.run_stream_sessions,
    "stream_user_state": users.run_stream_user_state,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(
    spark, sample_extract, awkward_extract, empty_extract, name
):
    def compare(extract):
        assert_matches_sql(QUERIES[name](spark, extract), extract, name)

    concurrently(
        spark,
        *[
            partial(compare, extract)
            for extract in (sample_extract, awkward_extract, empty_extract)
        ]
    )


@pytest.mark.parametrize(
    "name",
    [
        "dau_refresh",
        "daily_run",
        "daily_catchup",
        "daily_run_restart",
        "early_load_topup",
    ],
)
def test_job_matches_reference_sql_when_guard_rejects_initial_runs(
    spark, tmp_path, name
):
    extract = write_extract(
        tmp_path, **generate_edge_case_tables(seed=2, newest_daily_stamp="2022-11-26")
    )
    assert_matches_sql(QUERIES[name](spark, extract), extract, name)
