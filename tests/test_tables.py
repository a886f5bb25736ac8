"""Tests for table storage, upserts and compaction."""

import shutil
from dataclasses import replace
from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators.upsert import (
    UpsertCounts,
    insert_missing,
    upsert,
    upsert_periods,
)
from footfall.plans.compaction import (
    append_by_load,
    compact,
    run_event_table_compaction,
)
from footfall.plans.metrics import refresh_metrics
from footfall.sources.tables import IncompleteTableError
from footfall.sources.warehouse import DAU, SENTINEL_ROW
from tests.builders import to_datetime, list_data_files, event, make_events_df, make_df
from tests.support import assert_rows, failing_once, query_extract, collect_sorted_rows

STORED_EVENTS = [
    event(user, f"2022-10-0{day} 12:00", "old", uuid="u")
    for user in (1, 2, 3)
    for day in (1, 2, 3, 4)
]


def list_partition_files(table, day):
    return {file for file in list_data_files(table.path) if f"event_date={day}" in file}


def test_create_preserves_existing_tables(spark, warehouse):
    warehouse.create()
    warehouse.events.append(make_events_df(spark, STORED_EVENTS))
    files_before = list_data_files(warehouse.root)
    warehouse.create()
    assert list_data_files(warehouse.root) == files_before
    assert_rows(warehouse.metrics(), [("day", *SENTINEL_ROW), ("month", *SENTINEL_ROW)])


def test_note_read_returns_latest_value(warehouse):
    counter = warehouse.note("counter")
    for value in range(20):
        assert counter.read(default=0) == value
        counter.write(value + 1)


def test_create_rejects_schema_mismatch(warehouse):
    warehouse.table(replace(DAU, schema=schemas.MAU, partitions=())).create()
    with pytest.raises(ValueError, match="another schema"):
        warehouse.create()


@pytest.mark.parametrize("column", ["distinct_id", "event_time", "dl_updated_at"])
def test_append_rejects_entire_batch_on_null_key_or_load_timestamp(
    spark, warehouse, column
):
    with pytest.raises(Exception, match=f"event_data.{column} must not be null"):
        warehouse.events.append(
            make_events_df(spark, [*STORED_EVENTS, STORED_EVENTS[0] | {column: None}])
        )
    assert warehouse.events.read().isEmpty()


@pytest.mark.parametrize("broadcast_keys", [0, 1, 100])
def test_upsert_replaces_whole_rows_and_rewrites_only_matched_partitions(
    spark, warehouse, broadcast_keys
):
    table = warehouse.events
    table.append(make_events_df(spark, STORED_EVENTS))
    untouched_files = list_partition_files(table, "2022-10-03")
    insert_only_files = list_partition_files(table, "2022-10-04")
    keys = [(1, "2022-10-01"), (9, "2022-10-01"), (1, "2022-10-02"), (2, "2022-10-02")]
    keys += [(9, "2022-10-04"), (1, "1970-01-01")]
    incoming = [
        event(user, f"{day} 12:00", None, loaded="2022-10-09") for user, day in keys
    ]

    assert upsert(
        table, make_events_df(spark, incoming), broadcast_keys
    ) == UpsertCounts(inserted=3, updated=3)
    expected = {
        (row["distinct_id"], row["event_time"]): row for row in STORED_EVENTS + incoming
    }.values()
    assert_rows(
        table.rows(), collect_sorted_rows(make_df(spark, expected, schemas.EVENT))
    )
    assert list_partition_files(table, "2022-10-03") == untouched_files
    assert list_partition_files(table, "2022-10-04") > insert_only_files

    assert upsert(
        table, make_events_df(spark, incoming), broadcast_keys
    ) == UpsertCounts(inserted=0, updated=6)
    assert_rows(
        table.rows(), collect_sorted_rows(make_df(spark, expected, schemas.EVENT))
    )


def test_upsert_is_atomic_and_rewrites_only_the_matched_file(spark, warehouse):
    table = warehouse.events
    rows = write_fragmented_table(spark, table)
    files_before = table.files()
    incoming_df = make_events_df(
        spark,
        [event(0, "2022-10-01", "new", loaded="2022-10-20"), event(7, "2022-10-09")],
    )
    with failing_once(table, "publish"):
        upsert(table, incoming_df)
    assert_rows(snapshot_df := table.rows(), rows)

    assert upsert(table, incoming_df) == UpsertCounts(inserted=1, updated=1)
    assert [
        len({*names} - {*table.files()[day]}) for day, names in files_before.items()
    ] == [1, 0, 0]
    assert table.read().count() == len(rows) + 1 and table.days_loaded_since(
        date(2022, 10, 15)
    ) == ["2022-10-01"]
    assert_rows(snapshot_df, rows)
    compact(table)
    assert_rows(table.read_folder(), collect_sorted_rows(table.read()))


def test_unversioned_event_directory_is_imported_in_place(spark, warehouse):
    table = warehouse.events
    warehouse.table(table.layout).append(make_events_df(spark, STORED_EVENTS))
    assert table.read().count() == len(STORED_EVENTS)
    assert upsert(table, make_events_df(spark, STORED_EVENTS[:1])) == UpsertCounts(
        inserted=0, updated=1
    )
    assert table.read().count() == len(STORED_EVENTS)
    table.replace_partitions(
        make_events_df(spark, [event(1, "2022-10-01"), event(1, "2022-10-09")])
    )
    assert table.read().count() == len(STORED_EVENTS) - 1
    table.replace(make_events_df(spark, STORED_EVENTS[:1]))
    assert table.read().count() == 1


def test_upsert_inserts_and_matches_extreme_timestamps(spark, warehouse):
    timestamps = F.explode(
        F.lit(["0000-06-01", "1500-02-28", "+10000-01-01"]).cast("array<timestamp_ntz>")
    )
    events_df = make_events_df(spark, STORED_EVENTS[:1]).withColumn(
        "event_time", timestamps
    )
    assert upsert(warehouse.events, events_df) == UpsertCounts(inserted=3, updated=0)
    assert upsert(warehouse.events, events_df) == UpsertCounts(inserted=0, updated=3)
    assert warehouse.events.read().count() == 3


def test_insert_missing_does_not_update_existing_rows(spark, warehouse):
    insert_missing(warehouse.events, make_events_df(spark, STORED_EVENTS[:1]))
    insert_missing(
        warehouse.events,
        make_events_df(spark, [row | {"event": "new"} for row in STORED_EVENTS[:2]]),
    )
    assert_rows(warehouse.events.read().select("event"), [("old",), ("new",)])


def test_upsert_periods_preserves_other_days_in_month_partition(spark, warehouse):
    def make_dau_df(*daily_counts):
        rows = [
            {
                "event_date": to_datetime(day).date(),
                "cnt": cnt,
                "dl_updated_at": to_datetime(day),
            }
            for day, cnt in daily_counts
        ]
        return make_df(spark, rows, schemas.DAU)

    warehouse.dau.create(
        make_dau_df(("2022-09-30", 1), ("2022-10-01", None), ("2022-10-02", 3))
    )
    september_files = {
        file for file in list_data_files(warehouse.dau.path) if "2022-09" in file
    }
    upsert_periods(warehouse.dau, make_dau_df(("2022-10-02", 4), ("2022-11-01", 5)))
    expected_df = make_dau_df(
        ("2022-09-30", 1), ("2022-10-01", None), ("2022-10-02", 4), ("2022-11-01", 5)
    )
    assert_rows(warehouse.dau.rows(), collect_sorted_rows(expected_df))
    assert september_files < list_data_files(warehouse.dau.path)


def test_failed_partition_overwrite_leaves_table_unchanged(spark, warehouse):
    table = warehouse.events
    table.append(make_events_df(spark, STORED_EVENTS))
    files_before = list_data_files(table.path)
    failing_expr = F.when(
        F.col("event_date") == date(2022, 10, 4), F.raise_error("made-up failure")
    ).otherwise("new")
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_partitions(
            table.read().withColumn("event", failing_expr), rebalance=False
        )
    assert list_data_files(table.path) == files_before


def write_fragmented_table(spark, table):
    rows = [
        event(user, f"2022-10-0{user % 2 + 1}", loaded=f"2022-10-1{user % 5}")
        for user in range(400)
    ]
    append_by_load(table, make_events_df(spark, [*rows, event(1, "2022-10-03")]))
    return collect_sorted_rows(table.rows())


def test_compaction_preserves_rows_and_sorts_each_file_by_load_timestamp(
    spark, warehouse
):
    table = warehouse.events
    rows = write_fragmented_table(spark, table)
    already_compact_files = list_partition_files(table, "2022-10-03")
    assert len(list_data_files(table.path)) == 11
    compact(table)
    assert_rows(table.rows(), rows)
    assert (
        len(list_data_files(table.path)) == 3
        and list_partition_files(table, "2022-10-03") == already_compact_files
    )
    for file in list_data_files(table.path):
        load_timestamps = [
            row.dl_updated_at
            for row in spark.read.parquet(f"{table.path}/{file}").collect()
        ]
        assert load_timestamps == sorted(load_timestamps)


def test_compaction_splits_large_partition_into_multiple_files(spark, warehouse):
    table = warehouse.events
    rows = write_fragmented_table(spark, table)
    partition_bytes = sum(
        Path(table.path, file).stat().st_size
        for file in list_partition_files(table, "2022-10-01")
    )
    compact(table, target_bytes=partition_bytes // 3 + 1)
    assert len(list_partition_files(table, "2022-10-01")) == 3
    assert_rows(table.rows(), rows)
    by_file = table.read_days(["2022-10-01"]).groupBy("_metadata.file_name")
    timestamp_ranges = sorted(
        row[1:]
        for row in by_file.agg(F.min("dl_updated_at"), F.max("dl_updated_at")).collect()
    )
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(timestamp_ranges))


def test_interrupted_event_partition_swap_fails_reads_until_restored(
    spark, warehouse, tmp_path
):
    table = warehouse.events
    month_dir = Path(warehouse.events.path, "event_month=2022-10-01")
    warehouse.create()
    write_fragmented_table(spark, table)
    table.append(make_events_df(spark, [event(2, "2022-10-03")]))
    rows = collect_sorted_rows(table.rows())
    backup_dir = shutil.copytree(month_dir, tmp_path / "old")
    with failing_once(table, "restore"):
        table.rewrite_partitions_of(list(table.files()), table.read())
    # Simulate a crash mid-commit: the first partition is replaced, the second is missing, and the third has its old files.
    staging_dir = Path(table.path, ".spark-staging-1", month_dir.name)
    staging_dir.mkdir(parents=True)
    for partition in ("event_date=2022-10-02", "event_date=2022-10-03"):
        (month_dir / partition).rename(staging_dir / partition)
    (backup_dir / "event_date=2022-10-03").rename(month_dir / "event_date=2022-10-03")

    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table.read()
    refresh_metrics(warehouse, [to_datetime("2022-10-14")])
    assert_rows(table.rows(), rows)
    assert_rows(
        warehouse.mau.rows(),
        [SENTINEL_ROW, (date(2022, 10, 1), 400, to_datetime("2022-10-14"))],
    )


def test_interrupted_metrics_partition_swap_fails_reads_until_restored(warehouse):
    warehouse.create()
    staging_dir = Path(warehouse.dau.path, ".spark-staging-1")
    staging_dir.mkdir()
    # Simulate a crash mid-commit: the month partition exists only in Spark's staging directory.
    Path(warehouse.dau.path, "event_month=2022-01-01").rename(
        staging_dir / "event_month=2022-01-01"
    )
    with pytest.raises(IncompleteTableError):
        warehouse.dau.read()
    warehouse.dau.restore()
    assert_rows(warehouse.dau.rows(), [SENTINEL_ROW])


def test_extract_compaction_reports_stats_per_date(spark, any_extract):
    report_df = run_event_table_compaction(spark, any_extract)
    expected = query_extract(
        any_extract,
        """SELECT event_time::DATE, count(*), count(DISTINCT distinct_id), count(DISTINCT dl_updated_at) AS loads,
                  min(dl_updated_at), max(dl_updated_at), loads AS files_before, 1 AS files_after
           FROM event_data GROUP BY 1""",
    )
    assert_rows(report_df, collect_sorted_rows(expected))
