"""Scalability tests: scans are pruned and hot keys do not cause shuffle skew."""

import os
import re
from datetime import date
from types import SimpleNamespace

import pytest

from footfall import schemas
from footfall.audits import lateness, staging
from footfall.audits import events as event_audits
from footfall.functions.times import is_in_dates
from footfall.models.automation import account_signals
from footfall.models.next_activity import next_activity
from footfall.operators.cooccurrence import count_cooccurrences
from footfall.plans.compaction import append_by_load
from footfall.reports import active_users, activities, places, retention, visits
from footfall.scratch import CHECKPOINT_DIR_KEY, materialized, get_scratch_root
from footfall.session import tune_for_small_files
from footfall.sources.extracts import to_event_frame, read_events
from footfall.sources.pull_files import list_pull_files, read_listed_files
from footfall.sources.warehouse import Warehouse
from tests.builders import event, make_events_df, pull_path, write_pull


def get_executed_operators(df):
    """Execute a DataFrame and yield every operator in its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    stack = [execution.executedPlan()]
    while stack:
        operator = stack.pop()
        yield operator
        if operator.nodeName() == "AdaptiveSparkPlan":
            stack.append(operator.executedPlan())
        elif operator.nodeName().endswith("QueryStage"):
            stack.append(operator.plan())
        else:
            stack += [
                operator.children().apply(index)
                for index in range(operator.children().size())
            ]


def get_scan_operator(df):
    (scan,) = [
        operator
        for operator in get_executed_operators(df)
        if operator.nodeName().startswith("Scan parquet")
    ]
    return scan


@pytest.fixture(scope="module")
def skewed(spark):
    """Generate events where user, day, country, activity and uuid each have a hot key with a third of the rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    columns = {
        "distinct_id": "IF(pmod(hash(id, 1), 3) = 0, 7, id % 20000)",
        "event_time": """TIMESTAMP_NTZ '2022-10-01' + make_dt_interval(
            IF(pmod(hash(id, 2), 3) = 0, 9, pmod(hash(id, 3), 40)), pmod(hash(id, 4), 24), 0, id / 100)""",
        "event": "elt(1 + pmod(hash(id, 5), 3), 'listing_view', 'cart_add', concat('other', id % 50))",
        "uuid": "IF(pmod(hash(id, 6), 3) = 0, 'same', string(id DIV 2))",
        "geoip_country_code": "IF(pmod(hash(id, 7), 3) = 0, 'XA', string(id % 30))",
        "geoip_city_name": "string(pmod(hash(id, 8), 100))",
        "geoip_latitude": "1.0D + id % 80",
        "geoip_longitude": "1.0D",
        "dl_updated_at": "TIMESTAMP_NTZ '2022-11-20'",
    }
    null_columns = {
        field.name: "CAST(NULL AS STRING)"
        for field in schemas.EVENT
        if field.name not in columns
    }
    select_exprs = [
        f"{expr} AS {name}" for name, expr in (columns | null_columns).items()
    ]
    return to_event_frame(
        session.range(300_000, numPartitions=4).selectExpr(*select_exprs)
    )


def assert_no_shuffle_skew(df):
    """Assert that each partition of a large shuffle holds under a sixth of it. The hot key alone would be a third."""
    stages = [
        operator
        for operator in get_executed_operators(df)
        if operator.nodeName() == "ShuffleQueryStage"
    ]
    assert stages
    for partition_sizes in (
        list(stage.mapStats().get().bytesByPartitionId()) for stage in stages
    ):
        assert max(partition_sizes) < max(sum(partition_sizes) / 6, 100_000)


@pytest.mark.parametrize(
    "report",
    [
        active_users.daily_active_users,
        active_users.rolling_active_users,
        retention.user_lifetimes,
        activities.top_activities_by_country,
        activities.active_users_cube,
        visits.user_sessions,
        visits.peak_concurrent_users,
        visits.activity_transitions,
        visits.activity_funnel,
        places.dau_by_filled_country,
        places.user_place_history,
        places.impossible_travel,
        event_audits.repeated_uuids,
        lateness.active_user_restatements,
        account_signals,
        pytest.param(
            lambda events_df: next_activity(events_df, date(2022, 10, 5)),
            id="next_activity",
        ),
    ],
)
def test_hot_keys_do_not_skew_report_shuffles(skewed, report):
    assert_no_shuffle_skew(report(skewed))


@pytest.mark.parametrize("audit", [staging.staged_dedup, staging.key_collision_loss])
def test_heavily_duplicated_key_does_not_skew_deduplication(skewed, audit):
    duplicate_time_expr = (
        "IF(distinct_id = 7, TIMESTAMP_NTZ '2022-10-01', event_time) AS event_time"
    )
    staged_df = skewed.selectExpr(
        "* EXCEPT (event_time)", duplicate_time_expr, "DATE '2022-11-24' AS batch_date"
    )
    assert_no_shuffle_skew(audit(staged_df))


def test_cooccurrence_distributes_large_group_across_tasks_without_python_udfs(spark):
    pairs_df = count_cooccurrences(
        spark.range(2000).selectExpr("0 AS user", "string(id) AS name"),
        ["user"],
        "name",
    )
    operators = list(get_executed_operators(pairs_df))
    assert not [
        operator
        for operator in operators
        if re.search("Python|Arrow|Pandas", operator.nodeName())
    ]
    stages = [
        operator for operator in operators if operator.nodeName() == "ShuffleQueryStage"
    ]
    (round_robin_stage,) = [
        stage
        for stage in stages
        if "RoundRobin" in stage.outputPartitioning().toString()
    ]
    assert all(round_robin_stage.mapStats().get().bytesByPartitionId())


def test_daily_active_users_prunes_unused_columns(spark, sample_extract):
    scan = get_scan_operator(
        active_users.daily_active_users(read_events(spark, sample_extract))
    )
    assert list(scan.requiredSchema().fieldNames()) == ["distinct_id", "event_time"]


def test_impossible_travel_pairs_consecutive_events_in_single_scan(
    spark, sample_extract
):
    assert get_scan_operator(
        places.impossible_travel(read_events(spark, sample_extract))
    )


def test_refresh_scans_are_pruned_by_load_date_and_event_date(spark, warehouse):
    rows = [
        event(user, f"2022-10-0{user % 4 + 1}", loaded=f"2022-10-1{user % 5}")
        for user in range(200)
    ]
    append_by_load(warehouse.events, make_events_df(spark, rows))
    load_scan = get_scan_operator(
        warehouse.events.read().where(is_in_dates("load_date", ["2022-10-12"]))
    )
    assert load_scan.metrics().apply("numOutputRows").value() == 40
    day_scan = get_scan_operator(
        active_users.daily_active_users(warehouse.events.read_days(["2022-10-03"]))
    )
    assert len(warehouse.events.read_days(["2022-10-03"]).inputFiles()) == 5
    assert day_scan.metrics().apply("numPartitions").value() == 1
    assert list(day_scan.requiredSchema().fieldNames()) == ["distinct_id"]


def test_reading_late_file_skips_older_files_in_same_directory(spark, tmp_path):
    for minute in range(3):
        write_pull(tmp_path, f"2022-10-01 00:0{minute}", [])
        os.utime(
            tmp_path / pull_path(f"2022-10-01 00:0{minute}"), (minute + 1, minute + 1)
        )
    late_file_df = list_pull_files(spark, str(tmp_path)).where(
        f"path = '{pull_path('2022-10-01 00:02')}'"
    )
    with materialized(late_file_df, "late") as listing_df:
        operators = get_executed_operators(read_listed_files(listing_df, str(tmp_path)))
        (scan,) = [
            operator
            for operator in operators
            if operator.nodeName().startswith("Scan binaryFile")
        ]
    assert scan.metrics().apply("numFiles").value() == 1


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    with materialized(session.range(3), "rows") as df:
        assert df.count() == 3 and all(
            str(tmp_path) in file for file in df.inputFiles()
        )
    assert not list(tmp_path.iterdir())
    assert Warehouse.in_scratch(session).events.path.startswith(f"file:{tmp_path}/")


def test_small_file_tuning_keeps_user_settings_and_restores_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1m")
    original_conf = session.conf.getAll
    with tune_for_small_files(session):
        assert session.conf.getAll.items() > original_conf.items()
    assert session.conf.getAll == original_conf


def test_get_scratch_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_root(cluster_session)
