"""Stateful per-user streaming jobs: sessionization and current user state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)

from footfall.functions.keys import has_key
from footfall.functions.times import day_of
from footfall.operators.sessions import (
    SESSION_GAP,
    merge_partial_sessions,
    build_partial_sessions,
)
from footfall.schemas import (
    EVENT_DATE,
    EVENT_KEY,
    EVENT_TIME,
    USER_ID,
    USER_DAY_KEY,
    count_fields,
    timestamp_fields,
    optional,
    required,
)
from footfall.sources.tables import Layout, Table
from footfall.sources.warehouse import (
    EVENT_DAY_FROM_DATE,
    EVENT_MONTH_FROM_DATE,
    Warehouse,
)
from footfall.streaming.job import StreamJob
from footfall.streaming.replay import replay_staged_rows
from footfall.streaming.state import FactLog

DAILY_SESSIONS = Layout(
    "daily_sessions",
    StructType(
        [
            EVENT_DATE,
            USER_ID,
            *timestamp_fields("session_start", "session_end"),
            *count_fields("events"),
        ]
    ),
    key=USER_DAY_KEY,
    partitions=(EVENT_MONTH_FROM_DATE, EVENT_DAY_FROM_DATE),
)
USER_STATE = Layout(
    "user_state",
    StructType(
        [
            USER_ID,
            *timestamp_fields("first_time", "last_time"),
            required("active_dates", ArrayType(DateType())),
            optional("last_event", StringType()),
            optional("last_event_time", TimestampNTZType()),
            optional("last_country", StringType()),
            optional("last_country_time", TimestampNTZType()),
            required("part", IntegerType()),
        ]
    ),
    # Use a single partition, because only a partition overwrite can replace data with rows read from it.
    partitions=("part",),
    cluster_by=("distinct_id",),
)


class SessionStream(StreamJob):
    """Maintains user sessions, extending and merging them when late events fill a gap.

    Stored sessions are split at midnight, so a micro-batch recomputes only the affected user-days and
    overwrites only their date partitions, even for a user who has been continuously active for months.
    """

    name = "sessions"

    def __init__(self, warehouse: Warehouse):
        self.events = FactLog(
            warehouse,
            "session_events",
            [EVENT_DATE, USER_ID, EVENT_TIME],
            EVENT_KEY,
            EVENT_MONTH_FROM_DATE,
        )
        self.daily_sessions = warehouse.table(DAILY_SESSIONS)
        super().__init__(warehouse, self.events)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.daily_sessions.restore()
        valid_df = batch_df.filter(has_key())
        join_keys = list(USER_DAY_KEY)
        affected_dates = self.events.record(valid_df, batch_id)
        affected_keys_df = valid_df.select(join_keys).distinct()
        events_df = (
            self.events.read_days(affected_dates)
            .select("event_date", *EVENT_KEY)
            .distinct()
        )
        partial_sessions_df = build_partial_sessions(
            events_df, owner=USER_DAY_KEY
        ).join(affected_keys_df, join_keys, "left_semi")
        recomputed_df = self.daily_sessions.conform(
            merge_partial_sessions(partial_sessions_df, owner=USER_DAY_KEY)
        )
        unchanged_df = self.daily_sessions.read_partitions_of(affected_dates).join(
            affected_keys_df, join_keys, "left_anti"
        )
        self.daily_sessions.replace_partitions(recomputed_df.unionByName(unchanged_df))

    def sessions(self) -> DataFrame:
        """Return all sessions (distinct_id, session_start, session_end, events), merging those split at midnight."""
        stored_df = self.daily_sessions.rows().drop("event_date")
        gap = F.lit(SESSION_GAP)
        near_midnight = day_of(F.col("session_start") - gap) != day_of(
            F.col("session_end") + gap
        )
        return stored_df.filter(~near_midnight).unionByName(
            merge_partial_sessions(stored_df.filter(near_midnight)).drop(
                "session_number"
            )
        )


def _latest_value_aggs(col_name: str) -> list[Column]:
    """Build aggregates for the latest non-null value and its timestamp. Ties go to the first value in code-point order."""
    timestamp = F.when(F.col(col_name).isNotNull(), F.col(f"{col_name}_time"))
    age = F.expr("TIMESTAMP_NTZ '1970-01-01'") - timestamp
    latest_value = F.min_by(
        col_name, F.when(timestamp.isNotNull(), F.struct(age, col_name))
    )
    return [latest_value.alias(col_name), F.max(timestamp).alias(f"{col_name}_time")]


def _merge_user_states(states_df: DataFrame) -> DataFrame:
    """Aggregate to one row per user. Uses only min, max and set union, so row order and duplicates have no effect."""
    return states_df.groupBy("distinct_id").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("active_dates")))).alias(
            "active_dates"
        ),
        *_latest_value_aggs("last_event"),
        *_latest_value_aggs("last_country"),
        F.lit(0).alias("part"),
    )


class UserTable(Table):
    """Merge-on-read user state table. An upsert appends one row per user, so its cost depends only on the input size."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root, USER_STATE)

    def upsert(self, updates_df: DataFrame) -> None:
        """Append per-user state updates to be merged on read."""
        self.append(_merge_user_states(updates_df), rebalance=False)

    def current(self) -> DataFrame:
        """Return the merged state, one row per user."""
        return _merge_user_states(self.read())

    def compact(self, since: int) -> None:
        """Rewrite the table with one row per user."""
        self.replace_partitions(self.current(), rebalance=False)


class UserStateStream(StreamJob):
    """Maintains one row per user with the first and last activity and the last known country."""

    name = "user_state"

    def __init__(self, warehouse: Warehouse):
        self.state = UserTable(warehouse)
        super().__init__(warehouse, self.state)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.filter(has_key()).selectExpr(
            "distinct_id",
            "event_time AS first_time",
            "event_time AS last_time",
            "array(event_date) AS active_dates",
            "event AS last_event",
            "event_time AS last_event_time",
            "geoip_country_code AS last_country",
            "event_time AS last_country_time",
        )
        self.state.upsert(updates_df)

    def users(self) -> DataFrame:
        """Return the current state of each user."""
        return self.state.current().selectExpr(
            "distinct_id",
            "first_time",
            "last_time",
            "size(active_dates) AS active_days",
            "last_event",
            "last_country",
        )


def run_stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an extract's staged rows as a stream and return the resulting sessions."""
    job = SessionStream(Warehouse.in_scratch(spark))
    replay_staged_rows(job, data_dir)
    return job.sessions()


def run_stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an extract's staged rows as a stream and return the current state of each user."""
    job = UserStateStream(Warehouse.in_scratch(spark))
    replay_staged_rows(job, data_dir)
    return job.users()
