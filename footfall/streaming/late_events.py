"""Two strategies for late data: report its effect on past days, or close days and route it to a side output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from footfall import schemas
from footfall.actions import concurrently
from footfall.functions.keys import has_key
from footfall.functions.times import is_in_dates, start_of_day
from footfall.operators.counting import count_users
from footfall.operators.upsert import upsert_periods
from footfall.schemas import (
    BATCH_START,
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
from footfall.sources.extracts import read_events
from footfall.sources.tables import Layout
from footfall.sources.warehouse import BATCH_MONTH, EVENT_MONTH_FROM_DATE, Warehouse
from footfall.streaming.job import StreamJob
from footfall.streaming.replay import replay_staged_rows
from footfall.streaming.state import FactLog, SideOutputTable

GRACE_DAYS = 1

LATE_CORRECTIONS = Layout(
    "late_corrections",
    StructType(
        [
            EVENT_DATE,
            *count_fields("late_events", "late_users", "added_users", "known_users"),
            *timestamp_fields("last_batch"),
        ]
    ),
    key=("event_date",),
    partitions=(EVENT_MONTH_FROM_DATE,),
)
CLOSING_DAYS = Layout(
    "closing_days",
    StructType(
        [
            EVENT_DATE,
            *count_fields("dau", "too_late_rows"),
            required("closed", BooleanType()),
        ]
    ),
    key=("event_date",),
    partitions=(EVENT_MONTH_FROM_DATE,),
)


class LateCorrectionStream(StreamJob):
    """Reports which past days gain users from rows staged after their event date.

    Users are compared with ``history_df`` (the event table by default), which must not change while the job runs.
    """

    name = "late_corrections"

    def __init__(self, warehouse: Warehouse, history_df: DataFrame | None = None):
        self.history = warehouse.events.read() if history_df is None else history_df
        fields = [EVENT_DATE, USER_ID, EVENT_TIME, BATCH_START]
        self.late = FactLog(
            warehouse, "late_events", fields, EVENT_KEY, EVENT_MONTH_FROM_DATE
        )
        self.report = warehouse.table(LATE_CORRECTIONS)
        super().__init__(warehouse, self.late)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        late_df = batch_df.filter(has_key()).filter("event_date < batch_date")
        events_df = late_df.groupBy("event_date", *EVENT_KEY).agg(
            F.max("batch_start").alias("batch_start")
        )
        affected_days = self.late.record(events_df, batch_id)
        known_users_df = self.history.filter(
            is_in_dates("event_date", affected_days)
        ).select("event_date", "distinct_id")
        user_stats_df = (
            self.late.read_days(affected_days)
            .unionByName(known_users_df, allowMissingColumns=True)
            .groupBy("event_date", "distinct_id")
            .agg(
                F.count_distinct("event_time").alias("late"),
                F.bool_or(F.isnull("event_time")).alias("is_known"),
                F.max("batch_start").alias("last_batch"),
            )
        )
        report_df = user_stats_df.groupBy("event_date").agg(
            F.sum("late").alias("late_events"),
            F.count_if(F.col("late") > 0).alias("late_users"),
            F.count_if(~F.col("is_known")).alias("added_users"),
            F.count_if("is_known").alias("known_users"),
            F.max("last_batch").alias("last_batch"),
        )
        upsert_periods(self.report, report_df)


def _day_cutoff_time() -> Column:
    return start_of_day(F.date_add("event_date", 1 + GRACE_DAYS))


class DayCloseStream(StreamJob):
    """Finalizes each day's user count after a one-day grace period, and routes later rows to a side output.

    Lateness is based on each row's ``batch_start``, so device clock skew cannot close a day early.
    """

    name = "day_close"

    def __init__(self, warehouse: Warehouse):
        # Per day: one row for each on-time user, plus one with a null user ID that counts the late rows.
        fields = [
            EVENT_DATE,
            optional("distinct_id", LongType()),
            *count_fields("too_late_rows"),
        ]
        self.tallies = FactLog(
            warehouse, "day_tallies", fields, USER_DAY_KEY, EVENT_MONTH_FROM_DATE
        )
        self.batches = FactLog(
            warehouse, "seen_batches", [BATCH_START], ["batch_start"], BATCH_MONTH
        )
        self.too_late = SideOutputTable(
            warehouse, "too_late_rows", schemas.STAGED_EVENT.fields
        )
        self.days = warehouse.table(CLOSING_DAYS)
        super().__init__(warehouse, self.tallies, self.batches)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.restore()
        valid_df = batch_df.filter(has_key())
        is_on_time = F.col("batch_start") < _day_cutoff_time()
        by_user_day = valid_df.groupBy(
            "event_date", F.when(is_on_time, F.col("distinct_id")).alias("distinct_id")
        )
        affected_days, *_ = concurrently(
            self.spark,
            lambda: self.tallies.record(
                by_user_day.agg(F.count_if(~is_on_time).alias("too_late_rows")),
                batch_id,
            ),
            lambda: self.too_late.record(valid_df.filter(~is_on_time), batch_id),
            lambda: self.batches.record(batch_df, batch_id),
        )
        by_day = self.tallies.read_days(affected_days).distinct().groupBy("event_date")
        recomputed_df = by_day.agg(
            count_users("dau"), F.sum("too_late_rows").alias("too_late_rows")
        )
        open_days_df = (
            self.days.rows()
            .filter(~F.col("closed") & ~is_in_dates("event_date", affected_days))
            .drop("closed")
        )
        is_closed = (
            self.batches.read().agg(F.max("batch_start")).scalar() >= _day_cutoff_time()
        )
        upsert_periods(
            self.days,
            recomputed_df.unionByName(open_days_df).withColumn("closed", is_closed),
        )


def run_stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an extract's staged rows against its event table, and return the late-data corrections per day."""
    job = LateCorrectionStream(
        Warehouse.in_scratch(spark), read_events(spark, data_dir)
    )
    replay_staged_rows(job, data_dir)
    return job.report.rows()


def run_stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an extract's staged rows, and return each day's user count and whether the day is closed."""
    job = DayCloseStream(Warehouse.in_scratch(spark))
    replay_staged_rows(job, data_dir)
    return job.days.rows()
