"""User and event counts over one-hour event-time windows that slide every 15 minutes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.actions import calendar_values, concurrently
from footfall.functions.keys import has_key
from footfall.functions.times import HOUR, day_of, time_window
from footfall.operators.counting import count_events, count_users
from footfall.operators.upsert import upsert_periods
from footfall.schemas import (
    EVENT_DATE,
    EVENT_KEY,
    EVENT_TIME,
    USER_ID,
    count_fields,
    timestamp_fields,
)
from footfall.sources.tables import Layout, Period
from footfall.sources.warehouse import EVENT_MONTH_FROM_DATE, Warehouse
from footfall.streaming.job import StreamJob
from footfall.streaming.replay import replay_staged_rows
from footfall.streaming.state import FactLog

WINDOW_LENGTH = HOUR
WINDOW_SLIDE = timedelta(minutes=15)

SLIDING_USERS = Layout(
    "sliding_users",
    StructType(
        [
            *timestamp_fields("window_start", "window_end"),
            *count_fields("users", "events"),
        ]
    ),
    key=("window_start",),
    partitions=(Period("window_month", "month", "window_start"),),
)


class SlidingUserStream(StreamJob):
    """Maintains exact distinct user and event counts per sliding window. Late events update the windows they fall in."""

    name = "sliding_users"

    def __init__(self, warehouse: Warehouse):
        self.events = FactLog(
            warehouse,
            "window_events",
            [EVENT_DATE, USER_ID, EVENT_TIME],
            EVENT_KEY,
            EVENT_MONTH_FROM_DATE,
        )
        self.windows = warehouse.table(SLIDING_USERS)
        super().__init__(warehouse, self.events)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(has_key())
        event_time = F.col("event_time")
        window_length = F.lit(WINDOW_LENGTH)
        dates_to_read, _ = concurrently(
            self.spark,
            lambda: calendar_values(
                valid_df,
                F.explode(
                    F.sequence(
                        day_of(event_time - window_length),
                        day_of(event_time + window_length),
                    )
                ),
            ),
            lambda: self.events.record(valid_df, batch_id),
        )
        events_by_key = self.events.read_days(dates_to_read).groupBy(*EVENT_KEY)
        windows_df = (
            events_by_key.agg(F.bool_or(F.col("delivery") == batch_id).alias("is_new"))
            .groupBy(time_window("event_time", WINDOW_LENGTH, WINDOW_SLIDE))
            .agg(count_users(), count_events(), F.bool_or("is_new").alias("is_touched"))
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )
        upsert_periods(self.windows, windows_df.filter("is_touched"))


def run_stream_sliding_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an extract's staged rows as a stream and return user and event counts per sliding window."""
    job = SlidingUserStream(Warehouse.in_scratch(spark))
    replay_staged_rows(job, data_dir)
    return job.windows.rows()
