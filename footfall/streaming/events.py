"""Streaming upsert of staged rows into the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.actions import concurrently
from footfall.functions.times import start_of_next_day
from footfall.operators.dedup import latest_per_key
from footfall.operators.lookup import broadcast_if_small
from footfall.operators.upsert import insert_missing, upsert
from footfall.plans.load import get_rejected_rows
from footfall.schemas import EVENT_KEY, EVENT_TIME, USER_ID
from footfall.scratch import materialized
from footfall.sources.warehouse import (
    EVENT_DATE_FROM_TIME,
    EVENT_MONTH_FROM_TIME,
    REASON,
    Warehouse,
)
from footfall.streaming.job import StreamJob
from footfall.streaming.replay import replay_staged_rows
from footfall.streaming.state import KeySet, SideOutputTable


class EventStream(StreamJob):
    """Upserts one row per user and event time: the first from the latest batch date, regardless of arrival order.

    An incoming row always replaces a row that predates the stream, but is deduplicated against rows the
    stream wrote itself. Their batch date follows from their load timestamp, so the state holds only keys.
    """

    name = "events"

    def __init__(self, warehouse: Warehouse):
        self.delivered = KeySet(
            warehouse,
            "delivered_keys",
            [USER_ID, EVENT_TIME],
            EVENT_MONTH_FROM_TIME,
            EVENT_DATE_FROM_TIME,
        )
        self.rejected = SideOutputTable(
            warehouse, "rejected_deliveries", [REASON, *schemas.STAGED_EVENT]
        )
        super().__init__(warehouse, self.delivered)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        concurrently(
            self.spark,
            lambda: self._merge(batch_df),
            lambda: self.rejected.record(get_rejected_rows(batch_df), batch_id),
        )

    def _merge(self, batch_df: DataFrame) -> None:
        events = self.warehouse.events
        events.restore()
        with materialized(latest_per_key(batch_df), "delivery") as incoming_df:
            days = events.days_of(incoming_df)
            upsert(
                events,
                self._winners(incoming_df, days).withColumn(
                    "dl_updated_at", start_of_next_day("batch_date")
                ),
            )
            insert_missing(self.delivered, incoming_df, days)

    def _winners(self, incoming_df: DataFrame, days: list[str]) -> DataFrame:
        """Deduplicate incoming rows against rows this stream already wrote, returning one row per incoming key.

        A stored row with a batch date before every incoming one can't take precedence, so partitions and row
        groups with only such rows are pruned. A row with a null batch date ranks below any loaded row.
        """
        events = self.warehouse.events
        join_keys = list(EVENT_KEY)
        (min_load_date,) = incoming_df.selectExpr(
            "string(min(coalesce(date_add(batch_date, 1), DATE '0001-01-01')))"
        ).first()
        candidate_days = (
            set(days).intersection(events.days_loaded_since(min_load_date))
            if days
            else set()
        )
        if not candidate_days:
            return incoming_df
        keys_df = broadcast_if_small(incoming_df.select(join_keys))
        seen_keys_df = self.delivered.read_days(candidate_days).join(
            keys_df, join_keys, "left_semi"
        )
        recent_df = events.read_days(candidate_days).filter(
            f"load_date >= DATE '{min_load_date}'"
        )
        matched_df = recent_df.join(keys_df, join_keys, "left_semi").join(
            seen_keys_df, join_keys, "left_semi"
        )
        existing_df = matched_df.withColumn(
            "batch_date", F.date_sub("load_date", 1)
        ).select(incoming_df.columns)
        return latest_per_key(incoming_df.union(existing_df))


def run_stream_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an extract's staged rows into a copy of its event table, and return that table."""
    warehouse = Warehouse.from_extract(spark, data_dir, "event_data")
    replay_staged_rows(EventStream(warehouse), data_dir)
    return warehouse.events.rows()
