"""Base class and shared helpers for streaming jobs.

Watermarks are not used: events can arrive months late or have timestamps years in the future. A watermark
would drop the former and be advanced too far by the latter. Instead, each job stores its state in tables
and recomputes only the periods affected by a micro-batch.

Spark replays the last micro-batch after a restart, so processing must be idempotent.
"""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall import schemas
from footfall.session import tune_for_small_files
from footfall.sources.extracts import with_batch_date, with_periods
from footfall.sources.pull_files import FILE_STREAM_OPTIONS
from footfall.sources.warehouse import Warehouse
from footfall.streaming.state import StateTable

DELIVERIES_PER_COMPACTION = 100


class StreamJob(ABC):
    """A streaming job that updates warehouse tables. Its checkpoint is stored in the warehouse under ``name``."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse, *state_tables: StateTable):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._states = state_tables

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, periodically compacting the state tables first to limit small files."""
        for state_table in self._states:
            state_table.restore()
            if batch_id and batch_id % DELIVERIES_PER_COMPACTION == 0:
                state_table.compact(since=batch_id - DELIVERIES_PER_COMPACTION)
        self.apply(batch_df, batch_id)

    def start(
        self, source_df: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint, triggering every ``interval`` if given, or else with ``availableNow``."""
        trigger = (
            {"processingTime": f"{interval.total_seconds():f} seconds"}
            if interval
            else {"availableNow": True}
        )
        writer = source_df.writeStream.option(
            "checkpointLocation", f"{self.warehouse.root}/progress/{self.name}"
        )
        return writer.foreachBatch(self.deliver).trigger(**trigger).start()

    def drain(self, source_df: DataFrame) -> None:
        """Process all data added to ``source_df`` since the last run, then stop."""
        with tune_for_small_files(self.spark):
            self.start(source_df).awaitTermination()


def stream_staged_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream typed staged rows from Parquet files in ``input_dir``, adding batch date and period columns."""
    reader = spark.readStream.schema(schemas.STAGED_EVENT).options(
        recursiveFileLookup=True, **FILE_STREAM_OPTIONS
    )
    return with_periods(with_batch_date(reader.parquet(input_dir)))
