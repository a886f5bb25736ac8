"""Tables that persist streaming state and side outputs across micro-batches."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from footfall.actions import calendar_values, concurrently
from footfall.schemas import required
from footfall.sources.tables import Layout, Period, Table
from footfall.sources.warehouse import Warehouse

_MICRO_BATCH_ID_FIELD = required("delivery", LongType())
_SMALL_FILE_BYTES = 8 << 20


class StateTable(Protocol):
    """A state table that accumulates small files from micro-batches."""

    def restore(self) -> None:
        """Recover from an interrupted compaction."""

    def compact(self, since: int) -> None:
        """Compact the files written by micro-batch ``since`` and later."""


class KeySet(Table):
    """A table of unique keys. Add keys with ``insert_missing`` so that duplicates are skipped."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        fields: Sequence[StructField],
        *partitions: Period,
    ):
        schema = StructType(list(fields))
        spec = Layout(
            name,
            schema,
            key=tuple(schema.names),
            partitions=partitions,
            cluster_by=(partitions[0].source,),
        )
        super().__init__(warehouse.spark, warehouse.root, spec)

    def compact(self, since: int) -> None:
        """Rewrite the partitions that contain more than one small file."""
        if not self.folder.exists():
            return
        partition_col = self.layout.partition_columns[-1]
        small_files_df = self.read().filter(
            f"_metadata.row_index = 0 AND _metadata.file_size < {_SMALL_FILE_BYTES}"
        )
        days = calendar_values(
            small_files_df.groupBy(partition_col).count().filter("count > 1"),
            partition_col,
        )
        self.replace_partitions(self.read_partitions_of(days))


class FactLog(Table):
    """A log of facts used to recompute aggregates, with one row appended per ``key`` and micro-batch.

    A replayed micro-batch appends its facts again, so readers must deduplicate.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        fields: Sequence[StructField],
        key: Sequence[str],
        partition: Period,
    ):
        schema = StructType([*fields, _MICRO_BATCH_ID_FIELD])
        spec = Layout(
            name,
            schema,
            key=(*key, "delivery"),
            partitions=(partition,),
            cluster_by=(partition.source,),
        )
        super().__init__(warehouse.spark, warehouse.root, spec)

    def record(self, facts_df: DataFrame, batch_id: int) -> list[str]:
        """Append a micro-batch's distinct facts, and return the affected days."""
        distinct_df = self.conform(
            facts_df.withColumn("delivery", F.lit(batch_id))
        ).distinct()
        return concurrently(
            self.spark, lambda: self.days_of(facts_df), lambda: self.append(distinct_df)
        )[0]

    def compact(self, since: int) -> None:
        """Compact and deduplicate the partitions written to by micro-batch ``since`` and later."""
        days = self.days_of(self.read().filter(F.col("delivery") >= since))
        self.replace_partitions(self.read_partitions_of(days).distinct())


class SideOutputTable(Table):
    """Rows stored for manual inspection, including duplicates. A replayed micro-batch overwrites its own partition."""

    def __init__(self, warehouse: Warehouse, name: str, fields: Sequence[StructField]):
        spec = Layout(
            name, StructType([*fields, _MICRO_BATCH_ID_FIELD]), partitions=("delivery",)
        )
        super().__init__(warehouse.spark, warehouse.root, spec)

    def record(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` to the partition for ``batch_id``."""
        self.restore()
        self.replace_partitions(rows.withColumn("delivery", F.lit(batch_id)))
