"""Tables stored as plain partitioned Parquet with a declared schema.

Every change is a Spark write, so it is committed only when all its tasks have succeeded and lost
executors leave no partial output. A table supports only one writer at a time.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from footfall.actions import calendar_values, local_frame
from footfall.functions.times import day_of, is_in_dates
from footfall.session import (
    bounding_write_tasks,
    parallelize_small_writes,
    tune_for_small_files,
)
from footfall.sources.filesystem import Location, build_glob_pattern

_SCHEMA_FILE = "_schema.json"
_RESTORED_FILE = "_RESTORED"

# Parquet would build a dictionary for these columns in every file, only to fall back to plain encoding.
_HIGH_CARDINALITY_COLUMNS = ("event_time", "raw_timestamp", "uuid")
# Files split only at row group boundaries, so this determines how much of a large file a merge task has to sort.
ROW_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class Period:
    """A derived date column for the storage layout: ``source`` truncated to ``unit`` (day, month or year)."""

    name: str
    unit: str
    source: str

    def of(self, timestamp_expr: str) -> str:
        """Return a SQL expression that truncates ``timestamp_expr`` to the first day of its period."""
        date_expr = f"CAST({timestamp_expr} AS DATE)"
        return date_expr if self.unit == "day" else f"trunc({date_expr}, '{self.unit}')"

    def first_day(self, day: date | str) -> str:
        """Return the first day of the period containing ``day``, as an ISO date string."""
        iso_date = str(day)
        return {
            "day": iso_date,
            "month": f"{iso_date[:-2]}01",
            "year": f"{iso_date[:-5]}01-01",
        }[self.unit]


@dataclass(frozen=True)
class Layout:
    """A table definition. The key must determine the partition, so that rows with equal keys are co-located.

    ``partitions`` are the directory levels, each a declared column or a ``Period``. Files are sorted
    by ``cluster_by``. ``skip_by`` date columns are stored in the files for data skipping, because Spark
    prunes row groups using statistics for a date but not for a ``timestamp_ntz``.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partitions: tuple[Period | str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    skip_by: tuple[Period, ...] = ()

    @property
    def partition_columns(self) -> list[str]:
        """The partition column names, outermost first."""
        return [
            level.name if isinstance(level, Period) else level
            for level in self.partitions
        ]

    @property
    def calendar(self) -> list[Period]:
        """The date partition levels, all derived from the same source column."""
        return [level for level in self.partitions if isinstance(level, Period)]

    @property
    def added_columns(self) -> list[Period]:
        """The derived columns used only for data skipping and partitioning."""
        return [*self.skip_by, *self.calendar]

    @property
    def stored_schema(self) -> StructType:
        """The physical schema: the declared columns followed by the derived columns."""
        return StructType(
            [
                *self.schema,
                *[
                    StructField(column.name, DateType())
                    for column in self.added_columns
                ],
            ]
        )


def with_file_metadata(scan_df: DataFrame) -> DataFrame:
    """Add a ``details`` struct of file metadata (file_name, file_size and row_index) to a table scan."""
    null_metadata = (
        "CAST(NULL AS struct<file_name: string, file_size: bigint, row_index: bigint>)"
    )
    return scan_df.selectExpr(
        "*", f"{null_metadata if scan_df.isLocal() else '_metadata'} AS details"
    )


class IncompleteTableError(RuntimeError):
    """Raised when a partition overwrite is in progress or was interrupted, so a read could miss partitions."""


class Table:
    """A Parquet table defined by ``layout`` and stored at ``<root>/<layout.name>``."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.root = root
        self.layout = layout
        self.path = f"{root}/{layout.name}"

    @cached_property
    def folder(self) -> Location:
        """The table's directory."""
        return Location(self.spark, self.path)

    def is_created(self) -> bool:
        """Return whether ``create`` or ``replace`` has completed."""
        return (self.folder / _SCHEMA_FILE).exists()

    def create(self, seed_df: DataFrame | None = None) -> None:
        """Create the table, populated with ``seed_df`` if given. If it already exists, only validate its schema."""
        if self.is_created():
            if self.declared_schema() != self.layout.schema:
                raise ValueError(f"{self.path} was created with another schema")
            return
        if seed_df is not None and not self._has_data():
            self.append(seed_df)
        (self.folder / _SCHEMA_FILE).write_text(self.layout.schema.json())

    def declared_schema(self) -> StructType:
        """Load the schema that was saved when the table was created."""
        return StructType.fromJson(json.loads((self.folder / _SCHEMA_FILE).read_text()))

    def read(self) -> DataFrame:
        """Read the table, including the derived columns used for pruning. An unwritten table reads as empty."""
        self._require_complete()
        return self.read_folder()

    def read_folder(self) -> DataFrame:
        """Read every file in the table's directory as is, even if the table is in an inconsistent state."""
        return self._scan([self.path] if self.folder.exists() else [])

    def rows(self) -> DataFrame:
        """Read the table with only its declared columns."""
        return self.read().selectExpr(*self.layout.schema.names)

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct dates of the partition source column in ``df``."""
        return calendar_values(df, day_of(self.layout.calendar[0].source))

    def read_partitions_of(self, days: Collection[date | str]) -> DataFrame:
        """Read the full partitions containing ``days``, without listing files in other partitions."""
        self._require_complete()
        return self._scan(self.folder.glob(self._folders_of(days)))

    def read_days(self, days: Collection[date | str]) -> DataFrame:
        """Read the rows for ``days``, scanning only the matching partitions."""
        df = self.read_partitions_of(days)
        finest_level = self.layout.calendar[-1]
        return (
            df
            if finest_level.unit == "day"
            else df.filter(is_in_dates(f"CAST({finest_level.source} AS DATE)", days))
        )

    def read_periods(self, period: str, start_dates: Collection[str]) -> DataFrame:
        """Read the given days if ``period`` is 'event_date', otherwise the months starting on those days."""
        if period == "event_date":
            return self.read_days(start_dates)
        return self.read_partitions_of(
            [f"{month[:-2]}{day:02}" for month in start_dates for day in range(1, 32)]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the stored schema: select and cast columns by name, and add the derived columns."""
        casts = [
            f"CAST({column.name} AS {column.dataType.simpleString()})"
            for column in self.layout.schema
        ]
        derived = [column.of(column.source) for column in self.layout.added_columns]
        names = self.layout.stored_schema.names
        return df.selectExpr(
            *[
                f"{expr} AS {name}"
                for expr, name in zip(casts + derived, names, strict=True)
            ]
        )

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Conform and rebalance ``df`` so that a small partition is written as one file and a large one as many."""
        return self.conform(df).hint("rebalance", *self.layout.partition_columns)

    def append(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Append ``df`` as new files. Pass ``rebalance=False`` if it is already repartitioned for the write."""
        self._write(df, rebalance, "append")

    def replace_partitions(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in ``df``, which may read from this table."""
        if not self.layout.partitions:
            raise ValueError(f"{self.layout.name} has no partitions")
        self._write(df, rebalance, "overwrite", partitionOverwriteMode="dynamic")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table. ``df`` must not read from this table."""
        self._write(
            df, rebalance=True, mode="overwrite", partitionOverwriteMode="static"
        )
        self.create()

    def rewrite_partitions_of(
        self, days: Collection[date | str], df: DataFrame, *, rebalance: bool = True
    ) -> None:
        """Overwrite the partitions containing ``days`` with ``df``, truncating any that receive no rows.

        Stale partitions are detected by their old files surviving the write, so ``df`` is computed only once.
        """
        file_pattern = f"{self._folders_of(days)}/*.parquet"
        old_files = set(self.folder.glob(file_pattern))
        self.replace_partitions(df, rebalance=rebalance)
        empty_df = self._scan([]).drop(*self.layout.partition_columns)
        for stale_partition in {
            uri.rpartition("/")[0]
            for uri in old_files.intersection(self.folder.glob(file_pattern))
        }:
            empty_df.write.mode("overwrite").parquet(stale_partition)

    def restore(self) -> None:
        """Recover missing rows from the staging directories of interrupted overwrites. Writers call this first."""
        for staging_dir in self._killed_swaps():
            reader = self.spark.read.schema(self.layout.stored_schema).option(
                "basePath", staging_dir.uri
            )
            staged_df, table_df = (
                reader.parquet(*staging_dir.glob("*=*")),
                self.read_folder(),
            )
            join_cond = [
                staged_df[column].eqNullSafe(table_df[column])
                for column in self.layout.key
            ]
            self.append(
                staged_df.join(table_df, join_cond, "left_anti")
                if join_cond
                else staged_df.exceptAll(table_df)
            )
            self._mark_restored(staging_dir)

    def _killed_swaps(self) -> list[Location]:
        """Return the unrestored staging directories that still contain uncommitted partitions.

        The commit isn't atomic: Spark deletes each old partition and then moves the new one into place.
        """
        staging_dirs = self.folder.find(".spark-staging-*")
        return [
            path
            for path in staging_dirs
            if path.holds("*=*") and not path.holds(_RESTORED_FILE)
        ]

    def _mark_restored(self, staging_dir: Location) -> None:
        (staging_dir / _RESTORED_FILE).write_text("")

    def _require_complete(self) -> None:
        if self._killed_swaps():
            raise IncompleteTableError(
                f"{self.path} is being rewritten; if that job was killed, the next one restores it"
            )

    def _has_data(self) -> bool:
        return self.folder.holds("[^_.]*")

    def _folder_of(self, day: date | str) -> str:
        return "/".join(
            f"{level.name}={level.first_day(day)}" for level in self.layout.calendar
        )

    def _folders_of(self, days: Collection[date | str]) -> str:
        """Build a glob pattern for the partitions containing ``days``."""
        return "/".join(
            f"{level.name}={build_glob_pattern(set(map(level.first_day, days)))}"
            for level in self.layout.calendar
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return local_frame(self.spark, [], self.layout.stored_schema)
        with tune_for_small_files(self.spark):
            return (
                self.spark.read.schema(self.layout.stored_schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )

    def _write(self, df: DataFrame, rebalance: bool, mode: str, **options: str) -> None:
        """Write ``df`` as clustered Parquet files, failing on nulls in non-nullable columns."""
        partition_cols = self.layout.partition_columns
        conformed_df = self.rebalanced(df) if rebalance else self.conform(df)
        checked_df = conformed_df.selectExpr(
            *map(self._checked, self.layout.stored_schema)
        )
        sort_cols = [*partition_cols, *self.layout.cluster_by]
        writer = (
            checked_df.sortWithinPartitions(*sort_cols) if sort_cols else checked_df
        ).write.partitionBy(partition_cols)
        options |= {
            f"parquet.enable.dictionary#{column}": "false"
            for column in _HIGH_CARDINALITY_COLUMNS
        }
        options["parquet.block.size"] = str(ROW_GROUP_BYTES)
        # Configure both sessions: a micro-batch has its own, but the table's session controls how stored files are split.
        session = df.sparkSession
        with parallelize_small_writes(session), bounding_write_tasks(
            session
        ), bounding_write_tasks(self.spark):
            writer.options(**options).parquet(self.path, mode=mode)

    def _checked(self, field: StructField) -> str:
        if field.nullable:
            return field.name
        error_expr = f"raise_error('{self.layout.name}.{field.name} must not be null')"
        return f"coalesce({field.name}, {error_expr}) AS {field.name}"
