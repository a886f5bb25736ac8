"""The warehouse: all tables maintained by the ingest and daily jobs, under one root directory."""

from __future__ import annotations

from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from footfall import schemas
from footfall.actions import concurrently, local_frame
from footfall.functions.ids import IdRule, short_user_id
from footfall.functions.times import midnight
from footfall.schemas import optional, required
from footfall.scratch import create_scratch_folder
from footfall.sources.extracts import read_extract
from footfall.sources.filesystem import Location, Note
from footfall.sources.run_log import RunLog
from footfall.sources.tables import Layout, Period, Table
from footfall.sources.versioned import VersionedTable

# Seed row for a new metric table: period, count and update timestamp.
SENTINEL_DAY = date(2022, 1, 1)
SENTINEL_ROW = (SENTINEL_DAY, 0, midnight(SENTINEL_DAY))

EVENT_MONTH_FROM_TIME = Period("event_month", "month", "event_time")
EVENT_DATE_FROM_TIME = Period("event_date", "day", "event_time")
EVENT_MONTH_FROM_DATE = Period("event_month", "month", "event_date")
EVENT_DAY_FROM_DATE = Period("event_day", "day", "event_date")
EVENT_YEAR_FROM_MONTH = Period("event_year", "year", "event_month")
BATCH_MONTH = Period("batch_month", "month", "batch_start")
BATCH_DATE = Period("batch_date", "day", "batch_start")

REASON = required("reason", StringType())
# Identify a raw file version and the ingest run that loaded it. The run number increases within each batch date.
_FILE_FIELDS = [required("path", StringType()), required("version", LongType())]
_INTAKE_FIELD = required("intake", LongType())
_RAW_VALUE_FIELDS = [
    optional("raw_id", StringType()),
    optional("raw_timestamp", StringType()),
]
_RAW_RECORD_FIELDS = [
    *_FILE_FIELDS,
    required("position", IntegerType()),
    *schemas.STAGED_EVENT,
    *_RAW_VALUE_FIELDS,
]

EVENTS = Layout(
    "event_data",
    schemas.EVENT,
    key=schemas.EVENT_KEY,
    partitions=(EVENT_MONTH_FROM_TIME, EVENT_DATE_FROM_TIME),
    cluster_by=("dl_updated_at",),
    skip_by=(Period("load_date", "day", "dl_updated_at"),),
)
DAU = Layout(
    "dau", schemas.DAU, key=("event_date",), partitions=(EVENT_MONTH_FROM_DATE,)
)
MAU = Layout(
    "mau", schemas.MAU, key=("event_month",), partitions=(EVENT_YEAR_FROM_MONTH,)
)
USER_DAYS = Layout(
    "user_days",
    StructType(
        [
            schemas.EVENT_DATE,
            schemas.USER_ID,
            *schemas.timestamp_fields("first_loaded_at"),
        ]
    ),
    key=schemas.USER_DAY_KEY,
    partitions=(EVENT_MONTH_FROM_DATE,),
    cluster_by=("event_date",),
)

STAGING = Layout(
    "staged_events",
    StructType([*_RAW_RECORD_FIELDS, _INTAKE_FIELD]),
    key=("path", "version", "position"),
    partitions=(BATCH_MONTH, BATCH_DATE),
    cluster_by=("batch_start",),
)
INGESTED_FILES = Layout(
    "ingested_files",
    StructType(
        [
            *_FILE_FIELDS,
            schemas.BATCH_START,
            required("status", StringType()),
            _INTAKE_FIELD,
        ]
    ),
    key=("path", "version"),
    partitions=(BATCH_MONTH,),
)
QUARANTINED_FILES = Layout(
    "quarantined_files",
    StructType(
        [*_FILE_FIELDS, schemas.BATCH_START, REASON, required("content", StringType())]
    ),
    key=("path", "version"),
    partitions=(BATCH_MONTH,),
)
REJECTED_RECORDS = Layout(
    "rejected_records",
    StructType([REASON, *_RAW_RECORD_FIELDS]),
    key=STAGING.key,
    partitions=(BATCH_MONTH,),
)
REJECTED_ROWS = Layout(
    "rejected_rows",
    StructType(
        [
            REASON,
            *schemas.STAGED_EVENT,
            *_RAW_VALUE_FIELDS,
            optional("csv_record", StringType()),
        ]
    ),
    partitions=(BATCH_DATE,),
)


class Warehouse:
    """The tables under ``root``. The constructor performs no I/O.

    ``id_rule`` maps a raw record's ID to a user ID. The first rule used is persisted and cannot be changed.
    """

    def __init__(self, spark: SparkSession, root: str, id_rule: IdRule = short_user_id):
        self.spark = spark
        self.root = root
        self._id_rule = id_rule
        self.events = VersionedTable(spark, root, EVENTS)
        self.dau = self.table(DAU)
        self.mau = self.table(MAU)
        self.user_days = self.table(USER_DAYS)
        self.staging = self.table(STAGING)
        self.ingested_files = self.table(INGESTED_FILES)
        self.quarantined_files = self.table(QUARANTINED_FILES)
        self.rejected_records = self.table(REJECTED_RECORDS)
        self.rejected_rows = self.table(REJECTED_ROWS)
        self.run_log = RunLog(spark, f"{root}/run_log")
        self.csv_folder = f"{root}/staged_csv"

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch warehouse that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse").uri)

    @classmethod
    def from_extract(
        cls, spark: SparkSession, data_dir: str, *table_names: str
    ) -> Warehouse:
        """Create a scratch warehouse with copies of an extract's event and metric tables, or only ``table_names``."""
        warehouse = cls.in_scratch(spark)
        targets = {
            "event_data": warehouse.events,
            "dau_stored": warehouse.dau,
            "mau_stored": warehouse.mau,
        }
        copy_tasks = [
            partial(targets[name].create, read_extract(spark, data_dir, name))
            for name in table_names or targets
        ]
        concurrently(spark, *copy_tasks)
        return warehouse

    @cached_property
    def user_id(self) -> IdRule:
        """The ID mapping rule. Raises ``ValueError`` if another was used before, which would double-count users."""
        state_store = self.note("id_rule")
        rule_name = self._id_rule.__name__
        if (stored_name := state_store.read(rule_name)) != rule_name:
            raise ValueError(
                f"the users in {self.root} come from the rule {stored_name}, not {rule_name}"
            )
        state_store.write(rule_name)
        return self._id_rule

    def note(self, name: str) -> Note:
        """Return the JSON state store with the given name."""
        return Note(Location(self.spark, f"{self.root}/notes/{name}"))

    def table(self, spec: Layout) -> Table:
        """Return the table defined by ``spec`` in this warehouse."""
        return Table(self.spark, self.root, spec)

    def create(self) -> None:
        """Create the event and metric tables if they don't exist.

        Metric tables are seeded with a sentinel row, because their guard condition can only pass
        if there is a stored timestamp to compare the run time against.
        """
        seed_tasks = [
            partial(
                table.create,
                local_frame(self.spark, [SENTINEL_ROW], table.layout.schema),
            )
            for table in (self.dau, self.mau)
        ]
        concurrently(self.spark, self.events.create, *seed_tasks)

    def metrics(self) -> DataFrame:
        """Return the union of the stored DAU and MAU tables."""
        return union_metrics(self.dau.rows(), self.mau.rows())


def union_metrics(dau_df: DataFrame, mau_df: DataFrame) -> DataFrame:
    """Union daily and monthly metrics, returning ``grain``, ``period`` and their remaining columns."""
    daily_df = dau_df.select(F.lit("day").alias("grain"), "*").withColumnRenamed(
        "event_date", "period"
    )
    monthly_df = mau_df.select(F.lit("month").alias("grain"), "*").withColumnRenamed(
        "event_month", "period"
    )
    return daily_df.unionByName(monthly_df)


def is_sentinel(period_col: str) -> Column:
    """Return a predicate that matches a metric table's sentinel row."""
    return F.col(period_col).eqNullSafe(SENTINEL_DAY) & F.col("cnt").eqNullSafe(0)
