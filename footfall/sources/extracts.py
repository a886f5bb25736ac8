"""Extract readers. An extract is a folder with one Parquet dataset, ``<table>.parquet``, per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.functions.times import day_of, month_of

EXTRACT_SCHEMAS = {
    "pull_files": schemas.PULL_FILE,
    "late_files": schemas.LATE_FILE,
    "staged_files": schemas.STAGED_FILE,
    "staged_events": schemas.STAGED_EVENT,
    "event_data": schemas.EVENT,
    "dau_stored": schemas.DAU,
    "mau_stored": schemas.MAU,
}


def get_extract_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` within an extract folder."""
    return f"{data_dir}/{table}.parquet"


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an extract table with its declared schema to avoid schema inference from Parquet footers."""
    return spark.read.schema(EXTRACT_SCHEMAS[table]).parquet(
        get_extract_path(data_dir, table)
    )


def with_periods(df: DataFrame) -> DataFrame:
    """Add ``event_month`` and ``event_date``, derived from ``event_time``."""
    return df.withColumns(
        {"event_month": month_of("event_time"), "event_date": day_of("event_time")}
    )


def with_batch_date(df: DataFrame) -> DataFrame:
    """Add ``batch_date``, derived from ``batch_start``."""
    return df.withColumn("batch_date", day_of("batch_start"))


def to_event_frame(df: DataFrame) -> DataFrame:
    """Add the date columns that reports expect, matching the schema of ``Warehouse.events.read()``."""
    return with_periods(df).withColumn("load_date", day_of("dl_updated_at"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an extract's event table."""
    return to_event_frame(read_extract(spark, data_dir, "event_data"))


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an extract's staged events, which are typed but not yet loaded."""
    return with_batch_date(read_extract(spark, data_dir, "staged_events"))


def read_stored_metrics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read an extract's stored DAU and MAU tables."""
    return read_extract(spark, data_dir, "dau_stored"), read_extract(
        spark, data_dir, "mau_stored"
    )
