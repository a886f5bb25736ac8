"""Staged CSV batches: the interchange format between the hourly ingest and the daily load.

A batch is named ``output_<start>_<end>...csv`` after the bounds of its hour. Columns vary between
feeds, so each file is parsed using its own header. A batch *location* is either a directory or an
archive that stores one file per row.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.actions import local_frame
from footfall.functions.csv_text import split_fields, split_records
from footfall.functions.geo import parse_coordinate
from footfall.functions.ids import parse_numeric_user_id
from footfall.functions.times import (
    in_utc,
    parse_compact_timestamp,
    parse_iso_timestamp,
)
from footfall.schemas import RECORD_COLUMNS
from footfall.sources.archives import is_archive, read_archive
from footfall.sources.extracts import get_extract_path
from footfall.sources.filesystem import Location, build_glob_pattern

# Each file is parsed as a single value, so the writer limits files to a few tens of megabytes.
RECORDS_PER_FILE = 100_000

_BATCH_NAME_PATTERN = r"(?s)^output_(\d{14})_.*\.csv\z"
_BATCH_DAY_PATTERN = r"(?s)^output_(\d{8}).*\.csv\z"


def format_batch_name(start: datetime, end: datetime) -> str:
    """Return the batch name for the pulls between ``start`` and ``end``."""
    return f"output_{in_utc(start):%Y%m%d%H%M%S}_{in_utc(end):%Y%m%d%H%M%S}.csv"


def write_batch(records_df: DataFrame, output_dir: str, batch_name: str) -> None:
    """Write cleaned records as a CSV batch, overwriting any existing batch with the same name.

    The batch is a directory of part files, each with a header of sorted column names and every value quoted.
    Nulls and empty strings are both written as empty fields.
    """
    normalized_df = records_df.withColumn("elements", F.nullif("elements", F.lit('""')))
    writer = normalized_df.select(*sorted(RECORD_COLUMNS)).write.options(
        header=True,
        quoteAll=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        maxRecordsPerFile=RECORDS_PER_FILE,
    )
    writer.csv(f"{output_dir}/{batch_name}", mode="overwrite")


def read_staged_files(
    spark: SparkSession, location: str, prefixes: Sequence[str] = ("output_",)
) -> DataFrame:
    """Read the files whose names start with one of ``prefixes``: file_name, content, bytes, batch_start.

    ``batch_start`` is null if it can't be parsed from the file name.
    """
    size_bytes = F.octet_length("content").cast("bigint")
    if is_archive(location):
        files_df = read_archive(
            spark, location, schemas.STAGED_FILE, prefixes
        ).withColumn("bytes", size_bytes)
    elif paths := Location(spark, location).glob(f"{build_glob_pattern(prefixes)}*"):
        name = F.regexp_extract(
            "_metadata.file_path", r"/(output_[^/]*)(?:/part-[^/]*)?\z", 1
        )
        binary_df = spark.read.format("binaryFile").load(paths)
        files_df = binary_df.select(
            name.alias("file_name"),
            F.col("content").cast("string"),
            F.col("length").alias("bytes"),
        )
    else:
        files_df = local_frame(spark, [], schemas.STAGED_FILE).withColumn(
            "bytes", size_bytes
        )
    return files_df.withColumn(
        "batch_start",
        parse_compact_timestamp(F.regexp_extract("file_name", _BATCH_NAME_PATTERN, 1)),
    )


def read_batch_files(
    spark: SparkSession, location: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read all batch files, or only those of batches that start on ``days``.

    A file whose name has a date but no time is assigned to that day's first batch.
    """
    prefixes = ["output_"] if days is None else [f"output_{day:%Y%m%d}" for day in days]
    day_start = parse_compact_timestamp(
        F.concat(F.regexp_extract("file_name", _BATCH_DAY_PATTERN, 1), F.lit("000000"))
    )
    return read_staged_files(spark, location, prefixes).withColumn(
        "batch_start", F.coalesce("batch_start", day_start)
    )


def parse_staged_files(files_df: DataFrame) -> DataFrame:
    """Parse files into one typed row per record: file_name, batch_start, the event columns, csv_record and reason.

    Columns are matched by name. Missing columns, empty fields and unparseable numbers and timestamps are null.
    A record whose field count differs from its header's gets null event columns and the reason 'field_count'.
    """
    split_df = files_df.filter(F.col("batch_start").isNotNull()).withColumn(
        "records", split_records(F.col("content"))
    )
    with_header_df = split_df.withColumn("header", split_fields(F.get("records", 0)))
    column_indexes_sql = ", ".join(
        f"array_position(header, '{name}') - 1" for name in RECORD_COLUMNS
    )
    records_df = with_header_df.withColumn(
        "places", F.expr(f"array({column_indexes_sql})")
    ).selectExpr(
        "file_name",
        "batch_start",
        "places",
        "size(header) AS width",
        "explode(slice(records, 2, size(records))) AS csv_record",
    )
    fields_df = records_df.withColumn(
        "fields", split_fields(F.col("csv_record"))
    ).selectExpr(
        "file_name",
        "batch_start",
        *[
            f"IF(size(fields) = width, get(fields, places[{index}]), NULL) AS {name}"
            for index, name in enumerate(RECORD_COLUMNS)
        ],
        "csv_record",
        "IF(size(fields) = width, NULL, 'field_count') AS reason",
    )
    return fields_df.withColumns(
        {
            "distinct_id": parse_numeric_user_id(F.col("distinct_id")),
            "event_time": parse_iso_timestamp(F.col("event_time")),
            "geoip_latitude": parse_coordinate(F.col("geoip_latitude")),
            "geoip_longitude": parse_coordinate(F.col("geoip_longitude")),
        }
    )


def parse_well_formed_rows(files_df: DataFrame) -> DataFrame:
    """Parse staged files into typed rows, dropping records whose field count doesn't match the header."""
    return (
        parse_staged_files(files_df)
        .filter(F.col("reason").isNull())
        .drop("csv_record", "reason")
    )


def run_staged_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all of an extract's staged CSV batches into one typed DataFrame."""
    return parse_well_formed_rows(
        read_staged_files(spark, get_extract_path(data_dir, "staged_files"))
    )
