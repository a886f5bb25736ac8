"""Parse pull file content into typed, cleaned records.

A file is valid only if it is strict JSON containing one object or an array of only objects; any other
file is skipped entirely. Keys are normalized by removing ``$``, and if that leaves duplicate keys in
a record, the last one wins. Keys outside the declared schema are dropped.

There is no schema inference: ``RAW_KEY_TO_COLUMN`` declares the keys to read and ``schemas.CLEAN_RECORD``
their types. Files are read as whole text because Spark's JSON source accepts a file whose content was
written twice back to back, and can't tell which variant of a key came last.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import json_text
from footfall.functions.geo import parse_coordinate
from footfall.functions.ids import IdRule, short_user_id
from footfall.functions.keys import has_key, missing_key_reason
from footfall.functions.times import start_of_hour, parse_iso_timestamp
from footfall.schemas import RECORD_COLUMNS
from footfall.sources.extracts import get_extract_path
from footfall.sources.pull_files import pull_time, read_pull_files, with_version

STATUS_OK = "ok"
STATUS_IGNORED = "ignored"

# Maps each declared raw key (without `$`) to the column that stores its value as a string.
RAW_KEY_TO_COLUMN = {
    "distinct_id": "raw_id",
    "previous_id": "previous_id",
    "timestamp": "raw_timestamp",
    **{
        name: name
        for name in RECORD_COLUMNS
        if name not in ("distinct_id", "event_time", "file")
    },
}

_FILE_COLUMNS = ("path", "version", "batch_start", "status", "skipped_content")

# Values that lose information when parsed as strings: a string-typed `elements`, under any variant of its key,
# and numbers that the parser reformats (all but plain integers). Coordinates short enough to round-trip
# are excluded, so few files match and need a second parse.
_REFORMATTED_NUMBER_PATTERN = r"\s*+(?:-0|-?\d++[.eE])"
_SHORT_COORDINATE_PATTERN = (
    r'(?<=geoip_latitude":|geoip_longitude":)\s*+-?\d{1,3}+\.\d{1,12}+[\s,}]'
)
_LOSSY_VALUE_PATTERNS = (
    r'elements"\s*:\s*"',
    rf"[:,\[$](?:(?={_REFORMATTED_NUMBER_PATTERN})(?<!\d:)(?!{_SHORT_COORDINATE_PATTERN})|(?<=\w\$))",
)


def classify_files(files_df: DataFrame) -> DataFrame:
    """Add ``batch_start``, the parsed ``objects`` and a ``status`` to each file.

    The status is 'ignored' (not a pull file path), 'invalid_json', 'wrong_shape' or 'ok'.
    Only 'ok' files have ``objects``, and only malformed files have ``skipped_content``.
    """
    content = F.col("content")
    is_pull_file = F.col("batch_start").isNotNull()
    status = (
        F.when(~is_pull_file, STATUS_IGNORED)
        .when(F.col("objects").isNotNull(), STATUS_OK)
        .when(json_text.is_strict_json(content), "wrong_shape")
        .otherwise("invalid_json")
    )
    return (
        with_version(files_df)
        .withColumn("batch_start", start_of_hour(pull_time()))
        .withColumn("objects", F.when(is_pull_file, json_text.parse_objects(content)))
        .withColumn("status", status)
        .withColumn(
            "skipped_content", F.when(is_pull_file & F.col("objects").isNull(), content)
        )
    )


def _explode_records(files_df: DataFrame) -> DataFrame:
    """Explode files into records: the file columns, ``position``, ``keys`` (without ``$``), ``values`` and ``marked``.

    The arrays are reversed so that a lookup finds the last occurrence of a duplicate key.
    """
    content = F.col("content")
    is_lossy = reduce(or_, map(content.rlike, _LOSSY_VALUE_PATTERNS))
    parsed_df = (
        classify_files(files_df)
        .withColumn(
            "marked_text",
            F.when(
                (F.col("status") == STATUS_OK) & is_lossy,
                json_text.mark_scalars(content),
            ),
        )
        .withColumn(
            "marked",
            F.coalesce(json_text.parse_objects(F.col("marked_text")), F.array()),
        )
    )
    records_df = parsed_df.selectExpr(
        *_FILE_COLUMNS,
        "posexplode_outer(arrays_zip(objects, marked)) AS (index, record)",
    )
    return records_df.selectExpr(
        *_FILE_COLUMNS,
        "index + 1 AS position",
        "transform(reverse(map_keys(record.objects)), key -> replace(key, '$')) AS keys",
        "reverse(map_values(record.objects)) AS values",
        "reverse(map_values(record.marked)) AS marked",
    )


def parse_files(files_df: DataFrame, id_rule: IdRule = short_user_id) -> DataFrame:
    """Parse pull files into one row per record. A file with no records yields one row with a null ``position``.

    This lets a job stage, quarantine and log files from a single parse. In addition to the cleaned columns,
    each row has ``path``, ``position``, ``batch_start``, the file's ``version``, ``status`` and ``skipped_content``,
    and the original ``raw_id``, ``raw_timestamp`` and ``previous_id``.
    """
    values = F.coalesce(F.transform("marked", json_text.as_written), "values")
    records_df = _explode_records(files_df).withColumn("values", values)
    raw_fields_df = records_df.selectExpr(
        *_FILE_COLUMNS,
        "position",
        "get(marked, array_position(keys, 'elements') - 1) AS marked_elements",
        *[
            f"get(values, array_position(keys, '{key}') - 1) AS {column}"
            for key, column in RAW_KEY_TO_COLUMN.items()
        ],
    )
    elements = F.col("elements")
    is_json_string = json_text.json_type_of(F.col("marked_elements")) == "string"
    return raw_fields_df.withColumns(
        {
            "distinct_id": id_rule(F.col("raw_id")),
            "event_time": parse_iso_timestamp(F.col("raw_timestamp")),
            "file": F.substring_index("path", "/", -1),
            "elements": F.when(
                is_json_string, json_text.to_json_string(elements)
            ).otherwise(elements),
            "geoip_latitude": parse_coordinate(F.col("geoip_latitude")),
            "geoip_longitude": parse_coordinate(F.col("geoip_longitude")),
        }
    ).drop("marked_elements")


def select_records(parsed_df: DataFrame) -> DataFrame:
    """Select the records from ``parse_files`` output, dropping the placeholder rows for files with no records."""
    return parsed_df.filter(F.col("position").isNotNull()).drop(
        "status", "skipped_content"
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the records missing a user ID or event time, with a rejection ``reason``."""
    return records_df.filter(~has_key()).withColumn("reason", missing_key_reason())


def get_file_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return one row per pull file in ``parse_files`` output: path, version, batch_start, status."""
    first_rows_df = parsed_df.filter("position IS NULL OR position = 1")
    return first_rows_df.filter(F.col("status") != STATUS_IGNORED).select(
        "path", "version", "batch_start", "status"
    )


def get_skipped_files(files_df: DataFrame) -> DataFrame:
    """Return the malformed pull files from classified or parsed files: path, version, batch_start, reason, content."""
    malformed_df = files_df.filter(F.col("skipped_content").isNotNull())
    return malformed_df.selectExpr(
        "path",
        "version",
        "batch_start",
        "status AS reason",
        "skipped_content AS content",
    )


def parse_records(files_df: DataFrame) -> DataFrame:
    """Parse all valid pull files into cleaned records, without deduplicating."""
    return select_records(parse_files(files_df))


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an extract's raw pull files."""
    return read_pull_files(spark, get_extract_path(data_dir, "pull_files"))


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an extract's raw pull files as cleaned records."""
    return parse_records(read_raw_files(spark, data_dir))


def run_raw_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an extract's typed, cleaned records with their source file, position, original ID and element count."""
    element_count = F.json_array_length("elements").alias("element_count")
    return read_raw_records(spark, data_dir).select(
        "path", "position", "raw_id", *RECORD_COLUMNS, element_count
    )
