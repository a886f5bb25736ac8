"""Schemas of the data exchanged between jobs.

All timestamps are ``timestamp_ntz`` values in UTC, so results don't depend on the session time zone.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def required(name: str, data_type: DataType) -> StructField:
    """Return a non-nullable field. Stored tables enforce the NOT NULL constraint."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Return a nullable field."""
    return StructField(name, data_type, nullable=True)


def count_fields(*names: str) -> list[StructField]:
    """Return non-nullable long fields for counts."""
    return [required(name, LongType()) for name in names]


def timestamp_fields(*names: str) -> list[StructField]:
    """Return non-nullable UTC timestamp fields."""
    return [required(name, TimestampNTZType()) for name in names]


EVENT_KEY = ("distinct_id", "event_time")
USER_DAY_KEY = ("event_date", "distinct_id")

CLEAN_RECORD = StructType(
    [
        optional("distinct_id", LongType()),
        optional("elements", StringType()),
        optional("event", StringType()),
        optional("event_time", TimestampNTZType()),
        optional("file", StringType()),
        optional("geoip_city_name", StringType()),
        optional("geoip_continent_code", StringType()),
        optional("geoip_continent_name", StringType()),
        optional("geoip_country_code", StringType()),
        optional("geoip_country_name", StringType()),
        optional("geoip_latitude", DoubleType()),
        optional("geoip_longitude", DoubleType()),
        optional("geoip_subdivision_1_code", StringType()),
        optional("geoip_subdivision_1_name", StringType()),
        optional("geoip_time_zone", StringType()),
        optional("uuid", StringType()),
    ]
)
RECORD_COLUMNS = tuple(CLEAN_RECORD.names)

USER_ID = required("distinct_id", LongType())
EVENT_TIME = required("event_time", TimestampNTZType())
EVENT_DATE = required("event_date", DateType())
EVENT_MONTH = required("event_month", DateType())
USER_COUNT = optional("cnt", LongType())
LOAD_TIMESTAMP = required("dl_updated_at", TimestampNTZType())
BATCH_START = required("batch_start", TimestampNTZType())

EVENT = StructType(
    [
        required(field.name, field.dataType) if field.name in EVENT_KEY else field
        for field in CLEAN_RECORD
    ]
    + [LOAD_TIMESTAMP]
)
STAGED_EVENT = StructType([BATCH_START, *CLEAN_RECORD])

DAU = StructType([EVENT_DATE, USER_COUNT, LOAD_TIMESTAMP])
MAU = StructType([EVENT_MONTH, USER_COUNT, LOAD_TIMESTAMP])

PULL_FILE = StructType(
    [required("path", StringType()), required("content", StringType())]
)
LATE_FILE = StructType(
    [PULL_FILE["path"], *timestamp_fields("arrived_at"), PULL_FILE["content"]]
)
STAGED_FILE = StructType(
    [required("file_name", StringType()), required("content", StringType())]
)
