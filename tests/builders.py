"""Builders for small, synthetic test inputs."""

import csv
import io
import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from footfall import schemas
from footfall.functions.times import DAY, midnight
from footfall.sources.extracts import (
    EXTRACT_SCHEMAS,
    to_event_frame,
    get_extract_path,
    with_batch_date,
    with_periods,
)

TimestampLike = str | datetime


def to_datetime(value: TimestampLike | None) -> datetime | None:
    """Parse an ISO string into a datetime. Datetimes and None are returned unchanged."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def event(
    user: int,
    time: TimestampLike,
    name: str | None = "tap",
    loaded: TimestampLike | None = None,
    **extra_fields,
) -> dict:
    """Build a stored event row. The load timestamp defaults to the midnight after the event."""
    load_time = to_datetime(loaded) or midnight(to_datetime(time).date() + DAY)
    return {
        "distinct_id": user,
        "event_time": to_datetime(time),
        "event": name,
        "dl_updated_at": load_time,
        **extra_fields,
    }


def staged_row(
    user: int | None,
    time: TimestampLike | None,
    batch_time: TimestampLike,
    name: str | None = "tap",
    **extra_fields,
) -> dict:
    """Build a typed staged row for the hourly batch that starts at ``batch_time``."""
    return {
        "batch_start": to_datetime(batch_time),
        "distinct_id": user,
        "event_time": to_datetime(time),
        "event": name,
        **extra_fields,
    }


def record(user: object, time: object, **extra_fields) -> dict:
    """Build a raw event record."""
    return {"distinct_id": user, "timestamp": time, "event": "tap", **extra_fields}


def pull_path(pulled_at: TimestampLike) -> str:
    """Return the relative path of the pull file for ``pulled_at``."""
    return f"{to_datetime(pulled_at):%Y-%m-%d/%Y%m%d-%H%M%S}.json"


def write_pull(
    root: Path, pulled_at: TimestampLike, content: str | list | dict
) -> None:
    """Write a pull file to its date directory. Non-string content is serialized as JSON."""
    path = root / pull_path(pulled_at)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        (content if isinstance(content, str) else json.dumps(content)).encode()
    )


def to_csv_text(rows: Iterable[Sequence], **csv_options) -> str:
    """Serialize rows as CSV, quoting every field by default."""
    buffer = io.StringIO()
    csv.writer(buffer, **{"quoting": csv.QUOTE_ALL, **csv_options}).writerows(rows)
    return buffer.getvalue()


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame from rows, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema.toNullable())


def make_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build an events DataFrame with the schema that reports expect."""
    return to_event_frame(make_df(spark, rows, schemas.EVENT))


def make_staged_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a staged events DataFrame with the schema that load and streaming jobs expect."""
    return with_periods(with_batch_date(make_df(spark, rows, schemas.STAGED_EVENT)))


def write_extract(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write an extract with the given rows. Omitted tables are written empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            get_extract_path(str(output_dir), name),
        )
    return str(output_dir)


def list_data_files(table_path: str) -> set[str]:
    """Return the paths of a table's Parquet files, relative to the table directory."""
    files = [
        path.relative_to(table_path) for path in Path(table_path).rglob("*.parquet")
    ]
    return {str(file) for file in files if not str(file).startswith(".")}
