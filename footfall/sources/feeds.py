"""Sources of staged rows for the daily job. Each warehouse is loaded from a single feed."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import is_in_dates
from footfall.scratch import materialize
from footfall.sources.extracts import with_batch_date
from footfall.sources.raw_records import STATUS_OK
from footfall.sources.staged_csv import parse_staged_files, read_batch_files
from footfall.sources.warehouse import Warehouse


class Feed(Protocol):
    """A source of staged rows, read by batch date."""

    def marks(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> dict[date, int]:
        """Return a watermark for each non-empty batch date in the range. It changes when more data is staged."""

    def rows(self, batch_dates: Collection[date]) -> DataFrame:
        """Return the rows for ``batch_dates``, with event columns, ``batch_start`` and ``batch_date``.

        The result is cheap to re-read. If it has an ``intake`` column, the rows staged since a given
        watermark for their batch date are those whose intake exceeds that watermark.
        """


def _get_watermarks(
    df: DataFrame, watermark_expr: Column, first_day: date, last_day: date
) -> dict[date, int]:
    in_range = df.filter(f"batch_date BETWEEN DATE '{first_day}' AND DATE '{last_day}'")
    return dict(sorted(in_range.groupBy("batch_date").agg(watermark_expr).collect()))


@dataclass(frozen=True)
class TableFeed:
    """A feed backed by a DataFrame of typed rows. A batch date's watermark is its row count."""

    staged: DataFrame

    def marks(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> dict[date, int]:
        return _get_watermarks(self.staged, F.count("*"), first_day, last_day)

    def rows(self, batch_dates: Collection[date]) -> DataFrame:
        return self.staged.filter(is_in_dates("batch_date", batch_dates))


@dataclass(frozen=True)
class StagingFeed:
    """A feed backed by the warehouse staging table. A date's watermark is its max ``intake`` in the ingestion log."""

    warehouse: Warehouse

    def marks(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> dict[date, int]:
        month_filter = f"batch_month BETWEEN DATE '{first_day.replace(day=1)}' AND DATE '{last_day}'"
        valid_files = (
            self.warehouse.ingested_files.read()
            .filter(month_filter)
            .filter(F.col("status") == STATUS_OK)
        )
        return _get_watermarks(
            with_batch_date(valid_files), F.max("intake"), first_day, last_day
        )

    def rows(self, batch_dates: Collection[date]) -> DataFrame:
        return self.warehouse.staging.read_days(batch_dates)


@dataclass(frozen=True)
class CsvFeed:
    """A feed backed by CSV batch files. A batch date's watermark is its total size in bytes.

    Only the requested dates are parsed, and the result is materialized to avoid reparsing.
    """

    spark: SparkSession
    location: str

    def marks(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> dict[date, int]:
        files = read_batch_files(
            self.spark, self.location, [first_day] if first_day == last_day else None
        )
        return _get_watermarks(
            with_batch_date(files), F.sum("bytes"), first_day, last_day
        )

    def rows(self, batch_dates: Collection[date]) -> DataFrame:
        files = read_batch_files(self.spark, self.location, batch_dates)
        return with_batch_date(materialize(parse_staged_files(files), "batches"))
