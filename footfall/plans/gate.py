"""Opt-in data quality checks that can abort a load before bad rows or counts are published."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from footfall.actions import local_frame
from footfall.audits.quality import MAX_LOAD_AGE, Check, check_table, holds
from footfall.functions.keys import has_key
from footfall.functions.times import in_utc, timestamp_literal
from footfall.schemas import count_fields, timestamp_fields, required
from footfall.sources.tables import Layout
from footfall.sources.warehouse import Warehouse, is_sentinel, union_metrics

CHECKS = ("keys", "freshness", "counts")
_STRING_FIELDS = [
    required(name, StringType()) for name in ("table_name", "check_name", "status")
]
CHECK_RESULTS = Layout(
    "check_results",
    StructType(
        [
            *count_fields("attempt"),
            *timestamp_fields("run_time"),
            *_STRING_FIELDS,
            *count_fields("checked_rows", "failed_rows"),
        ]
    ),
)

_log = logging.getLogger(__name__)


class CheckFailed(Exception):
    """Raised when a check with severity 'error' fails. Nothing downstream of the check has been written."""

    def __init__(self, check_name: str, failure_count: int):
        super().__init__(
            f"the check '{check_name}' failed with {failure_count} failures"
        )
        self.check = check_name


@dataclass
class Gate:
    """Data quality checks for one job attempt. Severity defaults to 'error' unless ``severities`` sets it to 'warn'.

    Every result is appended to the warehouse's ``check_results`` with the attempt number before any error is raised.
    """

    warehouse: Warehouse
    severities: Mapping[str, str] = field(default_factory=dict)
    max_age: timedelta = MAX_LOAD_AGE

    def __post_init__(self) -> None:
        if self.severities.keys() - CHECKS or set(self.severities.values()) - {
            "error",
            "warn",
        }:
            raise ValueError(
                f"the checks are {', '.join(CHECKS)}, each with the severity error or warn"
            )
        self._results = self.warehouse.table(CHECK_RESULTS)
        self.attempt = 1 + (self._results.read().agg(F.max("attempt")).first()[0] or 0)

    def check_keys(self, staged: DataFrame, run_time: datetime) -> None:
        """Check that every staged row has a user ID and event time. On a warning, the load rejects the failing rows."""
        self._apply(holds("keys", has_key()), "staged_events", staged, run_time)

    def check_freshness(self, run_time: datetime) -> None:
        """Check that at least one event was loaded no more than ``max_age`` before the run."""
        events = self.warehouse.events
        cutoff = in_utc(run_time) - self.max_age
        is_stale = F.count_if(F.col("dl_updated_at") >= timestamp_literal(cutoff)) == 0
        recent_events = events.read_days(events.days_loaded_since(cutoff.date()))
        self._apply(
            Check("freshness", is_stale.cast("bigint")),
            "event_data",
            recent_events,
            run_time,
        )

    def check_counts(self, dau: DataFrame, mau: DataFrame, run_time: datetime) -> None:
        """Check that every count in the metric tables to be published is at least 1. Nulls and sentinel rows pass."""
        check = holds("counts", (F.col("cnt") >= 1) | is_sentinel("period"))
        self._apply(check, "metrics", union_metrics(dau, mau), run_time)

    def _apply(
        self, check: Check, table_name: str, df: DataFrame, run_time: datetime
    ) -> None:
        configured_check = Check(
            check.name, check.failures, self.severities.get(check.name, "error")
        )
        result = check_table(table_name, df, [configured_check]).first()
        values = {
            "attempt": self.attempt,
            "run_time": in_utc(run_time),
            **result.asDict(),
        }
        schema = CHECK_RESULTS.schema
        self._results.append(
            local_frame(
                self.warehouse.spark, [[values[name] for name in schema.names]], schema
            )
        )
        if result.status == "error":
            raise CheckFailed(check.name, result.failed_rows)
        if result.status == "warn":
            _log.warning(
                "the check '%s' has %d failures", check.name, result.failed_rows
            )
