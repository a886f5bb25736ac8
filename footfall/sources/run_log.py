"""Track the progress of each run of the daily job."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from enum import StrEnum

from pyspark.sql import SparkSession

from footfall.functions.times import DAY, midnight
from footfall.sources.filesystem import Location


@dataclass(frozen=True, order=True)
class Run:
    """A run of the daily job: the batch day it loads and the UTC timestamp it writes to rows."""

    batch_day: date
    run_time: datetime

    @classmethod
    def scheduled(cls, batch_day: date) -> Run:
        """Return the run scheduled for midnight at the end of ``batch_day``."""
        return cls(batch_day, midnight(batch_day + DAY))

    @property
    def sees_whole_day(self) -> bool:
        """Whether the batch day had ended by the run time."""
        return self.run_time.date() > self.batch_day


class Step(StrEnum):
    """The last step that a run has completed."""

    STARTED = "started"
    MERGED = "merged"
    FINISHED = "finished"


class RunLog:
    """An append-only log in ``folder``. Each numbered, immutable file records one step for one or more runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def record(
        self, runs: Iterable[Run], step: Step, marks: Mapping[date, int] | None = None
    ) -> None:
        """Record that ``runs`` completed ``step``. For a merge, ``marks`` holds each day's pre-merge progress marker."""
        suffixes = {day: f" {mark}" for day, mark in (marks or {}).items()}
        lines = [
            f"{run.batch_day} {run.run_time.isoformat()} {step}{suffixes.get(run.batch_day, '')}\n"
            for run in runs
        ]
        if lines:
            log_dir = Location(self._spark, self._folder)
            (log_dir / f"{log_dir.count('*.log'):08d}.log").write_text("".join(lines))

    def read(self) -> dict[Run, Step]:
        """Return the latest step of every logged run."""
        return {run: step for run, step, _ in self._lines()}

    def consumed(self) -> dict[date, int]:
        """Return the feed's progress marker for each merged batch day, as captured before its latest merge."""
        return {run.batch_day: int(mark[0]) for run, _, mark in self._lines() if mark}

    def _lines(self) -> Iterator[tuple[Run, Step, list[str]]]:
        """Yield parsed log entries, skipping lines truncated by an interrupted write."""
        for log_file in Location(self._spark, self._folder).find("*.log"):
            *complete_lines, _ = log_file.read_text().split("\n")
            for batch_day, run_time, step, *mark in map(str.split, complete_lines):
                yield Run(
                    date.fromisoformat(batch_day), datetime.fromisoformat(run_time)
                ), Step(step), mark
