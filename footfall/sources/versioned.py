"""A day-partitioned Parquet table with atomic commits.

A write adds data files and then commits a *version*, a small JSON manifest that identifies the active files.
Readers use the latest version, so they never see an interrupted write, and a running reader keeps its
snapshot while later versions are committed. Superseded files remain until their partition is rewritten.
If the table has no version yet, all files are active, and the first writer commits them as the initial version.
"""

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.filesystem import Location, Note
from footfall.sources.tables import Table

Days = Collection[date | str]


@dataclass(frozen=True)
class _VersionManifest:
    """Per-day metadata, bounded in size by the number of days. File names are stored in per-version listings.

    ``changed_in`` maps each day to the version that last changed it, and ``newest_load`` to an upper bound
    on its load dates. ``swapping`` lists the days whose partition directories are being replaced.
    """

    number: int = 0
    changed_in: dict[str, int] = field(default_factory=dict)
    newest_load: dict[str, str] = field(default_factory=dict)
    swapping: list[str] = field(default_factory=list)


class VersionedTable(Table):
    """A day-partitioned table with a ``load_date`` column. Other tools must use ``read``, not scan its directory."""

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        return self._newest().number

    def days_changed_since(self, version: int) -> list[str]:
        """Return the days whose files changed after ``version``."""
        return sorted(
            day
            for day, changed_version in self._newest().changed_in.items()
            if changed_version > version
        )

    def days_loaded_since(self, load_date: date | str) -> list[str]:
        """Return the days that may contain rows loaded on or after ``load_date``."""
        return sorted(
            day
            for day, max_load in self._newest().newest_load.items()
            if max_load >= str(load_date)
        )

    def files(self, days: Days | None = None) -> dict[str, list[str]]:
        """Return the active file names by day, optionally limited to ``days``."""
        manifest = self._newest()
        if not manifest.number:
            return {
                day: sorted(names) for day, names in self.stored_files(days).items()
            }
        changed_in = manifest.changed_in
        selected_days = (
            changed_in.keys() if days is None else changed_in.keys() & map(str, days)
        )
        listings = {
            n: json.loads(self._listing(n).read_text())
            for n in {changed_in[day] for day in selected_days}
        }
        return {day: listings[changed_in[day]][day] for day in sorted(selected_days)}

    def stored_files(
        self, days: Days | None, under: Location | None = None
    ) -> dict[str, set[str]]:
        """List all file names in the partitions for ``days``, including superseded and uncommitted files."""
        files_by_day = defaultdict(set)
        all_days_glob = "/".join(
            f"{column}=*" for column in self.layout.partition_columns
        )
        for uri in (under or self.folder).glob(
            f"{all_days_glob if days is None else self._folders_of(days)}/*.parquet"
        ):
            day, name = re.search("=([^/]+)/([^/]+)$", uri).groups()
            files_by_day[day].add(name)
        return files_by_day

    def read_files(self, files: Mapping[str, Iterable[str]]) -> DataFrame:
        """Read ``files``, a mapping from day to file names."""
        return self._scan(
            [
                f"{self.path}/{self._folder_of(day)}/{name}"
                for day in files
                for name in files[day]
            ]
        )

    def read(self) -> DataFrame:
        return self.read_files(self.files())

    def read_partitions_of(self, days: Days) -> DataFrame:
        return self.read_files(self.files(days))

    def extent_of(self, df: DataFrame) -> dict[str, tuple[int, str]]:
        """Return the row count and latest load date for each day in ``df``."""
        by_day = self.conform(df).groupBy(
            F.col(self.layout.partition_columns[-1]).cast("string")
        )
        day_stats = by_day.agg(
            F.count("*"), F.max("load_date").cast("string")
        ).collect()
        return {str(day): (count, max_load) for day, count, max_load in day_stats}

    def append(self, df: DataFrame, *, rebalance: bool = True) -> None:
        self.exchange({}, self.rebalanced(df) if rebalance else df, self.extent_of(df))

    def exchange(
        self,
        old_files: Mapping[str, Iterable[str]],
        df: DataFrame,
        day_stats: Mapping[str, tuple],
    ) -> None:
        """Atomically replace ``old_files`` with ``df``, without rebalancing. ``day_stats`` must cover all of ``df``."""
        self.restore()
        active = self.files(day_stats)
        before = self.stored_files(day_stats)
        super().append(df, rebalance=False)
        after = self.stored_files(day_stats)
        files = {
            day: {*active.get(day, ())} - {*old_files.get(day, ())}
            | after[day] - before[day]
            for day in day_stats
        }
        self.publish(files, {day: max_load for day, (_, max_load) in day_stats.items()})

    def publish(
        self,
        files: Mapping[str, Iterable[str]],
        load_dates: Mapping[str, str],
        swapping: Days = (),
    ) -> None:
        """Commit a new version with ``files`` as the active files for their days. A single rename makes it visible."""
        previous = self._newest()
        version = previous.number + 1
        manifest = replace(
            previous, number=version, swapping=sorted(map(str, swapping))
        )
        manifest.changed_in.update(dict.fromkeys(files, version))
        manifest.newest_load.update(
            {
                day: max(load, previous.newest_load.get(day, load))
                for day, load in load_dates.items()
            }
        )
        self._listing(version).write_text(
            json.dumps({day: sorted(names) for day, names in files.items()})
        )
        Note(self.folder / "_versions").write(asdict(manifest))

    def replace_partitions(self, df: DataFrame, *, rebalance: bool = True) -> None:
        self.restore()
        day_stats = self.extent_of(df)
        self.exchange(
            self.files(day_stats), self.rebalanced(df) if rebalance else df, day_stats
        )

    def replace(self, df: DataFrame) -> None:
        self.restore()
        old_files = self.files()
        self.exchange(
            old_files,
            self.rebalanced(df),
            dict.fromkeys(old_files, (0, "")) | self.extent_of(df),
        )

    def rewrite_partitions_of(
        self, days: Days, df: DataFrame, *, rebalance: bool = True
    ) -> None:
        """Rewrite the partition directories for ``days`` with only ``df``, physically deleting superseded files.

        A reader that has already opened those partitions, or starts during the swap, fails on a missing file
        rather than returning partial results.
        """
        self._publish_first()
        self.publish({}, {}, swapping=days)
        Table(self.spark, self.root, self.layout).rewrite_partitions_of(
            days, df, rebalance=rebalance
        )
        self.restore()

    def restore(self) -> None:
        """Finalize a partition swap, even if interrupted. Days missing any active file roll forward to their new files."""
        self._publish_first()
        days = self._newest().swapping
        if not days:
            return
        stored = self.stored_files(days)
        swapped = {
            day: stored[day]
            for day, names in self.files(days).items()
            if not stored[day].issuperset(names)
        }
        staging_dirs = self._killed_swaps()
        for staging_dir in staging_dirs:
            for day, names in self.stored_files(swapped, under=staging_dir).items():
                swapped[day] = names
                for path in (f"{self._folder_of(day)}/{name}" for name in names):
                    (staging_dir / path).copy_to(self.folder / path)
        self.publish(swapped, {})
        for staging_dir in staging_dirs:
            self._mark_restored(staging_dir)

    def _has_data(self) -> bool:
        return any(self.files().values())

    def _publish_first(self) -> None:
        if not self.version():
            existing_files = self.files()
            self.publish(existing_files, dict.fromkeys(existing_files, str(date.max)))

    def _newest(self) -> _VersionManifest:
        return _VersionManifest(**Note(self.folder / "_versions").read({}))

    def _listing(self, version: int) -> Location:
        return self.folder / f"_versions/{version:010}.files"
