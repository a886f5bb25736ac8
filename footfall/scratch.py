"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to the system temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty scratch folder that is removed when the application exits."""
    return TemporaryFolder(
        spark, f"{get_scratch_root(spark)}/footfall-{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a new scratch folder and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the rows only if they are small, and can split skewed
    partitions otherwise.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so long-running jobs don't accumulate scratch folders."""
    folder = create_scratch_folder(rows.sparkSession, label)
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.remove()


class IterativeMaterializer:
    """Materializes each iteration's result and deletes the previous iteration's scratch folder."""

    def __init__(self, label: str):
        self._label = label
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back. This invalidates the DataFrame returned by the previous call."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, self._label
        )
        result = _write_and_read_back(rows, self._folder)
        if previous_folder:
            previous_folder.remove()
        return result


def _write_and_read_back(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    rows.write.parquet(folder.uri, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)
