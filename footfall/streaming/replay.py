"""Replay an extract through a streaming job in its original arrival order.

The job stops after each chunk of input and restarts from its checkpoint for the next.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from footfall.actions import calendar_values
from footfall.scratch import create_scratch_folder
from footfall.sources.extracts import read_extract, read_staged
from footfall.sources.pull_files import pull_folder, pull_time, write_pull_files
from footfall.streaming.job import StreamJob, stream_staged_rows


def _chunk_days(days: list, num_chunks: int) -> list[list]:
    """Split ``days`` into at most ``num_chunks`` consecutive chunks of roughly equal size."""
    chunks = [
        days[len(days) * i // num_chunks : len(days) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]
    return [chunk for chunk in chunks if chunk]


def replay_staged_rows(job: StreamJob, data_dir: str, num_batches: int = 3) -> None:
    """Replay an extract's staged rows through ``job``, a few batch dates at a time."""
    pending_dir = create_scratch_folder(job.spark, "outbox")
    input_dir = create_scratch_folder(job.spark, "inbox")
    read_staged(job.spark, data_dir).write.partitionBy("batch_date").parquet(
        pending_dir.uri, mode="append"
    )
    source_df = stream_staged_rows(job.spark, input_dir.uri)
    for partition_dirs in _chunk_days(pending_dir.find("batch_date=*"), num_batches):
        for partition_dir in partition_dirs:
            partition_dir.move_into(input_dir)
        job.drain(source_df)


def replay_raw_files(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str,
    catch_up: Callable[[], None],
    num_batches: int = 2,
) -> None:
    """Write an extract's raw files to the empty ``raw_dir`` in chunks of date folders, calling ``catch_up`` after each."""
    files_df = read_extract(spark, data_dir, "pull_files")
    for folders in _chunk_days(
        calendar_values(files_df.filter(pull_time().isNotNull()), pull_folder()),
        num_batches,
    ):
        write_pull_files(
            files_df.filter(pull_folder().between(folders[0], folders[-1])), raw_dir
        )
        catch_up()
