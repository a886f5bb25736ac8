"""Read and write raw pull files as rows of ``path``, ``content`` and ``version``.

Devices are polled about once a minute, and each pull is saved as
``YYYY-MM-DD/YYYYMMDD-HHMMSS.json``, named by its pull time. A *location* is either
the parent of the date directories, or an archive that stores one file per row.

The version distinguishes deliveries of the same path. It is a hash of the file's size and modification
time or, in an archive, of its content.

Spark's file index processes every file sequentially on the driver. It is used for a small number of
directories, and for storage that requires Hadoop clients. On mounted storage, executors list and read
larger sets of directories, and all directories for a stream, which relists them on every delivery.
"""

import os
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from datetime import date, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.actions import local_frame
from footfall.functions.times import DAY, in_utc, parse_pull_time
from footfall.scratch import materialized
from footfall.sources.archives import is_archive, read_archive
from footfall.sources.filesystem import Location, build_glob_pattern, indexed_files

# By default, a file stream ignores files a week older than its newest and processes any backlog in one micro-batch.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": 256 * 1024**3}

_DATED_PATH_PATTERN = r"^\d{4}-\d\d-\d\d/\w[\w.-]{0,200}\z"
_FILE_NAME_EXPR = "substring_index(path, '/', -1)"
_DATE_GLOB = "????-??-??"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTED_FILE_SCHEMA = "path string, version bigint, modified bigint"
_SCANNED_FILE_SCHEMA = "path string, content string, version bigint, modified bigint"

# An hourly ingest lists at most this many directories.
_MAX_DRIVER_LISTED_FOLDERS = 4
_FILES_PER_TASK = 5000
_TASKS_PER_CORE = 3
_BATCH_BYTES = 4 << 20

Folders = Iterable[date | str] | None


def pull_time() -> Column:
    """Parse the pull time from ``path``, returning null if it isn't a pull file path."""
    return F.when(
        F.col("path").rlike(_DATED_PATH_PATTERN), parse_pull_time(_FILE_NAME_EXPR)
    )


def pull_folder() -> Column:
    """Extract the date directory name from ``path``."""
    return F.substring_index("path", "/", 1)


def is_pulled_between(start: datetime | None, end: datetime | None) -> Column:
    """Build a file name predicate for pull times in ``[start, end)``. ``None`` means unbounded."""
    file_name = F.expr(_FILE_NAME_EXPR)
    in_range = F.lit(True)
    if start:
        in_range &= file_name >= f"{in_utc(start):%Y%m%d-%H%M%S}"
    if end:
        in_range &= file_name < f"{in_utc(end):%Y%m%d-%H%M%S}"
    return in_range


def get_folders_between(
    spark: SparkSession, location: str, start: datetime | None, end: datetime | None
) -> Folders:
    """Return the date directories for an interval, or ``None`` (meaning all) for an archive.

    Adjacent days are included because a pull can cross midnight. A ``None`` bound is open-ended.
    """
    if is_archive(location):
        return None
    first = (in_utc(start) - DAY).date() if start else date.min
    last = (in_utc(end) + DAY).date() if end else date.max
    folder_names = (
        uri.rpartition("/")[2] for uri in Location(spark, location).glob(_DATE_GLOB)
    )
    return [name for name in folder_names if str(first) <= name <= str(last)]


def get_mounted_root(spark: SparkSession, location: str) -> str | None:
    """Return the local path executors use to access a location, or ``None`` for an archive or remote storage."""
    scheme, _, path = Location(spark, location).uri.partition(":")
    return path if scheme == "file" and not is_archive(location) else None


def with_version(files: DataFrame) -> DataFrame:
    """Add a content hash as the ``version`` column, unless that column already exists."""
    return (
        files
        if "version" in files.columns
        else files.withColumn("version", F.xxhash64("content"))
    )


def read_pull_files(
    spark: SparkSession, location: str, folders: Folders = None
) -> DataFrame:
    """Read the files at a location. If ``folders`` is given, only those date directories are listed and read."""
    if is_archive(location):
        prefixes = None if folders is None else [f"{folder}/" for folder in folders]
        return with_version(read_archive(spark, location, schemas.PULL_FILE, prefixes))
    files = _scan(spark, location, folders)
    return files.drop("modified").unionByName(_filter_empty_files(_listing(files)))


def list_pull_files(
    spark: SparkSession,
    location: str,
    folders: Folders = None,
    most_indexed: int = _MAX_DRIVER_LISTED_FOLDERS,
) -> DataFrame:
    """List each file's ``path``, ``version`` and ``modified`` time. Files in directories are not opened.

    On mounted storage, listing runs on the executors if there are more than ``most_indexed`` directories.
    """
    if is_archive(location):
        return read_pull_files(spark, location, folders).selectExpr(
            "path", "version", "0L AS modified"
        )
    folder_names = [
        uri.rpartition("/")[2]
        for uri in _list_existing_folders(spark, location, folders)
    ]
    if len(folder_names) > most_indexed and (root := get_mounted_root(spark, location)):
        return _list_files_on_executors(spark, root, folder_names)
    return _listing(_scan(spark, location, folder_names))


def read_listed_files(listing_df: DataFrame, location: str) -> DataFrame:
    """Read the files in a materialized subset of ``list_pull_files`` output.

    Files older than the oldest listed file in their directory are not opened.
    """
    spark = listing_df.sparkSession
    min_mtimes = dict(
        listing_df.dropna().groupBy(pull_folder()).agg(F.min("modified")).collect()
    )
    if is_archive(location):
        return read_pull_files(spark, location, min_mtimes).join(
            listing_df, "path", "left_semi"
        )
    if len(min_mtimes) > _MAX_DRIVER_LISTED_FOLDERS and (
        root := get_mounted_root(spark, location)
    ):
        num_tasks = max(
            spark.sparkContext.defaultParallelism, listing_df.count() // _FILES_PER_TASK
        )
        return _read_files_on_executors(
            listing_df.dropna(), root, num_tasks
        ).unionByName(_filter_empty_files(listing_df))
    recent_df = (
        _scan(spark, location, min_mtimes)
        .filter(_is_modified_since(min_mtimes))
        .drop("modified")
    )
    return recent_df.join(listing_df, "path", "left_semi").unionByName(
        _filter_empty_files(listing_df)
    )


def read_empty_files(
    spark: SparkSession, location: str, folders: Folders = None
) -> DataFrame:
    """Return the zero-byte files, which a file stream never emits. The result is empty for an archive."""
    return _filter_empty_files(
        list_pull_files(spark, location, folders, most_indexed=0)
    )


def record_arrivals(spark: SparkSession, location: str, arrivals: str) -> None:
    """Append non-empty files to the manifest in the ``arrivals`` directory, skipping paths already recorded."""
    listing_df = list_pull_files(spark, location, most_indexed=0).dropna()
    if Location(spark, arrivals).exists():
        listing_df = listing_df.join(
            spark.read.schema(_LISTED_FILE_SCHEMA).parquet(arrivals).hint("merge"),
            "path",
            "left_anti",
        )
    with materialized(listing_df, "arrivals") as new_files_df:
        if not new_files_df.isEmpty():
            new_files_df.write.parquet(arrivals, mode="append")


def stream_pull_files(
    spark: SparkSession, location: str, arrivals: str | None = None
) -> DataFrame:
    """Stream the files at a location as they arrive, regardless of age. Each path is emitted only once.

    Spark's file source sends the status of every file to the driver. If ``arrivals`` is given, a stream on
    mounted storage reads the manifest maintained by ``record_arrivals``, so only executors access the files.
    """
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    if is_archive(location):
        return with_version(
            reader.schema(schemas.PULL_FILE).parquet(f"{location}/*.parquet")
        )
    if arrivals and (root := get_mounted_root(spark, location)):
        listing_df = reader.schema(_LISTED_FILE_SCHEMA).parquet(f"{arrivals}/*.parquet")
        return _read_files_on_executors(
            listing_df, root, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    return _described(
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(f"{location}/{_DATE_GLOB}")
    ).drop("modified")


def write_pull_files(files: DataFrame, location: str) -> None:
    """Write files unchanged to a location, skipping undated paths. In directories, existing paths are overwritten.

    Spark's writers can't set file names, so tasks use PyArrow file systems. Each file is written to a
    temporary path and then renamed, so a failed or retried task leaves no partial pull file.
    """
    dated_df = files.filter(F.col("path").rlike(_DATED_PATH_PATTERN)).select(
        "path", "content"
    )
    if is_archive(location):
        dated_df.write.mode("append").parquet(location)
        return
    uri = re.sub("^s3[an]:", "s3:", Location(files.sparkSession, location).escaped_uri)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            paths = batch["path"].to_pylist()
            for folder in {path.partition("/")[0] for path in paths}:
                fs.create_dir(f"{root}/{folder}")
            for path, content in zip(paths, batch["content"], strict=True):
                temp_path = f"{root}/{path.partition('/')[0]}/.attempt-{TaskContext.get().taskAttemptId()}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{path}")
            yield batch.select(["path"])

    dated_df.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()


def _described(files: DataFrame) -> DataFrame:
    # Filters on columns derived from file metadata are pushed down to the listing, before any file is opened.
    return files.selectExpr(
        "substring_index(_metadata.file_path, '/', -2) AS path",
        "string(content) AS content",
        "xxhash64(_metadata.file_size, _metadata.file_modification_time) AS version",
        "unix_micros(_metadata.file_modification_time) AS modified",
    )


def _is_modified_since(min_mtimes: Mapping[str, int]) -> Column:
    map_entries = ", ".join(
        f"'{folder}', {mtime}L" for folder, mtime in min_mtimes.items()
    )
    return (
        F.col("modified") >= F.expr(f"map({map_entries})")[pull_folder()]
        if min_mtimes
        else F.lit(False)
    )


def _list_existing_folders(
    spark: SparkSession, root: str, folders: Folders
) -> list[str]:
    """Return the URIs of the existing date directories, restricted to ``folders`` if given."""
    if not Location(spark, root).exists():
        raise FileNotFoundError(root)
    return Location(spark, root).glob(
        _DATE_GLOB if folders is None else build_glob_pattern(folders)
    )


def _list_files_on_executors(
    spark: SparkSession, root: str, folders: list[str]
) -> DataFrame:
    """List files on the executors instead of the driver, producing the same rows and versions as ``_listing``."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = pyarrow.fs.LocalFileSystem()
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                file_infos = [
                    {
                        "path": f"{folder}/{entry.base_name}",
                        "size": entry.size,
                        "millis": entry.mtime_ns // 10**6,
                    }
                    for entry in fs.get_file_info(
                        pyarrow.fs.FileSelector(f"{root}/{folder}")
                    )
                    if entry.is_file and not entry.base_name.startswith((".", "_"))
                ]
                if file_infos:
                    yield pa.RecordBatch.from_pylist(file_infos)

    folders_df = local_frame(spark, [[folder] for folder in folders], "folder string")
    return folders_df.mapInArrow(
        list_folders, "path string, size bigint, millis bigint"
    ).selectExpr(
        "path",
        "IF(size > 0, xxhash64(size, timestamp_millis(millis)), 0) AS version",
        "IF(size > 0, millis * 1000, NULL) AS modified",
    )


def _read_files_on_executors(
    listing_df: DataFrame, root: str, num_tasks: int
) -> DataFrame:
    """Read listed files on the executors, skipping any deleted since listing. File content is not shuffled."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not os.path.isdir(root):
            raise FileNotFoundError(root)
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for path, version in zip(
                batch["path"].to_pylist(), batch["version"].to_pylist(), strict=True
            ):
                with suppress(FileNotFoundError), open(
                    f"{root}/{path}", "rb", buffering=0
                ) as stream:
                    buffer.append(
                        {"path": path, "content": stream.read(), "version": version}
                    )
                    buffered_bytes += len(buffer[-1]["content"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    repartitioned_df = listing_df.select("path", "version").repartition(
        num_tasks, "path"
    )
    files = repartitioned_df.mapInArrow(
        read_files, "path string, content binary, version bigint"
    )
    return files.withColumn("content", F.col("content").cast("string"))


def _scan(spark: SparkSession, root: str, folders: Folders) -> DataFrame:
    """Scan the non-empty files in the given date directories, or in all of them if ``folders`` is ``None``."""
    if folder_uris := _list_existing_folders(spark, root, folders):
        return _described(
            spark.read.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(folder_uris)
        )
    return local_frame(spark, [], _SCANNED_FILE_SCHEMA)


def _listing(scan_df: DataFrame) -> DataFrame:
    """List every file in a scan's file index. Spark never scans zero-byte files, so their ``modified`` is null."""
    paths_df = indexed_files(scan_df).select(
        F.substring_index("uri", "/", -2).alias("path")
    )
    return paths_df.join(scan_df.drop("content"), "path", "left").fillna({"version": 0})


def _filter_empty_files(listing_df: DataFrame) -> DataFrame:
    return listing_df.filter("modified IS NULL").selectExpr(
        "path", "'' AS content", "version"
    )
