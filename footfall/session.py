"""SparkSession setup for the CLI and local runs, and scoped config overrides for tuning jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording Python call sites costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch needs more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Limits on shuffle and file input per write task. Its sort holds the rows uncompressed, at ten times the size.
WRITE_TASK_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20,
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    # Scaled with maxPartitionBytes so that a task still reads up to 32 small files.
    "spark.sql.files.openCostInBytes": 512 << 10,
}


@dataclass
class _ConfigOverride:
    """A reference-counted override: ``own`` is the session's original value and ``blocks`` counts active contexts."""

    own: str | None
    blocks: int = 0


_active_overrides: dict[tuple[str, str], _ConfigOverride] = {}
_overrides_lock = Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set, otherwise on the ``spark-submit`` master.

    Jobs produce the same results in any session; none of these settings are required for correctness.
    """
    builder = SparkSession.builder.appName("footfall").config(map=_DEFAULTS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def _override_config(
    spark: SparkSession, key: str, value: object, stands: Callable[[str], bool]
) -> Iterator[None]:
    """Temporarily set ``key`` to ``value``, unless the ``stands`` predicate accepts the session's existing value.

    When contexts overlap, the last one to exit restores the original value.
    """
    override_key = (spark._jsparkSession.sessionUUID(), key)
    with _overrides_lock:
        if override_key not in _active_overrides:
            original_value = spark.conf.get(key, None)
            if original_value is None or not stands(original_value):
                spark.conf.set(key, value)
            _active_overrides[override_key] = _ConfigOverride(original_value)
        override = _active_overrides[override_key]
        override.blocks += 1
    try:
        yield
    finally:
        with _overrides_lock:
            override.blocks -= 1
            if not override.blocks:
                del _active_overrides[override_key]
                if override.own is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, override.own)


@contextmanager
def _apply_config_defaults(
    spark: SparkSession, wanted: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply the settings in ``wanted`` that are not already set on the session."""
    with ExitStack() as stack:
        for key, value in wanted.items():
            stack.enter_context(_override_config(spark, key, value, lambda _: True))
        yield


@contextmanager
def bounding_write_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap task input size so that larger inputs use more tasks. Smaller configured sizes are preserved."""
    as_bytes = getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with ExitStack() as stack:
        for key, limit in WRITE_TASK_BYTES.items():
            stack.enter_context(
                _override_config(
                    spark, key, limit, lambda size, limit=limit: as_bytes(size) <= limit
                )
            )
        yield


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pack more small files into each task. Existing session settings take precedence.

    By default Spark reads only 32 small files per task, and above 32 paths it runs one listing task per path.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 256,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    return _apply_config_defaults(spark, defaults)


def parallelize_small_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily stop AQE from coalescing small shuffles into one task, unless a minimum partition size is set.

    A few late-arriving rows can touch a hundred dates. By default one task would write all their files sequentially.
    """
    return _apply_config_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    )


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let Spark delete shuffle files as soon as a query ends. Use where every result is written out."""
    return _apply_config_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )
