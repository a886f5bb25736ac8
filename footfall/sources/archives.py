"""Archives: Parquet datasets, named ``*.parquet``, that hold one small text file per row."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def is_archive(location: str) -> bool:
    """Return whether ``location`` is an archive rather than a folder of files."""
    return location.endswith(".parquet")


def read_archive(
    spark: SparkSession,
    location: str,
    schema: StructType,
    prefixes: Iterable[str] | None = None,
) -> DataFrame:
    """Read an archive, optionally filtering to file names (the first column) that start with one of ``prefixes``.

    Text compresses tenfold and is expensive to parse, so an archive with fewer input splits than cores
    is repartitioned to use them all. Larger archives are parsed without a shuffle.
    """
    files = spark.read.schema(schema).parquet(location)
    name_col = schema.names[0]
    parallelism = spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism, name_col)
    if prefixes is None:
        return files
    return files.filter(
        " OR ".join(f"startswith({name_col}, '{prefix}')" for prefix in prefixes)
        or "false"
    )
