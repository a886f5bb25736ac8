"""Identity resolution. A sign-in record links the previously used device id to the account that signed in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import day_of
from footfall.operators.components import connected_components
from footfall.operators.periods import explode_by_grain
from footfall.scratch import materialize
from footfall.sources.raw_records import read_raw_records


def _materialize_observed_ids(records: DataFrame) -> DataFrame:
    """Materialize the distinct (raw_id, previous_id, event_date) rows so that the files are parsed only once."""
    id_cols = [
        F.nullif(name, F.lit("")).alias(name) for name in ("raw_id", "previous_id")
    ]
    return materialize(
        records.select(*id_cols, day_of("event_time").alias("event_date")).distinct(),
        "sightings",
    )


def _build_alias_mapping(observed_ids: DataFrame) -> DataFrame:
    """Map each ``raw_id`` to its ``cluster_id``, excluding each cluster's canonical id."""
    return connected_components(observed_ids.select("raw_id", "previous_id")).toDF(
        "raw_id", "cluster_id"
    )


def _with_cluster_id(df: DataFrame, aliases: DataFrame) -> DataFrame:
    return df.join(aliases, "raw_id", "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", "raw_id")
    )


def identity_clusters(records: DataFrame) -> DataFrame:
    """Assign each raw id to its connected component in the sign-in graph, using the first id as the canonical id."""
    observed_ids = _materialize_observed_ids(records)
    aliases = _build_alias_mapping(observed_ids)
    cluster_sizes = materialize(
        aliases.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size")),
        "sizes",
    )
    ids = (
        observed_ids.select(F.explode(F.array("raw_id", "previous_id")).alias("raw_id"))
        .dropna()
        .distinct()
    )
    clustered_ids = (
        _with_cluster_id(ids, aliases)
        .join(cluster_sizes, "cluster_id", "left")
        .fillna({"cluster_size": 1})
    )
    return clustered_ids.select("raw_id", "cluster_id", "cluster_size")


def stitched_active_users(records: DataFrame) -> DataFrame:
    """Count daily and monthly active users, both by raw id and by identity cluster."""
    observed_ids = _materialize_observed_ids(records)
    active_ids = (
        explode_by_grain(observed_ids.dropna(subset=["raw_id", "event_date"]))
        .select("grain", "period", "raw_id")
        .distinct()
    )
    return (
        _with_cluster_id(active_ids, _build_alias_mapping(observed_ids))
        .groupBy("grain", "period")
        .agg(
            F.count("*").alias("raw_users"),
            F.count_distinct("cluster_id").alias("stitched_users"),
        )
    )


def run_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the device ids and accounts in an extract's raw files into identity clusters."""
    return identity_clusters(read_raw_records(spark, data_dir))


def run_stitched_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users in an extract's raw files, before and after identity stitching."""
    return stitched_active_users(read_raw_records(spark, data_dir))
