"""Event table audits: duplicate detection and column profiling for missing values and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from footfall import schemas
from footfall.functions.times import month_of
from footfall.operators.counting import count_users
from footfall.operators.lookup import skew_aware_lookup
from footfall.scratch import materialize
from footfall.sources.extracts import read_events

TEXT_COLUMNS = tuple(
    field.name for field in schemas.EVENT if field.dataType == StringType()
)


def repeated_uuids(events: DataFrame) -> DataFrame:
    """Find duplicate uuids, which occur when a retry changes an event's time or user.

    Nearly all uuids are unique, so the first pass shuffles only their 8-byte hashes to find candidates.
    The candidates are then compared by full uuid, so the result is exact.
    """
    hashed = events.filter(F.col("uuid") != "").withColumn(
        "fingerprint", F.xxhash64("uuid")
    )
    candidates = materialize(
        hashed.groupBy("fingerprint").count().filter("count > 1"), "suspects"
    )
    uuid_stats = (
        skew_aware_lookup(
            hashed, candidates, "fingerprint", value="count", weight="count"
        )
        .dropna(subset="count")
        .groupBy("uuid")
        .agg(
            F.count("*").alias("copies"),
            count_users(),
            F.count_distinct("event_date").alias("days"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.min(F.struct("event_time", "distinct_id"))["distinct_id"].alias(
                "first_user"
            ),
        )
    )
    return uuid_stats.filter(F.col("copies") > 1)


def event_column_profile(events: DataFrame) -> DataFrame:
    """Profile each string column by load month: null, empty and exact distinct counts, and maximum length."""
    with_month = events.withColumn("load_month", month_of("load_date"))
    # The GeoIP columns have few distinct combinations, so pre-aggregate them before unpivoting.
    geo_columns = [name for name in TEXT_COLUMNS if name.startswith("geoip_")]
    other_columns = [name for name in TEXT_COLUMNS if name not in geo_columns]
    id_columns = ["load_month", "count"]
    value = F.col("value")
    row_count = F.col("count")
    geo_values = (
        with_month.groupBy("load_month", *geo_columns)
        .count()
        .unpivot(id_columns, geo_columns, "column_name", "value")
    )
    other_values = with_month.withColumn("count", F.lit(1)).unpivot(
        id_columns, other_columns, "column_name", "value"
    )
    return (
        geo_values.unionByName(other_values)
        .groupBy("load_month", "column_name", "value")
        .agg(F.sum(row_count).alias("count"))
        .groupBy("load_month", "column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
            F.sum(F.when(value == "", row_count).otherwise(0)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def run_repeated_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event uuids in an extract."""
    return repeated_uuids(read_events(spark, data_dir))


def run_event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of an extract's event table."""
    return event_column_profile(read_events(spark, data_dir))
