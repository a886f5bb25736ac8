"""Audits of the four-digit user id rule: id collisions and the resulting undercount of active users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.ids import short_user_id
from footfall.functions.times import day_of
from footfall.operators.counting import most_frequent
from footfall.operators.periods import explode_by_grain
from footfall.sources.raw_records import read_raw_records


def user_id_collisions(records: DataFrame) -> DataFrame:
    """Find short ids shared by multiple raw ids, with the most frequent raw id for each."""
    raw_id_counts = records.groupBy("raw_id").count()
    short_id_stats = raw_id_counts.groupBy(
        short_user_id("raw_id").alias("distinct_id")
    ).agg(
        F.count("*").alias("raw_ids"),
        F.sum("count").alias("records"),
        most_frequent("raw_id", "count").alias("top_raw_id"),
        F.max("count").alias("top_records"),
    )
    return short_id_stats.filter("distinct_id IS NOT NULL AND raw_ids > 1")


def active_users_full_id(records: DataFrame) -> DataFrame:
    """Count daily and monthly active users by both full raw id and short id."""
    id_days = records.filter(F.col("raw_id") != "").select(
        day_of("event_time").alias("event_date"), "raw_id"
    )
    ids = (
        explode_by_grain(id_days)
        .filter(F.col("period").isNotNull())
        .select("grain", "period", "raw_id")
        .distinct()
    )
    return ids.groupBy("grain", "period").agg(
        F.count("*").alias("full_id_users"),
        F.count_distinct(short_user_id("raw_id")).alias("short_id_users"),
    )


def run_user_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the collisions caused by shortening an extract's raw ids."""
    return user_id_collisions(read_raw_records(spark, data_dir))


def run_active_users_full_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users in an extract's raw files by both full and short id."""
    return active_users_full_id(read_raw_records(spark, data_dir))
