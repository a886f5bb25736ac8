"""User activity reports. Activity names are compared exactly, including case, whitespace and Unicode form."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions import json_text
from footfall.operators.cooccurrence import count_cooccurrences
from footfall.operators.counting import count_events, count_users
from footfall.schemas import USER_DAY_KEY
from footfall.scratch import materialize
from footfall.sources.extracts import read_events


def filter_named_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null activity name."""
    return events.filter(F.col("event").isNotNull())


def top_activities(events: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` activities by event count, with their user counts and share of all named events."""
    sort_order = [F.desc("events"), F.asc("event")]
    top_counts = (
        filter_named_events(events)
        .groupBy("event")
        .agg(count_events(), count_users())
        .orderBy(*sort_order)
        .limit(top)
    )
    total_events = events.agg(F.count("event")).scalar()
    return top_counts.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank"),
        "event",
        "events",
        "users",
        (F.col("events") / total_events).alias("share"),
    )


def _aggregate_monthly_usage(events: DataFrame) -> DataFrame:
    """Count events per month, country, activity and user."""
    country = F.col("geoip_country_code").alias("country_code")
    return events.groupBy("event_month", country, "event", "distinct_id").agg(
        count_events()
    )


def top_activities_by_country(events: DataFrame, top: int = 3) -> DataFrame:
    """Return the ``top`` activities by user count per month and country, with their share of that group's users."""
    group_cols = ["event_month", "country_code"]
    counts = (
        _aggregate_monthly_usage(filter_named_events(events))
        .groupingSets([group_cols, [*group_cols, "event"]], *group_cols, "event")
        .agg(F.sum("events").alias("events"), count_users())
    )
    # Each group's subtotal row has a null event name and sorts first, so the rank filter keeps it with the top rows.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("users"), F.desc("events"), F.asc_nulls_first("event")
    )
    top_counts = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top + 1
    )
    with_reach = top_counts.withColumn(
        "reach", F.col("users") / F.max("users").over(Window.partitionBy(*group_cols))
    )
    return with_reach.filter(F.col("place") > 1).select(
        *group_cols,
        (F.col("place") - 1).alias("rank"),
        "event",
        "users",
        "events",
        "reach",
    )


def active_users_cube(events: DataFrame) -> DataFrame:
    """Compute exact event and user counts for every combination of month, country and activity, including totals.

    The ``by_`` flags mark the columns a row is grouped by, which distinguishes totals from nulls in the data.
    """
    dimension_by_flag = {
        "by_month": "event_month",
        "by_country": "country_code",
        "by_event": "event",
    }
    cube = _aggregate_monthly_usage(events).cube(*dimension_by_flag.values())
    return cube.agg(
        *[
            (F.grouping(column) == 0).alias(flag)
            for flag, column in dimension_by_flag.items()
        ],
        F.sum("events").alias("events"),
        count_users(),
    ).select(*dimension_by_flag, *dimension_by_flag.values(), "events", "users")


def activity_affinity(events: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of activities that occur on the same user-day."""
    counts = materialize(
        count_cooccurrences(events, USER_DAY_KEY, "event"), "cooccurrence"
    )
    pair_counts = counts.filter("first < second").toDF(
        "event_a", "event_b", "days_both"
    )
    activity_counts = counts.filter("first = second").select("first", "groups")
    total_user_days = counts.filter("first IS NULL").select("groups").scalar()
    lift = (
        F.col("days_both").cast("double")
        * total_user_days
        / (F.col("days_a").cast("double") * F.col("days_b"))
    )
    return (
        pair_counts.join(activity_counts.toDF("event_a", "days_a"), "event_a")
        .join(activity_counts.toDF("event_b", "days_b"), "event_b")
        .select(
            "event_a", "event_b", "days_both", "days_a", "days_b", lift.alias("lift")
        )
    )


def tapped_elements(events: DataFrame) -> DataFrame:
    """Count total occurrences, occurrences as the tap target, and distinct users for each UI element in ``elements``.

    Arrays that aren't strict JSON produce no rows, and members that aren't objects are skipped.
    """
    candidate_events = events.filter(F.col("elements").contains("{"))
    members = candidate_events.select(
        "distinct_id",
        F.posexplode_outer(json_text.parse_array_members(F.col("elements"))).alias(
            "index", "member"
        ),
    )
    member = F.col("member")
    return (
        members.filter(member.isNotNull())
        .groupBy(
            json_text.get_last_value(member, "tag_name").alias("tag_name"),
            json_text.get_last_value(member, "text").alias("element_text"),
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(F.col("index") == 0).alias("as_target"),
            count_users(),
        )
    )


def run_top_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent activities in an extract."""
    return top_activities(read_events(spark, data_dir))


def run_top_activities_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three activities by user count per month and country for an extract."""
    return top_activities_by_country(read_events(spark, data_dir))


def run_active_users_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an extract's user and event counts for every combination of dashboard filters."""
    return active_users_cube(read_events(spark, data_dir))


def run_activity_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-day activity co-occurrence counts and lift for an extract."""
    return activity_affinity(read_events(spark, data_dir))


def run_tapped_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tap statistics per UI element for an extract."""
    return tapped_elements(read_events(spark, data_dir))
