"""User location reports. Location names and codes are compared exactly, and null is treated as a distinct value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.geo import great_circle_km, is_valid_position, to_local_time
from footfall.functions.times import seconds_between
from footfall.operators.counting import count_events, count_users, most_frequent
from footfall.operators.sequences import with_hour, with_next, user_hour_window
from footfall.sources.extracts import read_events

CELLS_PER_DEGREE = 2

# Travel is considered impossible for one person if it exceeds both the distance and speed thresholds.
MAX_LOCATION_ERROR_KM = 500
MAX_SPEED_KMH = 1000

_GEO_HIERARCHY = {
    "continent_code": "geoip_continent_code",
    "country_code": "geoip_country_code",
    "subdivision_code": "geoip_subdivision_1_code",
    "city_name": "geoip_city_name",
}


def _filter_valid_coordinates(events: DataFrame) -> DataFrame:
    return events.filter(
        is_valid_position(F.col("geoip_latitude"), F.col("geoip_longitude"))
    )


def activity_by_place(events: DataFrame) -> DataFrame:
    """Roll up event and exact user counts at every geographic ``level``, from global (0) to city (4)."""
    geo_cols = [F.col(column).alias(name) for name, column in _GEO_HIERARCHY.items()]
    level = (len(_GEO_HIERARCHY) - F.bit_count(F.grouping_id())).alias("level")
    user_activity = events.groupBy(*geo_cols, "distinct_id").agg(count_events())
    totals = user_activity.rollup(*_GEO_HIERARCHY).agg(
        level, F.sum("events").alias("events"), count_users()
    )
    return totals.select("level", *_GEO_HIERARCHY, "events", "users")


def activity_map_cells(
    events: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return the event count, exact user count and most frequent city per month and latitude-longitude grid cell."""
    cell_keys = ["event_month", "lat_cell", "lon_cell"]
    user_activity = (
        _filter_valid_coordinates(events)
        .withColumn(
            "lat_cell", F.floor(F.col("geoip_latitude") * cells_per_degree).cast("int")
        )
        .withColumn(
            "lon_cell", F.floor(F.col("geoip_longitude") * cells_per_degree).cast("int")
        )
        .groupBy(*cell_keys, "distinct_id", "geoip_city_name")
        .agg(count_events())
    )
    by_user_or_city = user_activity.groupingSets(
        [[*cell_keys, "distinct_id"], [*cell_keys, "geoip_city_name"]],
        *cell_keys,
        "distinct_id",
        "geoip_city_name",
    ).agg(F.sum("events").alias("count"))
    return by_user_or_city.groupBy(*cell_keys).agg(
        F.sum(F.when(F.col("distinct_id").isNotNull(), F.col("count"))).alias("events"),
        F.count("distinct_id").alias("users"),
        most_frequent("geoip_city_name", "count").alias("top_city"),
    )


def local_time_usage(events: DataFrame) -> DataFrame:
    """Count events and users by local weekday (1 is Monday) and hour, which are null for unknown time zones."""
    localized = events.withColumn(
        "local", to_local_time(events.sparkSession, "event_time", "geoip_time_zone")
    )
    return localized.groupBy(
        (F.weekday("local") + 1).alias("local_weekday"),
        F.hour("local").alias("local_hour"),
    ).agg(count_events(), count_users())


def dau_by_filled_country(events: DataFrame) -> DataFrame:
    """Count daily active users per country, forward-filling nulls with the user's last known country.

    Nulls are filled within each hour first. Events are then aggregated by hour and country, so the
    window over a user's full history only sorts those aggregates.
    """
    raw_country = F.col("geoip_country_code")
    last_country = F.last(raw_country, ignorenulls=True).over(
        user_hour_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    hourly_counts = (
        with_hour(events)
        .withColumn("country_code", last_country)
        .groupBy("distinct_id", "hour", "event_date", "country_code")
        .agg(
            F.max("event_time").alias("last_time"),
            count_events(),
            F.count_if(raw_country.isNull()).alias("blank"),
        )
    )
    user_window = (
        Window.partitionBy("distinct_id")
        .orderBy("last_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = hourly_counts.withColumn(
        "country_code", F.last("country_code", ignorenulls=True).over(user_window)
    )
    return filled.groupBy("event_date", "country_code").agg(
        count_users(),
        F.sum("events").alias("events"),
        F.sum(
            F.when(F.col("country_code").isNotNull(), F.col("blank")).otherwise(0)
        ).alias("filled_events"),
    )


def _get_hourly_location_intervals(events: DataFrame) -> DataFrame:
    """Collapse consecutive same-location events into intervals per user-hour. The last has a null ``valid_to``."""
    location = F.struct(
        *[
            F.col(column).alias(name)
            for name, column in _GEO_HIERARCHY.items()
            if name != "continent_code"
        ]
    )
    geolocated = with_hour(
        events.filter("geoip_country_code IS NOT NULL AND geoip_city_name IS NOT NULL")
    )
    hour_window = user_hour_window()
    flagged = geolocated.withColumn("place", location).withColumns(
        {
            "arrives": ~F.col("place").eqNullSafe(F.lag("place").over(hour_window)),
            "number": F.row_number().over(hour_window),
            "rows": F.count("*").over(
                hour_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    return flagged.filter("arrives").select(
        "distinct_id",
        F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(hour_window).alias("valid_to"),
        "place",
        (
            F.coalesce(F.lead("number").over(hour_window), F.col("rows") + 1)
            - F.col("number")
        ).alias("events"),
        (F.col("number") == 1).alias("opens_hour"),
    )


def user_place_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's city, with each interval valid until the next one starts.

    Only an hour's first and last intervals can cross an hour boundary, so only those are sorted across
    a user's full history. This avoids skew from accounts that change location on every event.
    """
    intervals = _get_hourly_location_intervals(events)
    is_boundary = F.col("opens_hour") | F.col("valid_to").isNull()
    user_window = Window.partitionBy("distinct_id").orderBy("valid_from")
    is_continuation = F.col("opens_hour") & F.col("place").eqNullSafe(
        F.lag("place").over(user_window)
    )
    merged_intervals = (
        intervals.filter(is_boundary)
        .withColumn("arrival", F.when(~is_continuation, F.col("valid_from")))
        .withColumn("arrival", F.max("arrival").over(user_window))
        .groupBy("distinct_id", F.col("arrival").alias("valid_from"), "place")
        .agg(F.max("valid_to").alias("valid_to"), F.sum("events").alias("events"))
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(user_window))
        )
    )
    all_intervals = (
        intervals.filter(~is_boundary).drop("opens_hour").unionByName(merged_intervals)
    )
    return all_intervals.select(
        "distinct_id", "valid_from", "valid_to", "place.*", "events"
    )


def impossible_travel(events: DataFrame) -> DataFrame:
    """Find pairs of a user's consecutive events whose distance and implied speed both exceed the thresholds."""
    coord_cols = ("geoip_latitude", "geoip_longitude")
    origin = [F.col(name) for name in coord_cols]
    destination = [F.col(f"next_{name}") for name in coord_cols]
    event_pairs = with_next(_filter_valid_coordinates(events), *coord_cols).select(
        "distinct_id",
        F.col("event_time").alias("from_time"),
        F.col("next_event_time").alias("to_time"),
        great_circle_km(*origin, *destination).alias("distance_km"),
    )
    speed = F.try_divide("distance_km", seconds_between("from_time", "to_time") / 3600)
    distant_pairs = event_pairs.filter(F.col("distance_km") > MAX_LOCATION_ERROR_KM)
    return distant_pairs.withColumn("speed_kmh", speed).filter(
        F.col("speed_kmh") > MAX_SPEED_KMH
    )


def run_activity_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an extract's users and events by continent, country, subdivision and city."""
    return activity_by_place(read_events(spark, data_dir))


def run_activity_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an extract's monthly users and events on a half-degree grid."""
    return activity_map_cells(read_events(spark, data_dir))


def run_local_time_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate an extract's activity by local weekday and hour."""
    return local_time_usage(read_events(spark, data_dir))


def run_dau_by_filled_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an extract's daily active users by last known country."""
    return dau_by_filled_country(read_events(spark, data_dir))


def run_user_place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location history of each user in an extract."""
    return user_place_history(read_events(spark, data_dir))


def run_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel in an extract, which may indicate shared or merged ids."""
    return impossible_travel(read_events(spark, data_dir))
