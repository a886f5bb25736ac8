"""Column expressions for coordinates, distances and time zones."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"

# IANA time zone names missing from Java's available zone IDs, mapped to their canonical zones.
_TIMEZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def parse_coordinate(text: Column) -> Column:
    """Parse a decimal string as a double. Other text gives null, including 'NaN' and '1f', which a cast would accept."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which geolocation lookups return for unknown locations."""
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Compute the haversine distance in kilometers between two positions given in degrees."""
    lat_term = F.pow(F.sin(F.radians(to_lat - from_lat) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(to_lon - from_lon) / 2), 2)
    haversine = (
        lat_term + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * lon_term
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_local_time(spark: SparkSession, timestamp_col: str, timezone_col: str) -> Column:
    """Convert ``timestamp_col`` from UTC to the zone in ``timezone_col``; null if that is not an IANA name.

    Spark fails on unknown time zones and accepts offsets such as '+07:00', so names are first
    validated against the time zone database of the JVM that does the conversion.
    """
    java = spark.sparkContext._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    zone_literals = ", ".join(
        f"'{name}'" for name in sorted(zone_ids) if not name.startswith("SystemV/")
    )
    resolved_zone = F.when(
        F.expr(f"{timezone_col} IN ({zone_literals})"), F.col(timezone_col)
    )
    for alias, canonical_zone in _TIMEZONE_ALIASES.items():
        resolved_zone = resolved_zone.when(F.col(timezone_col) == alias, canonical_zone)
    return F.convert_timezone(F.lit("UTC"), resolved_zone, timestamp_col)
