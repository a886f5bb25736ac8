"""Store daily HyperLogLog (HLL) user sketches to estimate rolling active users without scanning events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from footfall.functions.keys import has_key
from footfall.operators.upsert import upsert_periods
from footfall.reports.active_users import TRAILING_DAYS
from footfall.reports.estimates import estimate_distinct_users, user_sketch
from footfall.schemas import EVENT_DATE, required
from footfall.sources.extracts import read_events, read_staged, with_periods
from footfall.sources.tables import Layout, Table
from footfall.sources.warehouse import EVENT_MONTH_FROM_DATE, Warehouse

USER_SKETCHES = Layout(
    "user_sketches",
    StructType([EVENT_DATE, required("sketch", BinaryType())]),
    key=("event_date",),
    partitions=(EVENT_MONTH_FROM_DATE,),
)


def merge_into_sketches(table: Table, df: DataFrame) -> None:
    """Merge the users from event or staged rows into their daily sketches. The merge is idempotent."""
    table.restore()
    new_sketches = (
        with_periods(df.filter(has_key())).groupBy("event_date").agg(user_sketch())
    )
    joined = new_sketches.join(
        table.read().selectExpr("event_date", "sketch AS stored"), "event_date", "left"
    )
    upsert_periods(
        table,
        joined.withColumn(
            "sketch", F.coalesce(F.hll_union("sketch", "stored"), "sketch")
        ),
    )


def sketch_rolling_users(
    sketches: DataFrame, spans: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct users over trailing windows of ``spans`` days, for every day with a sketch."""
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    )
    estimates = exploded.groupBy(
        F.date_add("event_date", "age").alias("as_of_date")
    ).agg(
        F.min("age").alias("newest"),
        *[
            estimate_distinct_users(F.when(F.col("age") < span, F.col("sketch"))).alias(
                f"approx_{span}d"
            )
            for span in spans
        ],
    )
    return estimates.filter(F.col("newest") == 0).drop("newest")


def run_sketch_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sketches from an extract's events, merge in its staged rows, and estimate rolling active users."""
    table = Warehouse.in_scratch(spark).table(USER_SKETCHES)
    merge_into_sketches(table, read_events(spark, data_dir))
    merge_into_sketches(table, read_staged(spark, data_dir))
    return sketch_rolling_users(table.read())
