"""Build and publish the dashboard's daily dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from footfall.functions.times import month_of
from footfall.operators.counting import count_events, most_frequent
from footfall.schemas import EVENT_DATE, count_fields, optional
from footfall.sources.extracts import read_events, read_stored_metrics
from footfall.sources.tables import Layout, Table
from footfall.sources.warehouse import Warehouse, is_sentinel

DASHBOARD = Layout(
    "dashboard",
    StructType(
        [
            EVENT_DATE,
            optional("dau", LongType()),
            optional("mau", LongType()),
            *count_fields("events"),
            optional("top_event", StringType()),
            optional("top_country", StringType()),
        ]
    ),
    key=("event_date",),
    cluster_by=("event_date",),
)


def dashboard_extract(events: DataFrame, dau: DataFrame, mau: DataFrame) -> DataFrame:
    """Return each day's stored DAU and MAU (never recomputed), event count, and most frequent event and country."""
    group_cols = ["event_date", "event", "geoip_country_name"]
    event_counts = (
        events.groupBy(*group_cols)
        .agg(count_events())
        .groupingSets(
            [["event_date", "event"], ["event_date", "geoip_country_name"]], *group_cols
        )
        .agg(
            F.sum("events").alias("count"), (F.grouping("event") == 0).alias("by_event")
        )
    )
    daily_stats = event_counts.groupBy("event_date").agg(
        F.sum(F.when(F.col("by_event"), F.col("count"))).alias("events"),
        most_frequent("event", "count").alias("top_event"),
        most_frequent("geoip_country_name", "count").alias("top_country"),
    )
    return (
        daily_stats.join(
            dau.filter(~is_sentinel("event_date")).selectExpr(
                "event_date", "cnt AS dau"
            ),
            "event_date",
            "full",
        )
        .withColumn("event_month", month_of("event_date"))
        .join(
            mau.filter(~is_sentinel("event_month")).selectExpr(
                "event_month", "cnt AS mau"
            ),
            "event_month",
            "left",
        )
        .fillna({"events": 0})
        .select(*DASHBOARD.schema.names)
    )


def publish_dashboard(
    warehouse: Warehouse, events: DataFrame, dau: DataFrame, mau: DataFrame
) -> Table:
    """Build the dashboard dataset and overwrite the dashboard table with it."""
    table = warehouse.table(DASHBOARD)
    table.replace(dashboard_extract(events, dau, mau))
    return table


def run_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard dataset for an extract, and return the rows read back from the table."""
    events = read_events(spark, data_dir)
    metrics = read_stored_metrics(spark, data_dir)
    return publish_dashboard(Warehouse.in_scratch(spark), events, *metrics).rows()
