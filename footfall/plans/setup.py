"""Set up a warehouse and summarize its tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.extracts import read_extract
from footfall.sources.warehouse import Warehouse


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the column count, row count, earliest period and latest update time of the event and metric tables."""
    table_periods = (
        (warehouse.events, "event_date"),
        (warehouse.dau, "event_date"),
        (warehouse.mau, "event_month"),
    )
    summaries = [
        table.read().agg(
            F.lit(table.layout.name).alias("table_name"),
            F.lit(len(table.declared_schema())).alias("column_count"),
            F.count("*").alias("row_count"),
            F.min(period).alias("first_period"),
            F.max("dl_updated_at").alias("newest_stamp"),
        )
        for table, period in table_periods
    ]
    return reduce(DataFrame.unionByName, summaries)


def run_create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up an empty warehouse, append an extract's events, rerun the setup, and describe the tables."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.create()
    warehouse.events.append(read_extract(spark, data_dir, "event_data"))
    warehouse.create()
    return describe_tables(warehouse)
