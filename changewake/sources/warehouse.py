"""Readers for the warehouse, which holds one row per change."""

from pyspark.sql import DataFrame, SparkSession

from changewake import schemas
from changewake.sinks.table import DailyTable

VIEW_NAME = "orders_analytics"


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Read a warehouse table maintained by the loader, or a plain Parquet extract of one."""
    if DailyTable.exists(spark, path):
        return DailyTable.open(spark, path).read()
    return spark.read.schema(schemas.LOADED).parquet(path)


def register_warehouse_view(spark: SparkSession, path: str) -> DataFrame:
    """Register the warehouse as the ``orders_analytics`` temporary view and return it."""
    read_warehouse(spark, path).createOrReplaceTempView(VIEW_NAME)
    return spark.table(VIEW_NAME)


def query_warehouse(
    spark: SparkSession, path: str, statement: str, parameters: dict | None = None
) -> DataFrame:
    """Run SQL against ``orders_analytics``, binding ``parameters`` to its ``:name`` markers."""
    register_warehouse_view(spark, path)
    return spark.sql(statement, args=parameters)
