"""Warehouse sink with one row per ``change_id``, partitioned by event date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewake.operators.changes import with_event_time
from changewake.schemas import WAREHOUSE, struct
from changewake.sinks.table import DailyTable


def open_warehouse(
    spark: SparkSession, path: str, *extra_schemas: StructType
) -> DailyTable:
    """Open or create the warehouse at ``path``, adding any columns from ``extra_schemas``."""
    schema = struct(WAREHOUSE, *extra_schemas)
    return DailyTable.ensure(spark, path, schema, ["change_id"], "evt_date")


def import_warehouse(extract_df: DataFrame, path: str) -> DailyTable:
    """Import an extract of another warehouse, preserving its values, including ``loaded_at``."""
    extra_schema = StructType(
        [field for field in extract_df.schema if field.name not in WAREHOUSE.names]
    )
    warehouse = open_warehouse(extract_df.sparkSession, path, extra_schema)
    warehouse.upsert(with_event_time(extract_df))
    return warehouse


def upsert_changes(
    warehouse: DailyTable, changes_df: DataFrame, newest_by: Sequence[str] = ()
) -> None:
    """Upsert ``changes_df`` (one row per change ID), setting ``loaded_at`` to the current time."""
    loaded_df = with_event_time(changes_df).withColumn(
        "loaded_at", F.current_timestamp()
    )
    warehouse.upsert(loaded_df, newest_by)
