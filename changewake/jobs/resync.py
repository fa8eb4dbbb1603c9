"""Reconcile a warehouse that has missed changes against an export of the source."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.functions.times import as_utc, timestamp_literal, format_iso_timestamp
from changewake.operators.delivery import find_drifted_orders
from changewake.operators.ingest import flag_high_value, stamp_and_project
from changewake.operators.state import last_change_where
from changewake.sinks.table import DailyTable
from changewake.sinks.warehouse import upsert_changes
from changewake.storage import materialize


def _correction_id_prefix(exported_at: datetime) -> str:
    """Return the id prefix. The tilde sorts corrections after source changes with the same time."""
    return f"~resync/{as_utc(exported_at).isoformat()}/"


def is_correction(exported_at: datetime) -> Column:
    return F.col("change_id").startswith(_correction_id_prefix(exported_at))


def resync_from_export(
    warehouse: DailyTable, documents: DataFrame, exported_at: datetime
) -> DataFrame:
    """Upsert one correction per drifted order and return the orders that still differ.

    Corrections are timestamped one microsecond before the export, so later changes take precedence.
    Existing rows are never modified, and the job is idempotent.
    """
    warehouse.recover()
    problem = F.col("problem")
    is_deleted = F.col("problem") == "missing_in_source"
    corrections = find_drifted_orders(documents, warehouse.read(), exported_at).select(
        F.concat(F.lit(_correction_id_prefix(exported_at)), "order_id").alias(
            "change_id"
        ),
        F.when(is_deleted, "D")
        .when(problem == "amount_differs", "R")
        .otherwise("I")
        .alias("op"),
        "order_id",
        F.when(is_deleted, 0.0).otherwise(F.col("source_amount")).alias("amount"),
        format_iso_timestamp(
            timestamp_literal(exported_at - timedelta(microseconds=1))
        ).alias("evt_ts"),
    )
    existing_corrections = warehouse.read().filter(is_correction(exported_at))
    new_corrections = corrections.join(existing_corrections, "change_id", "left_anti")
    upsert_changes(
        warehouse, materialize(stamp_and_project(flag_high_value(new_corrections)))
    )
    return find_drifted_orders(documents, warehouse.read(), exported_at)


def get_corrections_with_state(
    warehouse: DataFrame, exported_at: datetime
) -> DataFrame:
    """Return an export's corrections, each with the current state of its order."""
    since_export = F.col("evt_time") >= timestamp_literal(exported_at)
    value_columns = ("op", "amount", "is_high_value")
    return (
        warehouse.filter(is_correction(exported_at) | since_export)
        .groupBy("order_id")
        .agg(
            last_change_where(is_correction(exported_at), *value_columns).alias("fix"),
            last_change_where(F.lit(True), *value_columns).alias("current"),
        )
        .filter("fix IS NOT NULL")
        .select(
            "order_id",
            *(f"fix.{name}" for name in ("change_id", *value_columns, "evt_time")),
            F.col("current.op").alias("current_op"),
            F.col("current.amount").alias("current_amount"),
        )
    )
