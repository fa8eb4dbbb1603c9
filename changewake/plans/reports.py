"""Warehouse reports."""

from pyspark.sql import DataFrame, SparkSession

from changewake.jobs.reporting import run_reports
from changewake.operators import reports
from changewake.sources.dataset import Dataset
from changewake.sources.warehouse import (
    VIEW_NAME,
    register_warehouse_view,
    query_warehouse,
)
from changewake.storage import create_run_folder

EXAMPLE_ORDER = "659200807c41d9e2ff000001"

# Orders with at least one high-value change and at least one delete.
EXAMPLE_STATEMENT = """
SELECT order_id, count(*) AS changes, max(amount) AS peak_amount, max(loaded_at) AS last_loaded_at
FROM orders_analytics
GROUP BY order_id
HAVING bool_or(is_high_value) AND bool_or(op = 'D')
"""


def warehouse_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Register the warehouse as the ``orders_analytics`` view and return it."""
    return register_warehouse_view(spark, Dataset(spark, folder).path(VIEW_NAME))


def warehouse_adhoc_sql(
    spark: SparkSession, folder: str, *, statement: str = EXAMPLE_STATEMENT
) -> DataFrame:
    """Run an ad hoc SQL statement against ``orders_analytics``."""
    return query_warehouse(spark, Dataset(spark, folder).path(VIEW_NAME), statement)


def warehouse_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five standard reports and return a single summary row."""
    return run_reports(
        spark,
        Dataset(spark, folder).path(VIEW_NAME),
        create_run_folder(spark, "reports"),
    )


def op_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored changes per operation."""
    return reports.op_counts(Dataset(spark, folder).warehouse)


def op_counts_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored changes per operation, sorted by operation."""
    return reports.op_counts_sorted(Dataset(spark, folder).warehouse)


def high_value_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return all high-value changes."""
    return reports.filter_high_value_changes(Dataset(spark, folder).warehouse)


def high_value_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all high-value changes, newest first."""
    return reports.high_value_orders(Dataset(spark, folder).warehouse)


def latest_state_limit(
    spark: SparkSession, folder: str, *, rows: int = 10
) -> DataFrame:
    """Return the latest state per order, limiting the result to ``rows`` rows."""
    return reports.latest_state_limit(Dataset(spark, folder).warehouse, rows)


def avg_load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean latency from source change to warehouse load."""
    return reports.avg_load_latency(Dataset(spark, folder).warehouse)


def warehouse_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse's change count, distinct order count and total amount."""
    return reports.warehouse_totals(Dataset(spark, folder).warehouse)


def order_event_count(
    spark: SparkSession, folder: str, *, order_id: str = EXAMPLE_ORDER
) -> DataFrame:
    """Count the stored changes for one order."""
    return reports.order_event_count(Dataset(spark, folder).warehouse, order_id)


def activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate changes, orders and amounts by day and operation, with all subtotals."""
    return reports.build_activity_rollup(Dataset(spark, folder).warehouse)


def order_audit_sample(
    spark: SparkSession, folder: str, *, share: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return the full histories of a deterministic sample of orders."""
    return reports.sample_order_histories(Dataset(spark, folder).warehouse, share, seed)
