"""Order state, history and outcomes."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from changewake.operators import documents, history, identity, outcomes, state
from changewake.sinks.folders import publish
from changewake.sources.dataset import Dataset
from changewake.storage import create_run_folder

EXAMPLE_AS_OF_TIMES = (
    datetime(2024, 1, 15, tzinfo=UTC),
    datetime(2024, 2, 1, tzinfo=UTC),
)


def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stored change for each order, including ties and deletes."""
    return state.latest_state(Dataset(spark, folder).warehouse)


def last_change_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time of each order's latest change."""
    return state.get_last_change_times(Dataset(spark, folder).warehouse)


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest change for each active (non-deleted) order."""
    return state.current_orders(Dataset(spark, folder).warehouse)


def orders_as_of(
    spark: SparkSession,
    folder: str,
    *,
    moments: Collection[datetime] = EXAMPLE_AS_OF_TIMES
) -> DataFrame:
    """Return active orders and their amounts as of each timestamp in ``moments``."""
    return state.orders_as_of(Dataset(spark, folder).warehouse, moments)


def daily_order_book(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and value of active orders at the end of each day."""
    return state.daily_order_book(Dataset(spark, folder).warehouse)


def per_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Number each order's changes chronologically."""
    return history.number_order_changes(Dataset(spark, folder).warehouse)


def lifecycle_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid lifecycle transitions in order histories."""
    return history.find_lifecycle_violations(Dataset(spark, folder).warehouse)


def deletion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cancellation with the order's previous amount."""
    return history.audit_deletions(Dataset(spark, folder).warehouse)


def order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an SCD Type 2 table of each order's status, amount and currency."""
    versions = history.order_versions(Dataset(spark, folder).records)
    return publish(versions, create_run_folder(spark, "order-versions"))


def change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which document fields appear at the source and when, plus the delete count."""
    return documents.audit_changes(Dataset(spark, folder).feed)


def field_level_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each change to a document field with its old and new values."""
    return documents.compute_field_diffs(Dataset(spark, folder).feed)


def exact_update_images(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the post-image of each order change from the update deltas."""
    return documents.exact_update_images(Dataset(spark, folder).feed)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize status transitions and the time spent in the previous status."""
    return outcomes.summarize_status_transitions(Dataset(spark, folder).records)


def order_outcome_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize orders completed or cancelled within three days, by creation date."""
    return outcomes.build_outcome_cohorts(Dataset(spark, folder).records)


def user_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize active, completed and cancelled orders per user and currency."""
    return outcomes.summarize_user_orders(Dataset(spark, folder).records)


def top_live_orders(spark: SparkSession, folder: str, *, top: int = 100) -> DataFrame:
    """Return the largest active high-value orders per currency."""
    return outcomes.top_live_orders(Dataset(spark, folder).records, top)


def order_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group document keys that resolve to the same order through shared business IDs."""
    return identity.resolve_order_identities(Dataset(spark, folder).records)
