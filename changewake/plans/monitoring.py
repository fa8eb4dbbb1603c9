"""Monitoring of replication completeness, ordering, latency and data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changewake.jobs.reporting import check_stage
from changewake.operators import delivery, latency, quality, topic_health
from changewake.plans.upkeep import EXAMPLE_EXPORT_TIME
from changewake.sources.dataset import Dataset
from changewake.storage import create_run_folder


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes lost between the change feed, topic, staging layer and warehouse."""
    data = Dataset(spark, folder)
    return delivery.reconcile_delivery(
        data.feed, data.records, data.staged, data.warehouse
    )


def source_reconciliation(
    spark: SparkSession, folder: str, *, exported_at: datetime = EXAMPLE_EXPORT_TIME
) -> DataFrame:
    """Find orders whose replicated state has drifted from the source snapshot."""
    data = Dataset(spark, folder)
    return delivery.reconcile_source(
        data.documents, data.records, data.staged, data.warehouse, exported_at
    )


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report changes published more than once and whether their duplicates conflict."""
    return delivery.build_redelivery_report(Dataset(spark, folder).records)


def ordering_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes published after a newer change to the same order."""
    return delivery.find_ordering_violations(Dataset(spark, folder).records)


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing offset ranges in each partition."""
    return topic_health.find_offset_gaps(Dataset(spark, folder).records)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each consumer group's lag at every offset commit."""
    data = Dataset(spark, folder)
    return topic_health.compute_consumer_lag(data.commits, data.records)


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Report each partition's volume, peak rate, hottest key and shared keys."""
    return topic_health.compute_partition_load(Dataset(spark, folder).records)


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact latency percentiles and alert threshold breaches per pipeline stage."""
    return latency.compute_latency_percentiles(Dataset(spark, folder).warehouse)


def publish_lag_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Compare hourly write-to-publish lag with the SLA."""
    data = Dataset(spark, folder)
    return latency.compute_publish_lag_sla(data.feed, data.records)


def lag_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of sustained load lag, with their start, end and size."""
    return latency.lag_incidents(Dataset(spark, folder).warehouse)


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged rows that each candidate watermark delay would drop."""
    return latency.profile_lateness(Dataset(spark, folder).staged)


def malformed_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the record rejection rate with its target, per day and overall."""
    return quality.compute_malformed_rate(Dataset(spark, folder).records)


def stage_expectations(spark: SparkSession, folder: str) -> DataFrame:
    """Run data quality checks on staged rows and report failures per day and check."""
    return check_stage(
        Dataset(spark, folder).staged, create_run_folder(spark, "failing-rows")
    )


def envelope_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the published fields and JSON types with the envelope schema."""
    return quality.detect_envelope_schema_drift(Dataset(spark, folder).records)


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score the hourly volume of loaded changes against daily and weekly seasonality."""
    return quality.score_volume_anomalies(Dataset(spark, folder).warehouse)


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose amount is an outlier for their currency."""
    return quality.find_amount_outliers(Dataset(spark, folder).documents)
