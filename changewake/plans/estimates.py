"""Queries backed by sketches and machine learning models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.functions.times import timestamp_literal
from changewake.models import cancellation, forecast, odds, unusual
from changewake.operators import latency, sketches
from changewake.sinks.folders import publish
from changewake.sources.dataset import Dataset
from changewake.storage import materialize, create_run_folder


def approx_unique_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct orders from stored daily sketches."""
    daily_sketches = sketches.build_daily_order_sketches(
        Dataset(spark, folder).warehouse
    )
    return sketches.estimate_unique_orders(
        publish(daily_sketches, create_run_folder(spark, "order-sketches"))
    )


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily source-to-warehouse latency percentiles in bounded memory."""
    return latency.estimate_latency_percentiles(Dataset(spark, folder).warehouse)


def approx_hot_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that account for at least 0.1% of all changes, in bounded memory."""
    return sketches.find_hot_orders(Dataset(spark, folder).warehouse)


def approx_loaded_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Check which staged changes are definitely new, using a stored Bloom filter of loaded ids."""
    dataset = Dataset(spark, folder)
    filter_folder = create_run_folder(spark, "loaded-filter")
    sketches.LoadedFilter.build(dataset.warehouse).save(filter_folder)
    return sketches.LoadedFilter.load(spark, filter_folder).screen(dataset.staged)


def status_outcome_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute completion and cancellation probabilities for each open order status."""
    return odds.compute_outcome_probabilities(Dataset(spark, folder).records)


def cancellation_risk_model(
    spark: SparkSession,
    folder: str,
    *,
    start: datetime = datetime(2024, 2, 29, tzinfo=UTC),
    end: datetime = datetime(2024, 3, 5, tzinfo=UTC),
) -> DataFrame:
    """Return the cancellation risk and actual outcome of orders created in ``[start, end)``.

    The model is trained only on orders whose outcome was known at ``start``, then saved and
    reloaded for scoring.
    """
    orders = materialize(cancellation.get_placed_orders(Dataset(spark, folder).records))
    created_at = F.col("created_at")
    model_folder = create_run_folder(spark, "cancellation-model")
    cancellation.CancellationModel.fit(orders, known_until=start).save(model_folder)
    new_orders = orders.filter(
        (created_at >= timestamp_literal(start)) & (created_at < timestamp_literal(end))
    )
    scored = cancellation.CancellationModel.load(spark, model_folder).score(new_orders)
    return scored.select("order_id", "created_at", "cancelled", "risk")


def change_volume_forecast(
    spark: SparkSession,
    folder: str,
    *,
    start: datetime = datetime(2024, 2, 5, tzinfo=UTC),
) -> DataFrame:
    """Return a one-week forecast of hourly change volume alongside the actual counts."""
    return forecast.change_volume_forecast(Dataset(spark, folder).warehouse, start)


def unusual_order_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's anomaly score from its change rate, operations and amount changes."""
    return unusual.score_order_anomalies(Dataset(spark, folder).warehouse)
