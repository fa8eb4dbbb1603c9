"""Forecast hourly change volume for topic and cluster capacity planning."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewake.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    as_utc,
    is_weekend,
    period_number,
    period_start,
)
from changewake.operators.changes import filter_with_event_time

# Estimate the daily level from recent weeks only, since traffic grows over time.
RECENT_WINDOW = 14 * DAY


def change_volume_forecast(
    warehouse: DataFrame,
    start: datetime,
    horizon: timedelta = 7 * DAY,
    history: timedelta = 35 * DAY,
) -> DataFrame:
    """Return hourly forecast and actual change counts from ``start``, fitted on earlier hours only.

    The forecast is the recent daily volume for weekdays or weekends, times that hour's share of
    daily volume. Both are medians, so past outages and traffic spikes are not projected forward.
    """
    start_hour = (as_utc(start) - EPOCH) // HOUR
    hourly_counts = _count_hourly_changes(
        warehouse, start_hour - history // HOUR, start_hour + horizon // HOUR
    )
    hour = F.col("hour")
    actual = F.col("actual_changes")
    is_past = hour < start_hour
    is_recent = hour >= start_hour - RECENT_WINDOW // HOUR

    # From here on there is one row per hour of the history and the horizon.
    day_window = Window.partitionBy(F.floor(hour / 24))
    full_day_volume = F.when(
        F.count_if(is_past).over(day_window) == 24, F.sum(actual).over(day_window)
    )
    recent_volume = F.when(is_recent, F.col("day_volume"))
    level = F.coalesce(
        F.median(recent_volume).over(Window.partitionBy(is_weekend("hour_start"))),
        F.median(recent_volume).over(Window.partitionBy()),
    )
    hourly_share = F.median(actual / F.col("day_volume")).over(
        Window.partitionBy(F.pmod(hour, 24))
    )
    forecast = F.try_divide(
        level * F.col("share"), 24 * F.avg("share").over(Window.partitionBy())
    )
    return (
        hourly_counts.withColumn("day_volume", F.nullifzero(full_day_volume))
        .withColumn("share", hourly_share)
        .withColumn("forecast_changes", F.coalesce(forecast, F.lit(0.0)))
        .filter(~is_past)
        .select("hour_start", "actual_changes", "forecast_changes")
    )


def _count_hourly_changes(
    warehouse: DataFrame, start_hour: int, end_hour: int
) -> DataFrame:
    """Count the changes in every hour of a range, given in hours since the epoch."""
    counts = (
        filter_with_event_time(warehouse)
        .groupBy(period_number("evt_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("actual_changes"))
    )
    all_hours = warehouse.sparkSession.range(
        start_hour, end_hour, numPartitions=1
    ).toDF("hour")
    return (
        all_hours.join(counts, "hour", "left")
        .fillna(0)
        .withColumn("hour_start", period_start(F.col("hour"), HOUR))
    )
