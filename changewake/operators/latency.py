"""Measure latency between pipeline layers against SLA targets."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewake import schemas
from changewake.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    micros_between,
    seconds_between,
    add_duration,
    utc_date,
)
from changewake.operators.changes import (
    deduplicate_feed_changes,
    filter_with_event_time,
    with_event_time,
)
from changewake.operators.ingest import parse_valid_events
from changewake.scaling.percentiles import exact_percentiles
from changewake.scaling.sequences import Sequences, max_before
from changewake.session import create_literal_df
from changewake.storage import materialize

# SLA targets: write-to-publish latency, Spark processing latency and the alert threshold.
PUBLISH_TARGET_MS = 100
PROCESSING_TARGET_MS = 1000
ALERT_SEC = 5

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
CANDIDATE_DELAYS_SEC = (5, 60, 600, 3600, 86400)

STAGES = {
    "event_to_stage": ("evt_time", "processed_at"),
    "stage_to_load": ("processed_at", "loaded_at"),
    "event_to_load": ("evt_time", "loaded_at"),
}


def _percentiles_with_unit(unit: str) -> dict[str, float]:
    return {f"{name}_{unit}": fraction for name, fraction in PERCENTILES.items()}


def compute_latency_percentiles(
    warehouse: DataFrame, alert_sec: float = ALERT_SEC
) -> DataFrame:
    """Compute exact latency percentiles and count ``alert_sec`` breaches for each of ``STAGES``."""
    stage_structs = [
        F.struct(
            F.lit(name).alias("stage"), seconds_between(*timestamp_cols).alias("delay")
        )
        for name, timestamp_cols in STAGES.items()
    ]
    percentiles = _percentiles_with_unit("sec") | {"max_sec": 1.0}
    counts = {
        "measured": F.col("delay").isNotNull(),
        "breaches": F.col("delay") > alert_sec,
    }
    latencies = with_event_time(warehouse).select(F.inline(F.array(*stage_structs)))
    all_stages = create_literal_df(
        warehouse.sparkSession,
        [{"stage": name} for name in STAGES],
        schemas.struct(stage=schemas.STRING),
    )
    stage_stats = exact_percentiles(latencies, ["stage"], "delay", percentiles, counts)
    return (
        all_stages.join(stage_stats, "stage", "left")
        .fillna(0, list(counts))
        .select("stage", "measured", *percentiles, "breaches")
    )


def estimate_latency_percentiles(
    warehouse: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate daily event-to-load latency percentiles, with rank error up to ``1 / accuracy``."""
    percentiles = _percentiles_with_unit("sec")
    latency = seconds_between("evt_time", "loaded_at")
    estimates = F.percentile_approx(latency, list(percentiles.values()), accuracy)
    return (
        filter_with_event_time(warehouse)
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("measured"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def compute_publish_lag_sla(
    feed: DataFrame, records: DataFrame, target_ms: float = PUBLISH_TARGET_MS
) -> DataFrame:
    """Compute hourly lag percentiles and SLA misses, from database write to first publication."""
    writes = deduplicate_feed_changes(feed, "wall_time").filter(
        F.col("wall_time").isNotNull()
    )
    first_publishes = (
        parse_valid_events(records)
        .groupBy("change_id")
        .agg(F.min("published_at").alias("sent_at"))
    )
    lags = writes.join(first_publishes, "change_id").select(
        floor_time("wall_time", HOUR).alias("hour_start"),
        (micros_between("wall_time", "sent_at") / 1000).alias("lag_ms"),
    )
    counts = {"changes": F.lit(True), "missed": F.col("lag_ms") >= target_ms}
    return exact_percentiles(
        materialize(lags),
        ["hour_start"],
        "lag_ms",
        _percentiles_with_unit("ms"),
        counts,
    )


def lag_incidents(
    warehouse: DataFrame,
    alert_sec: float = ALERT_SEC,
    bucket_size: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Find runs of time buckets in which most changes loaded with a lag above ``alert_sec``.

    Only a healthy bucket ends an incident; an empty bucket does not.
    """
    lag = seconds_between("evt_time", "loaded_at")
    buckets = (
        filter_with_event_time(warehouse)
        .groupBy(floor_time("loaded_at", bucket_size).alias("start"))
        .agg(
            F.count("*").alias("changes"),
            F.count_if(lag > alert_sec).alias("slow"),
            F.max(lag).alias("max_lag"),
        )
    )
    is_degraded = F.col("slow") * 2 > F.col("changes")
    return (
        # This unpartitioned window has one row per bucket, so it grows with time, not data volume.
        buckets.withColumn(
            "good_so_far", F.count_if(~is_degraded).over(Window.orderBy("start"))
        )
        .filter(is_degraded)
        .groupBy("good_so_far")
        .agg(
            F.min("start").alias("started_at"),
            add_duration(F.max("start"), bucket_size).alias("ended_at"),
            F.sum("changes").alias("changes"),
            F.sum("slow").alias("slow_changes"),
            F.max("max_lag").alias("max_lag_sec"),
        )
        .drop("good_so_far")
    )


def profile_lateness(
    staged: DataFrame, delays_sec: Sequence[int] = CANDIDATE_DELAYS_SEC
) -> DataFrame:
    """Count the late rows each candidate watermark delay would drop, and the orders affected.

    Lateness is measured against the maximum event time of all earlier batches. Each batch is
    sorted by ascending event time, so rows in the same batch cannot make each other late.
    """
    if min(delays_sec) <= 0:
        raise ValueError("delays must be positive")
    # Salt with the input partition id to break ties, so large runs of identical rows can be split.
    salted = filter_with_event_time(staged.select("order_id", "evt_ts", "processed_at"))
    salted = salted.withColumn("salt", F.spark_partition_id())
    sort_columns = ["processed_at", "evt_time", "salt"]
    timeline = Sequences.of(salted, [], sort_columns, total=staged.count())
    annotated = timeline.annotate(salted, newest=max_before(F.col("evt_time")))
    lateness = seconds_between("evt_time", "newest")
    counts_by_order = annotated.groupBy("order_id").agg(
        F.count("*").alias("timed"),
        F.array(*(F.count_if(lateness >= delay) for delay in delays_sec)).alias("late"),
    )
    profile = [
        F.struct(
            F.lit(delay).cast("long").alias("delay_sec"),
            F.coalesce(F.sum("timed"), F.lit(0)).alias("timed_rows"),
            F.coalesce(F.sum(F.col("late")[index]), F.lit(0)).alias("late_rows"),
            F.count_if(F.col("late")[index] > 0).alias("late_orders"),
        )
        for index, delay in enumerate(delays_sec)
    ]
    return (
        counts_by_order.agg(F.array(*profile).alias("profile"))
        .select(F.inline("profile"))
        .withColumn("late_pct", F.try_divide(100.0 * F.col("late_rows"), "timed_rows"))
    )
