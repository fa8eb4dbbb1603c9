"""Compute anomaly scores for orders from their change histories.

Each feature is compared with its empirical distribution over all orders: the smaller a value's
upper-tail probability, the higher its surprisal. The score sums these surprisals, as in Li et
al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions".
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewake.functions.amounts import finite_or_null
from changewake.functions.ids import is_delete, is_insert
from changewake.functions.times import HOUR, period_number, seconds_between
from changewake.operators.changes import with_event_time
from changewake.storage import materialize

# Log-scale bins are about 19% apart, which limits each feature to a few thousand bins at most.
BINS_PER_DOUBLING = 4


def extract_order_features(warehouse: DataFrame) -> DataFrame:
    """Return one row of history features per order. Higher values are always more anomalous."""
    amount = F.when(~is_delete(), finite_or_null("amount"))
    hourly_stats = (
        with_event_time(warehouse)
        .groupBy("order_id", period_number("evt_time", HOUR))
        .agg(
            F.count("*").alias("changes"),
            F.count("evt_time").alias("timed"),
            F.min("evt_time").alias("first"),
            F.max("evt_time").alias("last"),
            F.count_if(is_insert()).alias("inserts"),
            F.count_if(F.col("op") == "R").alias("replaces"),
            F.count_if(is_delete()).alias("deletes"),
            F.count_if(~is_delete() & F.coalesce(amount <= 0, F.lit(True))).alias(
                "bad_amounts"
            ),
            F.min(F.log2(amount)).alias("lowest"),
            F.max(F.log2(amount)).alias("highest"),
        )
    )
    return hourly_stats.groupBy("order_id").agg(
        F.sum("changes").alias("changes"),
        F.max("timed").alias("peak_hourly_changes"),
        F.zeroifnull(seconds_between(F.min("first"), F.max("last")) / 3600).alias(
            "active_hours"
        ),
        F.abs(F.sum("inserts") - 1).alias("missing_or_extra_inserts"),
        F.sum("replaces").alias("replaces"),
        F.sum("deletes").alias("deletes"),
        F.sum("bad_amounts").alias("bad_amounts"),
        F.zeroifnull(F.max("highest") - F.min("lowest")).alias("amount_doublings"),
    )


def score_order_anomalies(warehouse: DataFrame) -> DataFrame:
    """Return each order's features, ``score`` and top contributing feature (``main_reason``).

    A feature with a tail probability of 1 in 1,000 adds 3; the least anomalous history scores 0.
    """
    orders = materialize(extract_order_features(warehouse))
    feature_cols = orders.columns[1:]
    bins = {
        name: F.floor(F.log2(F.col(name) + 1) * BINS_PER_DOUBLING)
        for name in feature_cols
    }
    binned = [
        F.struct(F.lit(name).alias("trait"), bins[name].alias("bin"))
        for name in feature_cols
    ]
    feature_window = Window.partitionBy("trait")
    tail_count = F.sum("count").over(feature_window.orderBy(F.desc("bin")))
    surprisals = materialize(
        orders.select(F.inline(F.array(*binned)))
        .groupBy("trait", "bin")
        .count()
        .select(
            "trait",
            "bin",
            F.log10(F.sum("count").over(feature_window) / tail_count).alias("surprise"),
        )
    )

    scored = orders
    for name in feature_cols:
        lookup = surprisals.filter(F.col("trait") == name).select(
            F.col("bin").alias(f"{name}_bin"),
            F.col("surprise").alias(f"{name}_surprise"),
        )
        scored = scored.join(F.broadcast(lookup), bins[name] == F.col(f"{name}_bin"))
    contributions = {name: F.col(f"{name}_surprise") for name in feature_cols}
    reasons = [
        F.struct(contributions[name].alias("part"), F.lit(name).alias("name"))
        for name in feature_cols
    ]
    score = sum(contributions.values())
    return scored.select(
        "order_id",
        score.alias("score"),
        F.when(score > 0, F.greatest(*reasons)["name"]).alias("main_reason"),
        *feature_cols,
    )
