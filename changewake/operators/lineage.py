"""Trace change lineage across the feed, topic, stage and warehouse layers."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.functions.amounts import parse_amount
from changewake.operators.capture import build_cdc_envelopes
from changewake.operators.ingest import parse_valid_events
from changewake.schemas import ARRIVAL_ORDER, STAGING_ORDER

# Sort columns for deduplicating each layer; the last row per change takes precedence.
_DEDUP_ORDER_BY_LAYER = {
    "feed": ("captured_at",),
    "topic": ARRIVAL_ORDER,
    "stage": STAGING_ORDER,
    "warehouse": ("loaded_at",),
}


def build_change_lineage(
    feed: DataFrame, records: DataFrame, staged: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Return each change's last layer, arrival times, delivery counts and whether it was altered.

    All layers are combined in a single shuffle, after partial aggregation within each partition.
    """
    envelopes = build_cdc_envelopes(feed.filter(F.col("document_key").isNotNull()))
    feed_events = envelopes.withColumn("amount", parse_amount(F.col("payload.amount")))
    values = F.struct("order_id", "op", "amount").alias("values")
    layer_dfs = [
        df.select(
            "change_id", F.struct(*_DEDUP_ORDER_BY_LAYER[layer], values).alias(layer)
        )
        for layer, df in zip(
            _DEDUP_ORDER_BY_LAYER,
            (feed_events, parse_valid_events(records), staged, warehouse),
        )
    ]

    def get_first_value(layer: str, name: str) -> Column:
        return F.min(layer)[name]

    reversed_layers = list(reversed(_DEDUP_ORDER_BY_LAYER))
    latest_values = [F.max(layer)["values"] for layer in reversed_layers]
    last_layer = F.coalesce(
        *(F.when(F.count(layer) > 0, layer) for layer in reversed_layers)
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), layer_dfs)
        .groupBy("change_id")
        .agg(
            last_layer.alias("last_hop"),
            *(
                F.coalesce(*latest_values)[name].alias(name)
                for name in ("order_id", "op")
            ),
            (F.least(*latest_values) < F.greatest(*latest_values)).alias("altered"),
            F.count("feed").alias("captured_copies"),
            F.count("topic").alias("published_copies"),
            F.count("stage").alias("staged_copies"),
            get_first_value("feed", "captured_at").alias("first_captured_at"),
            *(
                get_first_value("topic", name).alias(name)
                for name in ("topic_partition", "msg_offset")
            ),
            get_first_value("topic", "published_at").alias("first_published_at"),
            get_first_value("stage", "processed_at").alias("first_processed_at"),
            get_first_value("warehouse", "loaded_at").alias("loaded_at"),
        )
    )
