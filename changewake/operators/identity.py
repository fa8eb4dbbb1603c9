"""Entity resolution for document keys that refer to the same order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.functions.ids import is_blank
from changewake.operators.changes import deduplicate_topic_changes
from changewake.scaling.components import connected_components
from changewake.scaling.joins import lookup_join
from changewake.scaling.sequences import annotate, min_before
from changewake.storage import materialize


def resolve_order_identities(records: DataFrame) -> DataFrame:
    """Group keys transitively linked by shared business ids, using the minimum key as group id.

    Each key is linked only to the minimum key with the same business id, avoiding all-pairs edges.
    Only keys that share an id are included in the connected components iteration.
    """
    business_id = F.when(~is_blank("business_order_id"), F.col("business_order_id"))
    id_pairs = materialize(
        deduplicate_topic_changes(records, "order_id", business_id.alias("business_id"))
        .filter(~is_blank("order_id"))
        .drop("change_id")
        .distinct()
    )
    candidate_edges = annotate(
        id_pairs.filter(F.col("business_id").isNotNull()),
        ["business_id"],
        ["order_id"],
        lesser_key=min_before(F.col("order_id")),
    )
    edges = materialize(candidate_edges.select("order_id", "lesser_key").dropna())
    components = connected_components(edges).toDF("order_id", "group_id")

    # Count each business id only for its minimum key: add 1 per id pair and subtract 1 per edge.
    id_counts = id_pairs.select(
        "order_id", F.col("business_id").isNotNull().cast("int").alias("ids")
    )
    resolved_keys = materialize(
        id_counts.unionByName(edges.select("order_id", F.lit(-1).alias("ids")))
        .unionByName(components, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.coalesce(F.min("group_id"), "order_id").alias("group_id"),
            F.sum("ids").alias("ids"),
        )
    )
    multi_key_groups = materialize(
        resolved_keys.groupBy("group_id")
        .agg(F.count("*").alias("group_keys"), F.sum("ids").alias("group_ids"))
        .filter(F.col("group_keys") > 1)
    )
    return lookup_join(resolved_keys, multi_key_groups, ["group_id"], "left").select(
        "order_id",
        "group_id",
        F.coalesce("group_keys", F.lit(1)).alias("group_keys"),
        F.coalesce("group_ids", "ids").alias("group_business_ids"),
    )
