"""Audit source documents in the change feed, before publishing drops any fields."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.functions.ids import is_delete
from changewake.operators.changes import (
    deduplicate_feed_changes,
    filter_with_event_time,
)
from changewake.operators.history import apply_history_lookups
from changewake.scaling.sequences import last_before
from changewake.storage import materialize

# Output columns of ``exact_update_images``, mapped to the document fields they track.
TRACKED_FIELDS = {"status": "status", "amount_text": "amount", "currency": "currency"}


def audit_changes(feed: DataFrame) -> DataFrame:
    """Count deletes and the changes containing each field, with first and last event times."""
    changes = deduplicate_feed_changes(
        feed, "op", "evt_time", F.map_keys("full_document").alias("fields")
    )
    # Field names are never null, so null is a safe sentinel for a delete.
    field_markers = F.flatten(
        F.array_compact(
            F.array("fields", F.when(is_delete(), F.array(F.lit(None).cast("string"))))
        )
    )
    return (
        changes.select(F.explode(field_markers).alias("mark"), "evt_time")
        .groupBy(
            F.when(F.col("mark").isNull(), "delete").otherwise("field").alias("kind"),
            F.coalesce("mark", F.lit("")).alias("field_name"),
        )
        .agg(
            F.count("*").alias("changes"),
            F.min("evt_time").alias("first_seen"),
            F.max("evt_time").alias("last_seen"),
        )
    )


def compute_field_diffs(feed: DataFrame) -> DataFrame:
    """Return one row per field added, removed or changed since the order's previous document."""
    old_doc = F.col("previous")
    new_doc = F.col("full_document")
    field = F.col("field_name")
    changes = filter_with_event_time(
        deduplicate_feed_changes(
            feed, "order_id", "evt_time", "evt_seq", "full_document"
        )
    )
    diff_kind = (
        F.when(~F.map_contains_key(old_doc, field), "added")
        .when(~F.map_contains_key(new_doc, field), "removed")
        .when(~old_doc[field].eqNullSafe(new_doc[field]), "changed")
    )
    return (
        apply_history_lookups(
            materialize(changes.filter(new_doc.isNotNull())),
            previous=last_before(new_doc),
        )
        .withColumn(
            "field_name",
            F.explode(F.array_union(F.map_keys(old_doc), F.map_keys(new_doc))),
        )
        .select(
            "change_id",
            "field_name",
            "order_id",
            "evt_time",
            diff_kind.alias("diff_kind"),
            old_doc[field].alias("old_value"),
            new_doc[field].alias("new_value"),
        )
        .filter(F.col("diff_kind").isNotNull())
    )


def exact_update_images(
    feed: DataFrame, tracked_fields: Mapping[str, str] = TRACKED_FIELDS
) -> DataFrame:
    """Reconstruct the post-image of each change by replaying updated and removed fields.

    An update's full document is looked up later and may reflect a newer state;
    ``lookup_differs`` flags updates where such a mismatch is detectable.
    """
    written_values = [
        _written_value(field).alias(f"_{name}")
        for name, field in tracked_fields.items()
    ]
    lookup_differs = _lookup_differs().alias("lookup_differs")
    changes = filter_with_event_time(
        deduplicate_feed_changes(
            feed,
            "order_id",
            "evt_time",
            "evt_seq",
            "op",
            lookup_differs,
            *written_values,
        )
    )
    previous_values = {name: last_before(F.col(f"_{name}")) for name in tracked_fields}
    return apply_history_lookups(materialize(changes), **previous_values).select(
        "change_id",
        "order_id",
        "op",
        *(F.coalesce(f"_{name}", name)["text"].alias(name) for name in tracked_fields),
        "lookup_differs",
    )


def _written_value(field: str) -> Column:
    """Return the value written to a field, in a struct to distinguish null from no write."""
    updated_fields = F.col("update_description.updated_fields")

    def wrap_value(value: Column) -> Column:
        return F.struct(value.cast("string").alias("text"))

    return (
        F.when(is_delete(), wrap_value(F.lit(None)))
        .when(F.col("op") != "U", wrap_value(F.col("full_document")[field]))
        .when(
            F.array_contains("update_description.removed_fields", field),
            wrap_value(F.lit(None)),
        )
        .when(
            F.map_contains_key(updated_fields, field), wrap_value(updated_fields[field])
        )
    )


def _lookup_differs() -> Column:
    document = F.col("full_document")

    def is_mismatch(entry: Column) -> Column:
        has_key = F.coalesce(F.map_contains_key(document, entry["key"]), F.lit(False))
        return ~(has_key & document[entry["key"]].eqNullSafe(entry["value"]))

    has_mismatch = F.exists(
        F.map_entries("update_description.updated_fields"), is_mismatch
    )
    return (F.col("op") == "U") & F.coalesce(has_mismatch, F.lit(False))
