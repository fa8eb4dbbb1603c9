"""Convert database change events to keyed JSON records. All steps support streaming DataFrames."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake import schemas
from changewake.functions.evaluation import evaluate_once
from changewake.functions.ids import document_id, op_code, pseudonymize
from changewake.functions.times import format_cluster_time
from changewake.session import create_literal_df

Defaults = Mapping[str, str | None]

# The document fields to publish, with the default to use when a field is missing.
PAYLOAD_DEFAULTS = {
    "order_id": "",
    "user_id": "",
    "status": "",
    "amount": "0",
    "currency": "USD",
}

IDENTIFYING_FIELDS = ("order_id", "user_id")


def identify_changes(feed: DataFrame) -> DataFrame:
    """Add ``change_id``, ``op``, ``order_id`` and ``evt_ts``.

    ``order_id`` is the document key rather than the business id, since deletes carry only the key.
    It is null for events that are not tied to a document, such as ``drop``.
    """
    return feed.withColumns(
        {
            "change_id": F.col("resume_token"),
            "op": op_code(F.col("operation_type")),
            "order_id": document_id(F.col("document_key")),
            "evt_ts": format_cluster_time(F.col("cluster_time")),
        }
    )


def project_payload(
    feed: DataFrame, defaults: Defaults = PAYLOAD_DEFAULTS
) -> DataFrame:
    """Add ``payload`` with the fields in ``defaults``, defaulting missing ones. Nulls stay null."""
    document = F.col("full_document")
    values = [
        F.when(F.map_contains_key(document, field), document[field]).otherwise(default)
        for field, default in defaults.items()
    ]
    return feed.withColumn(
        "payload", F.map_from_arrays(F.lit(list(defaults)), F.array(*values))
    )


def build_cdc_envelopes(
    feed: DataFrame, defaults: Defaults = PAYLOAD_DEFAULTS
) -> DataFrame:
    """Build one CDC envelope per feed row, with its capture timestamp."""
    return project_payload(identify_changes(feed), defaults).select(
        *schemas.ENVELOPE.names, "captured_at"
    )


def mask_identifiers(
    envelopes: DataFrame, secret: str, fields: Collection[str] = IDENTIFYING_FIELDS
) -> DataFrame:
    """Replace the key and the payload's ``fields`` with deterministic pseudonyms.

    The secret is passed as data, since a literal would appear in query plans and event logs.
    """
    if not secret:
        raise ValueError("without a secret, anyone could match pseudonyms to ids")
    secret_df = create_literal_df(
        envelopes.sparkSession,
        [{"secret": secret}],
        schemas.struct(secret=schemas.STRING),
    )
    key = F.col("_secret")
    masked_payload = F.transform_values(
        "payload",
        lambda field, value: F.when(
            field.isin(*fields), pseudonymize(value, key)
        ).otherwise(value),
    )
    return (
        envelopes.withColumn("_secret", evaluate_once(secret_df.scalar()))
        .withColumns(
            {
                "order_id": pseudonymize(F.col("order_id"), key),
                "payload": masked_payload,
            }
        )
        .drop("_secret")
    )


def encode_records(envelopes: DataFrame) -> DataFrame:
    """Serialize the key and JSON envelope as UTF-8 bytes, with the capture timestamp.

    An empty ``order_id`` produces a record with a null key.
    """
    envelope_json = F.to_json(
        F.struct(*schemas.ENVELOPE.names), {"ignoreNullFields": "false"}
    )
    return envelopes.select(
        F.nullif("order_id", F.lit("")).cast("binary").alias("msg_key"),
        envelope_json.cast("binary").alias("msg_value"),
        F.col("captured_at").alias("published_at"),
        "change_id",
    )
