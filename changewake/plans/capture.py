"""Queries that capture the change feed and publish it to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.operators import capture, ingest
from changewake.sinks.topic import publish_records
from changewake.sources.dataset import Dataset
from changewake.sources.replay import replay_by_timestamp
from changewake.sources.topic import read_topic
from changewake.storage import create_run_folder
from changewake.streaming.replication import start_publisher

# Not for production: anyone who knows the secret can match pseudonyms to ids.
EXAMPLE_SECRET = "example-mask-secret"


def envelope_columns() -> list:
    """Return the envelope columns, with the payload flattened into ``payload_*`` columns."""
    payload_cols = [
        F.col("payload")[name].alias(f"payload_{name}")
        for name in capture.PAYLOAD_DEFAULTS
    ]
    return ["change_id", "op", "order_id", *payload_cols, "evt_ts"]


def normalize_ops(spark: SparkSession, folder: str) -> DataFrame:
    """Map each change event to its one-letter operation code."""
    changes = capture.identify_changes(Dataset(spark, folder).feed)
    return changes.select("resume_token", "operation_type", "op")


def project_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Select the five published fields of each change event, using defaults for missing fields."""
    payload_cols = [
        F.col("payload")[name].alias(name) for name in capture.PAYLOAD_DEFAULTS
    ]
    return capture.project_payload(Dataset(spark, folder).feed).select(
        "resume_token", *payload_cols
    )


def build_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the CDC envelope for each change event."""
    return capture.build_cdc_envelopes(Dataset(spark, folder).feed).select(
        *envelope_columns()
    )


def keyed_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the whole feed in one batch and return the decoded topic records."""
    return _publish_single_batch(
        capture.build_cdc_envelopes(Dataset(spark, folder).feed)
    )


def capture_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed to a topic, restarting between batches, and return the decoded records."""
    run_folder = create_run_folder(spark, "publish")
    for feed in replay_by_timestamp(Dataset(spark, folder).feed, "captured_at"):
        start_publisher(
            spark, feed, f"{run_folder}/topic", f"{run_folder}/checkpoint"
        ).awaitTermination()
    return _read_decoded_topic(spark, f"{run_folder}/topic")


def mask_identifiers(
    spark: SparkSession, folder: str, *, secret: str = EXAMPLE_SECRET
) -> DataFrame:
    """Publish as in ``keyed_publish``, replacing order and user ids with deterministic pseudonyms.

    The feed is not replayed as a stream, because that would write unmasked ids to storage.
    """
    envelopes = capture.build_cdc_envelopes(Dataset(spark, folder).feed)
    return _publish_single_batch(capture.mask_identifiers(envelopes, secret))


def _publish_single_batch(envelopes: DataFrame) -> DataFrame:
    topic = create_run_folder(envelopes.sparkSession, "topic")
    publish_records(capture.encode_records(envelopes), topic, "backfill")
    return _read_decoded_topic(envelopes.sparkSession, topic)


def _read_decoded_topic(spark: SparkSession, topic: str) -> DataFrame:
    parsed_records = ingest.open_records(read_topic(spark, topic))
    return parsed_records.select(
        F.col("key_text").alias("msg_key"), *envelope_columns()
    )
