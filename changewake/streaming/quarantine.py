"""Streaming staging with a quarantine for rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changewake import schemas, storage
from changewake.operators import ingest
from changewake.sinks.folders import append_once, read_batches
from changewake.sources.topic import stream_topic
from changewake.streaming.runner import start_foreach_batch

QUARANTINED = schemas.struct(schemas.TOPIC_RECORD, reason=schemas.STRING)


def start_stager_with_quarantine(
    spark: SparkSession,
    topic: str,
    stage: str,
    quarantine: str,
    checkpoint: str,
    *,
    every: str | None = None,
    limit: int | None = None,
) -> StreamingQuery:
    """Stage valid records and quarantine the rest with their raw bytes and rejection reason.

    Both writes are idempotent per batch, so a failure between them causes no loss or duplicates.
    """
    if storage.exists(spark, f"{stage}/_spark_metadata"):
        raise ValueError(
            f"another kind of stream writes {stage}; its readers would miss rows"
        )

    def route_batch(parsed_records: DataFrame, batch_name: str) -> None:
        with storage.cached(parsed_records):
            events = ingest.enrich_events(ingest.validate_events(parsed_records))
            append_once(
                ingest.stamp_and_project(events, schemas.ARRIVAL_ORDER),
                stage,
                batch_name,
            )
            append_once(
                ingest.get_rejected_records(parsed_records), quarantine, batch_name
            )

    storage.make_folder(spark, stage)
    storage.make_folder(spark, quarantine)
    records = stream_topic(spark, topic, limit)
    return start_foreach_batch(
        ingest.open_records(records), route_batch, checkpoint, every
    )


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Return all records rejected so far."""
    return read_batches(spark, quarantine, QUARANTINED)
