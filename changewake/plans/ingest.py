"""Ingestion from the topic to the staging layer, as individual steps and end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake import schemas
from changewake.functions.ids import decode_utf8
from changewake.jobs import backfill, reporting
from changewake.operators import ingest
from changewake.plans.capture import envelope_columns
from changewake.sources.dataset import Dataset
from changewake.sources.replay import as_backlog, replay_by_timestamp
from changewake.sources.stage import read_stage
from changewake.sources.topic import read_topic, stream_topic
from changewake.storage import create_run_folder
from changewake.streaming.catch_up import DEFAULT_RECORD_LIMIT, catch_up
from changewake.streaming.quarantine import (
    read_quarantine,
    start_stager_with_quarantine,
)
from changewake.streaming.replication import start_stager
from changewake.streaming.runner import start_parquet_append

_POSITION_COLUMNS = ("topic_partition", "msg_offset")
_VALUE_COLUMNS = ("op", "order_id", "amount", "is_high_value", "evt_ts")


def topic_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic from the earliest offset and return each record with its value size."""
    run_dir = create_run_folder(spark, "subscription")
    for topic in replay_by_timestamp(Dataset(spark, folder).records, "published_at"):
        records = stream_topic(spark, topic)
        start_parquet_append(
            records, f"{run_dir}/records", f"{run_dir}/checkpoint"
        ).awaitTermination()
    return read_topic(spark, f"{run_dir}/records").select(
        *_POSITION_COLUMNS,
        decode_utf8("msg_key").alias("key_text"),
        F.octet_length("msg_value").cast("long").alias("value_bytes"),
        "published_at",
    )


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each record's key and value as UTF-8, replacing invalid bytes with U+FFFD."""
    decoded = ingest.decode_records(Dataset(spark, folder).records)
    value_text = F.make_valid_utf8("value_text").alias("value_text")
    return decoded.select(*_POSITION_COLUMNS, "key_text", value_text)


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's parse status and payload entry count."""
    return ingest.parse_envelopes(
        ingest.decode_records(Dataset(spark, folder).records)
    ).select(
        *_POSITION_COLUMNS,
        F.col("envelope").isNotNull().alias("has_envelope"),
        "envelope.change_id",
        F.array_size(F.map_keys("envelope.payload"))
        .cast("long")
        .alias("payload_entries"),
    )


def flatten_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each record's envelope into columns, which are null if the envelope is missing."""
    return _read_parsed_records(spark, folder).select(
        *_POSITION_COLUMNS, *envelope_columns()
    )


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the envelopes of records that pass validation."""
    return ingest.validate_events(_read_parsed_records(spark, folder)).select(
        *_POSITION_COLUMNS, *envelope_columns()
    )


def extract_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed amount of each valid record."""
    events = ingest.extract_amounts(
        ingest.validate_events(_read_parsed_records(spark, folder))
    )
    return events.select(
        *_POSITION_COLUMNS, F.col("payload")["amount"].alias("amount_text"), "amount"
    )


def flag_high_value(spark: SparkSession, folder: str) -> DataFrame:
    """Add the high-value flag to each valid record."""
    return ingest.flag_high_value(extract_amounts(spark, folder)).drop("amount_text")


def stamp_and_project(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the topic's records into staged rows in a single batch."""
    return ingest.stamp_and_project(
        ingest.parse_valid_events(Dataset(spark, folder).records)
    )


def streaming_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, validate and enrich the topic as a stream, and return the staged rows."""
    run_dir = create_run_folder(spark, "staging")
    for topic in replay_by_timestamp(Dataset(spark, folder).records, "published_at"):
        start_stager(
            spark, topic, f"{run_dir}/stage", f"{run_dir}/checkpoint"
        ).awaitTermination()
    return read_stage(spark, f"{run_dir}/stage")


def parquet_stream_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the topic to Parquet, keeping the payload's business ID, user, status and currency."""
    run_dir = create_run_folder(spark, "staging")
    for topic in replay_by_timestamp(Dataset(spark, folder).records, "published_at"):
        events = ingest.parse_valid_events(stream_topic(spark, topic))
        staged = ingest.stamp_and_project(events, keep=list(ingest.PAYLOAD_COLUMNS))
        start_parquet_append(
            staged, f"{run_dir}/stage", f"{run_dir}/checkpoint"
        ).awaitTermination()
    return read_stage(spark, f"{run_dir}/stage", staged.schema).drop("processed_at")


def rate_limited_catch_up(
    spark: SparkSession, folder: str, *, record_limit: int = DEFAULT_RECORD_LIMIT
) -> DataFrame:
    """Stage the topic as a backlog and return each batch's size, throughput and remaining lag.

    Each batch reads at most ``record_limit`` records.
    """
    records = Dataset(spark, folder).records
    run_dir = create_run_folder(spark, "catch-up")
    with as_backlog(records, record_limit) as (topic, max_files):
        batch_log = catch_up(
            spark,
            topic,
            f"{run_dir}/stage",
            f"{run_dir}/checkpoint",
            f"{run_dir}/log",
            max_files,
        )
    return batch_log.withColumn("record_limit", F.lit(record_limit).cast("long"))


def resume_from_offsets(
    spark: SparkSession, folder: str, *, group: str = "etl"
) -> DataFrame:
    """Resume from a consumer group's committed offsets in one batch and return the staged rows."""
    data = Dataset(spark, folder)
    run_dir = create_run_folder(spark, "resume")
    data.commits.write.parquet(f"{run_dir}/commits")
    backfill.resume_from_offsets(
        data.records, f"{run_dir}/commits", group, f"{run_dir}/stage"
    )
    staged = read_stage(spark, f"{run_dir}/stage", schemas.STAGED_WITH_ARRIVAL)
    return staged.select(*_POSITION_COLUMNS, "change_id", *_VALUE_COLUMNS)


def rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined records with their rejection reason and decoded value."""
    records = Dataset(spark, folder).records
    return reporting.quarantine_rejected(
        records, create_run_folder(spark, "quarantine")
    ).select(
        *_POSITION_COLUMNS,
        "published_at",
        "reason",
        decode_utf8("msg_value").alias("raw_text"),
    )


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each record to staging, or to quarantine with its raw bytes and rejection reason."""
    run_dir = create_run_folder(spark, "quarantine")
    stage_path = f"{run_dir}/stage"
    quarantine_path = f"{run_dir}/rejected"
    checkpoint_path = f"{run_dir}/checkpoint"
    for topic in replay_by_timestamp(Dataset(spark, folder).records, "published_at"):
        start_stager_with_quarantine(
            spark, topic, stage_path, quarantine_path, checkpoint_path
        ).awaitTermination()
    staged = read_stage(spark, stage_path, schemas.STAGED_WITH_ARRIVAL).select(
        *_POSITION_COLUMNS,
        F.lit("stage").alias("destination"),
        "change_id",
        *_VALUE_COLUMNS,
    )
    rejected = read_quarantine(spark, quarantine_path).selectExpr(
        *_POSITION_COLUMNS,
        "'quarantine' AS destination",
        "reason",
        "hex(msg_value) AS raw_hex",
    )
    return staged.unionByName(rejected, allowMissingColumns=True)


def quarantine_repair_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and replay rejected records, returning the changes that would otherwise be lost."""
    records = Dataset(spark, folder).records
    run_dir = create_run_folder(spark, "repair")
    recovered = backfill.repair_and_replay(
        records, f"{run_dir}/stage", f"{run_dir}/quarantine"
    )
    return recovered.select("change_id", *_POSITION_COLUMNS, *_VALUE_COLUMNS)


def _read_parsed_records(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.open_records(Dataset(spark, folder).records)
