"""Publish keyed records to a Kafka topic or to a folder that emulates one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake import schemas, storage
from changewake.scaling.sequences import Sequences, sum_before
from changewake.sinks.folders import append_once
from changewake.sources.topic import CAPTURE_HEADER, KafkaTopic

DEFAULT_PARTITIONS = 10

# A record counts as published once all in-sync replicas have acknowledged it.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.request.timeout.ms": "30000",
    "kafka.enable.idempotence": "true",
}

_SEND_ORDER = ("msg_key", "published_at", "change_id")


def publish_records(
    records: DataFrame, topic: str, batch: str, partitions: int = DEFAULT_PARTITIONS
) -> None:
    """Publish one batch of ``encode_records`` output, preserving per-key ordering.

    A named batch is written to a folder exactly once. Kafka may receive a retried batch twice, in
    which case the warehouse deduplicates it by key.
    """
    if kafka_topic := KafkaTopic.parse(topic):
        writer = (
            to_ordered_kafka_records(records)
            .write.format("kafka")
            .options(**KAFKA_PRODUCER_OPTIONS)
        )
        writer.options(**kafka_topic.client_options(), topic=kafka_topic.name).save()
    elif not storage.exists(records.sparkSession, f"{topic}/{batch}"):
        # Add a unique ID as a tiebreaker so that exact duplicates can be split across slices.
        with storage.cached(
            records.withColumn("serial", F.monotonically_increasing_id())
        ) as numbered_df:
            append_once(
                _with_offsets(numbered_df, topic, batch, partitions), topic, batch
            )


def to_ordered_kafka_records(records: DataFrame) -> DataFrame:
    """Return Kafka ``key``, ``value`` and ``headers`` columns, with each key sorted in one task.

    Kafka only guarantees ordering per producer, so a key cannot be split across tasks. The
    publisher's batch size limit bounds the number of records per task.
    """
    partition_key = F.coalesce("msg_key", F.col("change_id").cast("binary"))
    capture_micros = F.unix_micros("published_at").cast("string").cast("binary")
    header = F.struct(F.lit(CAPTURE_HEADER).alias("key"), capture_micros.alias("value"))
    return (
        records.repartition(partition_key)
        .sortWithinPartitions(*_SEND_ORDER)
        .select("msg_key", "msg_value", F.array(header))
        .toDF("key", "value", "headers")
    )


def _with_offsets(
    records: DataFrame, topic: str, batch: str, partitions: int
) -> DataFrame:
    """Assign each record a topic partition by key hash and the next offset in that partition."""
    spark = records.sparkSession
    offsets_path = f"{topic}/_offsets.json"
    partition = F.pmod(F.xxhash64("msg_key"), partitions)
    partitioned_df = records.withColumn("topic_partition", partition)
    record_counts = dict(partitioned_df.groupBy("topic_partition").count().collect())

    last_batch = storage.read_json(spark, offsets_path, {"batch": None, "ends": []})
    start_offsets = (
        last_batch["starts"] if last_batch["batch"] == batch else last_batch["ends"]
    )
    start_offsets = start_offsets + [0] * (partitions - len(start_offsets))
    end_offsets = [
        start + record_counts.get(partition_id, 0)
        for partition_id, start in enumerate(start_offsets)
    ]
    storage.write_json(
        spark,
        offsets_path,
        {"batch": batch, "starts": start_offsets, "ends": end_offsets},
    )

    sort_columns = [*_SEND_ORDER, "serial"]
    sequences = Sequences.of(
        partitioned_df, ["topic_partition"], sort_columns, sum(record_counts.values())
    )
    offset = F.get(F.lit(start_offsets), F.col("topic_partition").cast("int")) + F.col(
        "earlier"
    )
    return (
        sequences.annotate(partitioned_df, earlier=sum_before(F.lit(1)))
        .withColumn("msg_offset", offset)
        .select(*schemas.TOPIC_RECORD.names)
    )
