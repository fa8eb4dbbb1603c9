"""Readers for a Kafka topic (``kafka://host:port/name``) or a folder that emulates one."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake import schemas
from changewake.sinks.folders import read_batches
from changewake.sources.files import stream_folder

KAFKA_SCHEME = "kafka://"
DEFAULT_TOPIC = "cdc_orders"
# Record header that holds the capture timestamp, in microseconds since the epoch.
CAPTURE_HEADER = "captured_at"


@dataclass(frozen=True)
class KafkaTopic:
    """Connection settings for a Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    client: Mapping[str, str] = field(repr=False)
    """Kafka client settings, such as TLS and SASL options."""

    @classmethod
    def parse(cls, location: str) -> "KafkaTopic | None":
        """Parse a Kafka URI, or return None if ``location`` is a folder path."""
        if not location.startswith(KAFKA_SCHEME):
            return None
        address, _, query_string = location.removeprefix(KAFKA_SCHEME).partition("?")
        servers, _, name = address.partition("/")
        return cls(servers, name or DEFAULT_TOPIC, dict(parse_qsl(query_string)))

    def client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def reader_options(self, max_records: int | None = None) -> dict[str, str]:
        """Return the connector options for reading the topic from the earliest offsets."""
        rate_limit = (
            {} if max_records is None else {"maxOffsetsPerTrigger": str(max_records)}
        )
        source_options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return self.client_options() | source_options | rate_limit


def with_client_settings(topic: str, settings: Mapping[str, str]) -> str:
    """Append client settings to a Kafka URI's query string. Folder paths are returned unchanged."""
    if not settings or not KafkaTopic.parse(topic):
        return topic
    return f"{topic}{'&' if '?' in topic else '?'}{urlencode(settings)}"


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read all records retained in the topic."""
    if kafka := KafkaTopic.parse(topic):
        return from_kafka(
            spark.read.format("kafka").options(**kafka.reader_options()).load()
        )
    return read_batches(spark, topic, schemas.TOPIC_RECORD)


def stream_topic(
    spark: SparkSession, topic: str, limit: int | None = None
) -> DataFrame:
    """Stream the topic from the beginning.

    ``limit`` caps the batch size, in records for Kafka and in files for a folder.
    """
    if kafka := KafkaTopic.parse(topic):
        reader = spark.readStream.format("kafka").options(**kafka.reader_options(limit))
        return from_kafka(reader.load())
    return stream_folder(spark, topic, schemas.TOPIC_RECORD, max_files=limit)


def from_kafka(messages: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the ``TOPIC_RECORD`` schema.

    ``published_at`` comes from the capture header when available. Using the send time instead would
    let an older capture that arrives late overwrite a newer one.
    """
    capture_headers = F.filter(
        "headers", lambda header: header["key"] == CAPTURE_HEADER
    )
    captured_at = F.timestamp_micros(
        F.get(capture_headers, 0)["value"].cast("string").try_cast("long")
    )
    return messages.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.coalesce(captured_at, "timestamp").alias("published_at"),
    )
