"""Replicate the change feed to the warehouse in three steps: publish, stage and load.

Each step has its own checkpoint and an idempotent sink, so it can be stopped safely at any time.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake import schemas, storage
from changewake.functions.amounts import HIGH_VALUE_THRESHOLD
from changewake.functions.times import event_time
from changewake.operators import capture
from changewake.operators.ingest import (
    PAYLOAD_COLUMNS,
    stamp_and_project,
    parse_valid_events,
)
from changewake.scaling.keys import max_row_per_key
from changewake.sinks.folders import append_once
from changewake.sinks.topic import DEFAULT_PARTITIONS, publish_records
from changewake.sinks.warehouse import upsert_changes, open_warehouse
from changewake.sources import feed as feeds
from changewake.sources.stage import stream_stage
from changewake.sources.topic import KafkaTopic, stream_topic, with_client_settings
from changewake.streaming.runner import start_parquet_append, start_foreach_batch

DEFAULT_TRIGGER_INTERVAL = "2 seconds"
# Micro-batch size limits for file sources and Kafka, respectively.
FILES_PER_BATCH = 256
RECORDS_PER_BATCH = 10_000_000


class ReplicatedField(NamedTuple):
    """A mapping from a source document field to a warehouse column."""

    column: str
    name: str
    is_date: bool = False

    def from_payload(self) -> Column:
        raw_value = F.col("payload")[self.name]
        return event_time(raw_value) if self.is_date else raw_value


# Business id, user, status and currency.
PAYLOAD_FIELDS = tuple(map(ReplicatedField, PAYLOAD_COLUMNS, PAYLOAD_COLUMNS.values()))


def start_publisher(
    spark: SparkSession,
    feed: str,
    topic: str,
    checkpoint: str,
    *,
    feed_format: str = "parquet",
    limit: int = FILES_PER_BATCH,
    fields: Sequence[ReplicatedField] = (),
    **options,
) -> StreamingQuery:
    """Run ``publish_stream`` on change event files, reading at most ``limit`` files per batch."""
    if feed_format == "json":
        date_fields = [spec.name for spec in fields if spec.is_date]
        events = feeds.parse_change_lines(
            feeds.stream_lines(spark, feed, limit), date_fields
        )
    else:
        events = feeds.stream_feed(spark, feed, feed_format, limit)
    return publish_stream(events, topic, checkpoint, fields=fields, **options)


def publish_stream(
    feed: DataFrame,
    topic: str,
    checkpoint: str,
    every: str | None = None,
    secret: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    fields: Sequence[ReplicatedField] = (),
    quarantine: str | None = None,
) -> StreamingQuery:
    """Publish a stream with the feed schema as keyed JSON, masking IDs if ``secret`` is given.

    ``fields`` are added to the payload. Corrupt lines in a JSON feed cannot be masked and are
    written to ``quarantine``, which defaults to ``<checkpoint>/quarantine``.
    """
    defaults = capture.PAYLOAD_DEFAULTS | {
        spec.name: capture.PAYLOAD_DEFAULTS.get(spec.name) for spec in fields
    }

    def publish_batch(envelopes: DataFrame, batch_name: str) -> None:
        if secret is not None:
            envelopes = capture.mask_identifiers(envelopes, secret)
        publish_records(
            capture.encode_records(envelopes), topic, batch_name, partitions
        )

    def publish_with_quarantine(lines: DataFrame, batch_name: str) -> None:
        with storage.cached(lines):
            append_once(
                feeds.filter_corrupt_lines(lines),
                quarantine or f"{checkpoint}/quarantine",
                batch_name,
            )
            publish_batch(
                capture.build_cdc_envelopes(
                    feeds.filter_intact_events(lines), defaults
                ),
                batch_name,
            )

    if not KafkaTopic.parse(topic):
        storage.make_folder(feed.sparkSession, topic)
    if "damaged_line" in feed.columns:
        return start_foreach_batch(feed, publish_with_quarantine, checkpoint, every)
    return start_foreach_batch(
        capture.build_cdc_envelopes(feed, defaults), publish_batch, checkpoint, every
    )


def start_stager(
    spark: SparkSession,
    topic: str,
    stage: str,
    checkpoint: str,
    *,
    every: str | None = None,
    by_arrival: bool = False,
    threshold: float = HIGH_VALUE_THRESHOLD,
    limit: int | None = None,
    fields: Sequence[ReplicatedField] = (),
) -> StreamingQuery:
    """Parse, validate and enrich the topic's records and append them to the staging area.

    ``by_arrival`` also stages each record's topic position, so the loader can order by arrival.
    """
    extra_columns = {spec.column: spec.from_payload() for spec in fields}
    events = parse_valid_events(
        stream_topic(spark, topic, limit), threshold
    ).withColumns(extra_columns)
    staged = stamp_and_project(
        events, [*(schemas.ARRIVAL_ORDER if by_arrival else ()), *extra_columns]
    )
    return start_parquet_append(staged, stage, checkpoint, every)


def start_loader(
    spark: SparkSession,
    stage: str,
    warehouse: str,
    checkpoint: str,
    *,
    every: str | None = None,
    by_arrival: bool = False,
    limit: int | None = None,
    fields: Sequence[ReplicatedField] = (),
) -> StreamingQuery:
    """Upsert newly staged rows into the warehouse by ``change_id``.

    Deduplication keeps the last staged row. With ``by_arrival`` it keeps the last published row,
    regardless of batch boundaries or replays of older duplicates. Additional warehouse columns
    not listed in ``fields`` retain their existing values.
    """
    arrival_schema = schemas.ARRIVAL if by_arrival else schemas.struct()
    field_types = {
        spec.column: schemas.TIMESTAMP if spec.is_date else schemas.STRING
        for spec in fields
    }
    extra_schema = schemas.struct(arrival_schema, **field_types)
    order_by = [*arrival_schema.names, *schemas.STAGING_ORDER]
    table = open_warehouse(spark, warehouse, extra_schema)

    def upsert_batch(staged: DataFrame, _batch_name: str) -> None:
        deduplicated = max_row_per_key(staged, ["change_id"], order_by)
        upsert_changes(table, deduplicated, newest_by=order_by if by_arrival else ())

    stream = stream_stage(
        spark, stage, schemas.struct(schemas.STAGED, extra_schema), limit
    )
    return start_foreach_batch(stream, upsert_batch, checkpoint, every)


@dataclass(frozen=True)
class ReplicationPipeline:
    """The end-to-end publish, stage and load pipeline. ``client`` holds Kafka client settings."""

    spark: SparkSession
    feed: str
    topic: str
    stage: str
    warehouse: str
    checkpoints: str
    feed_format: str = "parquet"
    fields: Sequence[ReplicatedField] = ()
    quarantine: str | None = None
    max_files: int = FILES_PER_BATCH
    max_records: int = RECORDS_PER_BATCH
    secret: str | None = field(default=None, repr=False)
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    def drain(self) -> None:
        """Replicate all available data to the warehouse, then return."""
        for start_query in self._hops():
            start_query(every=None).awaitTermination()

    @contextmanager
    def running(
        self, every: str = DEFAULT_TRIGGER_INTERVAL
    ) -> Iterator[list[StreamingQuery]]:
        """Run all queries during a ``with`` block and stop them on exit, even after an error."""
        with ExitStack() as stack:
            queries = []
            for start_query in self._hops():
                queries.append(start_query(every=every))
                stack.callback(queries[-1].stop)
            yield queries

    def _hops(self) -> list[Callable[..., StreamingQuery]]:
        def bind_step(
            start_query: Callable, source: str, target: str, name: str, **options
        ) -> Callable:
            options = {"fields": self.fields, "limit": self.max_files} | options
            checkpoint = f"{self.checkpoints}/{name}"
            return partial(
                start_query, self.spark, source, target, checkpoint, **options
            )

        topic = with_client_settings(self.topic, self.client)
        topic_limit = self.max_records if KafkaTopic.parse(topic) else self.max_files
        feed_options = {"feed_format": self.feed_format, "quarantine": self.quarantine}
        return [
            bind_step(
                start_publisher,
                self.feed,
                topic,
                "publish",
                secret=self.secret,
                **feed_options,
            ),
            bind_step(
                start_stager,
                topic,
                self.stage,
                "stage",
                by_arrival=True,
                limit=topic_limit,
            ),
            bind_step(
                start_loader, self.stage, self.warehouse, "load", by_arrival=True
            ),
        ]
