"""Stream-stream and stream-static joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake import storage
from changewake.functions.times import HOUR, micros_between, period_number
from changewake.operators.ingest import parse_valid_events
from changewake.operators.latency import PROCESSING_TARGET_MS
from changewake.scaling.joins import build_range_filter, lookup_join
from changewake.schemas import BOOLEAN, DOUBLE, LONG, STAGED, STRING, TIMESTAMP, struct
from changewake.sinks.folders import append_once, read_batches
from changewake.streaming.late_data import drop_copies
from changewake.streaming.runner import start_parquet_append, start_foreach_batch

PROCESSING_LATENCY = struct(
    topic_partition=LONG,
    msg_offset=LONG,
    processed_at=TIMESTAMP,
    change_id=STRING,
    published_at=TIMESTAMP,
    latency_ms=DOUBLE,
    meets_target=BOOLEAN,
)

ENRICHED = struct(
    STAGED,
    has_document=BOOLEAN,
    business_order_id=STRING,
    user_id=STRING,
    currency=STRING,
)


def start_processing_latency(
    records: DataFrame,
    staged: DataFrame,
    folder: str,
    *,
    every: str | None = None,
    watermark_delay: str = "10 minutes",
) -> StreamingQuery:
    """Join each valid record to the batches that staged its change within an hour of publication.

    Each stream may be out of order by up to ``watermark_delay``. Rows are evicted from state once
    the other stream has advanced too far to match them. The join key includes the hour to reduce
    skew from changes that are redelivered many times.
    """
    published = parse_valid_events(
        records.withWatermark("published_at", watermark_delay)
    ).select("change_id", "topic_partition", "msg_offset", "published_at")
    processed_hour = period_number("processed_at", HOUR)
    staged_changes = (
        staged.select(F.col("change_id").alias("staged_id"), "processed_at")
        .withWatermark("processed_at", watermark_delay)
        .transform(drop_copies, ["staged_id", "processed_at"])
        .withColumn(
            "sent_in_hour", F.explode(F.array(processed_hour - 1, processed_hour))
        )
    )
    join_conditions = [
        F.col("change_id") == F.col("staged_id"),
        period_number("published_at", HOUR) == F.col("sent_in_hour"),
        F.expr(
            "processed_at >= published_at AND processed_at <= published_at + INTERVAL 1 HOUR"
        ),
    ]
    latencies = (
        published.join(staged_changes, join_conditions)
        .withColumn("latency_ms", micros_between("published_at", "processed_at") / 1000)
        .withColumn("meets_target", F.col("latency_ms") < PROCESSING_TARGET_MS)
        .select(*PROCESSING_LATENCY.names)
    )
    return start_parquet_append(
        latencies, f"{folder}/latencies", f"{folder}/checkpoint", every
    )


def read_processing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Read all latency measurements written so far."""
    return spark.read.schema(PROCESSING_LATENCY).parquet(f"{folder}/latencies")


def start_enrichment(
    staged: DataFrame, documents: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Enrich each staged row with the business order ID, user ID and currency from its document.

    Each batch scans ``documents`` once and filters it to the batch's orders before the join.
    """
    lookup = documents.select(
        F.col("doc_id").alias("order_id"),
        F.lit(True).alias("has_document"),
        F.col("order_id").alias("business_order_id"),
        "user_id",
        "currency",
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with storage.cached(batch):
            docs_in_range = lookup.filter(build_range_filter(batch, "order_id"))
            matched_docs = docs_in_range.join(
                batch.select("order_id").distinct(), "order_id", "left_semi"
            )
            with storage.cached(matched_docs):
                enriched = lookup_join(batch, matched_docs, ["order_id"], "left")
                append_once(
                    enriched.fillna({"has_document": False}),
                    f"{folder}/enriched",
                    batch_name,
                )

    storage.make_folder(staged.sparkSession, f"{folder}/enriched")
    return start_foreach_batch(staged, process_batch, f"{folder}/checkpoint", every)


def read_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Read all enriched rows written so far."""
    return read_batches(spark, f"{folder}/enriched", ENRICHED)
