"""Readers for database change events landed as Parquet or newline-delimited Extended JSON."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from changewake.functions.evaluation import evaluate_once
from changewake.functions.extended_json import parse_date, unwrap_value
from changewake.schemas import CHANGE_FEED, LONG, STRING, STRING_MAP, struct
from changewake.sources.files import stream_folder

# A MongoDB change event, plus the time at which the listener read it.
CHANGE_EVENT = struct(
    _id=struct(_data=STRING),
    operationType=STRING,
    documentKey=struct(_id=STRING),
    fullDocument=STRING_MAP,
    clusterTime=struct(**{"$timestamp": struct(t=LONG, i=LONG)}),
    updateDescription=struct(updatedFields=STRING_MAP, removedFields=ArrayType(STRING)),
    wallTime=STRING,
    capturedAt=STRING,
)

CORRUPT_LINE = struct(damaged_line=STRING, file=STRING)


def read_feed(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read change events with the ``CHANGE_FEED`` schema, dropping corrupt lines."""
    reader = spark.read.option("recursiveFileLookup", True)
    if file_format == "json":
        return filter_intact_events(parse_change_lines(reader.text(path)))
    return reader.schema(CHANGE_FEED).parquet(path)


def stream_feed(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream change events as files arrive. This is the streaming equivalent of ``read_feed``."""
    if file_format == "json":
        return filter_intact_events(
            parse_change_lines(stream_lines(spark, folder, max_files))
        )
    return stream_folder(spark, folder, CHANGE_FEED, max_files=max_files)


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    return stream_folder(spark, folder, struct(value=STRING), "text", max_files)


def parse_change_lines(
    lines_df: DataFrame, date_fields: Collection[str] = ()
) -> DataFrame:
    """Parse each non-blank line into the ``CHANGE_FEED`` and ``CORRUPT_LINE`` columns.

    A line is corrupt if it fails to parse or has no resume token. Typed values in documents and
    update deltas become plain strings; ``date_fields`` become null unless they hold a valid date.
    If ``capturedAt`` is missing, the capture time defaults to the file's modification time.
    """

    def normalize_value(field: Column, value: Column) -> Column:
        return F.when(
            ~field.isin(*date_fields) | parse_date(value).isNotNull(),
            unwrap_value(value),
        )

    schema = struct(CHANGE_EVENT, unparsed=STRING)
    event = F.from_json("value", schema, {"columnNameOfCorruptRecord": "unparsed"})
    is_corrupt = F.col("unparsed").isNotNull() | F.col("_id._data").isNull()
    update_description = F.struct(
        F.transform_values("updateDescription.updatedFields", normalize_value).alias(
            "updated_fields"
        ),
        F.col("updateDescription.removedFields").alias("removed_fields"),
    )
    captured_at = F.coalesce(parse_date(F.col("capturedAt")), "file_modification_time")
    return (
        lines_df.select(
            "value", "_metadata.file_path", "_metadata.file_modification_time"
        )
        .filter(F.trim("value") != "")
        .withColumn("event", evaluate_once(event))
        .select("*", "event.*")
        .select(
            F.col("_id._data").alias("resume_token"),
            F.col("operationType").alias("operation_type"),
            F.col("documentKey._id").alias("document_key"),
            F.transform_values("fullDocument", normalize_value).alias("full_document"),
            F.col("clusterTime.$timestamp").alias("cluster_time"),
            F.when(F.col("updateDescription").isNotNull(), update_description).alias(
                "update_description"
            ),
            parse_date(F.col("wallTime")).alias("wall_time"),
            captured_at.alias("captured_at"),
            F.when(is_corrupt, F.col("value")).alias("damaged_line"),
            F.col("file_path").alias("file"),
        )
    )


def filter_intact_events(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("damaged_line IS NULL").select(*CHANGE_FEED.names)


def filter_corrupt_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("damaged_line IS NOT NULL").select(*CORRUPT_LINE.names)
