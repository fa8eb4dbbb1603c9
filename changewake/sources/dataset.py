"""Readers for a dataset folder, which holds an extract of each layer under a standard name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changewake import schemas, storage
from changewake.sources.feed import read_feed
from changewake.sources.stage import read_stage
from changewake.sources.topic import read_topic
from changewake.sources.warehouse import read_warehouse

TABLES = {
    "change_feed": schemas.CHANGE_FEED,
    "topic_records": schemas.TOPIC_RECORD,
    "consumer_offsets": schemas.CONSUMER_OFFSET,
    "staged_events": schemas.STAGED,
    "orders_analytics": schemas.LOADED,
    "order_documents": schemas.ORDER_DOCUMENT,
}


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Read the offsets committed by the topic's consumers."""
    return spark.read.schema(schemas.CONSUMER_OFFSET).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read an export of the source collection."""
    return spark.read.schema(schemas.ORDER_DOCUMENT).parquet(path)


@dataclass(frozen=True)
class Dataset:
    """A set of tables, each stored as a Parquet file or folder at ``<folder>/<name>.parquet``.

    A ``locations.json`` in the folder can override table paths, e.g. to use the live warehouse.
    """

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        locations = storage.read_json(self.spark, f"{self.folder}/locations.json", {})
        return locations.get(table_name, f"{self.folder}/{table_name}.parquet")

    @property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("change_feed"))

    @property
    def records(self) -> DataFrame:
        return read_topic(self.spark, self.path("topic_records"))

    @property
    def commits(self) -> DataFrame:
        return read_commits(self.spark, self.path("consumer_offsets"))

    @property
    def staged(self) -> DataFrame:
        return read_stage(self.spark, self.path("staged_events"))

    @property
    def warehouse(self) -> DataFrame:
        return read_warehouse(self.spark, self.path("orders_analytics"))

    @property
    def documents(self) -> DataFrame:
        return read_documents(self.spark, self.path("order_documents"))
