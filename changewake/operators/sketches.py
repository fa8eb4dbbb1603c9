"""Probabilistic sketches that answer queries without rescanning the warehouse."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewake import storage
from changewake.operators.changes import filter_with_event_time
from changewake.sinks.folders import latest_version, publish_version

# 2^14 registers: 8 KB per day, with a standard error of about 0.8%.
SKETCH_PRECISION = 14

# Number of intermediate groups in the two-stage merge of frequent-items sketches.
SUMMARY_BRANCHES = 256

# Five bits per id and five ids per 64-bit word: 1.6 bytes per id, with about 1% false positives.
BITS_PER_ID = 5
IDS_PER_WORD = 5


def build_daily_order_sketches(warehouse: DataFrame) -> DataFrame:
    """Build a change count and a HyperLogLog sketch of order ids for each event date.

    Ids are hashed first because the sketch ignores empty strings.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("order_id"), SKETCH_PRECISION)
    return (
        filter_with_event_time(warehouse)
        .groupBy("evt_date")
        .agg(F.count("*").alias("changes"), sketch.alias("sketch"))
    )


def estimate_unique_orders(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct orders from the sketches."""
    date_window = Window.orderBy(F.unix_date("evt_date"))

    def estimate_since(frame_start: int) -> Column:
        merged = F.hll_union_agg("sketch").over(
            date_window.rangeBetween(frame_start, Window.currentRow)
        )
        return F.hll_sketch_estimate(merged)

    return sketches.select(
        "evt_date",
        "changes",
        F.hll_sketch_estimate("sketch").alias("orders_day"),
        estimate_since(-6).alias("orders_7d"),
        estimate_since(Window.unboundedPreceding).alias("orders_to_date"),
    )


def estimate_unique_orders_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct orders over an inclusive date range from the sketches."""
    return sketches.filter(F.col("evt_date").between(start_date, end_date)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("orders")
    )


def find_hot_orders(warehouse: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find heavy hitters: orders with at least ``1 / share_denominator`` of all changes.

    A fixed-size frequent-items sketch finds every such order, possibly with false positives. A
    second scan counts only those candidates, so memory and shuffle size do not grow with the
    number of orders.
    """
    order_ids = warehouse.select("order_id")
    # This many counters keeps the count error below half the hot-order threshold.
    sketch_size = 8 * share_denominator
    # Spark cannot combine zero sketches, so a null row ensures that empty input still yields one.
    null_row = warehouse.sparkSession.sql("SELECT string(NULL)")
    candidates = (
        order_ids.union(null_row)
        .withColumn("branch", F.spark_partition_id() % SUMMARY_BRANCHES)
        .groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(order_id, {sketch_size})").alias("summary")
        )
        .agg(F.expr(f"approx_top_k_combine(summary, {sketch_size})").alias("summary"))
        .selectExpr(f"inline(approx_top_k_estimate(summary, {sketch_size}))")
        .select(F.col("item").alias("candidate"))
    )
    return (
        order_ids.join(
            F.broadcast(candidates), F.col("order_id") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("order_id"))
        .agg(F.count("*").alias("estimated_changes"))
        .withColumn(
            "total_changes", F.sum("estimated_changes").over(Window.partitionBy())
        )
        .filter(F.col("order_id").isNotNull())
        .filter(
            F.col("estimated_changes") * share_denominator >= F.col("total_changes")
        )
    )


@dataclass(frozen=True)
class LoadedFilter:
    """A blocked Bloom filter of the warehouse's change ids, stored as a table of 64-bit words.

    All bits for an id fall in one word, so building is an aggregation and a membership test is a
    join. No single node needs to hold the whole filter.
    """

    words: DataFrame
    size: int

    @classmethod
    def build(cls, warehouse: DataFrame) -> "LoadedFilter":
        """Build a filter sized for the warehouse's row count."""
        num_words = warehouse.count() // IDS_PER_WORD + 64
        words = warehouse.groupBy(_bloom_word_index(num_words).alias("word")).agg(
            F.bit_or(_bloom_bit_mask()).alias("bits")
        )
        return cls(words, num_words)

    def save(self, folder: str) -> None:
        """Save the filter as a new version in ``folder``."""
        spark = self.words.sparkSession

        def write(path: str) -> None:
            # Sorting and delta encoding make the word indexes take almost no space.
            writer = self.words.sortWithinPartitions("word").write
            writer.option("parquet.writer.version", "v2").parquet(path)
            storage.write_json(spark, f"{path}/_size.json", self.size)

        publish_version(spark, folder, write)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LoadedFilter":
        """Load the latest version of the filter from ``folder``."""
        path = latest_version(spark, folder)
        words = spark.read.schema("word long, bits long").parquet(path)
        return cls(words, storage.read_json(spark, f"{path}/_size.json"))

    def screen(self, staged: DataFrame) -> DataFrame:
        """Return each staged change's delivery count and ``maybe_loaded`` flag.

        A false flag means the change is definitely new.
        """
        mask = _bloom_bit_mask()
        return (
            staged.groupBy("change_id")
            .agg(F.count("*").alias("deliveries"))
            .withColumn("word", _bloom_word_index(self.size))
            .join(self.words, "word", "left")
            .select(
                "change_id",
                "deliveries",
                F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_loaded"),
            )
        )


def _bloom_word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64("change_id"), num_words)


def _bloom_bit_mask() -> Column:
    """Build a change id's bit mask. Each 6-bit slice of a second hash selects one bit position."""
    id_hash = F.xxhash64(F.lit("bits"), "change_id")
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(id_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_ID)
    ]
    masks = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
