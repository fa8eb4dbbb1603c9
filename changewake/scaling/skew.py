"""Skew detection: find hot keys, which have more rows than one task should process."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config key for the minimum row count of a hot key.
HOT_KEY_ROWS = "spark.changewake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Slices are hash-partitioned, so each task needs several to balance the load.
SLICES_PER_TASK = 8
MAX_SLICES = 2**15
SAMPLES_PER_SLICE = 16


def key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns to identify hot keys. Collisions affect performance, not correctness."""
    return F.expr(_hash_call(key))


def key_hash_in(key: Sequence[str], hashes: Sequence[int]) -> Column:
    """Test if ``key_hash`` is in ``hashes``. A SQL string needs one JVM call for any list size."""
    return F.expr(f"{_hash_call(key)} IN ({', '.join(map(str, hashes))})")


def _hash_call(key: Sequence[str]) -> str:
    arguments = ["0", *(f"`{name}`" for name in key)]
    return f"xxhash64({', '.join(arguments)})"


def get_hot_key_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is hot in a dataset of ``total_rows`` rows."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
    return max(
        min_rows, total_rows // min(shuffle_partitions * SLICES_PER_TASK, MAX_SLICES)
    )


def sample_slices(df: DataFrame, slice_size: int) -> tuple[DataFrame, int]:
    """Return a sample of ``df`` and the expected number of samples per ``slice_size`` rows.

    The sample is limited to roughly ``SAMPLES_PER_SLICE * MAX_SLICES`` rows. It only affects how
    work is distributed, never the results.
    """
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_size)
    return df.sample(samples_per_slice / slice_size, seed=0), samples_per_slice


def find_hot_key_hashes(df: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the ``key_hash`` of each hot key (at most ``MAX_SLICES`` values)."""
    total_rows = df.count()
    threshold = get_hot_key_threshold(df.sparkSession, total_rows)
    if total_rows <= threshold:
        return []
    sample_df, samples_per_slice = sample_slices(
        df.select(key_hash(key).alias("hash")), threshold
    )
    hot_keys_df = (
        sample_df.groupBy("hash").count().filter(F.col("count") >= samples_per_slice)
    )
    return [row.hash for row in hot_keys_df.collect()]
