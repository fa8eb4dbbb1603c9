"""Join helpers for size-aware broadcasting and predicate pushdown."""

from collections.abc import Sequence
from functools import reduce
from itertools import takewhile
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampType

from changewake.scaling.skew import key_hash_in, find_hot_key_hashes

# Session config key for the maximum size, in bytes, of a broadcast lookup table.
BROADCAST_BYTES = "spark.changewake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

MAX_RANGES = 16
# Candidate prefix lengths for grouping values into ranges.
_RANGE_DEPTHS = [0, 2, 4, 6, 8]


def build_range_filter(df: DataFrame, col_name: str) -> Column:
    """Build a predicate of at most ``MAX_RANGES`` ranges covering all values of a string column.

    Unlike a join, the predicate can be pushed down to a scan. Values are grouped by prefix so
    that a few outliers do not produce one wide, unselective range.
    """
    if not isinstance(df.schema[col_name].dataType, StringType):
        return F.lit(True)
    column = F.col(col_name)
    ranges = (
        df.select(F.substring(column, 1, _RANGE_DEPTHS[-1]).alias("head"))
        .distinct()
        .withColumn("depth", F.explode(F.lit(_RANGE_DEPTHS)))
        .groupBy("depth", F.left("head", "depth"))
        .agg(F.min("head").alias("low"), F.max("head").alias("high"))
        .orderBy("depth")
        .take(MAX_RANGES * len(_RANGE_DEPTHS) + 1)
    )
    ranges_by_depth = [
        [row for row in ranges if row.depth == depth] for depth in _RANGE_DEPTHS
    ]
    *_, finest_ranges = takewhile(
        lambda level: len(level) <= MAX_RANGES, ranges_by_depth
    )
    predicates = [column.between(row.low, row.high) for row in finest_ranges]
    # A maximum-length prefix may be truncated, so also match longer values that start with it.
    predicates += [
        column.startswith(row.high)
        for row in finest_ranges
        if len(row.high) == _RANGE_DEPTHS[-1]
    ]
    return reduce(or_, predicates, F.lit(False))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    row_bytes = F.lit(16 + 8 * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType | TimestampType | DateType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES))
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other, as in ``groupBy``."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` with a ``lookup`` that has one row per key; ``how`` is inner or left.

    The lookup is broadcast if it fits the threshold. Otherwise only its hot-key rows are
    broadcast, to avoid shuffling those keys, and the remaining keys use a regular join. Both
    inputs are read more than once and should be materialized or cached.
    """
    if fits_broadcast(lookup):
        return null_safe_join(df, F.broadcast(lookup), join_keys, how)
    hot_key_hashes = find_hot_key_hashes(df, join_keys)
    if not hot_key_hashes:
        return null_safe_join(df, lookup, join_keys, how)
    is_hot_key = key_hash_in(join_keys, hot_key_hashes)
    hot_joined = null_safe_join(
        df.filter(is_hot_key), F.broadcast(lookup.filter(is_hot_key)), join_keys, how
    )
    return hot_joined.unionByName(
        null_safe_join(df.filter(~is_hot_key), lookup, join_keys, how)
    )
