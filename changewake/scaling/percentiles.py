"""Exact percentiles for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in one task. This module uses two
scans instead. The first builds a histogram to locate the few buckets containing the target ranks.
The second ranks only the values in those buckets, so very little data is shuffled or sorted.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewake.scaling.joins import lookup_join
from changewake.scaling.sequences import Sequences, sum_before
from changewake.scaling.skew import get_hot_key_threshold
from changewake.storage import materialize

# Buckets are logarithmic and about 0.4% wide, which keeps their count low even across all doubles.
BUCKETS_PER_LOG_UNIT = 256


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with a linearly interpolated ``value_col`` percentile per fraction.

    Null values are ignored, and an all-null group has null percentiles. ``counts`` maps output
    column names to conditions whose matching rows are counted in the same scan. ``df`` is read
    twice.
    """
    counts = counts or {}
    bucket_key = [*group_cols, "_bucket"]
    magnitude = F.floor(F.log1p(F.abs(value_col)) * BUCKETS_PER_LOG_UNIT)
    bucketed = df.withColumn("_bucket", F.signum(value_col).cast("long") * magnitude)
    target_buckets = materialize(
        _find_percentile_buckets(bucketed, group_cols, list(fractions.values()), counts)
    )

    bounds = target_buckets.select(*bucket_key, "_below", "_total", *counts)
    candidates = (
        lookup_join(
            bucketed.select(*bucket_key, value_col), bounds, bucket_key, "inner"
        )
        .groupBy(*bounds.columns, value_col)
        .agg(F.count(value_col).alias("_rows"))
    )
    sequences = Sequences(bucket_key, [value_col])
    max_candidates = target_buckets.agg(F.sum("_rows")).first()[0] or 0
    if max_candidates > get_hot_key_threshold(df.sparkSession, max_candidates):
        candidates = materialize(candidates)
        sequences = Sequences.of(candidates, bucket_key, [value_col])
    ranked = sequences.annotate(candidates, _before=sum_before(F.col("_rows")))

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(F.col("_below") + F.col("_before") <= rank, F.col(value_col))
        )

    def interpolate_percentile(fraction: float) -> Column:
        rank = _rank(fraction)
        lower = value_at_rank(F.floor(rank))
        upper = value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return (
        ranked.groupBy(*group_cols, *counts, "_total")
        .agg(
            *(
                interpolate_percentile(fraction).alias(name)
                for name, fraction in fractions.items()
            )
        )
        .drop("_total")
    )


def _rank(fraction: float) -> Column:
    """Return a percentile's zero-based fractional rank within its group's sorted values."""
    return (F.col("_total") - 1) * float(fraction)


def _find_percentile_buckets(
    bucketed: DataFrame,
    group_cols: Sequence[str],
    fractions: Sequence[float],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Return the buckets containing a target rank, with the value counts in and below each."""
    histogram = bucketed.groupBy(*group_cols, "_bucket").agg(
        F.count("_bucket").alias("_rows"),
        *(F.count_if(condition).alias(name) for name, condition in counts.items()),
    )
    group_window = Window.partitionBy(*group_cols)
    rows_below = F.col("_below")
    bucket_size = F.col("_rows")
    contains_rank = [
        (rows_below <= F.ceil(_rank(fraction)))
        & (F.floor(_rank(fraction)) < rows_below + bucket_size)
        for fraction in fractions
    ]
    return histogram.withColumns(
        {
            "_below": F.sum(bucket_size).over(group_window.orderBy("_bucket"))
            - bucket_size,
            "_total": F.sum(bucket_size).over(group_window),
            **{name: F.sum(name).over(group_window) for name in counts},
        }
    ).filter(reduce(or_, contains_rank, F.col("_total") == 0))
