"""Window functions for skewed keys with too many rows for one task.

A regular window shuffles all rows of a key to one task. This module splits each hot key into
consecutive slices at sampled boundaries. The window is evaluated within each slice, then combined
with results from a summary table that has one row per slice. All other keys form a single slice,
and without hot keys the query plan is the same as for a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from changewake.functions.evaluation import evaluate_once
from changewake.scaling.joins import null_safe_join
from changewake.scaling.skew import (
    key_hash_in,
    key_hash,
    sample_slices,
    get_hot_key_threshold,
)

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowLookup:
    """A window computation over the preceding or following rows."""

    value: Column
    over: Callable[[str, WindowSpec], Column]
    """Applies the window function to a column of input rows or per-slice summaries."""
    summarize: Callable[[Column, Column], Column]
    """Aggregates one slice, given each row's value and sort key."""
    combine: Callable[[Column, Column], Column]
    """Combines the within-slice result with the cross-slice result."""


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_before(value: Column) -> WindowLookup:
    """Build a lookup for the last non-null value in the preceding rows."""
    return WindowLookup(
        value,
        lambda name, window: F.last(name, ignorenulls=True).over(_before(window)),
        lambda values, sort_key: F.max_by(values, F.when(values.isNotNull(), sort_key)),
        F.coalesce,
    )


def first_after(value: Column) -> WindowLookup:
    """Build a lookup for the first non-null value in the following rows."""
    return WindowLookup(
        value,
        lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        lambda values, sort_key: F.min_by(values, F.when(values.isNotNull(), sort_key)),
        F.coalesce,
    )


def max_before(value: Column) -> WindowLookup:
    """Build a lookup for the maximum value in the preceding rows."""
    return WindowLookup(
        value,
        lambda name, window: F.max(name).over(_before(window)),
        lambda values, _: F.max(values),
        F.greatest,
    )


def min_before(value: Column) -> WindowLookup:
    """Build a lookup for the minimum value in the preceding rows."""
    return WindowLookup(
        value,
        lambda name, window: F.min(name).over(_before(window)),
        lambda values, _: F.min(values),
        F.least,
    )


def sum_before(value: Column) -> WindowLookup:
    """Build a lookup for the sum over the preceding rows (0 for the first row)."""
    return WindowLookup(
        value,
        lambda name, window: F.coalesce(F.sum(name).over(_before(window)), F.lit(0)),
        lambda values, _: F.sum(values),
        lambda within_slice, cross_slice: within_slice
        + F.coalesce(cross_slice, F.lit(0)),
    )


@dataclass(frozen=True)
class Sequences:
    """A skew-aware window partitioned by ``key``, ascending by ``order``. Ties share a slice."""

    key: Sequence[str]
    order: Sequence[str]
    cuts: pa.StructArray | None = None
    """Sorted slice boundaries for hot keys, limited to roughly ``MAX_SLICES``."""

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        total: int | None = None,
    ) -> "Sequences":
        """Compute slice boundaries for the hot keys in ``rows``, which should be stored or cached.

        Pass the row count or a close upper bound as ``total`` to avoid a count job.
        """
        unsliced = cls(key, order)
        total = rows.count() if total is None else total
        threshold = get_hot_key_threshold(rows.sparkSession, total)
        if total <= threshold:
            return unsliced
        sample_df, samples_per_slice = sample_slices(rows, threshold)
        rank = F.row_number().over(Window.partitionBy("place.hash").orderBy("place"))
        boundaries_df = (
            sample_df.select(unsliced._place().alias("place"))
            .withColumn("rank", rank)
            .filter(F.col("rank") % samples_per_slice == 0)
            .agg(F.sort_array(F.collect_list("place")))
        )
        return cls(key, order, boundaries_df.toArrow().column(0)[0].values)

    def annotate(self, rows: DataFrame, **lookups: WindowLookup) -> DataFrame:
        """Add one column per lookup.

        The result can be filtered and annotated again without another shuffle. It may include a
        helper column for that purpose, so finish by selecting the columns you need.
        """
        values_df = rows.withColumns(
            {name: lookup.value for name, lookup in lookups.items()}
        )
        if not self.cuts:
            return _apply_window_lookups(values_df, self.key, self.order, lookups)

        if SLICE_COLUMN not in values_df.columns:
            values_df = self._sliced(values_df)
        sort_key = F.struct(*self.order)
        agg_exprs = [
            lookup.summarize(F.col(name), sort_key).alias(name)
            for name, lookup in lookups.items()
        ]
        summary_df = (
            values_df.filter(self._is_hot())
            .groupBy(*self.key, SLICE_COLUMN)
            .agg(*agg_exprs)
        )
        cross_slice_names = {name: f"_far_{name}" for name in lookups}
        cross_slice_df = _apply_window_lookups(
            summary_df, self.key, [SLICE_COLUMN], lookups
        ).withColumnsRenamed(cross_slice_names)
        within_slice_df = _apply_window_lookups(
            values_df, [*self.key, SLICE_COLUMN], self.order, lookups
        )
        # The summary has one row per slice, so the number of boundaries limits the broadcast size.
        joined_df = null_safe_join(
            within_slice_df,
            F.broadcast(cross_slice_df),
            [*self.key, SLICE_COLUMN],
            "left",
        )
        return joined_df.withColumns(
            {
                name: lookup.combine(F.col(name), F.col(cross_slice_names[name]))
                for name, lookup in lookups.items()
            }
        ).drop(*cross_slice_names.values())

    def _place(self) -> Column:
        return F.struct(key_hash(self.key).alias("hash"), *self.order)

    def _is_hot(self) -> Column:
        return key_hash_in(self.key, self.cuts.field("hash").unique().to_pylist())

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add a slice ID: the number of boundaries at or before each row, found by binary search.

        Boundaries only fall within hot keys, so all rows of any other key share one slice ID.
        """
        sliced_df = rows.withColumns({"_place": self._place(), SLICE_COLUMN: F.lit(0)})
        for power in reversed(range(len(self.cuts).bit_length())):
            midpoints = _as_subquery(
                rows.sparkSession, self.cuts[2**power - 1 :: 2 * 2**power]
            )
            upper_half = F.when(
                F.get(midpoints, SLICE_COLUMN) <= F.col("_place"), 1
            ).otherwise(0)
            # Stop the optimizer from inlining the steps, which would take exponential time.
            sliced_df = sliced_df.withColumn(
                SLICE_COLUMN, evaluate_once(2 * F.col(SLICE_COLUMN) + upper_half)
            )
        return sliced_df.drop("_place")


def _as_subquery(spark: SparkSession, values: pa.Array) -> Column:
    """Wrap an array in a scalar subquery. A literal would appear in full in every logged plan."""
    arrow_table = pa.table(
        {"values": pa.ListArray.from_arrays([0, len(values)], values)}
    )
    return spark.createDataFrame(arrow_table).scalar()


def _apply_window_lookups(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    lookups: dict[str, WindowLookup],
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumns(
        {name: lookup.over(name, window) for name, lookup in lookups.items()}
    )


def annotate(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **lookups: WindowLookup
) -> DataFrame:
    """Run ``Sequences.of`` and ``Sequences.annotate`` in one call."""
    return Sequences.of(rows, key, order).annotate(rows, **lookups)
