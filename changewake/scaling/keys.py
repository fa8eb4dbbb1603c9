"""Select one row per key without shuffling all of a hot key's rows to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_cols``, plus any named aggregates.

    Nulls sort lowest and NaN highest. Partial aggregation shuffles only one row per key and input
    partition.
    """
    return _select_row_per_key(df, key_cols, order_cols, F.max, F.max_by, aggregates)


def min_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_cols``."""
    return _select_row_per_key(df, key_cols, order_cols, F.min, F.min_by, {})


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Callable[[Column], Column],
    agg_by_fn: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    columns = df.columns
    row_struct = F.struct(
        *order_cols, *(name for name in columns if name not in (*key_cols, *order_cols))
    )
    # Comparing whole rows avoids duplicating the sort columns, but map types are not orderable.
    has_maps = "map<" in df.schema.simpleString()
    selected_row = (
        agg_by_fn(row_struct, F.struct(*order_cols)) if has_maps else agg_fn(row_struct)
    )
    return (
        df.groupBy(*key_cols)
        .agg(
            selected_row.alias("_row"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(
            *(name if name in key_cols else f"_row.{name}" for name in columns),
            *aggregates,
        )
    )
