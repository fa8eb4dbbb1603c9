"""Daily checksums for reconciling two datasets without a row-by-row comparison."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_daily_checksums(df: DataFrame, day: Column) -> dict[str, dict[str, int]]:
    """Return the row count and an order-independent checksum for each day."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for name in df.columns for expr in (F.col(name), F.col(name).isNull())
    ]
    daily_df = df.groupBy(day.cast("string")).agg(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(28, 0)"))
    )
    return {
        date: {"rows": count, "checksum": int(checksum)}
        for date, count, checksum in daily_df.collect()
    }


def find_mismatched_days(
    left: Mapping[str, object], right: Mapping[str, object]
) -> set[str]:
    """Return the days that are missing from one side or whose values differ."""
    return {day for day in {*left, *right} if left.get(day) != right.get(day)}
