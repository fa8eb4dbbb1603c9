"""Tests that skew-handling utilities match their standard equivalents."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changewake.scaling import joins, sequences, skew
from changewake.scaling.components import connected_components
from changewake.scaling.percentiles import exact_percentiles
from changewake.scaling.sequences import SLICE_COLUMN, Sequences
from changewake.schemas import DOUBLE, LONG, STRING, struct
from changewake.session import create_literal_df, temporary_settings
from tests.builders import collect_rows, collect_sorted_rows
from tests.comparison import assert_same_rows


def create_skewed_df(spark, num_rows=3000):
    """Create a DataFrame with 1/3 hot-key rows, 1/6 null-key rows and mostly null values."""
    return spark.range(num_rows).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 200) END AS key",
        "nullif(pmod(hash(id), 7), 0) AS time",
        "id",
        "if(pmod(hash(id, 1), 90) = 0, hash(id, 2), NULL) AS value",
    )


@pytest.mark.parametrize("key", [["key"], []])
@pytest.mark.usefixtures("any_size")
def test_sequence_lookups_match_window_functions(spark, key):
    df = create_skewed_df(spark)
    value_col = F.col("value")
    window = Window.partitionBy(*key).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    window_exprs = {
        "last_before": F.last(value_col, True).over(preceding_window),
        "first_after": F.first(value_col, True).over(following_window),
        "max_before": F.max(value_col).over(preceding_window),
        "min_before": F.min(value_col).over(preceding_window),
        "sum_before": F.zeroifnull(F.sum(value_col).over(preceding_window)),
    }
    lookups = {name: getattr(sequences, name)(value_col) for name in window_exprs}
    annotated_df = sequences.annotate(df, key, ["time", "id"], **lookups)
    assert_same_rows(
        annotated_df.drop(SLICE_COLUMN), df.withColumns(window_exprs).toArrow()
    )


def test_only_hot_keys_are_split_into_small_slices(spark):
    df = create_skewed_df(spark, 1_200_000)
    sliced_df = sequences.annotate(
        df, ["key"], ["time", "id"], n=sequences.sum_before(F.lit(1))
    )
    slice_sizes = collect_rows(sliced_df.groupBy("key", SLICE_COLUMN).count())
    assert max(size for *_, size in slice_sizes) < 120_000
    non_skewed_keys = [key for key, *_ in slice_sizes if key not in ("hot", None)]
    assert len(non_skewed_keys) == len(set(non_skewed_keys))


def test_rows_within_one_millisecond_are_split_into_slices(spark):
    df = spark.range(300_000).selectExpr(
        "timestamp_micros(1700000000000000 + id % 999) AS time"
    )
    sliced_df = sequences.annotate(df, [], ["time"], n=sequences.sum_before(F.lit(1)))
    assert (
        max(size for _, size in collect_rows(sliced_df.groupBy(SLICE_COLUMN).count()))
        < 120_000
    )


@pytest.mark.usefixtures("as_if_huge")
def test_slice_count_scales_to_max_with_many_shuffle_partitions(spark):
    df = spark.range(200_000)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "4096"}):
        global_sequence = Sequences.of(df, [], ["id"])
    assert 0.9 < len(global_sequence.cuts) / skew.MAX_SLICES < 1.1
    numbered_df = global_sequence.annotate(df, earlier=sequences.sum_before(F.lit(1)))
    assert numbered_df.filter("earlier = id").count() == 200_000


def test_small_inputs_are_not_split(spark):
    assert not Sequences.of(create_skewed_df(spark), ["key"], ["id"]).cuts


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.usefixtures("any_size")
def test_lookup_join_matches_null_safe_join(spark, how):
    df = create_skewed_df(spark)
    lookup_df = df.filter("key IS NULL OR key > '5'").groupBy("key").count()
    expected = joins.null_safe_join(df, lookup_df, ["key"], how).toArrow()
    assert_same_rows(joins.lookup_join(df, lookup_df, ["key"], how), expected)


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert joins.fits_broadcast(spark.range(100_000))
    assert not joins.fits_broadcast(
        spark.range(40).selectExpr("repeat('x', 1000000) AS text")
    )


def test_range_filter_covers_all_values_and_is_not_widened_by_outliers(spark):
    def create_id_df(values):
        return create_literal_df(
            spark, [{"id": value} for value in values], struct(id=STRING)
        )

    lookup_ids = ["", "17", "注文", *(f"8265F{number:03X}" for number in range(3000))]
    older_ids = [f"8259{number:04X}" for number in range(100)]
    filtered_df = create_id_df(lookup_ids + older_ids).filter(
        joins.build_range_filter(create_id_df(lookup_ids), "id")
    )
    assert {value for (value,) in collect_rows(filtered_df)} == set(lookup_ids)


@pytest.mark.usefixtures("any_size")
def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.standard_cauchy(999) * 1e6,
        "narrow": 2 + rng.random(1000) * 1e-9,
        "repeated": rng.integers(-2, 3, 500).astype(float),
        "pair": [-1e300, 1e300],
        None: [7.0],
    }
    rows = [
        {"group": name, "value": value}
        for name, values in groups.items()
        for value in values
    ]
    rows += [{"group": "wide"}, {"group": "no values"}]
    quantiles = {"least": 0, "third": 1 / 3, "median": 0.5, "p99": 0.99, "greatest": 1}
    df = create_literal_df(spark, rows, struct(group=STRING, value=DOUBLE))
    result_df = exact_percentiles(
        df, ["group"], "value", quantiles, {"nulls": F.isnull("value")}
    )
    actual = {name: stats for name, *stats in collect_rows(result_df)}
    assert actual.pop("no values") == [1, *[None] * len(quantiles)]
    for name, values in groups.items():
        expected = [int(name == "wide"), *np.quantile(values, list(quantiles.values()))]
        assert actual[name] == pytest.approx(expected, rel=1e-13)


def test_connected_components_match_depth_first_search(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1200), 200)
    edges = [(node, node + 1) for node in range(100)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2999, node) for node in range(2000, 2200)] + [
        (5, 5),
        (1, 0),
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(4000, 4300), rng.randrange(4000, 4300)) for _ in range(200)
    ]

    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]

    edges_df = create_literal_df(
        spark, [{"a": a, "b": b} for a, b in edges], struct(a=LONG, b=LONG)
    )
    expected = sorted(pair for pair in roots.items() if pair[0] != pair[1])
    assert collect_sorted_rows(connected_components(edges_df)) == expected
