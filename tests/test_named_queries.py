"""Compare named queries with their equivalent SQL on typical, edge-case and empty tables."""

import re

import pytest
from pyspark.sql import functions as F

from changewake.plans.catalog import QUERIES, equivalent_sql, has_sql, with_shared_ctes
from tests.builders import make_change_row, make_envelope, records, write_dataset
from tests.comparison import assert_same_rows, run_sql

SQL_QUERY_NAMES = [name for name in QUERIES if has_sql(name)]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_sql_on_typical_tables(spark, data_root, name, capsys):
    dataset_dir = str(data_root / "sf0.001")
    result_df = QUERIES[name](spark, dataset_dir)
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )
    assert_same_rows(result_df, run_sql(dataset_dir, equivalent_sql(name)))


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
@pytest.mark.usefixtures("as_if_huge", "far_from_utc")
def test_matches_sql_on_edge_case_tables(spark, odd_dataset, name):
    expected = run_sql(odd_dataset, equivalent_sql(name))
    assert expected.num_rows
    assert_same_rows(QUERIES[name](spark, odd_dataset), expected)


@pytest.mark.parametrize(
    "name",
    [
        "derive_event_time",
        "daily_order_book",
        "tiered_retention",
        "stream_stalled_orders",
    ],
)
def test_matches_sql_on_boundary_timestamps(spark, tmp_path, name):
    timestamps = [
        "0001-01-01T00:00:00+02:00",
        "Timestamp(0, 0)",
        "9999-12-31T23:59:59-05:00",
    ]
    dataset_dir = write_dataset(
        tmp_path,
        orders_analytics=[make_change_row(ts, ts, evt_ts=ts) for ts in timestamps],
        topic_records=records(
            *(make_envelope(ts, ts, "I") | {"evt_ts": ts} for ts in timestamps)
        ),
    )
    assert_same_rows(
        QUERIES[name](spark, dataset_dir), run_sql(dataset_dir, equivalent_sql(name))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_dataset, name):
    result = QUERIES[name](spark, empty_dataset).toArrow()
    if has_sql(name):
        assert_same_rows(result, run_sql(empty_dataset, equivalent_sql(name)))
    else:
        assert result.num_rows == (168 if name == "change_volume_forecast" else 0)


@pytest.mark.parametrize("name", ["stamp_and_project", "streaming_etl"])
def test_staged_rows_match_sql_except_processed_at(spark, odd_dataset, name):
    staged_df = QUERIES[name](spark, odd_dataset)
    expected_sql = "SELECT change_id, op, order_id, amount, is_high_value, evt_ts FROM valid_records"
    recently_processed_df = staged_df.filter(
        F.col("processed_at") > F.expr("now() - INTERVAL 1 HOUR")
    )
    expected = run_sql(odd_dataset, with_shared_ctes(expected_sql))
    assert_same_rows(recently_processed_df.drop("processed_at"), expected)


def test_streaming_load_matches_batch_upsert_and_sets_loaded_at_only_on_upserted_rows(
    spark, odd_dataset
):
    loaded_df = QUERIES["warehouse_upsert_load"](spark, odd_dataset)
    assert_same_rows(
        loaded_df.drop("loaded_at"), run_sql(odd_dataset, equivalent_sql("upsert_sink"))
    )
    unchanged_rows_sql = (
        "FROM orders_analytics ANTI JOIN staged_events USING (change_id)"
    )
    previously_loaded_df = loaded_df.filter(
        "loaded_at IS NULL OR loaded_at < now() - INTERVAL 1 HOUR"
    )
    assert_same_rows(previously_loaded_df, run_sql(odd_dataset, unchanged_rows_sql))
