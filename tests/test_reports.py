"""Tests for what row-set comparisons miss: ordering, numeric precision and query plans."""

import re

import pytest

from changewake import schemas
from changewake.operators import reports, state
from changewake.plans.catalog import QUERIES, equivalent_sql
from changewake.session import create_literal_df
from changewake.sinks.warehouse import import_warehouse
from changewake.sources.dataset import Dataset
from changewake.sources.warehouse import query_warehouse
from tests.builders import (
    DAY,
    time_at,
    make_change_row,
    collect_rows,
    collect_sorted_rows,
    format_bson_timestamp,
)


def warehouse(spark, *rows):
    return create_literal_df(spark, rows, schemas.LOADED)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_latest_state_compares_ordinals_numerically_and_keeps_ties(spark):
    changes_df = warehouse(
        spark,
        make_change_row("c9", evt_ts=format_bson_timestamp(0, 9)),
        make_change_row("c1", evt_ts=format_bson_timestamp(0, 10)),
        make_change_row("c2", op="D", evt_ts=format_bson_timestamp(0, 10)),
    )
    assert collect_sorted_rows(state.latest_state(changes_df), "change_id") == [
        ("c1",),
        ("c2",),
    ]
    assert state.current_orders(changes_df).isEmpty()


@pytest.mark.parametrize(
    ("delay", "reported"), [(1.005, 1.01), (-1.005, -1.01), (1.004999, 1.0)]
)
def test_avg_latency_rounds_half_away_from_zero(spark, delay, reported):
    changes_df = warehouse(spark, make_change_row("c", loaded_at=time_at(delay)))
    assert collect_rows(reports.avg_load_latency(changes_df)) == [(reported,)]


def test_order_book_keeps_precision_after_large_order_is_deleted(spark):
    changes_df = warehouse(
        spark,
        make_change_row("c1", "small", amount=0.1),
        make_change_row("c2", "huge", amount=1e300),
        make_change_row("c3", "huge", "D", 90_000 * DAY),
    )
    assert collect_sorted_rows(
        state.daily_order_book(changes_df), "live_orders", "live_amount"
    ) == [
        (1, 0.1),
        (2, 1e300),
    ]


def test_ingest_parses_json_once_without_python_udf_or_shuffle(
    spark, odd_dataset, plan_of
):
    plan = plan_of(QUERIES["stamp_and_project"](spark, odd_dataset))
    assert plan.count("from_json") == 1
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("high_value_orders", r"PushedFilters: .*EqualTo\(is_high_value,true\)"),
        ("order_event_count", r"PushedFilters: .*EqualTo\(order_id,"),
        ("op_counts", r"ReadSchema: struct<op:string>"),
        ("warehouse_totals", r"ReadSchema: struct<order_id:string,amount:double>"),
        ("latest_state", r"rank\(.*\), 1, Partial"),
        ("top_live_orders", r"row_number\(\), 100, Partial"),
        ("current_orders", r"partial_max"),
    ],
)
def test_query_plans_apply_pushdown_optimizations(
    spark, odd_dataset, plan_of, name, expected
):
    assert re.search(expected, plan_of(QUERIES[name](spark, odd_dataset)))


def test_warehouse_sql_prunes_date_partitions(spark, odd_dataset, tmp_path, plan_of):
    import_warehouse(Dataset(spark, odd_dataset).warehouse, str(tmp_path))
    statement = "SELECT order_id FROM orders_analytics WHERE evt_date = :day"
    result_df = query_warehouse(spark, str(tmp_path), statement, {"day": "2024-01-11"})
    assert re.search(r"PartitionFilters: .*2024-01-11", plan_of(result_df))
    assert not result_df.isEmpty()
