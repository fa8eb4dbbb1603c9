"""Compare sketches with exact results and evaluate models on held-out outcomes."""

import math
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from changewake import schemas
from changewake.models import forecast, odds, unusual
from changewake.operators import reports, sketches
from changewake.operators.changes import filter_with_event_time
from changewake.plans import estimates
from changewake.plans.catalog import with_shared_ctes
from changewake.session import create_literal_df
from changewake.sources.dataset import Dataset
from tests.builders import (
    DAY,
    HOUR,
    time_at,
    make_change_row,
    make_envelope,
    records,
    collect_rows,
    collect_sorted_rows,
    write_dataset,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request, data_root, odd_dataset) -> str:
    return odd_dataset if request.param == "odd" else str(data_root / request.param)


def run_exact_query(data_dir: str, statement: str) -> list[tuple]:
    result = run_sql(data_dir, with_shared_ctes(statement))
    return [tuple(row.values()) for row in result.to_pylist()]


def test_unique_order_estimates_are_within_five_percent(spark, folder):
    orders_by_day = run_exact_query(
        folder, "SELECT evt_date, list(order_id) FROM warehouse GROUP BY 1 ORDER BY 1"
    )
    orders_by_day = {day: orders for day, orders in orders_by_day if day}
    estimated = collect_sorted_rows(estimates.approx_unique_orders(spark, folder))
    assert [row[:2] for row in estimated] == [
        (day, len(orders)) for day, orders in orders_by_day.items()
    ]
    for window_end, _, *counts in estimated:
        for window_days, count in zip((1, 7, math.inf), counts, strict=True):
            window_orders = (
                orders
                for day, orders in orders_by_day.items()
                if 0 <= (window_end - day).days < window_days
            )
            assert count == pytest.approx(len(set().union(*window_orders)), rel=0.05)


def test_estimates_unique_orders_for_arbitrary_date_range(spark):
    rows = [
        make_change_row(f"c{day}", order_id, second=day * DAY)
        for day, order_id in enumerate("abbcd")
    ]
    rows.append(make_change_row("c", "", second=DAY))
    daily_sketches = sketches.build_daily_order_sketches(
        create_literal_df(spark, rows, schemas.LOADED)
    )
    estimate = sketches.estimate_unique_orders_between(
        daily_sketches, time_at(DAY).date(), time_at(3 * DAY).date()
    )
    assert collect_rows(estimate) == [(3,)]


def test_latency_percentile_rank_error_is_within_tolerance(spark, folder):
    statement = """
        SELECT make_timestamp(epoch_us(loaded_at))::DATE AS day,
            list_sort(list((epoch_us(loaded_at) - epoch_us(evt_time)) / 1e6))
        FROM warehouse WHERE evt_time IS NOT NULL GROUP BY 1"""
    latencies_by_day = dict(run_exact_query(folder, statement))
    estimated = collect_rows(estimates.approx_latency_percentiles(spark, folder))
    assert {row[:2] for row in estimated} == {
        (day, len(values)) for day, values in latencies_by_day.items()
    }
    for day, row_count, *values in estimated:
        for quantile, value in zip((0.5, 0.95, 0.99), values, strict=True):
            min_rank = max(math.floor((quantile - 0.001) * row_count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * row_count) + 1, row_count)
            assert (
                latencies_by_day[day][min_rank - 1]
                <= value
                <= latencies_by_day[day][max_rank - 1]
            )


def test_hot_orders_match_exact_heavy_hitters(spark, folder):
    counts = Counter(
        order_id
        for (order_id,) in run_exact_query(
            folder, "SELECT order_id FROM orders_analytics"
        )
    )
    total = counts.total()
    expected = {
        (order_id, count, total)
        for order_id, count in counts.items()
        if count * 1000 >= total
    }
    assert set(collect_rows(estimates.approx_hot_orders(spark, folder))) == expected


def test_loaded_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    loaded_ids = {
        change_id
        for (change_id,) in run_exact_query(
            folder, "SELECT change_id FROM orders_analytics"
        )
    }
    staged_counts = run_exact_query(
        folder, "SELECT change_id, count(*) FROM staged_events GROUP BY 1"
    )
    results = collect_rows(estimates.approx_loaded_filter(spark, folder))
    assert sorted(row[:2] for row in results) == sorted(staged_counts)
    assert all(
        maybe_loaded
        for change_id, _, maybe_loaded in results
        if change_id in loaded_ids
    )
    new_id_flags = [
        maybe_loaded
        for change_id, _, maybe_loaded in results
        if change_id not in loaded_ids
    ]
    assert sum(new_id_flags) <= 0.02 * len(new_id_flags) + 5


def test_loaded_filter_uses_under_two_bytes_per_id(spark, data_root, tmp_path):
    warehouse = Dataset(spark, str(data_root / "sf0.1")).warehouse
    sketches.LoadedFilter.build(warehouse).save(str(tmp_path))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 2 * warehouse.count()
    )


def test_sample_keeps_complete_histories_and_is_independent_of_other_rows(
    spark, folder
):
    warehouse = Dataset(spark, folder).warehouse
    sample = reports.sample_order_histories(warehouse)
    full_counts, sample_counts = (
        Counter(collect_rows(df, "order_id")) for df in (warehouse, sample)
    )
    assert all(
        full_counts[order_id] == count for order_id, count in sample_counts.items()
    )
    assert abs(len(sample_counts) - 0.05 * len(full_counts)) <= 1 + 5 * math.sqrt(
        0.0475 * len(full_counts)
    )
    updates_sample = reports.sample_order_histories(
        warehouse.filter("op = 'U'").repartition(3)
    )
    assert_same_rows(updates_sample, sample.filter("op = 'U'").toArrow())
    assert (
        Counter(
            collect_rows(reports.sample_order_histories(warehouse, seed=1), "order_id")
        )
        != sample_counts
    )


def test_outcome_probabilities_match_transition_matrix_power(spark, folder):
    transitions = run_exact_query(
        folder, "SELECT from_status, to_status FROM status_moves"
    )
    states = ["COMPLETED", "(deleted)"]
    states += sorted(
        {state for transition in transitions for state in transition} - set(states)
    )
    counts = np.zeros((len(states), len(states)))
    for source, target in transitions:
        counts[states.index(source), states.index(target)] += 1
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    transition_matrix[:2] = np.eye(len(states))[:2]
    long_run_probabilities = np.linalg.matrix_power(transition_matrix, 4096)
    expected = {
        state: pytest.approx([counts[index].sum(), *long_run_probabilities[index, :2]])
        for index, state in enumerate(states)
        if index >= 2 and counts[index].any()
    }
    actual = collect_rows(estimates.status_outcome_odds(spark, folder))
    assert {state: values for state, *values in actual} == expected


def test_absorption_probabilities_for_cycle_with_tiny_exit_probability(spark):
    transitions = [("a", "b", 10**12), ("b", "a", 10**12), ("a", "COMPLETED", 1)]
    counts = spark.createDataFrame(
        transitions, "from_status string, to_status string, count long"
    )
    assert (
        collect_sorted_rows(
            odds.compute_absorption_probabilities(counts), "p_completed", "p_cancelled"
        )
        == [(1, 0)] * 2
    )


def test_absorption_probabilities_with_cycles_and_dead_ends(spark):
    transitions = [
        ("a", "b", 1),
        ("a", "COMPLETED", 98),
        ("a", "dead end", 1),
        ("b", "a", 1),
    ]
    transitions += [
        ("b", "(deleted)", 9),
        ("x", "y", 1),
        ("y", "x", 1),
        ("COMPLETED", "a", 5),
    ]
    counts = spark.createDataFrame(
        transitions, "from_status string, to_status string, count long"
    )
    row_a, row_b, *closed_cycle_rows = collect_sorted_rows(
        odds.compute_absorption_probabilities(counts)
    )
    assert row_a == ("a", 100, pytest.approx(980 / 999), pytest.approx(9 / 999))
    assert row_b == ("b", 10, pytest.approx(98 / 999), pytest.approx(900 / 999))
    assert closed_cycle_rows == [("x", 1, 0.0, 0.0), ("y", 1, 0.0, 0.0)]


@pytest.mark.parametrize(("scale", "least_auc"), [("sf0.01", 0.55), ("sf0.1", 0.7)])
def test_cancellation_risk_meets_min_auc_and_is_calibrated(
    spark, data_root, scale, least_auc
):
    scored = estimates.cancellation_risk_model(spark, str(data_root / scale)).toArrow()
    risk = scored["risk"].to_numpy()
    cancelled = scored["cancelled"].to_numpy()
    assert np.greater.outer(risk[cancelled], risk[~cancelled]).mean() >= least_auc
    assert risk.mean() == pytest.approx(cancelled.mean(), abs=0.05)


def test_cancellation_risk_covers_every_new_order(spark, folder):
    statement = """
        SELECT order_id, created_at,
            coalesce(bool_or(op = 'D' AND epoch(evt_time - created_at) BETWEEN 0 AND 259200), false)
                AS cancelled
        FROM (
            SELECT *, min(evt_time) FILTER (op = 'I') OVER (PARTITION BY order_id) AS created_at
            FROM topic_changes
        )
        WHERE created_at >= '2024-02-29 00:00:00Z' AND created_at < '2024-03-05 00:00:00Z'
        GROUP BY ALL"""
    scored = estimates.cancellation_risk_model(spark, folder).filter(
        "risk BETWEEN 0 AND 1"
    )
    assert_same_rows(scored.drop("risk"), run_sql(folder, with_shared_ctes(statement)))


def test_cancellation_risk_does_not_leak_future_data(spark, tmp_path):
    def make_insert(order_id: int, second: int) -> dict:
        payload = {"user_id": f"u{order_id % 4}", "amount": str(order_id + 1)}
        return make_envelope(f"i{order_id}", str(order_id), "I", second, **payload)

    def make_delete(order_id: int, second: int) -> dict:
        return make_envelope(f"d{order_id}", str(order_id), "D", second)

    base_events = [make_insert(order_id, -9 * DAY) for order_id in range(20)] + [
        make_insert(20, -2 * DAY),
        make_insert(24, 0),
    ]
    base_events += [make_delete(order_id, -8 * DAY) for order_id in (0, 4, 8, 19)]
    scenarios = {
        "quiet": [],
        "stormy": [make_delete(20, 0), make_delete(24, HOUR), make_insert(28, 0)],
    }
    risks = []
    for name, future_events in scenarios.items():
        data_dir = write_dataset(
            tmp_path / name, topic_records=records(*base_events, *future_events)
        )
        scored = estimates.cancellation_risk_model(spark, data_dir)
        risks.append(scored.filter("order_id = '24'").first().risk)
    assert risks[0] == pytest.approx(risks[1], rel=1e-9)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, data_root):
    start = datetime(2024, 2, 5, tzinfo=UTC)
    warehouse = filter_with_event_time(
        Dataset(spark, str(data_root / "sf0.1")).warehouse
    )
    event_times = collect_rows(warehouse, "evt_time")
    hour_offsets = np.array(
        [(event_time - start).total_seconds() // HOUR for (event_time,) in event_times]
    )
    actual = np.array([(hour_offsets == hour).sum() for hour in range(168)])
    baseline = ((hour_offsets >= -672) & (hour_offsets < 0)).sum() / 672

    _, reported_counts, predicted = zip(
        *collect_sorted_rows(forecast.change_volume_forecast(warehouse, start))
    )
    assert list(reported_counts) == list(actual)
    assert np.abs(predicted - actual).mean() <= 0.7 * np.abs(baseline - actual).mean()
    history_only_forecast = forecast.change_volume_forecast(
        warehouse.filter(F.col("evt_time") < start), start
    )
    assert [
        row[2] for row in collect_sorted_rows(history_only_forecast)
    ] == pytest.approx(predicted)


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rows = [
        make_change_row(
            f"{order}-{step}",
            f"o{order}",
            "UI"[step == 0],
            step * HOUR,
            amount=20.0 + order,
        )
        for order in range(200)
        for step in range(1 + order % 3)
    ]
    rows += [
        make_change_row(f"loop-{step}", "o1", second=step) for step in range(1, 60)
    ]
    rows += [make_change_row("unit error", "o3", second=HOUR, amount=23e3)]
    rows += [make_change_row("untimed", "o6", evt_ts=None, amount=float("nan"))]
    scores = unusual.score_order_anomalies(
        create_literal_df(spark, rows, schemas.LOADED)
    )
    ranked = collect_rows(
        scores.orderBy(F.desc("score")), "order_id", "main_reason", "score"
    )
    assert len(ranked) == 200 and ranked[-1][1:] == (None, 0.0)
    assert [row[:2] for row in ranked[:3]] == [
        ("o1", "peak_hourly_changes"),
        ("o3", "amount_doublings"),
        ("o6", "bad_amounts"),
    ]
