"""Tests for the column functions that parse amounts, timestamps, operation codes and IDs."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from changewake.functions import amounts, ids, times
from changewake.schemas import STRING, struct
from changewake.session import create_literal_df
from tests.builders import collect_rows

pytestmark = pytest.mark.usefixtures("far_from_utc")


def apply_column_function(spark, function, texts) -> dict:
    df = create_literal_df(
        spark, [{"text": text} for text in texts], struct(text=STRING)
    )
    return dict(collect_rows(df.withColumn("result", function(F.col("text")))))


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_parse_amount_matches_python_float(spark):
    numbers = [
        "999.99",
        "1e3",
        " 12.5\t\n",
        "-5",
        "+.5",
        "5.",
        "1E400",
        "-Infinity",
        "+INF",
    ]
    assert apply_column_function(spark, amounts.parse_amount, numbers) == {
        text: float(text) for text in numbers
    }
    assert math.isnan(
        apply_column_function(spark, amounts.parse_amount, ["NaN "])["NaN "]
    )


def test_parse_amount_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "None",
        "1,000",
        "$5",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "-nan",
        "１２",
        ".",
        "1e",
    ]
    assert set(apply_column_function(spark, amounts.parse_amount, texts).values()) == {
        None
    }


def test_high_value_threshold_is_inclusive(spark):
    expected = {
        "999.99": False,
        "1000": True,
        "nan": True,
        "inf": True,
        "-inf": False,
        "x": False,
    }
    flags = apply_column_function(
        spark,
        lambda column: amounts.is_high_value(amounts.parse_amount(column)),
        expected,
    )
    assert flags == expected


def test_event_time_parses_bson_and_iso_formats(spark):
    expected = {
        "Timestamp(1705322096, 9)": utc_datetime(2024, 1, 15, 12, 34, 56),
        "Timestamp(9999999999, 9999999999)": utc_datetime(2286, 11, 20, 17, 46, 39),
        "2024-02-29": utc_datetime(2024, 2, 29),
        "2024-03-10 02:30:00": utc_datetime(2024, 3, 10, 2, 30),
        "2024-01-15T12:34:56.000007Z": utc_datetime(2024, 1, 15, 12, 34, 56, 7),
        "2024-01-15T00:30:00.5+02:00": utc_datetime(2024, 1, 14, 22, 30, 0, 500000),
        "2024-01-15T00:00:00-23:59": utc_datetime(2024, 1, 15, 23, 59),
        "1582-10-10": utc_datetime(1582, 10, 10),
    }
    assert apply_column_function(spark, times.event_time, expected) == expected


def test_invalid_timestamps_yield_null_event_time_and_zero_sequence(spark):
    texts = [
        None,
        "",
        "None",
        "12:30",
        "2024",
        "2023-02-29",
        "2024-01-15 24:00:00",
        "2024-01-15Z",
    ]
    texts += [
        "2024-01-15\n",
        "Timestamp(1, 2)\n",
        "Timestamp(1,2)",
        "Timestamp(17053220960, 1)",
    ]
    assert set(apply_column_function(spark, times.event_time, texts).values()) == {None}
    assert set(apply_column_function(spark, times.event_seq, texts).values()) == {0}


def test_utc_date_before_and_after_epoch(spark):
    expected = {
        "2024-01-15T00:00:00": date(2024, 1, 15),
        "2024-01-15T23:59:59.999999": date(2024, 1, 15),
        "1969-12-31T23:59:59.5": date(1969, 12, 31),
    }
    assert (
        apply_column_function(
            spark, lambda column: times.utc_date(times.event_time(column)), expected
        )
        == expected
    )


def test_unknown_operations_default_to_update(spark):
    expected = {
        "insert": "I",
        "replace": "R",
        "delete": "D",
        "Delete": "U",
        "drop": "U",
        None: "U",
    }
    assert apply_column_function(spark, ids.op_code, expected) == expected


def test_document_id_unwraps_only_objects_with_string_oid(spark):
    unwrapped = {
        '{"$oid":"ab"}': "ab",
        ' {"x": 1, "$oid": "\\u00e9"} ': "é",
        '{"$oid":""}': "",
    }
    unchanged_keys = [
        None,
        "plain",
        '{"$oid":5}',
        '{"$oid":null}',
        '{"$oid":"a"} x',
        '[{"$oid":"a"}]',
    ]
    expected = unwrapped | {key: key for key in unchanged_keys}
    assert apply_column_function(spark, ids.document_id, expected) == expected
