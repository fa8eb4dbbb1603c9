import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changewake.llm.buffers import from_binary, to_binary
from changewake.llm.corpus import stratified_sample
from changewake.llm.optimize import minimize
from changewake.llm.text import (
    chunk_ranges,
    select_id_and_text,
    rolling_hashes,
    split_tokens,
    split_words,
)
from tests.llm.corpora import count_row_occurrences


def to_token_lists(words) -> list[list[str]]:
    tokens = words.vocabulary.take(words.codes).to_pylist()
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c ", max_size=12)))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert to_token_lists(split_words(pa.array(texts, pa.string()))) == expected


def test_split_tokens_keeps_numbers_and_symbols_and_drops_punctuation():
    actual = to_token_lists(
        split_tokens(pa.array(["“It's $1,200.50 (5km)…” 東京", "?!"]))
    )
    assert actual == [["It", "s", "$", "1,200.50", "5", "km", "東", "京"], []]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=12), st.integers(1, 6))
def test_rolling_hashes_match_polynomial_hash_of_each_window(values, width):
    expected = [
        sum(
            value * 31**power
            for power, value in enumerate(values[start : start + width])
        )
        % 2**64
        for start in range(len(values) - width + 1)
    ]
    assert rolling_hashes(np.array(values, np.uint64), width, 31).tolist() == expected


def test_chunk_ranges_limit_size_without_splitting_texts():
    ranges = chunk_ranges(pa.array(["aa", "bb", "c", "long one", "", "d"]), 4)
    assert [(chunk.start, chunk.stop) for chunk in ranges] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]


def test_binary_array_round_trips_after_slicing():
    encoded = to_binary(np.arange(6, dtype="<u2"), np.array([0, 2, 2, 6]))
    values, offsets = from_binary(encoded[1:], np.dtype("<u2"))
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 0.01])
    optimum = np.array([3.0, -2.0, 5.0])

    def loss_and_gradient(point):
        return scales @ (point - optimum) ** 2, 2 * scales * (point - optimum)

    assert np.allclose(
        minimize(loss_and_gradient, np.zeros(3), steps=100), optimum, atol=1e-4
    )


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert select_id_and_text(docs).first().text == "a�b"


def test_stratified_sample_is_bounded_and_keeps_all_minority_class_rows(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("text")
    )
    labels = docs.withColumn("label", F.expr("if(doc_id = 2999, NULL, doc_id < 20)"))
    sample_counts = count_row_occurrences(
        stratified_sample(docs, labels.union(labels), 100), "label", "weight"
    )
    assert sample_counts.pop((1, 1.0)) == 20
    assert list(sample_counts) == [(0, 29.79)] and 70 <= sample_counts.total() <= 130
