"""Tests that a duplicate row making up a third of the corpus does not cause data skew."""

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from changewake.llm.corpus import (
    deduplicate_with_counts,
    stratified_sample,
    estimate_num_partitions,
)
from changewake.llm.substring_dedup import remove_repeated_passages
from changewake.llm.tokenization import build_packing_groups, get_sorted_pieces
from tests.llm.corpora import (
    count_row_occurrences,
    create_documents_df,
    generate_text,
    table,
)

UNIQUE_ROWS = [(doc_id, generate_text(30, doc_id)) for doc_id in range(1, 401)]
REPEATED_TEXT = generate_text(30, 1)


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    return create_documents_df(
        spark,
        [
            *UNIQUE_ROWS,
            *[(900, REPEATED_TEXT)] * 403,
            *[(None, REPEATED_TEXT)] * 401,
            (900, None),
        ],
    )


def test_deduplicates_rows_with_counts(spark, docs, no_docs):
    unique_rows = [(*row, 1, False) for row in UNIQUE_ROWS]
    duplicate_id_rows = [
        (900, REPEATED_TEXT, 403, True),
        (None, REPEATED_TEXT, 401, True),
        (900, "", 1, True),
    ]
    assert count_row_occurrences(deduplicate_with_counts(docs)) == dict.fromkeys(
        unique_rows + duplicate_id_rows, 1
    )
    assert count_row_occurrences(
        deduplicate_with_counts(create_documents_df(spark, UNIQUE_ROWS))
    ) == dict.fromkeys(unique_rows, 1)
    assert deduplicate_with_counts(no_docs).collect() == []


def test_duplicate_rows_do_not_skew_packing_groups(docs, vocabulary):
    dtype = vocabulary.dtype
    groups = build_packing_groups(docs, vocabulary, 4096, group_bytes=32_000)
    sizes_df = groups.applyInArrow(
        lambda group: pa.table({"n": [len(get_sorted_pieces(group, dtype))]}), "n long"
    )
    piece_counts = [row.n for row in sizes_df.collect()]
    assert sum(piece_counts) == docs.count() and len(piece_counts) >= 10
    assert max(piece_counts) < 1.3 * sum(piece_counts) / len(piece_counts)


def test_removes_repeated_passage_from_every_duplicate_row(docs):
    removal_counts = count_row_occurrences(
        remove_repeated_passages(docs).filter("n_removed > 0"), "doc_id", "n_removed"
    )
    assert removal_counts == {(900, 30): 403}


def test_stratified_sample_ignores_duplicate_rows(spark, docs):
    labels_df = table(spark, [(2, 0), (900, 1)], "doc_id long, label int")
    sample = count_row_occurrences(
        stratified_sample(docs, labels_df, per_label=5), "doc_id", "text"
    )
    assert sample == {UNIQUE_ROWS[1]: 1, (900, REPEATED_TEXT): 1}


def test_partition_estimate_includes_null_text_rows(spark):
    assert (
        estimate_num_partitions(
            create_documents_df(spark, [(doc_id, None) for doc_id in range(1000)]), 6500
        )
        == 10
    )
