import random
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from changewake.llm import queries, substring_dedup
from changewake.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_intervals,
)
from changewake.session import temporary_settings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_untouched,
    count_row_occurrences,
    create_documents_df,
    generate_text,
)


def reference_deduplicate(rows, window_size: int) -> Counter:
    """Deduplicate passages by tracking the first occurrence of every window in a dictionary.

    Return a Counter of ``(doc_id, retained words, n_words, n_removed)`` tuples.
    """
    first_seen, results = {}, Counter()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, text in sorted(
        encoded_rows, key=lambda row: (row[0] or 0, zlib.crc32(row[1]))
    ):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - window_size + 1) if doc_id is not None else ():
            occurrence = (doc_id, text, start)
            if (
                first_seen.setdefault(
                    tuple(words[start : start + window_size]), occurrence
                )
                != occurrence
            ):
                removed_positions.update(range(start, start + window_size))
        retained_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, retained_words, len(words), len(removed_positions)] += 1
    return results


def collect_dedup_results(result_df) -> Counter:
    return Counter(
        (
            row.doc_id,
            tuple((row.text or "").encode().split()),
            row.n_words,
            row.n_removed,
        )
        for row in result_df.collect()
    )


@pytest.mark.parametrize("window", [1, 7])
def test_dedup_matches_reference_on_random_texts(spark, window):
    rng = random.Random(window)
    doc_ids = rng.sample(range(-200_000, 200_000), 80)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in doc_ids
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}
    ):
        actual = collect_dedup_results(
            remove_repeated_passages(
                create_documents_df(spark, rows), window, bucket_bytes=500
            )
        )
    assert actual == reference_deduplicate(rows, window)


def test_deduplicates_texts_with_same_doc_id_independently(spark):
    rng = random.Random(0)
    rows = [(rng.randrange(40), " ".join(rng.choices("abc", k=40))) for _ in range(60)]
    rows += [*rows[:5], (rows[0][0], None), (rows[0][0], generate_text(40, 1))]
    actual = collect_dedup_results(
        remove_repeated_passages(create_documents_df(spark, rows), 7, bucket_bytes=500)
    )
    assert actual == reference_deduplicate(rows, 7)


def test_merges_windows_into_maximal_intervals_and_preserves_other_whitespace(spark):
    texts = {2: "x\ta b c d\n\ne f g  y\nb c d", 1: "a b c d - e f g", 3: "o " * 6}
    docs_df = create_documents_df(spark, texts.items())
    intervals = {
        row.doc_id: row.intervals
        for row in find_repeated_intervals(docs_df, window=3).collect()
    }
    assert intervals == {2: [(1, 8), (9, 12)], 3: [(1, 6)]}
    deduplicated_texts = dict(
        remove_repeated_passages(docs_df, window=3).select("doc_id", "text").collect()
    )
    assert deduplicated_texts == {1: "a b c d - e f g", 2: "x\ty\n", 3: "o "}


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    texts = [generate_text(20, 1)] * 5000
    batch = pa.record_batch(
        {"doc_id": range(5000), "text": texts, "variant": [0] * 5000}
    )
    duplicate_blocks, candidate_blocks = substring_dedup._build_window_blocks(
        batch, window=20, buckets=10
    )
    assert pc.binary_length(candidate_blocks["records"]).to_pylist() == [12]
    sizes = pc.binary_length(duplicate_blocks["records"]).to_numpy()
    assert sizes.sum() == 4999 * 4 and sizes.max() < 0.15 * sizes.sum()


def test_intervals_are_not_broadcast_even_for_small_input(spark, capsys):
    remove_repeated_passages(
        create_documents_df(
            spark, [(doc_id, generate_text(30, 1)) for doc_id in (1, 2, 3, 3)]
        )
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_deduplicates_edge_case_rows(odd_docs, no_docs):
    result_df = remove_repeated_passages(odd_docs, bucket_bytes=100_000)
    assert collect_dedup_results(result_df) == reference_deduplicate(EDGE_CASE_ROWS, 20)
    assert count_row_occurrences(result_df.filter("text IS NULL"), "doc_id") == {
        (1,): 1,
        (None,): 1,
    }
    assert result_df.columns == [*odd_docs.columns, "n_words", "n_removed"]
    assert_other_columns_untouched(result_df)
    assert remove_repeated_passages(no_docs).collect() == []


def test_corpus_dedup_matches_reference_sql(spark, corpus):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.SUBSTRING_DEDUP_SQL).to_arrow_table()
    assert pc.sum(expected["n_removed"]).as_py()
    assert_same_rows(queries.substring_dedup(spark, corpus), expected)
