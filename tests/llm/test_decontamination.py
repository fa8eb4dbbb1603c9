"""Tests for benchmark decontamination. All questions are synthetic test data."""

import re

import pyarrow as pa
import pytest

from changewake.llm import decontamination, queries
from changewake.llm.decontamination import drop_contaminated, find_contamination
from changewake.llm.templates import canonicalize_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_untouched,
    count_row_occurrences,
    create_documents_df,
    generate_text,
    read_stored_rows,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} buys {} {} of flour and {} buys {} {} of sugar. If {} gives {} {} of flour to {}, "
    "how many {} does {} have left?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    *"Tom 12 kg Ann 7 kg Tom 3 kg Ann kg Tom".split()
)
NEW_VALUES = (
    "Li Wei,twenty five,pounds,Omar,1.5,pounds,Li Wei,1,pound,Omar,pounds,Li Wei"
)
UNRELATED_VALUES = "Bo 2 g Cy 2 oz Di 2 cups Ed liters Flo"
NUMERIC_TEXT = " ".join(str(number**2) for number in range(20))
BENCHMARK = [
    (10, ORIGINAL_QUESTION),
    (11, ORIGINAL_QUESTION),
    (20, "Which river flows through Paris?"),
    (30, NUMERIC_TEXT),
    (40, "buys flour"),
    (50, None),
    (None, generate_text(15, 77)),
]
# Case name -> (passage, expected match), where the match is (item_id, reparameterised) or None.
CASES = {
    "verbatim": (ORIGINAL_QUESTION, (10, False)),
    "other case and punctuation": (
        re.sub("[.,?]", " --\n", ORIGINAL_QUESTION.upper()),
        (10, False),
    ),
    "new values": (QUESTION_TEMPLATE.format(*NEW_VALUES.split(",")), (10, True)),
    "a word put in": (
        ORIGINAL_QUESTION.replace("of sugar", "of brown sugar"),
        (10, False),
    ),
    "its first 13 tokens": (" ".join(ORIGINAL_QUESTION.split()[:13]), (10, False)),
    "its first 12 tokens": (" ".join(ORIGINAL_QUESTION.split()[:12]), None),
    "inconsistent slots": (QUESTION_TEMPLATE.format(*UNRELATED_VALUES.split()), None),
    "a short item with a new name": (
        "Which river flows through New Delhi?",
        (20, True),
    ),
    "the same figures": (NUMERIC_TEXT, (30, False)),
    "other figures": (" ".join(map(str, range(20))), None),
    "an item too short to tell": ("buys flour", None),
    "an item without id": (generate_text(15, 77), (None, False)),
}


def test_canonicalizes_tokens_to_typed_placeholders():
    tokens = pa.array("If Maria drives 1,200.5 Miles she pays twelve € VAT".split())
    expected = "if <name> drives <number> <unit> <pronoun> pays <number> <unit> vat"
    assert canonicalize_tokens(tokens).to_pylist() == expected.split()


@pytest.mark.parametrize("filter_cells", [1, 2**21])
def test_detects_modified_items_regardless_of_filter_size(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", filter_cells)
    texts = [
        f"{generate_text(50, 1)} {passage} {generate_text(50, 2)}"
        for passage, _ in CASES.values()
    ]
    result_df = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        table(spark, BENCHMARK, BENCHMARK_SCHEMA),
    )
    rows_by_case = dict(zip(CASES, result_df.orderBy("doc_id").collect(), strict=True))
    matches = {
        case: (row.item_id, row.reparameterised) if row.contaminated else None
        for case, row in rows_by_case.items()
    }
    assert matches == {case: expected for case, (_, expected) in CASES.items()}
    assert (
        rows_by_case["verbatim"].coverage == rows_by_case["new values"].coverage == 1.0
    )
    assert rows_by_case["its first 13 tokens"].matched_tokens == 13


def test_windows_do_not_cross_document_boundaries(spark):
    docs_df = create_documents_df(
        spark, [(1, "Which river flows"), (2, "through Paris?")]
    ).coalesce(1)
    assert (
        drop_contaminated(docs_df, table(spark, BENCHMARK, BENCHMARK_SCHEMA)).count()
        == 2
    )


def test_checks_edge_case_rows_independently(spark, odd_docs):
    benchmark_df = table(spark, [(1, generate_text(60, 5))], BENCHMARK_SCHEMA)
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if generate_text(60, 5) not in (row[1] or "").lower()
    ]
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert count_row_occurrences(clean_df, "doc_id", "text") == dict.fromkeys(
        clean_rows, 1
    )
    assert clean_df.columns == odd_docs.columns
    assert_other_columns_untouched(clean_df)
    flag_counts = count_row_occurrences(
        find_contamination(odd_docs, benchmark_df), "contaminated"
    )
    assert flag_counts == {
        (False,): len(clean_rows),
        (True,): len(EDGE_CASE_ROWS) - len(clean_rows),
    }


def test_empty_tables(spark, odd_docs, no_docs):
    assert drop_contaminated(
        odd_docs, table(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(no_docs, table(spark, BENCHMARK, BENCHMARK_SCHEMA)).collect()
        == []
    )


def test_corpus_contamination_matches_ngram_overlap(spark, corpus):
    def extract_13grams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    items = read_stored_rows(corpus, "benchmark", ["text"])
    benchmark_ngrams = {ngram for (text,) in items for ngram in extract_13grams(text)}
    expected = {
        (doc_id, not benchmark_ngrams.isdisjoint(extract_13grams(text))): 1
        for doc_id, text in read_stored_rows(corpus)
    }
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = queries.benchmark_contamination(spark, corpus)
    assert count_row_occurrences(result_df, "doc_id", "contaminated") == expected
