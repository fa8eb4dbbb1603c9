"""Tests for PII handling. All addresses and card, account and phone numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changewake.llm import pii, queries
from tests.llm.corpora import (
    count_row_occurrences,
    create_documents_df,
    read_stored_rows,
)


def extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def is_card(match: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(extract_digits(match)[::-1])
    )
    return (
        14 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(w, 10)) for w in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *"a.@-+ (\né٣",
    "0",
    "25",
    "256",
    "1.2",
    "b@c.d",
    "4" + "1" * 15,
    "+1 555 010 0199",
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in pii.find_spans(text) if span.base
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("🙂 mail jo@example.org.", "🙂 mail <EMAIL>."),
        (
            "4111 1111 1111 1111, not 4111 1111 1111 1112",
            "<CARD>, not 4111 1111 1111 1112",
        ),
        ("GB82 WEST 1234 5698 7654 32 BIC", "<IBAN> BIC"),
        ("GB83WEST12345698765432", None),
        ("192.0.2.1 and 192.0.2.256", "<IP> and 192.0.2.256"),
        ("from 2001:db8::ff00:42 at 12:30:45", "from <IP> at 12:30:45"),
        ("+1 (555) 010-0199 4111111111111111", "<PHONE> <CARD>"),
        ("4111111111111111@example.org", "<EMAIL>"),
        ("call 555-010-0199", "call <PHONE>"),
        ("lot 555-010-0199", None),
        ("routing\n021000021", "routing\n<ROUTING>"),
        ("routing 021000022 or 000000000", None),
        ("id 219-09-9999", "id <SSN>"),
        ("serial 219-09-9999", None),
        ("ssn 666-09-9999", None),
    ],
)
def test_redacts_based_on_checksums_and_context(text, redacted):
    assert pii.redact(text) == (redacted or text)


def test_context_adjusts_score_without_dropping_base_span():
    scores = [
        pii.find_spans(f"{word} 10.2.3.4")[0].score
        for word in ("version", "see", "host")
    ]
    assert scores[0] < pii.THRESHOLD < scores[1] < scores[2]


@pytest.mark.parametrize("unit", ["a", "1", "a.", "1 ", "+1 (", "a-"])
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    spans = pii.find_spans(f"{unit * 200_000}; jo@example.org")
    assert [span.kind for span in spans] == [
        "email"
    ] and time.process_time() - start_time < 5


def test_redacts_ip_with_thousands_of_leading_zeros():
    assert pii.redact("0" * 5000 + "1.2.3.4") == "<IP>"


def test_redaction_preserves_rows_and_updates_char_count(spark, odd_docs, no_docs):
    assert count_row_occurrences(
        pii.redact_documents(odd_docs)
    ) == count_row_occurrences(odd_docs)
    assert odd_docs.filter(F.size(pii.detect_pii()) != 0).collect() == []
    assert pii.redact_documents(no_docs).collect() == []
    docs_df = create_documents_df(spark, [(None, "to jo@example.org")] * 2).withColumn(
        "n_chars", F.lit(17)
    )
    assert count_row_occurrences(pii.redact_documents(docs_df)) == {
        (None, "to <EMAIL>", 10): 2
    }


def test_corpus_base_spans_match_reference_patterns(spark, corpus):
    texts = dict(read_stored_rows(corpus))
    rows = queries.pii_spans(spark, corpus).collect()
    assert len(rows) == len(texts) and all(
        sum(row[f"n_{k}"] for row in rows) for k in REFERENCE_RULES
    )
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in REFERENCE_RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
