import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changewake.llm import queries, toxicity
from changewake.llm.segments import find_maximal_segments
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    create_documents_df,
    generate_text,
    read_stored_rows,
    table,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    # "zork" and words prefixed with "grr" are synthetic toxic terms for these tests.
    suffixes = [first + second for first in "abcdefghijklmnopqrst" for second in "xy"]
    toxic_texts = [
        f"{generate_text(40, n)} Zork, {generate_text(40, -n)} grr{suffix}!"
        for n, suffix in enumerate(suffixes, 1)
    ]
    duplicate_texts = [f"{generate_text(20, 99)} harmless zork"] * 30
    clean_texts = [generate_text(100, seed) for seed in range(1000, 1300)]
    texts = [*toxic_texts, *duplicate_texts, None, *clean_texts]
    labels = [(doc_id, int(doc_id < 70)) for doc_id in range(len(texts))] + [
        (None, 1),
        (80, None),
    ]
    return toxicity.train_toxicity(
        create_documents_df(spark, enumerate(texts)), table(spark, labels, LABEL_SCHEMA)
    )


def reference_maximal_segments(scores, offset=0):
    """Find the highest-scoring segment by brute force (shortest on ties), then recurse on both sides."""
    ranges = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    candidates = [(sum(scores[a:b]), a - b, a, b) for a, b in ranges]
    total, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = reference_maximal_segments(scores[:start], offset)
    right = reference_maximal_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, total), *right]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-6, 5), max_size=18))
def test_find_maximal_segments_matches_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores
    )


def test_lexicon_scores_rare_words_by_stem_and_counts_duplicates_once(model):
    assert set(model.lexicon.terms) == {"zork ", "grr"}
    log_odds = model.lexicon.log_odds(
        pa.array(["ZORK", "grrunseen", "zorkish", "harmless"])
    )
    assert (
        min(log_odds[:2]) > 4 and list(log_odds[2:]) == [model.lexicon.background] * 2
    )


def test_returns_offsets_of_all_toxic_passages_in_long_text(spark, model):
    text = f"{generate_text(30_000, 1)} «ZORK zork» {generate_text(30_000, 2)} grrab {generate_text(3, 3)} zork."
    (row,) = toxicity.score_toxicity(
        create_documents_df(spark, [(1, text)]), model
    ).collect()
    passage_texts = [text[passage.start : passage.end] for passage in row.passages]
    assert passage_texts == ["ZORK zork", f"grrab {generate_text(3, 3)} zork"]
    assert row.score > 0.5 and all(passage.p_value < 0.05 for passage in row.passages)


def test_single_toxic_term_is_significant_in_short_text_only(model):
    short_result, long_result = model.assess(
        pa.array(["you zork", f"{generate_text(30_000, 4)} zork"])
    ).to_pylist()
    assert (
        short_result["score"] >= toxicity.THRESHOLD > long_result["score"]
        and not long_result["passages"]
    )


def test_gumbel_fit_recovers_parameters_from_heavy_tailed_clean_scores():
    decay = 0.4
    rate = 0.01
    token_counts = np.full(20_000, 20)
    max_scores = np.random.default_rng(0).gumbel(
        math.log(rate * 20) / decay, 1 / decay, len(token_counts)
    )
    distribution = toxicity.GumbelDistribution.fit(
        max_scores.clip(0), token_counts, background=-0.001
    )
    assert distribution.decay == pytest.approx(
        decay, rel=0.15
    ) and distribution.rate == pytest.approx(rate, rel=0.2)


def test_edge_case_rows_are_scored_and_kept_unchanged(odd_docs, no_docs, model):
    scores = toxicity.score_toxicity(odd_docs, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(
        0 < row.score < toxicity.THRESHOLD and row.passages == [] for row in scores
    )
    assert count_row_occurrences(
        toxicity.drop_toxic(odd_docs, model)
    ) == count_row_occurrences(odd_docs)
    assert toxicity.score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize("labels", [[], [(5, 0)]])
def test_model_trained_without_both_classes_drops_no_rows(spark, odd_docs, labels):
    model = toxicity.train_toxicity(odd_docs, table(spark, labels, LABEL_SCHEMA))
    assert toxicity.drop_toxic(odd_docs, model).count() == len(EDGE_CASE_ROWS)


def test_model_round_trips_through_save_and_load(spark, model, tmp_path):
    toxicity.save_toxicity_model(spark, model, str(tmp_path / "model.json"))
    assert toxicity.load_toxicity_model(spark, str(tmp_path / "model.json")) == model


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_stored_rows(data_dir, "labels", ["doc_id", "toxic"]))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 0] < 0.1 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
    )
