from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from changewake.llm import quality, queries
from changewake.llm.text_features import SparseRows, extract_hashed_features
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    create_documents_df,
    generate_text,
    read_stored_rows,
    table,
)

RATING_SCHEMA = "doc_id long, grade int"
GRADES = [1, 2, 3, 5]


def generate_rated_text(grade: int, seed: int) -> str:
    """Generate text where lower grades have more uppercase words ending in "!!"."""
    words = generate_text(60, seed).split()
    return " ".join(
        f"{word.upper()}!!" if i % 5 >= grade else word for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark) -> quality.OrdinalModel:
    ratings = [(doc_id, GRADES[doc_id % 4]) for doc_id in range(400)]
    docs_df = create_documents_df(
        spark,
        [(doc_id, generate_rated_text(grade, doc_id)) for doc_id, grade in ratings],
    )
    dirty_ratings_df = table(
        spark, [*ratings, ratings[0], (None, 9), (3, None)], RATING_SCHEMA
    )
    return quality.train_quality(docs_df, dirty_ratings_df, max_entries=20_000)


def test_fit_recovers_known_weights_and_thresholds():
    rng, num_rows = np.random.default_rng(0), 20_000
    inputs = rng.normal(size=(num_rows, 2))
    weights = [1.5, -0.5]
    thresholds = [-1.0, 0.0, 2.0]
    ratings = np.searchsorted(
        thresholds, inputs @ weights + rng.logistic(size=num_rows)
    )
    features = SparseRows(
        np.tile([0, 1], num_rows), inputs.ravel(), np.arange(num_rows + 1) * 2
    )
    fitted = quality.fit_ordinal(features, ratings, np.ones(num_rows), penalty=0.01)
    assert fitted.weights[:2] == pytest.approx(weights, abs=0.08)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.08)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["so it goes", "goes on", "", "ON!! and on"]
    weights = np.random.default_rng(0).normal(size=2**18)
    unbatched_scores = [
        extract_hashed_features(pa.array([text])).dot(weights)[0] for text in texts
    ]
    assert (
        extract_hashed_features(pa.array(texts)).dot(weights).tolist()
        == unbatched_scores
    )


def test_grades_unseen_texts_and_filters_by_tail_probability(spark, model):
    docs_df = create_documents_df(
        spark, [(grade, generate_rated_text(grade, 1000 + grade)) for grade in GRADES]
    )
    for row in quality.grade_documents(docs_df, model, min_grade=3).collect():
        assert row.expected_grade == pytest.approx(row.doc_id, abs=0.5)
        assert min(row.grade_probabilities) >= 0
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert row.tail_probability == pytest.approx(sum(row.grade_probabilities[2:]))
    assert count_row_occurrences(
        quality.filter_by_quality(docs_df, model, 3), "doc_id"
    ) == {(3,): 1, (5,): 1}


def test_grades_all_edge_case_rows(odd_docs, no_docs, model):
    rows = quality.grade_documents(odd_docs, model, min_grade=3).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1 for row in rows
    )
    assert len({row.expected_grade for row in rows if row.doc_id in (1, 2, 3)}) == 1
    assert count_row_occurrences(
        quality.filter_by_quality(odd_docs, model, min_grade=1)
    ) == count_row_occurrences(odd_docs)
    assert quality.grade_documents(no_docs, model, min_grade=3).collect() == []


@pytest.mark.parametrize(("ratings", "grade"), [([], 0), ([(1, 4), (5, 4)], 4)])
def test_predictions_are_constant_with_fewer_than_two_grades(
    spark, odd_docs, ratings, grade
):
    model = quality.train_quality(odd_docs, table(spark, ratings, RATING_SCHEMA))
    graded_df = quality.grade_documents(odd_docs, model, min_grade=1)
    assert set(
        count_row_occurrences(graded_df, "expected_grade", "tail_probability")
    ) == {(grade, grade >= 1)}


def test_saved_model_round_trips(spark, model, tmp_path):
    quality.save_quality_model(spark, model, str(tmp_path / "model.json"))
    loaded = quality.load_quality_model(spark, str(tmp_path / "model.json"))
    assert all(
        np.array_equal(value, getattr(model, name))
        for name, value in vars(loaded).items()
    )


def test_predicts_held_out_ratings(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    labels = read_stored_rows(corpus_dir, "labels", ["doc_id", "quality", "toxic"])
    rows = {
        row.doc_id: row for row in queries.quality_grades(spark, corpus_dir).collect()
    }
    held_out = [
        (rows[doc_id], quality_label * (2 - toxic))
        for doc_id, quality_label, toxic in labels
        if rows[doc_id].held_out
    ]
    assert np.mean([row.selected == (grade > 0) for row, grade in held_out]) > 0.97
    means = [
        np.mean([row.expected_grade for row, grade in held_out if grade == g])
        for g in range(3)
    ]
    assert means[0] < 0.3 and 0.7 < means[1] < 1.7 and means[2] > 1.9
