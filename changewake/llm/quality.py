"""Grade document quality with an ordinal regression model trained on ratings.

A single weight vector maps a text's hashed features to a latent score, and ordered thresholds bin
it into grades: P(grade above the k-th) = sigmoid(weights . features - thresholds[k]). This is
the cumulative-link model of McCullagh, "Regression Models for Ordinal Data" (1980). It uses the
order of the grades without assuming equal spacing, and its tail probabilities are monotonic.
"""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake import storage
from changewake.llm.buffers import from_binary, to_binary, to_lists
from changewake.llm.corpus import deterministic_random, stratified_sample
from changewake.llm.optimize import minimize
from changewake.llm.text import map_texts
from changewake.llm.text_features import (
    FEATURE_BITS,
    SparseRows,
    extract_hashed_features,
)

_ENTRY_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])
_NUM_FEATURES = 2**FEATURE_BITS


@dataclass(frozen=True)
class OrdinalModel:
    grades: np.ndarray
    """The grades seen in training, in ascending order."""
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        return -np.diff(
            _tail_probabilities(features.dot(self.weights), self.thresholds)
        )


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= k-th grade) for each score. The first column is 1 and the last is 0."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (1 + np.tanh((scores[:, None] - cutpoints) / 2)) / 2


def fit_ordinal(
    features: SparseRows,
    ratings: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> OrdinalModel:
    """Fit by maximum likelihood, with per-row ``sample_weights`` and a ridge ``penalty``.

    Thresholds are parameterized as the first threshold plus log increments to keep them ordered.
    """
    grades, ranks = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        fallback_grades = grades if len(grades) else np.zeros(1, int)
        return OrdinalModel(fallback_grades, np.zeros(0), np.zeros(_NUM_FEATURES))
    row_weights = sample_weights / sample_weights.sum()
    row_idx = np.arange(len(ranks))
    ridge = penalty / len(ranks)

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[_NUM_FEATURES], *np.exp(params[_NUM_FEATURES + 1 :])])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:_NUM_FEATURES]
        tail_probs = _tail_probabilities(
            features.dot(weights), unpack_thresholds(params)
        )
        p_at_least = tail_probs[row_idx, ranks]
        p_above = tail_probs[row_idx, ranks + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        grad_lower = row_weights * p_at_least * (1 - p_at_least) / likelihood
        grad_upper = -row_weights * p_above * (1 - p_above) / likelihood
        grad_thresholds = (
            np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(params[_NUM_FEATURES + 1 :])
        )
        grad_weights = (
            features.weighted_sum(-grad_lower - grad_upper, _NUM_FEATURES)
            + ridge * weights
        )
        loss = ridge / 2 * (weights @ weights) - row_weights @ np.log(likelihood)
        return loss, np.concatenate([grad_weights, grad_increments])

    cumulative_probs = np.cumsum(np.bincount(ranks, row_weights))[:-1]
    cutpoints = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(_NUM_FEATURES), cutpoints[:1], np.log(np.diff(cutpoints))]
    )
    fitted_params = minimize(
        loss_and_gradient, initial_params, steps=80, tolerance=1e-4
    )
    return OrdinalModel(
        grades, unpack_thresholds(fitted_params), fitted_params[:_NUM_FEATURES]
    )


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    samples_per_grade: int = 4000,
    max_entries: int = 5_000_000,
    penalty: float = 0.01,
) -> OrdinalModel:
    """Train on a stratified sample of about ``samples_per_grade`` rated documents per grade.

    ``ratings`` has ``doc_id`` and an integer ``grade``; rows with a null are ignored. If the
    sample has more than ``max_entries`` non-zero features, its documents are randomly downsampled.
    With only one grade in the data, the model always predicts it; with none, it predicts 0.
    """

    def encode_features(texts: pa.Array) -> pa.Array:
        columns, values, bounds = extract_hashed_features(texts)
        return to_binary(
            np.rec.fromarrays([columns, values], dtype=_ENTRY_DTYPE), bounds
        )

    sample = stratified_sample(
        docs, ratings.selectExpr("doc_id", "grade AS label"), samples_per_grade
    )
    entries_col = map_texts(encode_features, "binary", "text").alias("entries")
    encoded_df = storage.materialize(
        sample.select(
            deterministic_random("doc_id", "thinning").alias("turn"),
            "label",
            "weight",
            entries_col,
        )
    )
    sizes = (
        encoded_df.select("turn", F.octet_length("entries").alias("size"))
        .toArrow()
        .sort_by("turn")
    )
    exceeds_limit = (
        np.cumsum(sizes["size"].to_numpy()) > max_entries * _ENTRY_DTYPE.itemsize
    )
    cutoff = float(sizes["turn"].to_numpy()[exceeds_limit].min(initial=1.0))
    train_table = encoded_df.filter(F.col("turn") < cutoff).toArrow().sort_by("turn")

    entries, bounds = from_binary(train_table["entries"], _ENTRY_DTYPE)
    features = SparseRows(
        entries["column"].astype(np.intp), entries["value"].copy(), bounds
    )
    return fit_ordinal(
        features,
        train_table["label"].to_numpy(),
        train_table["weight"].to_numpy(),
        penalty,
    )


def predict_quality(
    model: OrdinalModel, min_grade: int, text: str | Column = "text"
) -> Column:
    """Return a struct of ``expected_grade``, ``tail_probability`` and ``grade_probabilities``.

    The tail probability is P(grade >= ``min_grade``). Null or empty text is scored using the
    features of a text with no words.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(extract_hashed_features(texts))
        fields = {
            "expected_grade": (probs * model.grades).sum(axis=1),
            "tail_probability": probs[:, model.grades >= min_grade]
            .sum(axis=1)
            .clip(0, 1),
            "grade_probabilities": to_lists(
                probs.ravel(), np.arange(len(texts) + 1) * len(model.grades)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "expected_grade double, tail_probability double, grade_probabilities array<double>"
    return map_texts(predict_batch, schema, text)


def grade_documents(docs: DataFrame, model: OrdinalModel, min_grade: int) -> DataFrame:
    """Return ``doc_id`` and the ``predict_quality`` fields, keeping duplicates and null ids."""
    return docs.select("doc_id", F.inline(F.array(predict_quality(model, min_grade))))


def filter_by_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows where P(grade >= ``min_grade``) is at least ``min_probability``, unchanged."""
    return docs.filter(
        predict_quality(model, min_grade)["tail_probability"] >= min_probability
    )


def save_quality_model(spark: SparkSession, model: OrdinalModel, path: str) -> None:
    storage.write_json(
        spark, path, {name: array.tolist() for name, array in asdict(model).items()}
    )


def load_quality_model(spark: SparkSession, path: str) -> OrdinalModel:
    record = storage.read_json(spark, path)
    if record is None:
        raise FileNotFoundError(path)
    return OrdinalModel(**{name: np.array(values) for name, values in record.items()})
