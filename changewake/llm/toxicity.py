"""Detect toxic passages in full texts and use them to score documents.

Each token has log-odds of coming from toxic text, and a linear scan finds all maximal-scoring
segments. In a clean text of n tokens, the expected number of segments scoring at least S is about
K * n * exp(-lambda * S), so the top score follows a Gumbel distribution (Karlin and Altschul,
1990). This gives each segment's statistical significance. As a result, long surrounding text does
not dilute a toxic passage, and a chance match does not cause a long clean text to be flagged.
"""

import math
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from changewake import storage
from changewake.functions.evaluation import evaluate_once
from changewake.llm.corpus import stratified_sample
from changewake.llm.lexicon import Lexicon, learn_lexicon
from changewake.llm.segments import Segment, find_maximal_segments
from changewake.llm.text import Words, map_texts, split_tokens

THRESHOLD = 0.3
# A segment is reported as a passage if its E-value (the expected number of segments scoring at
# least as high in a clean text of the same length) is at most this.
MAX_E_VALUE = 0.05

# Minimum number of clean texts in the tail needed to estimate its shape.
_MIN_TAIL_SAMPLES = 20
# The sample cannot resolve probabilities below exp(-10).
_MAX_SURPRISAL = 10.0

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_ASSESSMENT_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


@dataclass(frozen=True)
class GumbelDistribution:
    """The null distribution of the top segment score in clean text."""

    rate: float
    """The Karlin-Altschul parameter K, per token."""
    decay: float
    """The Karlin-Altschul parameter lambda."""

    @classmethod
    def fit(
        cls, max_scores: np.ndarray, token_counts: np.ndarray, background: float
    ) -> Self:
        """Fit to each clean text's top score by peaks-over-threshold, thresholding at the median.

        Independent tokens with exact log-odds have lambda 1, and K at most the background drift.
        The fit can only widen that distribution, as needed when indicative words occur in bursts.
        """
        threshold = (
            float(np.median(max_scores[max_scores > 0])) if max_scores.any() else 0.0
        )
        excess = max_scores[max_scores > threshold] - threshold
        if len(excess) < _MIN_TAIL_SAMPLES:
            return cls(-background, 1.0)
        decay = min(1.0, math.log(2) / float(np.median(excess)))
        log_rate = math.log(len(excess) / token_counts.sum()) + decay * threshold
        return cls(max(-background, math.exp(min(log_rate, 0.0))), decay)

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return the surprisal (negative log E-value); a short text counts as one trial."""
        return self.decay * score - math.log1p(self.rate * num_tokens)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    clean_law: GumbelDistribution
    prior_log_odds: float
    toxic_surprise: float
    """The mean surprisal of toxic texts. Clean texts average about 1."""

    def probability(self, surprisal: float) -> float:
        """Return P(toxic) by Bayes' rule, modeling surprisal as exponential in each class."""
        log_ratio = surprisal * (1 - 1 / self.toxic_surprise) - math.log(
            self.toxic_surprise
        )
        return (1 + math.tanh((self.prior_log_odds + log_ratio) / 2)) / 2

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the ``score`` and ``passages`` for each text."""
        words = split_tokens(texts)
        results = []
        for row, segments in enumerate(_find_segments(words, self.lexicon)):
            codes = words.codes[words.bounds[row] : words.bounds[row + 1]]
            surprisals = {
                s: self.clean_law.surprise(s.score, len(codes)) for s in segments
            }
            passages = {
                s: z for s, z in surprisals.items() if z >= -math.log(MAX_E_VALUE)
            }
            if passages:
                tokens = words.vocabulary.take(codes).to_numpy(zero_copy_only=False)
                spans = _to_char_offsets(passages, tokens, texts[row].as_py())
                results.append((self.probability(sum(passages.values())), spans))
            else:
                max_surprisal = max(
                    surprisals.values(),
                    default=self.clean_law.surprise(0.0, len(codes)),
                )
                results.append((self.probability(max_surprisal), []))
        return pa.array(results, _ASSESSMENT_TYPE)


def _find_segments(words: Words, lexicon: Lexicon) -> list[list[Segment]]:
    scores = lexicon.log_odds(words.vocabulary)[words.codes]
    return [
        find_maximal_segments(text_scores)
        for text_scores in np.split(scores, words.bounds[1:-1])
    ]


def _to_char_offsets(
    passages: dict[Segment, float], tokens: np.ndarray, text: str
) -> list[tuple]:
    """Convert each passage's token indices to character offsets, and its surprisal to a p-value."""
    ends, end = [], 0
    for token in tokens:
        end = text.index(token, end) + len(token)
        ends.append(end)
    return [
        (
            ends[start] - len(tokens[start]),
            ends[stop - 1],
            score,
            -math.expm1(-math.exp(-surprisal)),
        )
        for (start, stop, score), surprisal in passages.items()
    ]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, per_label: int = 10_000
) -> ToxicityModel:
    """Train on a stratified sample of at most ``2 * per_label`` labeled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are ignored. If either class
    is missing, nothing can be learned and the model detects no passages.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("label")
    )
    sample = storage.materialize(stratified_sample(docs, binary_labels, per_label))
    lexicon = learn_lexicon(sample)

    def compute_stats(texts: pa.Array) -> pa.Array:
        words = split_tokens(texts)
        max_scores = [
            max((s.score for s in segments), default=0.0)
            for segments in _find_segments(words, lexicon)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(max_scores), words.counts], ["best", "tokens"]
        )

    stats = sample.withColumn(
        "seen",
        evaluate_once(map_texts(compute_stats, "best double, tokens long", "text")),
    )
    columns = (
        stats.select("label", "weight", "seen.best", "seen.tokens").toArrow().columns
    )
    label, weight, max_scores, token_counts = (column.to_numpy() for column in columns)
    is_toxic = label == 1
    null_distribution = GumbelDistribution.fit(
        max_scores[~is_toxic], token_counts[~is_toxic], lexicon.background
    )
    surprisals = [
        *map(null_distribution.surprise, max_scores[is_toxic], token_counts[is_toxic]),
        _MAX_SURPRISAL,
    ]
    return ToxicityModel(
        lexicon,
        null_distribution,
        prior_log_odds=math.log(
            (math.fsum(weight[is_toxic]) + 1) / (math.fsum(weight[~is_toxic]) + 1)
        ),
        toxic_surprise=max(
            2.0, math.fsum(np.clip(surprisals, 0, _MAX_SURPRISAL)) / len(surprisals)
        ),
    )


def predict_toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Return a struct of the text's toxicity probability (``score``) and significant ``passages``.

    A passage has ``start`` and ``end`` in code points (end exclusive), ``log_odds`` and
    ``p_value``. An empty or null text scores like a short text with no indicative words.
    """
    return map_texts(
        model.assess, from_arrow_type(_ASSESSMENT_TYPE).simpleString(), text
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, passages`` for every row, including duplicates and null ids."""
    return docs.select("doc_id", F.inline(F.array(predict_toxicity(model))))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(predict_toxicity(model)["score"] < threshold)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    storage.write_json(spark, path, asdict(model))


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    model_dict = storage.read_json(spark, path)
    if model_dict is None:
        raise FileNotFoundError(path)
    components = {
        "lexicon": Lexicon(**model_dict["lexicon"]),
        "clean_law": GumbelDistribution(**model_dict["clean_law"]),
    }
    return ToxicityModel(**model_dict | components)
