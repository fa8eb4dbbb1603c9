"""Learn a log-odds lexicon of the words and stems that distinguish toxic from clean text."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.llm.text import chunk_batches, hash_words, rolling_hashes, split_tokens
from changewake.storage import materialize

# Words too rare to score on their own are aggregated by prefixes of these lengths.
STEM_LENGTHS = (8, 7, 6, 5, 4, 3)
# Marks a term as a whole word, not a stem.
WORD_END = " "
# Background tokens must score below zero, or a toxic passage would never end.
MAX_BACKGROUND_LOG_ODDS = -0.001


@dataclass(frozen=True)
class Lexicon:
    """Toxic-versus-clean log-odds per term, with one background value for all other tokens."""

    terms: dict[str, float]
    background: float

    def log_odds(self, tokens: pa.Array) -> np.ndarray:
        """Look up each token's log-odds by case-insensitive longest prefix match."""
        words = pc.binary_join_element_wise(
            pc.utf8_lower(tokens).cast(pa.string()), WORD_END, ""
        )
        terms = pa.array(list(self.terms), pa.string())
        keys = [
            words,
            *(pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS),
        ]
        indices = pc.coalesce(*(pc.index_in(key, terms) for key in keys)).fill_null(
            len(terms)
        )
        return np.array([*self.terms.values(), self.background])[indices.to_numpy()]


def learn_lexicon(
    sample: DataFrame,
    prior: float = 1.0,
    min_log_odds: float = 2.0,
    min_llr: float = 10.0,
    max_terms: int = 50_000,
) -> Lexicon:
    """Learn a lexicon from ``text`` and ``label`` (1: toxic). A single-class sample gives no terms.

    Each class has a Dirichlet prior; together they add ``prior`` pseudo-counts per term, split so
    that an unobserved term has log-odds 0. A word becomes a term if its log-odds reach
    ``min_log_odds`` and its log-likelihood ratio (LLR) against chance reaches ``min_llr``. The
    remaining words are aggregated by progressively shorter stems, which are tested in the same
    way. The top ``max_terms`` terms by LLR are kept.
    """
    is_toxic = F.col("label") == 1
    counts = materialize(
        sample.select("text", "label")
        .mapInArrow(_extract_first_occurrences, "word string, context long, label int")
        .distinct()
        .groupBy(F.concat("word", F.lit(WORD_END)).alias("term"))
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
    )
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return Lexicon({}, MAX_BACKGROUND_LOG_ODDS)

    toxic_rate = total_toxic / (total_toxic + total_clean)
    log_odds = F.log(
        (F.col("toxic") / toxic_rate + prior)
        / (F.col("clean") / (1 - toxic_rate) + prior)
    )
    llr = _log_likelihood_ratio_term("toxic", toxic_rate) + _log_likelihood_ratio_term(
        "clean", 1 - toxic_rate
    )
    is_significant = (log_odds >= min_log_odds) & (llr >= min_llr)
    for length in STEM_LENGTHS:
        term = F.when(is_significant, F.col("term")).otherwise(
            F.substring("term", 1, length)
        )
        counts = counts.groupBy(term.alias("term")).agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    top_terms = (
        counts.filter(is_significant)
        .orderBy(llr.desc(), "term")
        .withColumn("log_odds", log_odds)
        .take(max_terms)
    )
    other_toxic = (total_toxic - sum(row.toxic for row in top_terms)) / toxic_rate
    other_clean = (total_clean - sum(row.clean for row in top_terms)) / (1 - toxic_rate)
    background = math.log((other_toxic + prior) / (other_clean + prior))
    return Lexicon(
        {row.term: row.log_odds for row in top_terms},
        min(background, MAX_BACKGROUND_LOG_ODDS),
    )


def _log_likelihood_ratio_term(count_col: str, base_rate: float) -> Column:
    """Return one class's contribution to the LLR, with ``base_rate`` as the null hypothesis."""
    observed = F.col(count_col)
    expected = (F.col("toxic") + F.col("clean")) * base_rate
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _extract_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each word per text, with a hash of its trigram context.

    Counting distinct contexts prevents duplicate documents, boilerplate and repeated words from
    being treated as independent evidence.
    """
    for chunk in chunk_batches(batches):
        words = split_tokens(pc.utf8_lower(chunk["text"]))
        doc_idx = words.owners()
        _, first_idx = np.unique(
            doc_idx.astype(np.int64) << 32 | words.codes, return_index=True
        )
        # Zero-pad each text so that contexts never cross document boundaries.
        padded_hashes = np.insert(
            hash_words(words.vocabulary)[words.codes], words.bounds, 0
        )
        yield pa.record_batch(
            {
                "word": words.vocabulary.take(words.codes[first_idx]),
                "context": rolling_hashes(padded_hashes, 3)[
                    first_idx + doc_idx[first_idx]
                ].view(np.int64),
                "label": chunk["label"].take(doc_idx[first_idx]),
            }
        )
