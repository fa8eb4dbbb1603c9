"""Feature hashing for texts, based on word stems, word shapes and lexical diversity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changewake.llm.text import Words, lengths_to_bounds, hash_words, split_words

FEATURE_BITS = 18
# Words are truncated to a prefix so that a small sample also covers their rarer inflections.
STEM_LENGTH = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A word shape keeps punctuation and collapses runs of letters and digits: "Hi-5!" becomes "Aa-0!".
_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row ``i`` starts at ``bounds[i]``; rows must be non-empty."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.columns] * self.values, self.bounds[:-1])

    def weighted_sum(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        entries = np.repeat(row_weights, np.diff(self.bounds))
        entries *= self.values
        return np.bincount(self.columns, entries, num_columns)


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Build a sparse feature matrix with one row per text and ``2 ** FEATURE_BITS`` columns.

    Lowercased stems and word-shape bigrams are weighted by the square root of their relative
    frequency, to normalize for text length. The log-scaled word count and the ratio of distinct
    stems to words add one feature each.
    """
    words = split_words(texts)
    text_indices = words.owners()
    rows = np.arange(len(texts))
    stems = pc.utf8_lower(pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LENGTH))
    stem_hashes = hash_words(stems)[words.codes]
    word_cells, word_counts = np.unique(
        _encode_cell_indices(text_indices, stem_hashes, 1), return_counts=True
    )
    pair_cells, pair_counts = np.unique(
        _encode_cell_indices(text_indices, _shape_pairs(words), 2), return_counts=True
    )

    lengths = np.maximum(words.counts, 1)
    diversity_bins = (
        10 * np.bincount(word_cells >> FEATURE_BITS, minlength=len(rows)) // lengths
    )
    length_bins = np.log2(words.counts + 1).astype(np.int64)
    summary_cells = [
        _encode_cell_indices(rows, length_bins, 3),
        _encode_cell_indices(rows, 16 * length_bins + diversity_bins, 4),
    ]

    cells = np.concatenate([word_cells, pair_cells, *summary_cells])
    order = np.argsort(cells, kind="stable")
    counts = np.concatenate([word_counts, pair_counts, lengths, lengths])[order]
    row, column = np.divmod(cells[order], 2**FEATURE_BITS)
    values = np.sqrt(counts / lengths[row]).astype(np.float32)
    return SparseRows(
        column.astype(np.int32), values, lengths_to_bounds(np.bincount(row))
    )


def _encode_cell_indices(
    rows: np.ndarray, features: np.ndarray, namespace: int
) -> np.ndarray:
    """Hash each feature to a column and encode ``(row, column)`` as one sortable integer."""
    hashes = (
        features.astype(np.uint64) ^ np.uint64(namespace << 32)
    ) * _HASH_MULTIPLIER
    columns = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    return rows.astype(np.int64) << FEATURE_BITS | columns


def _shape_pairs(words: Words) -> np.ndarray:
    """Hash each word's shape with the previous word's shape and whether the two words are equal."""
    shapes = words.vocabulary
    codes = np.arange(len(words.vocabulary))
    for pattern, replacement in _SHAPE_RULES:
        encoded = pc.replace_substring_regex(
            shapes, pattern, replacement
        ).dictionary_encode()
        shapes = encoded.dictionary
        codes = encoded.indices.to_numpy()[codes]
    shape_hashes = hash_words(shapes)[codes][words.codes]
    previous_hashes = np.roll(shape_hashes, 1) + (
        words.codes == np.roll(words.codes, 1)
    )
    previous_hashes[words.bounds[:-1][words.counts > 0]] = 0
    return previous_hashes * _HASH_MULTIPLIER + shape_hashes
