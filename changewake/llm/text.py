"""Cutting batches of texts into words inside a task, and hashing them."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How much text is worked on at once. The arrays made from it take about ten times as much.
CHUNK_BYTES = 4 * 2**20

# Group 1 is a token by itself: a number, a sign of arithmetic or money, or a character of a script
# that is written without spaces. All other punctuation only separates tokens.
_TOKEN_BREAK = r"([0-9]+(?:[.,][0-9]+)*|[%+=×÷°\p{Sc}\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pM\pN\s]"


def sanitize_text(column: str | Column = "text") -> Column:
    """The text as the operators read it: valid UTF-8, and empty for null."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def chunk_ranges(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows with at most ``size`` bytes of text, or one longer text."""
    bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        end = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        yield slice(first, end)
        first = end


def chunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that are bounded by the size of their ``text``."""
    for batch in batches:
        for rows in chunk_ranges(batch["text"], size):
            yield batch[rows]


def map_texts(
    compute: Callable[[pa.Array], pa.Array], returns: str, text: str | Column
) -> Column:
    """A column of one value per text, computed on chunks of texts."""

    def in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in chunk_ranges(texts):
                yield compute(texts[rows])

    return F.arrow_udf(in_chunks, returns)(sanitize_text(text))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Each text as a ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end. Work per word is done once, on ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    """Each word's place in the vocabulary."""
    bounds: np.ndarray
    """Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def rewritten(self, vocabulary: pa.Array) -> "Words":
        """The words of the texts after replacing each vocabulary entry with the given text."""
        parts = split_words(vocabulary)
        per_word = pa.LargeListArray.from_arrays(parts.bounds, parts.codes).take(
            self.codes
        )
        bounds = per_word.offsets.to_numpy()[self.bounds]
        return Words(parts.vocabulary, per_word.flatten().to_numpy(), bounds)


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space, and change nothing."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = lengths_to_bounds(parts.value_lengths().to_numpy())
    # White space at either end of a text leaves an empty part there.
    empty = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary, np.delete(codes, empty), bounds - empty.searchsorted(bounds)
    )


def split_tokens(texts: pa.Array) -> Words:
    """Split into runs of letters, numbers and single signs, and leave out the punctuation."""
    words = split_words(texts)
    # Trimming does most of the pattern's work, and much faster.
    trimmed = pc.ascii_rtrim(words.vocabulary, ".,;:!?")
    return words.rewritten(pc.replace_substring_regex(trimmed, _TOKEN_BREAK, r" \1 "))


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words)), np.uint64, len(words)
    )


def rolling_hashes(
    values: np.ndarray, width: int, base: int = 0x9E3779B97F4A7C15
) -> np.ndarray:
    """The Rabin-Karp hash of each ``width`` consecutive values: sum(v[j] * base**j) mod 2**64.

    Rolling is done for all windows at once, as a difference of prefix sums that is shifted back
    by the inverse of the (odd) base.
    """
    count = max(len(values) - width + 1, 0)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    return (sums[width:] - sums[:count]) * _powers(pow(base, -1, 2**64), count)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)
