"""Tokenize documents, split the ids into bounded-length pieces and assign them to packing groups."""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changewake.llm.buffers import expand_counts, from_binary, to_binary
from changewake.llm.corpus import deduplicate_with_counts, estimate_num_partitions
from changewake.llm.text import (
    lengths_to_bounds,
    chunk_ranges,
    chunk_batches,
    split_words,
)

GROUP_BYTES = 16 * 2**20

_REMEMBERED_WORDS = 1_000_000
_BYTES_PER_CALL = 2048
_SEPARATOR = "^"
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PROBE_TEXT = f"It's  a Probe,\n\tof 12.5 wörds {_SEPARATOR} AGAIN. \r\n théEnd."


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its end-of-document token id, shipped to tasks with the job."""

    definition: str
    end_id: int
    dtype: np.dtype
    """Little-endian and unsigned: 16 bits if every id fits, otherwise 32."""

    @classmethod
    def load(cls, path: str | Path, end_id: int) -> Self:
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        return cls(
            tokenizer.to_str(), end_id, np.dtype("<u2" if max_id < 2**16 else "<u4")
        )


class Encoder:
    """Encodes text to the same ids as the tokenizer, without adding special tokens.

    A tokenizer that ignores whitespace and case handles each word independently, and reads "Word,"
    as "word" and ",". For these tokenizers, each distinct word is encoded once per task and cached,
    which is several times faster. A probe text checks that this is safe; otherwise the encoder
    falls back to encoding full texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._dtype = vocabulary.dtype
        self._separator = self._ids(_SEPARATOR)
        self._forget()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.works_by_word = (
            len(self._separator) == 1
            and not any(
                re.search(rf"{_PLAIN_WORD}|\s", token.content) for token in added_tokens
            )
            and np.array_equal(
                self._encode_by_word(pa.array([_PROBE_TEXT]))[0], self._ids(_PROBE_TEXT)
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.works_by_word:
            return self._encode_by_word(texts)
        return from_binary(self._encode_each(texts.to_pylist()), self._dtype)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        words = words.rewritten(_normalize_words(words.vocabulary))
        encoded_words = self._look_up(words.vocabulary.cast(pa.string())).take(
            words.codes
        )
        ids, word_bounds = from_binary(encoded_words, self._dtype)
        return ids, word_bounds[words.bounds]

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        # The cache is much larger than the input, so hash the input and probe it with cached words.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._encode_bare),
            (~is_alpha, self._encode_joined),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = words.take(cache_misses)
            encoded = [
                encode(new_words[rows])
                for rows in chunk_ranges(new_words, _BYTES_PER_CALL)
            ]
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        return self._word_ids.take(cache_indices)

    def _encode_bare(self, words: pa.Array) -> pa.Array:
        """Encode a-z words with the model alone; they need no normalization or pre-tokenization."""
        tokens = list(
            map(self._tokenizer.model.tokenize, words.to_numpy(zero_copy_only=False))
        )
        ids = np.array(
            [token.id for word_tokens in tokens for token in word_tokens], self._dtype
        )
        return to_binary(ids, lengths_to_bounds(list(map(len, tokens))))

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode all words in one call, or individually if any of them contains the separator."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = self._ids(f" {_SEPARATOR} ".join([*word_list, ""]))
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) != len(word_list):
            return self._encode_each(word_list)
        return to_binary(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return pa.array([self._ids(text).tobytes() for text in texts], pa.binary())

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, self._dtype)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z in plain words and insert a space before a trailing period or comma."""
    normalized = pc.ascii_lower(words)
    for mark in ".,":
        normalized = pc.replace_substring(normalized, mark, f" {mark}")
    return pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalized, words)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, width: int
) -> DataFrame:
    """Tokenize each document, append the end id and split into pieces of at most ``width`` ids.

    Returns ``doc_id, start, doc_tokens, ids, copies``. ``ids`` is binary, in the vocabulary's
    dtype. An empty text yields only the end id. Duplicate rows are tokenized once, and ``copies``
    holds their count.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for chunk in chunk_batches(batches):
            ids, bounds = encoder.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], vocabulary.end_id)
            bounds = bounds + np.arange(len(bounds))
            lengths = np.diff(bounds)
            doc_indices, piece_indices = expand_counts(-(-lengths // width))
            starts = piece_indices * width
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "doc_tokens": lengths[doc_indices],
                    "ids": to_binary(
                        ids, np.append(bounds[doc_indices] + starts, len(ids))
                    ),
                    "copies": chunk["copies"].take(doc_indices),
                }
            )

    output_schema = "doc_id long, start long, doc_tokens long, ids binary, copies long"
    return deduplicate_with_counts(docs).mapInArrow(tokenize, output_schema)


def build_packing_groups(
    docs: DataFrame, vocabulary: Vocabulary, width: int, group_bytes: int
) -> GroupedData:
    """Hash token pieces into groups that each cover about ``group_bytes`` of text.

    Pieces are hashed individually, so long documents and frequent sources or texts cause no skew,
    and the groups do not depend on the input partitioning. Duplicates are distributed round-robin,
    with each group's share stored as one row and a ``copies`` count.
    """
    num_groups = F.lit(estimate_num_partitions(docs, group_bytes))
    offset = F.col("turn")
    first_group = F.pmod(F.xxhash64("doc_id", "start", "ids"), num_groups)
    return (
        tokenize_into_pieces(docs, vocabulary, width)
        .withColumn(
            "turn", F.explode(F.sequence(F.lit(0), F.least("copies", num_groups) - 1))
        )
        .withColumn("group", (first_group + offset) % num_groups)
        .withColumn("copies", F.ceil((F.col("copies") - offset) / num_groups))
        .drop("turn")
        .groupBy("group")
    )


@dataclass(frozen=True)
class Piece:
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` ids and the remainder."""
        return (
            Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length]),
            Piece(self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]),
        )


def get_sorted_pieces(group: pa.Table, dtype: np.dtype) -> list[Piece]:
    """Return a packing group's pieces in a deterministic order, independent of the shuffle."""
    sorted_group = group.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "ids")]
    )
    ids, bounds = from_binary(sorted_group["ids"], dtype)
    metadata = (
        sorted_group[name].to_pylist() for name in ("doc_id", "start", "doc_tokens")
    )
    pieces = map(Piece, *metadata, np.split(ids, bounds[1:-1]))
    return list(
        chain.from_iterable(map(repeat, pieces, sorted_group["copies"].to_pylist()))
    )
