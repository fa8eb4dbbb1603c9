"""Tests for tokenization and both packers, using the reference tokenizer and exact round trips."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changewake.llm import queries, tokenization
from changewake.llm.best_fit import best_fit_decreasing
from changewake.llm.tiered_packing import (
    balance_steps,
    fill_windows,
    list_pieces,
    pack_in_tiers,
)
from changewake.llm.token_matrices import (
    list_segments,
    load_matrices,
    write_token_matrices,
)
from changewake.llm.tokenization import Encoder, Piece, Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, count_row_occurrences, read_stored_rows


def reference_token_ids(vocabulary, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def assert_tokens_packed_once(pieces, rows, vocabulary):
    token_ids = reference_token_ids(vocabulary, [text for _, text in rows])
    expected = Counter(
        (doc_id, len(doc_token_ids), position, token)
        for (doc_id, _), doc_token_ids in zip(rows, token_ids)
        for position, token in enumerate(doc_token_ids)
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert actual == expected


def make_pieces(lengths) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 100)
    vocabulary = Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], name), end_id=2)
    encoder = Encoder(vocabulary)
    texts = [text or "" for _, text in EDGE_CASE_ROWS[:-1]]
    assert encoder.works_by_word == name.startswith("word")
    mixed_case_texts = ["Éa, ÀB. aB., McCoy. <|ENDOFTEXT|> a.b, Ab'S. ß. I\u0307. ÿ,"]
    for batch in (texts[:3], texts[:5], texts, mixed_case_texts, texts[::-1]):
        token_ids, offsets = encoder.encode(pa.array(batch))
        assert [
            [*doc_token_ids, 2] for doc_token_ids in np.split(token_ids, offsets[1:-1])
        ] == reference_token_ids(vocabulary, batch)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=40), st.integers(16, 33))
def test_segment_tree_best_fit_matches_linear_search(sizes, capacity):
    free_space = []
    for size in sorted(sizes, reverse=True):
        if not any(space >= size for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= size))
        ] -= size
    bins = best_fit_decreasing([range(size) for size in sizes], capacity)
    assert sorted(capacity - sum(map(len, items)) for items in bins) == sorted(
        free_space
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_packs_all_tokens_with_at_most_one_partial_window(lengths):
    windows = fill_windows(make_pieces(lengths), [8, 16, 32])
    padding = [window.tier - sum(map(len, window.pieces)) for window in windows]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1
    pieces = [piece for window in windows for piece in window.pieces]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    actual = sorted((piece.doc_id, token) for piece in pieces for token in piece.ids)
    assert actual == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]


def test_assigns_tiers_and_fills_windows_with_unsplit_short_documents():
    windows = fill_windows(make_pieces([27, 13, 8, 6, 5, 3, 2]), [8, 16, 32])
    actual = [
        (window.tier, [len(piece) for piece in window.pieces]) for window in windows
    ]
    assert actual == [(32, [27, 5]), (16, [13, 3]), (8, [8]), (8, [6, 2])]


def test_each_step_uses_one_tier_and_balances_load_across_devices():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 4000).clip(1, 4096).astype(int)
    tiers = [1024, 2048, 4096]
    windows = fill_windows(make_pieces(lengths), tiers)
    assert sum(len(window.pieces) for window in windows) < 1.3 * len(lengths)
    costs = defaultdict(Counter)
    token_counts = Counter()
    tiers_by_step = defaultdict(set)
    for step, device, window in balance_steps(windows, tiers, devices=4):
        costs[step][device] += window.attention_cost()
        token_counts[step] += window.tier
        tiers_by_step[step].add(window.tier)
    full_steps = [costs[step] for step in costs if token_counts[step] == 4 * 4096]
    assert len(full_steps) >= len(costs) - len(tiers) and {
        len(step_tiers) for step_tiers in tiers_by_step.values()
    } == {1}
    assert sum(4 * max(step.values()) for step in full_steps) < 1.02 * sum(
        map(Counter.total, full_steps)
    )


def test_tiers_pack_edge_case_tokens_once_regardless_of_partitioning(
    odd_docs, vocabulary
):
    def pack(docs_df):
        return list_pieces(
            pack_in_tiers(docs_df, vocabulary, [64, 256], group_bytes=200_000)
        )

    pieces = pack(odd_docs).collect()
    assert_tokens_packed_once(pieces, EDGE_CASE_ROWS, vocabulary)
    assert count_row_occurrences(pack(odd_docs.coalesce(1))) == Counter(
        map(tuple, pieces)
    )


def test_matrices_round_trip_edge_case_rows_and_reset_positions(
    odd_docs, vocabulary, tmp_path
):
    path = str(tmp_path / "matrices")
    matrices_df = write_token_matrices(
        odd_docs, path, vocabulary, 300, pad_id=7, group_bytes=200_000
    )
    pieces = list_segments(matrices_df).collect()
    assert_tokens_packed_once(pieces, EDGE_CASE_ROWS, vocabulary)
    assert all(
        p.length == min(300, p.doc_tokens - p.start) and p.start % 300 == 0
        for p in pieces
    )
    for matrix in load_matrices(path):
        token_ids = matrix["input_ids"]
        offsets = matrix["cu_seqlens"]
        assert (
            token_ids.dtype == np.uint16
            and token_ids.shape == matrix["position_ids"].shape
        )
        assert offsets[-1] == token_ids.size and set(
            range(0, token_ids.size, 300)
        ) <= set(offsets)
        for segment, start, end in zip(
            matrix["segments"], offsets[:-1], offsets[1:], strict=True
        ):
            assert matrix["position_ids"].ravel()[start:end].tolist() == list(
                range(end - start)
            )
            assert segment or (
                set(token_ids.ravel()[start:end]) == {7} and end % 300 == 0
            )


def test_empty_input_returns_no_sequences(no_docs, vocabulary, tmp_path):
    assert list_pieces(pack_in_tiers(no_docs, vocabulary)).collect() == []
    assert (
        write_token_matrices(no_docs, str(tmp_path / "none"), vocabulary).collect()
        == []
    )


@pytest.mark.parametrize(
    ("query", "sequence"),
    [
        (queries.tiered_packing, ["sequence_id"]),
        (queries.token_matrices, ["matrix_id", "row"]),
    ],
)
def test_packs_corpus_without_token_loss_or_gaps(
    spark, corpus, vocabulary, query, sequence
):
    doc_ids, texts = zip(*read_stored_rows(corpus))
    token_ids = dict(zip(doc_ids, reference_token_ids(vocabulary, texts)))
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in query(spark, corpus).collect():
        doc_token_ids = np.array(token_ids[piece.doc_id], "<u4")
        assert piece.doc_tokens == len(doc_token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            doc_token_ids[piece.start : piece.start + piece.length]
        )
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[tuple(piece[name] for name in sequence)].append(
            (piece.offset, piece.length)
        )

    def get_contiguous_length(spans) -> int:
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == list(accumulate(lengths, initial=0))[:-1]
        return sum(lengths)

    assert {
        doc_id: get_contiguous_length(spans) for doc_id, spans in spans_by_doc.items()
    } == {doc_id: len(doc_token_ids) for doc_id, doc_token_ids in token_ids.items()}
    lengths = [get_contiguous_length(spans) for spans in spans_by_sequence.values()]
    padding = sum(4096 - length for length in lengths if length not in (1024, 2048))
    assert max(lengths) <= 4096 and padding < 0.01 * sum(lengths)
