"""Pack documents into sequences of several context lengths, grouped into load-balanced steps.

Short documents do not benefit from a long context and skew attention cost across the devices in
a training step. Each document is therefore assigned to the shortest context that fits it, and the
sequences in a step have the same length and similar cost. The approach follows Yao et al.,
"Hierarchical Balance Packing" (2025).
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from changewake.llm.best_fit import best_fit_decreasing
from changewake.llm.tokenization import (
    GROUP_BYTES,
    Piece,
    Vocabulary,
    build_packing_groups,
    get_sorted_pieces,
)

TIERS = (1024, 2048, 4096)

_ID_DTYPE = np.dtype("<u4")
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "tier": pa.int32(),
        "step_id": pa.int64(),
        "device": pa.int32(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


def pack_in_tiers(
    docs: DataFrame,
    vocabulary: Vocabulary,
    tiers: Sequence[int] = TIERS,
    devices: int = 8,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id, tier, step_id, device, ids, pieces``.

    ``ids`` holds little-endian uint32 token ids, and ``pieces`` records their source documents.
    Every input token appears in exactly one sequence, even for duplicate rows and null document
    ids; an empty text yields only its EOS token. Each group of ``group_bytes`` of text is packed
    independently. Within a group, at most one sequence is shorter than its ``tier``, and only the
    last step of each tier can be incomplete, so increase ``group_bytes`` along with ``devices``.
    Sequence and step ids are not contiguous across groups.
    """
    if not tiers or min(tiers) < 1 or devices < 1:
        raise ValueError("tiers and devices must be positive")
    sorted_tiers = sorted(set(tiers))
    dtype = vocabulary.dtype

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        base_id = key[0].as_py() << 32
        windows = fill_windows(get_sorted_pieces(group, dtype), sorted_tiers)
        assignments = balance_steps(windows, sorted_tiers, devices)
        rows = [
            {
                "sequence_id": base_id + index,
                "step_id": base_id + step,
                "device": device,
            }
            | window.columns()
            for index, (step, device, window) in enumerate(assignments)
        ]
        return pa.Table.from_pylist(rows, _SEQUENCE_SCHEMA)

    groups = build_packing_groups(docs, vocabulary, sorted_tiers[-1], group_bytes)
    return groups.applyInArrow(pack_group, from_arrow_schema(_SEQUENCE_SCHEMA))


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, slicing ``ids`` to that piece."""
    bytes_per_id = _ID_DTYPE.itemsize
    piece_ids = F.substring(
        "ids", F.col("offset") * bytes_per_id + 1, F.col("length") * bytes_per_id
    )
    pieces = sequences.select(
        F.inline("pieces"), "sequence_id", "tier", "step_id", "device", "ids"
    )
    return pieces.withColumn("ids", piece_ids)


@dataclass
class Window:
    """A sequence being packed. ``gap`` is its remaining capacity in tokens."""

    tier: int
    pieces: list[Piece]

    def __post_init__(self):
        self.gap = self.tier - sum(map(len, self.pieces))

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.gap -= len(piece)

    def attention_cost(self) -> int:
        """Estimate attention cost. Attention is limited to each piece and quadratic in its length."""
        return sum(len(piece) ** 2 for piece in self.pieces)

    def columns(self) -> dict:
        offsets = accumulate(map(len, self.pieces), initial=0)
        return {
            "tier": self.tier,
            "ids": np.concatenate(
                [piece.ids for piece in self.pieces], dtype=_ID_DTYPE
            ).tobytes(),
            "pieces": [
                (piece.doc_id, piece.start, len(piece), piece.doc_tokens, offset)
                for piece, offset in zip(self.pieces, offsets)
            ],
        }


def fill_windows(pieces: list[Piece], tiers: Sequence[int]) -> list[Window]:
    """Pack pieces into windows one tier at a time, longest tier first.

    ``tiers`` must be in ascending order, and every piece must fit in the largest tier.
    """
    pending = sorted(pieces, key=len)
    finished: list[Window] = []
    while pending:
        tier_index = bisect_left(tiers, len(pending[-1]))
        tier_start = (
            bisect_right(pending, tiers[tier_index - 1], key=len) if tier_index else 0
        )
        bins = best_fit_decreasing(pending[tier_start:], tiers[tier_index])
        del pending[tier_start:]
        windows = [Window(tiers[tier_index], bin_pieces) for bin_pieces in bins]
        for window in windows:
            _add_whole_pieces(window, pending)
        finished += _fill_gaps_by_splitting(windows, pending)
    return finished


def _add_whole_pieces(window: Window, pending: list[Piece]) -> None:
    """Greedily move the longest pending piece that fits into the window, until none fits."""
    while num_fitting := bisect_right(pending, window.gap, key=len):
        window.add(pending.pop(num_fitting - 1))


def _fill_gaps_by_splitting(
    windows: list[Window], pending: list[Piece]
) -> Iterator[Window]:
    """Fill each window's remaining capacity, splitting a piece when no whole piece fits.

    Always splitting the shortest piece consumes one document before the next is split. If no
    pieces are pending, the least-filled window is removed and its pieces are redistributed.
    """
    unfinished = deque(sorted(windows, key=lambda window: window.gap))
    while unfinished:
        window = unfinished.popleft()
        while window.gap and (pending or unfinished):
            if not pending:
                pending += sorted(unfinished.pop().pieces, key=len)
            _add_whole_pieces(window, pending)
            if window.gap and pending:
                head, remainder = pending.pop(0).cut(window.gap)
                window.add(head)
                insort(pending, remainder, key=len)
        yield window


def balance_steps(
    windows: list[Window], tiers: Sequence[int], devices: int
) -> Iterator[tuple[int, int, Window]]:
    """Yield ``(step, device, window)`` assignments.

    Each device's token budget per step equals the largest tier. Windows of the same tier and
    similar cost share a step and are assigned to devices in zigzag order to avoid stragglers.
    """
    step = 0
    by_cost = sorted(windows, key=Window.attention_cost, reverse=True)
    for tier in tiers:
        tier_windows = [window for window in by_cost if window.tier == tier]
        windows_per_step = devices * (tiers[-1] // tier)
        for start in range(0, len(tier_windows), windows_per_step):
            for index, window in enumerate(
                tier_windows[start : start + windows_per_step]
            ):
                round_index, position = divmod(index, devices)
                yield step, (
                    devices - 1 - position if round_index % 2 else position
                ), window
            step += 1
