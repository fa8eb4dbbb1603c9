"""Detect documents containing benchmark items, even with different numbers, names or units.

Items and documents are tokenized literally and as templates, and their windows are joined by hash.
A size-limited Bloom filter keeps nearly all corpus windows out of that join, and passages shared
by many documents are deduplicated before it. Windows with the same item-to-document alignment then
have their slots compared: a reparameterised question consistently maps each value to one other
value, while a text that only shares its phrasing does not.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.llm.buffers import find_run_bounds, expand_counts, to_lists
from changewake.llm.corpus import unique_column_name
from changewake.llm.templates import HashedTokens, tokenize_literal_and_template
from changewake.llm.text import (
    chunk_batches,
    select_id_and_text,
    rolling_hashes,
    sanitize_text,
)
from changewake.storage import materialize

# 16 MiB. A larger benchmark only raises the false positive rate, so more windows reach the join.
_MAX_FILTER_CELLS = 2**21
_WINDOW_SCHEMA = "hash long, slots array<long>"


@dataclass(frozen=True)
class MatchRules:
    window: int = 8
    """Window size in tokens. A shorter item forms a single window."""
    min_tokens: int = 13
    """Minimum item tokens that must match in one passage. Shorter items must match in full."""
    min_item_tokens: int = 4
    """Shorter items are treated as common phrases and, like empty and null ones, never match."""
    max_gap: int = 32
    """Maximum number of consecutive unmatched tokens within a passage."""
    min_consistency: float = 0.75
    """Minimum ratio of distinct values (on the side with fewer) to distinct pairs; 1 is one-to-one."""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id, contaminated, item_id, matched_tokens, coverage, reparameterised`` per row.

    ``benchmark`` has ``item_id`` and ``text``. The reported item has the most matched tokens, with
    ties going to literal matches and then the smallest id; it is null for a clean document.
    ``coverage`` is the matched fraction of the item, and ``reparameterised`` is true if the match
    involves substituted values. Case and punctuation are ignored. Duplicate rows and null ids, on
    either side, are matched by their text like any other row.
    """
    leaks = _find_leaks(docs, benchmark, rules)
    digests = _with_digest(docs).drop("text")
    join_condition = F.col("doc_id").eqNullSafe(F.col("leak_id")) & (
        F.col("digest") == F.col("leak_digest")
    )
    return digests.join(leaks, join_condition, "left").select(
        "doc_id",
        F.col("match").isNotNull().alias("contaminated"),
        "match.item_id",
        F.coalesce(-F.col("match.order"), F.lit(0)).alias("matched_tokens"),
        F.coalesce("match.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("match.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows that ``find_contamination`` reports as clean, unchanged."""
    id_col = unique_column_name(docs, "leak_id")
    digest_col = unique_column_name(docs, "leak_digest")
    leaks = materialize(
        _find_leaks(docs, benchmark, rules).drop("match").toDF(id_col, digest_col)
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        F.xxhash64(sanitize_text()) == F.col(digest_col)
    )
    return docs.join(leaks, join_condition, "left_anti")


def _with_digest(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("digest", F.xxhash64("text"))


def _find_leaks(docs: DataFrame, benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Return ``leak_id, leak_digest, match`` for each contaminated document."""
    items = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    item_windows = materialize(
        items.mapInArrow(
            partial(_extract_item_windows, rules=rules),
            f"{_WINDOW_SCHEMA}, item_id long, item_start long, item_tokens long, bits long",
        ).withColumnRenamed("slots", "item_slots")
    )
    widths = sorted(
        width
        for (width,) in item_windows.select(F.size("item_slots")).distinct().collect()
    )
    scan = partial(
        _extract_candidate_passages,
        cells=_build_bloom_filter(item_windows),
        widths=widths,
        rules=rules,
    )
    candidates = materialize(
        _with_digest(docs).mapInArrow(
            scan,
            f"{_WINDOW_SCHEMA}, doc_id long, digest long, passage long, start long",
        )
    )
    windows = candidates.groupBy("passage", "hash", "slots").agg(
        F.min("start").alias("start")
    )
    # Materialize so that both sides of the next join are shuffled and Spark can split skewed keys.
    matches = materialize(_find_best_matches(windows.join(item_windows, "hash"), rules))
    return (
        candidates.filter("start = 0")
        .join(matches, "passage")
        .groupBy(F.col("doc_id").alias("leak_id"), F.col("digest").alias("leak_digest"))
        .agg(F.min("match").alias("match"))
    )


def _find_best_matches(joined_df: DataFrame, rules: MatchRules) -> DataFrame:
    """Return ``passage, match`` for passages that match an item. The best match sorts first."""

    def union_arrays(arrays: str | Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    def count_distinct_values(side: str) -> Column:
        return F.size(F.array_distinct(F.col("pairs")[side]))

    positions = F.sequence("item_start", F.col("item_start") + F.size("slots") - 1)
    pairs = F.filter(
        F.arrays_zip("item_slots", "slots"), lambda pair: pair["slots"] != 0
    )
    min_distinct = F.least(
        count_distinct_values("item_slots"), count_distinct_values("slots")
    )
    has_substitution = F.exists(
        "pairs", lambda pair: pair["slots"] != pair["item_slots"]
    )
    match = F.struct(
        (-F.col("tokens")).alias("order"),
        "reparameterised",
        "item_id",
        (F.col("tokens") / F.col("item_tokens")).alias("coverage"),
    )
    group_keys = ["passage", "item_id", "item_tokens"]
    return (
        joined_df.groupBy(
            *group_keys, (F.col("start") - F.col("item_start")).alias("shift")
        )
        .agg(
            union_arrays(positions).alias("places"), union_arrays(pairs).alias("pairs")
        )
        .filter(min_distinct >= rules.min_consistency * F.size("pairs"))
        .groupBy(*group_keys)
        .agg(
            F.size(union_arrays("places")).alias("tokens"),
            F.max(has_substitution).alias("reparameterised"),
        )
        .filter(F.col("tokens") >= F.least("item_tokens", F.lit(rules.min_tokens)))
        .groupBy("passage")
        .agg(F.min(match).alias("match"))
    )


def _bloom_filter_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the mask of up to four bits that each hash sets in its Bloom filter cell."""
    bits = np.zeros_like(hashes)
    for shift in (40, 46, 52, 58):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return bits


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    num_cells = min(1 << (8 * item_windows.count()).bit_length(), _MAX_FILTER_CELLS)
    cell_masks = (
        item_windows.groupBy(F.col("hash").bitwiseAND(num_cells - 1))
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells.view(np.uint64)


def _build_window_columns(
    tokens: HashedTokens, hashes: np.ndarray, starts: np.ndarray, width: int
) -> dict:
    slots = tokens.window_slots(starts, width).ravel().view(np.int64)
    return {
        "hash": hashes[starts].view(np.int64),
        "slots": to_lists(slots, np.arange(len(starts) + 1) * width),
    }


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], rules: MatchRules
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        for tokens in tokenize_literal_and_template(chunk["text"]):
            lengths = np.diff(tokens.bounds)
            widths = np.minimum(lengths, rules.window) * (
                lengths >= rules.min_item_tokens
            )
            for width in np.unique(widths[widths > 0]).tolist():
                item_indices, offsets = expand_counts(
                    np.where(widths == width, lengths - width + 1, 0)
                )
                is_usable = tokens.usable(tokens.bounds[item_indices] + offsets, width)
                item_indices = item_indices[is_usable]
                offsets = offsets[is_usable]
                hashes = tokens.window_hashes(width)
                starts = tokens.bounds[item_indices] + offsets
                yield pa.record_batch(
                    _build_window_columns(tokens, hashes, starts, width)
                    | {
                        "item_id": chunk["item_id"].take(item_indices),
                        "item_start": offsets,
                        "item_tokens": lengths[item_indices],
                        "bits": _bloom_filter_bits(hashes[starts]).view(np.int64),
                    }
                )


def _extract_candidate_passages(
    batches: Iterator[pa.RecordBatch],
    cells: np.ndarray,
    widths: list[int],
    rules: MatchRules,
) -> Iterator[pa.RecordBatch]:
    """Yield windows that pass the Bloom filter, grouping nearby ones into hash-keyed passages."""
    for chunk in chunk_batches(batches):
        for tokens in tokenize_literal_and_template(chunk["text"]):
            for width in widths:
                hashes = tokens.window_hashes(width)
                cell_masks = cells[hashes.view(np.int64) & (len(cells) - 1)]
                starts = np.flatnonzero(cell_masks)
                starts = starts[
                    _bloom_filter_bits(hashes[starts]) & ~cell_masks[starts] == 0
                ]
                starts = starts[tokens.usable(starts, width)]
                if not len(starts):
                    continue
                doc_indices = tokens.bounds.searchsorted(starts, "right") - 1
                exceeds_max_gap = np.diff(starts, prepend=0) > width + rules.max_gap
                bounds = find_run_bounds(doc_indices, np.cumsum(exceeds_max_gap))
                offsets = starts - np.repeat(starts[bounds[:-1]], np.diff(bounds))
                contents = np.column_stack(
                    [hashes[starts], tokens.window_slots(starts, width)]
                )
                yield pa.record_batch(
                    _build_window_columns(tokens, hashes, starts, width)
                    | {
                        "doc_id": chunk["doc_id"].take(doc_indices),
                        "digest": chunk["digest"].take(doc_indices),
                        "passage": _hash_passages(contents, offsets, bounds),
                        "start": offsets,
                    }
                )


def _hash_passages(
    contents: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return, for each window, a hash of the contents and offsets of all windows in its passage."""
    width = contents.shape[1]
    window_hashes = rolling_hashes(contents.ravel(), width)[::width]
    mixed = (window_hashes ^ window_hashes >> np.uint64(32)) * (2 * offsets + 1).view(
        np.uint64
    )
    return np.repeat(np.add.reduceat(mixed, bounds[:-1]), np.diff(bounds)).view(
        np.int64
    )
