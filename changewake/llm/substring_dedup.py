"""Substring deduplication: remove passages that already occur earlier in the corpus.

Each sliding window of a fixed number of words gets two Rabin-Karp hashes. One assigns the window
to a bucket, and the other is its 64-bit key within that bucket. Buckets have a fixed size, so a
window's collision probability stays below 1e-12 regardless of corpus size.

A corpus has about as many windows as words, too many for one Spark row each. Windows are therefore
shuffled in binary blocks at 12 bytes per window. They are deduplicated within each text chunk
first, so a passage shared by most documents does not skew any bucket. Duplicate windows are then
shuffled in blocks at 4 bytes per window and merged by document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from changewake.functions.evaluation import evaluate_once
from changewake.llm.buffers import (
    find_run_bounds,
    expand_counts,
    from_binary,
    to_binary,
    to_lists,
)
from changewake.llm.corpus import (
    deduplicate_with_counts,
    estimate_num_partitions,
    unique_column_name,
    replace_text,
)
from changewake.llm.text import (
    as_bytes,
    chunk_ranges,
    chunk_batches,
    hash_words,
    rolling_hashes,
    split_words,
    sanitize_text,
)
from changewake.session import temporary_settings
from changewake.storage import materialize

WINDOW_WORDS = 20
BUCKET_BYTES = 8 * 2**20

_BUCKET_HASH_BASE = 0xD6E8FEB86659FD93
# The low bits of a start hold the word offset (enough for any string); the rest hold the variant.
_POSITION_BITS = 30
# Windows in a block share all but the low 16 bits of their document id and start.
_BLOCK_SCHEMA = (
    "bucket long, repeated boolean, doc_id_base long, start_base long, records binary"
)
_HIGH_BITS_MASK = ~0xFFFF
# Record layouts for known duplicate windows and for candidates that still need to be checked.
_REPEATED_DTYPE = np.dtype([("doc_id", "<u2"), ("start", "<u2")])
_CANDIDATE_DTYPE = np.dtype([*_REPEATED_DTYPE.descr, ("hash", "<u8")])

_INTERVALS_SCHEMA = (
    "doc_id long, variant long, intervals array<struct<start:int,end:int>>"
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


def find_repeated_intervals(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id, variant, intervals`` for each text that contains duplicate windows.

    A window is a duplicate if the same word sequence occurs in a document with a lower id, or
    earlier in the same document. ``intervals`` holds the maximal word ranges covered by such
    windows, as ``start`` and exclusive ``end``. Words are split on ASCII whitespace and compared
    exactly. Each bucket holds the windows for about ``bucket_bytes`` of text.

    ``variant`` is 0 unless multiple rows share the id. In that case it is the text's CRC-32 plus 1,
    and texts with that id are ordered by ascending variant.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    buckets = estimate_num_partitions(docs, bucket_bytes)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield from _build_window_blocks(chunk, window, buckets)

    def find_bucket_duplicates(blocks: pa.Table) -> pa.Table:
        if blocks["repeated"][0].as_py():
            return blocks
        doc_ids, starts, records = _unpack_blocks(blocks, _CANDIDATE_DTYPE)
        duplicates = _find_duplicate_windows(
            doc_ids, starts, np.ascontiguousarray(records["hash"])
        )
        return pa.table(
            _build_repeat_blocks(doc_ids[duplicates], starts[duplicates], buckets)
        )

    def merge_windows(blocks: pa.Table) -> pa.Table:
        doc_ids, starts, _ = _unpack_blocks(blocks, _REPEATED_DTYPE)
        return _merge_windows(doc_ids, starts, window)

    return (
        deduplicate_with_counts(docs.dropna(subset="doc_id"))
        .withColumn(
            "variant", F.when(F.col("shares_id"), _text_variant_id()).otherwise(0)
        )
        .mapInArrow(hash_windows, _BLOCK_SCHEMA)
        .groupBy("bucket", "repeated")
        .applyInArrow(find_bucket_duplicates, _BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_windows, _INTERVALS_SCHEMA)
    )


def _text_variant_id() -> Column:
    return F.crc32(sanitize_text()) + 1


def _build_window_blocks(
    chunk: pa.RecordBatch, window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    words = split_words(chunk["text"])
    word_hashes = hash_words(words.vocabulary)[words.codes]
    text_indices, starts = expand_counts(np.maximum(words.counts - window + 1, 0))
    offsets = words.bounds[text_indices] + starts
    doc_ids = chunk["doc_id"].to_numpy()[text_indices]
    hashes = rolling_hashes(word_hashes, window)[offsets]
    starts = (chunk["variant"].to_numpy() << _POSITION_BITS)[text_indices] + starts

    duplicates = _find_duplicate_windows(doc_ids, starts, hashes)
    yield _build_repeat_blocks(doc_ids[duplicates], starts[duplicates], buckets)
    candidates = np.delete(np.arange(len(offsets)), duplicates)
    bucket_hashes = rolling_hashes(word_hashes, window, _BUCKET_HASH_BASE)[
        offsets[candidates]
    ]
    yield _pack_blocks(
        bucket_hashes,
        buckets,
        _CANDIDATE_DTYPE,
        doc_ids[candidates],
        starts[candidates],
        hashes[candidates],
    )


def _find_duplicate_windows(
    doc_ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the indices of windows whose hash also occurs at a lower ``(doc_id, start)``."""
    hash_order = np.argsort(hashes)
    counts = np.diff(find_run_bounds(hashes[hash_order]))
    indices = hash_order[np.repeat(counts > 1, counts)]
    indices = indices[np.lexsort((starts[indices], doc_ids[indices], hashes[indices]))]
    run_bounds = find_run_bounds(hashes[indices])
    first = np.repeat(indices[run_bounds[:-1]], np.diff(run_bounds))
    return indices[
        (doc_ids[indices] != doc_ids[first]) | (starts[indices] != starts[first])
    ]


def _merge_windows(doc_ids: np.ndarray, starts: np.ndarray, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent windows into intervals."""
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts = doc_ids[order], starts[order]
    variants = starts >> _POSITION_BITS
    offsets = (starts % 2**_POSITION_BITS).astype(np.int32)
    run_bounds = find_run_bounds(
        doc_ids, variants, np.cumsum(np.diff(offsets, prepend=0) > window)
    )
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    spans = pa.StructArray.from_arrays(
        [offsets[first], offsets[last] + window], ["start", "end"]
    )
    text_bounds = find_run_bounds(doc_ids[first], variants[first])
    text_starts = first[text_bounds[:-1]]
    intervals = to_lists(spans, text_bounds)
    return pa.table(
        {
            "doc_id": doc_ids[text_starts],
            "variant": variants[text_starts],
            "intervals": intervals,
        }
    )


def _build_repeat_blocks(
    doc_ids: np.ndarray, starts: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack duplicate windows into blocks, bucketed by document id and variant for merging."""
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts = doc_ids[order], starts[order]
    bucket_hashes = (doc_ids ^ starts >> _POSITION_BITS).view(np.uint64) * np.uint64(
        _BUCKET_HASH_BASE
    )
    return _pack_blocks(bucket_hashes, buckets, _REPEATED_DTYPE, doc_ids, starts)


def _pack_blocks(
    bucket_hashes: np.ndarray, buckets: int, dtype: np.dtype, *fields: np.ndarray
) -> pa.RecordBatch:
    """Pack records into blocks, bucketed by the high bits of ``bucket_hashes``."""
    bucket_ids = ((bucket_hashes >> np.uint64(24)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, fields = bucket_ids[order], [field[order] for field in fields]
    doc_id_base, start_base = (
        field.astype(np.int64) & _HIGH_BITS_MASK for field in fields[:2]
    )
    bounds = find_run_bounds(bucket_ids, doc_id_base, start_base)
    block_starts = bounds[:-1]
    return pa.record_batch(
        {
            "bucket": bucket_ids[block_starts].astype(np.int64),
            "repeated": np.full(len(block_starts), dtype == _REPEATED_DTYPE),
            "doc_id_base": doc_id_base[block_starts],
            "start_base": start_base[block_starts],
            "records": to_binary(np.rec.fromarrays(fields, dtype=dtype), bounds),
        }
    )


def _unpack_blocks(
    blocks: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode blocks into per-window document ids, starts and raw records."""
    records, bounds = from_binary(blocks["records"], dtype)
    sizes = np.diff(bounds)
    doc_ids = np.repeat(blocks["doc_id_base"].to_numpy(), sizes) + records["doc_id"]
    starts = np.repeat(blocks["start_base"].to_numpy(), sizes) + records["start"]
    return doc_ids, starts, records


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return every row with the intervals from ``find_repeated_intervals`` removed from its text.

    Adds ``n_words`` and ``n_removed``, which count input words and overwrite any columns with those
    names. A word is removed with its trailing whitespace; all other whitespace is preserved, and a
    null text stays null. Rows with the same id and text get the same result; different texts that
    share an id each have their own duplicates removed. Rows with a null id cannot be ordered, so
    they are excluded from matching and keep all their words.
    """
    # The window shuffle is several times the corpus size, so clean it up before joining the texts.
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        intervals_df = materialize(find_repeated_intervals(docs, window, bucket_bytes))
    intervals_col, result_col = (
        unique_column_name(docs, name) for name in ("intervals", "outcome")
    )
    result_expr = F.arrow_udf(_remove_intervals_batched, from_arrow_type(_RESULT_TYPE))(
        sanitize_text(), intervals_col
    )
    joined = (
        _join_intervals(docs, intervals_df, intervals_col)
        .withColumn(result_col, evaluate_once(result_expr))
        .withColumns(
            {name: F.col(result_col)[name] for name in ("n_words", "n_removed")}
        )
    )
    return replace_text(joined, F.col(result_col)["text"]).drop(
        intervals_col, result_col
    )


def _join_intervals(
    docs: DataFrame, intervals_df: DataFrame, intervals: str
) -> DataFrame:
    """Left-join intervals on id. Match on variant only if rows that share an id have intervals."""
    key_col, variant_col, variant_intervals_col = (
        unique_column_name(docs, name) for name in ("key", "variant", "own")
    )
    # Never broadcast intervals: they grow with the corpus and are far larger in memory than on disk.
    intervals_df = intervals_df.hint("merge")
    by_id = intervals_df.where("variant = 0").drop("variant")
    by_variant = intervals_df.where("variant > 0")
    same_id = F.col("doc_id") == F.col(key_col)
    joined = docs.join(by_id.toDF(key_col, intervals), same_id, "left").drop(key_col)
    if by_variant.isEmpty():
        return joined
    same_variant = same_id & (F.col(variant_col) == _text_variant_id())
    return (
        joined.join(
            by_variant.toDF(key_col, variant_col, variant_intervals_col),
            same_variant,
            "left",
        )
        .withColumn(intervals, F.coalesce(intervals, variant_intervals_col))
        .drop(key_col, variant_col, variant_intervals_col)
    )


def _remove_intervals_batched(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, intervals in batches:
        for rows in chunk_ranges(texts):
            results = map(
                _remove_intervals, as_bytes(texts[rows]), intervals[rows].to_pylist()
            )
            yield pa.array(list(results), _RESULT_TYPE)


def _remove_intervals(
    text: bytes, intervals: list[dict] | None
) -> tuple[bytes, int, int]:
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
    num_words = len(word_offsets) - 1
    parts, cursor, num_removed = [], 0, 0
    for interval in intervals or ():
        start = min(interval["start"], num_words)
        end = min(interval["end"], num_words)
        parts.append(text[cursor : word_offsets[start]])
        cursor = word_offsets[end]
        num_removed = num_removed + end - start
    return b"".join([*parts, text[cursor:]]), num_words, num_removed
