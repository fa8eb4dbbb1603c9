"""Write a corpus as packed matrices of token ids for variable-length attention.

The output is a Parquet directory with one matrix per row, so that Spark's commit protocol handles
task retries on any file system. Its three binary columns each hold a NumPy ``.npy`` file:

- ``input_ids``: token ids, with shape ``(rows, width)``.
- ``position_ids``: the same shape, restarting at 0 in each segment.
- ``cu_seqlens``: each segment's start offset in the flattened matrix, plus the final end offset.

A segment is a piece of a document or a row's trailing padding. The ``segments`` column has one
entry per segment, with ``doc_id``, ``start`` and ``doc_tokens``; padding entries are null.
"""

import io
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from changewake.llm.best_fit import best_fit_decreasing
from changewake.llm.buffers import expand_counts
from changewake.llm.text import lengths_to_bounds
from changewake.llm.tokenization import (
    GROUP_BYTES,
    Piece,
    Vocabulary,
    build_packing_groups,
    get_sorted_pieces,
)

_ARRAY_COLUMNS = ("input_ids", "position_ids", "cu_seqlens")
_ORIGIN_FIELDS = dict.fromkeys(("doc_id", "start", "doc_tokens"), pa.int64())
_MATRIX_SCHEMA = pa.schema(
    {"matrix_id": pa.int64(), "segments": pa.list_(pa.struct(_ORIGIN_FIELDS))}
    | dict.fromkeys(_ARRAY_COLUMNS, pa.binary())
)
_SEGMENT_SCHEMA = pa.schema(
    _ORIGIN_FIELDS
    | dict.fromkeys(("length", "matrix_id", "row", "offset"), pa.int64())
    | {"ids": pa.binary()}
)

# Rows are large, so the writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}


def write_token_matrices(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    width: int = 4096,
    rows_per_matrix: int = 64,
    pad_id: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pack documents with best-fit decreasing, write them to a new directory and read it back.

    Only documents longer than ``width`` are split, into full rows and a remainder, and no tokens
    are dropped. Duplicate rows and rows with a null id are packed like any other; an empty text
    yields only its EOS token. Each group of ``group_bytes`` of text is packed independently, and
    its last matrix can have fewer rows.
    """
    dtype = vocabulary.dtype
    if width < 1 or rows_per_matrix < 1 or not 0 <= pad_id <= np.iinfo(dtype).max:
        raise ValueError(
            "width and rows_per_matrix must be positive, and pad_id a possible id"
        )

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        rows = best_fit_decreasing(get_sorted_pieces(group, dtype), width)
        # Packing orders rows by their longest piece, so shuffle to avoid length bias in a batch.
        np.random.default_rng(key[0].as_py()).shuffle(rows)
        matrices = [
            {"matrix_id": (key[0].as_py() << 32) + index}
            | _build_matrix(
                rows[start : start + rows_per_matrix], width, dtype.type(pad_id)
            )
            for index, start in enumerate(range(0, len(rows), rows_per_matrix))
        ]
        return pa.Table.from_pylist(matrices, _MATRIX_SCHEMA)

    schema = from_arrow_schema(_MATRIX_SCHEMA)
    packed = build_packing_groups(docs, vocabulary, width, group_bytes).applyInArrow(
        pack_group, schema
    )
    packed.write.options(**_PARQUET_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _build_matrix(rows: list[list[Piece]], width: int, pad_id: np.integer) -> dict:
    token_arrays, segments = [], []
    for row in rows:
        token_arrays += [piece.ids for piece in row]
        segments += [(piece.doc_id, piece.start, piece.doc_tokens) for piece in row]
        if pad_length := width - sum(map(len, row)):
            token_arrays.append(np.full(pad_length, pad_id))
            segments.append(None)
    lengths = np.array([len(tokens) for tokens in token_arrays])
    _, positions = expand_counts(lengths)
    return {
        "segments": segments,
        "input_ids": _to_npy_bytes(np.concatenate(token_arrays).reshape(-1, width)),
        "position_ids": _to_npy_bytes(
            positions.astype(np.min_scalar_type(width - 1)).reshape(-1, width)
        ),
        "cu_seqlens": _to_npy_bytes(lengths_to_bounds(lengths).astype(np.int32)),
    }


def _to_npy_bytes(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getvalue()


def _decode_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            (matrix,) = batch.slice(index, 1).to_pylist()
            yield matrix | {
                name: np.load(io.BytesIO(matrix[name])) for name in _ARRAY_COLUMNS
            }


def load_matrices(path: str | Path) -> Iterator[dict]:
    """Stream matrices from a Parquet directory or file for training, decoding arrays to NumPy."""
    return _decode_matrices(
        ds.dataset(path, schema=_MATRIX_SCHEMA).to_batches(batch_size=16)
    )


def list_segments(matrices: DataFrame) -> DataFrame:
    """Unpack matrices into one row per document piece, with little-endian uint32 ``ids``."""

    def unpack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in _decode_matrices(batches):
            width, bounds = matrix["input_ids"].shape[1], matrix["cu_seqlens"].tolist()
            ids = matrix["input_ids"].ravel().astype("<u4")
            segments = [
                origin
                | {
                    "length": end - start,
                    "matrix_id": matrix["matrix_id"],
                    "row": start // width,
                    "offset": start % width,
                    "ids": ids[start:end].tobytes(),
                }
                for origin, start, end in zip(matrix["segments"], bounds, bounds[1:])
                if origin
            ]
            yield pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)

    return matrices.mapInArrow(unpack_segments, from_arrow_schema(_SEGMENT_SCHEMA))
