"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.llm.corpus import deterministic_random
from changewake.llm.text import as_bytes, map_texts
from changewake.llm.vantage_points import ShardForest, find_connected_components
from changewake.scaling.components import connected_components
from changewake.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Min and max target fingerprints per shard. Within this range, shards are sized to use every task.
SHARD_SIZES = (2048, 2**19)
# The top tree levels are fitted on a sample, which affects shard sizes but never the result.
_SAMPLES_PER_SHARD, _MAX_SAMPLE = 64, 2**20
_SHINGLE_BATCH_SIZE = 2**15


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the 64-bit SimHash of a text, or 0 if it has no words.

    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes. The text is lowercased
    (ASCII only) and split on ASCII whitespace. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def fingerprint_column(
    text: str | Column = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Apply ``compute_fingerprint`` to each text and return the result as a long column."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(value, shingle_words) for value in as_bytes(texts)],
            pa.int64(),
        )

    return map_texts(fingerprint_batch, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row; see ``link_fingerprints``.

    Null texts and texts without words have fingerprint 0, so they form one group.
    """
    fingerprint_col = fingerprint_column("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(F.col("doc_id").cast("long"), fingerprint_col)
    )
    return link_fingerprints(fingerprints, max_distance)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_sizes: tuple[int, int] = SHARD_SIZES,
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. The result is exact.
    Fingerprints are deduplicated before the search, and each shard emits at most one edge per
    fingerprint instead of all matching pairs. Duplicate rows get the same component. A row with a
    null id adds no edges; it gets the component of another row with the same fingerprint, or null
    if there is none. ``fingerprints`` is read twice and should be materialized.
    """
    distinct_fingerprints = materialize(
        fingerprints.dropna(subset=["doc_id", "fingerprint"])
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(
        _find_edges(distinct_fingerprints, max_distance, shard_sizes)
    )
    # Materialize so that both sides of the next join are shuffled and Spark can split skewed keys.
    components = materialize(
        distinct_fingerprints.join(roots, "node", "left").select(
            "fingerprint", F.coalesce("root", "node").alias("component_id")
        )
    )
    joined = fingerprints.select("doc_id", "fingerprint").join(
        components, "fingerprint", "left"
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def _find_edges(
    fingerprints: DataFrame, max_distance: int, shard_sizes: tuple[int, int]
) -> DataFrame:
    forest = _fit_forest(fingerprints, max_distance, shard_sizes)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, leaf, tile in forest.route(_fingerprints_to_numpy(batch)):
                routed = batch.take(row_indices).append_column("leaf", pa.array(leaf))
                yield routed.append_column("tile", pa.array(tile))

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        roots = nodes[
            find_connected_components(_fingerprints_to_numpy(shard), max_distance)
        ]
        return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

    return (
        fingerprints.mapInArrow(
            assign_shards, "fingerprint long, node long, leaf long, tile long"
        )
        .groupBy("leaf", "tile")
        .applyInArrow(find_shard_edges, "node long, root long")
    )


def _fit_forest(
    fingerprints: DataFrame, max_distance: int, shard_sizes: tuple[int, int]
) -> ShardForest:
    total = fingerprints.count()
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shard_size = int(np.clip(total // num_partitions, *shard_sizes))
    fraction = min(_SAMPLES_PER_SHARD / shard_size, _MAX_SAMPLE / max(total, 1), 1.0)
    sample = (
        fingerprints.filter(deterministic_random("fingerprint", "vantage") < fraction)
        .select("fingerprint")
        .toArrow()
    )
    return ShardForest.fit(
        np.sort(_fingerprints_to_numpy(sample)), shard_size * fraction, max_distance
    )


def _fingerprints_to_numpy(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, unchanged.

    Rows that share an id are evaluated separately: a row is dropped if its text is connected to a
    lower id. Among rows with the same id and fingerprint, the text that sorts last is kept. Rows
    with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).dropna(
        subset="doc_id"
    )
    is_representative = F.max(F.col("doc_id") == F.col("component_id"))
    flagged_ids = materialize(
        groups.groupBy("doc_id")
        .agg(is_representative.alias("stays"), F.count("*").alias("copies"))
        .filter("copies > 1 OR NOT stays")
    )
    same_id = docs["doc_id"] == flagged_ids["doc_id"]
    retained_docs = docs.join(flagged_ids, same_id, "left_anti")
    shared_ids = flagged_ids.filter("stays")
    if shared_ids.isEmpty():
        return retained_docs
    shared_id_docs = docs.join(shared_ids, same_id, "left_semi")
    return retained_docs.union(
        _select_representatives(shared_id_docs, groups, shingle_words)
    )


def _select_representatives(
    docs: DataFrame, groups: DataFrame, shingle_words: int
) -> DataFrame:
    """Return one row per ``(doc_id, fingerprint)`` whose id is the lowest in its group."""
    fingerprint_col = fingerprint_column("text", shingle_words).alias("fingerprint")
    return (
        docs.select(
            F.col("doc_id").cast("long"), fingerprint_col, F.struct("*").alias("row")
        )
        .groupBy("doc_id", "fingerprint")
        .agg(F.max_by("row", F.struct("row.text")).alias("row"))
        .join(
            groups.filter("doc_id = component_id"),
            ["doc_id", "fingerprint"],
            "left_semi",
        )
        .select("row.*")
    )
