"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

Inputs have ``vec_id`` and ``embedding`` columns. A row is excluded from both queries and
candidates if its id is null, or if its vector is null, is all zeros, has a null or non-finite
component or does not have the most common dimension. Rows are deduplicated by id, keeping the
lexicographically greatest vector.
"""

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewake.llm.buffers import to_lists
from changewake.llm.corpus import deterministic_random
from changewake.llm.learned_partitions import DISTANCE_BATCH_SIZE, Router
from changewake.llm.text import lengths_to_bounds
from changewake.storage import materialize, read_json, write_json

PARTITIONS = 128
SAMPLE_ROWS = 8192
BLOCK_BYTES = 32 * 2**20

_MIN_SAMPLES_PER_PARTITION = 16
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "partition": pa.int64(),
    }
)


@dataclass(frozen=True)
class NeighbourIndex:
    rows: DataFrame
    """``vec_id, embedding, partition`` for every valid vector, materialized in shared storage."""
    router: Router
    sizes: np.ndarray
    """The number of rows in each partition."""

    @property
    def dimension(self) -> int:
        return len(self.router.centre)


def build_index(
    vectors: DataFrame, partitions: int = PARTITIONS, sample_rows: int = SAMPLE_ROWS
) -> NeighbourIndex:
    """Fit a router on at most ``sample_rows`` vectors and assign each vector its top partition.

    Fewer partitions are created if the sample is too small for ``partitions``. Increase both
    parameters as the table grows.
    """
    valid_df = _filter_valid_vectors(vectors)
    length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dimension, total_rows = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_df = _deduplicate_vectors(valid_df, dimension)
    sample = _to_matrix(
        _sample_vectors(valid_df, total_rows, sample_rows, "graph").toArrow()[
            "embedding"
        ],
        dimension,
    )
    partitions = max(1, min(partitions, len(sample) // _MIN_SAMPLES_PER_PARTITION))
    router = Router.fit(sample, partitions)

    @F.arrow_udf("long")
    def predict_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.rank(_to_matrix(embeddings, dimension))[:, 0])

    indexed_df = materialize(
        valid_df.withColumn("partition", predict_partition("embedding"))
    )
    counts = dict(indexed_df.groupBy("partition").count().collect())
    return NeighbourIndex(
        indexed_df, router, np.array([counts.get(p, 0) for p in range(partitions)])
    )


def save_index(index: NeighbourIndex, path: str) -> None:
    """Write the index to a new folder, router last so that a partial write cannot be loaded."""
    index.rows.write.parquet(f"{path}/rows")
    arrays = asdict(index.router) | {"sizes": index.sizes}
    record = {name: array.tolist() for name, array in arrays.items()}
    write_json(index.rows.sparkSession, f"{path}/router.json", record)


def load_index(spark: SparkSession, path: str) -> NeighbourIndex:
    record = read_json(spark, f"{path}/router.json")
    if record is None:
        raise FileNotFoundError(f"there is no complete index at {path}")
    arrays = {name: np.array(values) for name, values in record.items()}
    sizes = arrays.pop("sizes")
    return NeighbourIndex(spark.read.parquet(f"{path}/rows"), Router(**arrays), sizes)


def tune_probes_for_recall(
    index: NeighbourIndex, k: int, recall: float, sample_rows: int = 256
) -> int:
    """Return the minimum number of partitions to probe to reach the target ``recall``.

    Recall is measured on at most ``sample_rows`` rows, with ground truth from an exhaustive search
    of the whole index.
    """
    sample_df = materialize(
        _sample_vectors(index.rows, int(index.sizes.sum()), sample_rows, "trial")
    )
    ground_truth = (
        _search_partitions(index, sample_df, k, len(index.sizes))
        .select("query_id", "partition")
        .toArrow()
    )
    if not ground_truth.num_rows:
        return 1
    queries = sample_df.toArrow()
    ranked = index.router.rank(_to_matrix(queries["embedding"], index.dimension))
    query_idx = pc.index_in(
        ground_truth["query_id"], queries["vec_id"].combine_chunks()
    ).to_numpy()
    required_probes = (
        1 + np.argsort(ranked, axis=1)[query_idx, ground_truth["partition"].to_numpy()]
    )
    return int(np.quantile(required_probes, recall, method="higher"))


def nearest_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in its top-ranked partitions.

    Returns ``query_id, rank, vec_id, score``, where ``score`` is the double-precision distance.
    Ties are broken by lowest id, and the row with the query's own id is excluded. More than
    ``probes`` partitions are searched if needed to find ``k`` rows. Regardless of partition or
    query skew, a task compares at most about ``block_bytes`` of queries with the same amount of
    one partition's rows.
    """
    valid_queries = materialize(
        _deduplicate_vectors(_filter_valid_vectors(queries), index.dimension)
    )
    results = _search_partitions(index, valid_queries, k, probes, block_bytes)
    return results.select("query_id", "rank", "vec_id", "score")


def _search_partitions(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    router = index.router
    sizes = index.sizes
    dimension = index.dimension
    max_rows = max(1, block_bytes // (8 * dimension))
    block_rows = min(max_rows, 2 * math.ceil(sizes.mean()) + 1)
    num_blocks = F.lit([max(1, math.ceil(size / block_rows)) for size in sizes])[
        F.col("partition")
    ]
    num_batches = F.lit(queries.count() // max_rows + 1)

    @F.arrow_udf("array<long>")
    def select_partitions(embeddings: pa.Array) -> pa.Array:
        ranked = router.rank(_to_matrix(embeddings, dimension))
        rows_before = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
        probe_mask = ((np.arange(len(sizes)) < probes) | (rows_before <= k)) & (
            sizes[ranked] > 0
        )
        return to_lists(ranked[probe_mask], lengths_to_bounds(probe_mask.sum(axis=1)))

    def rerank(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, dimension, k)

    group_keys = ["partition", "block", "batch"]
    routed_queries = (
        queries.select(
            "vec_id",
            "embedding",
            F.explode(select_partitions("embedding")).alias("partition"),
        )
        .withColumn("block", _explode_buckets(num_blocks))
        .withColumn("batch", _hash_bucket(num_batches))
    )
    candidates = index.rows.withColumns(
        {"block": _hash_bucket(num_blocks), "batch": _explode_buckets(num_batches)}
    )
    distance_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        routed_queries.groupBy(*group_keys)
        .cogroup(candidates.groupBy(*group_keys))
        .applyInArrow(
            rerank, "query_id long, vec_id long, score double, partition long"
        )
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= k)
    )


def _search_block(
    query_table: pa.Table, candidate_table: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Shortlist by matrix product, allowing for rounding error, then rerank by exact distance."""
    if not query_table.num_rows or not candidate_table.num_rows:
        return _NEIGHBOUR_SCHEMA.empty_table()
    query_ids = query_table["vec_id"].to_numpy()
    candidate_ids = candidate_table["vec_id"].to_numpy()
    queries = _to_matrix(query_table["embedding"], dimension)
    candidates = _to_matrix(candidate_table["embedding"], dimension)
    squared_norms = (candidates**2).sum(axis=1)
    batch_size = max(1, DISTANCE_BATCH_SIZE // len(candidates))
    results = []
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        batch_ids = query_ids[start : start + batch_size]
        approx_scores = squared_norms - 2 * batch @ candidates.T
        non_self_mask = batch_ids[:, None] != candidate_ids
        approx_scores[~non_self_mask] = np.inf
        kth = min(k, len(candidates)) - 1
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth]
        cutoff += 1e-9 * ((batch**2).sum(axis=1) + np.abs(cutoff))
        query_idx, candidate_idx = np.nonzero(
            ~(approx_scores > cutoff[:, None]) & non_self_mask
        )

        squared_distances = np.zeros(len(candidate_idx))
        for axis in range(dimension):
            squared_distances += (
                batch[query_idx, axis] - candidates[candidate_idx, axis]
            ) ** 2
        scores = np.sqrt(squared_distances)
        order = np.lexsort((candidate_ids[candidate_idx], scores, query_idx))
        top_k = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < k]
        columns = [
            batch_ids[query_idx[top_k]],
            candidate_ids[candidate_idx[top_k]],
            scores[top_k],
        ]
        results.append(
            pa.table(
                [*columns, candidate_table["partition"].take(candidate_idx[top_k])],
                _NEIGHBOUR_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    filtered_df = vectors.filter(F.size("embedding") == dimension)
    return filtered_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _sample_vectors(
    vectors: DataFrame, total_rows: int, sample_rows: int, salt: str
) -> DataFrame:
    sample_key = deterministic_random("vec_id", salt)
    return (
        vectors.filter(sample_key * total_rows < 2 * sample_rows)
        .orderBy(sample_key)
        .limit(sample_rows)
    )


def _hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_buckets)


def _explode_buckets(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_buckets.cast("long") - 1))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return (
        pc.list_flatten(embeddings).to_numpy().astype(np.float64).reshape(-1, dimension)
    )
