import math

import numpy as np
import pytest

from changewake.llm import neighbours, queries
from changewake.llm.learned_partitions import Router, partition_graph, build_knn_graph
from tests.llm.corpora import read_stored_rows, table, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return 3 * rng.normal(size=(8, 12))[np.arange(num_rows) % 8] + rng.normal(
        size=(num_rows, 12)
    )


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    def rank_by_distance(query_id):
        diffs = (
            (np.subtract(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        return sorted(
            (math.sqrt(np.cumsum(diff**2)[-1]), vec_id) for diff, vec_id in diffs
        )

    return [
        (query_id, rank, vec_id, score)
        for query_id in sorted(query_ids)
        for rank, (score, vec_id) in enumerate(rank_by_distance(query_id)[:k], 1)
    ]


def compute_recall(actual, expected) -> float:
    def to_scored_pairs(rows):
        return {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}

    assert len(actual) == len(expected)
    return len(to_scored_pairs(actual) & to_scored_pairs(expected)) / len(expected)


@pytest.fixture(scope="module")
def indexed(spark):
    """Build an index over 1,200 clustered vectors plus 600 duplicates of the first."""
    points = generate_clustered_vectors(1200).tolist()
    vectors = dict(enumerate(points + points[:1] * 600))
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    return (
        vectors,
        vectors_df,
        neighbours.build_index(vectors_df, partitions=16, sample_rows=900),
    )


def test_graph_and_learned_partitions_are_balanced_with_low_edge_cut():
    points = generate_clustered_vectors(803)
    graph = build_knn_graph(points, 10)
    partition_ids = partition_graph(graph, 6)
    assert (
        np.ptp(np.bincount(partition_ids)) <= 1
        and np.mean(partition_ids[graph] == partition_ids[:, None]) > 0.8
    )
    predicted_ids = Router.fit(points, 6).rank(points)[:, 0]
    assert np.bincount(predicted_ids).max() < 1.3 * 803 / 6
    assert np.mean(predicted_ids[graph] == predicted_ids[:, None]) > 0.8


def test_tuning_achieves_high_recall_with_few_probes(indexed):
    vectors, vectors_df, index = indexed
    probes = neighbours.tune_probes_for_recall(index, k=10, recall=0.97)
    result_df = neighbours.nearest_neighbours(
        index, vectors_df.filter("vec_id % 41 = 0"), 10, probes
    )
    assert index.sizes.sum() == len(vectors) and probes <= 4
    assert (
        compute_recall(
            result_df.collect(), brute_force_knn(vectors, range(0, 1800, 41), 10)
        )
        >= 0.9
    )


def test_exhaustive_search_in_small_blocks_is_exact_and_breaks_ties_by_id(indexed):
    vectors, vectors_df, index = indexed
    result_df = neighbours.nearest_neighbours(
        index, vectors_df.filter("vec_id % 30 = 0"), 5, 16, 40 * 96
    )
    assert sorted(result_df.collect()) == brute_force_knn(
        vectors, range(0, 1800, 30), 5
    )


def test_probes_additional_partitions_until_enough_candidates(indexed):
    _, vectors_df, index = indexed
    assert (
        neighbours.nearest_neighbours(
            index, vectors_df.filter("vec_id = 1"), 900, 1
        ).count()
        == 900
    )


def test_saved_index_round_trips_and_incomplete_index_is_rejected(
    spark, indexed, tmp_path
):
    _, vectors_df, index = indexed
    neighbours.save_index(index, str(tmp_path / "whole"))
    before, after = (
        sorted(
            neighbours.nearest_neighbours(
                search_index, vectors_df.filter("vec_id < 40"), 5, 2
            ).collect()
        )
        for search_index in (
            index,
            neighbours.load_index(spark, str(tmp_path / "whole")),
        )
    )
    assert before == after and len(after) == 200
    index.rows.write.parquet(str(tmp_path / "half" / "rows"))
    with pytest.raises(FileNotFoundError):
        neighbours.load_index(spark, str(tmp_path / "half"))


def test_ignores_invalid_vectors_and_duplicate_rows(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [4.0, 4.0], 3: [1e30, -1e-30]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid_vectors.items(),
        (2, valid_vectors[2]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_clashing_columns(table(spark, rows, VECTOR_SCHEMA))
    result_df = neighbours.nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df, k=10, probes=1
    )
    assert sorted(result_df.collect()) == brute_force_knn(
        valid_vectors, valid_vectors, 10
    )


def test_empty_input_returns_no_neighbours(spark, tmp_path):
    table(spark, [], VECTOR_SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.nearest_neighbours(spark, str(tmp_path)).collect() == []


def test_recall_on_corpus(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    vectors = dict(read_stored_rows(corpus_dir, "embeddings", ["vec_id", "embedding"]))
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, corpus_dir).collect(), expected
        )
        >= 0.9
    )
