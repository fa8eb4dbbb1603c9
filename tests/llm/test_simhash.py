import re

import numpy as np
import pytest
import xxhash

from changewake.llm import queries, simhash
from changewake.llm.vantage_points import ShardForest, find_connected_components
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_untouched,
    count_row_occurrences,
    create_documents_df,
    generate_text,
    read_stored_rows,
    table,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 3, min(len(words), 1)))
    shingles = [" ".join(words[start : start + 4]).encode() for start in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def build_adjacency_matrix(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def reference_connected_components(
    fingerprints: np.ndarray, max_distance: int = 4
) -> list[int]:
    left, right = np.nonzero(build_adjacency_matrix(fingerprints, max_distance))
    component_ids = np.arange(len(fingerprints))
    while (component_ids[left] != component_ids[right]).any():
        np.minimum.at(component_ids, left, component_ids[right])
    return component_ids.tolist()


def generate_chained_fingerprints(count: int, crowd: int = 0) -> np.ndarray:
    """Generate unique random fingerprints, including chains with up to six bit flips per step.

    ``crowd`` adds a dense cluster of up to that many values differing only in the low 14 bits.
    """
    rng = np.random.default_rng(count)
    fingerprints = rng.integers(0, 2**64, count, dtype=np.uint64)
    for i in np.flatnonzero(rng.random(count) < 0.6):
        flipped_bits = rng.choice(64, rng.integers(1, 7), replace=False)
        fingerprints[i] = fingerprints[i - 1] ^ np.uint64(
            sum(1 << int(bit) for bit in flipped_bits)
        )
    dense_cluster = fingerprints[0] ^ rng.integers(0, 2**14, crowd, dtype=np.uint64)
    return rng.permutation(np.unique(np.append(fingerprints, dense_cluster)))


def test_fingerprints_match_reference():
    for _, text in [*EDGE_CASE_ROWS, (0, "Two WORDS"), (0, "a b c d e"), (0, "É é")]:
        assert simhash.compute_fingerprint(
            (text or "").encode()
        ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 2, 4, 6])
def test_vp_tree_components_match_brute_force(distance):
    fingerprints = generate_chained_fingerprints(2500, crowd=1000)
    assert find_connected_components(
        fingerprints, distance
    ).tolist() == reference_connected_components(fingerprints, distance)


def test_routing_colocates_near_duplicates_and_keeps_shards_small():
    fingerprints = generate_chained_fingerprints(3000, crowd=1500)
    shards = {}
    for rows, leaves, tiles in ShardForest.fit(
        fingerprints[::4], 50, max_distance=4
    ).route(fingerprints):
        for row, shard in zip(rows, zip(leaves, tiles)):
            shards.setdefault(shard, []).append(row)
    colocated = np.zeros((len(fingerprints),) * 2, bool)
    for rows in shards.values():
        colocated[np.ix_(rows, rows)] = True
    assert colocated[build_adjacency_matrix(fingerprints, 4)].all()
    assert max(map(len, shards.values())) < 400 and colocated.mean() < 0.35


def test_components_are_exact_across_shards(spark):
    fingerprints = np.tile(generate_chained_fingerprints(900, crowd=300), 2)
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    fingerprints_df = table(
        spark, enumerate(signed_fingerprints), "doc_id long, fingerprint long"
    )
    rows = (
        simhash.link_fingerprints(fingerprints_df, shard_sizes=(128, 128))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == reference_connected_components(
        fingerprints
    )


def test_groups_and_deduplicates_edge_case_rows(odd_docs):
    groups = count_row_occurrences(
        simhash.find_near_duplicate_groups(odd_docs), "doc_id", "component_id"
    )
    self_matches = {(doc_id, doc_id): 1 for doc_id in (1, 4, 7, -9, 2**40, None)}
    blank_text_matches = {(2, 1): 1, (3, 1): 1, (None, 1): 1}
    assert groups == self_matches | blank_text_matches | {
        (5, 5): 2,
        (6, 5): 1,
        (None, 5): 1,
    }
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert count_row_occurrences(deduplicated_df, "doc_id") == {
        (doc_id,): 1 for doc_id in (1, 4, 5, 7, -9, 2**40)
    } | {(None,): 3}
    assert deduplicated_df.columns == odd_docs.columns
    assert_other_columns_untouched(deduplicated_df)


def test_deduplicates_texts_with_same_doc_id_independently(spark):
    text_a, text_b, text_c = (generate_text(60, seed) for seed in range(3))
    expected_rows = [(1, text_a), (2, text_b), (2, text_c), (3, None)]
    duplicate_rows = [
        (2, text_a),
        (2, text_b),
        (2, text_b.capitalize()),
        (3, None),
        (4, text_b),
        (4, text_b),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        create_documents_df(spark, duplicate_rows + expected_rows)
    )
    assert count_row_occurrences(deduplicated_df) == dict.fromkeys(expected_rows, 1)


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.drop_near_duplicates(no_docs).collect() == []


def test_corpus_groups_match_brute_force(spark, corpus):
    doc_ids, texts = zip(*sorted(read_stored_rows(corpus)))
    fingerprints = [reference_fingerprint(text) for text in texts]
    component_ids = reference_connected_components(np.array(fingerprints, np.uint64))
    expected = {
        (doc_ids[i], f"{fingerprints[i]:016x}", doc_ids[component_ids[i]]): 1
        for i in range(len(fingerprints))
    }
    assert count_row_occurrences(queries.simhash_groups(spark, corpus)) == expected
