import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changewake.llm import queries
from changewake.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
    write_shards,
)
from changewake.session import temporary_settings
from tests.llm.corpora import (
    assert_other_columns_untouched,
    count_row_occurrences,
    read_stored_rows,
)


def create_skewed_source_df(spark, num_rows: int):
    """Create a DataFrame where a third of the rows share the same ``source`` value."""
    return spark.range(num_rows).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id) AS source"
    )


def assert_shards_balanced_and_contiguous(assignments, num_shards: int):
    slots = [
        sorted(slot for shard, slot in assignments if shard == shard_id)
        for shard_id in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(assignments)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


@pytest.mark.parametrize(
    ("key", "slack"), [("doc_id", 0.0), ("doc_id", 0.1), ("source", 0.0)]
)
def test_assignments_match_sequential_hash_ring_traversal(spark, key, slack):
    source_df = create_skewed_source_df(spark, 2003)
    ring = build_hash_ring(5, 4)
    capacities = compute_shard_capacities(2003, 5, slack)
    loads = Counter()
    expected = {}
    hashed_rows = source_df.select(
        F.xxhash64(key), F.xxhash64("doc_id"), "doc_id"
    ).collect()
    for position, _, doc_id in sorted(hashed_rows):
        candidate_shards = (
            ring[node_index % len(ring)][1]
            for node_index in count(bisect_left(ring, (position,)))
        )
        shard = next(
            shard for shard in candidate_shards if loads[shard] < capacities[shard]
        )
        expected[doc_id, shard, loads[shard]] = 1
        loads[shard] += 1
    assigned_df = assign_shards(source_df, 5, key, slack=slack, virtual_nodes=4)
    assert count_row_occurrences(assigned_df, "doc_id", "shard", "slot") == expected


def test_adding_shard_causes_near_minimal_reassignment(spark):
    source_df = create_skewed_source_df(spark, 9000)
    before, after = (
        count_row_occurrences(assign_shards(source_df, num_shards), "doc_id", "shard")
        for num_shards in (8, 9)
    )
    assert 1000 <= (after - before).total() < 1700


def test_hot_key_is_distributed_across_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assigned_df = assign_shards(
            create_skewed_source_df(spark, 9000), 8, key="source"
        )
        partition_sizes = Counter(
            row[0]
            for row in assigned_df.select(F.spark_partition_id(), "slot").collect()
        )
    assert max(partition_sizes.values()) < 2200


def test_duplicate_rows_do_not_skew_partitions_or_reassign_other_rows(spark):
    source_df = create_skewed_source_df(spark, 9000)
    with_duplicates_df = source_df.withColumn(
        "doc_id", F.when(F.col("source") >= 0, F.col("doc_id"))
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assigned_df = assign_shards(with_duplicates_df, 8, key="source")
        rows = assigned_df.select(
            F.spark_partition_id().alias("task"), "shard", "slot"
        ).collect()
    assert max(Counter(row.task for row in rows).values()) < 2200
    assert_shards_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 8)
    baseline_df = assign_shards(source_df, 8, key="source")
    assert count_row_occurrences(
        assigned_df.where("source >= 0")
    ) == count_row_occurrences(baseline_df.where("source >= 0"))


def test_edge_case_rows_are_assigned_slots_and_written_in_order(
    odd_docs, no_docs, tmp_path
):
    assigned_df = assign_shards(
        odd_docs.withColumn("slot", F.lit("old")), 3, key="text"
    )
    assert_shards_balanced_and_contiguous(
        assigned_df.select("shard", "slot").collect(), 3
    )
    assert count_row_occurrences(
        assigned_df.drop("shard", "slot")
    ) == count_row_occurrences(odd_docs)
    assert_other_columns_untouched(assigned_df)
    assert assign_shards(no_docs, 3).collect() == []
    write_shards(assigned_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(5))


def test_balances_corpus_without_python_udfs_and_splits_few_groups(
    spark, corpus, capsys
):
    result_df = queries.ring_shards(spark, corpus)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
    rows = result_df.collect()
    texts = dict(read_stored_rows(corpus))
    shards_by_text = defaultdict(set)
    assert_shards_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 8)
    for row in rows:
        text = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shards_by_text[text].add(row.shard)
    assert not texts and sum(len(shards) - 1 for shards in shards_by_text.values()) < 8
