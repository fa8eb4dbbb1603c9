"""Assign rows to shards using consistent hashing with bounded loads.

Each shard has many virtual nodes on a hash ring. Keys are processed in ring order, and each is
assigned to the first node clockwise whose shard is not yet full. No shard exceeds its capacity,
and adding a shard moves few rows beyond those it receives. The method is from Mirrokni, Thorup and
Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018).

The ring traversal depends only on the row counts between adjacent nodes, so it runs once, on those
counts. It produces rank ranges in ring order, and built-in expressions rank and assign the rows.
"""

import hashlib
import json
import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewake.llm.corpus import unique_column_name
from changewake.storage import materialize

_MAX_HASH = 2**63 - 1
_CELLS_PER_TASK = 8


class RingPosition(NamedTuple):
    """A row's sort key on the ring: hashes of its shard key, its id and a unique row number."""

    position: int
    tie: int = _MAX_HASH
    copy: int = _MAX_HASH


class Run(NamedTuple):
    """Maps ranks from ``first_rank`` up to the next run to a shard's slots from ``first_slot``."""

    first_rank: int
    shard: int
    first_slot: int


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return sorted ``(position, shard)`` pairs. A shard's nodes do not depend on other shards."""

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, signed=True)

    return sorted(
        (hash_node(s, node), s)
        for s in range(num_shards)
        for node in range(virtual_nodes)
    )


def compute_shard_capacities(
    total_rows: int, num_shards: int, slack: float
) -> list[int]:
    """Split a capacity of ``total_rows * (1 + slack)``, rounded up, as evenly as possible."""
    base_capacity, remainder = divmod(
        total_rows + math.ceil(total_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def walk_ring(
    node_shards: Sequence[int], node_counts: Sequence[int], capacities: Sequence[int]
) -> list[Run]:
    """Assign ``node_counts[i]`` rows to node ``i``, overflowing clockwise if its shard is full."""
    loads, runs = [0] * len(capacities), []
    rank = node = 0
    for start_node, remaining in enumerate(node_counts):
        node = max(node, start_node)
        while remaining:
            shard = node_shards[node % len(node_shards)]
            if assigned := min(remaining, capacities[shard] - loads[shard]):
                runs.append(Run(rank, shard, loads[shard]))
                loads[shard] += assigned
                rank = rank + assigned
                remaining = remaining - assigned
            else:
                node += 1
    return runs


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    id_col: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add ``shard`` and a zero-based ``slot`` within it, replacing any columns with those names.

    With zero ``slack``, shard row counts differ by at most one; higher values move fewer rows when
    shards are added. Rows with the same ``key`` (including null) get consecutive slots, ordered by
    a hash of ``id_col``, and stay in one shard unless it reaches capacity. Rows that match on both
    columns are ordered arbitrarily, and large groups of them are ranked across several tasks.
    ``df`` is evaluated several times and must return the same rows each time.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    node_positions, node_shards = zip(*build_hash_ring(num_shards, virtual_nodes))
    hashes = F.xxhash64(key).alias("position"), F.xxhash64(id_col).alias("tie")
    total_rows = df.count()
    bounds = _compute_cell_bounds(df.select(*hashes), total_rows, node_positions)
    bounds_array = _array_literal(
        [bound._asdict() for bound in bounds],
        "struct<position:long,tie:long,copy:long>",
    )

    tiebreaker_col, cell_col, rank_col, run_col = (
        unique_column_name(df, name) for name in ("copy", "cell", "rank", "run")
    )
    sort_key = F.struct(*hashes, F.col(tiebreaker_col).alias("copy"))
    bucketed_df = _add_tiebreaker(df, tiebreaker_col, bounds).withColumn(
        cell_col, _bisect_left(bounds_array, len(bounds), sort_key)
    )
    cell_counts = dict(bucketed_df.groupBy(cell_col).count().collect())
    sizes = [cell_counts.get(cell_id, 0) for cell_id in range(len(bounds))]
    node_counts = [0] * (len(node_positions) + 1)
    for bound, size in zip(bounds, sizes):
        node_counts[bisect_left(node_positions, bound.position)] += size
    runs = walk_ring(
        node_shards,
        node_counts,
        compute_shard_capacities(total_rows, num_shards, slack),
    )

    cell_offsets = _array_literal(list(accumulate(sizes, initial=0)), "long")
    first_ranks = _array_literal([run.first_rank for run in runs], "long")
    run_lookup = _array_literal(
        [run._asdict() for run in runs],
        "struct<first_rank:long,shard:int,first_slot:long>",
    )
    row_number = F.row_number().over(
        Window.partitionBy(cell_col).orderBy(sort_key["position"], sort_key["tie"])
    )
    return (
        bucketed_df.withColumn(rank_col, cell_offsets[F.col(cell_col)] + row_number - 1)
        .withColumn(
            run_col,
            run_lookup[_bisect_left(first_ranks, len(runs), F.col(rank_col) + 1) - 1],
        )
        .withColumn("shard", F.col(run_col)["shard"])
        .withColumn(
            "slot",
            F.col(run_col)["first_slot"]
            + F.col(rank_col)
            - F.col(run_col)["first_rank"],
        )
        .drop(tiebreaker_col, cell_col, rank_col, run_col)
    )


def _compute_cell_bounds(
    hashed_df: DataFrame, total_rows: int, node_positions: Sequence[int]
) -> list[RingPosition]:
    """Split the ring into cells small enough for one task to rank, and return their upper bounds.

    No cell spans a virtual node. A skewed key that exceeds the target cell size is split by
    ``tie``, and a skewed ``(position, tie)`` pair by ``copy``. There are fewer skewed keys or pairs
    than cells, so both are safe to collect. The bounds never affect a row's rank.
    """
    num_cells = _CELLS_PER_TASK * int(
        hashed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_cell = total_rows // num_cells + 1

    def split_skewed_groups(*group_cols: str) -> set[RingPosition]:
        skewed_groups = (
            hashed_df.groupBy(*group_cols)
            .count()
            .filter(F.col("count") > rows_per_cell)
            .collect()
        )
        return {
            RingPosition(*hashes, end)
            for *hashes, count in skewed_groups
            for end in _split_hash_range(math.ceil(count / rows_per_cell))
        }

    bounds = set(map(RingPosition, (*node_positions, *_split_hash_range(num_cells))))
    if skew_bounds := split_skewed_groups("position"):
        bounds |= skew_bounds | split_skewed_groups("position", "tie")
    return sorted(bounds)


def _add_tiebreaker(
    df: DataFrame, tiebreaker_col: str, bounds: Sequence[RingPosition]
) -> DataFrame:
    """Add the final sort key component, which matters only if a cell bound splits duplicates."""
    if all(bound.copy == _MAX_HASH for bound in bounds):
        return df.withColumn(tiebreaker_col, F.lit(_MAX_HASH))
    # Materialize so that the generated ids stay stable between counting cells and ranking rows.
    return materialize(
        df.withColumn(tiebreaker_col, F.xxhash64(F.monotonically_increasing_id()))
    )


def _split_hash_range(num_splits: int) -> list[int]:
    return [_MAX_HASH - i * 2**64 // num_splits for i in range(num_splits)]


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from a single JSON string, which keeps planning fast for long arrays."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _bisect_left(sorted_array: Column, length: int, value: Column) -> Column:
    """Use binary search to count how many of the ``length`` elements are less than ``value``."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    steps = [2**bit for bit in range(length.bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new folder, partitioned by ``shard``, with file names in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
