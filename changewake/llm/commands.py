"""CLI commands for the corpus operators. Tables are passed as Parquet paths."""

import argparse
from collections.abc import Collection, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake import cli
from changewake.llm import neighbours, pii, quality, sharding, simhash, toxicity
from changewake.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_contamination,
)
from changewake.llm.substring_dedup import WINDOW_WORDS, remove_repeated_passages
from changewake.llm.tiered_packing import TIERS, pack_in_tiers
from changewake.llm.token_matrices import write_token_matrices
from changewake.llm.tokenization import Vocabulary


def train_toxicity(
    spark: SparkSession, documents: str, labels: str, model: str
) -> None:
    """Train and save a toxicity model from labels with ``doc_id`` and ``toxic``."""
    trained_model = toxicity.train_toxicity(
        spark.read.parquet(documents), spark.read.parquet(labels)
    )
    toxicity.save_toxicity_model(spark, trained_model, model)


def score_toxicity(spark: SparkSession, documents: str, model: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    loaded_model = toxicity.load_toxicity_model(spark, model)
    return toxicity.score_toxicity(spark.read.parquet(documents), loaded_model)


def drop_toxic(
    spark: SparkSession,
    documents: str,
    model: str,
    *,
    threshold: float = toxicity.THRESHOLD,
) -> DataFrame:
    """Keep the documents whose toxicity probability is below the threshold."""
    loaded_model = toxicity.load_toxicity_model(spark, model)
    return toxicity.drop_toxic(spark.read.parquet(documents), loaded_model, threshold)


def train_quality(
    spark: SparkSession, documents: str, ratings: str, model: str
) -> None:
    """Train and save a quality model from ratings with ``doc_id`` and an integer ``grade``."""
    trained_model = quality.train_quality(
        spark.read.parquet(documents), spark.read.parquet(ratings)
    )
    quality.save_quality_model(spark, trained_model, model)


def grade(spark: SparkSession, documents: str, model: str, min_grade: int) -> DataFrame:
    """Return each document's expected grade and its probability of reaching ``min_grade``."""
    loaded_model = quality.load_quality_model(spark, model)
    return quality.grade_documents(
        spark.read.parquet(documents), loaded_model, min_grade
    )


def select(
    spark: SparkSession,
    documents: str,
    model: str,
    min_grade: int,
    *,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter documents by their probability of reaching ``min_grade``."""
    docs = spark.read.parquet(documents)
    loaded_model = quality.load_quality_model(spark, model)
    return quality.filter_by_quality(docs, loaded_model, min_grade, min_probability)


def find_personal_data(
    spark: SparkSession, documents: str, *, threshold: float = pii.THRESHOLD
) -> DataFrame:
    """List each PII span with its type, position and score, but not its text."""
    spans = pii.detect_pii(threshold=threshold)
    return spark.read.parquet(documents).select("doc_id", F.inline(spans))


def redact(
    spark: SparkSession, documents: str, *, threshold: float = pii.THRESHOLD
) -> DataFrame:
    """Replace PII in the documents with placeholders."""
    return pii.redact_documents(spark.read.parquet(documents), threshold)


def group_near_duplicates(
    spark: SparkSession, documents: str, *, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        spark.read.parquet(documents), max_distance=max_distance
    )


def drop_near_duplicates(
    spark: SparkSession, documents: str, *, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Keep one document from each near-duplicate group."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(documents), max_distance=max_distance
    )


def cut_repeats(
    spark: SparkSession, documents: str, *, window: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate passages of at least ``window`` words, keeping the first occurrence."""
    return remove_repeated_passages(spark.read.parquet(documents), window)


def find_leaks(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    *,
    min_tokens: int = MatchRules.min_tokens,
) -> DataFrame:
    """Report each document's matching item, if any, in a benchmark with ``item_id`` and ``text``."""
    docs = spark.read.parquet(documents)
    items = spark.read.parquet(benchmark)
    return find_contamination(docs, items, MatchRules(min_tokens=min_tokens))


def drop_leaks(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    *,
    min_tokens: int = MatchRules.min_tokens,
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    docs = spark.read.parquet(documents)
    items = spark.read.parquet(benchmark)
    return drop_contaminated(docs, items, MatchRules(min_tokens=min_tokens))


def index_vectors(
    spark: SparkSession,
    vectors: str,
    index: str,
    *,
    partitions: int = neighbours.PARTITIONS,
    sample_rows: int = neighbours.SAMPLE_ROWS,
) -> None:
    """Write an index of vectors with ``vec_id`` and ``embedding`` to a new folder."""
    vector_index = neighbours.build_index(
        spark.read.parquet(vectors), partitions, sample_rows
    )
    neighbours.save_index(vector_index, index)


def search(
    spark: SparkSession,
    index: str,
    queries: str,
    *,
    nearest: int = 10,
    recall: float = 0.95,
) -> DataFrame:
    """Find each query's nearest neighbours, tuning the probe count to the target recall."""
    vector_index = neighbours.load_index(spark, index)
    probes = neighbours.tune_probes_for_recall(vector_index, nearest, recall)
    return neighbours.nearest_neighbours(
        vector_index, spark.read.parquet(queries), nearest, probes
    )


def shard(
    spark: SparkSession,
    documents: str,
    folder: str,
    shards: int,
    *,
    key: str = "doc_id",
    slack: float = 0.0,
) -> None:
    """Write the documents to a new folder as shards with equal row counts."""
    sharded_df = sharding.assign_shards(
        spark.read.parquet(documents), shards, key, slack=slack
    )
    sharding.write_shards(sharded_df, folder)


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: Path,
    end_id: int,
    *,
    tiers: Collection[int] = TIERS,
    devices: int = 8,
) -> DataFrame:
    """Pack the documents' token ids into sequences of several lengths, in load-balanced steps."""
    vocabulary = Vocabulary.load(tokenizer, end_id)
    return pack_in_tiers(
        spark.read.parquet(documents), vocabulary, list(tiers), devices
    )


def write_matrices(
    spark: SparkSession,
    documents: str,
    folder: str,
    tokenizer: Path,
    end_id: int,
    *,
    width: int = 4096,
    pad_id: int = 0,
) -> None:
    """Write packed token id matrices with their positions and segment bounds to a new folder."""
    vocabulary = Vocabulary.load(tokenizer, end_id)
    write_token_matrices(
        spark.read.parquet(documents), folder, vocabulary, width, pad_id=pad_id
    )


COMMANDS = {
    "train-toxicity": train_toxicity,
    "score-toxicity": score_toxicity,
    "drop-toxic": drop_toxic,
    "train-quality": train_quality,
    "grade": grade,
    "select": select,
    "find-personal-data": find_personal_data,
    "redact": redact,
    "group-near-duplicates": group_near_duplicates,
    "drop-near-duplicates": drop_near_duplicates,
    "cut-repeats": cut_repeats,
    "find-leaks": find_leaks,
    "drop-leaks": drop_leaks,
    "index-vectors": index_vectors,
    "search": search,
    "shard": shard,
    "pack": pack,
    "write-matrices": write_matrices,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m changewake.llm", description=__doc__
    )
    cli.add_commands(parser, COMMANDS)
    cli.run_command(parser, argv)
