"""From raw documents to packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus folder containing the
labels and benchmark. All stages but the last preserve their input columns. Filtering runs before
redaction, so that placeholders never make distinct documents look like duplicates.
"""

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake import cli, storage
from changewake.llm.corpus import read_table
from changewake.llm.decontamination import drop_contaminated
from changewake.llm.pii import redact_documents
from changewake.llm.queries import (
    pack_and_list_pieces,
    train_standard_toxicity_model,
    load_standard_vocabulary,
)
from changewake.llm.simhash import drop_near_duplicates
from changewake.llm.toxicity import drop_toxic
from changewake.sinks.folders import atomic_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep empty and null text."""
    return drop_toxic(docs, train_standard_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group.

    Documents with no words form a single group. Rows with null IDs are retained.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Keep empty and null text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. All rows are retained, and null text stays null."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed piece with its token IDs. Empty or null text is one EOS token."""
    return pack_and_list_pieces(docs, load_standard_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents.

    Each stage's output is checkpointed to storage and deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = storage.IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, corpus: str, target: str) -> DataFrame:
    """Run the stages, write each output to the target folder, and return per-stage statistics.

    Stage outputs are committed atomically, so a rerun after a failure resumes from the last
    completed stage. The corpus must not change between runs. The report has ``step``, ``stage``,
    ``documents`` (distinct non-null IDs), ``text_bytes`` and, after packing, ``tokens``.
    """
    _register_target_corpus(spark, target, corpus)
    docs = read_table(spark, corpus, "documents")
    reports = [_summarize_stage(docs, 0, "input")]
    for step, (name, stage) in enumerate(STAGES, 1):
        folder = f"{step}_{name}"
        if not storage.exists(spark, f"{target}/{folder}"):
            with atomic_folder(spark, target, folder) as temp_path:
                stage(spark, docs, corpus).write.parquet(temp_path)
        docs = spark.read.parquet(f"{target}/{folder}")
        reports.append(_summarize_stage(docs, step, name))
    return reduce(DataFrame.union, reports).orderBy("step")


def _register_target_corpus(spark: SparkSession, target: str, corpus: str) -> None:
    """Record the target's source corpus, so a build never resumes from another corpus's output."""
    metadata_path = f"{target}/_corpus.json"
    registered_corpus = storage.read_json(spark, metadata_path)
    if registered_corpus is None and not storage.has_data(spark, target):
        storage.write_json(spark, metadata_path, corpus)
    elif registered_corpus != corpus:
        raise FileExistsError(f"{target} holds data that was not built from {corpus}")


def _summarize_stage(rows: DataFrame, step: int, name: str) -> DataFrame:
    is_packed = step == len(STAGES)
    null_long = F.lit(None).cast("long")
    total_size = F.zeroifnull(F.sum("length" if is_packed else F.octet_length("text")))
    return rows.agg(
        F.lit(step).alias("step"),
        F.lit(name).alias("stage"),
        F.count_distinct("doc_id").alias("documents"),
        (null_long if is_packed else total_size).alias("text_bytes"),
        (total_size if is_packed else null_long).alias("tokens"),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    cli.add_commands(parser, {"run": run, "build": build})
    cli.run_command(parser, None)
