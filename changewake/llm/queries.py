"""Queries that run each operator with production settings on the full tables of a corpus folder.

The folder contains ``documents``, ``labels`` (``doc_id, quality, toxic``), ``benchmark`` and
``embeddings`` as ``<name>.parquet``. Results use checksums in place of texts and token ids, so that
they are small enough to store and compare between runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.functions.evaluation import evaluate_once
from changewake.llm import neighbours, pii, quality, toxicity
from changewake.llm.corpus import read_table
from changewake.llm.decontamination import find_contamination
from changewake.llm.sharding import assign_shards
from changewake.llm.simhash import find_near_duplicate_groups
from changewake.llm.substring_dedup import remove_repeated_passages
from changewake.llm.tiered_packing import list_pieces, pack_in_tiers
from changewake.llm.token_matrices import list_segments, write_token_matrices
from changewake.llm.tokenization import Vocabulary
from changewake.storage import materialize, create_run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return Vocabulary.load(folder / TOKENIZER_FILE, END_OF_DOCUMENT)


def held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are never used in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_standard_toxicity_model(
    spark: SparkSession, folder: str
) -> toxicity.ToxicityModel:
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), labels)


def pack_and_list_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pack ``docs`` into the standard tiers and return each piece's position and token ``ids``."""
    return list_pieces(pack_in_tiers(docs, vocabulary)).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "tier", "step_id", "device", "ids"),
    )


def tiered_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in packed sequences of 1024, 2048 and 4096 tokens."""
    docs = read_table(spark, folder, "documents")
    return pack_and_list_pieces(docs, load_standard_vocabulary(tokenizer_dir)).drop(
        "ids"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages as ``start:end``."""
    model = train_standard_toxicity_model(spark, folder)
    return toxicity.score_toxicity(
        read_table(spark, folder, "documents"), model
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        _format_spans(F.col("passages"), "start", "end").alias("passages"),
    )


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the base-rule matches."""
    docs = read_table(spark, folder, "documents")
    base_spans = F.filter("found", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return docs.select("doc_id", evaluate_once(pii.detect_pii()).alias("found")).select(
        "doc_id",
        *(
            count_spans(rule.kind).alias(f"n_{rule.kind}")
            for rule in pii.RULES
            if rule.base
        ),
        F.sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("found"), "kind", "start", "end").alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_matrices(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as matrices 4096 tokens wide, and list the segments read back from them."""
    docs = read_table(spark, folder, "documents")
    path = create_run_folder(spark, "token-matrices")
    matrices = write_token_matrices(docs, path, load_standard_vocabulary(tokenizer_dir))
    return list_segments(matrices).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector id, with probes tuned for 0.97 recall."""
    vectors = read_table(spark, folder, "embeddings")
    index = neighbours.build_index(vectors)
    probes = neighbours.tune_probes_for_recall(index, k=10, recall=0.97)
    return neighbours.nearest_neighbours(
        index, vectors.filter("vec_id % 100 = 0"), 10, probes
    )


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign rows evenly to eight shards, co-locating identical texts where capacity allows."""
    text = F.coalesce("text", F.lit(""))
    summaries = materialize(
        read_table(spark, folder, "documents").select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("content"),
        )
    )
    return assign_shards(summaries, 8, key="content").select(
        *("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected quality grade.

    Grade 0 is low quality, 1 is well formed but toxic, and 2 is well formed and non-toxic.
    A document is ``selected`` if P(grade >= 1) is at least 0.5.
    """
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )
    ratings = (
        read_table(spark, folder, "labels")
        .filter(~held_out())
        .withColumn("grade", grade)
    )
    docs = read_table(spark, folder, "documents")
    return quality.grade_documents(
        docs, quality.train_quality(docs, ratings), min_grade=1
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        (F.col("tail_probability") >= 0.5).alias("selected"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining-text checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    # Match any run of ASCII whitespace other than a single space.
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " "
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def _format_spans(spans: Column, *fields: str) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(entries, ",")


# DuckDB reference query for ``substring_dedup``. It compares windows by their words, not hashes.
SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY rank() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
