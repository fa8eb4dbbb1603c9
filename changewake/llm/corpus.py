"""Helpers for reading corpus tables and joining other tables to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.llm.text import select_id_and_text
from changewake.scaling.keys import max_row_per_key
from changewake.storage import materialize

MAX_LABEL_VALUES = 32
# Per-row overhead added to the text size, so partitions of very short texts are bounded too.
ROW_BYTES = 64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace non-null texts and update ``n_chars`` if that column exists."""
    updated_df = docs.withColumn("text", F.when(F.col("text").isNotNull(), text))
    if "n_chars" not in docs.columns:
        return updated_df
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return updated_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def estimate_num_partitions(docs: DataFrame, target_bytes: int) -> int:
    """Estimate how many partitions are needed for about ``target_bytes`` of text in each."""
    total_bytes = docs.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)
    ).first()[0]
    return (total_bytes or 0) // target_bytes + 1


def deduplicate_with_counts(docs: DataFrame) -> DataFrame:
    """Deduplicate on id (null-safe) and text, returning ``doc_id, text, copies, shares_id``.

    Hash partitioning cannot spread identical rows across tasks. Only rows with a duplicate id are
    grouped, and their counts are partially aggregated before the shuffle.
    """
    df = select_id_and_text(docs)
    defaults = {"copies": F.lit(1).cast("long"), "shares_id": F.lit(False)}
    duplicate_ids = _find_duplicate_ids(df)
    if duplicate_ids.isEmpty():
        return df.withColumns(defaults)
    duplicate_ids = materialize(duplicate_ids)
    same_id = F.col("doc_id").eqNullSafe(F.col("repeated_id"))
    unique_df = df.join(duplicate_ids, same_id, "left_anti").withColumns(defaults)
    grouped_df = (
        df.join(duplicate_ids, same_id, "left_semi").groupBy("doc_id", "text").count()
    )
    return unique_df.union(grouped_df.withColumn("shares_id", F.lit(True)))


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    return df.groupBy(F.col("doc_id").alias("repeated_id")).count().filter("count > 1")


def deterministic_random(key: str, salt: str) -> Column:
    """Hash each key to a pseudorandom number in [0, 1). Different salts give independent values."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(2**52)) / 2**52


def stratified_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Sample about ``per_label`` documents per label, returning ``doc_id, text, label, weight``.

    ``labels`` has ``doc_id`` and an integer ``label``. Rows with a null in either are ignored, and
    a document with several labels gets the maximum. ``weight`` is the number of labelled documents
    that a sampled one represents. Rows are deduplicated by id, keeping the maximum text. The
    sample never exceeds ``per_label`` times the number of distinct labels, so its ids are broadcast
    and its texts are shuffled only if there are duplicate ids.
    """
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    label_counts = valid_labels.groupBy("label").count().take(MAX_LABEL_VALUES + 1)
    if len(label_counts) > MAX_LABEL_VALUES:
        raise ValueError(f"labels may have at most {MAX_LABEL_VALUES} different values")
    stratum_size = F.lit(0)
    for label, count in label_counts:
        stratum_size = F.when(F.col("label") == label, count).otherwise(stratum_size)
    expected_rank = deterministic_random("doc_id", "training") * stratum_size
    sampled_labels = (
        valid_labels.filter(expected_rank < per_label)
        .orderBy(expected_rank, "doc_id")
        .limit(per_label * len(label_counts))
        .withColumn("weight", F.greatest(stratum_size / per_label, F.lit(1.0)))
    )
    sample = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    if _find_duplicate_ids(sample).isEmpty():
        return sample
    return max_row_per_key(sample, ["doc_id"], ["text"])
