"""Topic health: offset gaps, consumer lag, partition load and log compaction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewake.functions.ids import decode_utf8
from changewake.functions.times import MINUTE, period_number
from changewake.scaling.joins import lookup_join
from changewake.scaling.keys import max_row_per_key
from changewake.scaling.sequences import annotate, last_before, max_before
from changewake.storage import materialize

_WORD_BITS = 64


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between each partition's first and last record."""
    offset_ranges = materialize(_contiguous_offset_ranges(records))
    first_missing = F.col("previous") + 1
    last_missing = F.col("first") - 1
    return (
        annotate(
            offset_ranges,
            ["topic_partition"],
            ["first"],
            previous=last_before(F.col("last")),
        )
        .filter(first_missing < F.col("first"))
        .select(
            "topic_partition",
            first_missing.alias("first_missing"),
            last_missing.alias("last_missing"),
            (F.col("first") - first_missing).alias("missing"),
        )
    )


def _contiguous_offset_ranges(records: DataFrame) -> DataFrame:
    """Return contiguous offset ranges, using bitmaps to shuffle up to 64 offsets as one row."""
    bit_index = F.pmod("msg_offset", _WORD_BITS)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
    bitmaps = records.groupBy(
        "topic_partition", (F.col("msg_offset") - bit_index).alias("base")
    ).agg(F.bit_or(mask).alias("bits"))
    bits = F.col("bits")
    positions = F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))

    def find_boundaries(shifted_bits: Column, position_if_full: int) -> Column:
        boundary_bits = bits.bitwiseAND(F.bitwise_not(shifted_bits))
        boundaries = F.filter(
            positions, lambda position: F.bit_get(boundary_bits, position) == 1
        )
        return F.when(bits == -1, F.lit([position_if_full])).otherwise(boundaries)

    starts = find_boundaries(F.shiftleft(bits, 1), 0)
    ends = find_boundaries(F.shiftrightunsigned(bits, 1), _WORD_BITS - 1)
    return bitmaps.select(
        "*", F.inline(F.arrays_zip(starts, ends)).alias("start", "end")
    ).select(
        "topic_partition",
        (F.col("base") + F.col("start")).alias("first"),
        (F.col("base") + F.col("end")).alias("last"),
    )


def compute_consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each consumer group's lag behind the partition's end offset at every commit.

    Records and commits are unioned into one timeline per partition to avoid a range join. Records
    between consecutive commits are pre-aggregated to the maximum offset per minute.
    """
    join_keys = ["topic_partition", "minute"]
    published_at = F.col("published_at")
    commit_times = (
        commits.withColumn("minute", period_number("committed_at", MINUTE))
        .groupBy(*join_keys)
        .agg(F.collect_set("committed_at").alias("commit_times"))
    )
    records_with_minute = records.withColumn(
        "minute", period_number(published_at, MINUTE)
    )
    commits_before = F.array_size(
        F.filter("commit_times", lambda ts: ts < published_at)
    )
    appends = (
        lookup_join(records_with_minute, commit_times, join_keys, "left")
        .withColumn("commits_before", commits_before)
        .groupBy(*join_keys, "commits_before")
        .agg(F.max(published_at).alias("time"), F.max("msg_offset").alias("msg_offset"))
        .select("topic_partition", "time", "msg_offset", F.lit(0).alias("turn"))
    )
    timeline = commits.withColumns(
        {"time": F.col("committed_at"), "turn": F.lit(1)}
    ).unionByName(appends, allowMissingColumns=True)
    lag = F.col("end_offset") - F.col("next_offset")
    last_offset = max_before(F.col("msg_offset"))
    return (
        annotate(
            materialize(timeline),
            ["topic_partition"],
            ["time", "turn"],
            last=last_offset,
        )
        .filter(F.col("turn") == 1)
        .groupBy("consumer_group", "topic_partition", "committed_at")
        .agg(
            F.max("next_offset").alias("next_offset"),
            (F.max("last") + 1).alias("end_offset"),
        )
        .withColumn("lag_offsets", F.when(lag < 0, 0).otherwise(lag))
    )


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Compute each partition's volume, peak rate, hottest key and count of cross-partition keys."""
    volumes = (
        records.groupBy("topic_partition", period_number("published_at", MINUTE))
        .agg(
            F.count("*").alias("records"),
            F.sum(F.octet_length("msg_value")).alias("bytes"),
        )
        .groupBy("topic_partition")
        .agg(
            F.sum("records").alias("records"),
            F.sum("bytes").alias("value_bytes"),
            F.max("records").alias("peak_per_minute"),
        )
    )
    key_stats = (
        records.filter(F.col("msg_key").isNotNull())
        .groupBy("topic_partition", "msg_key")
        .count()
        # The window input is one row per key and topic partition.
        .withColumn("homes", F.count("*").over(Window.partitionBy("msg_key")))
        .groupBy("topic_partition")
        .agg(
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("homes") > 1).alias("shared_keys"),
            F.min_by("msg_key", F.struct(-F.col("count"), "msg_key")).alias("top_key"),
            F.max("count").alias("top_key_records"),
        )
    )
    mean_records = F.avg("records").over(Window.partitionBy())
    return (
        volumes.join(key_stats, "topic_partition", "left")
        .fillna(0)
        .select(
            "topic_partition",
            "records",
            "value_bytes",
            (F.col("records") / mean_records).alias("load_ratio"),
            "peak_per_minute",
            "distinct_keys",
            "shared_keys",
            decode_utf8("top_key").alias("top_key"),
            "top_key_records",
        )
    )


def compact_records(records: DataFrame) -> DataFrame:
    """Return the latest record per partition and key, counting older records in ``superseded``.

    As in a broker's log compaction, a null value is a tombstone that removes its key.
    """
    return max_row_per_key(
        records.filter(F.col("msg_key").isNotNull()),
        ["topic_partition", "msg_key"],
        ["msg_offset"],
        superseded=F.count("*") - 1,
    ).filter(F.col("msg_value").isNotNull())
