"""Data quality checks: rejected records, schema drift, failed expectations and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewake import schemas
from changewake.functions.amounts import finite_or_null, is_high_value
from changewake.functions.evaluation import evaluate_once
from changewake.functions.ids import is_blank
from changewake.functions.times import (
    HOUR,
    is_weekend,
    period_number,
    period_start,
    utc_date,
    utc_hour,
)
from changewake.operators.capture import PAYLOAD_DEFAULTS
from changewake.operators.changes import with_event_time
from changewake.operators.ingest import (
    decode_records,
    open_records,
    parse_message,
    rejection_reason,
)
from changewake.scaling.joins import lookup_join
from changewake.scaling.percentiles import exact_percentiles
from changewake.storage import materialize

# The target rejection rate is below 1 / RECORDS_PER_REJECTION.
RECORDS_PER_REJECTION = 1000

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def rejection_metrics(
    records_per_rejection: int = RECORDS_PER_REJECTION,
) -> list[Column]:
    """Return aggregates over parsed records: counts, rejection rate and ``meets_target``."""
    total = F.count("*")
    rejected = F.count(rejection_reason())
    return _rejection_rate_columns(total, rejected, records_per_rejection)


def _rejection_rate_columns(
    total: Column, rejected: Column, records_per_rejection: int
) -> list[Column]:
    return [
        total.alias("total"),
        rejected.alias("rejected"),
        F.try_divide(100.0 * rejected, total).alias("rejected_pct"),
        F.when(total > 0, rejected * records_per_rejection < total).alias(
            "meets_target"
        ),
    ]


def compute_malformed_rate(
    records: DataFrame, records_per_rejection: int = RECORDS_PER_REJECTION
) -> DataFrame:
    """Compute the rejection rate per day and overall (period ``all``)."""
    day = utc_date("published_at").alias("day")
    daily = (
        open_records(records)
        .groupBy(day)
        .agg(*rejection_metrics(records_per_rejection))
    )
    total, rejected = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("total", "rejected")
    )
    overall = daily.agg(
        F.lit("all").alias("period_name"),
        *_rejection_rate_columns(total, rejected, records_per_rejection)
    )
    daily_rates = daily.withColumn("period_name", F.col("day").cast("string")).drop(
        "day"
    )
    return overall.unionByName(daily_rates)


def detect_envelope_schema_drift(records: DataFrame) -> DataFrame:
    """Report the observed fields and JSON types, and whether each matches the expected schema.

    Blanking string values reduces a message to its JSON layout. There are few distinct layouts,
    so messages are grouped by layout and each layout is parsed only once.
    """
    text = F.col("value_text")
    # Without escapes, quotes alternate open/close. A string followed by a colon is a field name.
    blanked_json = F.regexp_replace(
        text, r'("[^"]*+"\s*+:)|(")[^"\x00-\x1f]*+(")', "$1$2$3"
    )
    layouts = (
        decode_records(records)
        .groupBy(
            F.when(text.contains("\\"), text).otherwise(blanked_json).alias("layout")
        )
        .agg(
            F.count("*").alias("records"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )
    scopes = [
        F.struct(
            F.lit(scope).alias("field_scope"),
            F.try_variant_get("message", path, "map<string, variant>").alias("fields"),
        )
        for scope, path in {"envelope": "$", "payload": "$.payload"}.items()
    ]
    return (
        layouts.withColumn("message", evaluate_once(parse_message(F.col("layout"))))
        .select("*", F.inline(F.array(*scopes)))
        .select("*", F.explode("fields").alias("field_name", "value"))
        .groupBy(
            "field_scope", "field_name", _json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("expected", F.col("json_type").eqNullSafe(_expected_type()))
    )


def _json_type(value: Column) -> Column:
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    json_types = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    type_map = F.map_from_arrays(
        F.lit(list(json_types)), F.lit(list(json_types.values()))
    )
    return F.coalesce(type_map[variant_type], F.lit("number"))


def _expected_type() -> Column:
    name = F.col("field_name")
    in_envelope = F.col("field_scope") == "envelope"
    return (
        F.when(in_envelope & (name == "payload"), "object")
        .when(in_envelope & name.isin(*schemas.ENVELOPE.names), "string")
        .when(~in_envelope & name.isin(*PAYLOAD_DEFAULTS), "string")
    )


def _expectations() -> dict[str, Column]:
    """Map the name of each staged-row check to its failure condition."""
    amount = F.col("amount")
    return {
        "blank_id": is_blank("change_id") | is_blank("order_id"),
        "missing_amount": amount.isNull(),
        "non_finite_amount": amount.isNotNull() & finite_or_null(amount).isNull(),
        "negative_amount": amount < 0,
        "wrong_flag": F.col("is_high_value") != is_high_value(amount),
        "untimed": F.col("evt_time").isNull(),
        "future_event": F.col("evt_time") > F.col("processed_at"),
        "repeated_change_id": F.col("copies").isNotNull(),
    }


def find_failing_staged_rows(staged: DataFrame) -> DataFrame:
    """Return staged rows that fail any check, with the check names in ``failed_checks``."""
    id_counts = staged.groupBy("change_id").agg(F.count("*").alias("copies"))
    duplicate_ids = materialize(id_counts.filter(F.col("copies") > 1))
    failures = [F.when(condition, name) for name, condition in _expectations().items()]
    return (
        with_event_time(lookup_join(staged, duplicate_ids, ["change_id"], "left"))
        .filter(F.coalesce(*failures).isNotNull())
        .select(
            *staged.columns, F.array_compact(F.array(*failures)).alias("failed_checks")
        )
    )


def summarize_expectations(staged: DataFrame, failing_rows: DataFrame) -> DataFrame:
    """Count checked and failed rows per processing date and check."""
    day = utc_date("processed_at").alias("processed_date")
    checked_counts = (
        staged.groupBy(day)
        .agg(F.count("*").alias("checked"))
        .withColumn("check_name", F.explode(F.lit(list(_expectations()))))
    )
    failed_counts = (
        failing_rows.select(day, F.explode("failed_checks").alias("check_name"))
        .groupBy("processed_date", "check_name")
        .agg(F.count("*").alias("failed"))
    )
    return (
        checked_counts.join(failed_counts, ["processed_date", "check_name"], "left")
        .fillna({"failed": 0})
        .withColumn("passed", F.col("failed") == 0)
    )


def count_changes_by_hour(df: DataFrame, time_col: str) -> DataFrame:
    """Return ``hour_start, changes`` for each hour in the data's range, zero-filling gaps."""
    hour = F.col("hour")
    # The unpartitioned window has one row per hour, so it scales with time range, not data volume.
    fill_until = F.coalesce(F.lead(hour).over(Window.orderBy(hour)) - 1, hour)
    return (
        df.groupBy(period_number(time_col, HOUR).alias("hour"))
        .count()
        .withColumn("until", fill_until)
        .withColumn("each", F.explode(F.sequence(hour, "until")))
        .select(
            period_start(F.col("each"), HOUR).alias("hour_start"),
            F.when(F.col("each") == hour, F.col("count")).otherwise(0).alias("changes"),
        )
    )


def score_volume_anomalies(warehouse: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score hourly load volume against a baseline per hour of day and weekday/weekend.

    Uses a robust z-score (median and MAD), so outages and spikes do not distort the baseline.
    """
    baseline_window = Window.partitionBy("hour_of_day", "weekend")
    deviation = F.col("changes") - F.col("baseline")
    sigma = F.greatest(
        MAD_TO_SIGMA * F.median(F.abs(deviation)).over(baseline_window), F.lit(1.0)
    )
    return (
        count_changes_by_hour(warehouse, "loaded_at")
        .withColumns(
            {"hour_of_day": utc_hour("hour_start"), "weekend": is_weekend("hour_start")}
        )
        .withColumn("baseline", F.median("changes").over(baseline_window))
        .select("hour_start", "changes", "baseline", (deviation / sigma).alias("score"))
        .withColumn("is_anomaly", F.abs("score") > threshold)
    )


def find_amount_outliers(
    documents: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return orders whose log amount lies outside the Tukey (IQR) fences for their currency."""
    amounts = documents.filter(finite_or_null("amount") > 0).select(
        "doc_id", "currency", "amount"
    )
    log_amounts = amounts.select("currency", F.ln("amount").alias("log_amount"))
    q1, q3 = F.col("q1"), F.col("q3")
    fences = (
        exact_percentiles(
            log_amounts, ["currency"], "log_amount", {"q1": 0.25, "q3": 0.75}
        )
        .filter(q1 < q3)
        .select(
            "currency",
            F.exp(q1 - iqr_multiplier * (q3 - q1)).alias("lower_fence"),
            F.exp(q3 + iqr_multiplier * (q3 - q1)).alias("upper_fence"),
        )
    )
    return lookup_join(amounts, materialize(fences), ["currency"], "inner").filter(
        ~F.col("amount").between(F.col("lower_fence"), F.col("upper_fence"))
    )
