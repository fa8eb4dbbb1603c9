"""Transform raw topic records into staged events: decode, parse, validate and enrich.

Every step uses built-in expressions, requires no shuffle and supports streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake import schemas
from changewake.functions.amounts import (
    HIGH_VALUE_THRESHOLD,
    is_high_value,
    parse_amount,
)
from changewake.functions.evaluation import evaluate_once, batch_constant
from changewake.functions.ids import OP_CODES, normalize_op, decode_utf8

# Optional output columns, mapped to the payload fields that staging drops by default.
PAYLOAD_COLUMNS = {
    "business_order_id": "order_id",
    "user_id": "user_id",
    "status": "status",
    "currency": "currency",
}

_UNPARSED = "_unparsed"
_NON_FINITE_LITERAL_PATTERN = r"([:,\[])\s*+(?:NaN|[+-]?Infinity|[+-]INF)(?=\s*[,}\]])"


def decode_records(records: DataFrame) -> DataFrame:
    """Decode the key and value as text. Invalid UTF-8 keys become null; values are not checked."""
    return records.withColumns(
        {
            "key_text": decode_utf8("msg_key"),
            "value_text": F.col("msg_value").cast("string"),
        }
    )


def parse_message(text: Column) -> Column:
    """Parse the leading JSON value in ``text`` as a variant; return null if truncated or invalid.

    Unquoted ``NaN`` and ``Infinity`` literals, which some publishers emit, are parsed as 0.
    """
    return F.try_parse_json(F.regexp_replace(text, _NON_FINITE_LITERAL_PATTERN, "$1 0"))


def parse_envelopes(decoded: DataFrame) -> DataFrame:
    """Parse the value's leading JSON object into ``envelope``, which is null if there is none.

    Unknown fields are ignored. Missing fields and non-object payloads become null.
    """
    text = F.col("value_text")
    envelope = F.col("envelope")
    schema = schemas.struct(schemas.ENVELOPE, **{_UNPARSED: schemas.STRING})
    permissive_parse = F.from_json(
        text, schema, {"columnNameOfCorruptRecord": _UNPARSED}
    )
    # The parser returns a partial result for both a payload of the wrong type (accepted) and a
    # truncated payload (rejected). Strictly reparse only those few records to distinguish them.
    is_object = text.rlike(r"\A\s*\{") & parse_message(text).isNotNull()
    valid_envelope = F.when(
        envelope[_UNPARSED].isNull() | is_object, envelope.dropFields(_UNPARSED)
    )
    return decoded.withColumn("envelope", evaluate_once(permissive_parse)).withColumn(
        "envelope", evaluate_once(valid_envelope)
    )


def flatten_envelopes(parsed: DataFrame) -> DataFrame:
    """Flatten ``envelope`` into top-level columns and add a ``has_envelope`` flag."""
    has_envelope = F.col("envelope").isNotNull().alias("has_envelope")
    return parsed.select("*", "envelope.*", has_envelope).drop("envelope")


def open_records(records: DataFrame) -> DataFrame:
    """Decode, parse and flatten each record's envelope, retaining invalid records."""
    return flatten_envelopes(parse_envelopes(decode_records(records)))


def rejection_reason() -> Column:
    """Return the first validation rule that a parsed record fails, or null if it is valid."""
    return (
        F.when(~F.col("has_envelope"), "malformed_json")
        .when(F.col("change_id").isNull(), "missing_change_id")
        .when(F.col("order_id").isNull(), "missing_order_id")
        .when(F.col("op").isin(*OP_CODES.values()), None)
        .otherwise("invalid_op")
    )


def validate_events(parsed: DataFrame) -> DataFrame:
    """Keep records with both ids and a known operation, regardless of payload or event time."""
    return parsed.filter(rejection_reason().isNull())


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the records that ``validate_events`` drops, with their raw columns and ``reason``."""
    return parsed.select(
        *schemas.TOPIC_RECORD.names, rejection_reason().alias("reason")
    ).filter(F.col("reason").isNotNull())


def repair_events(parsed: DataFrame) -> DataFrame:
    """Apply unambiguous fixes: fill a null ``order_id`` from the message key, normalize ``op``."""
    return parsed.withColumns(
        {
            "order_id": F.coalesce("order_id", F.nullif("key_text", F.lit(""))),
            "op": normalize_op(F.col("op")),
        }
    )


def extract_amounts(events: DataFrame) -> DataFrame:
    """Add a numeric ``amount`` from the payload, accepting both JSON numbers and strings."""
    amount_text = F.col("payload")["amount"]
    # The parser quotes non-finite JSON numbers, such as 1e400. Literal quotes in the original
    # message would have been escaped.
    is_non_finite_number = amount_text.isin(
        '"Infinity"', '"-Infinity"', '"NaN"'
    ) & ~F.col("value_text").rlike(r'\\"-?(Infinity|NaN)')
    amount = F.when(
        is_non_finite_number, F.btrim(amount_text, F.lit('"')).cast("double")
    )
    return events.withColumn("amount", amount.otherwise(parse_amount(amount_text)))


def flag_high_value(
    events: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Add ``is_high_value``, which is never null."""
    return events.withColumn("is_high_value", is_high_value(F.col("amount"), threshold))


def enrich_events(
    events: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Add ``amount``, ``is_high_value`` and the ``PAYLOAD_COLUMNS``."""
    payload_columns = {
        name: F.col("payload")[field] for name, field in PAYLOAD_COLUMNS.items()
    }
    return flag_high_value(extract_amounts(events), threshold).withColumns(
        payload_columns
    )


def parse_valid_events(
    records: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Parse, validate and enrich topic records. Redeliveries are not deduplicated."""
    return enrich_events(validate_events(open_records(records)), threshold)


def stamp_and_project(
    events: DataFrame, keep: Sequence[str] = (), processed_at: Column | None = None
) -> DataFrame:
    """Select the staged columns plus ``keep``. ``processed_at`` defaults to the current time."""
    now = (
        batch_constant(F.current_timestamp())
        if events.isStreaming
        else F.current_timestamp()
    )
    timestamped = events.withColumn(
        "processed_at", now if processed_at is None else processed_at
    )
    return timestamped.select(*schemas.STAGED.names, *keep)
