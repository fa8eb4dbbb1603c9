"""Column expressions for operation codes, document keys and pseudonymization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps source database operation types to envelope operation codes.
OP_CODES = {"insert": "I", "update": "U", "replace": "R", "delete": "D"}

COMPLETED = "COMPLETED"

_CANONICAL_OBJECT_ID_PATTERN = r'\A\{"\$oid":"\w*"\}\z'
_JSON_OBJECT_PATTERN = r"(?s)\A\s*\{.*\}\s*\z"


def op_code(operation_type: Column) -> Column:
    """Map an operation type to its code. Unknown and null types default to update."""
    codes = [F.when(operation_type == name, code) for name, code in OP_CODES.items()]
    return F.coalesce(*codes, F.lit("U"))


def normalize_op(op: Column) -> Column:
    """Normalize padded, lowercase or full-name operations to codes. Other values are unchanged."""
    op_pattern = "|".join([*OP_CODES, *OP_CODES.values()])
    code = F.translate(F.substring(F.trim(op), 1, 1), "iurd", "IURD")
    return F.when(op.rlike(rf"(?i)\A *({op_pattern}) *\z"), code).otherwise(op)


def is_delete(op_col: str = "op") -> Column:
    return F.col(op_col) == "D"


def is_insert(op_col: str = "op") -> Column:
    return F.col(op_col) == "I"


def is_blank(col_name: str) -> Column:
    """Check whether a column is null, empty or ``"None"``, which some publishers write for null."""
    return F.coalesce(F.col(col_name).isin("", "None"), F.lit(True))


def document_id(key: Column) -> Column:
    """Extract the ID from a key like ``{"$oid": "..."}``. Other keys are returned unchanged."""
    oid = F.try_variant_get(F.try_parse_json(key), "$['$oid']", "variant")
    has_string_oid = key.rlike(_JSON_OBJECT_PATTERN) & (
        F.schema_of_variant(oid) == "STRING"
    )
    return (
        F.when(
            key.rlike(_CANONICAL_OBJECT_ID_PATTERN),
            F.split_part(key, F.lit('"'), F.lit(4)),
        )
        .when(has_string_oid, oid.cast("string"))
        .otherwise(key)
    )


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(F.col(col_name).cast("string"))


def pseudonymize(value: Column, secret: Column) -> Column:
    """Hash ``value``, prefixed by ``secret``, with SHA-256. Null and empty values are unchanged."""
    return F.when(value != "", F.sha2(F.concat(secret, value), 256)).otherwise(value)
