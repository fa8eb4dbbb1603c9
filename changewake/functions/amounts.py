"""Parsing and aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_VALUE_THRESHOLD = 1000.0

# Valid numeric strings. Spark's cast alone would also accept "1d" and "0x1p3".
NUMBER_PATTERN = (
    r"(?i)\A\s*([+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)\s*\z"
)


def parse_amount(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not numeric."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_high_value(amount: Column, threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Check ``amount >= threshold``, regardless of currency. True for NaN, false for null."""
    return F.coalesce(amount >= threshold, F.lit(False))


def finite_or_null(amount: Column | str) -> Column:
    """Replace NaN and infinite amounts with null."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(F.abs(amount) < float("inf"), amount)


def finite_sum(amount: Column | str) -> Column:
    """Sum the finite amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(amount)), F.lit(0.0))
