"""Typed values of Extended JSON, such as ``{"$numberDecimal":"1500.00"}``, as plain ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewake.functions.times import event_time, format_iso_timestamp

# Type wrappers that contain their value directly as a string.
TEXT_WRAPPERS = ("$oid", "$numberInt", "$numberLong", "$numberDouble", "$numberDecimal")


def _extract_wrapped_value(value: Column, wrapper: str) -> Column:
    content = F.get_json_object(value, f"$['{wrapper}']")
    return F.when(value.startswith(f'{{"{wrapper}":'), content)


def parse_date(value: Column) -> Column:
    """Parse a ``$date`` in ISO 8601 or epoch milliseconds as a timestamp; otherwise return null."""
    content = _extract_wrapped_value(value, "$date")
    millis = _extract_wrapped_value(content, "$numberLong")
    timestamp = F.when(
        millis.rlike(r"\A-?\d{1,15}\z"), F.timestamp_millis(millis.try_cast("long"))
    )
    return timestamp.otherwise(event_time(content))


def unwrap_value(value: Column) -> Column:
    """Unwrap numbers, ObjectIds and dates (as ISO 8601) to strings. Other values are unchanged."""
    candidates = [_extract_wrapped_value(value, wrapper) for wrapper in TEXT_WRAPPERS]
    unwrapped = F.coalesce(*candidates, format_iso_timestamp(parse_date(value)), value)
    return F.when(value.startswith('{"$'), unwrapped).otherwise(value)
