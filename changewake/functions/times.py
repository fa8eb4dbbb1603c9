"""Event time parsing and UTC arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Supported event time formats: cluster time (the database's logical clock) and ISO 8601.
CLUSTER_TIME_FORMAT = "Timestamp(%d, %d)"
CLUSTER_TIME_PATTERN = r"\ATimestamp\(\d{1,10}, \d{1,10}\)\z"
_HH_MM = r"([01]\d|2[0-3]):[0-5]\d"
ISO_OFFSET_PATTERN = rf"[+-]{_HH_MM}\z"
ISO_TIME_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d([T ]{_HH_MM}:[0-5]\d(\.\d{{1,6}})?(Z|{ISO_OFFSET_PATTERN})?)?\z"


def format_cluster_time(cluster_time: Column) -> Column:
    """Format a ``(t, i)`` struct like ``Timestamp(1709600000, 7)``; null if either part is null."""
    seconds = cluster_time["t"]
    ordinal = cluster_time["i"]
    return F.when(
        seconds.isNotNull() & ordinal.isNotNull(),
        F.format_string(CLUSTER_TIME_FORMAT, seconds, ordinal),
    )


def event_time(text: Column) -> Column:
    """Parse a cluster time or ISO 8601 string as a timestamp, returning null if it is invalid.

    ISO strings without a time zone are treated as UTC. The format is validated first because a
    cast alone would parse ``12:30`` using today's date.
    """
    seconds = F.substring_index(F.substring_index(text, ",", 1), "(", -1).cast("long")
    return F.when(text.rlike(CLUSTER_TIME_PATTERN), F.timestamp_seconds(seconds)).when(
        text.rlike(ISO_TIME_PATTERN), _parse_iso_timestamp(text)
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse the local time as UTC and subtract its offset, as Spark limits offsets to 18 hours."""
    with_time = F.when(
        F.length(text) == len("yyyy-MM-dd"), F.concat(text, F.lit("T00:00:00"))
    )
    local_time = F.regexp_replace(
        with_time.otherwise(text), f"Z|{ISO_OFFSET_PATTERN}", ""
    )
    micros = F.unix_micros(F.concat(local_time, F.lit("Z")).try_cast("timestamp_ltz"))
    offset = F.regexp_substr(text, F.lit(ISO_OFFSET_PATTERN)).cast(
        "interval hour to minute"
    )
    return F.timestamp_micros(
        micros - F.zeroifnull(offset.cast("long")) * to_micros(MINUTE)
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 UTC string that round-trips through ``event_time``.

    Uses ``to_json`` because it is the only Spark formatter that can override the session time zone.
    """
    as_json = F.to_json(
        F.array(timestamp),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    return F.get(F.split(as_json, '"'), 1)


def event_seq(text: Column) -> Column:
    """Return the cluster time ordinal that orders changes within a second, or 0 if absent."""
    ordinal = F.substring_index(F.substring_index(text, ")", 1), " ", -1).cast("long")
    return F.when(text.rlike(CLUSTER_TIME_PATTERN), ordinal).otherwise(0)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def to_epoch_day(day: date | str) -> int:
    """Return days since the epoch. Supports years 0 and 10000, which UTC offsets can produce."""
    return int(np.datetime64(day, "D").astype(np.int64))


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime) -> Column:
    """Return a timestamp literal for ``moment``."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(moment) - EPOCH)))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``timestamp``, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period.total_seconds())


def period_start(number: Column, period: timedelta) -> Column:
    """Return the start timestamp for a given ``period_number``."""
    return F.timestamp_micros(number * to_micros(period))


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour, day or other period."""
    return period_start(period_number(timestamp, period), period)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_number(timestamp, HOUR), 24)


def is_weekend(timestamp: Column | str) -> Column:
    return F.weekday(utc_date(timestamp)) >= 5
