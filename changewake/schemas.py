"""Change event schemas for each pipeline layer: feed, topic, staging and warehouse."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
DATE = DateType()
STRING_MAP = MapType(STRING, STRING)


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


CHANGE_FEED = struct(
    resume_token=STRING,
    operation_type=STRING,
    document_key=STRING,
    full_document=STRING_MAP,
    cluster_time=struct(t=LONG, i=LONG),
    update_description=struct(
        updated_fields=STRING_MAP, removed_fields=ArrayType(STRING)
    ),
    wall_time=TIMESTAMP,
    captured_at=TIMESTAMP,
)

ENVELOPE = struct(
    change_id=STRING, op=STRING, order_id=STRING, payload=STRING_MAP, evt_ts=STRING
)

TOPIC_RECORD = struct(
    topic_partition=LONG,
    msg_offset=LONG,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    published_at=TIMESTAMP,
)

ARRIVAL = struct(published_at=TIMESTAMP, topic_partition=LONG, msg_offset=LONG)

CONSUMER_OFFSET = struct(
    consumer_group=STRING,
    topic_partition=LONG,
    next_offset=LONG,
    committed_at=TIMESTAMP,
)

STAGED = struct(
    change_id=STRING,
    op=STRING,
    order_id=STRING,
    amount=DOUBLE,
    is_high_value=BOOLEAN,
    evt_ts=STRING,
    processed_at=TIMESTAMP,
)

STAGED_WITH_ARRIVAL = struct(STAGED, ARRIVAL)

LOADED = struct(STAGED, loaded_at=TIMESTAMP)

WAREHOUSE = struct(LOADED, evt_time=TIMESTAMP, evt_seq=LONG, evt_date=DATE)

ORDER_DOCUMENT = struct(
    doc_id=STRING,
    order_id=STRING,
    user_id=STRING,
    status=STRING,
    amount=DOUBLE,
    currency=STRING,
    last_updated=TIMESTAMP,
)

# Sorts an order's changes chronologically. Changes with a null event time sort first.
CHANGE_ORDER = ("evt_time", "evt_seq", "change_id")

# Sorts records by their arrival in the topic.
ARRIVAL_ORDER = tuple(ARRIVAL.names)

# Deduplication keeps the latest staged record by processed_at; the other columns are tiebreakers.
STAGING_ORDER = ("processed_at", "evt_ts", "op", "order_id", "amount", "is_high_value")
