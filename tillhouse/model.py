"""Schemas and business constants shared by all layers."""

from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(28, 4)
UNITS_PER_AMOUNT = 10**MONEY.scale

KEY = "transaction_id"
BATCH = "batch_no"
RESCUED = "rescued_data"

# Key in ``rescued_data`` that holds the raw line when its fields cannot all be mapped to columns.
RAW_LINE = "raw_line"

# Amounts strictly above this are high-value.
HIGH_VALUE_THRESHOLD = Decimal(19)

# Sort key for deduplication: the row that sorts last for a transaction is the latest and is kept.
ARRIVAL_ORDER = (BATCH, "file_arrival_time", "file_name", "line_no")

# Source column -> Silver column.
ALIASES = {
    "customer_id": "user_id",
    "price": "amount",
    "transactional_date": "transaction_time",
}

# The operation that a change set row applies to its table.
CHANGE_TYPE = "change_type"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# The version that wrote a changed row, a snapshot's key range, and a catalog partition's folder.
VERSION = "version_no"
FROM_KEY = "from_key"
STORED_AS = "stored_as"


def make_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMA = make_schema(
    transaction_id=LongType(),
    transactional_date=StringType(),
    product_id=StringType(),
    customer_id=LongType(),
    payment=StringType(),
    credit_card=StringType(),
    loyalty_card=StringType(),
    cost=MONEY,
    quantity=IntegerType(),
    price=MONEY,
)

# Metadata columns added to every record at ingestion.
LINEAGE_SCHEMA = make_schema(
    rescued_data=StringType(),
    file_name=StringType(),
    file_arrival_time=TimestampType(),
    ingestion_time=TimestampType(),
    line_no=LongType(),
    batch_no=IntegerType(),
)

BRONZE_SCHEMA = StructType(SOURCE_SCHEMA.fields + LINEAGE_SCHEMA.fields)

SILVER_SCHEMA = make_schema(
    transaction_id=LongType(),
    user_id=LongType(),
    amount=MONEY,
    transaction_time=TimestampType(),
    ingestion_time=TimestampType(),
    file_name=StringType(),
    file_arrival_time=TimestampType(),
    processed_time=TimestampType(),
    processed_flag=IntegerType(),
    product_id=StringType(),
    payment=StringType(),
    credit_card=StringType(),
    loyalty_card=StringType(),
    cost=MONEY,
    quantity=IntegerType(),
)

GOLD_SCHEMA = make_schema(
    processed_flag=IntegerType(),
    total_records_processed=LongType(),
    latest_data_freshness=TimestampType(),
    total_transaction_value=DoubleType(),
    avg_transaction_value=DoubleType(),
    anomalous_high_value_count=LongType(),
)

# Schemas for a high-value alert and the transactions it lists.
WARNING_SCHEMA = make_schema(
    level=StringType(),
    event_type=StringType(),
    threshold=MONEY,
    anomaly_count=LongType(),
    top_ids=StringType(),
)
ANOMALY_SCHEMA = StructType(
    [SILVER_SCHEMA[name] for name in (KEY, "user_id", "amount", "payment")]
)

# Metadata columns added to every change set row. They are hidden from readers of the table.
CHANGE_METADATA_SCHEMA = make_schema(change_type=StringType(), version_no=IntegerType())

# One row per file processed from the landing folder; ``reason`` is set if it was quarantined.
MANIFEST_SCHEMA = make_schema(
    file_name=StringType(),
    file_arrival_time=TimestampType(),
    size_bytes=LongType(),
    row_count=LongType(),
    reason=StringType(),
    processed_at=TimestampType(),
    batch_no=IntegerType(),
)
