"""Schemas and keys of the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
MAX_TEXT_LENGTH = 255

ACCOUNT_KEY = ["account_number"]
TRANSACTION_KEY = ["account_number", "tran_number"]
LOAD_ORDER = ["file_id", "line_number"]
TIME_ORDER = ["transaction_datetime", "tran_number"]

TRANSACTIONS = (
    StructType()
    .add("account_number", LongType())
    .add("transaction_datetime", TimestampNTZType())
    .add("transaction_amount", AMOUNT)
    .add("transaction_type", StringType())
    .add("post_date", DateType())
    .add("merchant_number", StringType())
    .add("merchant_name", StringType())
    .add("merchant_state", StringType())
    .add("merchant_category", IntegerType())
    .add("tran_number", LongType())
)

ACCOUNTS = (
    StructType()
    .add("account_number", LongType())
    .add("name", StringType())
    .add("street_address", StringType())
    .add("unit", StringType())
    .add("city", StringType())
    .add("state", StringType())
    .add("zip", StringType())
    .add("dob", StringType())
    .add("ssn", StringType())
    .add("email_address", StringType())
    .add("mobile_number", StringType())
)

FEED_ARCHIVE = (
    StructType()
    .add("file_id", LongType())
    .add("line_number", LongType())
    .add("received_at", TimestampNTZType())
    .add("line", StringType())
)

DISPUTES = (
    StructType()
    .add("dispute_id", LongType())
    .add("account_number", LongType())
    .add("tran_number", LongType())
    .add("reported_at", TimestampNTZType())
    .add("outcome", StringType())
    .add("note", StringType())
)

STATES = (
    StructType().add("state", StringType()).add("neighbors", ArrayType(StringType()))
)


def with_lineage_fields(schema: StructType) -> StructType:
    """Return `schema` extended with the lineage fields that identify a row's source file and line."""
    return StructType([*schema, *(FEED_ARCHIVE[name] for name in LOAD_ORDER)])
