"""Field layouts and validation rules for the transaction and account feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions import fields
from cardsieve.loading.validation import Feed


def too_long(*columns: str) -> Column:
    """Return whether any of the string columns exceeds `MAX_TEXT_LENGTH`."""
    return F.greatest(F.lit(0), *map(F.length, columns)) > schemas.MAX_TEXT_LENGTH


def _derive_transaction_columns() -> dict[str, Column]:
    return {
        "transaction_datetime": fields.parse_transaction_time(
            F.col("transaction_datetime")
        ),
        "transaction_amount": fields.parse_amount(F.col("transaction_amount")),
        "transaction_type": fields.parse_transaction_type(F.col("transaction_amount")),
        "post_date": fields.parse_post_date(F.col("post_date")),
        "merchant_name": fields.extract_merchant_name(F.col("descriptor")),
        "merchant_state": fields.extract_merchant_state(F.col("descriptor")),
    }


def _transaction_reject_conditions() -> dict[str, Column]:
    return {
        "account_number": F.isnull("account_number"),
        "transaction_datetime": F.isnull("transaction_datetime"),
        "transaction_amount": F.isnull("transaction_amount"),
        "post_date": F.isnull("post_date"),
        "merchant_number": too_long("merchant_number"),
        "descriptor": F.isnull("merchant_state") | too_long("merchant_name"),
        "merchant_category": F.isnull("merchant_category"),
        "tran_number": F.isnull("tran_number"),
    }


def _derive_account_columns() -> dict[str, Column]:
    return {"name": fields.compose_holder_name(F.col("last_name"), F.col("first_name"))}


def _account_reject_conditions() -> dict[str, Column]:
    string_columns = [
        name for name in schemas.ACCOUNTS.names if name not in schemas.ACCOUNT_KEY
    ]
    return {
        "too_long": too_long(*string_columns),
        "account_number": F.isnull("account_number"),
    }


TRANSACTION_FEED = Feed(
    name="transactions",
    fields=(
        "account_number",
        "transaction_datetime",
        "transaction_amount",
        "post_date",
        "merchant_number",
        "descriptor",
        "merchant_category",
        "tran_number",
    ),
    schema=schemas.TRANSACTIONS,
    key=schemas.TRANSACTION_KEY,
    derive=_derive_transaction_columns,
    faults=_transaction_reject_conditions,
    evidence=("line",),
)

ACCOUNT_FEED = Feed(
    name="accounts",
    fields=(
        "last_name",
        "first_name",
        "street_address",
        "unit",
        "city",
        "state",
        "zip",
        "dob",
        "ssn",
        "email_address",
        "mobile_number",
        "account_number",
    ),
    schema=schemas.ACCOUNTS,
    key=schemas.ACCOUNT_KEY,
    derive=_derive_account_columns,
    faults=_account_reject_conditions,
    # Raw account lines contain PII, so the quarantine stores only a reference to the line.
    evidence=("account_number",),
)
