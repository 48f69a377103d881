"""Transaction predicates and amount expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.schemas import TOTAL


def is_debit() -> Column:
    """Return true for debits. The exact comparison allows predicate pushdown to the Parquet scan."""
    return F.col("transaction_type") == "debit"


def is_deposit() -> Column:
    """Return true for deposits, such as refunds."""
    return F.col("transaction_type") == "deposit"


def is_timed() -> Column:
    """Return true if the transaction timestamp is not null."""
    return F.col("transaction_datetime").isNotNull()


def has_merchant() -> Column:
    """Return true if the merchant number is neither null nor empty."""
    return F.col("merchant_number") != ""


def cents() -> Column:
    """Return the transaction amount in integer cents."""
    return (F.col("transaction_amount") * 100).cast("long")


def from_cents(value: Column) -> Column:
    """Convert cents to an exact decimal amount."""
    return (value.cast("decimal(20,0)") / 100).cast(TOTAL)


def sum_amounts(condition: Column | None = None) -> Column:
    """Sum transaction amounts, optionally filtered by `condition`. The aggregate is 0 if there are none."""
    amount = F.col("transaction_amount")
    return F.coalesce(
        F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0)
    ).cast(TOTAL)
