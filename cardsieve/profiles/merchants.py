"""Merchant master records, consolidated from the inconsistent details on their transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.transactions import has_merchant
from cardsieve.operators.keys import most_frequent
from cardsieve.sources.scratch import materialize

MERCHANT_KEY = ["merchant_number"]


def most_frequent_details(transactions: DataFrame) -> DataFrame:
    """Return each merchant's most frequent name, state and category, chosen independently, and its name variant count."""
    uppercased_columns = [
        F.upper(name).alias(name) for name in ("merchant_name", "merchant_state")
    ]
    grouped = transactions.where(has_merchant()).groupBy(
        *MERCHANT_KEY, *uppercased_columns, "merchant_category"
    )
    counts = materialize(grouped.count())
    names, states, categories = (
        most_frequent(counts, MERCHANT_KEY, column, "count")
        for column in ("merchant_name", "merchant_state", "merchant_category")
    )
    return (
        states.join(names, MERCHANT_KEY, "left")
        .join(categories, MERCHANT_KEY, "left")
        .select(
            *MERCHANT_KEY,
            "merchant_name",
            "merchant_state",
            "merchant_category",
            F.coalesce("merchant_name_variants", F.lit(0)).alias("name_variants"),
        )
    )


def merchant_directory(transactions: DataFrame) -> DataFrame:
    """Return each merchant's most frequent details, transaction and account counts, and first and last seen times."""
    activity = (
        transactions.where(has_merchant())
        .groupBy(*MERCHANT_KEY)
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_distinct("account_number").alias("account_count"),
            F.min("transaction_datetime").alias("first_seen"),
            F.max("transaction_datetime").alias("last_seen"),
        )
    )
    return most_frequent_details(transactions).join(activity, MERCHANT_KEY)
