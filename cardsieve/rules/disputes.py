"""Fraud labels: a transaction is confirmed fraud if any of its disputes has the outcome "fraud"."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.schemas import ACCOUNT_KEY, TRANSACTION_KEY


def fraud_keys(disputes: DataFrame) -> DataFrame:
    """Return the distinct keys of transactions confirmed as fraud."""
    return _filter_confirmed_fraud(disputes).select(*TRANSACTION_KEY).distinct()


def fraud_reports(disputes: DataFrame) -> DataFrame:
    """Return the earliest `reported_at` per transaction key among disputes confirmed as fraud."""
    return (
        _filter_confirmed_fraud(disputes)
        .groupBy(*TRANSACTION_KEY)
        .agg(F.min("reported_at").alias("reported_at"))
    )


def fraud_accounts(disputes: DataFrame) -> DataFrame:
    """Return the distinct account numbers with confirmed fraud."""
    return _filter_confirmed_fraud(disputes).select(*ACCOUNT_KEY).distinct()


def with_fraud_label(transactions: DataFrame, disputes: DataFrame) -> DataFrame:
    """Add a non-null `is_fraud` column."""
    labels = fraud_keys(disputes).withColumn("is_fraud", F.lit(True))
    return transactions.join(labels, TRANSACTION_KEY, "left").fillna(False, "is_fraud")


def _filter_confirmed_fraud(disputes: DataFrame) -> DataFrame:
    return disputes.where(F.col("outcome") == "fraud")
