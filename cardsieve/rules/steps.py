"""Individual steps of the two core screening rules, for tracing why a transaction was or was not flagged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.transactions import from_cents, is_debit
from cardsieve.rules import screening
from cardsieve.rules.baselines import baseline_stat_columns, outside_band
from cardsieve.schemas import TRANSACTION_KEY
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.reports import read_report
from cardsieve.sources.scratch import new_folder


def filter_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debit transactions used to compute baselines."""
    return Dataset(spark, data_dir).transactions.where(is_debit())


def join_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to their account's baseline, dropping accounts without debits."""
    joined = screening.with_baselines(Dataset(spark, data_dir).transactions)
    stat_columns = [
        column.alias(name) for name, column in baseline_stat_columns().items()
    ]
    return joined.select(
        *TRANSACTION_KEY, "transaction_type", "transaction_amount", *stat_columns
    )


def filter_outside_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions outside their account's band, along with its bounds. Unknown accounts are included."""
    outliers = screening.with_baselines(Dataset(spark, data_dir).transactions).where(
        outside_band()
    )
    return outliers.select(
        *TRANSACTION_KEY,
        "transaction_amount",
        from_cents(F.col("band_low")).alias("lowest_usual"),
        from_cents(F.col("band_high")).alias("highest_usual"),
    )


def join_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to their cardholder's name and home state, dropping unknown accounts."""
    data = Dataset(spark, data_dir)
    return screening.with_holders(data.transactions, data.accounts)


def filter_state_differs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full transaction rows whose merchant state differs from the home state, ignoring case and accents."""
    return join_accounts(spark, data_dir).where(screening.is_out_of_state())


def project_alert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all transactions of known accounts to the amount alert schema."""
    joined = join_accounts(spark, data_dir)
    return screening.select_alert_columns(
        joined, Merchant="merchant_name", TransactionAmount="transaction_amount"
    )


def report_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the location rule's report, as written."""
    data = Dataset(spark, data_dir)
    path = new_folder(spark, "report")
    alerts = screening.location_mismatches(data.transactions, data.accounts)
    screening.write_alert_report(alerts, screening.LOCATION_RULE, path)
    return read_report(spark, path)
