"""Queries that replay a data directory through the streaming jobs in two batches, with a restart in between."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.sources.dataset import Dataset
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.accounts import AccountUpsert
from cardsieve.streaming.health import FeedHealth
from cardsieve.streaming.monitors import (
    DebitBursts,
    DisputeMatches,
    LocationAlertWindows,
)
from cardsieve.streaming.replay import (
    split_into_batches,
    land_rows,
    replay_files,
    replay_rows,
)
from cardsieve.streaming.transactions import (
    LateTransactions,
    RunningAmountAlerts,
    Screening,
    TransactionIngest,
)


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files as they arrive and return the transactions table.

    The result matches `ingest_transactions` for any batching: keys are deduplicated however late a duplicate arrives.
    """
    job = TransactionIngest(Warehouse.temporary(spark), new_folder(spark, "landing"))
    return replay_files(job, _batch_by_file(Dataset(spark, data_dir).transaction_feed))


def stream_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen incoming transactions against the stored baselines and account holders, and return the alerts.

    Cards can be blocked without waiting for the nightly batch. Baselines are fixed at the job's first run, and a
    redelivered key never raises another alert.
    """
    dataset = Dataset(spark, data_dir)
    job = Screening(
        Warehouse.temporary(spark, dataset.transactions, dataset.accounts),
        new_folder(spark, "landing"),
    )
    return replay_files(job, _batch_by_file(dataset.transaction_feed))


def stream_running_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount alerts raised against running baselines, which are updated with every new debit.

    A transaction's baseline covers its account's stored debits and the new ones that precede it in load order,
    excluding the transaction itself.
    """
    dataset = Dataset(spark, data_dir)
    job = RunningAmountAlerts(
        Warehouse.temporary(spark, dataset.transactions), new_folder(spark, "landing")
    )
    return replay_files(job, _batch_by_file(dataset.transaction_feed))


def stream_late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of on-time transactions and of those that arrived more than a week late.

    Late rows change days that have already been reported, so they are counted separately and copied to their own
    table. Lateness is measured from the latest transaction in all earlier files.
    """
    job = LateTransactions(Warehouse.temporary(spark), new_folder(spark, "landing"))
    return replay_files(job, _batch_by_file(Dataset(spark, data_dir).transaction_feed))


def stream_account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all account holder records, newer files first, and return the accounts table.

    An older file that arrives late never overwrites a newer one, so the result matches `upsert_accounts`.
    `source_file_id` is null for accounts that the feed did not update.
    """
    dataset = Dataset(spark, data_dir)
    job = AccountUpsert(
        Warehouse.temporary(spark, accounts=dataset.accounts),
        new_folder(spark, "landing"),
    )
    return replay_files(job, reversed(_batch_by_file(dataset.account_feed)))


def stream_location_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate out-of-state activity per merchant state over 24-hour windows that slide every six hours.

    A spike in one state shows where cloned cards are being used. Only windows with an alert are returned, and
    late transactions still count toward their windows.
    """
    dataset = Dataset(spark, data_dir)
    job = LocationAlertWindows(
        Warehouse.temporary(spark, accounts=dataset.accounts),
        new_folder(spark, "landing"),
    )
    return replay_rows(job, _batch_by_post_date(dataset.transactions))


def stream_debit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of rapid spending in transactions that arrive in posting order rather than event-time order.

    A burst is at least four debits on one account, each within ten minutes of the previous one. A late debit may
    extend a burst or merge two bursts.
    """
    job = DebitBursts(Warehouse.temporary(spark), new_folder(spark, "landing"))
    return replay_rows(job, _batch_by_post_date(Dataset(spark, data_dir).transactions))


def stream_dispute_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dispute with a flag for whether it matches a transaction in the preceding 60 days.

    Only matched disputes are eligible for chargeback. Either side may arrive first, rows are deduplicated, and an
    unmatched dispute has a null amount and delay.
    """
    dataset = Dataset(spark, data_dir)
    job = DisputeMatches(Warehouse.temporary(spark), new_folder(spark, "landing"))
    batches = zip(
        _batch_by_post_date(dataset.transactions),
        split_into_batches(dataset.disputes, F.col("dispute_id")),
        strict=True,
    )
    for transactions, disputes in batches:
        land_rows(transactions, job.transactions_folder)
        land_rows(disputes, job.disputes_folder)
        job.catch_up()
    return job.result()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of transaction lines per validation result over seven-day sliding windows of arrival time.

    Loads skip invalid lines silently, so a broken upstream export could otherwise go unnoticed for weeks. `verdict`
    is "valid" or the line's first validation error. Duplicate keys do not count as errors here.
    """
    job = FeedHealth(Warehouse.temporary(spark), new_folder(spark, "landing"))
    arrival_day = F.unix_date(F.col("received_at").cast("date"))
    return replay_rows(
        job, split_into_batches(Dataset(spark, data_dir).transaction_feed, arrival_day)
    )


def _batch_by_file(archive: DataFrame) -> list[DataFrame]:
    return split_into_batches(archive, F.col("file_id"))


def _batch_by_post_date(transactions: DataFrame) -> list[DataFrame]:
    return split_into_batches(transactions, F.unix_date("post_date"))
