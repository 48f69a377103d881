"""Ingestion and load audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.loading import audits
from cardsieve.loading.feeds import ACCOUNT_FEED, TRANSACTION_FEED
from cardsieve.loading.loads import append_transactions, load_feed, quarantine
from cardsieve.loading.replay import replay_quarantine
from cardsieve.loading.validation import Feed
from cardsieve.operators.joins import bloom_anti_join
from cardsieve.schemas import LOAD_ORDER, TRANSACTION_KEY
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.feed_files import restored
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import INITIAL_LOAD
from cardsieve.sources.warehouse import Warehouse


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered transaction files into a typed table, deduplicated by key.

    A line must have eight fields that all parse and fit their columns. The first valid line per account and
    transaction number is kept. All other lines are quarantined without failing the load.
    """
    warehouse = Warehouse.temporary(spark)
    load_feed(
        warehouse,
        warehouse.transactions,
        TRANSACTION_FEED,
        restored(Dataset(spark, data_dir).transaction_feed),
    )
    return warehouse.transactions.read().drop(*LOAD_ORDER)


def ingest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered account files into a typed table with one row per account.

    A line must have twelve fields, an integer account number and no string over 255 characters. The first valid
    line per account is kept. Values are stored as received, and empty fields stay empty strings rather than null.
    """
    warehouse = Warehouse.temporary(spark)
    load_feed(
        warehouse,
        warehouse.accounts,
        ACCOUNT_FEED,
        restored(Dataset(spark, data_dir).account_feed),
    )
    return warehouse.accounts.read().drop(*LOAD_ORDER)


def append_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed rows with new keys and return the updated transactions table.

    Senders redeliver records, so existing rows always take precedence and are never overwritten. Appending
    the same feed again is a no-op.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data.transactions)
    append_transactions(
        warehouse, TRANSACTION_FEED.check(data.transaction_feed).materialized()
    )
    return warehouse.transactions.read().drop(*LOAD_ORDER)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay invalid transaction lines from the quarantine with lenient parsing and return each outcome.

    Lines with commas in the descriptor, a dollar sign or an ISO timestamp would otherwise never be screened. The
    `outcome` is "recovered" if the row was appended, "known_key" if its key is a duplicate, and otherwise "invalid".
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data.transactions)
    append_transactions(
        warehouse, TRANSACTION_FEED.check(data.transaction_feed).materialized()
    )
    return replay_quarantine(warehouse)


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined transaction lines with their source position and reject reason.

    The sender can use these to correct and resend records. The reason is "field_count", the first invalid field,
    or "duplicate_key", in that order of precedence. Headers and blank lines are excluded.
    """
    return _build_quarantine(
        TRANSACTION_FEED, Dataset(spark, data_dir).transaction_feed
    )


def account_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source position, reject reason and account number of quarantined account lines, without PII.

    The reason is the first of "field_count", "too_long", "account_number" and "duplicate_key" that applies. The
    account number is null if it cannot be parsed from the line.
    """
    return _build_quarantine(ACCOUNT_FEED, Dataset(spark, data_dir).account_feed)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's lines by outcome, for load sign-off.

    Skipped, invalid, duplicate and loaded lines add up to the file's total. For transaction files, `loaded_amount`
    can be reconciled against the sender's control total.
    """
    data = Dataset(spark, data_dir)
    transactions = audits.reconcile_load(
        TRANSACTION_FEED.check(data.transaction_feed), "transaction_amount"
    )
    return transactions.unionByName(
        audits.reconcile_load(ACCOUNT_FEED.check(data.account_feed))
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field in both feeds for blank, padded, distinct and longest values.

    This surfaces upstream format changes before they cause rejects. Every line with the expected field count is
    included, valid or not. Field positions are zero-based.
    """
    data = Dataset(spark, data_dir)
    transactions = audits.profile_fields(TRANSACTION_FEED, data.transaction_feed)
    return transactions.unionByName(
        audits.profile_fields(ACCOUNT_FEED, data.account_feed)
    )


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed lines that would be dropped as duplicates but differ from the row retained for their key.

    These are often corrections that would otherwise be lost. `held_in` indicates whether the retained row comes
    from the existing table or an earlier line, and `changed_columns` lists the columns that differ after parsing.
    """
    data = Dataset(spark, data_dir)
    return audits.find_redelivery_conflicts(
        data.transactions, TRANSACTION_FEED.check(data.transaction_feed).materialized()
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each transaction file's overlap with each earlier file, to report duplicates to the sender.

    A valid line counts as resent if its key first appeared in an earlier file. A `resent_share` near 1 indicates
    that the whole file was resent.
    """
    return audits.find_resent_files(
        TRANSACTION_FEED.check(Dataset(spark, data_dir).transaction_feed)
    )


def tran_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each account's transaction number sequence, which suggest lost or rejected rows.

    Each row is a contiguous range of missing numbers. Only gaps between an account's minimum and maximum numbers
    are reported.
    """
    return audits.find_tran_number_gaps(Dataset(spark, data_dir).transactions)


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-category drift between the feed's new debit amounts and the history used for baselines.

    Amounts are bucketed into seven bins and compared using the population stability index (PSI). A PSI of 0 means
    no drift; above about 0.25, the category's baselines should be reviewed.
    """
    data = Dataset(spark, data_dir)
    incoming = materialize(TRANSACTION_FEED.check(data.transaction_feed).table_rows())
    return audits.compute_amount_drift(
        data.transactions, bloom_anti_join(incoming, data.transactions, TRANSACTION_KEY)
    )


def _build_quarantine(feed: Feed, archived_lines: DataFrame) -> DataFrame:
    rejected = feed.check(archived_lines).materialized().admit().refused
    return quarantine(
        Warehouse.temporary(archived_lines.sparkSession), feed, rejected, INITIAL_LOAD
    )
