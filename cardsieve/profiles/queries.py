"""Queries that build holder and merchant master data from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.loading.feeds import ACCOUNT_FEED, TRANSACTION_FEED
from cardsieve.profiles import brands, history, holders, merchants
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import publish


def standardize_account_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each holder's state, ZIP code, birth date, email and phone.

    These are loaded as raw strings, which are unsuitable for mailings and record matching. Values that cannot be
    standardized become null, and `bad_fields` counts those that were not blank.
    """
    dataset = Dataset(spark, data_dir)
    return holders.standardize_details(dataset.accounts, dataset.states)


def account_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history of each account's home state.

    This supports point-in-time screening of old transactions. The first period comes from the stored row, and a new
    one starts whenever a feed line changes the state. Periods have no gaps or overlaps.
    """
    dataset = Dataset(spark, data_dir)
    periods = history.state_history(
        dataset.accounts, ACCOUNT_FEED.check(dataset.account_feed).valid()
    )
    return publish(periods, new_folder(spark, "state-history"))


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record per merchant.

    A merchant's name, state and category vary across transactions, so the most frequent value of each is used.
    Each record also has transaction and account counts and the first and last transaction times.
    """
    return merchants.merchant_directory(Dataset(spark, data_dir).transactions)


def merchant_brand_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merchant number to a brand, using stored names and feed descriptors.

    A stored name is often a processor prefix, truncated word or variant, which splits a business's alerts across names.
    Merchants with the same normalized name and category share a `brand_id`.
    """
    dataset = Dataset(spark, data_dir)
    return brands.resolve_brands(
        dataset.transactions,
        TRANSACTION_FEED.check(dataset.transaction_feed).valid_fields(),
    )
