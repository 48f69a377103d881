"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.loading.feeds import TRANSACTION_FEED
from cardsieve.rules.screening import is_out_of_state, with_holders
from cardsieve.schemas import TRANSACTION_KEY
from cardsieve.sketches import estimates
from cardsieve.sketches.key_filter import build_bloom_filter, probe_bloom_filter
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import publish


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of debits per category, as a basis for spending limits.

    Each quantile is an observed amount with a rank error of at most 0.02% of the category's debits.
    """
    return estimates.amount_quantiles(Dataset(spark, data_dir).transactions)


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per merchant, by month and overall, from persisted monthly sketches.

    After a breach, the sketches for any range of months can be merged to estimate the exposure without rescanning
    transactions. The standard error is about 1%.
    """
    sketches = estimates.monthly_reach_sketches(Dataset(spark, data_dir).transactions)
    monthly = publish(sketches, new_folder(spark, "reach"))
    return estimates.estimate_reach(
        monthly.unionByName(estimates.merge_reach_sketches(monthly, "all"))
    )


def approx_heavy_alert_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merchant names that account for at least 0.5% of location alerts.

    These are often online shops that bill from one state, which makes them candidates for an exemption. The sketch
    has a fixed size, and the error of each estimate is at most 0.1% of all alerts.
    """
    data = Dataset(spark, data_dir)
    return estimates.find_heavy_hitter_merchants(
        with_holders(data.transactions, data.accounts).where(is_out_of_state())
    )


def approx_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each incoming transaction key that may already be stored, using a persisted Bloom filter.

    There are no false negatives, and the false positive rate is about 0.1%. Only flagged rows need a lookup in the
    transaction history.
    """
    data = Dataset(spark, data_dir)
    bloom_filter = publish(
        build_bloom_filter(data.transactions, TRANSACTION_KEY),
        new_folder(spark, "key-filter"),
    )
    incoming_keys = (
        TRANSACTION_FEED.check(data.transaction_feed)
        .valid()
        .select(*TRANSACTION_KEY)
        .distinct()
    )
    return probe_bloom_filter(incoming_keys, TRANSACTION_KEY, bloom_filter)
