"""Machine learning jobs over the tables in a data directory. Models are saved to scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsieve.loading.feeds import ACCOUNT_FEED
from cardsieve.models import anomalies, fraud, segments
from cardsieve.models.expected_amounts import predict_expected_amounts
from cardsieve.models.merchant_categories import predict_categories
from cardsieve.models.name_order import repair_name_order
from cardsieve.models.rule_mining import mine_rules
from cardsieve.profiles.merchants import most_frequent_details
from cardsieve.rules.screening import screen
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.scratch import new_folder

DEFAULT_CUTOFF = date(2024, 7, 1)


def fraud_scores(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict a fraud probability for each transaction on or after `cutoff`, training on data known before it.

    Catches fraud that the two fixed rules miss. Features use only the transaction, its holder and the account's
    earlier transactions. The model is saved, reloaded and evaluated on the scored period.
    """
    data = Dataset(spark, data_dir)
    return fraud.score_transactions(
        data.transactions,
        data.accounts,
        data.disputes,
        cutoff,
        new_folder(spark, "fraud-model"),
    )


def alert_triage_scores(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Rank rule alerts on or after `cutoff` so that investigators review the most likely fraud first.

    The model is trained on earlier alerts and on disputes reported before `cutoff`. `review_rank` starts at 1 and
    follows descending score.
    """
    data = Dataset(spark, data_dir)
    model_path = new_folder(spark, "triage-model")
    return fraud.score_alerts(
        data.transactions, data.accounts, data.disputes, cutoff, model_path
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's anomaly score from amount, location, hour and velocity, and flag the top 1%.

    The model is unsupervised and reads no disputes, so it can also detect unreported fraud patterns. Higher scores
    are more anomalous.
    """
    data = Dataset(spark, data_dir)
    return anomalies.score_anomalies(data.transactions, data.accounts)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active accounts into eight segments by spending and alert behaviour.

    Thresholds can then be set per customer segment. The four features are returned unscaled; the scaling parameters
    and centroids are saved.
    """
    data = Dataset(spark, data_dir)
    return segments.cluster_accounts(
        screen(data.transactions, data.accounts), new_folder(spark, "segment-model")
    )


def expected_amount_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the expected amount of each debit on or after `cutoff`, a more precise baseline than the account mean.

    The model combines category, account, merchant and account-merchant effects. It is trained only on positive
    debits before `cutoff`.
    """
    return predict_expected_amounts(
        Dataset(spark, data_dir).transactions, cutoff, new_folder(spark, "amount-model")
    )


def merchant_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each merchant's category from its name to impute missing codes and detect incorrect ones.

    A merchant's own record never influences its prediction, so a `predicted_category` that differs from the
    recorded one is an independent signal.
    """
    return predict_categories(
        most_frequent_details(Dataset(spark, data_dir).transactions),
        new_folder(spark, "category-model"),
    )


def fraud_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets that are frequent in confirmed fraud and have a lift of at least 3.

    Each itemset is a candidate rule. Items are the category, the state, a tiny or large amount, nighttime and the
    two alert flags. An itemset must cover at least five fraudulent transactions and 1% of all fraud.
    """
    data = Dataset(spark, data_dir)
    return mine_rules(
        screen(data.transactions, data.accounts, keep_unknown=True), data.disputes
    )


def holder_name_order_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's latest name with swapped first and last names corrected, for alerts and letters.

    Given names are learned from all other holders and from email addresses. Either part of a name may have
    several words. Single-word names cannot be swapped, so their `swap_probability` is null.
    """
    data = Dataset(spark, data_dir)
    return repair_name_order(
        data.accounts, ACCOUNT_FEED.check(data.account_feed).valid()
    )
