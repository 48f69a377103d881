"""Network analysis jobs over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.networks import duplicates, identities, spending
from cardsieve.rules.screening import flagged_transactions
from cardsieve.sources.dataset import Dataset


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share a social security number, email address, phone number or postal address.

    Synthetic identities reuse real details. Values are normalized for matching and then dropped. Each group is
    identified by its lowest account number, so the result contains no personal data.
    """
    return identities.find_shared_identifiers(Dataset(spark, data_dir).accounts)


def identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings (connected components) of accounts linked by shared identifiers, with each ring's alert count.

    Organised fraud rarely uses one identifier across all its accounts, so paths may have any length and mix
    identifier types. A ring is identified by its lowest account number.
    """
    data = Dataset(spark, data_dir)
    return identities.find_identity_rings(
        data.accounts, flagged_transactions(data.transactions, data.accounts)
    )


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-identifier hops from each account to the nearest account with confirmed fraud.

    Close neighbors of a defrauded account are worth checking first. Accounts with confirmed fraud have 0 `hops`,
    and unreachable accounts are excluded.
    """
    data = Dataset(spark, data_dir)
    return identities.compute_fraud_link_distance(data.accounts, data.disputes)


def duplicate_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with the same birth date and nearly identical names.

    They probably belong to the same person. Names may differ by one character insertion, deletion or substitution,
    as is or with their words reversed; `swapped` indicates that reversing reduced the edit distance.
    """
    return duplicates.find_duplicate_holders(Dataset(spark, data_dir).accounts)


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from accounts with confirmed fraud to each account and merchant over 20 iterations.

    Runs personalized PageRank on the payment graph. Risk scores sum to 1, and high scores indicate merchants and
    accounts that are closely connected to known fraud.
    """
    data = Dataset(spark, data_dir)
    return spending.propagate_risk(data.transactions, data.disputes)


def alert_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 3-core of the alert graph: accounts and merchants that have alerts with at least three other members.

    Incidental alerts are sparsely connected, so pruning them leaves the parties that are repeatedly flagged together.
    The core may be empty.
    """
    data = Dataset(spark, data_dir)
    return spending.find_dense_core(
        flagged_transactions(data.transactions, data.accounts)
    )


def collusion_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flagged accounts and merchants into communities whose alerts are mostly internal.

    Investigators can review each community as a possible organised group. Every member row includes the
    community's size and `cohesion`.
    """
    data = Dataset(spark, data_dir)
    return spending.detect_alert_communities(
        flagged_transactions(data.transactions, data.accounts)
    )


def similar_spending_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose merchant sets have a Jaccard similarity of at least 0.7.

    One party may operate both accounts. Only accounts with at least five distinct merchants are compared. The search
    is exact, so no qualifying pair is missed.
    """
    return spending.find_similar_spending_pairs(Dataset(spark, data_dir).transactions)
