"""Link accounts by shared social security number, email address, phone number or postal address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import extract_digits
from cardsieve.operators.graphs import connected_components, hops_from_sources
from cardsieve.operators.joins import lookup_join
from cardsieve.rules.disputes import fraud_accounts
from cardsieve.schemas import ACCOUNT_KEY
from cardsieve.sources.scratch import materialize


def extract_identifiers(accounts: DataFrame) -> DataFrame:
    """Return one row per account and identifier, with its `kind` and normalized `value`."""
    street, unit, zip_code = (
        F.replace(F.lower(F.coalesce(part, F.lit(""))), F.lit(" "))
        for part in ("street_address", "unit", "zip")
    )
    values = {
        "ssn": extract_digits(F.col("ssn")),
        "mobile": extract_digits(F.col("mobile_number")),
        "email": F.trim(F.lower("email_address")),
        "address": F.when(street != "", F.concat_ws(" ", street, unit, zip_code)),
    }
    by_kind = F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))
    return accounts.select(
        *ACCOUNT_KEY, F.explode(by_kind).alias("kind", "value")
    ).where(F.col("value") != "")


def find_shared_identifiers(accounts: DataFrame) -> DataFrame:
    """Return each account's shared identifiers as `kind`, `group_id` (lowest account number) and `group_size` only."""
    identifiers = extract_identifiers(accounts)
    groups = identifiers.groupBy("kind", "value").agg(
        F.min("account_number").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        identifiers, groups.where(F.col("group_size") > 1), ["kind", "value"]
    ).drop("value")


def find_identity_rings(accounts: DataFrame, flagged: DataFrame) -> DataFrame:
    """Group accounts connected by shared identifiers into rings, with ring size and `flagged` transaction count."""
    members = connected_components(_build_identifier_links(accounts)).toDF(
        "account_number", "ring_id"
    )
    rings = (
        members.join(flagged.groupBy(*ACCOUNT_KEY).count(), ACCOUNT_KEY, "left")
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("ring_size"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("ring_flagged"),
        )
    )
    return lookup_join(members, rings, ["ring_id"])


def compute_fraud_link_distance(accounts: DataFrame, disputes: DataFrame) -> DataFrame:
    """Count the shared-identifier hops from each account to the nearest account with confirmed fraud."""
    sources = accounts.join(fraud_accounts(disputes), ACCOUNT_KEY).select(
        F.col("account_number").alias("node")
    )
    return hops_from_sources(_build_identifier_links(accounts), sources).toDF(
        "account_number", "hops", "nearest_source"
    )


def _build_identifier_links(accounts: DataFrame) -> DataFrame:
    group = F.concat_ws(":", "kind", "group_id")
    return materialize(
        find_shared_identifiers(accounts).select(
            F.col("account_number").alias("node"), group.alias("group")
        )
    )
