"""Exports for external consumers: alerts with PII masked, and an audit sample."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import post_month
from cardsieve.functions.text import extract_digits, null_unless_matches
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.keys import top_n_per_key
from cardsieve.rules.screening import (
    AMOUNT_RULE,
    LOCATION_RULE,
    ALERT_FLAG_COLUMNS,
    explode_by_rule,
)
from cardsieve.schemas import ACCOUNT_KEY, TRANSACTION_KEY
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import publish


def masked_alerts(screened: DataFrame, accounts: DataFrame, secret: str) -> DataFrame:
    """Return one row per alert, with the account number tokenized using `secret` and contact details masked."""
    email = F.col("email_address")
    masked_contacts = accounts.select(
        *ACCOUNT_KEY,
        F.concat(
            F.lit("***-**-"),
            F.substring(
                null_unless_matches(extract_digits(F.col("ssn")), r"\d{9}"), 6, 4
            ),
        ).alias("ssn_masked"),
        F.when(email.contains("@"), F.lower(F.substring_index(email, "@", -1))).alias(
            "email_domain"
        ),
    )
    # Pass the secret as table data, because a literal would leak into query plans and event logs.
    secret_subquery = screened.sparkSession.createDataFrame(
        pa.table({"secret": [secret]})
    ).scalar()
    token = F.sha2(F.concat_ws(":", secret_subquery, "account_number"), 256)
    return lookup_join(explode_by_rule(screened), masked_contacts, ACCOUNT_KEY).select(
        "rule",
        token.alias("account_token"),
        "tran_number",
        "ssn_masked",
        "email_domain",
        "post_date",
        "transaction_amount",
        "merchant_state",
    )


def export_masked_alerts(
    screened: DataFrame, accounts: DataFrame, secret: str, path: str
) -> DataFrame:
    """Write `masked_alerts` to `path`, partitioned by rule, and read them back."""
    return publish(
        masked_alerts(screened, accounts, secret), path, partition_by=["rule"]
    )


def audit_sample(screened: DataFrame, sample_size: int = 50) -> DataFrame:
    """Return a weighted stratified sample of up to `sample_size` transactions per screening outcome and posting month.

    Rows with the lowest SHA-256 of "account:number" are selected, so an auditor can reproduce the sample.
    """
    amount_alert, location_alert = map(F.col, ALERT_FLAG_COLUMNS)
    outcome = (
        F.when(amount_alert & location_alert, "both")
        .when(amount_alert, AMOUNT_RULE)
        .when(location_alert, LOCATION_RULE)
        .otherwise("none")
    )
    stratum_key = ["outcome", "post_month"]
    population = materialize(
        screened.select(*TRANSACTION_KEY, outcome.alias("outcome"), post_month())
    )
    hashed = population.withColumn(
        "ticket", F.sha2(F.concat_ws(":", *TRANSACTION_KEY), 256)
    )
    sampled = top_n_per_key(hashed, stratum_key, ["ticket"], sample_size, "draw")
    stratum_sizes = population.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return lookup_join(sampled, stratum_sizes, stratum_key, match_nulls=True).select(
        *TRANSACTION_KEY, *stratum_key, "stratum_size", weight.alias("weight")
    )
