"""Candidate suppression rules for location alerts, and their impact on fraud detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import upper_without_accents
from cardsieve.functions.transactions import sum_amounts, has_merchant, is_timed
from cardsieve.operators.joins import lookup_join
from cardsieve.rules.disputes import with_fraud_label
from cardsieve.rules.locations import (
    mismatch_grades,
    new_state_alerts,
    stale_home_states,
)
from cardsieve.rules.screening import is_out_of_state, with_holders
from cardsieve.schemas import ACCOUNT_KEY, TRANSACTION_KEY
from cardsieve.sources.scratch import materialize


def remote_merchants(
    transactions: DataFrame, accounts: DataFrame, min_home_states: int = 5
) -> DataFrame:
    """Find merchants where most transactions are location alerts, from at least `min_home_states` home states."""
    out_of_state = F.col("away")
    return (
        with_holders(transactions.where(has_merchant()), accounts)
        .withColumn("away", is_out_of_state())
        .groupBy("merchant_number")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(out_of_state).alias("alert_count"),
            F.count_distinct(
                F.when(out_of_state, upper_without_accents(F.col("home_state")))
            ).alias("home_states"),
        )
        .where(
            (F.col("alert_count") * 2 > F.col("transaction_count"))
            & (F.col("home_states") >= min_home_states)
        )
    )


def suppression_backtest(
    transactions: DataFrame, accounts: DataFrame, disputes: DataFrame, states: DataFrame
) -> DataFrame:
    """Count the location alerts that each suppression rule would remove and the confirmed fraud among them."""
    suppression_rules = {
        "data_error": F.col("grade").isin("bad_home_state", "bad_merchant_state"),
        "neighbor": F.col("grade") == "neighbor",
        "moved": upper_without_accents(F.col("merchant_state"))
        == F.col("likely_state"),
        "familiar_state": is_timed() & F.isnull("is_new_state"),
        "remote_merchant": F.col("is_remote"),
    }
    suppression_rules |= {
        "any": F.greatest(*suppression_rules.values()),
        "all_alerts": F.lit(True),
    }
    matched_rules = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in suppression_rules.items())
        )
    )
    return (
        with_fraud_label(
            _enrich_location_alerts(transactions, accounts, states), disputes
        )
        .select(
            F.explode(matched_rules).alias("ground"), "is_fraud", "transaction_amount"
        )
        .groupBy("ground")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_if("is_fraud").alias("fraud_count"),
            sum_amounts(F.col("is_fraud")).alias("fraud_total"),
        )
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("alert_count"))
    )


def _enrich_location_alerts(
    transactions: DataFrame, accounts: DataFrame, states: DataFrame
) -> DataFrame:
    """Return location alerts with their mismatch grade, likely home state, and new-state and remote-merchant flags."""
    alert_columns = [
        *TRANSACTION_KEY,
        "transaction_datetime",
        "transaction_amount",
        "merchant_number",
        "merchant_state",
    ]
    alerts = materialize(
        with_holders(transactions, accounts)
        .where(is_out_of_state())
        .select(*alert_columns)
    )
    grades = mismatch_grades(alerts, accounts, states).select(*TRANSACTION_KEY, "grade")
    new_state_flags = new_state_alerts(alerts, accounts).select(
        *TRANSACTION_KEY, F.lit(True).alias("is_new_state")
    )
    relocated_accounts = stale_home_states(transactions, accounts, states).select(
        *ACCOUNT_KEY, "likely_state"
    )
    remote_flags = remote_merchants(transactions, accounts).select(
        "merchant_number", F.lit(True).alias("is_remote")
    )
    graded = alerts.join(grades, TRANSACTION_KEY).join(
        new_state_flags, TRANSACTION_KEY, "left"
    )
    return lookup_join(
        lookup_join(graded, relocated_accounts, ACCOUNT_KEY, "left"),
        remote_flags,
        ["merchant_number"],
        "left",
    )
