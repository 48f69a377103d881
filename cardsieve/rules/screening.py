"""The two core screening rules.

The amount rule flags a transaction of any type that is strictly more than `factor` population standard
deviations above or below the mean of its account's debits. No minimum history is required. The location rule
flags a transaction whose merchant state differs from the cardholder's home state. Both skip unknown accounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.moments import Factor
from cardsieve.functions.text import states_differ
from cardsieve.operators.joins import lookup_join, lookup_join_one
from cardsieve.rules.baselines import DEFAULT_FACTOR, account_bands, outside_band
from cardsieve.schemas import ACCOUNT_KEY, TRANSACTION_KEY
from cardsieve.sources.reports import write_report
from cardsieve.sources.scratch import materialize

AMOUNT_RULE = "amount"
LOCATION_RULE = "location"
ALERT_FLAG_COLUMNS = ["amount_alert", "location_alert"]
ALERT_KEY = ["rule", *TRANSACTION_KEY]

# Column headers for each rule's report.
REPORT_TITLES = {
    AMOUNT_RULE: (
        "Name",
        "Account Number",
        "Transaction Number",
        "Merchant",
        "Transaction Amount",
    ),
    LOCATION_RULE: (
        "Name",
        "Account Number",
        "Transaction Number",
        "Expected Transaction Location",
        "Actual Transaction Location",
    ),
}


def holders(accounts: DataFrame) -> DataFrame:
    """Select the only account columns that the rules may read: the key, `name` and `home_state`."""
    return accounts.select(*ACCOUNT_KEY, "name", F.col("state").alias("home_state"))


def with_holders(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join transactions to their cardholder details, dropping unknown accounts."""
    return lookup_join_one(transactions, holders(accounts), ACCOUNT_KEY)


def with_baselines(
    transactions: DataFrame, factor: Factor = DEFAULT_FACTOR
) -> DataFrame:
    """Join transactions to their account's moments and band, dropping accounts without debits."""
    return lookup_join(transactions, account_bands(transactions, factor), ACCOUNT_KEY)


def is_out_of_state() -> Column:
    """The location rule for a row that has its holder; null if the home state is null."""
    return states_differ(F.col("merchant_state"), F.col("home_state"))


def select_alert_columns(flagged: DataFrame, **details: str) -> DataFrame:
    """Select the cardholder name, transaction key and `details` columns, aliased to their output names."""
    column_map = {
        "Name": "name",
        "AccountNumber": "account_number",
        "TransactionNumber": "tran_number",
        **details,
    }
    return flagged.select(
        *(F.col(column).alias(name) for name, column in column_map.items())
    )


def amount_outliers(
    transactions: DataFrame, accounts: DataFrame, factor: Factor = DEFAULT_FACTOR
) -> DataFrame:
    """Return amount alerts. Only flagged transactions are joined to accounts."""
    flagged = with_holders(
        with_baselines(transactions, factor).where(outside_band()), accounts
    )
    return select_alert_columns(
        flagged, Merchant="merchant_name", TransactionAmount="transaction_amount"
    )


def location_mismatches(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """The alerts of the location rule, with both states spelled as stored."""
    flagged = with_holders(transactions, accounts).where(is_out_of_state())
    return select_alert_columns(
        flagged, ExpectedState="home_state", ActualState="merchant_state"
    )


def location_mismatch_amounts(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """The alerts of the location rule with the amount at risk. `Merchant` holds the merchant's state."""
    flagged = with_holders(transactions, accounts).where(is_out_of_state())
    return select_alert_columns(
        flagged, Merchant="merchant_state", TransactionAmount="transaction_amount"
    )


def write_alert_report(alerts: DataFrame, rule: str, path: str) -> DataFrame:
    """Overwrite the report at `path` with the rule's headers and its alerts sorted by key, and return the alerts."""
    # Sorting scans its input twice, once for sampling, so materialize first to avoid recomputing the rule.
    materialized = materialize(alerts)
    write_report(
        materialized.orderBy("AccountNumber", "TransactionNumber"),
        path,
        REPORT_TITLES[rule],
    )
    return materialized


def screening_profiles(
    history: DataFrame, accounts: DataFrame, factor: Factor = DEFAULT_FACTOR
) -> DataFrame:
    """Build one row per known account with the inputs for both rules, so that transactions are joined only once."""
    return holders(accounts).join(account_bands(history, factor), ACCOUNT_KEY, "left")


def with_alert_flags(df: DataFrame) -> DataFrame:
    """Add non-null `amount_alert` and `location_alert` flags to transactions with cardholder and band columns."""
    conditions = {"amount_alert": outside_band(), "location_alert": is_out_of_state()}
    return df.withColumns(
        {
            name: F.coalesce(condition, F.lit(False))
            for name, condition in conditions.items()
        }
    )


def screen(
    transactions: DataFrame,
    accounts: DataFrame,
    factor: Factor = DEFAULT_FACTOR,
    *,
    keep_unknown: bool = False,
) -> DataFrame:
    """Add account profiles and alert flags to transactions, dropping unknown accounts unless `keep_unknown` is set."""
    profiles = screening_profiles(transactions, accounts, factor)
    return with_alert_flags(
        lookup_join_one(
            transactions, profiles, ACCOUNT_KEY, "left" if keep_unknown else "inner"
        )
    )


def is_flagged() -> Column:
    """Return a predicate matching screened transactions flagged by either rule."""
    return F.col("amount_alert") | F.col("location_alert")


def alert_counts() -> list[Column]:
    """Return the `amount_alerts` and `location_alerts` aggregates, which count flagged transactions per rule."""
    return [
        F.count_if(flag_column).alias(f"{flag_column}s")
        for flag_column in ALERT_FLAG_COLUMNS
    ]


def flagged_transactions(
    transactions: DataFrame, accounts: DataFrame, factor: Factor = DEFAULT_FACTOR
) -> DataFrame:
    """Return one row per screened transaction flagged by either rule."""
    return screen(transactions, accounts, factor).where(is_flagged())


def explode_by_rule(screened: DataFrame) -> DataFrame:
    """Explode screened transactions into one row per alert, with the rule name in `rule`."""
    fired_rules = F.array(
        F.when(F.col("amount_alert"), AMOUNT_RULE),
        F.when(F.col("location_alert"), LOCATION_RULE),
    )
    return (
        screened.where(is_flagged())
        .withColumn("rule", F.explode(fired_rules))
        .where(F.isnotnull("rule"))
    )
