"""Queries that build worklists, summaries and exports from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.review import (
    effectiveness,
    exports,
    summaries,
    suppressions,
    timeliness,
    worklists,
)
from cardsieve.rules.screening import flagged_transactions, screen
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import publish

# Placeholder for trying out the export. Tokens generated with it are not secure.
EXAMPLE_SECRET = "example-secret"


def combined_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged transactions with the rules that fired and the z-score of the amount.

    A transaction appears once even if both rules flag it. `deviations` is negative below the mean, and null if
    there is no amount alert or the variance is zero.
    """
    data = Dataset(spark, data_dir)
    return worklists.combined_alerts(
        flagged_transactions(data.transactions, data.accounts)
    )


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts into cases and publish them, so an investigator handles one incident instead of many alerts.

    A gap of more than 72 hours between an account's alerts starts a new case. Cases are numbered from 1, and
    alerts without a timestamp form case 0.
    """
    data = Dataset(spark, data_dir)
    cases = worklists.alert_cases(
        flagged_transactions(data.transactions, data.accounts)
    )
    return publish(cases, new_folder(spark, "cases"))


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-priority flagged transactions for each posting day.

    Review capacity is limited. Transactions flagged by both rules rank first, then larger amounts, with ties broken
    by transaction key. Rows with a null post date are ranked as a separate group.
    """
    data = Dataset(spark, data_dir)
    return worklists.daily_queue(flagged_transactions(data.transactions, data.accounts))


def account_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's activity, alerts and confirmed fraud in one row.

    Customer service uses this when a cardholder calls. Inactive accounts appear with zeros, and a fraudulent
    transaction is counted once even if it has multiple disputes.
    """
    data = Dataset(spark, data_dir)
    return summaries.account_risk_summary(
        screen(data.transactions, data.accounts), data.accounts, data.disputes
    )


def merchant_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by the share of their transactions that are flagged.

    A high rate suggests a fraudulent merchant or bad location data. Only transactions of known accounts are
    included. Ties are broken by higher flagged count, then by lower merchant number.
    """
    data = Dataset(spark, data_dir)
    return summaries.merchant_alert_rates(screen(data.transactions, data.accounts))


def alert_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and alerts by posting month, home state and merchant category, with all subtotals.

    Used for management reports. Rolled-up dimensions are null, and the `rolled_up` bitmask distinguishes them from
    nulls in the data: 4 for month, 2 for state and 1 for category.
    """
    data = Dataset(spark, data_dir)
    return summaries.alert_cube(screen(data.transactions, data.accounts))


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's monthly precision and recall against confirmed fraud.

    There are rows for each rule, for either and for both. Fraud on unknown accounts counts as missed, and a ratio
    is null when its denominator is 0.
    """
    data = Dataset(spark, data_dir)
    return effectiveness.rule_effectiveness(
        screen(data.transactions, data.accounts, keep_unknown=True), data.disputes
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount rule's alert volume and detected fraud for factors from 1 to 4.

    Use this to assess the trade-off of a stricter or looser factor before changing it. Every factor has a row,
    even if it produces no alerts.
    """
    data = Dataset(spark, data_dir)
    return effectiveness.threshold_sweep(
        data.transactions, data.accounts, data.disputes
    )


def remote_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely card-not-present merchants, whose state is a poor indicator of the card's location.

    Over half of their transactions are location alerts, raised by cardholders from at least five home states.
    """
    data = Dataset(spark, data_dir)
    return suppressions.remote_merchants(data.transactions, data.accounts)


def suppression_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the location alerts each suppression rule would have removed and the fraud that would have been missed.

    The rules cover data errors, neighboring states, relocations, states used in the last 90 days and remote
    merchants. "any" combines them. A rule is worth adopting if its fraud rate is far below that of "all_alerts".
    """
    data = Dataset(spark, data_dir)
    return suppressions.suppression_backtest(
        data.transactions, data.accounts, data.disputes, data.states
    )


def fraud_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when fraud was first detected on each affected account and how much blocking then would have saved.

    Only an alert on a confirmed fraudulent transaction counts as a detection, so `first_alert_at` is null if the
    rules missed all of the account's fraud.
    """
    data = Dataset(spark, data_dir)
    return timeliness.detection_delay(
        screen(data.transactions, data.accounts, keep_unknown=True), data.disputes
    )


def dispute_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's fraud reporting lag in weeks, to show when its labels become reliable.

    `known_share` is the fraction of the month's currently known fraud that had been reported after
    `weeks_to_report` whole weeks.
    """
    data = Dataset(spark, data_dir)
    return timeliness.dispute_maturity(data.transactions, data.disputes)


def screening_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that the amount or location rule silently skips.

    These accounts can be at risk without raising alerts. The reasons are "unknown_account", "no_home_state",
    "no_debits" and "short_history" (five debits or fewer). Each row includes the account's total volume.
    """
    data = Dataset(spark, data_dir)
    return effectiveness.find_coverage_gaps(data.transactions, data.accounts)


def masked_alert_export(
    spark: SparkSession, data_dir: str, secret: str = EXAMPLE_SECRET
) -> DataFrame:
    """Export and return alerts with tokenized account numbers and masked contact details.

    The export is for external parties. Each token is the SHA-256 of `secret`, a colon and the account number, so
    alerts can still be grouped by account. Only the SSN's last four digits and the email domain are retained.
    """
    data = Dataset(spark, data_dir)
    screened = screen(data.transactions, data.accounts)
    return exports.export_masked_alerts(
        screened, data.accounts, secret, new_folder(spark, "export")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of flagged and unflagged transactions, with weights.

    Auditors need to see what the rules passed as well as what they flagged. Up to 50 rows are sampled per outcome
    and posting month, and the weights sum to the total transaction count.
    """
    data = Dataset(spark, data_dir)
    return exports.audit_sample(
        screen(data.transactions, data.accounts, keep_unknown=True)
    )
