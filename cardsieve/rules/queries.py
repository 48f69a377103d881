"""Entry points that run the screening rules on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.moments import Factor
from cardsieve.loading.feeds import ACCOUNT_FEED, TRANSACTION_FEED
from cardsieve.profiles.history import find_contact_changes, state_history
from cardsieve.rules import (
    amounts,
    baselines,
    behaviour,
    locations,
    merchants,
    screening,
    shifts,
)
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import publish


def amount_outliers(
    spark: SparkSession,
    data_dir: str,
    factor: Factor = baselines.DEFAULT_FACTOR,
    report_path: str | None = None,
) -> DataFrame:
    """Run the amount rule: report transactions over `factor` standard deviations from their account's mean debit.

    The baseline is the mean and population standard deviation of all the account's debits, but transactions of
    every type are tested. An amount exactly on the bound is not flagged. Unknown accounts and those without debits
    produce no alerts. The report overwrites `report_path` if given, and is otherwise written to scratch space.
    """
    data = Dataset(spark, data_dir)
    alerts = screening.amount_outliers(data.transactions, data.accounts, factor)
    return screening.write_alert_report(
        alerts, screening.AMOUNT_RULE, report_path or new_folder(spark, "report")
    )


def location_mismatches(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """The location rule: transactions outside the holder's home state, with a report.

    Case and accents are ignored, white space is not. A null home state or an unknown account gives no alert, but an
    empty home state does. The report replaces the one at `report_path`, or else goes to scratch space.
    """
    data = Dataset(spark, data_dir)
    alerts = screening.location_mismatches(data.transactions, data.accounts)
    return screening.write_alert_report(
        alerts, screening.LOCATION_RULE, report_path or new_folder(spark, "report")
    )


def location_mismatch_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location rule's alerts with the merchant's state and the amount at risk.

    The rows are those of `location_mismatches`, in the columns of an amount alert so that both can share one
    layout. `Merchant` therefore holds the merchant's state, not its name.
    """
    data = Dataset(spark, data_dir)
    return screening.location_mismatch_amounts(data.transactions, data.accounts)


def account_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the per-account baseline statistics used by the amount rule.

    Every account with a debit has a row, including unknown accounts. The population standard deviation is used,
    and is exactly 0 if all debits are equal.
    """
    return publish(
        baselines.account_baseline(Dataset(spark, data_dir).transactions),
        new_folder(spark, "baselines"),
    )


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's baseline after up to five iterations of sigma clipping.

    One past fraud can widen a band enough to mask the next. Each iteration drops debits more than two standard
    deviations from the mean of the remaining debits; `rounds` counts the iterations that dropped any.
    """
    return baselines.clipped_baseline(Dataset(spark, data_dir).transactions)


def spending_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with a sustained increase or decrease in debit amounts, and the change point.

    Their baselines mix two spending patterns and should be reset at the change point, which may also indicate a new
    user of the card. The false positive rate is at most about 1%.
    """
    return shifts.spending_shifts(Dataset(spark, data_dir).transactions)


def amount_outliers_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount outliers against the account's trailing 90-day baseline.

    A trailing baseline adapts to spending changes and avoids lookahead bias. It requires at least five debits, and
    excludes those with the same timestamp as the tested transaction. Transactions without a timestamp are ignored.
    """
    return amounts.trailing_outliers(Dataset(spark, data_dir).transactions)


def amount_outliers_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits that are outliers relative to the account's other debits.

    With a short history, a large charge can inflate its own baseline enough to go undetected. A leave-one-out
    baseline prevents that. At least two other debits are required.
    """
    return amounts.leave_one_out_outliers(Dataset(spark, data_dir).transactions)


def amount_outliers_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts more than five median absolute deviations from the account's median debit.

    Unlike the mean and standard deviation, these exact medians are robust to a few extreme charges. Transactions
    of every type are tested, and no minimum history is required.
    """
    return amounts.robust_outliers(Dataset(spark, data_dir).transactions)


def amount_outliers_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits that are outliers for their merchant category, on accounts with a short history.

    The amount rule cannot flag any debit on an account with five debits or fewer. These are tested against all debits
    in the same category instead, with null treated as a separate category.
    """
    return amounts.peer_outliers(Dataset(spark, data_dir).transactions)


def location_mismatches_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed transactions outside the home state in effect at the time of the transaction.

    Using the current home state would flag everything that a cardholder bought before moving. Late-arriving records
    are evaluated by event time, not arrival time.
    """
    data = Dataset(spark, data_dir)
    history = state_history(
        data.accounts, ACCOUNT_FEED.check(data.account_feed).valid()
    )
    return locations.mismatches_as_of(
        TRANSACTION_FEED.check(data.transaction_feed).table_rows(), history
    )


def location_mismatches_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location alerts for accounts that are unknown or have no home state.

    The location rule skips these accounts. Here the home state is inferred as the valid state with over half of the
    account's transactions. The account must have at least five transactions.
    """
    data = Dataset(spark, data_dir)
    return locations.mismatches_with_inferred_home(
        data.transactions, data.accounts, data.states
    )


def new_state_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location alerts for an account's first transaction in a state in 90 days.

    Commuters and regular visitors trigger the same location alert repeatedly. Here only the first visit alerts,
    with `last_visit_at` set if there was an older one. State matching ignores case and accents.
    """
    data = Dataset(spark, data_dir)
    return locations.new_state_alerts(data.transactions, data.accounts)


def location_mismatch_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify location alerts as data errors, neighboring-state use or distant use.

    This lets investigators filter out noise. `grade` is the first match among "bad_home_state",
    "bad_merchant_state", "neighbor" and "distant".
    """
    data = Dataset(spark, data_dir)
    return locations.mismatch_grades(data.transactions, data.accounts, data.states)


def stale_home_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cardholders who appear to have moved, so that nearly all their purchases trigger alerts.

    An account qualifies if it has at least ten transactions in its last 60 days of activity, over 75% of them
    in one valid state other than its home state. That state is returned as `likely_state`.
    """
    data = Dataset(spark, data_dir)
    return locations.stale_home_states(data.transactions, data.accounts, data.states)


def rapid_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive debits within an hour in non-adjacent states.

    Impossible travel suggests a cloned card. Debits without a timestamp or a valid state are filtered out before
    consecutive debits are compared.
    """
    data = Dataset(spark, data_dir)
    return locations.rapid_state_changes(data.transactions, data.states)


def out_of_state_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive location alerts into trips, so that each trip is reviewed once.

    A trip has at least two transactions and ends only with a home-state transaction. There is no inactivity timeout.
    """
    data = Dataset(spark, data_dir)
    return locations.out_of_state_trips(data.transactions, data.accounts)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: the same amount at the same merchant within two minutes.

    The primary key does not catch them because their transaction numbers differ. Each row references the preceding
    debit, so three identical charges produce two rows.
    """
    return behaviour.duplicate_charges(Dataset(spark, data_dir).transactions)


def split_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually large purchases that evade the amount rule by being split into smaller charges.

    Debits are summed by account, merchant and calendar day. A group is reported if its total is above the
    account's band but its largest debit is not.
    """
    return behaviour.split_purchases(Dataset(spark, data_dir).transactions)


def unbacked_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deposits from a merchant that exceed the account's spending there, a sign of refund fraud.

    Each deposit is compared with the running totals for that account and merchant in time order. `regular_payer` marks
    deposits that are income rather than refunds: the merchant pays out more often than it sells, and has done so in at
    least three months. The remaining deposits should be investigated.
    """
    return behaviour.unbacked_refunds(Dataset(spark, data_dir).transactions)


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag debits when an account has five or more debits in a trailing one-hour window.

    Stolen cards are drained quickly, often in ordinary amounts. The window ends at the debit and includes all others
    with the same timestamp, but excludes any exactly 60 minutes earlier.
    """
    return behaviour.velocity_alerts(Dataset(spark, data_dir).transactions)


def card_testing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large debits that follow three small test charges within an hour.

    Fraudsters test a card with debits of up to 2.00 before charging 100.00 or more. Test charges at any merchant
    count, except those with the same timestamp as the large debit.
    """
    return behaviour.card_testing_alerts(Dataset(spark, data_dir).transactions)


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reactivated after 90 days of inactivity, with their first-day spending.

    Dormant cards go unmonitored, which makes them a target for fraud. A transaction of any type reactivates the
    account, and debits over the following 24 hours are summed.
    """
    return behaviour.dormant_reactivations(Dataset(spark, data_dir).transactions)


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly recurring charges and the alerts they trigger, as candidates for suppression.

    A recurring charge has the same amount and merchant on at least three dates, each 27 to 33 days after the previous
    one. `flagged_count` is the number of its debits flagged by either rule.
    """
    data = Dataset(spark, data_dir)
    return behaviour.recurring_charges(data.transactions, data.accounts)


def takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually large debits in the week after an account's email address or phone number changed.

    An account takeover starts with redirecting notifications. Feed debits are tested against the upper bound of the
    stored baseline only, and `changed_at` is the time of the latest contact change.
    """
    data = Dataset(spark, data_dir)
    changes = find_contact_changes(
        data.accounts, ACCOUNT_FEED.check(data.account_feed).valid()
    )
    feed_transactions = TRANSACTION_FEED.check(data.transaction_feed).table_rows()
    return behaviour.takeover_alerts(data.transactions, feed_transactions, changes)


def merchant_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes in a merchant's daily debit count relative to its previous four weeks.

    A spike can mean that stolen cards are being run through a terminal. The count must be at least ten and more than
    two standard deviations above the mean of the previous 28 days, including days with no debits.
    """
    return merchants.volume_spikes(Dataset(spark, data_dir).transactions)


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where several fraud victims shopped in the 30 days before their first fraud.

    These are the likely points of compromise. At least three victims are required. `victim_share` normalizes by
    customer count, since large merchants have victims among their customers by chance.
    """
    data = Dataset(spark, data_dir)
    return merchants.common_points_of_purchase(data.transactions, data.disputes)


def cards_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards to reissue because they were used at a common point of purchase during its exposure window.

    A merchant qualifies only if its victim rate is significantly above the base rate across all merchants, after
    correcting for the number of merchants tested. Accounts that have already had fraud are excluded.
    """
    data = Dataset(spark, data_dir)
    return merchants.cards_at_risk(data.transactions, data.disputes)


def merchant_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months in which at least three of a merchant's debits, and at least 2% of them, were confirmed fraud.

    A single flagged month may be due to chance. `months_in_a_row` identifies merchants to escalate to their bank.
    """
    data = Dataset(spark, data_dir)
    return merchants.fraud_watchlist(data.transactions, data.disputes)
