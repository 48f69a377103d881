"""The nightly job: append the delivered files and screen only the new transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.moments import MOMENT_COLUMNS, Factor, aggregate_moments
from cardsieve.functions.transactions import cents, is_debit
from cardsieve.loading.loads import append_transactions
from cardsieve.loading.validation import CheckedLines
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.outliers import with_band
from cardsieve.plans.stored_baselines import refresh_baselines
from cardsieve.rules.baselines import DEFAULT_FACTOR
from cardsieve.rules.screening import (
    ALERT_KEY,
    explode_by_rule,
    with_holders,
    with_alert_flags,
)
from cardsieve.schemas import ACCOUNT_KEY
from cardsieve.sources.tables import INITIAL_LOAD
from cardsieve.sources.warehouse import Warehouse

ALERTS_TABLE = "delivery_alerts"

# Label prefix for compactions. Rows appended before a compaction are treated as history.
COMPACTION_LABEL_PREFIX = "compaction-"


def screen_deliveries(
    warehouse: Warehouse, checked_lines: CheckedLines, factor: Factor = DEFAULT_FACTOR
) -> DataFrame:
    """Append and screen the new transactions from any number of files, and return the updated alerts table."""
    append_transactions(warehouse, checked_lines)
    screen_appended(warehouse, factor)
    return warehouse.append_table(ALERTS_TABLE).read()


def screen_appended(warehouse: Warehouse, factor: Factor = DEFAULT_FACTOR) -> None:
    """Screen the transactions appended by any job since the last run.

    Alerts are written under the label of the last append they cover, which acts as a checkpoint. No transaction
    is screened twice, and the next run picks up any that an interrupted run missed.
    """
    transactions = warehouse.transactions
    alerts = warehouse.append_table(ALERTS_TABLE)
    if pending_labels := list_unscreened_appends(warehouse):
        new_transactions = transactions.written(*pending_labels)
        baselines = refresh_baselines(warehouse, before=pending_labels[0])
        alerts.append(
            screen_per_file(
                new_transactions, baselines, warehouse.accounts.read(), factor
            ),
            pending_labels[-1],
        )


def list_unscreened_appends(warehouse: Warehouse) -> list[str]:
    """Return the labels of the appends that `screen_appended` has not yet processed."""
    transactions = warehouse.transactions
    screened_labels = warehouse.append_table(ALERTS_TABLE).labels()
    compaction_labels = [
        label
        for label in transactions.labels()
        if label.startswith(COMPACTION_LABEL_PREFIX)
    ]
    return transactions.appends(
        transactions.labels_since([INITIAL_LOAD, *compaction_labels, *screened_labels])
    )


def screen_per_file(
    new_transactions: DataFrame,
    baselines: DataFrame,
    accounts: DataFrame,
    factor: Factor,
) -> DataFrame:
    """Screen each new transaction against `baselines` plus the debits in its own file and all earlier files."""
    file_moments = new_transactions.groupBy(*ACCOUNT_KEY, "file_id").agg(
        *aggregate_moments(F.when(is_debit(), cents()))
    )
    affected_accounts = new_transactions.select(*ACCOUNT_KEY).distinct()
    baseline_moments = baselines.select(*ACCOUNT_KEY, *MOMENT_COLUMNS).join(
        affected_accounts, ACCOUNT_KEY, "left_semi"
    )
    # Each account's window has one row per file, regardless of volume. The baseline has a null `file_id` and sorts first.
    cumulative_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(
        F.asc_nulls_first("file_id")
    )
    running_moments = file_moments.unionByName(
        baseline_moments, allowMissingColumns=True
    ).withColumns(
        {name: F.sum(name).over(cumulative_window) for name in MOMENT_COLUMNS}
    )
    profiles = with_holders(with_band(running_moments, factor), accounts)
    screened = with_alert_flags(
        lookup_join(new_transactions, profiles, [*ACCOUNT_KEY, "file_id"])
    )
    return explode_by_rule(screened).select(
        *ALERT_KEY, "file_id", "transaction_amount", "merchant_state"
    )
