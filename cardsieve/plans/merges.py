"""Merge jobs that upsert newer data into stored tables. Readers see the previous version until a merge commits."""

import zlib
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import post_month
from cardsieve.functions.moments import MOMENT_COLUMNS, Factor, as_ratio
from cardsieve.loading.loads import quarantine, exclude_withdrawn_files
from cardsieve.loading.validation import CheckedLines, delivery_label
from cardsieve.operators.joins import (
    lookup_join_one,
    bloom_filter_by_keys,
    split_by_bloom_filter,
    bloom_semi_join,
)
from cardsieve.operators.keys import upsert
from cardsieve.operators.outliers import with_band
from cardsieve.plans.stored_baselines import refresh_baselines
from cardsieve.rules.baselines import DEFAULT_FACTOR
from cardsieve.rules.screening import (
    ALERT_KEY,
    holders,
    explode_by_rule,
    screen,
    with_alert_flags,
)
from cardsieve.schemas import ACCOUNT_KEY, LOAD_ORDER, TRANSACTION_KEY, TRANSACTIONS
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import MonthlyTable, new_label
from cardsieve.sources.warehouse import Warehouse

ALERTS_TABLE = "alerts"
OPEN_ALERTS_TABLE = "open_alerts"

# Label prefix for rewrites that merge corrections.
CORRECTIONS_LABEL_PREFIX = "corrections-"


def merge_accounts(warehouse: Warehouse, checked_lines: CheckedLines) -> DataFrame:
    """Upsert each account's last valid record, unless the existing row came from a higher-numbered file.

    Only the delivered accounts are written. Returns the table with each row's `action`.
    """
    quarantine(
        warehouse, checked_lines.feed, checked_lines.invalid(), checked_lines.label()
    )
    table = warehouse.accounts
    incoming = materialize(checked_lines.last_valid())
    merged = materialize(
        upsert(
            table.rows_of(incoming),
            incoming,
            ACCOUNT_KEY,
            LOAD_ORDER,
            version=["file_id"],
        )
    )
    table.update(merged.drop("action"), new_label())
    return _with_actions(table.read(), merged, ACCOUNT_KEY)


def merge_corrections(warehouse: Warehouse, checked_lines: CheckedLines) -> DataFrame:
    """Upsert the last valid record for each key into the transactions table.

    Only month partitions that gain, lose or change a row are rewritten, and few existing rows are shuffled beyond
    those matching the incoming keys. Returns the table with each row's `post_month` and `action`.
    """
    checked_lines = exclude_withdrawn_files(warehouse, checked_lines)
    checksums = checked_lines.checksums()
    quarantine(
        warehouse,
        checked_lines.feed,
        checked_lines.invalid(),
        delivery_label(checksums),
    )
    table = warehouse.transactions
    incoming = materialize(checked_lines.last_valid())
    existing = materialize(
        bloom_semi_join(table.read_or_empty(), incoming, TRANSACTION_KEY)
    )
    possible_matches, inserts = split_by_bloom_filter(
        incoming, existing, TRANSACTION_KEY
    )
    merged = upsert(existing, possible_matches, TRANSACTION_KEY, LOAD_ORDER)
    upserts = materialize(merged.where("action != 'unchanged'"))
    changes = upserts.unionByName(inserts.withColumn("action", F.lit("inserted")))
    replaced = materialize(existing.join(upserts, TRANSACTION_KEY, "left_semi"))
    replace_rows(
        table, replaced, changes.drop("action"), CORRECTIONS_LABEL_PREFIX + new_label()
    )

    # Every row changed by this merge has the `file_id` of one of the delivered files.
    is_delivered = F.col("file_id").isin(list(checksums)).eqNullSafe(True)
    current = table.read_or_empty().select("*", post_month())
    unchanged = (
        current.where(~is_delivered)
        .drop(*LOAD_ORDER)
        .withColumn("action", F.lit("unchanged"))
    )
    return _with_actions(
        current.where(is_delivered), changes, TRANSACTION_KEY
    ).unionByName(unchanged)


def replace_rows(
    table: MonthlyTable, deletes: DataFrame, inserts: DataFrame, label: str
) -> None:
    """Remove the existing rows in `deletes` and add `inserts` in one rewrite of the affected month partitions.

    Each inserted key must be new or present in `deletes`. Both inputs are read several times. Nearly all retained
    rows are copied by the task that reads them, without a shuffle.
    """
    changes = inserts.withColumn("sign", F.lit(1)).unionByName(
        deletes.withColumn("sign", F.lit(-1))
    )
    months: list[date | None] = [
        row.post_month for row in changes.select(post_month()).distinct().collect()
    ]
    possible_matches, retained = split_by_bloom_filter(
        table.read_months(months), deletes, TRANSACTION_KEY
    )
    to_rebalance = inserts.unionByName(
        possible_matches.join(
            deletes.select(*TRANSACTION_KEY), TRANSACTION_KEY, "left_anti"
        )
    )
    # Unlike repartition, a rebalance spreads a large month over many tasks.
    rebalanced = to_rebalance.select("*", post_month()).hint("rebalance", "post_month")
    table.rewrite(
        months,
        rebalanced.unionByName(retained.select("*", post_month())),
        label,
        changes,
    )


def count_corrected_rows(table: MonthlyTable) -> DataFrame:
    """Return each account's `corrected_count`: the number of rows whose values differ from the table's first write.

    Only rows retracted by a later write can differ, so few others are shuffled.
    """
    first_label, *later_labels = table.labels()
    retracted = table.changes(*later_labels).where("sign < 0")
    row = F.struct(*TRANSACTIONS.names)
    originals = bloom_filter_by_keys(
        table.written(first_label), retracted, TRANSACTION_KEY
    ).select(*TRANSACTION_KEY, row.alias("was"))
    joined = bloom_filter_by_keys(table.read(), retracted, TRANSACTION_KEY).join(
        originals, TRANSACTION_KEY
    )
    change_flags = joined.select(*ACCOUNT_KEY, (F.col("was") != row).alias("differs"))
    all_accounts = change_flags.unionByName(
        table.read().select(*ACCOUNT_KEY), allowMissingColumns=True
    )
    return all_accounts.groupBy(*ACCOUNT_KEY).agg(
        F.count_if("differs").alias("corrected_count")
    )


def refresh_open_alerts(
    warehouse: Warehouse, factor: Factor = DEFAULT_FACTOR
) -> DataFrame:
    """Incrementally refresh the stored baselines and the open alerts table, and return the open alerts.

    Only accounts whose transactions have changed since the last call are rescreened, and only added or removed
    alerts are written. All accounts are screened on the first run and whenever the account holders or `factor`
    have changed.
    """
    transactions = warehouse.transactions
    alerts = warehouse.keyed_table(OPEN_ALERTS_TABLE, ALERT_KEY)
    # A label starts with a hash of the accounts version and factor, and ends with the last write it covers.
    label_prefix = f"{zlib.crc32(repr((warehouse.accounts.labels()[-1:], as_ratio(factor))).encode())}-"
    processed_labels = [
        label.split("-", 2)[2]
        for label in alerts.labels()[-1:]
        if label.startswith(label_prefix)
    ]
    if pending_labels := transactions.labels_since(processed_labels):
        label = f"{label_prefix}{new_label()}-{pending_labels[-1]}"
        transactions_df = transactions.read()
        accounts = warehouse.accounts.read()
        changed_accounts = None
        if processed_labels:
            changed_accounts = materialize(
                transactions.changes(*pending_labels).select(*ACCOUNT_KEY).distinct()
            )
            # The inner join to account holders below drops Bloom filter false positives.
            transactions_df = bloom_filter_by_keys(
                transactions_df, changed_accounts, ACCOUNT_KEY
            )
            accounts = warehouse.accounts.rows_of(changed_accounts)
        moments = refresh_baselines(warehouse, accounts=changed_accounts).select(
            *ACCOUNT_KEY, *MOMENT_COLUMNS
        )
        profiles = holders(accounts).join(
            with_band(moments, factor), ACCOUNT_KEY, "left"
        )
        current_alerts = explode_by_rule(
            with_alert_flags(lookup_join_one(transactions_df, profiles, ACCOUNT_KEY))
        ).select(*ALERT_KEY)
        if processed_labels:
            previous_alerts = alerts.rows_of(changed_accounts).withColumn(
                "holds", F.lit(False)
            )
            alert_counts = previous_alerts.unionByName(
                current_alerts.withColumn("holds", F.lit(True))
            ).groupBy(*ALERT_KEY)
            alert_counts = alert_counts.agg(
                F.count_if("holds").alias("now"),
                F.count_if(~F.col("holds")).alias("before"),
            )
            changes = materialize(alert_counts.where("now = 0 OR before != 1"))
            alerts.update(
                changes.where("now > 0").select(*ALERT_KEY),
                label,
                removed=changes.where("now = 0"),
            )
        else:
            alerts.replace(current_alerts, label)
    return alerts.read()


def rescreen(
    warehouse: Warehouse, label: str, factor: Factor = DEFAULT_FACTOR
) -> DataFrame:
    """Screen the full history and merge the results into the alerts table, once per `label`, such as a date.

    Each alert's `status` is "raised", "kept" or "cleared" relative to the previous run. Alerts are never deleted.
    """
    table = warehouse.snapshot_table(ALERTS_TABLE)
    screened = screen(warehouse.transactions.read(), warehouse.accounts.read(), factor)
    alerts = explode_by_rule(screened).select(
        *ALERT_KEY, F.lit("raised").alias("status"), "transaction_amount"
    )
    if table.exists(before=label):
        previous_alerts = table.read(before=label).withColumnsRenamed(
            {"status": "was", "transaction_amount": "old_amount"}
        )
        status = (
            F.when(F.isnull("status"), "cleared")
            .when(F.col("was") != "cleared", "kept")
            .otherwise("raised")
        )
        alerts = alerts.join(previous_alerts, ALERT_KEY, "full").select(
            *ALERT_KEY,
            status.alias("status"),
            F.coalesce("transaction_amount", "old_amount").alias("transaction_amount"),
        )
    return table.replace(alerts, label)


def _with_actions(table_df: DataFrame, merged: DataFrame, keys: list[str]) -> DataFrame:
    df = table_df.drop(*LOAD_ORDER)
    action = F.coalesce("action", F.lit("unchanged")).alias("action")
    return df.join(merged.select(*keys, "action"), keys, "left").select(
        *df.columns, action
    )
