"""Streaming jobs over raw transaction files. A file must not arrive after a higher-numbered one has been loaded.

All jobs write to the warehouse's transactions table, so only one can run per warehouse at a time.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.moments import MOMENT_COLUMNS, Factor, Moments, moment_terms
from cardsieve.functions.transactions import sum_amounts, cents, is_debit
from cardsieve.loading.feeds import TRANSACTION_FEED
from cardsieve.loading.loads import append_delivery
from cardsieve.loading.validation import CheckedLines
from cardsieve.operators.joins import lookup_join, bloom_filter_by_keys
from cardsieve.operators.keys import merge_aggregates
from cardsieve.operators.ordered import OrderedGroups, running_sum
from cardsieve.plans.stored_baselines import refresh_baselines
from cardsieve.rules.baselines import (
    DEFAULT_FACTOR,
    account_bands,
    outliers_with_baseline,
)
from cardsieve.rules.screening import (
    ALERT_KEY,
    holders,
    explode_by_rule,
    with_alert_flags,
)
from cardsieve.schemas import ACCOUNT_KEY, LOAD_ORDER, TRANSACTION_KEY
from cardsieve.sources.scratch import materialize
from cardsieve.streaming.job import FeedStream


@dataclass
class TransactionIngest(FeedStream):
    """Appends each key's first valid line to the transactions table and quarantines all other lines."""

    name = "ingest"
    feed = TRANSACTION_FEED

    def process_lines(self, checked: CheckedLines, label: str) -> None:
        self.process_added(
            append_delivery(
                self.warehouse, self.warehouse.transactions, checked, label
            ),
            label,
        )

    def process_added(self, inserted_df: DataFrame, label: str) -> None:
        """Subclass hook for processing the transactions a batch inserted, including their load order columns."""

    def result(self) -> DataFrame:
        return self.warehouse.transactions.read().drop(*LOAD_ORDER)


@dataclass
class Screening(TransactionIngest):
    """Applies both screening rules to new transactions, using baselines computed once on the job's first run."""

    name = "screening"
    factor: Factor = DEFAULT_FACTOR

    def process_added(self, inserted_df: DataFrame, label: str) -> None:
        warehouse = self.warehouse
        transactions_table = warehouse.transactions
        bands_table = warehouse.snapshot_table("fixed_bands")
        bands_table.load_once(
            lambda: account_bands(
                transactions_table.read_or_empty(before=label), self.factor
            )
        )
        filtered_bands = bloom_filter_by_keys(
            bands_table.read(), inserted_df, ACCOUNT_KEY
        )
        profiles = holders(warehouse.accounts.rows_of(inserted_df)).join(
            filtered_bands, ACCOUNT_KEY, "left"
        )
        alerts = explode_by_rule(
            with_alert_flags(lookup_join(inserted_df, profiles, ACCOUNT_KEY))
        )
        columns = [
            *ALERT_KEY,
            "name",
            "merchant_name",
            "merchant_state",
            "transaction_amount",
        ]
        warehouse.append_table("stream_alerts").append(alerts.select(*columns), label)

    def result(self) -> DataFrame:
        return self.warehouse.append_table("stream_alerts").read()


@dataclass
class RunningAmountAlerts(TransactionIngest):
    """Flags outlier amounts against a running baseline of all the account's previously stored or loaded debits."""

    name = "running-alerts"
    factor: Factor = DEFAULT_FACTOR

    def process_added(self, inserted_df: DataFrame, label: str) -> None:
        baselines = refresh_baselines(
            self.warehouse, before=label, accounts=inserted_df
        )
        debit_cents = F.when(is_debit(), cents())
        # Stored moments have null load order columns, so they sort before all of the account's new rows.
        combined_df = (
            inserted_df.select(
                *TRANSACTION_KEY, *LOAD_ORDER, "transaction_type", "transaction_amount"
            )
            .withColumns(moment_terms(debit_cents))
            .unionByName(
                baselines.select(*ACCOUNT_KEY, *MOMENT_COLUMNS),
                allowMissingColumns=True,
            )
        )
        ordered_groups = OrderedGroups.of(
            materialize(combined_df), ACCOUNT_KEY, LOAD_ORDER
        )
        running_df = ordered_groups.add(
            **{name: running_sum(name) for name in MOMENT_COLUMNS}
        ).rows
        history = Moments.in_row().without(debit_cents)
        alerts = outliers_with_baseline(
            running_df.where(F.isnotnull("tran_number")),
            history,
            self.factor,
            "history",
        )
        self.warehouse.append_table("running_alerts").append(alerts, label)

    def result(self) -> DataFrame:
        return self.warehouse.append_table("running_alerts").read()


@dataclass
class LateTransactions(TransactionIngest):
    """Maintains daily totals and copies late-arriving transactions to a separate table.

    A transaction is late if it is more than `allowance` older than the latest one from all earlier files.
    Unlike a watermark, this cutoff advances per file, so results do not depend on micro-batch boundaries.
    """

    name = "late-transactions"
    allowance: timedelta = timedelta(days=7)

    def process_added(self, inserted_df: DataFrame, label: str) -> None:
        totals_table = self.warehouse.snapshot_table("daily_totals")
        previous_totals = (
            totals_table.read(before=label)
            if totals_table.exists(before=label)
            else None
        )
        event_time = F.col("transaction_datetime")
        late_flag = F.col("is_late")
        is_late = F.coalesce(event_time < F.col("cutoff"), F.lit(False))
        flagged_df = lookup_join(
            inserted_df, self._cutoffs(inserted_df, previous_totals), ["file_id"]
        ).withColumn("is_late", is_late)
        self.warehouse.append_table("late_transactions").append(
            flagged_df.where(late_flag).drop("is_late"), label
        )

        daily_totals = flagged_df.groupBy(
            event_time.cast("date").alias("transaction_date")
        ).agg(
            F.count_if(~late_flag).alias("on_time_count"),
            sum_amounts(~late_flag).alias("on_time_total"),
            F.count_if(late_flag).alias("late_count"),
            sum_amounts(late_flag).alias("late_total"),
            F.max(event_time).alias("newest"),
        )
        if previous_totals is not None:
            daily_totals = merge_aggregates(
                previous_totals, daily_totals, ["transaction_date"], maxima=["newest"]
            )
        totals_table.replace(daily_totals, label)

    def result(self) -> DataFrame:
        return self.warehouse.snapshot_table("daily_totals").read().drop("newest")

    def _cutoffs(
        self, inserted_df: DataFrame, previous_totals: DataFrame | None
    ) -> DataFrame:
        max_times = inserted_df.groupBy("file_id").agg(
            F.max("transaction_datetime").alias("newest")
        )
        if previous_totals is not None:
            max_times = max_times.unionByName(
                previous_totals.agg(F.max("newest").alias("newest")),
                allowMissingColumns=True,
            )
        # The unpartitioned window holds only one row per file in the batch, preceded by one for all earlier batches.
        preceding_files = Window.orderBy(F.asc_nulls_first("file_id")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoff = F.max("newest").over(preceding_files) - F.lit(self.allowance)
        return materialize(max_times.select("file_id", cutoff.alias("cutoff")))
