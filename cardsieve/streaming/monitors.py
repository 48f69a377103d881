"""Streaming monitors over Parquet files of typed transactions and disputes, whose rows may arrive out of order."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import seconds_between, timestamp_ntz_literal
from cardsieve.functions.transactions import sum_amounts, is_debit, is_timed
from cardsieve.operators.joins import lookup_join, bloom_filter_by_keys
from cardsieve.operators.keys import merge_aggregates
from cardsieve.operators.ordered import OrderedGroups, lag_struct, running_count
from cardsieve.rules.screening import is_out_of_state, with_holders
from cardsieve.schemas import (
    ACCOUNT_KEY,
    DISPUTES,
    TOTAL,
    TRANSACTION_KEY,
    TRANSACTIONS,
)
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import KeyedTable
from cardsieve.streaming.job import StreamJob

_WINDOW_KEY = ["window_start", "merchant_state"]
_BURST_KEY = [*ACCOUNT_KEY, "started_at"]
_CHARGE_COLUMNS = [*TRANSACTION_KEY, "transaction_datetime", "transaction_amount"]
_DISPUTE_COLUMNS = ["dispute_id", *TRANSACTION_KEY, "reported_at", "outcome"]


@dataclass
class LocationAlertWindows(StreamJob):
    """Counts transactions and location alerts per merchant state over sliding windows of local transaction time."""

    name = "location-windows"
    length: str = "24 hours"
    slide: str = "6 hours"

    def source(self) -> DataFrame:
        return self._parquet_stream(TRANSACTIONS, self.landing_folder).where(is_timed())

    def process(self, batch_df: DataFrame, label: str) -> None:
        table = self.warehouse.keyed_table("location_windows", _WINDOW_KEY)
        out_of_state = F.col("away")
        window_totals = materialize(
            with_holders(batch_df, self.warehouse.accounts.rows_of(batch_df))
            .withColumn("away", is_out_of_state())
            .groupBy(
                F.window("transaction_datetime", self.length, self.slide)[
                    "start"
                ].alias("window_start"),
                F.upper("merchant_state").alias("merchant_state"),
            )
            .agg(
                F.count("*").alias("transaction_count"),
                F.count_if(out_of_state).alias("alert_count"),
                sum_amounts(out_of_state).alias("alert_total"),
            )
        )
        if table.exists(before=label):
            window_totals = merge_aggregates(
                table.rows_of(window_totals, before=label), window_totals, _WINDOW_KEY
            )
        table.update(window_totals, label)

    def result(self) -> DataFrame:
        """Return the windows with at least one alert. The others stay in the table, since alerts can arrive late."""
        return (
            self.warehouse.keyed_table("location_windows", _WINDOW_KEY)
            .read()
            .where(F.col("alert_count") > 0)
        )


@dataclass
class DebitBursts(StreamJob):
    """Detects bursts: sessions of at least `min_debits` debits on an account, each within `max_gap` of the previous.

    Debits are pre-aggregated into time buckets of length `max_gap`, since all debits in a bucket share a session.
    For each account in a batch, only the buckets from the earliest session it could affect onward are recomputed.
    """

    name = "debit-bursts"
    max_gap: timedelta = timedelta(minutes=10)
    min_debits: int = 4

    def source(self) -> DataFrame:
        return self._parquet_stream(TRANSACTIONS, self.landing_folder).where(
            is_debit() & is_timed()
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        buckets = self.warehouse.append_table("debit_cells")
        bursts = self.warehouse.keyed_table("debit_bursts", _BURST_KEY)
        debits = batch_df.select(
            *ACCOUNT_KEY,
            F.col("transaction_datetime").alias("started_at"),
            F.col("transaction_datetime").alias("ended_at"),
            F.lit(1).alias("debit_count"),
            F.col("transaction_amount").alias("debit_total"),
        )
        new_buckets = buckets.append(self._cells(debits), label)
        if not bursts.exists(before=label):
            bursts.replace(self._bursts(new_buckets), label)
            return
        existing_bursts = materialize(
            bursts.rows_of(new_buckets.select(*ACCOUNT_KEY), before=label)
        )
        cutoffs = materialize(self._horizons(new_buckets, existing_bursts))
        is_affected = F.col("ended_at") >= F.col("horizon")
        recent_buckets = _filter_since(
            buckets.read(), "ended_at", cutoffs.select(F.min("horizon"))
        )
        recent_buckets = bloom_filter_by_keys(recent_buckets, cutoffs, ACCOUNT_KEY)
        affected_buckets = materialize(
            self._cells(
                lookup_join(recent_buckets, cutoffs, ACCOUNT_KEY).where(is_affected)
            )
        )
        stale_bursts = lookup_join(existing_bursts, cutoffs, ACCOUNT_KEY).where(
            is_affected
        )
        bursts.update(self._bursts(affected_buckets), label, removed=stale_bursts)

    def result(self) -> DataFrame:
        return self.warehouse.keyed_table("debit_bursts", _BURST_KEY).read()

    def _horizons(self, new_buckets: DataFrame, bursts: DataFrame) -> DataFrame:
        """Return the time to recompute from for each affected account.

        The cutoff never splits a burst, and precedes every session that a new bucket could extend.
        """
        # A session with too few debits to be a burst cannot start earlier than this.
        lookback_start = F.min("started_at") - F.lit(self.max_gap * self.min_debits)
        initial_cutoffs = new_buckets.groupBy(*ACCOUNT_KEY).agg(
            lookback_start.alias("horizon")
        )
        affected_bursts = lookup_join(bursts, initial_cutoffs, ACCOUNT_KEY).where(
            F.col("ended_at") >= F.col("horizon")
        )
        candidate_cutoffs = initial_cutoffs.union(
            affected_bursts.select(*ACCOUNT_KEY, "started_at")
        )
        return candidate_cutoffs.groupBy(*ACCOUNT_KEY).agg(
            F.min("horizon").alias("horizon")
        )

    def _cells(self, spans: DataFrame) -> DataFrame:
        return _merge_spans(
            spans,
            F.window("started_at", f"{self.max_gap.total_seconds()} seconds")["start"],
        )

    def _bursts(self, buckets: DataFrame) -> DataFrame:
        is_new_session = F.col("started_at") - F.col("before.ended_at") > F.lit(
            self.max_gap
        )
        ordered_buckets = OrderedGroups.of(buckets, ACCOUNT_KEY, ["started_at"]).add(
            before=lag_struct("ended_at")
        )
        sessions = _merge_spans(
            ordered_buckets.add(pauses=running_count(is_new_session)).rows,
            F.col("pauses"),
        )
        return sessions.where(F.col("debit_count") >= self.min_debits)


@dataclass
class DisputeMatches(StreamJob):
    """Matches each dispute to its transaction, if it was reported within the dispute `period`.

    The landing directory has `transactions` and `disputes` subdirectories. A dispute is listed as unmatched until
    its transaction arrives. New disputes are joined to the stored transactions that are recent enough to match.
    Previously unmatched disputes are joined only to the new transactions.
    """

    name = "dispute-matches"
    period: timedelta = timedelta(days=60)

    @property
    def transactions_folder(self) -> str:
        """The landing directory for transactions."""
        return f"{self.landing_folder}/transactions"

    @property
    def disputes_folder(self) -> str:
        """The landing directory for disputes."""
        return f"{self.landing_folder}/disputes"

    def source(self) -> DataFrame:
        charges = (
            self._parquet_stream(TRANSACTIONS, self.transactions_folder)
            .where(is_timed())
            .select(*_CHARGE_COLUMNS)
        )
        disputes = self._parquet_stream(DISPUTES, self.disputes_folder).select(
            *_DISPUTE_COLUMNS
        )
        return charges.unionByName(disputes, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, label: str) -> None:
        charges = self.warehouse.append_table("charges")
        matches = self._matches()
        new_charges = charges.append(
            batch_df.where(F.isnull("dispute_id")).select(*_CHARGE_COLUMNS), label
        )
        disputes = (
            batch_df.where(F.isnotnull("dispute_id"))
            .select(*_DISPUTE_COLUMNS)
            .distinct()
        )
        if not matches.exists(before=label):
            matches.replace(self._match(materialize(disputes), new_charges), label)
            return
        new_disputes = materialize(
            disputes.join(
                matches.rows_of(disputes, before=label), "dispute_id", "left_anti"
            )
        )
        cutoff_df = new_disputes.select(F.min("reported_at") - F.lit(self.period))
        candidate_charges = bloom_filter_by_keys(
            _filter_since(charges.read(), "transaction_datetime", cutoff_df),
            new_disputes,
            TRANSACTION_KEY,
        )
        unmatched_df = bloom_filter_by_keys(
            matches.read(before=label).where("NOT matched").select(*_DISPUTE_COLUMNS),
            new_charges,
            TRANSACTION_KEY,
        )
        late_matches = self._match(materialize(unmatched_df), new_charges).where(
            "matched"
        )
        matches.update(
            self._match(new_disputes, candidate_charges).unionByName(late_matches),
            label,
        )

    def result(self) -> DataFrame:
        return self._matches().read().drop("reported_at")

    def _matches(self) -> KeyedTable:
        return self.warehouse.keyed_table("dispute_matches", ["dispute_id"])

    def _match(self, disputes: DataFrame, charges: DataFrame) -> DataFrame:
        # An inner join can broadcast a small set of disputes; a left join would have to shuffle the charges.
        charged_at = F.col("transaction_datetime")
        reported_at = F.col("reported_at")
        matches = (
            lookup_join(disputes, charges, TRANSACTION_KEY)
            .where(reported_at.between(charged_at, charged_at + F.lit(self.period)))
            .select(
                "dispute_id",
                "transaction_amount",
                seconds_between(charged_at, reported_at).alias("delay_seconds"),
            )
        )
        return disputes.join(matches, "dispute_id", "left").select(
            *_DISPUTE_COLUMNS,
            F.isnotnull("delay_seconds").alias("matched"),
            "transaction_amount",
            "delay_seconds",
        )


def _filter_since(df: DataFrame, time_col: str, cutoff_df: DataFrame) -> DataFrame:
    """Return the rows whose `time_col` is at or after the single value in `cutoff_df`.

    The cutoff is collected as a literal so that predicate pushdown can skip older files.
    """
    cutoff = cutoff_df.first()[0]
    return df.where(
        F.col(time_col) >= timestamp_ntz_literal(cutoff) if cutoff else F.lit(False)
    )


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    merged_df = spans.groupBy(*ACCOUNT_KEY, group_key.alias("group")).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("debit_count").alias("debit_count"),
        F.sum("debit_total").cast(TOTAL).alias("debit_total"),
    )
    return merged_df.drop("group")
