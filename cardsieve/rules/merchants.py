"""Merchant-level fraud detection rules."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import post_month
from cardsieve.functions.moments import Factor, Moments, moment_terms
from cardsieve.functions.transactions import (
    sum_amounts,
    has_merchant,
    is_debit,
    is_timed,
)
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.outliers import filter_outliers
from cardsieve.rules.baselines import DEFAULT_FACTOR
from cardsieve.rules.disputes import fraud_keys, with_fraud_label
from cardsieve.schemas import ACCOUNT_KEY, TRANSACTION_KEY
from cardsieve.sources.scratch import materialize

# How long before its first fraud a card may have been compromised, and the minimum victim count to flag a merchant.
EXPOSURE_SPAN = timedelta(days=30)
MIN_VICTIMS = 3


def volume_spikes(
    transactions: DataFrame,
    factor: Factor = DEFAULT_FACTOR,
    history_days: int = 28,
    min_debits: int = 10,
) -> DataFrame:
    """Find spikes in a merchant's daily debit count against the prior `history_days`, including days with no debits."""
    daily_stats = (
        _filter_purchases(transactions)
        .groupBy(
            "merchant_number",
            F.col("transaction_datetime").cast("date").alias("spike_date"),
        )
        .agg(F.count("*").alias("debit_count"), sum_amounts().alias("debit_total"))
        .withColumn("day", F.unix_date("spike_date"))
    )
    # Each window partition has at most one row per calendar day, regardless of merchant volume.
    by_day = Window.partitionBy("merchant_number").orderBy("day")
    debit_count = F.col("debit_count")
    sums = {
        name: F.coalesce(
            F.sum(term).over(by_day.rangeBetween(-history_days, -1)), F.lit(0)
        )
        for name, term in moment_terms(debit_count).items()
    }
    baseline = Moments.in_row()
    candidates = (
        daily_stats.withColumns(
            sums
            | {
                "value_count": F.lit(history_days),
                "first_day": F.first("day").over(by_day),
            }
        )
        .where(
            (debit_count >= min_debits)
            & (F.col("day") - F.col("first_day") >= history_days)
        )
        .where(baseline.has_mean_below(debit_count))
    )
    return filter_outliers(candidates, debit_count, baseline, factor).select(
        "merchant_number",
        "spike_date",
        debit_count,
        "debit_total",
        baseline.total.cast("long").alias("history_count"),
    )


def common_points_of_purchase(
    transactions: DataFrame,
    disputes: DataFrame,
    lookback: timedelta = EXPOSURE_SPAN,
    min_victims: int = MIN_VICTIMS,
) -> DataFrame:
    """Find likely compromised merchants, where several victims shopped within `lookback` before their first fraud."""
    merchants = _victims_per_merchant(
        _with_first_fraud(transactions, disputes), lookback
    )
    return merchants.where(F.col("victim_count") >= min_victims).drop(
        "open_from", "open_until"
    )


def cards_at_risk(
    transactions: DataFrame,
    disputes: DataFrame,
    lookback: timedelta = EXPOSURE_SPAN,
    min_victims: int = MIN_VICTIMS,
    false_alarm_rate: float = 0.05,
) -> DataFrame:
    """Find accounts with no fraud yet that paid at a common point of purchase between its first and last victim.

    A merchant is flagged if its victim count is improbably high given the base rate across all merchants. The Chernoff
    bound on that probability is multiplied by the number of merchants (Bonferroni correction), so the probability that
    randomly distributed fraud flags any merchant is at most `false_alarm_rate`.
    """
    purchases = materialize(_with_first_fraud(transactions, disputes))
    merchants = materialize(_victims_per_merchant(purchases, lookback))
    count, base_rate = merchants.agg(
        F.count("*"), F.try_divide(F.sum("victim_count"), F.sum("customer_count"))
    ).first()
    share = F.col("victim_share")
    base = F.lit(base_rate).cast("double")
    divergence = share * (F.log(share) - F.log(base)) + F.zeroifnull(
        (1 - share) * (F.log(1 - share) - F.log(1 - base))
    )
    is_significant = (share > base) & (
        count * F.exp(-F.col("customer_count") * divergence) <= false_alarm_rate
    )
    flagged_merchants = merchants.where(
        (F.col("victim_count") >= min_victims) & is_significant
    )
    time = F.col("transaction_datetime")
    return (
        lookup_join(
            purchases.where(F.isnull("first_fraud_at")),
            materialize(flagged_merchants),
            ["merchant_number"],
        )
        .where(time.between(F.col("open_from"), F.col("open_until")))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.count_distinct("merchant_number").alias("suspect_merchants"),
            F.max("victim_share").alias("highest_victim_share"),
            F.max(time).alias("last_exposed_at"),
        )
    )


def fraud_watchlist(
    transactions: DataFrame,
    disputes: DataFrame,
    min_frauds: int = 3,
    min_fraud_rate: float = 0.02,
) -> DataFrame:
    """Return posting months in which a merchant met the confirmed fraud thresholds, with a consecutive month count."""
    sales = with_fraud_label(
        transactions.where(is_debit() & has_merchant() & F.isnotnull("post_date")),
        disputes,
    )
    flagged_months = (
        sales.groupBy("merchant_number", post_month())
        .agg(
            F.count("*").alias("debit_count"),
            F.count_if("is_fraud").alias("fraud_count"),
            sum_amounts(F.col("is_fraud")).alias("fraud_total"),
        )
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("debit_count"))
        .where(
            (F.col("fraud_count") >= min_frauds)
            & (F.col("fraud_rate") >= min_fraud_rate)
        )
    )
    # Each window partition has at most one row per month, regardless of merchant volume.
    month = F.col("post_month")
    by_month = Window.partitionBy("merchant_number").orderBy("post_month")
    is_streak_start = ~F.add_months(F.lag(month).over(by_month), 1).eqNullSafe(month)
    streak_start = F.max(F.when(is_streak_start, month)).over(by_month)
    return flagged_months.withColumn(
        "months_in_a_row", (F.months_between(month, streak_start) + 1).cast("int")
    )


def _with_first_fraud(transactions: DataFrame, disputes: DataFrame) -> DataFrame:
    """Return purchases with the timestamp of their account's first fraud, or null if it has none."""
    frauds = transactions.join(fraud_keys(disputes), TRANSACTION_KEY)
    victims = frauds.groupBy(*ACCOUNT_KEY).agg(
        F.min("transaction_datetime").alias("first_fraud_at")
    )
    purchases = _filter_purchases(transactions).select(
        *ACCOUNT_KEY, "merchant_number", "transaction_datetime"
    )
    return lookup_join(purchases, victims, ACCOUNT_KEY, "left")


def _victims_per_merchant(purchases: DataFrame, lookback: timedelta) -> DataFrame:
    time = F.col("transaction_datetime")
    first_fraud_at = F.col("first_fraud_at")
    exposed_at = F.when(
        (time >= first_fraud_at - F.lit(lookback)) & (time < first_fraud_at), time
    )
    return (
        purchases.groupBy("merchant_number", *ACCOUNT_KEY)
        .agg(
            F.min(exposed_at).alias("open_from"), F.max(exposed_at).alias("open_until")
        )
        .groupBy("merchant_number")
        .agg(
            F.count("open_from").alias("victim_count"),
            F.count("*").alias("customer_count"),
            F.min("open_from").alias("open_from"),
            F.max("open_until").alias("open_until"),
        )
        .withColumn("victim_share", F.col("victim_count") / F.col("customer_count"))
    )


def _filter_purchases(transactions: DataFrame) -> DataFrame:
    return transactions.where(is_debit() & is_timed() & has_merchant())
