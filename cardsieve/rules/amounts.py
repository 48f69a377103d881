"""Variants of the amount rule, each addressing one of its limitations. No matching account record is required."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.moments import Factor, Moments, as_ratio, moment_terms
from cardsieve.functions.transactions import cents, is_debit, is_timed
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.medians import doubled_medians
from cardsieve.operators.outliers import with_band
from cardsieve.operators.trailing import with_trailing_sums
from cardsieve.rules.baselines import (
    DEFAULT_FACTOR,
    debit_moments,
    outliers_with_baseline,
    outside_band,
)
from cardsieve.schemas import ACCOUNT_KEY, TIME_ORDER, TRANSACTION_KEY
from cardsieve.sources.scratch import materialize

# Each of n values is at most sqrt(n - 1) standard deviations from their mean, so the amount rule cannot
# flag a debit on an account with five debits or fewer.
SHORT_HISTORY_MAX_DEBITS = 5


def trailing_outliers(
    transactions: DataFrame,
    factor: Factor = DEFAULT_FACTOR,
    lookback: timedelta = timedelta(days=90),
    min_history: int = 5,
) -> DataFrame:
    """Flag outliers against the account's debits in the preceding `lookback` window, avoiding look-ahead bias."""
    timestamped = transactions.where(is_timed())
    with_history = with_trailing_sums(
        timestamped,
        ACCOUNT_KEY,
        TIME_ORDER,
        lookback,
        moment_terms(cents()),
        counted=is_debit(),
    )
    baseline = Moments.in_row()
    return outliers_with_baseline(
        with_history.where(baseline.count >= min_history), baseline, factor, "history"
    )


def leave_one_out_outliers(
    transactions: DataFrame, factor: Factor = DEFAULT_FACTOR, min_other_debits: int = 2
) -> DataFrame:
    """Test each debit against the account's other debits, so that it cannot inflate its own baseline."""
    debits = lookup_join(
        transactions.where(is_debit()), debit_moments(transactions), ACCOUNT_KEY
    )
    moments = Moments.in_row()
    return outliers_with_baseline(
        debits.where(moments.count > min_other_debits),
        moments.without(cents()),
        factor,
        "other",
    )


def robust_outliers(transactions: DataFrame, factor: Factor = 5) -> DataFrame:
    """Flag amounts more than `factor` median absolute deviations (MAD) from the account's median debit.

    The median is an integer number of half cents and the MAD an integer number of quarter cents,
    so the comparison is exact.
    """
    ratio = as_ratio(factor)
    debits = transactions.where(is_debit()).select(
        *TRANSACTION_KEY, "transaction_amount", cents().alias("cents")
    )
    medians = materialize(
        doubled_medians(debits, ACCOUNT_KEY, "cents", "tran_number", "median_halves")
    )
    abs_deviation = F.abs(cents() * 2 - F.col("median_halves"))
    deviations = materialize(
        lookup_join(debits, medians, ACCOUNT_KEY).select(
            *TRANSACTION_KEY, abs_deviation.alias("halves")
        )
    )
    median_deviations = doubled_medians(
        deviations, ACCOUNT_KEY, "halves", "tran_number", "deviation_quarters"
    )
    return (
        lookup_join(
            transactions, medians.join(median_deviations, ACCOUNT_KEY), ACCOUNT_KEY
        )
        .where(
            abs_deviation * (2 * ratio.denominator)
            > F.col("deviation_quarters") * ratio.numerator
        )
        .select(
            *TRANSACTION_KEY,
            "transaction_amount",
            (F.col("median_halves") / 200).alias("median_amount"),
            (F.col("deviation_quarters") / 400).alias("median_deviation"),
        )
    )


def peer_outliers(
    transactions: DataFrame,
    factor: Factor = DEFAULT_FACTOR,
    max_history: int = SHORT_HISTORY_MAX_DEBITS,
) -> DataFrame:
    """Test the debits of accounts with a short history against all debits in the same merchant category."""
    debits = transactions.where(is_debit())
    short_history_accounts = (
        debits.groupBy(*ACCOUNT_KEY).count().where(F.col("count") <= max_history)
    )
    bands = materialize(
        with_band(debit_moments(transactions, "merchant_category"), factor)
    )
    outliers = lookup_join(
        debits, bands, ["merchant_category"], match_nulls=True
    ).where(outside_band())
    peer_moments = Moments.in_row()
    return lookup_join(outliers, short_history_accounts, ACCOUNT_KEY).select(
        *TRANSACTION_KEY,
        "merchant_category",
        "transaction_amount",
        peer_moments.count.alias("peer_count"),
        (peer_moments.mean() / 100).alias("peer_mean"),
    )
