"""Account baselines: the mean and population standard deviation of each account's debits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.moments import (
    MOMENT_COLUMNS,
    Factor,
    Moments,
    as_ratio,
    aggregate_moments,
)
from cardsieve.functions.transactions import cents, from_cents, is_debit
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.outliers import filter_outliers, with_band
from cardsieve.schemas import ACCOUNT_KEY, TRANSACTION_KEY
from cardsieve.sources.scratch import LoopState

DEFAULT_FACTOR = 2


def debit_moments(transactions: DataFrame, *keys: str) -> DataFrame:
    """Compute exact moments of debit amounts in cents, grouped by `keys` (by account if omitted)."""
    return (
        transactions.where(is_debit())
        .groupBy(*(keys or ACCOUNT_KEY))
        .agg(*aggregate_moments(cents()))
    )


def baseline_stat_columns() -> dict[str, Column]:
    """Return expressions for the count, total, mean and standard deviation derived from a row's moments."""
    moments = Moments.in_row()
    return {
        "debit_count": moments.count,
        "debit_total": from_cents(moments.total),
        "mean_amount": moments.mean() / 100,
        "std_amount": moments.deviation() / 100,
    }


def account_baseline(transactions: DataFrame) -> DataFrame:
    """Compute the debit count, total, mean and standard deviation for each account with debits."""
    return (
        debit_moments(transactions)
        .withColumns(baseline_stat_columns())
        .drop(*MOMENT_COLUMNS)
    )


def account_bands(
    transactions: DataFrame, factor: Factor = DEFAULT_FACTOR
) -> DataFrame:
    """Compute the moments and outlier bounds, in cents, for each account with debits."""
    return with_band(debit_moments(transactions), factor)


def outliers_with_baseline(
    transactions: DataFrame, moments: Moments, factor: Factor, baseline_name: str
) -> DataFrame:
    """Return the key and amount of each outlier relative to `moments`, with the baseline count and mean."""
    baseline = Moments.in_row()
    return filter_outliers(transactions, cents(), moments, factor).select(
        *TRANSACTION_KEY,
        "transaction_amount",
        baseline.count.alias(f"{baseline_name}_count"),
        (baseline.mean() / 100).alias(f"{baseline_name}_mean"),
    )


def outside_band() -> Column:
    """Check whether the transaction amount is outside the row's band. The result is null if there is no band."""
    return ~cents().between(F.col("band_low"), F.col("band_high"))


def clipped_baseline(
    transactions: DataFrame, factor: Factor = DEFAULT_FACTOR, max_iterations: int = 5
) -> DataFrame:
    """Compute baselines with iterative sigma clipping, so that past fraud does not inflate them.

    The retained debits are always defined by a range of amounts, so each iteration stores one row per account
    rather than individual debits. Only accounts that still have outliers are recomputed in the next iteration.
    """
    if as_ratio(factor) < 1:
        raise ValueError("a factor below 1 could remove every debit of an account")
    debits = transactions.where(is_debit()).select(*ACCOUNT_KEY, cents().alias("cents"))
    has_outliers = (F.col("least") < F.col("band_low")) | (
        F.col("most") > F.col("band_high")
    )

    def compute_stats(df: DataFrame) -> DataFrame:
        aggregations = [
            *aggregate_moments(F.col("cents")),
            F.min("cents").alias("least"),
            F.max("cents").alias("most"),
        ]
        return with_band(df.groupBy(*ACCOUNT_KEY).agg(*aggregations), factor)

    loop = LoopState()
    state = loop.advance(
        compute_stats(debits).withColumns(
            {"debit_count": F.col("value_count"), "rounds": F.lit(0)}
        )
    )
    for iteration in range(1, max_iterations + 1):
        if state.where(has_outliers).isEmpty():
            break
        bounds = state.where(has_outliers).select(
            *ACCOUNT_KEY,
            F.greatest("least", "band_low").alias("low"),
            F.least("most", "band_high").alias("high"),
        )
        inliers = lookup_join(debits, bounds, ACCOUNT_KEY).where(
            F.col("cents").between(F.col("low"), F.col("high"))
        )
        clipped = compute_stats(inliers).join(
            state.select(*ACCOUNT_KEY, "debit_count"), ACCOUNT_KEY
        )
        state = loop.advance(
            state.where(~has_outliers).unionByName(
                clipped.withColumn("rounds", F.lit(iteration))
            )
        )

    stat_columns = baseline_stat_columns()
    return state.select(
        *ACCOUNT_KEY,
        F.col("value_count").alias("kept_count"),
        (F.col("debit_count") - F.col("value_count")).alias("removed_count"),
        "rounds",
        *(stat_columns[name].alias(name) for name in ("mean_amount", "std_amount")),
    )
