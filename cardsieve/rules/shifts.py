"""Change-point detection for sustained shifts in debit amounts, where a single baseline fits neither period.

Uses the rank test from Pettitt, "A Non-Parametric Approach to the Change-Point Problem" (1979). A debit's score is
the number of smaller debits minus the number of larger ones. Without a change, the running sum of the scores stays
near 0; otherwise it peaks at the change point. A few extreme amounts cannot cause such a peak.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.transactions import is_debit, is_timed
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ordered import (
    OrderedGroups,
    reverse_running_sum,
    running_count,
    running_sum,
)
from cardsieve.schemas import ACCOUNT_KEY, TIME_ORDER
from cardsieve.sources.scratch import materialize


def spending_shifts(transactions: DataFrame, max_p_value: float = 0.01) -> DataFrame:
    """Find accounts whose debit amounts shifted, with the last pre-change timestamp and the means before and after."""
    debits = transactions.where(is_debit() & is_timed()).select(
        *ACCOUNT_KEY, *TIME_ORDER, "transaction_amount"
    )
    timeline = OrderedGroups.of(
        materialize(_with_rank_scores(debits)), ACCOUNT_KEY, TIME_ORDER
    ).add(
        drift=running_sum("score"),
        count_before=running_count(),
        total_before=running_sum("transaction_amount"),
    )
    split_point = F.struct(
        "transaction_datetime", "drift", "count_before", "total_before"
    )
    account_stats = timeline.rows.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("count"),
        F.sum("transaction_amount").alias("total"),
        # Break ties by taking the latest peak, so that a baseline starting there excludes all pre-change debits.
        F.max_by(split_point, F.struct(F.abs("drift"), "count_before")).alias("peak"),
    )
    peak = F.col("peak")
    count_after = F.col("count") - peak.count_before
    total_after = F.col("total") - peak.total_before
    p_value = (
        F.exp(F.pow(peak.drift, 2) * -6 / (F.pow("count", 3) + F.pow("count", 2))) * 2
    )
    return account_stats.where(p_value <= max_p_value).select(
        *ACCOUNT_KEY,
        peak.transaction_datetime.alias("changed_after"),
        peak.count_before.alias("count_before"),
        count_after.alias("count_after"),
        (peak.total_before.cast("double") / peak.count_before).alias("mean_before"),
        (total_after.cast("double") / count_after).alias("mean_after"),
        p_value.alias("p_value"),
    )


def _with_rank_scores(debits: DataFrame) -> DataFrame:
    join_key = [*ACCOUNT_KEY, "transaction_amount"]
    amounts = OrderedGroups.of(
        materialize(debits.groupBy(*join_key).count()),
        ACCOUNT_KEY,
        ["transaction_amount"],
    )
    ranked = amounts.add(
        up_to=running_sum("count"), onward=reverse_running_sum("count")
    ).rows
    # Score sums grow quadratically with an account's debit count and can overflow a long.
    score = (F.col("up_to") - F.col("onward")).cast("decimal(18,0)")
    return lookup_join(debits, ranked.select(*join_key, score.alias("score")), join_key)
