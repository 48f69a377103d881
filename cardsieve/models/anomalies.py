"""Unsupervised anomaly detection for transactions.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012): four features are binned, and a
transaction's score is the sum of the negative log frequencies of its bins.
"""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.models.features import log_amount, log_seconds_since
from cardsieve.operators.joins import lookup_join_one
from cardsieve.operators.ordered import OrderedGroups, lag_struct, with_rank
from cardsieve.rules.screening import is_out_of_state, holders
from cardsieve.schemas import ACCOUNT_KEY, TIME_ORDER, TRANSACTION_KEY
from cardsieve.sources.scratch import materialize

ANOMALY_FEATURES = ("amount", "place", "hour", "pace")


def score_anomalies(
    transactions: DataFrame, accounts: DataFrame, rows_per_anomaly: int = 100
) -> DataFrame:
    """Compute each transaction's `score` and set `is_anomaly` on the top 1/`rows_per_anomaly` of rows, rounded up."""
    binned = materialize(_bin_features(transactions, accounts))
    # Safe to collect: each feature has at most a few dozen bins, regardless of data volume.
    joint_counts = (
        binned.groupBy(*ANOMALY_FEATURES)
        .count()
        .unpivot("count", list(ANOMALY_FEATURES), "aspect", "bin")
    )
    bin_counts = joint_counts.groupBy("aspect", "bin").sum("count").collect()
    histograms = {feature: Counter() for feature in ANOMALY_FEATURES}
    for feature, bin_id, count in bin_counts:
        histograms[feature][bin_id] = count
    score = sum(
        _negative_log_frequency(F.col(feature), histogram)
        for feature, histogram in histograms.items()
    )
    scored = materialize(binned.select(*TRANSACTION_KEY, score.alias("score")))
    return _flag_top_scores(scored, histograms["hour"].total(), rows_per_anomaly)


def _bin_features(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    account_means = transactions.groupBy(*ACCOUNT_KEY).agg(
        F.avg(log_amount()).alias("usual")
    )
    timeline = OrderedGroups.of(transactions, ACCOUNT_KEY, TIME_ORDER).add(
        before=lag_struct("transaction_datetime")
    )
    df = lookup_join_one(
        timeline.rows,
        account_means.join(holders(accounts), ACCOUNT_KEY, "left"),
        ACCOUNT_KEY,
    )
    bin_exprs = {
        "amount": F.rint((log_amount() - F.col("usual")) * 2),
        "place": is_out_of_state(),
        "hour": F.hour("transaction_datetime"),
        "pace": log_seconds_since(F.col("before.transaction_datetime")),
    }
    return df.select(
        *TRANSACTION_KEY,
        *(bin_exprs[feature].cast("int").alias(feature) for feature in ANOMALY_FEATURES)
    )


def _negative_log_frequency(bin_column: Column, histogram: Counter) -> Column:
    """Return a bin's negative log frequency. Missing values do not indicate fraud, so they get the mean score."""
    total = histogram.total() - histogram[None]
    bin_scores = {
        bin_id: math.log(total / histogram[bin_id])
        for bin_id in sorted(histogram.keys() - {None})
    }
    if not bin_scores:
        return F.lit(0.0)
    mean_score = (
        sum(histogram[bin_id] * score for bin_id, score in bin_scores.items()) / total
    )
    score_map = F.map_from_arrays(
        F.lit(list(bin_scores)), F.lit(list(bin_scores.values()))
    )
    return F.coalesce(F.try_element_at(score_map, bin_column), F.lit(mean_score))


def _flag_top_scores(
    scored: DataFrame, row_count: int, rows_per_anomaly: int
) -> DataFrame:
    """Flag the top scores, ranking only rows at or above a quantile low enough to include every anomaly."""
    anomaly_rate = 1 / rows_per_anomaly
    threshold = next(
        iter(
            scored.approxQuantile(
                "score", [max(1 - 2 * anomaly_rate, 0)], anomaly_rate / 4
            )
        ),
        0.0,
    )
    candidates = materialize(scored.where(F.col("score") >= threshold))
    ranked = with_rank(candidates, "rank", [-F.col("score"), *TRANSACTION_KEY])
    flagged = ranked.withColumn(
        "is_anomaly", F.col("rank") <= -(-row_count // rows_per_anomaly)
    ).drop("rank")
    return flagged.unionByName(
        scored.where(F.col("score") < threshold).withColumn("is_anomaly", F.lit(False))
    )
