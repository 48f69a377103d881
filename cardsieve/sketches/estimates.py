"""Approximate quantiles, distinct counts and heavy hitters using Spark's built-in sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.transactions import has_merchant, is_debit, is_timed

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^13 registers: at most 8 kB per sketch, and a standard error of about 1%.
HLL_PRECISION = 13


def amount_quantiles(
    transactions: DataFrame, relative_error: float = 0.0002
) -> DataFrame:
    """Estimate debit amount quantiles per merchant category.

    Each quantile is an observed amount with a relative rank error of at most `relative_error`.
    """
    estimates = F.percentile_approx(
        "transaction_amount", list(QUANTILES.values()), round(1 / relative_error)
    )
    return (
        transactions.where(is_debit())
        .groupBy("merchant_category")
        .agg(
            F.count("*").alias("debit_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def monthly_reach_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct `accounts` per merchant and month (`period`, as YYYY-MM)."""
    timestamp = F.col("transaction_datetime")
    return (
        transactions.where(is_timed() & has_merchant())
        # Pre-aggregate by account to reduce the number of sketches shuffled.
        .groupBy(
            "merchant_number",
            F.year(timestamp).alias("year"),
            F.month(timestamp).alias("month"),
            "account_number",
        )
        .count()
        .groupBy(
            "merchant_number",
            F.format_string("%04d-%02d", "year", "month").alias("period"),
        )
        .agg(
            F.sum("count").alias("transaction_count"),
            F.hll_sketch_agg("account_number", HLL_PRECISION).alias("accounts"),
        )
    )


def merge_reach_sketches(monthly_sketches: DataFrame, period: str) -> DataFrame:
    """Merge monthly sketches into one sketch per merchant, labeled with `period`."""
    return monthly_sketches.groupBy(
        "merchant_number", F.lit(period).alias("period")
    ).agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.hll_union_agg("accounts").alias("accounts"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Replace each sketch with its estimated distinct account count."""
    return sketches.withColumn(
        "account_estimate", F.hll_sketch_estimate("accounts")
    ).drop("accounts")


def find_heavy_hitter_merchants(
    alerts: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the upper-cased merchant names with at least `min_share` of the alerts, using a fixed-size sketch.

    There are no false negatives, and no name below `min_share - tolerance` is returned. The error of each
    estimate is at most `tolerance` times the number of alerts.
    """
    # A frequent-items sketch with m counters has an error bound of 3.5 / m, which is half the tolerance here.
    num_counters = round(7 / tolerance)
    threshold = min_share - tolerance / 2
    top_k = F.lit(int(1 / (min_share - tolerance)) + 1)
    summary = alerts.where(F.isnotnull("merchant_name")).agg(
        F.call_function(
            "approx_top_k", F.upper("merchant_name"), top_k, F.lit(num_counters)
        ).alias("top"),
        F.count("*").alias("total_alerts"),
    )
    estimates = summary.select(
        F.inline("top").alias("merchant_name", "alert_estimate"), "total_alerts"
    )
    return estimates.where(F.col("alert_estimate") >= F.col("total_alerts") * threshold)
