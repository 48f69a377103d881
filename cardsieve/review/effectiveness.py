"""Rule evaluation: precision and recall, threshold sensitivity and coverage gaps."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import post_month
from cardsieve.functions.moments import Moments, as_ratio
from cardsieve.functions.transactions import sum_amounts, cents, is_debit
from cardsieve.operators.outliers import filter_outliers
from cardsieve.rules.amounts import SHORT_HISTORY_MAX_DEBITS
from cardsieve.rules.disputes import with_fraud_label
from cardsieve.rules.screening import (
    AMOUNT_RULE,
    LOCATION_RULE,
    ALERT_FLAG_COLUMNS,
    is_flagged,
    screen,
)
from cardsieve.schemas import ACCOUNT_KEY

SWEPT_FACTORS = tuple(map(Decimal, ("1.0", "1.5", "2.0", "2.5", "3.0", "4.0")))


def rule_effectiveness(screened: DataFrame, disputes: DataFrame) -> DataFrame:
    """Compute precision and recall against confirmed fraud by posting month, for each rule, either and both."""
    outcomes = (
        with_fraud_label(screened, disputes)
        .groupBy(post_month(), *ALERT_FLAG_COLUMNS, "is_fraud")
        .agg(
            F.count("*").alias("count"),
            F.sum("transaction_amount").alias("transaction_amount"),
        )
    )
    amount_alert, location_alert = map(F.col, ALERT_FLAG_COLUMNS)
    rules = {
        AMOUNT_RULE: amount_alert,
        LOCATION_RULE: location_alert,
        "either": is_flagged(),
        "both": amount_alert & location_alert,
    }
    per_rule = F.explode(
        F.map_from_arrays(F.lit(list(rules)), F.array(*rules.values()))
    ).alias("rule", "fired")
    fired = F.col("fired")
    is_fraud = F.col("is_fraud")
    count_conditions = {
        "alert_count": fired,
        "fraud_count": is_fraud,
        "caught_count": fired & is_fraud,
    }
    return (
        outcomes.select("*", per_rule)
        .groupBy("post_month", "rule")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            sum_amounts(fired & is_fraud).alias("caught_total"),
        )
        .withColumn("alert_precision", F.try_divide("caught_count", "alert_count"))
        .withColumn("fraud_recall", F.try_divide("caught_count", "fraud_count"))
    )


def threshold_sweep(
    transactions: DataFrame,
    accounts: DataFrame,
    disputes: DataFrame,
    factors: Sequence[Decimal] = SWEPT_FACTORS,
) -> DataFrame:
    """Count high and low alerts, flagged accounts and detected fraud for each amount rule factor."""
    ratios = {factor: as_ratio(factor) for factor in factors}
    factor_structs = F.array(
        *(
            F.struct(
                F.lit(factor).alias("factor"),
                F.lit(ratio.numerator).alias("p"),
                F.lit(ratio.denominator).alias("q"),
            )
            for factor, ratio in ratios.items()
        )
    )
    baseline = Moments.in_row()
    # Prefilter with the smallest factor: its alerts are a superset of those of any larger factor.
    candidates = with_fraud_label(
        screen(transactions, accounts, min(factors)).where("amount_alert"), disputes
    )
    candidates_by_factor = candidates.withColumn(
        "is_high", baseline.has_mean_below(cents())
    ).select("*", F.inline(factor_structs))
    metrics = (
        filter_outliers(
            candidates_by_factor, cents(), baseline, (F.col("p"), F.col("q"))
        )
        .groupBy("factor")
        .agg(
            F.count_if("is_high").alias("high_alerts"),
            F.count_if(~F.col("is_high")).alias("low_alerts"),
            F.count_distinct("account_number").alias("account_count"),
            F.count_if("is_fraud").alias("fraud_alerts"),
        )
    )
    all_factors = transactions.sparkSession.tvf.inline(factor_structs).select("factor")
    return all_factors.join(metrics, "factor", "left").fillna(0)


def find_coverage_gaps(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return active accounts that a rule silently skips, one row per account and reason, with their total volume."""
    activity = transactions.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("transaction_count"),
        sum_amounts().alias("total_amount"),
        F.count_if(is_debit()).alias("debits"),
    )
    known_accounts = accounts.select(
        *ACCOUNT_KEY, F.isnotnull("state").alias("has_state")
    )
    reasons = F.array(
        F.when(F.isnull("has_state"), "unknown_account").when(
            ~F.col("has_state"), "no_home_state"
        ),
        F.when(F.col("debits") == 0, "no_debits").when(
            F.col("debits") <= SHORT_HISTORY_MAX_DEBITS, "short_history"
        ),
    )
    return (
        activity.join(known_accounts, ACCOUNT_KEY, "left")
        .select(
            *ACCOUNT_KEY,
            F.explode(reasons).alias("reason"),
            "transaction_count",
            "total_amount",
        )
        .where(F.isnotnull("reason"))
    )
