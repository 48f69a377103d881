"""Alert metrics by account, merchant and period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import post_month
from cardsieve.functions.transactions import sum_amounts, has_merchant, is_debit
from cardsieve.operators.ordered import with_rank
from cardsieve.rules.disputes import with_fraud_label
from cardsieve.rules.screening import alert_counts, is_flagged
from cardsieve.schemas import ACCOUNT_KEY, TOTAL
from cardsieve.sources.scratch import materialize


def account_risk_summary(
    screened: DataFrame, accounts: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Summarize activity, alerts and confirmed fraud per account, including inactive accounts."""
    metrics = (
        with_fraud_label(screened, disputes)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("*").alias("transaction_count"),
            sum_amounts(is_debit()).alias("debit_total"),
            *alert_counts(),
            sum_amounts(is_flagged()).alias("flagged_total"),
            F.max(F.when(is_flagged(), F.col("transaction_datetime"))).alias(
                "last_alert_at"
            ),
            F.count_if("is_fraud").alias("fraud_count"),
        )
    )
    return accounts.select(*ACCOUNT_KEY).join(metrics, ACCOUNT_KEY, "left").fillna(0)


def merchant_alert_rates(screened: DataFrame) -> DataFrame:
    """Rank all merchants by the share of their transactions that are flagged."""
    merchants = (
        screened.where(has_merchant())
        .groupBy("merchant_number")
        .agg(
            F.count("*").alias("transaction_count"),
            *alert_counts(),
            F.count_if(is_flagged()).alias("flagged_count"),
            F.count_distinct(_account_if_flagged()).alias("flagged_accounts"),
        )
        .withColumn("alert_rate", F.col("flagged_count") / F.col("transaction_count"))
    )
    risk_order = [-F.col("alert_rate"), -F.col("flagged_count"), "merchant_number"]
    return with_rank(materialize(merchants), "risk_rank", risk_order)


def alert_cube(screened: DataFrame) -> DataFrame:
    """Aggregate volume and alerts by posting month, home state and category, with all subtotals.

    `rolled_up` is the grouping ID, which distinguishes subtotals from nulls: 4 for month, 2 for state, 1 for category.
    """
    dimensions = ["post_month", "home_state", "merchant_category"]
    count_columns = ["transaction_count", "amount_alerts", "location_alerts"]
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    pre_aggregated = screened.groupBy(
        post_month(),
        F.upper("home_state").alias("home_state"),
        "merchant_category",
        _account_if_flagged().alias("account"),
    ).agg(
        F.count("*").alias("transaction_count"),
        *alert_counts(),
        sum_amounts(is_flagged()).alias("flagged_total"),
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in count_columns),
        F.sum("flagged_total").cast(TOTAL).alias("flagged_total"),
        F.count_distinct("account").alias("flagged_accounts"),
    )
    return cube.select(
        "rolled_up", *dimensions, *count_columns, "flagged_total", "flagged_accounts"
    )


def _account_if_flagged() -> Column:
    return F.when(is_flagged(), F.col("account_number"))
