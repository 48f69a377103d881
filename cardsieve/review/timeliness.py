"""Fraud timeliness metrics: rule detection delay and cardholder reporting lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import seconds_between
from cardsieve.functions.transactions import sum_amounts, is_timed
from cardsieve.operators.joins import lookup_join
from cardsieve.rules.disputes import fraud_reports
from cardsieve.rules.screening import is_flagged
from cardsieve.schemas import ACCOUNT_KEY, TRANSACTION_KEY
from cardsieve.sources.scratch import materialize


def detection_delay(screened: DataFrame, disputes: DataFrame) -> DataFrame:
    """Return the first fraud, alert and report timestamps and the total loss for each defrauded account.

    `preventable_total` is the loss after the first alert, which blocking the card immediately would have prevented.
    """
    event_time = F.col("transaction_datetime")
    confirmed = screened.where(is_timed()).join(
        fraud_reports(disputes), TRANSACTION_KEY
    )
    fraud_transactions = materialize(
        confirmed.select(
            *ACCOUNT_KEY,
            event_time,
            "transaction_amount",
            "reported_at",
            is_flagged().alias("flagged")
        )
    )
    first_timestamps = fraud_transactions.groupBy(*ACCOUNT_KEY).agg(
        F.min(event_time).alias("first_fraud_at"),
        F.min(F.when(F.col("flagged"), event_time)).alias("first_alert_at"),
        F.min("reported_at").alias("first_report_at"),
    )
    return (
        lookup_join(fraud_transactions, first_timestamps, ACCOUNT_KEY)
        .groupBy(*first_timestamps.columns)
        .agg(
            F.count("*").alias("fraud_count"),
            sum_amounts().alias("fraud_total"),
            sum_amounts(event_time > F.col("first_alert_at")).alias(
                "preventable_total"
            ),
        )
    )


def dispute_maturity(transactions: DataFrame, disputes: DataFrame) -> DataFrame:
    """Aggregate fraud by transaction month and reporting lag in whole weeks, with the cumulative share reported.

    Older months show how long to wait before a month's labels are complete enough for evaluation or training.
    A report that precedes its transaction is assigned to week 0.
    """
    event_time = F.col("transaction_datetime")
    lag_weeks = F.floor(
        seconds_between(event_time, F.greatest(event_time, "reported_at"))
        / timedelta(weeks=1).total_seconds()
    )
    reports = (
        transactions.where(is_timed())
        .join(fraud_reports(disputes), TRANSACTION_KEY)
        .groupBy(
            F.trunc(event_time.cast("date"), "month").alias("fraud_month"),
            lag_weeks.cast("int").alias("weeks_to_report"),
        )
        .agg(F.count("*").alias("fraud_count"), sum_amounts().alias("fraud_total"))
    )
    # Each window partition has one row per week, regardless of fraud volume.
    month_window = Window.partitionBy("fraud_month")
    cumulative_count = F.sum("fraud_count").over(
        month_window.orderBy("weeks_to_report")
    )
    total_count = F.sum("fraud_count").over(month_window)
    return reports.withColumn("known_share", cumulative_count / total_count)
