"""Predict a debit's expected amount from its category, merchant and account.

The log amount is modelled as an intercept plus one effect for each entry in `EFFECT_LEVELS`. Each effect is
the mean residual after the preceding effects, shrunk towards 0 for small samples. The number of effects grows
with the number of accounts and merchants, so the model is stored as tables and applied with joins.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import timestamp_ntz_literal
from cardsieve.functions.transactions import has_merchant, is_debit
from cardsieve.models.quality import report_metrics
from cardsieve.operators.joins import lookup_join
from cardsieve.schemas import TRANSACTION_KEY
from cardsieve.sources.scratch import LoopState, materialize
from cardsieve.sources.tables import publish

# Each effect's grouping key and shrinkage strength (the debit count at which the effect is shrunk by half).
EFFECT_LEVELS = {
    "category": (["merchant_category"], 1),
    "account": (["account_number"], 3),
    "merchant": (["merchant_number"], 5),
    "habit": (["account_number", "merchant_number"], 5),
}

# Clip residuals to this magnitude (natural log scale) to limit the influence of outliers such as fraud or typos.
MAX_RESIDUAL = 2.0


def fit_amount_model(debits: DataFrame, model_path: str) -> None:
    """Fit the intercept and all effects on positive `debits`, and save them under `model_path`."""
    median = debits.agg(
        F.percentile_approx("transaction_amount", 0.5)
        .cast("double")
        .alias("median_amount")
    )
    intercept = F.log(publish(median, f"{model_path}/level").scalar())
    residual = F.col("residual")
    df = _normalize_merchant_key(debits).select(
        "account_number",
        "merchant_number",
        "merchant_category",
        (F.log("transaction_amount") - intercept).alias("residual"),
    )
    loop = LoopState()
    for name, (key, shrinkage) in EFFECT_LEVELS.items():
        df = loop.advance(df)
        clipped = F.greatest(
            F.least(residual, F.lit(MAX_RESIDUAL)), F.lit(-MAX_RESIDUAL)
        )
        effects = (
            df.dropna(subset=key)
            .groupBy(*key)
            .agg((F.sum(clipped) / (F.count("*") + shrinkage)).alias(name))
        )
        joined = lookup_join(df, publish(effects, f"{model_path}/{name}"), key, "left")
        df = joined.withColumn(
            "residual", residual - F.coalesce(name, F.lit(0.0))
        ).drop(name)


def with_expected_amounts(debits: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's `expected_amount` and baseline `median_amount`; both null if it had no training data."""
    reader = debits.sparkSession.read
    df = _normalize_merchant_key(debits).withColumn(
        "median_amount", reader.parquet(f"{model_path}/level").scalar()
    )
    for name, (key, _) in EFFECT_LEVELS.items():
        df = lookup_join(df, reader.parquet(f"{model_path}/{name}"), key, "left")
    total_effect = sum(F.coalesce(name, F.lit(0.0)) for name in EFFECT_LEVELS)
    return df.withColumn(
        "expected_amount", F.col("median_amount") * F.exp(total_effect)
    ).drop(*EFFECT_LEVELS)


def predict_expected_amounts(
    transactions: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on positive debits before `cutoff`, predict those at or after it, and report error metrics."""
    debits = transactions.where(is_debit() & (F.col("transaction_amount") > 0))
    is_before_cutoff = F.col("transaction_datetime") < timestamp_ntz_literal(cutoff)
    fit_amount_model(debits.where(is_before_cutoff), model_path)
    prediction_columns = {
        "mean_log_error": "expected_amount",
        "median_guess_log_error": "median_amount",
    }
    predictions = with_expected_amounts(debits.where(~is_before_cutoff), model_path)
    predictions = materialize(
        predictions.select(
            *TRANSACTION_KEY, "transaction_amount", *prediction_columns.values()
        )
    )
    amount = F.col("transaction_amount")
    errors = (
        F.avg(F.abs(F.log(amount / F.col(name)))).alias(metric)
        for metric, name in prediction_columns.items()
    )
    metrics = predictions.agg(F.count("*").alias("scored_rows"), *errors).first()
    report_metrics(debits.sparkSession, model_path, **metrics.asDict())
    return predictions.drop("median_amount")


def _normalize_merchant_key(debits: DataFrame) -> DataFrame:
    return debits.withColumn(
        "merchant_number", F.when(has_merchant(), F.col("merchant_number"))
    )
