"""Fraud probability models trained on confirmed disputes.

To avoid data leakage, training uses only transactions made and disputes reported before the cutoff.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import timestamp_ntz_literal
from cardsieve.functions.transactions import is_timed
from cardsieve.models.features import CATEGORICAL_FEATURES, build_transaction_features
from cardsieve.models.quality import (
    ITERATION_GUARD,
    report_metrics,
    require_convergence,
)
from cardsieve.operators.ordered import with_rank
from cardsieve.rules.disputes import with_fraud_label
from cardsieve.rules.screening import ALERT_FLAG_COLUMNS, flagged_transactions
from cardsieve.schemas import TRANSACTION_KEY
from cardsieve.sources.scratch import materialize

# Floating-point aggregation order affects the last digits of a fit. Rounding scores keeps ranks stable.
SCORE_DIGITS = 8


def train_classifier(labelled: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression of `is_fraud` on categorical `features`, or a constant model if a class is missing.

    Identical rows are first aggregated into one weighted row, so iteration cost grows more slowly than the input.
    """
    examples = materialize(
        labelled.groupBy(
            *features, F.col("is_fraud").cast("double").alias("label")
        ).count()
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {max_label or 0}D AS constant FROM __THIS__"
                )
            ]
        )
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=2**14
        ),
        LogisticRegression(
            weightCol="count", regParam=0.001, tol=1e-4, maxIter=ITERATION_GUARD
        ),
    ]
    model = Pipeline(stages=stages).fit(examples)
    require_convergence("fraud model", model.stages[-1].summary.totalIterations)
    return model


def with_scores(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's fraud probability as `score`."""
    scored = model.transform(df)
    score = (
        F.col("constant")
        if "constant" in scored.columns
        else vector_to_array(F.col("probability"))[1]
    )
    return scored.select(*df.columns, F.round(score, SCORE_DIGITS).alias("score"))


def score_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    disputes: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    """Score transactions timestamped at or after `cutoff`, saving the model and its metrics under `model_path`."""
    features_df = build_transaction_features(transactions.where(is_timed()), accounts)
    return _train_and_score(features_df, [], disputes, cutoff, model_path)


def score_alerts(
    transactions: DataFrame,
    accounts: DataFrame,
    disputes: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    """Score and rank rule alerts timestamped at or after `cutoff`, using a model trained on earlier alerts."""
    alert_flags = flagged_transactions(transactions, accounts).select(
        *TRANSACTION_KEY, *ALERT_FLAG_COLUMNS
    )
    alerts = build_transaction_features(transactions.where(is_timed()), accounts).join(
        alert_flags, TRANSACTION_KEY
    )
    scored = _train_and_score(alerts, ALERT_FLAG_COLUMNS, disputes, cutoff, model_path)
    return with_rank(scored, "review_rank", [-F.col("score"), *TRANSACTION_KEY])


def _train_and_score(
    df: DataFrame,
    extra_features: Sequence[str],
    disputes: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    df = materialize(df)
    is_before_cutoff = F.col("transaction_datetime") < timestamp_ntz_literal(cutoff)
    train_df = with_fraud_label(
        df.where(is_before_cutoff),
        disputes.where(F.col("reported_at") < timestamp_ntz_literal(cutoff)),
    )
    train_classifier(train_df, [*CATEGORICAL_FEATURES, *extra_features]).save(
        f"{model_path}/model"
    )

    scored = with_scores(
        df.where(~is_before_cutoff), PipelineModel.load(f"{model_path}/model")
    )
    scored = materialize(scored.select(*TRANSACTION_KEY, *extra_features, "score"))
    report_metrics(
        df.sparkSession,
        model_path,
        **_compute_ranking_metrics(with_fraud_label(scored, disputes)),
    )
    return scored


def _compute_ranking_metrics(labelled: DataFrame) -> dict[str, float | None]:
    fraud_count, total = labelled.agg(F.count_if("is_fraud"), F.count("*")).first()
    eval_df = labelled.select("score", F.col("is_fraud").cast("double").alias("label"))
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(eval_df)
        if 0 < fraud_count < total
        else None
    )
    return {"scored_rows": total, "fraud_rows": fraud_count, "area_under_roc": auc}
