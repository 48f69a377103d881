"""Tests for the ML jobs: accuracy on held-out rows and absence of data leakage."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardsieve.functions.clock import timestamp_ntz_literal
from cardsieve.loading.feeds import ACCOUNT_FEED
from cardsieve.models import fraud, queries, segments
from cardsieve.models.anomalies import score_anomalies
from cardsieve.models.expected_amounts import predict_expected_amounts
from cardsieve.models.merchant_categories import predict_categories
from cardsieve.models.name_order import repair_name_order
from cardsieve.reference_sql import expand_includes
from cardsieve.rules.screening import screen
from cardsieve.sources.dataset import Dataset
from tests.comparison import sql_rows
from tests.support import (
    account_line,
    accounts,
    archive,
    debit,
    create_df,
    transactions,
    values,
)

CUTOFF = queries.DEFAULT_CUTOFF
KEY_COLUMNS = ["account_number", "tran_number"]


def is_on_or_after_cutoff(column: str = "transaction_datetime", days: int = 0):
    return F.col(column) >= timestamp_ntz_literal(CUTOFF + timedelta(days=days))


def keys(data_dir: str, condition: str) -> list[tuple]:
    query = (
        expand_includes(
            "SELECT account_number, tran_number FROM {{screened_transactions}} WHERE "
        )
        + condition
    )
    return sorted(sql_rows(data_dir, query))


def area_under_roc(scores_df, data_dir: str) -> float:
    fraud_keys = set(
        sql_rows(
            data_dir,
            "SELECT account_number, tran_number FROM disputes WHERE outcome = 'fraud'",
        )
    )
    rows = values(scores_df, *KEY_COLUMNS, "score")
    is_fraud = np.array([row[:2] in fraud_keys for row in rows])
    ranks = pd.Series([row[2] for row in rows]).rank()
    return (ranks[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (~is_fraud).sum()


def test_fraud_scores_do_not_depend_on_future_disputes_or_transactions(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    full_scores = {
        row[:2]: row[2] for row in values(queries.fraud_scores(spark, awkward_dir))
    }
    truncated_inputs = (
        data.transactions.where(~is_on_or_after_cutoff(days=8)),
        data.accounts,
        data.disputes.where(~is_on_or_after_cutoff("reported_at")),
    )
    truncated_scores = {
        row[:2]: row[2]
        for row in values(
            fraud.score_transactions(*truncated_inputs, CUTOFF, str(tmp_path))
        )
    }
    assert 0 < len(truncated_scores) < len(full_scores)
    assert truncated_scores == pytest.approx(
        {key: full_scores[key] for key in truncated_scores}, abs=2e-8
    )
    assert all(0 <= score <= 1 for score in full_scores.values())


def test_fraud_scores_are_zero_without_positive_labels(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    disputes_df = data.disputes.where(is_on_or_after_cutoff("reported_at"))
    scores_df = fraud.score_transactions(
        data.transactions, data.accounts, disputes_df, CUTOFF, str(tmp_path)
    )
    assert set(values(scores_df, "score")) == {0}


def test_anomaly_scores_separate_fraud_without_labels(spark, sample_dir):
    assert area_under_roc(queries.anomaly_scores(spark, sample_dir), sample_dir) > 0.85


def test_each_anomalous_feature_increases_anomaly_score(spark):
    day = timedelta(days=1)
    normal_debits = [debit(after=i * day) for i in range(50)]
    anomalous_debits = [
        debit(900, after=50 * day),
        debit(after=51 * day, merchant_state="HI"),
        debit(after=52.1 * day),
        debit(after=10 * day),
    ]
    scores = dict(
        values(
            score_anomalies(
                transactions(spark, normal_debits + anomalous_debits),
                accounts(spark, 1),
            ),
            "tran_number",
            "score",
        )
    )
    assert min(scores[tran_number] for tran_number in range(51, 55)) > max(
        scores[tran_number] for tran_number in range(1, 51)
    )


def test_identical_accounts_share_a_segment(spark, tmp_path):
    screened = screen(
        transactions(spark, [debit(account=1), debit(account=2)]),
        accounts(spark, 1, 2, 3),
    )
    assert values(
        segments.cluster_accounts(screened, str(tmp_path)), "account_number", "segment"
    ) == [(1, 0), (2, 0)]


def test_post_cutoff_amounts_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    history_df = Dataset(spark, awkward_dir).transactions
    amount = F.col("transaction_amount")
    perturbed_df = history_df.withColumn(
        "transaction_amount",
        F.when(is_on_or_after_cutoff() & (amount > 0), 777).otherwise(amount),
    )
    baseline_predictions, perturbed_predictions, no_history_predictions = (
        [
            row[2]
            for row in values(
                predict_expected_amounts(df, CUTOFF, str(tmp_path / name)),
                *KEY_COLUMNS,
                "expected_amount",
            )
        ]
        for name, df in {
            "first": history_df,
            "second": perturbed_df,
            "blind": history_df.where(is_on_or_after_cutoff()),
        }.items()
    )
    assert baseline_predictions == pytest.approx(perturbed_predictions)
    assert min(baseline_predictions) > 0
    assert set(no_history_predictions) == {None}


def test_category_predictions_meet_accuracy_threshold(spark, sample_dir):
    rows = values(queries.merchant_category_model(spark, sample_dir))
    query = "SELECT merchant_number, merchant_name, merchant_category FROM {{merchant_directory}} WHERE name_variants > 0"
    assert [row[:3] for row in rows] == sorted(
        sql_rows(sample_dir, expand_includes(query))
    )
    assert (
        np.mean(
            [label == predicted for _, _, label, predicted in rows if label is not None]
        )
        > 0.7
    )


def test_merchant_category_does_not_leak_into_its_own_prediction(
    spark, tmp_path_factory
):
    def predict(*merchants: tuple) -> dict:
        merchants_df = create_df(
            spark,
            "merchant_number string, merchant_name string, merchant_category int",
            list(merchants),
        )
        predictions_df = predict_categories(
            merchants_df, str(tmp_path_factory.mktemp("model"))
        )
        return dict(values(predictions_df, "merchant_number", "predicted_category"))

    other_merchants = [
        ("b", "Bobcafe", 1),
        ("c", "CYDFUEL", 2),
        ("d", "DEEFUEL", 2),
        ("e", "", None),
        ("f", None, 3),
    ]
    for own_category in (1, 2, 99, None):
        predictions = predict(("a", "ANNCAFE", own_category), *other_merchants)
        assert (predictions["a"], set(predictions)) == (1, set("abcde"))
    assert predict(("a", "X", 5), ("b", "Y", None)) == {"a": None, "b": 5}


def test_name_repair_recovers_order_when_email_is_held_out(spark, sample_dir):
    holders_df = Dataset(spark, sample_dir).accounts.withColumn(
        "hidden", F.rand(0) < 0.3
    )
    labels = {}
    for row in (
        holders_df.where("hidden").dropna(subset=["name", "email_address"]).collect()
    ):
        first, *rest = row.name.lower().split()
        for swapped, email_prefix in (
            (False, first[0] + rest[-1]),
            (True, rest[-1][0] + first),
        ):
            if row.email_address.lower().startswith(email_prefix):
                labels[row.account_number] = swapped
    masked_df = holders_df.withColumn(
        "email_address", F.when(~F.col("hidden"), F.col("email_address"))
    )
    predictions = dict(
        values(
            repair_name_order(
                masked_df, ACCOUNT_FEED.check(archive(spark, {})).valid()
            ),
            "account_number",
            "swapped",
        )
    )
    error_count = sum(
        predictions[account_number] != swapped
        for account_number, swapped in labels.items()
    )
    assert error_count < Counter(labels.values())[True] / 2


def test_name_repair_uses_latest_record_and_preserves_nonstandard_names(spark):
    names = [
        "Ada Quill",
        "Ada Reed",
        "Ada Stone",
        "Bo Quill",
        "Quill Fleet Services",
        "",
        None,
        "Old Name",
    ]
    holders_df = accounts(
        spark,
        *(
            {"account_number": account_number, "name": name}
            for account_number, name in enumerate(names)
        ),
    )
    lines = [
        account_line(7, first="QUILL", last="Ada", email=""),
        account_line(8, first="Wu", last="Li", email="li.wu@x.example"),
    ]
    repaired_df = repair_name_order(
        holders_df, ACCOUNT_FEED.check(archive(spark, {1: lines})).valid()
    )
    assert values(repaired_df, "account_number", "ordered_name") == list(
        enumerate([*names[:7], "Ada QUILL", "Li Wu"])
    )


def test_name_repair_reorders_names_with_more_than_two_words(spark):
    contacts = [
        ("Van Quill Ada", "ada.vanquill@x.example"),
        ("Ada Mae Reed", "areed@x.example"),
        ("De La Rey Ada", None),
    ]
    contacts += [
        (f"Ada {surname}", None) for surname in ("Stone", "Moss", "Finch", "Holt")
    ]
    rows = [
        {"account_number": n, "name": name, "email_address": email}
        for n, (name, email) in enumerate(contacts)
    ]
    line = account_line(
        9, first="Ten Brook", last="Li Na", email="lina.tenbrook@x.example"
    )
    repaired_df = repair_name_order(
        accounts(spark, *rows), ACCOUNT_FEED.check(archive(spark, {1: [line]})).valid()
    )
    assert values(repaired_df.where("swapped"), "ordered_name") == [
        "Ada De La Rey",
        "Ada Van Quill",
        "Li Na Ten Brook",
    ]


def test_train_classifier_raises_when_fit_does_not_converge(spark, monkeypatch):
    train_df = spark.range(300).selectExpr(
        "string(id % 7) AS trait", "id % 7 = 0 OR id % 5 = 0 AS is_fraud"
    )
    assert (
        fraud.train_classifier(train_df, ["trait"]).stages[-1].summary.totalIterations
        > 2
    )
    monkeypatch.setattr(fraud, "ITERATION_GUARD", 2)
    monkeypatch.setattr("cardsieve.models.quality.ITERATION_GUARD", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        fraud.train_classifier(train_df, ["trait"])
