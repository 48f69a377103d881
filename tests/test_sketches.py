"""Tests that sketch estimates match exact results within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardsieve.reference_sql import expand_includes
from cardsieve.sketches import estimates, queries
from cardsieve.sketches.key_filter import build_bloom_filter, probe_bloom_filter
from cardsieve.sources.tables import publish
from tests.comparison import sql_rows
from tests.support import create_df, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    statement = "SELECT merchant_category, list_sort(list(transaction_amount)) FROM {{filter_debits}} GROUP BY 1"
    exact = dict(sql_rows(data_dir, expand_includes(statement)))
    rows = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.merchant_category: row.debit_count for row in rows} == {
        key: len(group) for key, group in exact.items()
    }
    for row in rows:
        amounts = exact[row.merchant_category]
        for name, probability in estimates.QUANTILES.items():
            lower_rank = bisect_left(amounts, row[name])
            upper_rank = bisect_right(amounts, row[name])
            assert lower_rank < upper_rank
            assert upper_rank >= (probability - 0.001) * len(amounts) - 1
            assert lower_rank <= (probability + 0.001) * len(amounts) + 1


def test_monthly_and_overall_reach_estimates_are_within_tolerance(spark, data_dir):
    statement = """
        SELECT merchant_number, coalesce(month, 'all'), count(*), count(DISTINCT account_number)
        FROM (SELECT *, strftime(transaction_datetime, '%Y-%m') AS month FROM card_transactions)
        WHERE month IS NOT NULL AND merchant_number <> ''
        GROUP BY merchant_number, ROLLUP (month)
    """
    row_pairs = zip(
        values(queries.approx_merchant_reach(spark, data_dir)),
        sorted(sql_rows(data_dir, statement)),
        strict=True,
    )
    for (*actual_fields, estimate), (*expected_fields, exact) in row_pairs:
        assert actual_fields == expected_fields
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_merged_reach_sketch_deduplicates_accounts_across_months(spark):
    visits = spark.range(300_000).select(
        F.lit("007").alias("merchant_number"),
        F.floor(F.col("id") / 3).alias("account_number"),
        F.expr("make_timestamp_ntz(2024, 1 + id % 2, 1, 0, 0, 0)").alias(
            "transaction_datetime"
        ),
    )
    merged_df = estimates.merge_reach_sketches(
        estimates.monthly_reach_sketches(visits), "all"
    )
    assert estimates.estimate_reach(
        merged_df
    ).first().account_estimate == pytest.approx(100_000, rel=0.05)
    assert len(merged_df.first().accounts) < 9000


def assert_heavy_hitters(reported: list[tuple], exact: Counter) -> None:
    total = exact.total()
    required = {name for name, count in exact.items() if count >= 0.005 * total}
    assert {name for name, _, _ in reported} >= required != set()
    for name, estimate, reported_total in reported:
        assert reported_total == total
        assert exact[name] >= 0.004 * total
        assert abs(estimate - exact[name]) <= 0.001 * total


def test_finds_heavy_hitter_merchants_in_location_alerts(spark, data_dir):
    names = sql_rows(
        data_dir,
        expand_includes("SELECT upper(merchant_name) FROM {{filter_state_differs}}"),
    )
    exact = Counter(name for (name,) in names if name is not None)
    assert_heavy_hitters(
        values(queries.approx_heavy_alert_merchants(spark, data_dir)), exact
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    exact = Counter({"HOT": 30_000, "JUST IN": 500, "JUST OUT": 399})
    exact.update(f"RARE {number}" for number in range(100_000 - exact.total()))
    names = random.Random(0).sample(list(exact.elements()), exact.total())
    assert_heavy_hitters(
        values(
            estimates.find_heavy_hitter_merchants(
                create_df(spark, "merchant_name string", [*zip(names)])
            )
        ),
        exact,
    )


def test_approx_known_keys_has_no_false_negatives(spark, data_dir):
    stored = set(
        sql_rows(data_dir, "SELECT account_number, tran_number FROM card_transactions")
    )
    incoming = sql_rows(
        data_dir,
        expand_includes(
            "SELECT account_number, tran_number FROM {{ingest_transactions}}"
        ),
    )
    rows = values(queries.approx_known_keys(spark, data_dir))
    positives = {row[:2] for row in rows if row[2]}
    assert [row[:2] for row in rows] == sorted(incoming)
    assert positives >= stored.intersection(incoming) != set()
    assert len(positives - stored) <= 0.01 * len(incoming)


@pytest.mark.parametrize("size", [0, 1, 1000, 100_000])
def test_stored_bloom_filter_has_bounded_size_and_false_positive_rate(
    spark, tmp_path, size
):
    bloom_filter = publish(build_bloom_filter(spark.range(size), ["id"]), str(tmp_path))
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) <= 4 * size + 4096
    positives = probe_bloom_filter(
        spark.range(size + 50_000), ["id"], bloom_filter
    ).where("maybe_stored")
    assert positives.where(F.col("id") < size).count() == size
    assert positives.where(F.col("id") >= size).count() < 150
