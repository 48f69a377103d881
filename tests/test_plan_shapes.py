"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from collections.abc import Callable
from datetime import timedelta
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.loading.feeds import TRANSACTION_FEED
from cardsieve.loading.loads import append_transactions
from cardsieve.models import anomalies, features
from cardsieve.networks.duplicates import find_duplicate_holders
from cardsieve.operators.bipartite import personalized_pagerank
from cardsieve.plans import merges
from cardsieve.plans.queries import propagate_corrections
from cardsieve.plans.stored_baselines import refresh_baselines
from cardsieve.review.exports import masked_alerts
from cardsieve.review.summaries import account_risk_summary
from cardsieve.review.worklists import daily_queue
from cardsieve.rules import amounts, behaviour, locations, screening
from cardsieve.rules.steps import filter_state_differs
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.scratch import materialize
from cardsieve.sources.warehouse import Warehouse
from tests.support import (
    archive,
    debit,
    settings,
    transaction_line,
    transactions,
    values,
    write_tables,
)

# Thresholds that make Spark plan small tables as if they were far too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}

JOBS = {
    "amount rule": lambda df, data: screening.amount_outliers(df, data.accounts),
    "location rule": lambda df, data: screening.location_mismatches(df, data.accounts),
    "leave one out": lambda df, data: amounts.leave_one_out_outliers(df),
    "summary": lambda df, data: account_risk_summary(
        screening.screen(df, data.accounts), data.accounts, data.disputes
    ),
    "export": lambda df, data: masked_alerts(
        screening.screen(df, data.accounts), data.accounts, "made-up"
    ),
}

STATE_COMPARISONS = {
    "model traits": lambda data: features.with_out_of_state_flag(
        data.transactions, data.accounts
    ),
    "anomaly bins": lambda data: anomalies._bin_features(
        data.transactions, data.accounts
    ),
    "monthly bills": lambda data: behaviour.recurring_charges(
        data.transactions, data.accounts
    ),
    "inferred home": lambda data: locations.mismatches_with_inferred_home(
        data.transactions, data.accounts, data.states
    ),
}


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark, job: Callable[[], object]) -> int:
    """Run the job with auto-broadcast disabled and return the shuffle records written across all its stages."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        job()
    sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {
        stage_id
        for info in job_infos
        for stage_id in info.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.fixture(scope="module")
def data(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


@pytest.fixture(scope="module")
def skewed(data) -> DataFrame:
    hot_key = data.accounts.first().account_number
    account_col = F.when(F.rand(0) < 1 / 3, hot_key).otherwise(F.col("account_number"))
    rekeyed_df = data.transactions.withColumns(
        {"account_number": account_col, "tran_number": F.xxhash64("*")}
    )
    return materialize(rekeyed_df.repartition(4))


@pytest.mark.parametrize("job", JOBS)
def test_aqe_splits_skewed_join_partition(spark, data, skewed, job):
    with settings(spark, LARGE_SCALE_CONF):
        result_df = JOBS[job](skewed, data)
        result_df.collect()
        plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_amount_rule_pushes_down_debit_filter_and_prunes_pii_columns(spark, data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(
            screening.amount_outliers(data.transactions, data.accounts)
        )
    assert "EqualTo(transaction_type,debit)" in plan
    assert "partial_sum" in plan
    assert not re.search("ssn|email_address|transaction_datetime|Window", plan)


def test_load_splits_each_line_once_and_partially_deduplicates_before_single_shuffle(
    data,
):
    plan = get_final_plan(TRANSACTION_FEED.check(data.transaction_feed).table_rows())
    assert plan.count("split(") == 1
    assert plan.count("Exchange") == 1
    assert "partial_min_by" in plan


def test_daily_queue_applies_group_limit_before_shuffle(data):
    plan = get_final_plan(
        daily_queue(screening.flagged_transactions(data.transactions, data.accounts))
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_append_and_baseline_refresh_do_not_shuffle_history(spark, data):
    warehouse = Warehouse.temporary(spark, data.transactions)
    refresh_baselines(warehouse)
    batch = TRANSACTION_FEED.check(archive(spark, {1: [transaction_line()]}))
    assert (
        0
        < count_shuffled_rows(spark, lambda: append_transactions(warehouse, batch))
        < 20
    )
    assert 0 < count_shuffled_rows(spark, lambda: refresh_baselines(warehouse)) < 20


def test_quarantine_shuffles_only_lines_with_duplicate_keys(spark):
    lines = [transaction_line(number=tran_number) for tran_number in [*range(1000), 7]]
    rejected_df = (
        TRANSACTION_FEED.check(archive(spark, {1: lines}))
        .materialized()
        .admit()
        .refused
    )
    assert 0 < count_shuffled_rows(spark, rejected_df.collect) < 20
    assert [(row.reason, row.line) for row in rejected_df.collect()] == [
        ("duplicate_key", lines[7])
    ]


def test_sliced_windows_need_only_one_extra_scan_for_summaries(spark, skewed):
    with settings(spark, {"spark.cardsieve.minSliceRows": 1000}):
        plan = get_final_plan(behaviour.velocity_alerts(skewed))
    assert len(re.findall(r"FileScan parquet \[[^]]*transaction_datetime", plan)) == 2
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*_in_cut_group", plan)) == 1


def test_dormancy_detection_does_not_shuffle_active_account_transactions(spark, data):
    active_df = materialize(
        data.transactions.withColumns(
            {"account_number": F.lit(1), "tran_number": F.xxhash64("*")}
        )
    )
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: behaviour.dormant_reactivations(active_df).collect()
        )
        < active_df.count() / 1000
    )


def test_extra_pagerank_iterations_shuffle_node_values_but_not_edges(spark):
    edges_df = materialize(
        spark.range(40_000).selectExpr(
            "id div 200 AS left", "string(id % 200) AS right"
        )
    )

    def measure_shuffle(iterations: int) -> int:
        return count_shuffled_rows(
            spark,
            lambda: personalized_pagerank(
                edges_df, spark.range(1).toDF("left"), iterations, 0.85
            ),
        )

    assert measure_shuffle(10) - measure_shuffle(2) < 40_000 / 2


def test_name_signatures_are_not_broadcast_even_when_source_names_could_be(data):
    plan = get_final_plan(find_duplicate_holders(data.accounts))
    assert re.findall(r"(\w+Join)\S* \[signature", plan) == ["SortMergeJoin"]


@pytest.mark.parametrize("splits_partitions", [True, False])
def test_join_with_large_holder_table_uses_shuffled_hash_join_without_sort(
    spark, data, skewed, splits_partitions
):
    expected_df = skewed.join(screening.holders(data.accounts), "account_number")
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.skewJoin.enabled": splits_partitions},
    ):
        joined_df = screening.with_holders(skewed, data.accounts)
        plan = get_final_plan(joined_df)
    assert re.search("ShuffledHashJoin.*BuildRight", plan)
    assert "Sort" not in plan
    assert values(joined_df) == values(expected_df)


def test_join_with_small_holder_table_avoids_shuffle(data):
    assert "hashpartitioning" not in get_final_plan(
        screening.with_holders(data.transactions, data.accounts)
    )


def test_state_comparison_does_not_sort_transactions(spark, sample_dir):
    with settings(spark, LARGE_SCALE_CONF):
        out_of_state_df = filter_state_differs(spark, sample_dir)
        assert "Sort" not in get_final_plan(out_of_state_df)
    assert values(out_of_state_df) == values(filter_state_differs(spark, sample_dir))


@pytest.mark.parametrize("job", STATE_COMPARISONS)
def test_home_state_lookup_uses_shuffled_hash_join(spark, tmp_path, monkeypatch, job):
    monthly_debits = [
        debit(
            account=account,
            after=timedelta(days=30 * month),
            tran_number=month,
            merchant_state=state,
        )
        for account in (1, 2, 3)
        for month, state in enumerate(["OR"] * 5 + ["WA"])
    ]
    account_rows = [
        {"account_number": 1, "state": "OR"},
        {"account_number": 2, "state": None},
    ]
    data_dir = write_tables(
        tmp_path,
        card_transactions=monthly_debits,
        account_info=account_rows,
        state_codes=[{"state": "OR"}],
    )
    data = Dataset(spark, data_dir)
    expected = values(STATE_COMPARISONS[job](data))
    # Materializing an intermediate result would truncate the lineage and hide its join from the final plan.
    monkeypatch.setattr(locations, "materialize", lambda df: df)
    with settings(spark, LARGE_SCALE_CONF):
        result_df = STATE_COMPARISONS[job](data)
        join_strategies = re.findall(
            r"(\w+Join).*\[_lookup_account_number", get_final_plan(result_df)
        )
        assert expected and values(result_df) == expected
    assert set(join_strategies) == {"ShuffledHashJoin"}


def test_merge_does_not_shuffle_unchanged_rows_in_corrected_month(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.transactions.load_once(lambda: transactions(spark, [debit()] * 2000))
    lines = [
        transaction_line(number=7),
        transaction_line(number=7, amount="3.00-"),
        transaction_line(number=2001),
    ]
    batch = TRANSACTION_FEED.check(archive(spark, {1: lines})).materialized()
    rows = []
    assert (
        0
        < count_shuffled_rows(
            spark,
            lambda: rows.extend(merges.merge_corrections(warehouse, batch).collect()),
        )
        < 100
    )
    expected = dict.fromkeys(range(1, 2001), (10, "unchanged")) | {
        7: (3, "updated"),
        2001: (10, "inserted"),
    }
    assert sorted(
        (row.tran_number, (row.transaction_amount, row.action)) for row in rows
    ) == sorted(expected.items())


def test_propagate_corrections_shuffles_history_once_per_screening(spark, tmp_path):
    files = {
        1: [transaction_line(number=1, amount="500.00-")],
        2: [transaction_line(number=2)],
    }
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            debit(tran_number=n, merchant_state="WA" if n in (2, 3) else "OR")
            for n in range(2000)
        ],
        account_info=[{"account_number": 1, "state": "OR"}],
        transaction_feed=[row.asDict() for row in archive(spark, files).collect()],
    )
    rows = []
    # Screening runs three times: once at the start and once after each file.
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: rows.extend(propagate_corrections(spark, data_dir).collect())
        )
        < 3.5 * 2000
    )
    count_columns = [
        "corrected_count",
        "amount_alerts",
        "location_alerts",
        "raised_count",
        "cleared_count",
    ]
    assert [[row[column] for column in count_columns] for row in rows] == [
        [2, 1, 1, 1, 1]
    ]
