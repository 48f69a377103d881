"""Tests for salted joins on skewed keys with AQE skew join handling disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import lookup_join
from tests.support import create_df, settings, values

ROWS = 30_000
NO_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.enabled": False,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 24,
}


@pytest.fixture(scope="module")
def facts(spark) -> DataFrame:
    """Create a skewed fact table where a third of the rows have join key 7 and a third have a null key."""
    bucket = F.col("id") % 3
    join_key = F.when(bucket == 0, 7).when(bucket == 1, F.col("id") % 1000)
    return spark.range(ROWS, numPartitions=16).withColumn("key", join_key)


@pytest.fixture(scope="module")
def table(spark) -> DataFrame:
    return create_df(
        spark,
        "key int, tag string",
        [(key, "a") for key in (None, *range(500))] + [(7, "b")],
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, table, how, match_nulls):
    join_condition = (
        facts.key.eqNullSafe(table.key) if match_nulls else facts.key == table.key
    )
    expected_df = facts.join(table, join_condition, how).drop(table.key)
    with settings(spark, NO_SKEW_JOIN_CONF):
        joined_df = lookup_join(facts, table, ["key"], how, match_nulls=match_nulls)
        assert (joined_df.columns, values(joined_df)) == (
            expected_df.columns,
            values(expected_df),
        )


def test_salting_distributes_hot_keys_across_partitions(spark, facts, table):
    with settings(spark, NO_SKEW_JOIN_CONF):
        joined_df = lookup_join(
            facts, table.where(F.col("tag") == "a"), ["key"], "left"
        )
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 5


def test_salted_join_handles_empty_input(spark, facts, table):
    with settings(spark, NO_SKEW_JOIN_CONF):
        assert lookup_join(facts.limit(0), table, ["key"]).isEmpty()
