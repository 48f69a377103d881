"""Tests for sliced windows and the operators built on them, checked against plain Python."""

import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cardsieve.operators import ordered
from cardsieve.operators.as_of import as_of_join
from cardsieve.operators.medians import doubled_medians
from cardsieve.operators.ordered import OrderedGroups
from cardsieve.operators.trailing import with_trailing_sums
from tests.support import NOON, create_df, settings, values

pytestmark = pytest.mark.usefixtures("tiny_slices")

SCHEMA = "key int, time timestamp_ntz, id int, value long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    keys = [1] * 6 + [None, None, 2, 3]
    minutes = [0] * 10 + list(range(30))
    amounts = [None] * 8 + [-1, 2, 7]
    random_rows = [
        (
            rng.choice(keys),
            NOON + timedelta(minutes=rng.choice(minutes)),
            n,
            rng.choice(amounts),
        )
        for n in range(400)
    ]
    return [*random_rows, (4, NOON, 400, None)]


def test_sliced_window_functions_match_unsliced_results(spark, rows):
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (row[0] or 0, *row[1:3])), key=lambda row: row[0]
    ):
        _, _, ids, amounts = zip(*group_rows, strict=True)
        for index, row_id in enumerate(ids):
            preceding, following = (
                [a for a in frame if a is not None]
                for frame in (amounts[: index + 1], amounts[index:])
            )
            sums = [sum(frame) if frame else None for frame in (preceding, following)]
            nearest_non_null = [(preceding or [None])[-1], (following or [None])[0]]
            expected.append(
                (
                    row_id,
                    index + 1,
                    *sums,
                    *nearest_non_null,
                    [None, *ids][index],
                    [*ids, None][index + 1],
                )
            )

    windowed = OrderedGroups.of(
        create_df(spark, SCHEMA, rows), ["key"], ["time", "id"]
    ).add(
        place=ordered.running_count(),
        so_far=ordered.running_sum("value"),
        to_come=ordered.reverse_running_sum("value"),
        last=ordered.latest("value"),
        next=ordered.next_non_null("value"),
        before=ordered.lag_struct("id"),
        after=ordered.lead_struct("id"),
    )
    columns = [
        "id",
        "place",
        "so_far",
        "to_come",
        "last",
        "next",
        "before.id",
        "after.id",
    ]
    assert values(windowed.rows, *columns) == sorted(expected)


def test_skewed_group_with_identical_timestamps_is_split_across_partitions(spark):
    skewed_df = spark.range(20_000).select(
        "id", (F.col("id") * 0).alias("key"), (F.col("id") * 0).alias("time")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = (
            OrderedGroups.of(skewed_df, ["key"], ["time", "id"])
            .add(place=ordered.running_count())
            .rows
        )
        partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("place") == F.col("id") + 1).alias("right")
        )
        partition_sizes = values(partition_counts_df, "right")
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 20_000 / 2


def test_with_rank_assigns_global_rank(spark, rows):
    ranked_df = ordered.with_rank(
        create_df(spark, SCHEMA, rows), "rank", [-F.col("id")]
    )
    assert values(ranked_df, "rank", "id") == list(
        enumerate(range(400, -1, -1), start=1)
    )


@pytest.mark.parametrize("closed", ["start", "end"])
def test_trailing_sums(spark, rows, closed):
    window_duration = timedelta(minutes=5)

    def is_in_window(event_time, window_end) -> bool:
        return (
            window_end - window_duration <= event_time < window_end
            if closed == "start"
            else window_end - window_duration < event_time <= window_end
        )

    expected = []
    for key, timestamp, row_id, _ in rows:
        window_rows = [
            row
            for row in rows
            if row[0] == key and row[3] is not None and is_in_window(row[1], timestamp)
        ]
        expected.append(
            (
                row_id,
                sum(row[3] for row in window_rows),
                min((row[1] for row in window_rows), default=None),
            )
        )

    result_df = with_trailing_sums(
        create_df(spark, SCHEMA, rows),
        ["key"],
        ["time", "id"],
        window_duration,
        {"total": F.col("value")},
        closed=closed,
        counted=F.isnotnull("value"),
        earliest="since",
    )
    assert values(result_df, "id", "total", "since") == expected


def test_medians(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(-9, 9) for _ in range(size)]
        for size in (1, 2, 3, 4, 100, 101)
    }
    rows = [
        (key, NOON, row_id, value)
        for key, group_values in groups.items()
        for row_id, value in enumerate(group_values)
    ]
    medians_df = doubled_medians(
        create_df(spark, SCHEMA, rows), ["key"], "value", "id", "twice"
    )
    assert dict(medians_df.collect()) == {
        key: 2 * statistics.median(group_values) for key, group_values in groups.items()
    }


def test_as_of_join_selects_version_effective_at_event_time(spark, rows):
    effective_time = NOON + timedelta(minutes=10)
    versions_df = create_df(
        spark,
        "key int, start timestamp_ntz, tag string",
        [(1, None, "a"), (1, effective_time, None), (2, effective_time, "b")],
    )
    joined_df = as_of_join(
        create_df(spark, SCHEMA, rows), versions_df, ["key"], ["time", "id"], "start"
    )
    expected_tags = {(1, False): "a", (2, True): "b"}
    assert values(joined_df, "id", "tag") == [
        (row_id, expected_tags.get((key, timestamp >= effective_time)))
        for key, timestamp, row_id, _ in rows
    ]
