"""Tests for source mixing: target sizes, block packing and even interleaving of sources."""

from collections import Counter, defaultdict
from math import gcd

import numpy as np
import pytest

from cardsieve.llm.mixing import golden_ratio_stride, mix_sources
from cardsieve.llm.recipe import assign_source_weights
from tests.llm.corpora import count_rows_by, with_conflicting_columns
from tests.support import create_df, settings

SOURCES = ["big"] * 600 + ["mid"] * 90 + ["tiny"] * 10
ROWS = [(doc_id, source, 5 + doc_id % 11) for doc_id, source in enumerate(SOURCES)]
WEIGHTS = [("big", 1.0), ("mid", 1.0), ("tiny", 2.0)]


def run_mix_sources(spark, rows, weights, **options):
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, source string, size long", rows).repartition(3)
    )
    return mix_sources(
        docs,
        create_df(spark, "source string, weight double", weights),
        block_tokens=16,
        **options
    )


@pytest.fixture(scope="module")
def planned(spark):
    return run_mix_sources(spark, ROWS, WEIGHTS)


def test_budget_redistributed_from_capped_source_can_cap_another(planned):
    rows = planned.usage().collect()
    sampled_tokens = Counter()
    sizes = {row.source: row.source_size for row in rows}
    targets = {row.source: row.target for row in rows}
    capped_targets = {"mid": 3 * sizes["mid"], "tiny": 3 * sizes["tiny"]}
    for row in rows:
        sampled_tokens[row.source] += row.taken
    assert (
        sampled_tokens
        == targets
        == capped_targets | {"big": sum(sizes.values()) - sum(capped_targets.values())}
    )
    assert all(
        (
            row.taken == 3 * row.size
            if row.source in capped_targets
            else row.taken <= row.size
        )
        for row in rows
    )


def test_blocks_are_full_and_sources_are_evenly_interleaved(planned):
    slots = defaultdict(list)
    for piece in planned.pieces().orderBy("slot_offset").collect():
        assert piece.slot_offset == sum(
            previous.tokens for previous in slots[piece.slot]
        )
        assert 0 <= piece.first_token < piece.first_token + piece.tokens <= piece.size
        slots[piece.slot].append(piece)
    assert sorted(slots) == list(range(len(slots)))
    assert sum(
        sum(piece.tokens for piece in pieces) != 16 for pieces in slots.values()
    ) <= len(WEIGHTS)
    for source, _ in WEIGHTS:
        source_mask = np.array(
            [slots[slot][0].source == source for slot in range(len(slots))]
        )
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 3


def test_order_depends_only_on_seed(spark, planned):
    columns = ("doc_id", "epoch", "slot")
    order = count_rows_by(planned.pieces(), *columns)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            count_rows_by(
                run_mix_sources(spark, ROWS[::-1], WEIGHTS).pieces(), *columns
            )
            == order
        )
    assert (
        count_rows_by(run_mix_sources(spark, ROWS, WEIGHTS, seed=1).pieces(), *columns)
        != order
    )


def test_resample_emits_each_document_once_per_scheduled_epoch(spark, planned):
    resampled_df = planned.resample(
        with_conflicting_columns(
            create_df(spark, "doc_id long, source string, size long", ROWS)
        )
    )
    columns = ("doc_id", "epoch", "draw")
    assert count_rows_by(resampled_df, *columns) == count_rows_by(
        planned.pieces().where("first_token = 0"), *columns
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, None, 10),
        (1, None, 10),
        (None, None, 10),
        (2, "a", None),
        (3, "a", 0),
        (4, "a", 9000),
        (5, "b", 70),
    ]
    weights = [
        (None, 1.0),
        ("a", 0.5),
        ("a", 0.5),
        ("b", None),
        ("c", 1.0),
        ("absent", 9.0),
    ]
    usage = run_mix_sources(
        spark, [*rows, (6, "c", 0), (7, "unweighted", 100)], weights
    ).usage()
    expected = [
        (1, 30),
        (1, 30),
        (None, 30),
        (2, 0),
        (3, 0),
        (4, 9110),
        (5, 0),
        (6, 0),
        (7, 0),
    ]
    assert count_rows_by(usage, "doc_id", "taken", "offset") == Counter(
        (*row, "mine") for row in expected
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = create_df(
        spark,
        "source string",
        [(source,) for source in ["😀", None, "a", "B", "～", "a", ""]],
    )
    assert dict(assign_source_weights(docs).collect()) == {
        "": 1,
        "B": 2,
        "a": 3,
        "～": 1,
        "😀": 2,
        None: 3,
    }


@pytest.mark.parametrize("count", [0, 1, 2, 6, 30030, 10**12])
def test_stride_is_coprime_with_count(count):
    assert gcd(golden_ratio_stride(count), count) == 1
