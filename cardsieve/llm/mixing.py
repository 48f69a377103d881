"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled and concatenated into a token stream, which is repeated for each epoch and split
into fixed-size blocks. Slot `i` of the mix is assigned the golden-ratio point `i / phi` modulo 1, and the cumulative
weights map that point to a source. Each source's slots are then ranked and joined to its blocks. In any contiguous
range of slots, each source is therefore within a few blocks of its target share.

The points are rounded to a lattice with one point per slot, so the full mix meets each target to the nearest token.
"""

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.frames import (
    hash_range_bucket,
    pack_rows,
    store,
    unpack_rows,
    with_offsets,
)
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ordered import OrderedGroups, running_count, running_sum
from cardsieve.session import shuffle_partitions

GOLDEN_RATIO = (1 + 5**0.5) / 2

# Bucketing points into cells of this size turns the point-to-source range join into an equi-join.
_POINTS_PER_CELL = 64
_DECIMAL_TYPE = "decimal(19, 0)"


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan. `placed` holds each input `row`, its source's plan and its `offset` in the source's stream."""

    placed: DataFrame
    schedule: DataFrame
    block_tokens: int
    seed: int

    def pieces(self) -> DataFrame:
        """Return the training order, with one row per document piece in each block, including the input columns.

        A piece starts at `slot_offset` within `slot`, belongs to the given `epoch` of its source, and covers `tokens`
        tokens of the document starting at `first_token`. All indices are zero-based.
        """
        return unpack_rows(
            self._pieces(self.placed),
            "slot",
            "slot_offset",
            "epoch",
            "first_token",
            "tokens",
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Repeat each planned document once per `epoch` in which it is at least partially read.

        `docs` may have gained columns since planning. Only the last scheduled document of each source is looked up,
        so a mix can be planned on a narrow projection and applied to the texts without shuffling them. Rows with the
        same ID and size get the same epochs.
        """
        last_position = F.max(F.struct("epoch", "draw")).alias("last")
        cutoffs = (
            self._pieces(self.placed.drop("row")).groupBy("source").agg(last_position)
        )
        joined = lookup_join(
            _with_shuffle_key(docs, self.seed),
            store(cutoffs),
            ["source"],
            match_nulls=True,
        )
        last_epoch = F.col("last.epoch") - (F.col("draw") > F.col("last.draw")).cast(
            "long"
        )
        epochs = _explode_range(
            F.lit(0), F.when((last_epoch >= 0) & (F.col("size") > 0), last_epoch)
        )
        return unpack_rows(joined.withColumn("epoch", epochs), "epoch")

    def usage(self) -> DataFrame:
        """Return each input row with `source_size`, `target`, its sampled token count `taken` and its `first_slot`."""
        join_keys = ["number", "offset", "size"]
        token_usage = self._pieces(self.placed.drop("row")).groupBy(*join_keys)
        token_usage = token_usage.agg(
            F.sum("tokens").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = lookup_join(self.placed, token_usage, join_keys, "left").withColumn(
            "taken", F.zeroifnull("taken")
        )
        return unpack_rows(joined, "source_size", "target", "taken", "first_slot")

    def _pieces(self, placed: DataFrame) -> DataFrame:
        sampled = placed.where("size > 0 AND offset < quota")
        sampled = sampled.withColumn(
            "epoch",
            _explode_range(F.lit(0), F.expr("(quota - offset - 1) div source_size")),
        )
        start = F.expr("epoch * source_size + offset")
        block = F.col("block")
        end = F.least(start + F.col("size"), F.col("quota"))
        blocks = _explode_range(
            _integer_divide(start, self.block_tokens),
            _integer_divide(end - 1, self.block_tokens),
        )
        pieces = sampled.withColumn("block", blocks)
        piece_start = F.greatest(start, block * self.block_tokens)
        return pieces.join(self.schedule, ["number", "block"]).withColumns(
            {
                "slot_offset": piece_start - block * self.block_tokens,
                "first_token": piece_start - start,
                "tokens": F.least(end, (block + 1) * self.block_tokens) - piece_start,
            }
        )


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the total token count of `docs`, allocated to sources by their `weights`.

    `docs` needs `doc_id`, `source` and `size` (in tokens), and `weights` needs `source` and `weight`. Each source is
    capped at `max_epochs` epochs, and the excess is redistributed among the others by weight until none exceeds its
    cap. The mix is deterministic for the same rows and `seed`, regardless of partitioning.

    Null is treated as a regular source. Multiple weights for a source are summed, and a source without a positive
    weight gets no tokens. Rows with a null or non-positive size are never sampled, and rows longer than a block span
    several blocks. Duplicate rows count as separate documents. Other columns are passed through unless an output
    column has the same name. Empty input produces an empty mix.
    """
    if budget < 0 or max_epochs < 1 or block_tokens < 1:
        raise ValueError(
            "the budget must not be negative, and the epochs and the block size must be positive"
        )
    spark = docs.sparkSession
    packed = store(_with_shuffle_key(docs, seed))
    source_sizes = packed.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = lookup_join(source_sizes, weights, ["source"], "left", match_nulls=True)
    sources = store(sources.withColumn("weight", F.greatest("weight", F.lit(0.0))))
    plan = store(
        _with_quotas_and_points(
            _with_token_targets(sources, budget, max_epochs), block_tokens
        )
    )

    packed = lookup_join(
        packed,
        plan.select("source", "number", "source_size", "target", "quota"),
        ["source"],
        match_nulls=True,
    )
    chunk = hash_range_bucket(spark, F.col("draw"))
    placed = with_offsets(
        packed,
        "offset",
        groups=["number"],
        chunk=chunk,
        order=["draw", "size"],
        size=F.col("size"),
    )
    return MixPlan(store(placed), store(_build_schedule(plan)), block_tokens, seed)


def golden_ratio_stride(num_points: int) -> int:
    """Return a low-discrepancy stride near `num_points / phi` that visits every point modulo `num_points`.

    Among nearby strides coprime to `num_points`, choose the one with the smallest sum of continued fraction terms.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_points
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(num_points / GOLDEN_RATIO)
    candidates = sorted(
        range(max(ideal_stride - 64, 1), ideal_stride + 65),
        key=lambda stride: abs(stride - ideal_stride),
    )
    return min(
        (stride for stride in candidates if gcd(stride, num_points) == 1),
        key=sum_partial_quotients,
    )


def _with_shuffle_key(docs: DataFrame, seed: int) -> DataFrame:
    """Pack each document into `row` and add `draw`, a seeded hash that determines its shuffled order."""
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    return pack_rows(
        docs,
        source=F.col("source"),
        size=size,
        draw=F.xxhash64(F.lit(seed), "doc_id", size),
    )


def _with_token_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` by water-filling: raise the tokens per unit weight until no new source hits its cap."""
    weight = F.col("weight")
    token_cap = F.col("source_size") * max_epochs
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * tokens_per_weight >= token_cap)
        total_tokens, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, token_cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * tokens_per_weight, token_cap.cast("double"))
            )
        tokens_per_weight = max(
            (budget * total_tokens - (capped_tokens or 0)) / uncapped_weight,
            tokens_per_weight,
        )
        prev_num_capped = num_capped


def _with_quotas_and_points(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's `number`, integer token `quota` and exclusive `end_point`, allocating one point per block."""
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "blocks", _integer_divide(F.col("quota") + block_tokens - 1, block_tokens)
    )
    return (
        OrderedGroups.of(sources, [], ["source"])
        .add(number=running_count(), end_point=running_sum("blocks"))
        .rows
    )


def _build_schedule(plan: DataFrame) -> DataFrame:
    """Map each `slot` to a source `number` and a `block` index within that source."""
    spark = plan.sparkSession
    num_slots = plan.agg(F.sum("blocks")).first()[0] or 0
    num_partitions = shuffle_partitions(spark)
    point = (
        F.col("slot").cast(_DECIMAL_TYPE)
        * F.lit(golden_ratio_stride(num_slots)).cast(_DECIMAL_TYPE)
        % max(num_slots, 1)
    )
    slots = (
        spark.range(num_slots, numPartitions=num_partitions)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
    )

    first = F.col("end_point") - F.col("blocks")
    last = F.col("end_point") - 1
    cells = _explode_range(
        _integer_divide(first, _POINTS_PER_CELL),
        _integer_divide(last, _POINTS_PER_CELL),
    ).alias("cell")
    source_ranges = plan.where("blocks > 0").select(
        "number", "blocks", "end_point", cells
    )
    assigned_slots = slots.withColumn(
        "cell", _integer_divide(F.col("point"), _POINTS_PER_CELL)
    ).join(store(source_ranges), "cell")
    assigned_slots = assigned_slots.where(F.col("point").between(first, last)).select(
        "slot", "number"
    )
    chunk = _integer_divide(F.col("slot"), num_slots // (4 * num_partitions) + 1)
    return with_offsets(
        assigned_slots,
        "block",
        groups=["number"],
        chunk=chunk,
        order=["slot"],
        size=F.lit(1),
    )


def _explode_range(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first.cast("long"), last))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
