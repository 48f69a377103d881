"""Near-duplicate detection using an exact Jaccard self-join on word shingles, based on the pigeonhole principle
(Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015).

Two similar sets differ in at most H shingles. Within a band of set sizes, all shingles are hash-partitioned into the
same segments. If each segment gets a probe budget of 0, 1 or 2 and the budgets sum to H + 1, some segment must differ
in fewer shingles than its budget. Each set is therefore added to an inverted index under its subset in each segment
and under that subset's one-deletion neighbours. It then probes the index with the budget allocation that yields the
fewest candidates. Every candidate pair is verified against the actual text.

Three optimizations keep the cost linear when texts have thousands of near duplicates. Identical sets are deduplicated
into one node. Shingles unique to a set are counted as differences up front instead of being indexed, and sets with
too many of them are pruned. For connected components, each node first tries a single partner with a matching segment,
after which only cross-component pairs are searched.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.arrays import mix64, sizes_to_offsets, slice_by_size, concat_ranges
from cardsieve.llm.frames import pack_rows, store, unpack_rows
from cardsieve.llm.shingles import (
    summarize_shingle_set,
    find_shared_shingles,
    shingle_set,
)
from cardsieve.operators.graphs import contract_to_stars
from cardsieve.operators.joins import lookup_join

# The single-partner phase searches this many segments per band and repeats while the fraction of pairs that pass
# verification exceeds this rate. Both values affect performance only, not results.
_TRIAL_SEGMENTS = 24
_MIN_SUCCESS_RATE = 0.25
_SHINGLES_PER_CHUNK = 1 << 16

_SIGNATURE_SCHEMA = "node long, band int, segment int, segments int, shingles int, signature long, whole boolean, indexed boolean"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: the Jaccard similarity of two texts' `width`-word shingle sets must be at least `threshold`."""

    threshold: Fraction = Fraction(3, 4)
    width: int = 5

    def __post_init__(self) -> None:
        if not (
            isinstance(self.threshold, Fraction)
            and 0 < self.threshold <= 1
            and self.width > 0
        ):
            raise ValueError(
                "the threshold must be a Fraction above 0 and up to 1, and the width positive"
            )

    def reach(self, size: Column, shared_count: Column) -> Column:
        """Return the maximum partner size for a set with only `shared_count` shingles that occur in other sets."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            F.call_function(
                "div",
                F.least(shared_count, size) * (numerator + denominator),
                F.lit(numerator),
            )
            - size
        )

    def allows(self, difference: Column, size: Column, partner_size: Column) -> Column:
        """Check whether sets of these sizes meet the threshold, given the size of their symmetric `difference`."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return difference * (denominator + numerator) <= (size + partner_size) * (
            denominator - numerator
        )


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum ID in its connected component.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle width forms a single
    shingle. Null or blank texts have no shingles and never match. The similarity threshold is inclusive. Duplicate
    rows are treated like any other duplicate texts. IDs may be duplicated or null, and `component_id` is null only if
    every ID in the component is null. Extra columns are ignored, texts are never truncated, and empty input produces
    empty output.

    Already connected pairs are never generated as candidates, so large near-duplicate clusters have linear cost.
    """
    members = _assign_groups(docs, similarity)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, component_ids, ["group"]).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one lowest-ID row per component, preserving all columns. See `find_near_duplicate_components`."""
    min_record = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "checksum")).alias(
        "first"
    )
    canonical_keys = (
        _assign_groups(docs, similarity)
        .groupBy("group")
        .agg(min_record)
        .select("first.doc_id", "first.checksum")
    )
    deduplicated = pack_rows(
        docs, key=F.struct("doc_id", F.xxhash64("text").alias("checksum"))
    ).dropDuplicates(["key"])
    return unpack_rows(
        deduplicated.join(
            canonical_keys.select(F.struct("*").alias("key")), "key", "left_semi"
        )
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from each row to its set.

    Each pair has the `left` and `right` digests and their `intersection` and `union` sizes. The mapping has each
    `doc_id` with the `size` and `digest` of its set. The number of pairs is quadratic in the size of a near-duplicate
    cluster. Edge cases are handled as in `find_near_duplicate_components`.
    """
    sets, nodes = _build_sets_and_nodes(docs, similarity)
    singletons = nodes.withColumns({"component": F.col("node"), "members": F.lit(1)})
    links = _verified(
        _generate_candidate_pairs(singletons, similarity), nodes, similarity
    )
    for join_key, output_col in (("node", "left"), ("partner", "right")):
        links = lookup_join(
            links,
            nodes.select(
                F.col("node").alias(join_key), F.col("digest").alias(output_col)
            ),
            [join_key],
        )
    return links.select("left", "right", "intersection", "union"), sets.select(
        "doc_id", "size", "digest"
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, text `checksum`, set `size` and a `group` key identifying its component."""
    sets, nodes = _build_sets_and_nodes(docs, similarity)
    labels = _find_components(nodes, similarity).select("digest", "component")
    is_empty = F.col("size") == 0
    group_key = F.struct(
        "component",
        F.when(F.col("component").isNull(), F.col("digest")).alias("digest"),
        *(F.when(is_empty, F.col(name)).alias(name) for name in ("doc_id", "checksum")),
    )
    return store(
        lookup_join(sets, labels, ["digest"], "left").select(
            "doc_id", "checksum", "size", group_key.alias("group")
        )
    )


def _build_sets_and_nodes(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return a shingle set summary per row, and one `node` with its `text` and `reach` per distinct candidate set."""
    texts = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(0)).cast("long").alias("owner"), "text"
    )
    texts = texts.withColumn("checksum", F.xxhash64("text"))
    summarized = texts.withColumn(
        "set", summarize_shingle_set("text", similarity.width)
    )
    sets = store(summarized.select("doc_id", "owner", "checksum", "set.*"))
    # Shared shingle counts are summed across rows with the same ID, which only loosens the bound.
    candidates = (
        _filter_candidate_sets(sets, texts, similarity)
        .select("owner", "checksum", "size", "digest")
        .distinct()
    )
    texts_by_set = texts.join(store(candidates), ["owner", "checksum"]).groupBy(
        "digest", "size"
    )
    nodes = store(
        texts_by_set.agg(F.first("text").alias("text")).withColumn(
            "owner", F.monotonically_increasing_id()
        )
    )
    # Filter again after deduplication, since an exact duplicate was enough to pass the first filter.
    return sets, store(
        _filter_candidate_sets(nodes, nodes, similarity).withColumnRenamed(
            "owner", "node"
        )
    )


def _filter_candidate_sets(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the `sets` that share enough shingles with other `texts` to have a possible match.

    Adds `fingerprints` (potentially shared shingles), `own` (unshared shingle count) and `reach` (maximum partner size).
    """
    occurrences = find_shared_shingles(
        texts, similarity.width, sets.agg(F.sum("size")).first()[0] or 0
    )
    fingerprints = F.collect_list("fingerprint").alias("fingerprints")
    shared_by_owner = occurrences.groupBy("owner").agg(
        F.count("*").alias("shared"), fingerprints
    )
    sets_with_counts = lookup_join(sets.where("size > 0"), shared_by_owner, ["owner"])
    size, shared_count, (numerator, denominator) = (
        F.col("size"),
        F.col("shared"),
        similarity.threshold.as_integer_ratio(),
    )
    candidates = sets_with_counts.where(shared_count * denominator >= size * numerator)
    return candidates.withColumns(
        {"own": size - shared_count, "reach": similarity.reach(size, shared_count)}
    ).drop("shared")


def _find_components(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Label each `node` and `digest` with its connected `component`.

    A cheap single-partner phase connects most of each cluster. The full similarity join then runs on all nodes that
    still share enough shingles with other components, so no cross-component link is missed.
    """
    labels = nodes.select(
        "node", "digest", F.col("node").alias("component"), F.lit(1).alias("members")
    )
    # Prefer the partner with the fewest unshared shingles, such as the original of many edited copies.
    partner_scores = nodes.select(
        "node", (F.col("reach") / F.col("size")).alias("promise")
    )
    segments = _build_segment_signatures(nodes, similarity, deletions=False).where(
        f"segment < {_TRIAL_SEGMENTS} AND shingles > 1"
    )
    segments = store(segments.select("node", "signature").join(partner_scores, "node"))
    should_continue = True
    while should_continue:
        pairs = store(
            _select_best_partners(segments.join(labels.drop("digest"), "node"))
        )
        links = store(_verified(pairs, nodes, similarity))
        labels = _merge_components(labels, links)
        should_continue = links.count() > _MIN_SUCCESS_RATE * pairs.count()

    labelled = store(
        nodes.drop("fingerprints", "digest")
        .join(labels, "node")
        .withColumnRenamed("node", "owner")
    )
    active_nodes = store(
        _filter_candidate_sets(labelled, labelled, similarity).withColumnRenamed(
            "owner", "node"
        )
    )
    return _merge_components(
        labels,
        store(
            _verified(
                _generate_candidate_pairs(active_nodes, similarity),
                active_nodes,
                similarity,
            )
        ),
    )


def _select_best_partners(segments: DataFrame) -> DataFrame:
    """Select each node's best partner in the largest component sharing a segment with it, unless that is its own."""
    top_candidate = F.max(F.struct("members", "promise", "component", "node")).alias(
        "offer"
    )
    candidates = lookup_join(
        segments, segments.groupBy("signature").agg(top_candidate), ["signature"]
    )
    best_partners = (
        candidates.groupBy("node", "component")
        .agg(F.max("offer").alias("offer"))
        .where("component != offer.component")
    )
    return best_partners.selectExpr(
        "node",
        "component",
        "offer.node AS partner",
        "offer.component AS partner_component",
    )


def _generate_candidate_pairs(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate (`node`, `partner`) candidate pairs that include every cross-component match.

    The node whose component has fewer `members` is the probe side. A text just below the threshold for a large
    cluster has many unshared segments to spend its probe budget on, so it retrieves few or none of the cluster's nodes.

    Each signature has two posting lists: one for nodes where it is a full segment, and one for nodes where it is a
    one-deletion neighbour. A deletion signature is only needed if it matches some node's full segment.
    """
    node_stats = nodes.select(
        "node", "size", "own", "reach", F.struct("members", "component").alias("rank")
    )
    full_signatures = (
        _build_segment_signatures(nodes, similarity, deletions=False)
        .select("signature")
        .distinct()
    )
    entries = lookup_join(
        _build_segment_signatures(nodes, similarity, deletions=True),
        full_signatures,
        ["signature"],
        "left_semi",
    )
    entries = store(entries.drop("shingles").join(node_stats, "node"))

    is_full = F.col("whole")
    full_key = F.col("signature")
    deletion_key = F.bitwise_not("signature")
    index_key = F.when(is_full, full_key).otherwise(deletion_key)
    index = entries.where("indexed").select(index_key, *node_stats.columns)
    index = index.toDF(
        "list",
        "partner",
        "partner_size",
        "partner_own",
        "partner_reach",
        "partner_rank",
    )
    # For pruning, summarize each component's nodes in a posting list by their most permissive bounds.
    bounds = [F.max(name).alias(name) for name in ("partner_size", "partner_reach")]
    bounds += [
        F.min("partner_size").alias("least_size"),
        F.min("partner_own").alias("partner_own"),
    ]
    component_stats = store(
        index.groupBy("list", "partner_rank").agg(F.count("*").alias("length"), *bounds)
    )
    posting_stats = component_stats.groupBy("list").agg(
        F.sum("length").alias("length"), F.max("partner_rank").alias("top_rank")
    )

    # Step 1 probes for an identical segment, and step 2 for a segment with one shingle added or removed.
    steps = entries.withColumn(
        "step", F.explode(F.sequence(2 - is_full.cast("int"), F.lit(2)))
    )
    steps = steps.withColumn(
        "list", F.when(is_full & (F.col("step") == 2), deletion_key).otherwise(full_key)
    )
    probes = store(
        _allocate_probes(
            lookup_join(steps, posting_stats, ["list"]).where("rank < top_rank"),
            similarity,
        )
    )

    is_needed = similarity.allows(
        F.expr("cheaper_steps + own + partner_own"),
        F.col("size"),
        F.col("partner_size"),
    )
    is_candidate = is_needed & F.expr("rank < partner_rank AND size <= partner_reach")
    probe_hits = lookup_join(probes, component_stats, ["list"]).where(
        is_candidate & F.expr("least_size <= reach")
    )
    pairs = lookup_join(
        probe_hits.select(*probes.columns, "partner_rank"),
        index,
        ["list", "partner_rank"],
    )
    candidates = pairs.where(is_candidate & F.expr("partner_size <= reach"))
    output_exprs = [
        "node",
        "rank.component",
        "partner",
        "partner_rank.component AS partner_component",
    ]
    return store(candidates.selectExpr(*output_exprs).distinct())


def _allocate_probes(steps: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select the probes of the lowest-cost steps that fill each node's probe budget in each band.

    `steps` must include every step that has an index hit. A probe is only needed for partners that can differ in at
    least `cheaper_steps` shingles.
    """
    cost = F.sum("length").over(
        Window.partitionBy("node", "band", "segment").orderBy("step")
    )
    # Step 2 includes the cost of step 1, so add a placeholder row to rank it even if it has no hits of its own.
    steps = steps.repartition("node", "band").withColumn(
        "blank", F.explode(F.sequence(F.lit(0), 2 - F.col("step")))
    )
    steps = steps.withColumns(
        {"step": F.expr("step + blank"), "length": F.expr("length * (1 - blank)")}
    )
    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    cheaper_steps = 2 * F.col("segments").cast("long") - F.dense_rank().over(
        cost_desc_window
    )
    ranked = (
        steps.withColumn("cost", cost)
        .withColumn("cheaper_steps", cheaper_steps)
        .where("blank = 0")
    )
    selected = ranked.where(
        similarity.allows(F.expr("cheaper_steps + own"), F.col("size"), F.col("reach"))
    )
    return selected.select(
        "list", "node", "size", "own", "reach", "rank", "cheaper_steps"
    )


def _build_segment_signatures(
    nodes: DataFrame, similarity: SimilarityConfig, *, deletions: bool
) -> DataFrame:
    """Compute a `signature` per node and segment, in every size band where the node may have a match.

    `indexed` is true in the node's own size band. If `deletions` is set, also emit one-deletion signatures, for which
    `whole` is false.
    """

    def generate_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["size"].to_numpy(), _SHINGLES_PER_CHUNK
            ):
                yield _compute_signature_batch(batch[row_slice], similarity, deletions)

    return nodes.select("node", "size", "reach", "fingerprints").mapInArrow(
        generate_signatures, _SIGNATURE_SCHEMA
    )


def _compute_signature_batch(
    nodes: pa.RecordBatch, similarity: SimilarityConfig, deletions: bool
) -> pa.RecordBatch:
    numerator, denominator = similarity.threshold.as_integer_ratio()
    sizes = nodes["size"].to_numpy()
    counts = nodes["fingerprints"].value_lengths().to_numpy()
    # Maximum set size per band. The segment count is one more than such a set's maximum difference from a partner.
    band_limits = np.cumsum(np.ceil(1.5 ** np.arange(56))).astype(np.int64)
    min_bands = np.searchsorted(band_limits, -(-sizes * numerator // denominator))
    band_counts = (
        np.searchsorted(band_limits, np.maximum(nodes["reach"].to_numpy(), sizes))
        - min_bands
        + 1
    )
    rows = np.repeat(np.arange(len(sizes)), band_counts)
    bands = concat_ranges(min_bands, band_counts)
    segment_counts = band_limits[bands] * (denominator - numerator) // numerator + 1

    # A signature is a sum of hashes, so each deletion signature takes a single subtraction.
    node_band_idx = np.repeat(np.arange(len(rows)), segment_counts)
    segments = concat_ranges(0, segment_counts)
    signatures = mix64(mix64(bands[node_band_idx] << 32 | segments))
    shingles = mix64(nodes["fingerprints"].flatten().to_numpy())[
        concat_ranges(sizes_to_offsets(counts)[rows], counts[rows])
    ]
    shingle_buckets = (shingles >> 33).view(np.int64) * np.repeat(
        segment_counts, counts[rows]
    ) >> 31
    shingle_buckets += np.repeat(sizes_to_offsets(segment_counts)[:-1], counts[rows])
    np.add.at(signatures, shingle_buckets, shingles)
    entry_buckets = np.arange(len(signatures))
    if deletions:
        entry_buckets = np.append(entry_buckets, shingle_buckets)
        signatures = np.append(signatures, signatures[shingle_buckets] - shingles)

    entry_node_band_idx = node_band_idx[entry_buckets]
    return pa.record_batch(
        {
            "node": nodes["node"].to_numpy()[rows][entry_node_band_idx],
            "band": bands.astype(np.int32)[entry_node_band_idx],
            "segment": segments.astype(np.int32)[entry_buckets],
            "segments": segment_counts.astype(np.int32)[entry_node_band_idx],
            "shingles": np.bincount(shingle_buckets, minlength=len(segments)).astype(
                np.int32
            )[entry_buckets],
            "signature": signatures.view(np.int64),
            "whole": np.arange(len(entry_buckets)) < len(segments),
            "indexed": (bands == np.searchsorted(band_limits, sizes)[rows])[
                entry_node_band_idx
            ],
        }
    )


def _verified(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (`node`, `partner`) pairs that meet the Jaccard threshold, adding `intersection` and `union` sizes."""

    @F.arrow_udf("intersection long, union long")
    def compute_overlap(texts: pa.Array, partner_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=4)(
            partial(shingle_set, width=similarity.width)
        )
        sizes = []
        for text, partner_text in zip(texts, partner_texts, strict=True):
            shingles = get_shingles(text.as_py())
            partner_shingles = get_shingles(partner_text.as_py())
            intersection_size = len(shingles & partner_shingles)
            sizes.append(
                {
                    "intersection": intersection_size,
                    "union": len(shingles) + len(partner_shingles) - intersection_size,
                }
            )
        return pa.array(sizes)

    texts = nodes.select("node", F.col("text").cast("binary"))
    text_pairs = lookup_join(
        lookup_join(pairs, texts, ["node"]),
        texts.toDF("partner", "partner_text"),
        ["partner"],
    )
    overlaps = text_pairs.withColumn(
        "sizes", compute_overlap.asNondeterministic()("text", "partner_text")
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    return overlaps.select(*pairs.columns, "sizes.*").where(
        F.col("intersection") * denominator >= F.col("union") * numerator
    )


def _merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by `links` and return each node's updated `component` and `members` count."""
    if links.isEmpty():
        return labels
    endpoint_cols = ["component", "partner_component"]
    root_mapping = contract_to_stars(
        links.select(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        )
    )
    relabelled = lookup_join(
        labels,
        root_mapping.withColumnRenamed("high", "component"),
        ["component"],
        "left",
    )
    relabelled = relabelled.select(
        "node", "digest", F.coalesce("low", "component").alias("component")
    )
    return store(
        lookup_join(
            relabelled,
            relabelled.groupBy("component").agg(F.count("*").alias("members")),
            ["component"],
        )
    )
