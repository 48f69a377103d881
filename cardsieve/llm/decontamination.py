"""Detect and remove benchmark contamination in training data using a generalised suffix automaton.

The automaton accepts exactly the word sequences that occur in benchmark items (Blumer et al., "The Smallest Automaton
Recognizing the Subwords of a Text", 1985). Running a document through it yields the longest match ending at each
word, in time linear in the document length. The automaton is broadcast, so the corpus is scanned but not shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.arrays import (
    changes,
    merge_spans,
    sizes_to_offsets,
    find_segment_indices,
)
from cardsieve.llm.frames import (
    hash_range_bucket,
    pack_rows,
    store,
    unpack_rows,
    with_offsets,
)
from cardsieve.llm.texts import (
    ALPHANUMERIC,
    CHUNK_BYTES,
    SPANS_TYPE,
    Texts,
    Words,
    flatten_spans,
    to_span_lists,
    iter_text_slices,
)
from cardsieve.operators.joins import lookup_join

MAX_BLOCK_BYTES = 2 << 20

_MATCHES_SCHEMA = f"longest_match long, item_ids array<string>, spans {SPANS_TYPE}"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, {_MATCHES_SCHEMA}, clean_text string"
)


def decontaminate(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    item_coverage: float = 1.0,
    max_coverage: float = 0.5,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Find and remove passages in each document's `text` that match the `text` of a `benchmark` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A match counts as a hit
    once it has `window` words or covers the fraction `item_coverage` of an item, so short items can match in full.
    The following columns are added to `docs_df`, replacing any with the same name:

    - `n_words` and `n_hit`: the total word count and the number of words inside hits
    - `longest_match`: the length of the longest word sequence shared with any item, whether or not it is a hit
    - `item_ids`: the distinct ids of the items that were hit, as sorted strings
    - `spans` and `clean_text`: the zero-based, end-exclusive ranges of hit words, and the text with them removed
    - `rejected`: whether the fraction of words inside hits exceeds `max_coverage`

    Null text has no words and yields an empty `clean_text`. Items without words never match, items with a null id
    match but are omitted from `item_ids`, and items sharing an id count as one. Duplicate rows get the same result,
    and an empty benchmark leaves all text unchanged. Documents are never truncated.

    Each automaton holds up to `max_block_bytes` of items, plus one item. A larger benchmark requires one corpus scan
    per block, and matches from earlier blocks are joined into the final scan.
    """
    if window < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "the window must be positive and the item coverage a share above zero"
        )
    spark = docs_df.sparkSession
    df = pack_rows(docs_df, text=F.col("text"), digest=F.sha2("text", 256))
    *prior_blocks, last_block = _split_benchmark(benchmark, max_block_bytes)

    def match_block(block_df: DataFrame, prior_matches: Column) -> Column:
        return _contamination_column(
            spark,
            SuffixAutomaton.of(block_df.toArrow(), window, item_coverage),
            prior_matches,
        ).alias("found")

    prior_matches = no_matches = F.lit(None).cast(f"struct<{_MATCHES_SCHEMA}>")
    matches_df = None
    for block_df in prior_blocks:
        found_df = df.select("digest", match_block(block_df, no_matches)).where(
            "found.longest_match > 0"
        )
        found_df = found_df.select(
            "digest", "found.longest_match", "found.item_ids", "found.spans"
        ).distinct()
        matches_df = store(
            found_df
            if matches_df is None
            else _merge_matches(matches_df.union(found_df))
        )
    if prior_blocks:
        df, prior_matches = lookup_join(df, matches_df, ["digest"], "left"), F.struct(
            "longest_match", "item_ids", "spans"
        )
    df = df.select("row", match_block(last_block, prior_matches)).select(
        "row", "found.*"
    )
    df = df.withColumn("rejected", F.col("n_hit") > max_coverage * F.col("n_words"))
    return unpack_rows(df, *df.columns[1:])


@dataclass
class SuffixAutomaton:
    """A word-level suffix automaton. States are list indexes, with 0 as the root. Tokens index into `vocabulary`."""

    vocabulary: pa.Array
    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]
    # Hit state -> hit length in words -> ids of the matching items.
    hits: dict[int, dict[int, set[str | None]]]
    # The nearest hit state along each state's suffix links, or 0 if there is none.
    nearest_hit: list[int]

    @classmethod
    def of(cls, items: pa.Table, window: int, item_coverage: float) -> Self:
        """Build an automaton from a table with `item_id` and `text` columns."""
        words = Words.of(Texts.of(items["text"]).lower(), ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        tokens = encoded.indices.to_pylist()
        sequences = [tokens[start:end] for start, end in pairwise(words.offsets)]
        automaton = cls(
            encoded.dictionary,
            moves=[{}],
            links=[-1],
            lengths=[0],
            hits={},
            nearest_hit=[],
        )
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = automaton._extend(state, token)
        for item_id, sequence in zip(
            items["item_id"].to_pylist(), sequences, strict=True
        ):
            automaton._mark(
                item_id, sequence, min(window, ceil(item_coverage * len(sequence)))
            )
        automaton._link_hits()
        return automaton

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token. Tokens must be in the vocabulary."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = match_length = 0
        for token in tokens:
            while token not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state][token]
            match_length += 1
            yield state, match_length

    def hits_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, set[str | None]]]:
        """Yield the length and item ids of each hit that is a suffix of the given match."""
        while state := self.nearest_hit[state]:
            yield from (
                (length, item_ids)
                for length, item_ids in self.hits[state].items()
                if length <= match_length
            )
            state = self.links[state]

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._state_after(state, token)
        new_state = self._add_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._state_after(state, token)
        return new_state

    def _state_after(self, state: int, token: int) -> int:
        """Return the state whose longest sequence is that of `state` plus `token`, cloning the target if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state][token] == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _mark(self, item_id: str | None, sequence: list[int], hit_length: int) -> None:
        state = 0
        for prefix_length, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.lengths[self.links[state]] >= hit_length:
                state = self.links[state]
            if prefix_length >= hit_length:
                self.hits.setdefault(state, {}).setdefault(hit_length, set()).add(
                    item_id
                )

    def _link_hits(self) -> None:
        self.nearest_hit = [0] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.lengths.__getitem__):
            self.nearest_hit[state] = (
                state if state in self.hits else self.nearest_hit[self.links[state]]
            )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark items into one or more blocks of bounded size."""
    df = benchmark.select(F.col("item_id").cast("string"), "text").where(
        F.col("text") != ""
    )
    size = F.octet_length("text")
    total_bytes = df.agg(F.sum(size)).first()[0] or 0
    if total_bytes <= max_bytes:
        return [df]
    df = df.withColumn("draw", F.xxhash64("item_id", "text"))
    bucket = hash_range_bucket(df.sparkSession, F.col("draw"))
    df = store(
        with_offsets(
            df,
            "offset",
            groups=[],
            chunk=bucket,
            order=["draw", "item_id", "text"],
            size=size,
        )
    )
    return [
        df.where(F.col("offset").between(start, start + max_bytes - 1))
        for start in range(0, total_bytes, max_bytes)
    ]


def _merge_matches(matches_df: DataFrame) -> DataFrame:
    """Merge the match rows for each text digest (at most two) into one row."""
    array_aggs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("item_ids", "spans")
    )
    return matches_df.groupBy("digest").agg(
        F.max("longest_match").alias("longest_match"), *array_aggs
    )


def _contamination_column(
    spark: SparkSession, automaton: SuffixAutomaton, prior_matches: Column
) -> Column:
    """Return a struct column of contamination results for `text`, merged with `prior_matches`."""
    automaton_broadcast = spark.sparkContext.broadcast(vars(automaton))

    @F.arrow_udf(_CONTAMINATION_SCHEMA)
    def match_benchmark(texts: pa.Array, prior: pa.Array) -> pa.Array:
        local_automaton = SuffixAutomaton(**automaton_broadcast.value)
        # Each chunk's lookup rehashes the vocabulary, so chunks must be large enough to amortize that cost.
        chunks = iter_text_slices(
            texts, CHUNK_BYTES + 4 * local_automaton.vocabulary.nbytes
        )
        return pa.concat_arrays(
            [
                _detect_contamination(
                    local_automaton, Texts.of(texts[chunk]), prior[chunk]
                )
                for chunk in chunks
            ]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    return match_benchmark.asNondeterministic()("text", prior_matches)


def _detect_contamination(
    automaton: SuffixAutomaton, texts: Texts, prior_matches: pa.StructArray
) -> pa.StructArray:
    words = Words.of(texts.lower(), ALPHANUMERIC)
    prior_longest, prior_item_ids, prior_spans = prior_matches.flatten()
    longest = prior_longest.fill_null(0).to_pylist()
    item_ids = [set(ids or ()) for ids in prior_item_ids.to_pylist()]
    hits = list(zip(*flatten_spans(words.offsets, prior_spans), strict=True))
    nearest_hit = automaton.nearest_hit
    for row, start, tokens in _iter_vocabulary_runs(words, automaton.vocabulary):
        for end, (state, match_length) in enumerate(
            automaton.stream(tokens), start + 1
        ):
            if match_length > longest[row]:
                longest[row] = match_length
            if nearest_hit[state]:
                for hit_length, hit_item_ids in automaton.hits_ending(
                    state, match_length
                ):
                    hits.append((end - hit_length, end, row))
                    item_ids[row] |= hit_item_ids

    starts, ends = merge_spans(*np.array(hits, np.int64).reshape(-1, 3).T)
    clean_texts = texts.without(words.starts[starts], words.ends[ends - 1])
    columns = {
        "n_words": words.counts,
        "n_hit": np.diff(
            sizes_to_offsets(ends - starts)[np.searchsorted(starts, words.offsets)]
        ),
        "longest_match": longest,
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        "spans": to_span_lists(words.offsets, starts, ends),
        "clean_text": pa.array(list(clean_texts), pa.binary()).view(pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()


def _iter_vocabulary_runs(
    words: Words, vocabulary: pa.Array
) -> Iterator[tuple[int, int, list[int]]]:
    """Iterate over runs of in-vocabulary words as (row index, start word index, tokens). Matches never cross runs."""
    tokens = pc.index_in(words.spellings(), vocabulary).fill_null(-1).to_numpy()
    positions = np.flatnonzero(tokens >= 0)
    row_indices = find_segment_indices(words.offsets, positions)
    known_tokens = tokens[positions].tolist()
    run_starts = np.flatnonzero(
        changes(row_indices, positions - np.arange(len(positions)))
    )
    runs = (
        known_tokens[start:end]
        for start, end in pairwise([*run_starts.tolist(), len(known_tokens)])
    )
    return zip(
        row_indices[run_starts].tolist(),
        positions[run_starts].tolist(),
        runs,
        strict=True,
    )
