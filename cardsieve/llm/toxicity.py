"""Toxicity scoring with a recurrent network applied to overlapping windows of each text.

Each word's input is its word embedding concatenated with the sum of its character 4-gram embeddings, which
generalize to unseen inflections and spellings. A text's score is the maximum over its windows, so a single insult is
not diluted by a long text. Within a window, a word is masked from its third occurrence on, so that repetition alone
does not make a weakly toxic word score as an insult.

Labels are per text, not per window. Training therefore alternates between selecting each text's highest-scoring
window and fitting on all windows selected so far. It runs in one process on a bounded sample; scoring is a scan
without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm import recurrent
from cardsieve.llm.arrays import (
    changes,
    mix64,
    sizes_to_offsets,
    find_segment_indices,
    slice_by_size,
    concat_ranges,
)
from cardsieve.llm.frames import store, with_struct_fields
from cardsieve.llm.texts import ALPHANUMERIC, Texts, Words, iter_text_slices
from cardsieve.operators.joins import lookup_join

WINDOW_WORDS = 48
STRIDE_WORDS = 40
MAX_OCCURRENCES_PER_WINDOW = 2
EMBEDDING_SIZE = 4
HIDDEN_SIZE = 8
TABLE_BITS = 18

_WINDOWS_PER_BATCH = 512
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is capped at `max_texts` distinct texts and `max_bytes`, half per class."""

    max_texts: int = 10_000
    max_bytes: int = 24 << 20
    rounds: int = 3
    steps_per_round: int = 80
    batch_size: int = 128
    learning_rate: float = 0.03
    embedding_rate: float = 0.3
    disguised_share: float = 0.3
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> recurrent.Weights:
    """Train a model on the `text` of the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Returns a dictionary of arrays that can be saved with `numpy.savez`. Texts are sampled by hash, and each class is
    reweighted to its true frequency. Duplicate texts count once and take their majority label, with ties treated as
    toxic. Null ids, texts and labels are ignored, as are texts that exceed the sample's byte budget.
    With no training examples, the model predicts every text as non-toxic.
    """
    texts, toxic, sample_weights = _sample_training_data(docs, labels, config)
    return fit(texts, toxic, sample_weights, config)


def score_toxicity(
    docs: DataFrame, model: recurrent.Weights, threshold: float = 0.5
) -> DataFrame:
    """Add each `text`'s toxicity `score` (0 to 1), `predicted` label (1 or 0) and `worst_passage`.

    A score equal to `threshold` counts as toxic. If windows tie, the first is used as the passage. The only input
    is the text, untruncated and with ASCII letters lowercased. A null text, or one without words, is scored as one
    empty window. Duplicate rows are each scored, output columns replace existing columns of the same name, and empty
    input produces empty output.
    """
    # The embedding tables have a fixed size of 8 MB.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, predicted int, worst_passage string")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        chunks = (
            Texts.of(texts[row_slice])
            for row_slice in iter_text_slices(texts, _CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [
                _predict_batch(broadcast_model.value, chunk, threshold)
                for chunk in chunks
            ]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    return with_struct_fields(docs, predict_toxicity.asNondeterministic()("text"))


def fit(
    texts: list[bytes],
    toxic: np.ndarray,
    sample_weights: np.ndarray,
    config: TrainingConfig,
) -> recurrent.Weights:
    """Train a model on labelled examples, where `sample_weights` is the number of texts each one represents."""
    rng = np.random.default_rng(config.seed)
    model = recurrent.init_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng)
    optimizer = recurrent.Adam(model)
    model["output_bias"] += np.log(
        (sample_weights[toxic].sum() + 1) / (sample_weights[~toxic].sum() + 10)
    )
    model |= {
        name: np.zeros((1 << TABLE_BITS, EMBEDDING_SIZE), np.float32)
        for name in ("words", "grams")
    }
    if not texts:
        return model

    slices = list(slice_by_size(np.array([len(text) for text in texts]), _CHUNK_BYTES))

    def iter_chunks() -> Iterator[TextWindows]:
        """Yield the sample's windows by chunk, recomputed on each pass as caching takes ten times the texts' memory."""
        return (TextWindows.of(Texts.joining(texts[row_slice])) for row_slice in slices)

    _init_embeddings(model, iter_chunks(), [toxic[row_slice] for row_slice in slices])
    sampling_probs = sample_weights**0.5 / (sample_weights**0.5).sum()
    # Keep training on earlier windows and decay the learning rate, so later rounds cannot undo earlier learning.
    passages_by_round: list[list[bytes]] = []
    for round_index in range(config.rounds):
        score_fn = TextWindows.logits if round_index else TextWindows.evidence
        passages_by_round.append(
            [
                passage
                for chunk in iter_chunks()
                for passage in chunk.passages(chunk.worst(score_fn(chunk, model)))
            ]
        )
        for step in range(config.steps_per_round):
            batch = rng.choice(len(texts), config.batch_size, p=sampling_probs)
            sampled_pairs = zip(
                rng.integers(len(passages_by_round), size=len(batch)),
                batch,
                strict=True,
            )
            windows = TextWindows.of(
                Texts.joining(
                    [
                        passages_by_round[source_round][index]
                        for source_round, index in sampled_pairs
                    ]
                )
            )
            windows = windows.disguised(config.disguised_share, rng)
            logits, backward = recurrent.forward(
                model, *windows.inputs(windows.vectors(model))
            )
            batch_weights = sample_weights[batch] / sampling_probs[batch]
            d_logits = (
                (recurrent.sigmoid(logits) - toxic[batch])
                * batch_weights
                / batch_weights.sum()
            )
            gradients, d_inputs = backward(d_logits.astype(np.float32))
            decay = (1 - step / config.steps_per_round) * (
                1 - round_index / config.rounds
            )
            optimizer.step(gradients, config.learning_rate * decay)
            windows.shift_embeddings(model, -config.embedding_rate * decay * d_inputs)
    return model


@dataclass(frozen=True)
class TextWindows:
    """Overlapping windows over a batch of texts. Each distinct word gets a vocabulary id and is embedded once."""

    texts: Texts
    words: Words
    # Vocabulary id per word, embedding rows per vocabulary entry and per 4-gram, and vocabulary id per 4-gram.
    kinds: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_kinds: np.ndarray
    # For each word, the position of the same word `MAX_OCCURRENCES_PER_WINDOW` occurrences earlier, or -1.
    earlier_uses: np.ndarray
    # Start and stop word indices of each window, and the index of each text's first window.
    firsts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Self:
        """Build windows that cover every word in `texts`. A text without words gets one empty window."""
        words = Words.of(texts.lower(), ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        padded_vocab = Texts.joining(
            [b" %b " % word for word in encoded.dictionary.to_pylist()]
        )
        gram_counts = np.diff(padded_vocab.offsets) - 3
        grams = np.ndarray(
            len(padded_vocab.data), "<u4", padded_vocab.data + bytes(4), strides=1
        )
        window_counts = 1 - (
            -np.maximum(words.counts - WINDOW_WORDS, 0) // STRIDE_WORDS
        )
        window_starts = np.repeat(
            words.offsets[:-1], window_counts
        ) + STRIDE_WORDS * concat_ranges(0, window_counts)
        return cls(
            texts,
            words,
            kinds=encoded.indices.to_numpy(),
            word_rows=_embedding_indices(Words.of(padded_vocab, ALPHANUMERIC).hashes()),
            gram_rows=_embedding_indices(
                mix64(grams[concat_ranges(padded_vocab.offsets[:-1], gram_counts)])
            ),
            gram_kinds=np.repeat(
                np.arange(len(padded_vocab), dtype=np.int32), gram_counts
            ),
            earlier_uses=_count_prior_occurrences(encoded.indices.to_numpy()),
            firsts=window_starts,
            stops=np.minimum(
                window_starts + WINDOW_WORDS,
                np.repeat(words.offsets[1:], window_counts),
            ),
            offsets=sizes_to_offsets(window_counts),
        )

    def disguised(self, oov_rate: float, rng: np.random.Generator) -> Self:
        """Simulate out-of-vocabulary words by randomizing rows for `oov_rate` of the vocabulary and some of its 4-grams.

        This augmentation keeps the network from relying on whole words, so that it can recognize a stem alone.
        """

        def randomize_rows(rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
            return np.where(mask, rng.integers(1 << TABLE_BITS, size=len(rows)), rows)

        word_mask = rng.random(len(self.word_rows)) < oov_rate
        gram_mask = word_mask[self.gram_kinds] & (rng.random(len(self.gram_rows)) < 0.4)
        return replace(
            self,
            word_rows=randomize_rows(self.word_rows, word_mask),
            gram_rows=randomize_rows(self.gram_rows, gram_mask),
        )

    def vectors(self, model: recurrent.Weights) -> np.ndarray:
        """Return the input vector of each vocabulary entry, followed by a row of zeros for padding."""
        vectors = np.zeros((len(self.word_rows) + 1, 2 * EMBEDDING_SIZE), np.float32)
        vectors[:-1, :EMBEDDING_SIZE] = model["words"].take(self.word_rows, axis=0)
        for index, feature in enumerate(
            model["grams"].take(self.gram_rows, axis=0).T, EMBEDDING_SIZE
        ):
            vectors[:, index] = np.bincount(self.gram_kinds, feature, len(vectors))
        return vectors

    def inputs(
        self, vectors: np.ndarray, window_slice: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the network inputs for the selected windows and a mask of the time steps that hold a word."""
        vocab_ids = self._grid(window_slice)
        return vectors.take(vocab_ids, axis=0), vocab_ids >= 0

    def logits(self, model: recurrent.Weights) -> np.ndarray:
        """Compute the network's logit for every window."""
        vectors = self.vectors(model)
        batch_slices = (
            slice(start, start + _WINDOWS_PER_BATCH)
            for start in range(0, len(self.firsts), _WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [
                recurrent.forward(model, *self.inputs(vectors, window_slice))[0]
                for window_slice in batch_slices
            ]
        )

    def evidence(self, model: recurrent.Weights) -> np.ndarray:
        """Compute a heuristic toxicity score for every window from the initial embeddings alone."""
        return (self.vectors(model).sum(axis=1) ** 2)[self._grid(slice(None))].sum(
            axis=0
        )

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort(
            (-scores, find_segment_indices(self.offsets, np.arange(len(scores))))
        )[self.offsets[:-1]]

    def passages(self, window_indices: np.ndarray) -> list[bytes]:
        """Return the original text of the given windows."""
        window_starts = self.firsts[window_indices]
        window_stops = self.stops[window_indices]
        byte_starts, byte_ends = np.zeros((2, len(window_indices)), np.int64)
        non_empty = window_stops > window_starts
        byte_starts[non_empty], byte_ends[non_empty] = (
            self.words.starts[window_starts[non_empty]],
            self.words.ends[window_stops[non_empty] - 1],
        )
        return self.texts.pieces(byte_starts, byte_ends)

    def shift_embeddings(
        self, model: recurrent.Weights, input_updates: np.ndarray
    ) -> None:
        """Scatter-add updates to the `inputs` of all windows into the corresponding embedding rows."""
        updates = np.zeros((len(self.word_rows) + 1, 2 * EMBEDDING_SIZE), np.float32)
        np.add.at(updates, self._grid(slice(None)), input_updates)
        np.add.at(model["words"], self.word_rows, updates[:-1, :EMBEDDING_SIZE])
        np.add.at(
            model["grams"], self.gram_rows, updates[self.gram_kinds, EMBEDDING_SIZE:]
        )

    def uses(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return the distinct (text index, embedding row) pairs for each embedding table."""
        text_indices, vocab_ids = _distinct_pairs(
            np.repeat(np.arange(len(self.texts)), self.words.counts), self.kinds
        )
        gram_counts = np.bincount(self.gram_kinds, minlength=len(self.word_rows))
        gram_rows = self.gram_rows[
            concat_ranges(
                sizes_to_offsets(gram_counts)[vocab_ids], gram_counts[vocab_ids]
            )
        ]
        return {
            "words": _distinct_pairs(text_indices, self.word_rows[vocab_ids]),
            "grams": _distinct_pairs(
                np.repeat(text_indices, gram_counts[vocab_ids]), gram_rows
            ),
        }

    def _grid(self, window_slice: slice) -> np.ndarray:
        """Return vocabulary ids by time step and window, with -1 for padding and words over the occurrence limit."""
        positions = self.firsts[window_slice] + np.arange(WINDOW_WORDS)[:, None]
        vocab_ids = np.full(positions.shape, -1)
        mask = positions < self.stops[window_slice]
        if mask.any():
            mask &= (
                self.earlier_uses.take(positions, mode="clip")
                < self.firsts[window_slice]
            )
        vocab_ids[mask] = self.kinds[positions[mask]]
        return vocab_ids


def _embedding_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - TABLE_BITS).astype(np.int32)


def _count_prior_occurrences(kinds: np.ndarray) -> np.ndarray:
    kinds, positions = _distinct_pairs(kinds.astype(np.int64), np.arange(len(kinds)))
    lagged = slice(-MAX_OCCURRENCES_PER_WINDOW)
    current = slice(MAX_OCCURRENCES_PER_WINDOW, None)
    prior_positions = np.full(len(positions), -1)
    prior_positions[positions[current]] = np.where(
        kinds[lagged] == kinds[current], positions[lagged], -1
    )
    return prior_positions


def _distinct_pairs(
    high_bits: np.ndarray, low_bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(high_bits << 32 | low_bits)
    pairs = pairs[changes(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _init_embeddings(
    model: recurrent.Weights, chunks: Iterator[TextWindows], labels: list[np.ndarray]
) -> None:
    """Initialize each embedding's first dimension to a conservative log ratio of toxic to clean document frequency.

    Gradient descent alone would need many passes to find the few discriminative words in a long text.
    """
    counts = {name: np.zeros(2 << TABLE_BITS) for name in ("words", "grams")}
    for chunk, toxic in zip(chunks, labels, strict=True):
        for name, (text_indices, rows) in chunk.uses().items():
            counts[name] += np.bincount(
                2 * rows + toxic[text_indices], minlength=2 << TABLE_BITS
            )
    for name, class_counts in counts.items():
        clean, toxic = class_counts.reshape(-1, 2).T
        # Lower bound of the Wilson score interval for the toxic proportion, at three standard deviations.
        totals = np.maximum(clean + toxic, 1)
        lower_bound = np.clip(
            (toxic + 4.5 - 3 * np.sqrt(toxic * clean / totals + 2.25)) / (totals + 9),
            1e-9,
            None,
        )
        log_ratio = np.log(
            lower_bound / (1 - lower_bound) * (clean.sum() + 1) / (toxic.sum() + 1)
        )
        model[name][:, 0] = np.maximum(log_ratio - 0.5, 0)


def _predict_batch(
    model: recurrent.Weights, texts: Texts, threshold: float
) -> pa.StructArray:
    windows = TextWindows.of(texts)
    logits = windows.logits(model)
    top_windows = windows.worst(logits)
    # Round off floating-point noise that depends on which windows are batched in the same matrix multiplication.
    scores = recurrent.sigmoid(logits[top_windows].astype(float).round(3))
    passages = pa.array(windows.passages(top_windows), pa.binary()).view(pa.string())
    predicted = (scores >= threshold).astype(np.int32)
    return pa.StructArray.from_arrays(
        [scores, predicted, passages], ["score", "predicted", "worst_passage"]
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return a stratified sample of texts, their labels and their weights (labelled texts represented by each)."""
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("draw"), F.col("text").cast("binary")
    ).dropna()
    votes = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    votes = votes.groupBy("doc_id").agg(F.avg("toxic").alias("vote"))
    labelled = lookup_join(
        texts.select("doc_id", "draw", F.length("text").alias("bytes")),
        votes,
        ["doc_id"],
    )
    examples = store(
        labelled.groupBy("draw", "bytes").agg((F.avg("vote") >= 0.5).alias("toxic"))
    )

    selected_by_hash = {}
    for toxic, class_count in examples.groupBy("toxic").count().collect():
        remaining_bytes, text_hashes = config.max_bytes // 2, []
        # Pre-filter by hash so that each task does not return a full sample's worth of candidates.
        is_candidate = F.col("draw") / 2.0**64 + 0.5 <= config.max_texts / class_count
        candidates = examples.where((F.col("toxic") == toxic) & is_candidate)
        for text_hash, size, _ in candidates.orderBy("draw").take(
            config.max_texts // 2
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
                text_hashes.append(text_hash)
        selected_by_hash |= {
            text_hash: (toxic, class_count / len(text_hashes))
            for text_hash in text_hashes
        }

    sample_keys = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(list(selected_by_hash), pa.int64())})
    )
    sample = (
        texts.join(F.broadcast(sample_keys), "draw")
        .groupBy("draw")
        .agg(F.first("text").alias("text"))
    )
    sample = sorted(sample.collect())
    toxic, sample_weights = (
        np.array([selected_by_hash[row.draw] for row in sample]).reshape(-1, 2).T
    )
    return [bytes(row.text) for row in sample], toxic.astype(bool), sample_weights
