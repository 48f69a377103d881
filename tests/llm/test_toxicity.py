"""Tests for the toxicity model's gradients and its predictions on unseen texts."""

import numpy as np
import pytest

from cardsieve.llm import recurrent, toxicity
from cardsieve.llm.texts import Texts
from cardsieve.llm.toxicity import (
    TrainingConfig,
    TextWindows,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    count_rows_by,
    documents,
    insulting,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df

EXAMPLES = [
    (n, (insulting if n % 5 == 0 else prose)(n, 5 + n % 150)) for n in range(600)
]
LABELS = [(n, int(n % 5 == 0)) for n in range(600)]


def train(spark, rows, labels, config):
    labels = with_conflicting_columns(
        create_df(spark, "doc_id long, toxic int", labels)
    )
    return train_toxicity(
        with_conflicting_columns(documents(spark, rows)), labels, config
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (5, 1), (700, 1), (701, 0), (999, 1)]
    rows = [*EXAMPLES, EXAMPLES[0], (700, None), (701, ""), (None, "unknown")]
    return train(spark, rows, LABELS + edge_case_labels, TrainingConfig())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in recurrent.init_weights(3, 2, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = recurrent.forward(weights, inputs, mask)[1](d_outputs)
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.forward(weights, inputs, mask)[0] @ d_outputs)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_windows_overlap_and_cover_every_word():
    windows = TextWindows.of(Texts.joining([b"word " * count for count in range(200)]))
    for text_index in range(200):
        window_slice = slice(*windows.offsets[text_index : text_index + 2])
        starts = windows.firsts[window_slice]
        stops = windows.stops[window_slice]
        assert [starts[0], stops[-1]] == windows.words.offsets[
            text_index : text_index + 2
        ].tolist()
        assert (starts[1:] < stops[:-1]).all()


def test_window_mask_keeps_first_two_occurrences_of_each_word():
    rng = np.random.default_rng(0)
    texts = [
        [b"w%d" % word_id for word_id in rng.integers(20, size=count)]
        for count in (0, 1, 2, 3, 48, 300)
    ]
    windows = TextWindows.of(Texts.joining([b" ".join(text) for text in texts]))
    words = sum(texts, [])
    _, mask = windows.inputs(np.zeros((len(words), 1)))
    for window_mask, start, stop in zip(
        mask.T, windows.firsts, windows.stops, strict=True
    ):
        expected = [
            i - start for i in range(start, stop) if words[start:i].count(words[i]) < 2
        ]
        assert np.flatnonzero(window_mask).tolist() == expected


def test_repeating_word_does_not_increase_score(spark, model):
    rows = [(count, "zorba " * count) for count in (2, 3, 48, 500)]
    assert (
        len(count_rows_by(score_toxicity(documents(spark, rows), model), "score")) == 1
    )


def test_model_generalizes_to_unseen_texts_and_inflections(spark, model):
    rows = [(0, prose(-n, 100)) for n in range(1, 101)] + [
        (1, insulting(-n, 100, "ette")) for n in range(1, 101)
    ]
    confusion_matrix = count_rows_by(
        score_toxicity(documents(spark, rows), model), "doc_id", "predicted"
    )
    assert confusion_matrix[0, 0] >= 98 and confusion_matrix[1, 1] >= 98


def test_detects_toxicity_at_end_of_long_text(spark, model):
    (row,) = score_toxicity(
        documents(spark, [(1, f"{prose('long', 120_000)} {insulting(1, 20)}")]), model
    ).collect()
    assert row.predicted == 1 and "zorx" in row.worst_passage


def test_edge_case_scores_are_non_toxic_and_independent_of_partitioning(spark, model):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    row_counts = count_rows_by(
        score_toxicity(docs_df, model), "doc_id", "score", "predicted", "fields"
    )
    assert row_counts.total() == len(make_edge_case_rows())
    assert all(
        0 <= score < 0.5 and (predicted, extra) == (0, "mine")
        for _, score, predicted, extra in row_counts
    )
    assert (
        count_rows_by(
            score_toxicity(docs_df.repartition(1), model),
            "doc_id",
            "score",
            "predicted",
            "fields",
        )
        == row_counts
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    untrained_model = train(spark, EXAMPLES, [], TrainingConfig())
    assert count_rows_by(
        score_toxicity(documents(spark, EXAMPLES), untrained_model), "predicted"
    ) == {(0,): len(EXAMPLES)}


@pytest.mark.parametrize(
    "training", [TrainingConfig(max_texts=40), TrainingConfig(max_bytes=9000)]
)
def test_training_sample_respects_limits_and_preserves_weighted_class_counts(
    spark, monkeypatch, training
):
    monkeypatch.setattr(toxicity, "fit", lambda *args: args)
    texts, is_toxic, sample_weights, _ = train(spark, EXAMPLES, LABELS, training)
    assert (
        len(texts) <= training.max_texts and sum(map(len, texts)) <= training.max_bytes
    )
    assert (
        sample_weights[is_toxic].sum(),
        sample_weights[~is_toxic].sum(),
    ) == pytest.approx((120, 480))
