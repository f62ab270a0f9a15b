"""Tests for the toxicity model's gradients, windowing and accuracy on held-out texts with synthetic insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import recurrent, toxicity_model
from skyledger.llm.toxicity import score_toxicity, train_toxicity
from skyledger.llm.word_features import Features, Tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def _make_text(seed, is_toxic, suffixes=("ak", "ot", "ix", "um", "ez")):
    rng = random.Random(seed)
    words = generate_text(
        seed, rng.randint(5, 150), rng.choice(list(SYLLABLES))
    ).split()
    for _ in range(2 * is_toxic):
        words.insert(rng.randint(0, len(words)), "zorbl" + rng.choice(suffixes))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [(n, _make_text(n, n % 5 == 0)) for n in range(100, 400)] + EDGE_CASE_ROWS[:6],
    )
    labels = [(n, int(n % 5 == 0)) for n in range(100, 400)]
    labels += [(None, 1), (1, None), (0, 1), (100, 0), (999, 1)]
    return train_toxicity(
        *map(
            with_clashing_columns,
            (docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, w.shape)
        for name, w in recurrent.initial_weights(3, 4, rng).items()
    }
    vectors = rng.normal(size=(5, 3))
    d_logits = rng.normal(size=3)
    windows = np.array([[0, 1, 2, 1], [3, 4, -1, -1], [2, -1, -1, -1]]).T

    def run_forward():
        return recurrent.forward(
            weights, recurrent.project(weights, vectors), windows, keep_steps=True
        )

    gradients, d_vectors = recurrent.backward(
        weights, vectors, windows, run_forward(), d_logits
    )
    baseline = run_forward().logits @ d_logits
    for values, gradient in [
        (vectors, d_vectors),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            assert (run_forward().logits @ d_logits - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            values[index] -= 1e-7


def test_padding_does_not_change_logits():
    rng = np.random.default_rng(1)
    weights = recurrent.initial_weights(3, 4, rng)
    projected = recurrent.project(weights, rng.normal(size=(3, 3)))

    def compute_logit(*token_ids):
        return recurrent.forward(weights, projected, np.array([token_ids]).T).logits[0]

    assert (
        compute_logit(2, 1, -1, -1)
        == pytest.approx(compute_logit(2, 1))
        != compute_logit(1, 2)
    )


def test_windows_overlap_and_cover_every_word():
    tokens = Tokens.of([[b"w"] * size for size in (0, 2, 4, 9)])
    text_indices, window_starts = tokens.window_starts(4, 3)
    assert text_indices.tolist() == [1, 2, 3, 3, 3]
    expected = [
        [0, 1, -1, -1],
        [2, 3, 4, 5],
        [6, 7, 8, 9],
        [9, 10, 11, 12],
        [11, 12, 13, 14],
    ]
    assert tokens.positions(text_indices, window_starts, 4).T.tolist() == expected


def _reference_logit(weights, inputs):
    """Compute one window's logit with a word-by-word bidirectional GRU followed by attention pooling."""
    states = []
    for direction, sequence in enumerate([inputs, inputs[::-1]]):
        state = np.zeros(weights["output"].shape[1])
        direction_states = []
        for vector in sequence:
            input_proj = (
                vector @ weights["input"][:, direction]
                + weights["bias"][:, direction, 0]
            )
            hidden_proj = state @ weights["recurrent"][:, direction]
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            direction_states.append(
                state := (1 - update) * state
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        states.append(direction_states[::-1] if direction else direction_states)
    attention = np.exp(np.hstack(states) @ weights["attention"].ravel())
    return (
        attention @ np.hstack(states) @ weights["output"].ravel() / attention.sum()
        + weights["offset"][0]
    )


def test_scores_match_reference_network_regardless_of_chunking(model, monkeypatch):
    monkeypatch.setattr(toxicity_model, "_STRIDES_PER_PASSAGE", 1)
    texts = [
        "one",
        generate_text(1, 241),
        f"{generate_text(2, 239)} zorblak {generate_text(3, 400)}",
        f"{generate_text(4, 500)} zorblix",
    ]
    for text, score in zip(texts, model.scores(pa.array(texts))):
        inputs = model.network.inputs(Features.of(text.encode().split()))
        window_starts = {*range(0, len(inputs) - 128, 112), max(len(inputs) - 128, 0)}
        max_logit = max(
            _reference_logit(model.network.weights, inputs[start : start + 128])
            for start in window_starts
        )
        odds = np.exp(max_logit) * model.base_rate / (1 - model.base_rate)
        assert score == pytest.approx(odds / (1 + odds), rel=1e-3)


def test_classifies_held_out_texts_including_unseen_word_forms(spark, model):
    rows = [(n, _make_text(n, n % 2)) for n in range(1000, 1100)]
    rows += [
        (n, _make_text(n, n % 2, ("ify", "ung")).upper()) for n in range(1100, 1200)
    ]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, rows), model), "doc_id", "score"
    )
    assert sum((score >= 0.3) == doc_id % 2 for doc_id, score in scores) >= 190


def test_detects_insults_at_end_of_very_long_text(model):
    clean_text = generate_text(5, 300_000)
    clean_score, toxic_score = model.scores(
        pa.array([clean_text, f"{clean_text} zorblak zorblot"])
    )
    assert clean_score < 0.3 < toxic_score


def test_edge_case_batch_scores_match_single_row_scores(spark, model):
    scored_rows = score_toxicity(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for row in scored_rows:
        assert 0 <= row.score <= bool((row.text or "").strip())
        assert row.score == pytest.approx(
            model.scores(pa.array([row.text], pa.string()))[0], abs=1e-5
        )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    fitted_model = train_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert collect_sorted_rows(
        score_toxicity(docs_df, fitted_model), "doc_id", "score"
    ) == [(1, score), (2, 0.0)]


def test_trains_with_one_example_per_class(spark):
    docs_df = documents(spark, [(0, "kind words"), (1, "zorblak")])
    fitted_model = train_toxicity(
        docs_df, spark.createDataFrame([(0, 0), (1, 1)], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        score_toxicity(docs_df, fitted_model).where("score > 0.5"), "doc_id"
    ) == [(1,)]


def test_empty_table(spark, model):
    assert collect_sorted_rows(score_toxicity(documents(spark, []), model)) == []
