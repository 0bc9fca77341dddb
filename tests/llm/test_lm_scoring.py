"""Tests for the attention model against a per-token reference, and the unigram baseline against word counts."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from headcount.llm import attention, lm_scoring, queries, word_baseline
from headcount.llm.attention import Model, ModelShape, Trainer
from headcount.llm.words import Ragged, lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    connect_duckdb,
    random_words,
    vocabulary,
)

SMALL_SHAPE = ModelShape(dimensions=4, stride=3, classes=5, embeddings=8)


def make_ragged(*sequences) -> Ragged:
    return Ragged(
        np.concatenate(sequences), lengths_to_offsets([len(seq) for seq in sequences])
    )


@pytest.fixture
def model() -> Model:
    untrained = Model.untrained(np.arange(12) ** 2, 0, SMALL_SHAPE)
    return replace(
        untrained, flat=np.random.default_rng(1).normal(0, 0.7, len(untrained.flat))
    )


def reference_log_prob(model: Model, context: list[int], token: int) -> float:
    weights = model.shape.split(model.flat)
    stride = model.shape.stride
    window_start = max(0, (len(context) // stride - 1) * stride)
    window = weights.embeddings[model.row_of[[model.start_id, *context][window_start:]]]
    scores = window @ weights.keys @ (window[-1] @ weights.queries)
    exp_scores = np.exp(scores + weights.distance_bias[: len(window)][::-1])
    hidden = np.tanh(
        window[-1] + exp_scores / exp_scores.sum() @ window @ weights.values
    )
    class_scores = np.exp(hidden @ weights.output) * model.class_shares
    return (
        math.log(class_scores[model.class_of[token]] / class_scores.sum())
        + model.log_within_class[token]
    )


def expected_baseline(rows, is_held_out) -> dict:
    tokenized = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                )
            ),
        )
        for doc_id, tokens in tokenized
    }


def extract_baseline_columns(rows) -> dict:
    return {
        r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows
    }


def test_batched_log_probs_match_per_token_reference(model, monkeypatch):
    monkeypatch.setattr(attention, "_TOKENS_PER_STEP", 12)
    sequences = [
        np.random.default_rng(n).integers(12, size=n).tolist()
        for n in (1, 3, 40, 4, 6, 1)
    ]
    expected = [
        reference_log_prob(model, seq[:n], seq[n])
        for seq in sequences
        for n in range(len(seq))
    ]
    assert model.log_chances(make_ragged(*sequences)) == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one(model):
    probs = np.exp(
        model.log_chances(make_ragged(*([3, 9, 1, 7, token] for token in range(12))))
    )
    assert probs[4::5].sum() == pytest.approx(1)


def test_gradients_match_finite_differences(model):
    sequences = make_ragged([5], [1, 11, 7, 7, 2, 9, 10, 4], [8, 3, 6, 0])

    def loss(delta: np.ndarray) -> float:
        return -replace(model, flat=model.flat + delta).log_chances(sequences).sum()

    numerical_grads = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(model.flat))
    ]
    assert sum(model.gradients(sequences)) == pytest.approx(numerical_grads, abs=1e-5)


def test_attention_learns_dependencies_beyond_previous_token():
    patterns = np.random.default_rng(2).integers(1, 13, size=(20_100, 3))
    train_set, test_set = (
        make_ragged(*np.tile(split, 10)) for split in (patterns[100:], patterns[:100])
    )
    model = Model.untrained(
        np.bincount(train_set.values), 0, ModelShape(classes=13, embeddings=32)
    )
    Trainer(model, rate=0.02).learn(train_set)
    assert np.exp(model.log_chances(test_set).reshape(100, 30)[:, 3:].mean()) > 0.8


@pytest.mark.parametrize("common_words", [0, 20])
def test_baseline_is_exact_regardless_of_broadcast_size(
    spark, as_if_large, common_words
):
    rng = random.Random(3)
    texts = [" the The É é ".join(random_words(rng, length)) for length in range(60)]
    rows = list(enumerate([*EDGE_CASE_TEXTS[1:], *texts]))
    input_df = documents(spark, rows).withColumn("held_out", F.col("doc_id") % 3 == 0)
    actual = word_baseline.score(input_df, ["doc_id"], common_words).collect()
    assert extract_baseline_columns(actual) == expected_baseline(
        rows, lambda doc_id: doc_id % 3 == 0
    )


def test_scores_edge_cases_and_excludes_held_out_rows_from_training(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " ".join(random_words(random.Random(4), 30_000))]
        ),
        (3, "one"),
    ]

    def score_with_held_out(held_out_text: str) -> list:
        input_df = documents(spark, [*rows, (99, held_out_text), (None, "no id")])
        scores_df = lm_scoring.score_documents(
            input_df, vocabulary(), F.expr("doc_id = 99")
        )
        return sorted(scores_df.collect())

    first = score_with_held_out("one new word")
    second = score_with_held_out("two " * 500)
    assert extract_baseline_columns(first) == expected_baseline(
        [*rows, (99, "one new word")], lambda key: key == 99
    )
    assert [row.doc_id for row in first] == [*range(8), 99]
    assert all(-math.inf < row.score < 0 for row in first)
    assert [row.score for row in first[:-1]] == pytest.approx(
        [row.score for row in second[:-1]]
    )


def test_empty_training_set_gives_uniform_subword_distribution(spark):
    for rows in ([], [(1, "a b")]):
        scores_df = lm_scoring.score_documents(
            documents(spark, rows), vocabulary(), F.lit(True)
        )
        assert [
            (row.base_score, round(row.perplexity)) for row in scores_df.collect()
        ] == [(0, vocabulary().size)] * len(rows)


def test_model_outperforms_subword_unigram_on_sample_data(spark, sample_tables):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(b"%d" % doc_id) % 7 == 2

    table = (
        connect_duckdb(sample_tables)
        .sql("SELECT doc_id, text FROM documents")
        .to_arrow_table()
    )
    rows = list(zip(*table.to_pydict().values()))
    actual = queries.language_model_scores(spark, sample_tables).collect()
    assert extract_baseline_columns(actual) == expected_baseline(rows, is_held_out)

    token_ids = vocabulary().encode(table["text"].combine_chunks())
    held_out_mask = np.array([is_held_out(doc_id) for doc_id, _ in rows])
    counts = (
        np.bincount(token_ids.take(~held_out_mask).values, minlength=vocabulary().size)
        + 1
    )
    unigram_score = np.log10(counts / counts.sum())[
        token_ids.take(held_out_mask).values
    ].sum()
    assert sum(row.score for row in actual if row.held_out) > 0.93 * unigram_score
