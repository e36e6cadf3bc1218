"""Test the attention model and unigram baseline against reference implementations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from penstock.llm import queries
from penstock.llm.attention import Network, NetworkShape
from penstock.llm.language_model import (
    AttentionModel,
    TokenClasses,
    TrainingConfig,
    fit_attention_model,
    score_subwords,
    store_subwords,
)
from penstock.llm.word_model import fit_word_model, score_words
from tests.compare import assert_rows, collect_rows, fetch_sql_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_text, table

TINY_SHAPE = NetworkShape(rows=8, window=6, width=4, classes=3)


def random_weights():
    return np.random.default_rng(0).normal(0, 0.6, len(TINY_SHAPE.zeros()))


def pack_token_ids(*sequences):
    return pa.array(
        [np.array(ids, np.uint16).tobytes() for ids in sequences], pa.binary()
    )


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def expected_unigram_scores(texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    denominator = counts.total() + len(counts) + 1
    for tokens in map(tokens_of, texts):
        score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
        yield len(tokens), sum(token in counts for token in tokens), score


def next_class_probabilities(flat_weights, context):
    w = TINY_SHAPE.views(flat_weights)
    x = w["embedding"][context] + w["position"][: len(context)]
    attention = np.exp((x @ w["key"]) @ (x[-1] @ w["query"]))
    hidden_state = x[-1] + attention / attention.sum() @ x @ w["value"]
    exp_logits = np.exp(np.tanh(hidden_state @ w["hidden"]) @ w["output"] + w["bias"])
    return exp_logits / exp_logits.sum()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    flat_weights = random_weights()
    inputs = rng.integers(8, size=(3, 6))
    targets = rng.integers(3, size=(3, 6))
    loss_mask = rng.random((3, 6)) < 0.7

    def loss(weights):
        return (
            -Network(TINY_SHAPE, weights)
            .log_probabilities(inputs, targets)[loss_mask]
            .mean()
        )

    expected = [
        (loss(flat_weights + step) - loss(flat_weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(flat_weights))
    ]
    gradient = Network(TINY_SHAPE, flat_weights).gradient(inputs, targets, loss_mask)
    assert gradient == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_scores_each_token_once_with_causal_context(overlap):
    classes = TokenClasses(np.arange(12.0) ** 2, TINY_SHAPE)
    flat_weights = random_weights()
    rng = np.random.default_rng(2)
    sequences = [
        rng.integers(11, size=size).tolist() for size in (0, 1, 5, 6, 7, 9, 10, 31)
    ]

    def score_sequentially(ids):
        tokens = [classes.boundary, *ids, classes.boundary]
        total = 0.0
        start = 0
        for i in range(1, len(tokens)):
            start += (TINY_SHAPE.window - overlap) * (i - start > TINY_SHAPE.window)
            class_probs = next_class_probabilities(
                flat_weights, classes.row[tokens[start:i]]
            )
            token_probs = class_probs[classes.group] * np.exp(classes.log_share)
            assert token_probs.sum() == pytest.approx(1)
            total += math.log10(token_probs[tokens[i]])
        return total

    model = AttentionModel(TINY_SHAPE, classes, flat_weights, np.uint16)
    scores = model.log10_probabilities(pack_token_ids(*sequences), overlap, batch=3)
    assert scores == pytest.approx(list(map(score_sequentially, sequences)), rel=1e-5)


def test_attention_learns_dependencies_beyond_previous_token():
    shape = NetworkShape(rows=8, window=8, width=16, classes=5)
    rng = np.random.default_rng(3)
    sequences = pack_token_ids(
        *(rng.integers(4, size=2).tolist() * 3 for _ in range(4000))
    )
    classes = TokenClasses(np.ones(5), shape)
    initial_weights = Network.untrained(shape, classes.class_shares, seed=0).flat
    model = AttentionModel(shape, classes, initial_weights, np.uint16)
    weights, _ = model.train_copy([sequences] * 12, TrainingConfig())
    scores = AttentionModel(shape, classes, weights, np.uint16).log10_probabilities(
        sequences, 2
    )
    # Only the first two tokens of each sequence are random; the rest repeat them.
    assert scores.mean() == pytest.approx(2 * math.log10(1 / 4), abs=0.1)


def test_training_is_independent_of_partitioning(spark, vocabulary):
    encoded_df = store_subwords(
        create_documents(spark, [generate_text(seed) for seed in range(60)]), vocabulary
    )
    config = TrainingConfig(rounds=(0.5, 1.0), min_tokens_per_copy=2000)
    original_weights, repartitioned_weights = (
        fit_attention_model(df, vocabulary, training=config).weights
        for df in (encoded_df, encoded_df.repartition(3))
    )
    assert original_weights == pytest.approx(repartitioned_weights, abs=1e-5)


@pytest.mark.parametrize("frequent_words", [0, 5, 10_000])
def test_word_scoring_handles_edge_case_rows(spark, odd_docs, frequent_words):
    training_rows = EDGE_CASE_ROWS[::2]
    distinct_rows = list(set(EDGE_CASE_ROWS))
    scores_df = score_words(
        odd_docs, fit_word_model(table(spark, training_rows)), frequent_words
    )
    expected = expected_unigram_scores(
        [row[1] for row in distinct_rows], [row[1] for row in training_rows]
    )
    assert_rows(
        scores_df.select("key.doc_id", *scores_df.columns[1:]),
        [(row[0], *scores) for row, scores in zip(distinct_rows, expected)],
    )


def test_untrained_models_assign_uniform_probabilities(odd_docs, no_docs, vocabulary):
    model = fit_attention_model(store_subwords(no_docs, vocabulary), vocabulary)
    subword_scores_df = score_subwords(store_subwords(odd_docs, vocabulary), model)
    sizes, scores = zip(*collect_rows(subword_scores_df, "n_subwords", "score"))
    expected = [-(size + 1) * math.log10(vocabulary.size + 1) for size in sizes]
    assert len(scores) == len(EDGE_CASE_ROWS) and list(scores) == pytest.approx(
        expected, rel=1e-5
    )
    word_scores_df = score_words(odd_docs, fit_word_model(no_docs))
    assert collect_rows(
        word_scores_df.select("n_known", "log10_probability").distinct()
    ) == [(0, 0.0)]


def test_model_outperforms_subword_unigram_baseline_on_held_out_texts(
    spark, medium_dir, vocabulary
):
    result = queries.language_model_scores(spark, medium_dir).toPandas()
    texts = result.doc_id.map(
        dict(fetch_sql_rows("SELECT doc_id, text FROM documents", medium_dir))
    )
    expected = np.array(list(expected_unigram_scores(texts, texts[~result.held_out])))
    assert result[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        expected
    )
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}

    counts = np.bincount(
        vocabulary.encode(pa.array(texts[result.held_out])).flatten().to_numpy()
    )
    counts = counts[counts > 0]
    best_unigram_score = (counts * np.log10(counts / counts.sum())).sum()
    assert 0 > result.score[result.held_out].sum() > 0.92 * best_unigram_score
