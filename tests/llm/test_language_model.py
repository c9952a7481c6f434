import math
import random
from collections import Counter

import numpy as np
import pytest

from rxlattice.llm import gru
from rxlattice.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    prose,
)


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(np.ones(9), size=4, seed=0)
    return {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }


def stepwise_log_likelihood(weights, tokens):
    """Compute the GRU log-likelihood one token at a time, as a reference implementation."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    hidden_size = weights["recurrent"].shape[1]
    total = 0.0
    prev_token = gru.EOS_TOKEN
    for token in tokens:
        if prev_token == gru.EOS_TOKEN:
            state = np.zeros(hidden_size)
        embedding = weights["embedding"][prev_token]
        input_proj = (weights["input"] @ embedding + weights["bias"][:, 0]).reshape(
            3, -1
        )
        hidden_proj = (weights["recurrent"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(token, len(weights["class"]))
        total += log_softmax(weights["class"] @ state + weights["class_bias"][:, 0])[
            class_id
        ]
        member_logits = (
            weights["member"][class_id] @ state + weights["member_bias"][class_id, :, 0]
        )
        total += log_softmax(member_logits)[member_id]
        prev_token = token
    return total


def test_hidden_state_persists_within_each_document(weights):
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 9000, 40, 40, 700])
    documents = [np.append(rng.integers(1, 9, n - 1), gru.EOS_TOKEN) for n in lengths]
    expected = [stepwise_log_likelihood(weights, tokens) for tokens in documents]
    scores = gru.log_likelihoods(weights, np.concatenate(documents), lengths)
    assert scores == pytest.approx(expected)


def test_gradients_match_finite_differences(weights):
    targets = np.array([[3, 8], [0, 1], [7, 1], [2, 6], [5, 0]])
    inputs = np.vstack([[gru.EOS_TOKEN] * 2, targets[:-1]])
    grads, _ = gru.gradients(weights, inputs, targets, np.zeros((4, 2)))
    for name, values in weights.items():
        step = np.random.default_rng(2).normal(0, 1e-6, values.shape)
        log_prob_plus, log_prob_minus = (
            sum(
                stepwise_log_likelihood(weights | {name: perturbed}, seq)
                for seq in targets.T
            )
            for perturbed in (values + step, values - step)
        )
        loss_delta = (log_prob_minus - log_prob_plus) / 2 / targets.size
        assert (grads[name] * step).sum() == pytest.approx(loss_delta, rel=1e-4)


def test_scores_match_python_reference(frame, without_broadcasts):
    texts = [
        *EDGE_CASE_TEXTS,
        "The THE the É",
        "y" * 100,
        *(prose(n, 60) for n in range(60)),
        "y" * 100,
    ]
    docs = frame(DOCUMENTS_SCHEMA, list(enumerate(texts)))
    model = train_language_model(
        docs.filter("doc_id < 50"), TrainingConfig(n_tokens=14, n_slices=2)
    )
    counts = Counter(
        token for text in texts[:50] for token in [*split_lowercase_words(text), None]
    )
    vocab = {
        word.as_py(): n for n, word in enumerate(model.network_words["word"], 2)
    } | {None: 0}
    oov_total = 1 + sum(
        count + 1 for word, count in counts.items() if word not in vocab
    )

    scored = score_documents(docs, model, n_broadcast_words=40).collect()
    assert len(scored) == len(texts)
    for row in scored:
        tokens = [*split_lowercase_words(row.text), None]
        unigram_score = sum(
            math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t in tokens
        )
        gru_score = stepwise_log_likelihood(
            model.weights, [vocab.get(t, 1) for t in tokens]
        )
        oov_score = sum(
            math.log10((counts[t] + 1) / oov_total) for t in tokens if t not in vocab
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
        assert row.score == pytest.approx(
            gru_score / math.log(10) + oov_score, rel=1e-5
        )


def test_word_order_is_learned_across_partitions(frame):
    rng = random.Random(0)
    cycle = [f"w{n}" for n in range(30)] * 4
    texts = [" ".join(cycle[rng.randrange(30) :][:80]) for _ in range(1200)]
    model = train_language_model(
        frame(DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(3)
    )
    held_out = [(1, " ".join(cycle[:100])), (2, " ".join(rng.sample(cycle[:100], 100)))]
    ordered, shuffled = sorted(
        score_documents(frame(DOCUMENTS_SCHEMA, held_out), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 5 and shuffled.score < shuffled.base_score
    )
