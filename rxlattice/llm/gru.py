"""A GRU language model over token IDs with a class-based hierarchical softmax.

A token's probability is P(class) * P(token | class) (Goodman, 2001), so a vocabulary of n tokens
needs about 2 sqrt(n) outputs per step. With k members per class, token t is member t % k of
class t // k. Arrays over a window have shape (step, feature, batch).
"""

from __future__ import annotations

import math

import numpy as np

from rxlattice.llm.arrays import sizes_to_offsets

EOS_TOKEN = 0

Weights = dict[str, np.ndarray]

# Keep each window small enough to fit in the CPU cache.
_SCORING_WINDOW_TOKENS = 8192
_BATCH_SIZE_RANGE = (8, 512)
_UPDATES_PER_CALL = 128


def init_weights(counts: np.ndarray, size: int, seed: int) -> Weights:
    """Initialize a network with ``size`` hidden units to predict the unigram distribution."""
    n_classes = math.isqrt(len(counts) - 1) + 1
    rng = np.random.default_rng(seed)
    padded = np.pad(counts, (0, n_classes * n_classes - len(counts))).reshape(
        n_classes, n_classes
    )
    probs = padded / counts.sum() + 1e-20
    weights = {
        "embedding": rng.normal(0, 0.3, (n_classes * n_classes, size)),
        "input": rng.normal(0, size**-0.5, (3 * size, size)),
        "recurrent": rng.normal(0, 0.5 * size**-0.5, (3 * size, size)),
        # Vary the initial update gate biases so that some units retain long-range context.
        "bias": np.pad(np.linspace(-3, 1, size), (0, 2 * size))[:, None],
        "class": np.zeros((n_classes, size)),
        "class_bias": np.log(probs.sum(axis=1, keepdims=True)),
        "member": np.zeros((n_classes, n_classes, size)),
        "member_bias": np.log(probs / probs.sum(axis=1, keepdims=True))[:, :, None],
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def log_likelihoods(
    weights: Weights, tokens: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log-likelihood of each concatenated document in ``tokens``.

    Documents must end with ``EOS_TOKEN``. Each is a separate sequence in the batch, and its
    hidden state carries over between windows.
    """
    order = np.argsort(-lengths, kind="stable")
    offsets = sizes_to_offsets(lengths)[order]
    lengths = lengths[order]
    state = np.zeros((weights["recurrent"].shape[1], len(lengths)), np.float32)
    totals, start = np.zeros(len(lengths)), 0
    while batch_size := np.count_nonzero(lengths > start):
        end = min(
            start + _SCORING_WINDOW_TOKENS // batch_size + 1, lengths[batch_size // 2]
        )
        steps = np.arange(start, end)[:, None]
        indices = np.minimum(offsets[:batch_size] + steps, len(tokens) - 1)
        states, *_ = _unroll(weights, tokens[indices - 1], state[:, :batch_size])
        log_probs = (
            _HierarchicalSoftmax(weights, states[1:], tokens[indices])
            .log_chances()
            .reshape(indices.shape)
        )
        totals[order[:batch_size]] += log_probs.sum(
            axis=0, dtype=float, where=steps < lengths[:batch_size]
        )
        state, start = states[-1], end
    return totals


class Trainer:
    """Train with Adam and truncated backpropagation through time over ``window`` steps.

    Hidden states carry over between windows; gradients do not.
    """

    def __init__(self, weights: Weights, learning_rate: float, window: int) -> None:
        self.weights = {name: values.copy() for name, values in weights.items()}
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }
        self._learning_rate = learning_rate
        self._window = window
        self._n_updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Run one training pass over concatenated documents.

        Tokens are split into a batch of equal-length sequences; the last wraps around to the start.
        """
        batch_size = np.clip(
            len(tokens) // (self._window * _UPDATES_PER_CALL), *_BATCH_SIZE_RANGE
        )
        shape = batch_size, math.ceil(len(tokens) / batch_size)
        inputs, targets = (
            np.resize(seq, shape).T.copy() for seq in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self.weights["recurrent"].shape[1], batch_size), np.float32)
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            grads, state = gradients(
                self.weights, inputs[window], targets[window], state
            )
            self._update(grads)

    def _update(self, grads: Weights) -> None:
        self._n_updates += 1
        bias_correction = math.sqrt(1 - 0.99**self._n_updates) / (
            1 - 0.9**self._n_updates
        )
        for name, grad in grads.items():
            mean, mean_sq = self._moments[name]
            mean += 0.1 * (grad - mean + 1e-20)
            mean_sq += 0.01 * (grad * grad - mean_sq + 1e-12)
            self.weights[name] -= (
                self._learning_rate * bias_correction * mean / np.sqrt(mean_sq)
            )


def gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of a window's mean loss and the final hidden state."""
    states, gates, recurrent_projs, embeddings = _unroll(weights, inputs, state)
    grads, d_states = _HierarchicalSoftmax(weights, states[1:], targets).gradients()
    update, reset, candidate = np.split(gates, 3, axis=1)
    not_eos = (inputs != EOS_TOKEN)[:, None]
    prev_states = states[:-1] * not_eos

    # Derivatives of the new state with respect to each gate's input and recurrent projection.
    d_candidate = update * (1 - candidate * candidate)
    d_update = (candidate - prev_states) * update * (1 - update)
    d_reset = d_candidate * recurrent_projs[:, -len(state) :] * reset * (1 - reset)
    d_recurrent = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

    d_next, carry_gate = 0, 1 - update
    for step in reversed(range(len(inputs))):
        d_states[step] += d_next
        d_recurrent[step] *= d_states[step]
        d_via_gates = weights["recurrent"].T @ d_recurrent[step].reshape(
            gates.shape[1:]
        )
        d_next = (d_via_gates + d_states[step] * carry_gate[step]) * not_eos[step]

    d_gates = d_recurrent.reshape(gates.shape)
    grads["recurrent"] = (d_gates @ prev_states.swapaxes(1, 2)).sum(axis=0)
    d_gates[:, -len(state) :] = d_candidate * d_states
    grads["input"] = (d_gates @ embeddings).sum(axis=0)
    grads["bias"] = d_gates.sum(axis=0).sum(axis=1, keepdims=True)
    d_embeddings = (weights["input"].T @ d_gates).swapaxes(0, 1).reshape(len(state), -1)
    vocab_size = len(weights["embedding"])
    feature_grads = [
        np.bincount(inputs.ravel(), d_feature, vocab_size) for d_feature in d_embeddings
    ]
    grads["embedding"] = np.stack(feature_grads, axis=1, dtype=gates.dtype)
    return grads, states[-1]


def _unroll(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the forward pass, resetting the hidden state at each ``EOS_TOKEN``.

    Return all hidden states, initial state first, and the activations needed for backpropagation.
    """
    size = len(state)
    embeddings = weights["embedding"].take(inputs, axis=0)
    gates = weights["input"] @ embeddings.swapaxes(1, 2) + weights["bias"]
    recurrent_projs = np.empty_like(gates)
    states = np.empty((len(inputs) + 1, *state.shape), gates.dtype)
    states[0] = state
    for step, has_eos in enumerate((inputs == EOS_TOKEN).any(axis=1).tolist()):
        if has_eos:
            state = state * (inputs[step] != EOS_TOKEN)
        recurrent_proj = np.matmul(
            weights["recurrent"], state, out=recurrent_projs[step]
        )
        sigmoid_gates = gates[step, :-size]
        candidate = gates[step, -size:]
        sigmoid_gates[:] = 0.5 + 0.5 * np.tanh(
            0.5 * (sigmoid_gates + recurrent_proj[:-size])
        )
        np.tanh(
            candidate + sigmoid_gates[size:] * recurrent_proj[-size:], out=candidate
        )
        state = np.add(
            state, sigmoid_gates[:size] * (candidate - state), out=states[step + 1]
        )
    return states, gates, recurrent_projs, embeddings


class _HierarchicalSoftmax:
    """Class and within-class softmax over a window.

    Tokens are sorted by class, so each class needs only one matrix multiplication.
    """

    def __init__(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        classes, members = np.divmod(targets.ravel(), len(weights["class"]))
        self._weights = weights
        self._shape = (*targets.shape, -1)
        order = np.argsort(classes.astype(np.int16), kind="stable")
        self._places = np.empty_like(order)
        self._places[order] = indices = np.arange(len(order))
        self._hidden = states.swapaxes(1, 2).reshape(len(order), -1).take(order, axis=0)
        offsets = sizes_to_offsets(np.bincount(classes)).tolist()
        self._spans = [slice(*bounds) for bounds in zip(offsets, offsets[1:])]
        self._right = [[0], [1]], [classes[order], members[order]], indices

        logits = np.empty((2, len(weights["class"]), len(order)), states.dtype)
        np.add(weights["class"] @ self._hidden.T, weights["class_bias"], out=logits[0])
        for span, matrix, bias in zip(
            self._spans, weights["member"], weights["member_bias"]
        ):
            np.add(matrix @ self._hidden[span].T, bias, out=logits[1, :, span])
        logits -= logits.max(axis=1, keepdims=True)
        self._chances = np.exp(logits, out=logits)
        self._chances /= self._chances.sum(axis=1, keepdims=True)

    def log_chances(self) -> np.ndarray:
        """Return the log probability of each target in the original window order."""
        return np.log(np.maximum(self._chances[self._right], 1e-37)).sum(axis=0)[
            self._places
        ]

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """Return the mean loss gradients with respect to the output weights and hidden states."""
        weights, hidden = self._weights, self._hidden
        d_logits = self._chances / len(hidden)
        d_logits[self._right] -= 1 / len(hidden)
        grads = {
            name: np.zeros_like(weights[name]) for name in ("member", "member_bias")
        }
        grads |= {
            "class": d_logits[0] @ hidden,
            "class_bias": d_logits[0].sum(axis=1, keepdims=True),
        }
        d_hidden = d_logits[0].T @ weights["class"]
        for class_id, span in enumerate(self._spans):
            d_member_logits = d_logits[1, :, span]
            grads["member"][class_id] = d_member_logits @ hidden[span]
            grads["member_bias"][class_id] = d_member_logits.sum(axis=1, keepdims=True)
            d_hidden[span] += d_member_logits.T @ weights["member"][class_id]
        d_states = (
            d_hidden.take(self._places, axis=0).reshape(self._shape).swapaxes(1, 2)
        )
        return grads, np.ascontiguousarray(d_states)
