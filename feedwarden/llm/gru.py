"""A bidirectional GRU that classifies every byte of a window.

The cell follows Cho et al. (2014). Both directions are computed in the same array operations: the
axes at each time step are gate (update, reset, candidate), direction, window and hidden unit.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. Its embedding is zero, so a zero state stays zero and
# the backward direction reaches the last real byte still in its initial state.
PAD = 256
_VOCAB_SIZE = PAD + 1


class GruWeights(NamedTuple):
    """GRU weights. Each embedding is a byte's full input projection for a gate, including bias."""

    embedding: np.ndarray  # gate, direction, token, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    output: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1


class _StepActivations(NamedTuple):
    gates: np.ndarray
    fed_back: np.ndarray
    state: np.ndarray


def init_weights(num_classes: int, units: int, rng: np.random.Generator) -> GruWeights:
    """Initialize small random weights, biasing the update gates toward the previous state."""
    embedding = rng.normal(0, 0.2, (3, 2, _VOCAB_SIZE, units))
    embedding[0] += 0.5
    embedding[:, :, PAD] = 0
    recurrent = rng.normal(0, 0.5 * units**-0.5, (3, 2, units, units))
    output = rng.normal(0, units**-0.5, (2, num_classes, units))
    weights = (embedding, recurrent, output, np.zeros((num_classes, 1)))
    return GruWeights(*(array.astype(np.float32) for array in weights))


def _embedding_indices(windows: np.ndarray) -> np.ndarray:
    """Return the embedding row index for each time step and direction (forward, backward)."""
    forward = windows.T.astype(np.intp)
    return np.stack([forward, forward[::-1] + _VOCAB_SIZE], axis=1)


def _forward_steps(
    network: GruWeights, indices: np.ndarray
) -> Iterator[_StepActivations]:
    units = network.recurrent.shape[-1]
    embeddings = network.embedding.reshape(3, -1, units)
    state = np.zeros((*indices.shape[1:], units), embeddings.dtype)
    for step_indices in indices:
        gates = embeddings.take(step_indices, axis=1)
        hidden_proj = state @ network.recurrent
        sigmoid_gates, (update, reset, candidate) = gates[:2], gates
        # (tanh(x) + 1) / 2 equals sigmoid(2x) and is much faster to compute.
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= update
        state += candidate
        yield _StepActivations(gates, hidden_proj[2], state)


def _classify(
    network: GruWeights, steps: Iterable[_StepActivations], windows: np.ndarray
) -> np.ndarray:
    direction_logits = np.stack(
        [network.output @ step.state.swapaxes(1, 2) for step in steps]
    )
    scores = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (windows.T != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores


def predict_proba(network: GruWeights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities shaped (position, class, window) for input shaped (window, position).

    All probabilities are zero at padded positions.
    """
    return _classify(
        network, _forward_steps(network, _embedding_indices(windows)), windows
    )


def compute_gradients(
    network: GruWeights, windows: np.ndarray, labels: np.ndarray
) -> GruWeights:
    """Compute gradients of the mean per-byte cross-entropy using backpropagation through time.

    `labels` holds the class for every position in `windows`.
    """
    indices = _embedding_indices(windows)
    steps = list(_forward_steps(network, indices))
    valid_mask = (windows.T != PAD)[:, None]
    d_logits = _classify(network, steps, windows)
    d_logits -= (
        labels.T[:, None] == np.arange(len(network.bias))[:, None]
    ) & valid_mask
    d_logits /= valid_mask.sum()
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_state_from_output = d_direction_logits.swapaxes(2, 3) @ network.output

    states = np.stack([np.zeros_like(steps[0].state), *(step.state for step in steps)])
    d_input = np.empty((len(steps), *steps[0].gates.shape), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state_from_next = 0
    for t in reversed(range(len(steps))):
        (update, reset, candidate), prev_state = steps[t].gates, states[t]
        d_state = d_state_from_output[t] + d_state_from_next
        d_candidate = d_state * (1 - update)
        d_gates = d_input[t]
        d_gates[0] = d_candidate * (prev_state - candidate) * 2 * update
        d_gates[2] = d_candidate * (1 - candidate * candidate)
        d_gates[1] = d_gates[2] * steps[t].fed_back * 2 * reset * (1 - reset)
        d_hidden_proj = d_gates.copy()
        d_hidden_proj[2] *= reset
        d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
        d_state_from_next = d_state * update + (
            d_hidden_proj @ network.recurrent.swapaxes(2, 3)
        ).sum(axis=0)

    d_input_by_unit = d_input.transpose(1, 4, 0, 2, 3).reshape(-1, indices.size)
    sums = np.stack(
        [np.bincount(indices.ravel(), row, 2 * _VOCAB_SIZE) for row in d_input_by_unit]
    )
    d_embedding = sums.reshape(3, -1, 2, _VOCAB_SIZE).transpose(0, 2, 3, 1)
    d_embedding[:, :, PAD] = 0
    d_output = (d_direction_logits @ states[1:]).sum(axis=0)
    return GruWeights(
        d_embedding, d_recurrent, d_output, d_logits.sum(axis=(0, 2))[:, None]
    )


def train(
    network: GruWeights,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Train `network` in place on (windows, labels) batches using Adam with learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(array) for array in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        grads = compute_gradients(network, *next(batches))
        clip_scale = 1 / max(1, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        step_size = rate * min(1, 2 * (steps + 1 - step) / steps) / (1 - 0.9**step)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * (np.square(clip_scale * grad) - v)
            weights -= step_size * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
