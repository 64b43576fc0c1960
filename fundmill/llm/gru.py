"""A small bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Both directions are computed in the same array operations. Axis notation: time T, gate 3 (update,
reset, candidate), direction 2, window in the batch B, hidden unit H, class C.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

PADDING_ID = 256

_N_SYMBOLS = 257
# Large enough to saturate the update gate at 1, so that padding leaves the hidden state unchanged.
_SATURATION_LIMIT = 40.0


class Network(NamedTuple):
    """The model weights. A byte's row in ``inputs`` is its contribution to each gate, including the bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_network(n_classes: int, hidden_size: int, rng: np.random.Generator) -> Network:
    """Initialize a network with random weights."""

    def sample_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(hidden_size)).astype(np.float32)

    inputs = sample_weights(3, 2 * _N_SYMBOLS, hidden_size)
    inputs[0, PADDING_ID::_N_SYMBOLS] = _SATURATION_LIMIT
    recurrent = sample_weights(3, 2, hidden_size, hidden_size)
    outputs = sample_weights(2, n_classes, hidden_size)
    return Network(inputs, recurrent, outputs, np.zeros((n_classes, 1), np.float32))


def _to_bidirectional(windows: np.ndarray) -> np.ndarray:
    """Convert (T, B) symbols to (T, 2, B) row indices into ``inputs``, reversing time in the second direction."""
    return np.stack([windows, windows[::-1] + _N_SYMBOLS], axis=1).astype(np.intp)


def _scaled_sigmoid_inplace(values: np.ndarray, scale: float) -> np.ndarray:
    """Compute ``scale * sigmoid(scale * values)`` in place. At scale 2 this is tanh + 1, and faster than np.tanh."""
    values *= -scale
    np.exp(values, out=values)
    values += 1
    return np.divide(scale, values, out=values)


def _iter_forward_steps(
    network: Network, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the new state (2, B, H), the gates (3, 2, B, H) and the candidate's recurrent projection per time step."""
    state = np.zeros(
        (*symbols.shape[1:], network.inputs.shape[2]), network.inputs.dtype
    )
    for step_symbols in symbols:
        gates = network.inputs.take(step_symbols, axis=1)
        recurrent_proj = state @ network.recurrent
        update, reset, candidate = gates
        gates[:2] += recurrent_proj[:2]
        _scaled_sigmoid_inplace(gates[:2], 1)
        candidate += reset * recurrent_proj[2]
        _scaled_sigmoid_inplace(candidate, 2)
        candidate -= 1
        state = state - candidate
        state *= update
        state += candidate
        yield state, gates, recurrent_proj[2]


def _softmax(network: Network, scores: np.ndarray) -> np.ndarray:
    """Combine the per-direction scores (T, 2, C, B) into class probabilities (T, C, B)."""
    logits = scores[:, 0] + scores[::-1, 1] + network.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return the (T, C, B) class probabilities for (T, B) symbols, with 0 at padded positions."""
    with np.errstate(over="ignore"):
        scores = np.stack(
            [
                network.outputs @ state.mT
                for state, _, _ in _iter_forward_steps(
                    network, _to_bidirectional(windows)
                )
            ]
        )
    return _softmax(network, scores) * (windows != PADDING_ID)[:, None]


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradients of the mean cross-entropy for (T, B) ``labels`` by backpropagation through time."""
    symbols = _to_bidirectional(windows)
    valid_mask = (windows != PADDING_ID)[:, None]
    with np.errstate(over="ignore"):
        states, gates, candidate_proj = map(
            np.stack, zip(*_iter_forward_steps(network, symbols), strict=True)
        )
    one_hot = labels[:, None] == np.arange(len(network.bias))[:, None]
    d_logits = (
        (_softmax(network, network.outputs @ states.mT) - one_hot)
        * valid_mask
        / max(int(valid_mask.sum()), 1)
    )
    d_scores = np.stack([d_logits, d_logits[::-1]], axis=1)

    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    update, reset, candidate = gates.swapaxes(0, 1)
    candidate_deriv = (1 - update) * (1 - candidate**2)
    update_deriv = (prev_states - candidate) * update * (1 - update)
    reset_deriv = candidate_deriv * candidate_proj * reset * (1 - reset)
    d_gates = np.stack([update_deriv, reset_deriv, candidate_deriv], axis=1)
    d_recurrent_proj = np.stack(
        [update_deriv, reset_deriv, candidate_deriv * reset], axis=1
    )
    d_states = d_scores.mT @ network.outputs
    d_state_next = 0
    for t in reversed(range(len(windows))):
        d_state = d_states[t] + d_state_next
        d_gates[t] *= d_state
        d_recurrent_proj[t] *= d_state
        d_state_next = d_state * update[t] + (
            d_recurrent_proj[t] @ network.recurrent.mT
        ).sum(axis=0)

    order = np.argsort(symbols, axis=None)
    rows, starts = np.unique(symbols.ravel()[order], return_index=True)
    d_inputs = np.zeros_like(network.inputs)
    d_inputs[:, rows] = np.add.reduceat(
        d_gates.swapaxes(0, 1).reshape(3, len(order), -1).take(order, 1), starts, 1
    )
    d_recurrent = (prev_states[:, None].mT @ d_recurrent_proj).sum(axis=0)
    return Network(
        d_inputs,
        d_recurrent,
        (d_scores @ states).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    network: Network,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Train ``network`` in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = compute_gradients(network, *sample_batch())
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
