"""A bidirectional GRU for byte-level sequence labelling.

Both directions are vectorized along one array axis. The gates follow Cho et al.,
"Learning phrase representations using RNN encoder-decoder" (2014). The activation is softsign,
``x / (1 + |x|)``, which has the same range as tanh but needs no exponential.

The ``PADDING`` symbol resets the hidden state, so multiple texts can be packed into one sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

ACTIVATION = "softsign, cleared by padding"
PADDING = 256
_SYMBOLS = 257
_LANES, _LANES_PER_STRETCH = 512, 16
_STEPS_PER_CHECK = 32
# Hidden states within this tolerance are equal up to float32 rounding error.
_TOLERANCE = 1e-6


class Network(NamedTuple):
    """GRU weights, with gates ordered as update, reset, candidate."""

    inputs: np.ndarray  # shape: (gates, directions * symbols, units)
    recurrent: np.ndarray  # shape: (gates, directions, units, units)
    readout: np.ndarray  # shape: (directions, labels, units)
    bias: np.ndarray  # shape: (labels, 1)


def init_network(num_labels: int, units: int, rng: np.random.Generator) -> Network:
    def normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    inputs = normal(0.1, 3, 2 * _SYMBOLS, units)
    # Bias the update gates towards retaining state so early gradients propagate over more steps.
    inputs[0] -= 0.7
    # Reset the state on padding: update gate = 1, reset gate = 0, candidate = 0.
    inputs[:, PADDING::_SYMBOLS] = np.reshape([1e30, -1e30, 0], (3, 1, 1))
    recurrent = normal(0.5 * units**-0.5, 3, 2, units, units)
    return Network(
        inputs,
        recurrent,
        normal(units**-0.5, 2, num_labels, units),
        normal(0, num_labels, 1),
    )


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``Network.inputs`` with shape (steps, directions, windows)."""
    return np.stack([windows.T, windows.T[::-1] + _SYMBOLS], axis=1)


def _softsign(values: np.ndarray, scratch: np.ndarray) -> None:
    """Apply softsign to ``values`` in place, overwriting the ``scratch`` buffer."""
    np.abs(values, out=scratch)
    scratch += 1
    values /= scratch


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2


def _forward(
    network: Network, symbols: np.ndarray, state: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Run the forward pass over ``symbols``, updating ``state`` in place.

    Returns readout scores with shape (steps, directions, labels, windows). If given, ``tape``
    records the per-step intermediate values needed by :func:`compute_gradients`.
    """
    scores = np.empty(
        (len(symbols), *network.readout.shape[:2], state.shape[1]), state.dtype
    )
    # Reuse the same two buffers at every step so they stay in the CPU cache.
    activations, hidden_proj = np.empty((2, 3, *state.shape), state.dtype)
    gates = activations[:2]
    candidate = activations[2]
    scratch = hidden_proj[0]
    for step, symbol in enumerate(symbols):
        network.inputs.take(symbol, axis=1, out=activations, mode="clip")
        np.matmul(state, network.recurrent, out=hidden_proj)
        gates += hidden_proj[:2]
        _softsign(gates, hidden_proj[:2])
        gates += 1
        gates *= 0.5
        candidate += np.multiply(gates[1], hidden_proj[2], out=scratch)
        _softsign(candidate, scratch)
        delta = np.subtract(candidate, state, out=scratch)
        delta *= gates[0]
        if tape is not None:
            tape.append(
                (state.copy(), activations.copy(), hidden_proj[2].copy(), state + delta)
            )
        state += delta
        np.matmul(network.readout, state.mT, out=scores[step])
    return scores


def _initial_state(network: Network, num_windows: int) -> np.ndarray:
    """Return a zero hidden state, as after padding, with shape (directions, windows, units)."""
    return np.zeros((2, num_windows, network.inputs.shape[2]), network.bias.dtype)


def _probabilities(
    network: Network, logits: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    logits += network.bias
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= (symbols != PADDING)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs


def predict_windows(
    network: Network,
    windows: np.ndarray,
    tape: list | None = None,
    state: np.ndarray | None = None,
) -> np.ndarray:
    """Return probabilities with shape (positions, labels, windows), masked to zero at padding.

    Each window is treated as an independent text unless a ``state`` is passed to continue from,
    in which case that state is updated in place.
    """
    state = _initial_state(network, len(windows)) if state is None else state
    scores = _forward(network, _bidirectional_indices(windows), state, tape)
    return _probabilities(network, scores[:, 0] + scores[::-1, 1], windows.T)


def _forward_lanes(network: Network, lanes: np.ndarray) -> np.ndarray:
    """Return readout scores for a bidirectional pass over ``lanes`` as one continuous sequence.

    Lanes run in parallel, starting from a zero state. Each is then recomputed from its neighbour's
    final state, stopping early once it converges to its previous trajectory. This repeats until no
    lane's initial state changes, so the result matches a sequential pass even with long-range
    dependencies.
    """
    symbols = _bidirectional_indices(lanes).reshape(-1, _STEPS_PER_CHECK, 2, len(lanes))
    init_states = _initial_state(network, len(lanes))
    scores = np.empty(
        (*symbols.shape[:3], network.readout.shape[1], len(lanes)), init_states.dtype
    )
    trajectory = np.full(
        (len(symbols) + 1, *init_states.shape), np.inf, init_states.dtype
    )
    while (np.abs(init_states - trajectory[0]) > _TOLERANCE).any():
        state = init_states
        active_lanes = np.arange(len(lanes))
        for segment, saved_state in enumerate(trajectory):
            changed = (np.abs(state - saved_state[:, active_lanes]) > _TOLERANCE).any(
                axis=(0, 2)
            )
            state = state.compress(changed, axis=1)
            active_lanes = active_lanes[changed]
            saved_state[:, active_lanes] = state
            if segment == len(symbols) or not len(active_lanes):
                break
            lane_idx = active_lanes if len(active_lanes) < len(lanes) else slice(None)
            scores[segment][..., lane_idx] = _forward(
                network, symbols[segment][..., lane_idx], state
            )
        init_states[0, 1:], init_states[1, :-1] = (
            trajectory[-1, 0, :-1],
            trajectory[-1, 1, 1:],
        )
    return scores.reshape(-1, *scores.shape[2:])


def predict_sequence(
    network: Network, sequence: np.ndarray, num_lanes: int = _LANES
) -> Iterator[np.ndarray]:
    """Yield (labels, positions) probabilities for consecutive chunks of a sequence of any length.

    ``num_lanes`` sets how many subsequences run in parallel and does not affect the result.
    """
    steps = -(-len(sequence) // (num_lanes * _STEPS_PER_CHECK)) * _STEPS_PER_CHECK
    lanes = np.pad(
        sequence, (0, -len(sequence) % steps), constant_values=PADDING
    ).reshape(-1, steps)
    # QR-factorize the readout so scores are no larger than the hidden state for any label count.
    basis, coefficients = np.linalg.qr(network.readout.mT)
    scores = _forward_lanes(
        network._replace(readout=np.ascontiguousarray(basis.mT)), lanes
    )
    for start in range(0, len(lanes), _LANES_PER_STRETCH):
        chunk = slice(start, start + _LANES_PER_STRETCH)
        features = np.concatenate(
            [scores[:, 0, :, chunk], scores[::-1, 1, :, chunk]], axis=1
        )
        logits = np.vstack(coefficients).T @ features.transpose(1, 2, 0).reshape(
            features.shape[1], -1
        )
        (probs,) = _probabilities(network, logits[None], lanes[chunk].reshape(1, -1))
        yield probs[:, : len(sequence) - start * steps]


def compute_gradients(
    network: Network,
    windows: np.ndarray,
    labels: np.ndarray,
    state: np.ndarray | None = None,
) -> Network:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    tape: list = []
    d_logits = predict_windows(network, windows, tape, state)
    valid_mask = windows.T != PADDING
    d_logits[:, labels, np.arange(len(labels))] -= valid_mask
    d_logits /= max(int(valid_mask.sum()), 1)
    d_scores = np.stack([d_logits, d_logits[::-1]], axis=1)

    d_recurrent = np.zeros_like(network.recurrent)
    d_readout = np.zeros_like(network.readout)
    d_preactivations = np.empty((len(tape), *tape[0][1].shape), d_logits.dtype)
    d_state = np.zeros_like(tape[0][0])
    for step in reversed(range(len(tape))):
        prev_state, (update, reset, candidate), hidden_proj, state = tape[step]
        d_readout += d_scores[step] @ state
        d_state += d_scores[step].mT @ network.readout
        d_candidate = d_state * update * (1 - np.abs(candidate)) ** 2
        d_preactivations[step, 0] = (
            d_state * (candidate - prev_state) * _gate_derivative(update)
        )
        d_preactivations[step, 1] = d_candidate * hidden_proj * _gate_derivative(reset)
        d_preactivations[step, 2] = d_candidate
        d_hidden_proj = d_preactivations[step].copy()
        d_hidden_proj[2] *= reset
        d_recurrent += prev_state.mT @ d_hidden_proj
        d_state = d_state * (1 - update) + (d_hidden_proj @ network.recurrent.mT).sum(
            axis=0
        )

    symbols = _bidirectional_indices(windows).ravel()
    d_inputs = np.empty_like(network.inputs)
    for gate, unit in np.ndindex(3, d_inputs.shape[2]):
        position_grads = d_preactivations[:, gate, :, :, unit].ravel()
        d_inputs[gate, :, unit] = np.bincount(symbols, position_grads, 2 * _SYMBOLS)
    return Network(d_inputs, d_recurrent, d_readout, d_logits.sum(axis=(0, 2))[:, None])


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    rates: Iterable[float],
) -> None:
    """Take one Adam step per learning rate, each on the next batch of windows and labels.

    Hidden states carry over from the previous batch regardless of label. This trains the network
    to handle label transitions, which occur within long texts.
    """
    state = None
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, (lr, batch) in enumerate(zip(rates, batches), start=1):
        bias_corrected_lr = float(lr) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        state = _initial_state(network, len(batch[0])) if state is None else state
        grads = compute_gradients(network, *batch, state)
        grads.inputs[:, PADDING::_SYMBOLS] = 0
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= bias_corrected_lr * m / (np.sqrt(v) + 1e-7)
