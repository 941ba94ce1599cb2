"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling over batches of windows.

Both directions are computed in the same step: the first half of the hidden state processes a window forwards
and the second half backwards. Block-diagonal recurrent weights keep the two directions independent.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from parcelcast.llm.training import Parameters, sum_rows_by_group

# This byte never occurs in valid UTF-8. Its input weights are fixed at zero, so it leaves a zero state unchanged.
PADDING = 0xFF

_GATES, _SYMBOLS = 3, 2 * 256


class _StepGates(NamedTuple):
    update: np.ndarray
    reset: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


def initialise_parameters(
    n_hidden: int, n_classes: int, rng: np.random.Generator
) -> Parameters:
    """Initialise random weights for ``n_hidden`` hidden units per direction."""
    input_weights = rng.normal(0, 0.5, (_GATES, _SYMBOLS, n_hidden))
    input_weights[0] -= 1
    input_weights[:, PADDING::256] = 0
    parameters = {
        "inputs": input_weights,
        "recurrent": rng.normal(0, n_hidden**-0.5, (_GATES, 2 * n_hidden, 2 * n_hidden))
        * _same_direction_mask(n_hidden),
        "output": rng.normal(0, 0.1, (n_classes, 2 * n_hidden)),
        "bias": np.zeros(n_classes),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


def position_probabilities(parameters: Parameters, windows: np.ndarray) -> np.ndarray:
    """Map bytes of shape (window, position) to probabilities of shape (class, position, window), 0 at padding."""
    states = _allocate_states(parameters, windows)
    for _ in _run_forward_steps(
        parameters, _encode_bidirectional_inputs(windows), states
    ):
        pass
    return _classify(parameters, states, windows)


def loss_gradients(
    parameters: Parameters, windows: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute gradients of the mean cross-entropy over non-padding positions by backpropagation through time."""
    symbols = _encode_bidirectional_inputs(windows)
    states = _allocate_states(parameters, windows)
    steps = list(_run_forward_steps(parameters, symbols, states))
    valid_mask = windows.T != PADDING
    n_hidden = parameters["inputs"].shape[2]
    errors = _classify(parameters, states, windows)
    errors[labels, :, np.arange(len(windows))] -= valid_mask.T
    errors /= valid_mask.sum()

    d_output = _reverse_backward_half(
        np.tensordot(errors, parameters["output"], (0, 0))
    )
    d_input, d_hidden_proj = (
        np.empty((_GATES, *d_output.shape), states.dtype) for _ in range(2)
    )
    d_state = np.zeros_like(states[0])
    recurrent_transposed = parameters["recurrent"].transpose(0, 2, 1).copy()
    for t, (update, reset, candidate, hidden_proj) in reversed(list(enumerate(steps))):
        d_state += d_output[t]
        d_candidate = d_state * update * (1 - candidate**2)
        d_input[0, t] = d_state * (candidate - states[t]) * update * (1 - update)
        d_input[1, t] = d_candidate * hidden_proj * reset * (1 - reset)
        d_input[2, t] = d_candidate
        d_hidden_proj[:2, t], d_hidden_proj[2, t] = d_input[:2, t], d_candidate * reset
        d_state = d_state * (1 - update) + (
            d_hidden_proj[:, t] @ recurrent_transposed
        ).sum(axis=0)

    input_grad = np.stack(
        [
            sum_rows_by_group(gate.reshape(-1, n_hidden), symbols.ravel(), _SYMBOLS)
            for gate in d_input
        ]
    )
    input_grad[:, PADDING::256] = 0
    recurrent_grad = states[:-1].reshape(-1, 2 * n_hidden).T @ d_hidden_proj.reshape(
        _GATES, -1, 2 * n_hidden
    )
    return {
        "inputs": input_grad,
        "recurrent": recurrent_grad * _same_direction_mask(n_hidden),
        "output": np.tensordot(errors, _reverse_backward_half(states[1:]), 2),
        "bias": errors.sum(axis=(1, 2)),
    }


def _run_forward_steps(
    parameters: Parameters, symbols: np.ndarray, states: np.ndarray
) -> Iterator[_StepGates]:
    """Fill ``states`` and yield the gates at each time step. Operates in place because this is the hot loop."""
    # The two sigmoid gates are computed as (1 + tanh(x / 2)) / 2, with the inner 1/2 folded into the weights.
    gate_scale = np.array([0.5, 0.5, 1], states.dtype)[:, None, None]
    input_weights = parameters["inputs"] * gate_scale
    recurrent_weights = parameters["recurrent"] * gate_scale
    for step_symbols, state, next_state in zip(
        symbols, states, states[1:], strict=False
    ):
        hidden_proj = state @ recurrent_weights
        input_proj = input_weights.take(step_symbols, axis=1).reshape(hidden_proj.shape)
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += np.multiply(gates[1], hidden_proj[2], out=next_state)
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, state, out=next_state)
        next_state *= gates[0]
        next_state += state
        yield _StepGates(gates[0], gates[1], candidate, hidden_proj[2])


def _classify(
    parameters: Parameters, states: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    n_classes, state_size = parameters["output"].shape
    direction_weights = (
        _same_direction_mask(state_size // 2)[[0, -1], None, :] * parameters["output"]
    )
    direction_logits = (
        direction_weights.reshape(-1, state_size) @ states[1:].reshape(-1, state_size).T
    )
    forward_logits, backward_logits = direction_logits.reshape(
        2, n_classes, *windows.T.shape
    )
    logits = (
        forward_logits + backward_logits[:, ::-1] + parameters["bias"][:, None, None]
    )
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits * ((windows.T != PADDING) / exp_logits.sum(axis=0))


def _encode_bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    time_major = windows.T.astype(np.intp, order="C")
    return np.stack([time_major, time_major[::-1] + 256], axis=-1)


def _allocate_states(parameters: Parameters, windows: np.ndarray) -> np.ndarray:
    batch_size, seq_len = windows.shape
    states = np.empty(
        (seq_len + 1, batch_size, parameters["output"].shape[1]),
        parameters["output"].dtype,
    )
    states[0] = 0
    return states


def _reverse_backward_half(time_major: np.ndarray) -> np.ndarray:
    forward_half, backward_half = np.split(time_major, 2, axis=-1)
    return np.concatenate([forward_half, backward_half[::-1]], axis=-1)


def _same_direction_mask(n_hidden: int) -> np.ndarray:
    direction = np.arange(2 * n_hidden) // n_hidden
    return direction[:, None] == direction
