"""A bidirectional gated recurrent network over bytes, in numpy.

Every byte position of a sequence gets log-probabilities of the labels from the
states of two networks, one reading forwards and one backwards.  Training is
backpropagation through time with Adam.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

DIRECTIONS = ("forward", "backward")


def new_parameters(n_labels: int, hidden: int, seed: int) -> dict[str, np.ndarray]:
    """Random weights; ``input`` holds a row of gate inputs (update, reset, new) per byte."""
    draw = np.random.default_rng(seed)
    weights = {}
    for d in DIRECTIONS:
        weights[f"{d}_input"] = draw.normal(0, 0.3, (256, 3 * hidden))
        weights[f"{d}_state"] = draw.normal(0, hidden**-0.5, (hidden, 3 * hidden))
    weights["output"] = draw.normal(0, hidden**-0.5, (2 * hidden, n_labels))
    weights["bias"] = np.zeros(n_labels)
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(weights: dict[str, np.ndarray], direction: str, data: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States ``(length, rows, hidden)`` for ``data`` of shape ``(rows, length)``."""
    table, recur = weights[f"{direction}_input"], weights[f"{direction}_state"]
    hidden = len(recur)
    rows, length = data.shape
    states = np.empty((length, rows, hidden), np.float32)
    steps = []
    state = np.zeros((rows, hidden), np.float32)
    for t in range(length) if direction == "forward" else range(length - 1, -1, -1):
        given, past = table[data[:, t]], state @ recur
        gates = _sigmoid(given[:, : 2 * hidden] + past[:, : 2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(given[:, 2 * hidden :] + reset * past[:, 2 * hidden :])
        before, state = state, new + update * (state - new)
        states[t] = state
        if keep:
            steps.append((t, before, update, reset, new, past[:, 2 * hidden :]))
    return states, steps


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def position_labels(weights: dict[str, np.ndarray], data: np.ndarray) -> np.ndarray:
    """Log-probabilities ``(length, rows, labels)`` of every position of equally long sequences."""
    both = np.concatenate([_read(weights, d, data, False)[0] for d in DIRECTIONS], axis=2)
    return _log_softmax(both @ weights["output"] + weights["bias"])


def gradients(
    weights: dict[str, np.ndarray], data: np.ndarray, labels: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all positions and its gradient.

    ``labels`` has one label per row; it holds for each of the row's positions.
    """
    rows, length = data.shape
    hidden = len(weights["forward_state"])
    read = {d: _read(weights, d, data, True) for d in DIRECTIONS}
    both = np.concatenate([read[d][0] for d in DIRECTIONS], axis=2)
    logs = _log_softmax(both @ weights["output"] + weights["bias"])
    loss = -float(logs[:, np.arange(rows), labels].mean())
    wrong = np.exp(logs)
    wrong[:, np.arange(rows), labels] -= 1
    wrong /= rows * length
    found = {
        "output": np.einsum("trh,trk->hk", both, wrong),
        "bias": wrong.sum(axis=(0, 1)),
    }
    from_output = wrong @ weights["output"].T
    for d, part in zip(DIRECTIONS, (from_output[..., :hidden], from_output[..., hidden:]), strict=True):
        recur = weights[f"{d}_state"]
        by_input, by_state = np.zeros_like(weights[f"{d}_input"]), np.zeros_like(recur)
        carried = np.zeros((rows, hidden), np.float32)
        for t, before, update, reset, new, past_new in reversed(read[d][1]):
            up = part[t] + carried
            to_new = up * (1 - update) * (1 - new * new)
            to_update = up * (before - new) * update * (1 - update)
            to_reset = to_new * past_new * reset * (1 - reset)
            to_past = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            np.add.at(by_input, data[:, t], np.concatenate([to_update, to_reset, to_new], axis=1))
            by_state += before.T @ to_past
            carried = up * update + to_past @ recur.T
        found[f"{d}_input"], found[f"{d}_state"] = by_input, by_state
    return loss, found


def train(
    batches: Iterator[tuple[np.ndarray, np.ndarray]], n_labels: int, hidden: int, seed: int = 1, rate: float = 0.01
) -> dict[str, np.ndarray]:
    """Weights after one Adam step for each batch of ``(data, labels)``."""
    weights = new_parameters(n_labels, hidden, seed)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for step, (data, labels) in enumerate(batches, 1):
        _, found = gradients(weights, data, labels)
        for k, slope in found.items():
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.001 * (slope * slope - square[k])
            change = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
            weights[k] -= (rate * change).astype(np.float32)
    return weights
