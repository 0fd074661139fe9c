"""A bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are concatenated into one matrix and delimited by a ``lengths`` array. Each time step
advances both directions of all unfinished sequences, so no padding or truncation is needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from crawlmill.llm.arrays import (
    counts_to_offsets,
    group_indices,
    positions_in_group,
    sigmoid,
)

UNLABELLED = -1

Weights = dict[str, np.ndarray]


class _ForwardPass(NamedTuple):
    """Forward pass activations. States are time-major, after a zero initial state per sequence."""

    order: np.ndarray
    steps: list[tuple[slice, slice, slice]]
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


def init_weights(n_features: int, width: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "embed": (n_features, width),
        "embed_bias": (width,),
        "input": (2, width, 4 * width),
        "recurrent": (2, width, 4 * width),
        "gate_bias": (2, 1, 4 * width),
        "read_hidden": (2, width),
        "read_embedded": (width,),
    }
    return {
        name: rng.normal(0, 0.08, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def logits(weights: Weights, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the log-odds of the positive class for each row of ``features``."""
    return _forward(weights, features, lengths).logits


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    epochs: int,
    width: int = 24,
    batch_size: int = 48,
    seed: int = 0,
) -> Weights:
    """Train on ``(features, labels)`` sequences with AdamW and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(examples[0][0].shape[1], width, rng)
    first_moment, second_moment = ({name: 0.0 for name in weights} for _ in range(2))
    n_batches = -(-len(examples) // batch_size)
    shuffled = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, batch in enumerate(np.array_split(shuffled, epochs * n_batches), 1):
        features, labels = zip(*(examples[index] for index in batch))
        lengths = np.array([len(sequence_labels) for sequence_labels in labels])
        gradients = compute_gradients(
            weights, np.concatenate(features), lengths, np.concatenate(labels)
        )
        learning_rate = 0.03 * (1 - (step - 1) / (epochs * n_batches))
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in gradients.items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            update = (
                bias_correction
                * first_moment[name]
                / (np.sqrt(second_moment[name]) + 1e-8)
            )
            weights[name] -= learning_rate * (update + 0.05 * weights[name])
    return weights


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate the mean cross-entropy loss of the labelled rows through time."""
    order, steps, embedded, gates, cells, hidden, scores = _forward(
        weights, features, lengths
    )
    is_labelled = labels != UNLABELLED
    d_scores = (
        (sigmoid(scores) - labels) * is_labelled / max(is_labelled.sum(), 1)
    ).astype(scores.dtype)
    d_hidden = np.zeros_like(hidden)
    d_cells = np.zeros_like(cells)
    d_gates = np.empty_like(gates)
    d_hidden[:, len(lengths) :] = (
        d_scores[order][..., None] * weights["read_hidden"][:, None]
    )
    prev_hidden = np.empty_like(hidden[:, len(lengths) :])
    for rows, curr, prev in reversed(steps):
        forget_gate, input_gate, output_gate, candidate = _split_gates(gates[:, rows])
        d_forget_gate, d_input_gate, d_output_gate, d_candidate = _split_gates(
            d_gates[:, rows]
        )
        cell_tanh = np.tanh(cells[:, curr])
        d_cell = d_cells[:, curr] + d_hidden[:, curr] * output_gate * (1 - cell_tanh**2)
        d_forget_gate[:] = d_cell * cells[:, prev] * forget_gate * (1 - forget_gate)
        d_input_gate[:] = d_cell * candidate * input_gate * (1 - input_gate)
        d_output_gate[:] = (
            d_hidden[:, curr] * cell_tanh * output_gate * (1 - output_gate)
        )
        d_candidate[:] = d_cell * input_gate * (1 - candidate**2)
        d_cells[:, prev] = d_cell * forget_gate
        d_hidden[:, prev] += d_gates[:, rows] @ weights["recurrent"].mT
        prev_hidden[:, rows] = hidden[:, prev]
    d_embedded = np.outer(d_scores, weights["read_embedded"])
    for rows, d_inputs in zip(order, d_gates @ weights["input"].mT):
        d_embedded[rows] += d_inputs
    d_embedded *= embedded > 0
    return {
        "embed": features.T @ d_embedded,
        "embed_bias": d_embedded.sum(axis=0),
        "input": embedded[order].mT @ d_gates,
        "recurrent": prev_hidden.mT @ d_gates,
        "gate_bias": d_gates.sum(axis=1, keepdims=True),
        "read_hidden": np.einsum(
            "dn,dnh->dh", d_scores[order], hidden[:, len(lengths) :]
        ),
        "read_embedded": d_scores @ embedded,
    }


def _forward(
    weights: Weights, features: np.ndarray, lengths: np.ndarray
) -> _ForwardPass:
    order, steps = _build_step_schedule(lengths)
    embedded = np.maximum(features @ weights["embed"] + weights["embed_bias"], 0)
    gates = embedded[order] @ weights["input"] + weights["gate_bias"]
    width = embedded.shape[1]
    cells, hidden = np.zeros(
        (2, 2, len(lengths) + len(features), width), embedded.dtype
    )
    for rows, curr, prev in steps:
        preactivations = gates[:, rows] + hidden[:, prev] @ weights["recurrent"]
        gates[:, rows, :-width] = sigmoid(preactivations[..., :-width])
        gates[:, rows, -width:] = np.tanh(preactivations[..., -width:])
        forget_gate, input_gate, output_gate, candidate = _split_gates(gates[:, rows])
        cells[:, curr] = forget_gate * cells[:, prev] + input_gate * candidate
        hidden[:, curr] = output_gate * np.tanh(cells[:, curr])
    scores = embedded @ weights["read_embedded"]
    for rows, states, output_weights in zip(
        order, hidden[:, len(lengths) :], weights["read_hidden"]
    ):
        scores[rows] += states @ output_weights
    return _ForwardPass(order, steps, embedded, gates, cells, hidden, scores)


def _build_step_schedule(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice, slice]]]:
    """Return each direction's row order and each step's (input, state, previous state) slices.

    Longer sequences come first within a step, so unfinished ones are a prefix of the previous step.
    """
    sequence_ids = group_indices(lengths)
    positions = positions_in_group(lengths)
    forward = np.lexsort((sequence_ids, -lengths[sequence_ids], positions))
    backward = forward + (lengths[sequence_ids] - 1 - 2 * positions)[forward]
    sizes, steps, prev_state_offset = np.bincount(positions), [], 0
    for start, size in zip(counts_to_offsets(sizes).tolist(), sizes.tolist()):
        state_offset = len(lengths) + start
        steps.append(
            tuple(
                slice(offset, offset + size)
                for offset in (start, state_offset, prev_state_offset)
            )
        )
        prev_state_offset = state_offset
    return np.stack([forward, backward]), steps


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    width = gates.shape[-1] // 4
    return [gates[..., start : start + width] for start in range(0, 4 * width, width)]
