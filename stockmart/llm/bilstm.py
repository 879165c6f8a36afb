"""A small bidirectional LSTM in NumPy that outputs one logit per timestep."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

HIDDEN_SIZE = 16
EMBEDDING_SIZE = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


class _PackedSchedule:
    """Batches variable-length sequences without padding, longest first.

    The sequences are concatenated row-wise. ``steps`` holds row indices by direction and timestep.
    """

    def __init__(self, lengths: Sequence[int]):
        lengths = np.asarray(lengths)
        sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
        positions = (
            np.arange(lengths.sum()) - (np.cumsum(lengths) - lengths)[sequence_ids]
        )
        bounds = [0, *np.cumsum(np.bincount(positions)).tolist()]
        self.steps = []
        for timesteps in (positions, lengths[sequence_ids] - 1 - positions):
            rows = np.lexsort((sequence_ids, -lengths[sequence_ids], timesteps))
            self.steps.append([rows[start:end] for start, end in pairwise(bounds)])


@dataclass
class BiLSTM:
    """A dense embedding layer, one LSTM per direction, and a linear output layer over all three."""

    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, input_size: int, rng: np.random.Generator) -> "BiLSTM":
        shapes = {
            "embed": (input_size, EMBEDDING_SIZE),
            "input": (2, EMBEDDING_SIZE, 4 * HIDDEN_SIZE),
            "recurrent": (2, HIDDEN_SIZE, 4 * HIDDEN_SIZE),
            "bias": (2, 4 * HIDDEN_SIZE),
            "output": (EMBEDDING_SIZE + 2 * HIDDEN_SIZE,),
        }
        return cls({name: rng.normal(0, 0.1, shape) for name, shape in shapes.items()})

    def logits(self, features: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Return one logit per row for concatenated sequences of the given lengths."""
        return (
            self._outputs(features, _PackedSchedule(lengths), None)
            @ self.weights["output"]
        )

    def _outputs(
        self, features: np.ndarray, schedule: _PackedSchedule, tape: list | None
    ) -> np.ndarray:
        w = self.weights
        embedded = np.tanh(features @ w["embed"])
        outputs = np.zeros((2, len(features), HIDDEN_SIZE))
        for direction, steps in enumerate(schedule.steps):
            input_proj = embedded @ w["input"][direction] + w["bias"][direction]
            hidden = cell = np.zeros((len(steps[0]) if steps else 0, HIDDEN_SIZE))
            for rows in steps:
                prev_hidden = hidden[: len(rows)]
                prev_cell = cell[: len(rows)]
                preact = input_proj[rows] + prev_hidden @ w["recurrent"][direction]
                gates = _sigmoid(preact[:, HIDDEN_SIZE:])
                candidate = np.tanh(preact[:, :HIDDEN_SIZE])
                in_gate = gates[:, :HIDDEN_SIZE]
                forget_gate = gates[:, HIDDEN_SIZE:-HIDDEN_SIZE]
                out_gate = gates[:, -HIDDEN_SIZE:]
                cell = forget_gate * prev_cell + in_gate * candidate
                cell_tanh = np.tanh(cell)
                hidden = outputs[direction, rows] = out_gate * cell_tanh
                if tape is not None:
                    tape.append(
                        (
                            prev_hidden,
                            prev_cell,
                            candidate,
                            in_gate,
                            forget_gate,
                            out_gate,
                            cell_tanh,
                        )
                    )
        return np.hstack([embedded, *outputs])

    def gradients(
        self, features: np.ndarray, lengths: Sequence[int], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        w = self.weights
        schedule = _PackedSchedule(lengths)
        tape = []
        outputs = self._outputs(features, schedule, tape)
        d_logits = (_sigmoid(outputs @ w["output"]) - labels) / len(labels)
        grads = {name: np.zeros_like(value) for name, value in w.items()}
        grads["output"] = outputs.T @ d_logits
        embedded = outputs[:, :EMBEDDING_SIZE]
        d_embedded, *d_outputs = np.hsplit(
            np.outer(d_logits, w["output"]), [EMBEDDING_SIZE, -HIDDEN_SIZE]
        )

        for direction in (1, 0):
            d_preact = np.zeros((len(features), 4 * HIDDEN_SIZE))
            d_next_hidden, d_next_cell = np.zeros((2, len(lengths), HIDDEN_SIZE))
            for rows in reversed(schedule.steps[direction]):
                (
                    prev_hidden,
                    prev_cell,
                    candidate,
                    in_gate,
                    forget_gate,
                    out_gate,
                    cell_tanh,
                ) = tape.pop()
                d_hidden = d_outputs[direction][rows] + d_next_hidden[: len(rows)]
                d_cell = (
                    d_hidden * out_gate * (1 - cell_tanh**2) + d_next_cell[: len(rows)]
                )
                d_preact[rows] = d_step = np.hstack(
                    [
                        d_cell * in_gate * (1 - candidate**2),
                        d_cell * candidate * in_gate * (1 - in_gate),
                        d_cell * prev_cell * forget_gate * (1 - forget_gate),
                        d_hidden * cell_tanh * out_gate * (1 - out_gate),
                    ]
                )
                grads["recurrent"][direction] += prev_hidden.T @ d_step
                d_next_hidden[: len(rows)] = d_step @ w["recurrent"][direction].T
                d_next_cell[: len(rows)] = d_cell * forget_gate
            grads["input"][direction] = embedded.T @ d_preact
            grads["bias"][direction] = d_preact.sum(axis=0)
            d_embedded = d_embedded + d_preact @ w["input"][direction].T
        grads["embed"] = features.T @ (d_embedded * (1 - embedded**2))
        return grads


def train(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    steps: int,
    batch_size: int = 16,
    seed: int = 0,
) -> BiLSTM:
    """Train on (features, labels) pairs using Adam with linear learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    model = BiLSTM.initial(sequences[0][0].shape[1], rng)
    exp_avg = dict.fromkeys(model.weights, 0.0)
    exp_avg_sq = dict.fromkeys(model.weights, 0.0)
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(sequences), size=batch_size)
        features, labels = zip(*(sequences[index] for index in batch_indices))
        grads = model.gradients(
            np.vstack(features), [*map(len, labels)], np.concatenate(labels)
        )
        step_size = (
            0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for name, gradient in grads.items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
            model.weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
    return model
