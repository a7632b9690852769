"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The input is a batch of windows with shape (steps, windows, inputs), and the output is one logit per
window. The gates follow Cho et al. (2014) but have no bias terms. Instead, the caller supplies a
constant input feature that is zero at padded steps, so padding leaves a zero state unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gridmarket.llm.learning import sigmoid, softmax


class Weights(NamedTuple):
    """Model parameters or their gradients. Axis 0 of each is the direction (forward, backward)."""

    # (2, 3, inputs, units) and (2, 3, units, units): update gate, reset gate and candidate state.
    from_input: np.ndarray
    from_state: np.ndarray
    # (2, units, 2): projects a hidden state to its step's attention score and logit.
    heads: np.ndarray

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Weights:
        shapes = [
            (2, 3, input_size, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, hidden_size, 2),
        ]
        samples = (rng.normal(0, 0.5 * shape[-2] ** -0.5, shape) for shape in shapes)
        return cls(*(values.astype(np.float32) for values in samples))


BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Run the forward pass and return each window's logit along with a backward function.

    ``mask`` has shape (steps, windows) and is false at padding, which must be trailing. The
    backward function maps the gradient of the logits to the gradients of the weights and inputs.
    """
    n_steps, n_windows, _ = inputs.shape
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)[:, :, None]
    states = np.zeros((n_steps + 1, 2, n_windows, weights.heads.shape[1]), inputs.dtype)

    def compute_gates(
        step: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        input_proj = bidir_inputs[step] @ weights.from_input
        hidden_proj = states[step][:, None] @ weights.from_state
        gates = sigmoid(input_proj[:, :2] + hidden_proj[:, :2])
        candidate = np.tanh(input_proj[:, 2] + gates[:, 1] * hidden_proj[:, 2])
        return gates[:, 0], gates[:, 1], hidden_proj[:, 2], candidate

    for step in range(n_steps):
        update, _, _, candidate = compute_gates(step)
        states[step + 1] = candidate + update * (states[step] - candidate)

    head_outputs = states[1:] @ weights.heads
    attention_scores, step_logits = np.moveaxis(
        head_outputs[:, 0] + head_outputs[::-1, 1], -1, 0
    )
    attention = softmax(np.where(mask, attention_scores, -np.inf), axis=0)
    logits = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits.astype(inputs.dtype)
        d_pool_inputs = np.stack(
            [d_step_logits * (step_logits - logits), d_step_logits], axis=-1
        )
        d_head_outputs = np.stack([d_pool_inputs, d_pool_inputs[::-1]], axis=1)
        d_states = d_head_outputs @ weights.heads.mT
        d_from_input = np.zeros_like(weights.from_input)
        d_from_state = np.zeros_like(weights.from_state)
        d_bidir_inputs = np.empty_like(bidir_inputs[:, :, 0])
        d_state = np.zeros_like(states[0])
        for step in reversed(range(n_steps)):
            update, reset, hidden_proj, candidate = compute_gates(step)
            d_state += d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_gates = np.stack([d_update, d_reset, d_candidate], axis=1)
            d_from_input += bidir_inputs[step].mT @ d_gates
            d_bidir_inputs[step] = (d_gates @ weights.from_input.mT).sum(axis=1)
            d_gates[:, 2] *= reset
            d_from_state += states[step][:, None].mT @ d_gates
            d_state = d_state * update + (d_gates @ weights.from_state.mT).sum(axis=1)
        gradients = Weights(
            d_from_input, d_from_state, (states[1:].mT @ d_head_outputs).sum(axis=0)
        )
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return logits, backward


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a single parameter array in place."""

    def __init__(self, values: np.ndarray, weight_decay: float) -> None:
        self._values = values
        self._weight_decay = weight_decay
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        self._values -= (
            learning_rate / (1 - 0.9**self._steps) * self._mean / denominator
        )
        self._values *= 1 - learning_rate * self._weight_decay


class Adagrad:
    """Adagrad optimizer (Duchi et al., 2011) that updates embedding table columns in place.

    Per-column learning rates let rare words train as fast as frequent ones despite fewer updates.
    """

    def __init__(self, table: np.ndarray, damping: float = 0.01) -> None:
        self._table, self._damping = table, damping
        self._squares = np.zeros(table.shape[1])

    def step(
        self, columns: np.ndarray, gradients: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one column of ``gradients`` per index in ``columns``, summing duplicate indices."""
        unique_columns, inverse = np.unique(columns, return_inverse=True)
        summed_grads = np.array([np.bincount(inverse, row) for row in gradients])
        self._squares[unique_columns] += (summed_grads**2).sum(axis=0)
        self._table[:, unique_columns] -= (
            learning_rate
            * summed_grads
            / (np.sqrt(self._squares[unique_columns]) + self._damping)
        )
