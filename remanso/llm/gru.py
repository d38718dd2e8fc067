"""A bidirectional gated recurrent unit (GRU) network that predicts class probabilities for each byte.

Byte windows are arrays of shape (steps, batch). Each time step is vectorized over the batch with NumPy.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. It saturates the update gate, so padding leaves the hidden state unchanged.
PAD_BYTE = 0xFF


class StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    previous: np.ndarray
    keep: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class Recurrence:
    """A unidirectional GRU layer. Axis 0 of both weight arrays indexes the update gate, reset gate and candidate."""

    from_byte: np.ndarray
    from_state: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, rng: np.random.Generator, dtype: type
    ) -> "Recurrence":
        input_weights = rng.normal(0, 0.3, (3, 256, hidden_size))
        input_weights[0] += 0.5
        input_weights[0, PAD_BYTE] = 1e4
        return cls(
            input_weights.astype(dtype),
            rng.normal(
                0, 0.5 * hidden_size**-0.5, (3, hidden_size, hidden_size)
            ).astype(dtype),
        )

    def steps(self, windows: np.ndarray) -> Iterator[StepCache]:
        state = np.zeros(
            (windows.shape[1], self.from_state.shape[1]), self.from_state.dtype
        )
        for input_bytes in windows:
            input_proj = self.from_byte.take(input_bytes, axis=1)
            hidden_proj = state @ self.from_state
            update_gate, reset_gate = 0.5 + 0.5 * np.tanh(
                input_proj[:2] + hidden_proj[:2]
            )
            candidate = np.tanh(input_proj[2] + reset_gate * hidden_proj[2])
            prev_state = state
            state = candidate + update_gate * (state - candidate)
            yield StepCache(
                prev_state, update_gate, reset_gate, hidden_proj[2], candidate, state
            )

    def gradients(
        self, windows: np.ndarray, steps: list[StepCache], grad_states: np.ndarray
    ) -> list[np.ndarray]:
        """Compute weight gradients by backpropagation through time, given the loss gradient at each hidden state."""
        grad_input_proj = np.empty((3, *grad_states.shape), grad_states.dtype)
        grad_hidden_weights = np.zeros_like(self.from_state)
        grad_recurrent = 0
        for t, step in reversed(list(enumerate(steps))):
            grad_state = grad_states[t] + grad_recurrent
            grad_candidate = grad_state * (1 - step.keep) * (1 - step.candidate**2)
            grad_update = (
                grad_state
                * (step.previous - step.candidate)
                * 2
                * step.keep
                * (1 - step.keep)
            )
            grad_reset = (
                grad_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
            )
            grad_input_proj[:, t] = grad_update, grad_reset, grad_candidate
            grad_hidden_proj = np.stack(
                [grad_update, grad_reset, grad_candidate * step.reset]
            )
            grad_hidden_weights += step.previous.T @ grad_hidden_proj
            grad_recurrent = grad_state * step.keep + (
                grad_hidden_proj @ self.from_state.transpose(0, 2, 1)
            ).sum(axis=0)
        input_bytes = windows.ravel().astype(np.intp)
        grad_input_weights = [
            [
                np.bincount(input_bytes, grad_unit, 256)
                for grad_unit in grad_gate.reshape(len(input_bytes), -1).T
            ]
            for grad_gate in grad_input_proj
        ]
        return [
            np.array(grad_input_weights, grad_states.dtype).transpose(0, 2, 1),
            grad_hidden_weights,
        ]


@dataclass(frozen=True)
class BidirectionalGru:
    """Forward and backward GRU layers, with a softmax output layer over their hidden states."""

    forward: Recurrence
    backward: Recurrence
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        hidden_size: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "BidirectionalGru":
        directions = [Recurrence.random(hidden_size, rng, dtype) for _ in range(2)]
        output_weights = rng.normal(
            0, hidden_size**-0.5, (2, num_classes, hidden_size)
        ).astype(dtype)
        return cls(*directions, output_weights, np.zeros((num_classes, 1), dtype))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            *vars(self.forward).values(),
            *vars(self.backward).values(),
            self.output,
            self.bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities at each position, with shape (steps, classes, batch)."""
        forward_states = (step.state for step in self.forward.steps(windows))
        return self._softmax(
            forward_states, (step.state for step in self.backward.steps(windows[::-1]))
        )

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean cross-entropy loss against per-position labels, and its gradient for each parameter."""
        forward_steps = list(self.forward.steps(windows))
        backward_steps = list(self.backward.steps(windows[::-1]))
        states = [
            np.stack([step.state for step in steps])
            for steps in (forward_steps, backward_steps)
        ]
        probabilities = self._softmax(*states)
        one_hot_labels = labels[:, None, :] == np.arange(len(self.bias))[:, None]
        grad_logits = (probabilities - one_hot_labels) / windows.size
        grad_logits_transposed = grad_logits.transpose(0, 2, 1)
        return float(-np.log(probabilities[one_hot_labels] + 1e-30).mean()), [
            *self.forward.gradients(
                windows, forward_steps, grad_logits_transposed @ self.output[0]
            ),
            *self.backward.gradients(
                windows[::-1],
                backward_steps,
                grad_logits_transposed[::-1] @ self.output[1],
            ),
            np.stack(
                [
                    (grad_logits @ states[0]).sum(axis=0),
                    (grad_logits[::-1] @ states[1]).sum(axis=0),
                ]
            ),
            grad_logits.sum(axis=(0, 2))[:, None],
        ]

    def _softmax(
        self,
        forward_states: Iterator[np.ndarray],
        backward_states: Iterator[np.ndarray],
    ) -> np.ndarray:
        scores = np.stack(
            [self.output[0] @ state.T + self.bias for state in forward_states]
        )
        for score, state in zip(scores[::-1], backward_states):
            score += self.output[1] @ state.T
            np.exp(score - score.max(axis=0), out=score)
            score /= score.sum(axis=0)
        return scores
