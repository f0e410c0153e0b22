"""A bidirectional GRU in NumPy that classifies every byte of a window.

The cell follows Cho et al. (2014), with the reset gate applied after the recurrent product. The activation is
softsign (Glorot and Bengio, 2010), since tanh alone would take three quarters of the runtime. Windows are
arrays of shape ``(position, window)``, so each time step is one matrix product for the whole batch.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

# Pads short windows. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_VOCAB_SIZE = 256
_NUM_GATES = 3
# Standard Adam hyperparameters: beta1, beta2 and epsilon.
_MOMENTUM = 0.9
_SCALE_DECAY = 0.999
_EPSILON = 1e-8
_MAX_GRADIENT_NORM = 1.0


def _softsign_inplace(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activations))


class _StepCache(NamedTuple):
    position: int
    before: np.ndarray
    after: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


class ByteGru(NamedTuple):
    """Model weights or their gradients. The first axis of every array except the bias is the direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> Self:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        input_weights = sample_normal(0.1, 2, _NUM_GATES, _VOCAB_SIZE, hidden_size)
        # Force the update gate to zero on padding, so the amount of padding does not affect the output.
        input_weights[:, 0, PADDING] = -1e30
        return cls(
            inputs=input_weights,
            recurrent=sample_normal(
                0.5 / hidden_size**0.5, 2, _NUM_GATES, hidden_size, hidden_size
            ),
            outputs=sample_normal(0.5 / hidden_size**0.5, 2, num_labels, hidden_size),
            bias=np.zeros((num_labels, 1), np.float32),
        )

    def _read(self, windows: np.ndarray, direction: int) -> Iterator[_StepCache]:
        input_weights = self.inputs[direction]
        recurrent_weights = self.recurrent[direction]
        state = np.zeros(
            (windows.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
        )
        for position in range(len(windows))[:: -1 if direction else 1]:
            gates = input_weights.take(windows[position], axis=1)
            hidden_proj = state @ recurrent_weights
            update_reset = gates[:2]
            update_reset += hidden_proj[:2]
            _softsign_inplace(update_reset)
            update_reset += 1
            update_reset *= 0.5
            update, reset, candidate = gates
            candidate += reset * hidden_proj[2]
            _softsign_inplace(candidate)
            next_state = candidate - state
            next_state *= update
            next_state += state
            yield _StepCache(position, state, next_state, gates, hidden_proj[2])
            state = next_state

    def _labelled(self, windows: np.ndarray, steps_by_direction: list) -> np.ndarray:
        scores = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for output_weights, steps in zip(self.outputs, steps_by_direction):
            for step in steps:
                scores[step.position] += output_weights @ step.after.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte label probabilities with shape ``(position, label, window)``."""
        return self._labelled(
            windows, [self._read(windows, direction) for direction in range(2)]
        )

    def gradients(
        self, windows: np.ndarray, loss_weights: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute gradients of the weighted per-byte cross-entropy loss by backpropagation through time."""
        steps_by_direction = [
            list(self._read(windows, direction)) for direction in range(2)
        ]
        d_logits = self._labelled(windows, steps_by_direction)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= loss_weights[:, None, :]
        grads = ByteGru(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        one_hot = np.eye(_VOCAB_SIZE, dtype=d_logits.dtype)
        for direction, steps in enumerate(steps_by_direction):
            d_next_state = 0
            recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1)
            for (
                position,
                prev_state,
                state,
                (update, reset, candidate),
                hidden_proj,
            ) in reversed(steps):
                grads.outputs[direction] += d_logits[position] @ state
                d_state = d_next_state + d_logits[position].T @ self.outputs[direction]
                d_candidate = d_state * update * _softsign_derivative(candidate)
                d_update = (
                    d_state
                    * (candidate - prev_state)
                    * _softsign_derivative(2 * update - 1)
                    / 2
                )
                d_gates = np.array(
                    [
                        d_update,
                        d_candidate
                        * hidden_proj
                        * _softsign_derivative(2 * reset - 1)
                        / 2,
                        d_candidate,
                    ]
                )
                grads.inputs[direction] += one_hot[windows[position]].T @ d_gates
                d_gates[2] *= reset
                grads.recurrent[direction] += prev_state.T @ d_gates
                d_next_state = d_state * (1 - update) + (
                    d_gates @ recurrent_transposed
                ).sum(axis=0)
        return grads


def train(
    windows: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    num_steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> ByteGru:
    """Train a network with Adam on ``windows``, given their unpadded byte ``lengths`` and language ``labels``."""
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(hidden_size, labels.max() + 1, rng)
    first_moments = list(map(np.zeros_like, network))
    second_moments = list(map(np.zeros_like, network))
    for step in range(1, num_steps + 1):
        batch = rng.integers(len(labels), size=batch_size)
        is_text = np.arange(len(windows))[:, None] < lengths[batch]
        gradients = network.gradients(
            windows[:, batch], is_text / is_text.sum(), labels[batch]
        )
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - _SCALE_DECAY**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            gradient *= _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_DECAY) * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
    return network
