"""The trainable classifier head and its Adam optimizer."""

from __future__ import annotations

import io
import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

from profilemill.functions.labels import LOSS_EPSILON, THRESHOLD

# Hidden layer size and Adam hyperparameters.
HIDDEN_UNITS = 1024
LEARNING_RATE = 0.001
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
EPSILON = 1e-7

# Sized so that one chunk's activations fit in the CPU cache.
_CHUNK_ROWS = 128


def _chunk_slices(num_rows: int, chunk_size: int = _CHUNK_ROWS) -> Iterator[slice]:
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True, eq=False)
class ClassifierHead:
    """A ReLU hidden layer with a sigmoid output. Weights are stored in one flat vector for easy aggregation."""

    weights: np.ndarray
    inputs: int

    @classmethod
    def of(cls, hidden_kernel: np.ndarray, *other_params: np.ndarray) -> ClassifierHead:
        """Build a head from its four parameter arrays, ordered as in `layers`."""
        return cls(
            np.concatenate([param.ravel() for param in (hidden_kernel, *other_params)]),
            len(hidden_kernel),
        )

    @classmethod
    def fresh(
        cls, input_dim: int, seed: int, units: int = HIDDEN_UNITS
    ) -> ClassifierHead:
        """Initialize a head with Glorot-uniform kernels and zero biases."""
        rng = np.random.default_rng(seed)
        hidden_kernel = rng.uniform(-1, 1, (input_dim, units)) * math.sqrt(
            6 / (input_dim + units)
        )
        output_kernel = rng.uniform(-1, 1, units) * math.sqrt(6 / (units + 1))
        return cls.of(
            hidden_kernel, np.zeros(units), output_kernel, np.zeros(1)
        ).astype(np.float32)

    def astype(self, dtype: type) -> ClassifierHead:
        """Return a copy with the weights cast to `dtype`."""
        return ClassifierHead(self.weights.astype(dtype), self.inputs)

    @property
    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the hidden kernel, hidden bias, output kernel and output bias."""
        rows = self.weights[:-1].reshape(self.inputs + 2, -1)
        return rows[:-2], rows[-2], rows[-1], self.weights[-1:]

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_kernel, hidden_bias, output_kernel, output_bias = self.layers
        hidden = features @ hidden_kernel
        hidden += hidden_bias
        np.maximum(hidden, np.zeros_like(hidden_bias), out=hidden)
        return hidden, hidden @ output_kernel + output_bias

    def _logits(self, features: np.ndarray) -> np.ndarray:
        logits = np.empty(len(features))
        for chunk in _chunk_slices(len(features)):
            logits[chunk] = self._forward(features[chunk])[1]
        return logits

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row.

        Rounding error in a matrix product varies with row position. Logits are therefore computed
        in float64 and rounded to float32, so identical rows get identical scores in any batch.
        """
        float64_head = (
            self if self.weights.dtype == np.float64 else self.astype(np.float64)
        )
        with np.errstate(over="ignore"):
            return _sigmoid(
                float64_head._logits(features).astype(np.float32).astype(np.float64)
            )

    def measure(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the row count, total cross-entropy loss and number of correct predictions."""
        probabilities = _sigmoid(self._logits(features))
        clipped = probabilities.clip(LOSS_EPSILON, 1 - LOSS_EPSILON)
        loss = -np.log(np.where(labels == 1, clipped, 1 - clipped)).sum()
        return np.array(
            [len(labels), loss, ((probabilities > THRESHOLD) == (labels == 1)).sum()]
        )

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, scale: float = 1.0
    ) -> np.ndarray:
        """Return the gradient of the summed cross-entropy with respect to `weights`, multiplied by `scale`."""
        grads = (
            self._chunk_gradient(features[chunk], labels[chunk], scale)
            for chunk in _chunk_slices(len(labels) or 1)
        )
        return reduce(operator.iadd, grads)

    def _chunk_gradient(
        self, features: np.ndarray, labels: np.ndarray, scale: float
    ) -> np.ndarray:
        gradient = ClassifierHead(np.empty_like(self.weights), self.inputs)
        hidden_kernel_grad, hidden_bias_grad, output_kernel_grad, output_bias_grad = (
            gradient.layers
        )
        hidden, logits = self._forward(features)
        errors = ((_sigmoid(logits) - labels) * scale).astype(hidden.dtype)
        output_kernel_grad[:], output_bias_grad[:] = errors @ hidden, errors.sum()
        local_grads = np.multiply(hidden > 0, self.layers[2], out=hidden)
        np.matmul(features.T * errors, local_grads, out=hidden_kernel_grad)
        np.matmul(errors, local_grads, out=hidden_bias_grad)
        return gradient.weights


@dataclass(eq=False)
class HeadTrainer:
    """Adam trainer for a classifier head. `state` stacks the weights and the first and second moment estimates."""

    state: np.ndarray
    inputs: int
    rate: float = LEARNING_RATE
    steps: int = 0

    @classmethod
    def starting_from(
        cls, head: ClassifierHead, rate: float = LEARNING_RATE
    ) -> HeadTrainer:
        zeros = np.zeros_like(head.weights)
        return cls(np.stack([head.weights, zeros, zeros]), head.inputs, rate)

    @property
    def head(self) -> ClassifierHead:
        return ClassifierHead(self.state[0], self.inputs)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one Adam update using the gradient of the mean loss."""
        weights, first_moment, second_moment = self.state
        self.steps += 1
        scratch = np.empty_like(gradient)
        first_moment *= ADAM_BETA1
        first_moment += np.multiply(gradient, 1 - ADAM_BETA1, out=scratch)
        second_moment *= ADAM_BETA2
        second_moment += np.multiply(
            np.square(gradient, out=scratch), 1 - ADAM_BETA2, out=scratch
        )
        denominator = np.add(np.sqrt(second_moment, out=scratch), EPSILON, out=scratch)
        step_size = (
            self.rate
            * math.sqrt(1 - ADAM_BETA2**self.steps)
            / (1 - ADAM_BETA1**self.steps)
        )
        weights -= np.multiply(
            np.divide(first_moment, denominator, out=scratch), step_size, out=scratch
        )
        if self.steps % 64 == 0:
            # Flush to zero: first moments of inactive units would decay into subnormals, which slow down arithmetic.
            first_moment[np.abs(first_moment) < 1e-24] = 0

    def descend(
        self, features: np.ndarray, labels: np.ndarray, batch_size: int
    ) -> None:
        """Run one optimizer step per mini-batch of consecutive rows, including a final partial batch."""
        for batch in _chunk_slices(len(labels), batch_size):
            self.step(
                self.head.gradient(
                    features[batch], labels[batch], 1 / len(labels[batch])
                )
            )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> HeadTrainer:
        with np.load(io.BytesIO(content)) as saved:
            return cls(
                saved["state"],
                int(saved["inputs"]),
                float(saved["rate"]),
                int(saved["steps"]),
            )
