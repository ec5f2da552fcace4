"""A small neural network that predicts the class of a masked word from its left and right context."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Label for the padding between texts, which is excluded from the loss.
NO_LABEL = -1

# Standard Adam hyperparameters: beta1, beta2, and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_GUARD = 1e-8


@dataclass(frozen=True)
class WindowNetwork:
    """A network with embeddings of ``reach`` words per side, one hidden layer, and a softmax over ``classes``.

    This class only defines the architecture. Weights are passed as one flat array so that Spark can average
    them. Methods take a word sequence's embedding indices, with ``reach`` extra words per side, and its labels.
    """

    reach: int = 2
    embeddings: int = 4096
    width: int = 12
    hidden: int = 32
    classes: int = 64

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that ignore the context and predict the class priors."""
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        embedding_table, hidden_weights, _, _, output_bias = self._layers(weights)
        rng = np.random.default_rng(seed)
        embedding_table[:] = rng.normal(0, 0.1, embedding_table.shape)
        hidden_weights[:] = rng.normal(
            0, math.sqrt(2 / hidden_weights.shape[1]), hidden_weights.shape
        )
        output_bias[:, 0] = np.log(np.maximum(class_priors, 1e-9))
        return weights

    def log_probabilities(
        self, weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each word's class given only its context, or 0 for padding."""
        logits = self._forward(weights, inputs)[2]
        target_logits = logits[labels, np.arange(len(labels))]
        return np.where(
            labels == NO_LABEL,
            0,
            target_logits - np.log(np.exp(logits, out=logits).sum(0)),
        )

    def gradient(
        self, weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the negative sum of ``log_probabilities``."""
        _, hidden_weights, _, output_weights, _ = self._layers(weights)
        context, hidden, logits = self._forward(weights, inputs)
        has_label = labels != NO_LABEL
        logits_grad = np.exp(logits, out=logits)
        logits_grad *= has_label / logits_grad.sum(0)
        logits_grad[labels, np.arange(len(labels))] -= has_label
        hidden_grad = output_weights.T @ logits_grad
        hidden_grad *= hidden > 0

        gradient = np.empty_like(weights)
        embedding_grad, *dense_grads = self._layers(gradient)
        dense_grads[0][:], dense_grads[1][:] = hidden_grad @ context.T, hidden_grad.sum(
            1, keepdims=True
        )
        dense_grads[2][:], dense_grads[3][:] = logits_grad @ hidden.T, logits_grad.sum(
            1, keepdims=True
        )
        input_grad = np.zeros((self.width, len(inputs)), weights.dtype)
        for shift, context_grad in zip(
            self._shifts(), np.split(hidden_weights.T @ hidden_grad, 2 * self.reach)
        ):
            input_grad[:, shift : shift + len(labels)] += context_grad
        embedding_grad[:] = [
            np.bincount(inputs, dim_grad, self.embeddings) for dim_grad in input_grad
        ]
        return gradient

    def train(
        self,
        weights: np.ndarray,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float,
    ) -> tuple[np.ndarray, int]:
        """Run one Adam step per batch. Return the updated weights and the number of words seen."""
        weights, first_moment, second_moment, words_seen = (
            weights.copy(),
            np.zeros_like(weights),
            np.zeros_like(weights),
            0,
        )
        for step, (inputs, labels) in enumerate(batches, 1):
            # The epsilon term keeps the moments of unused embeddings from decaying into slow subnormal floats.
            gradient = self.gradient(weights, inputs, labels) + _GUARD**2
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            step_size = (
                learning_rate
                * math.sqrt(1 - _SQUARE_DECAY**step)
                / (1 - _MEAN_DECAY**step)
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + _GUARD)
            words_seen += np.count_nonzero(labels != NO_LABEL)
        return weights, int(words_seen)

    def _forward(
        self, weights: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context embeddings, hidden activations and logits, with one column per word."""
        embedding_table, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers(weights)
        )
        embedded = embedding_table.take(inputs, axis=1)
        num_words = len(inputs) - 2 * self.reach
        context = np.concatenate(
            [embedded[:, shift : shift + num_words] for shift in self._shifts()]
        )
        hidden = hidden_weights @ context
        hidden += hidden_bias
        np.maximum(hidden, 0, out=hidden)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(0)
        return context, hidden, logits

    def _shifts(self) -> list[int]:
        """Return the context offsets within a window, excluding the target word in the middle."""
        return [shift for shift in range(2 * self.reach + 1) if shift != self.reach]

    def _shapes(self) -> list[tuple[int, int]]:
        hidden_shapes = [(self.hidden, 2 * self.reach * self.width), (self.hidden, 1)]
        return [
            (self.width, self.embeddings),
            *hidden_shapes,
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]
