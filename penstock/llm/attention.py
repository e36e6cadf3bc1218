"""A one-layer causal self-attention network in NumPy, with its gradients and an Adam optimiser.

    x = embedding[inputs] + position
    h = x + softmax(mask(x Q (x K)')) x V
    class probabilities = softmax(tanh(h H) O + bias)

Inputs are batches of equal-length context windows with shape (windows, positions).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Clipping logits prevents ``exp`` from overflowing and is cheaper than subtracting the row maximum.
LOGIT_LIMIT = 40.0


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: embedding rows, context length, hidden size and output classes."""

    rows: int = 1024
    window: int = 32
    width: int = 16
    classes: int = 64

    def layout(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each weight array, in the order stored in the flat vector."""
        projection_shape = (self.width, self.width)
        return {
            "embedding": (self.rows, self.width),
            "position": (self.window, self.width),
            "query": projection_shape,
            "key": projection_shape,
            "value": projection_shape,
            "hidden": projection_shape,
            "output": (self.width, self.classes),
            "bias": (self.classes,),
        }

    def zeros(self) -> np.ndarray:
        """Allocate a flat vector of zeros with one element per weight."""
        return np.zeros(sum(map(math.prod, self.layout().values())), np.float32)

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into named array views that share its memory."""
        views = {}
        for name, shape in self.layout().items():
            views[name], flat = (
                flat[: math.prod(shape)].reshape(shape),
                flat[math.prod(shape) :],
            )
        return views


class _Activations(NamedTuple):
    """Forward-pass activations cached for the backward pass.

    To save passes over the two largest arrays, both softmax outputs are left unnormalised, and
    ``odds`` omits the per-class factor ``exp(bias)``.
    """

    x: np.ndarray
    x_swapped: np.ndarray
    probes: np.ndarray
    attention: np.ndarray
    attention_scale: np.ndarray
    context: np.ndarray
    mixed: np.ndarray
    features: np.ndarray
    odds: np.ndarray
    odds_total: np.ndarray


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row using BLAS, which is several times faster than ``sum`` for short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _transpose_batch(batch: np.ndarray) -> np.ndarray:
    return batch.transpose(0, 2, 1)


class Network:
    """Predicts the next token's class at each position from the current and preceding inputs."""

    def __init__(self, shape: NetworkShape, flat_weights: np.ndarray) -> None:
        self.shape, self.flat = shape, flat_weights.copy()
        self._weights = shape.views(self.flat)
        self._causal = np.tri(shape.window, dtype=flat_weights.dtype)

    @classmethod
    def untrained(
        cls, shape: NetworkShape, class_priors: np.ndarray, seed: int
    ) -> Network:
        """Create a randomly initialised network that predicts ``class_priors`` for any context."""
        flat_weights = shape.zeros()
        rng = np.random.default_rng(seed)
        weights = shape.views(flat_weights)
        for name in ("embedding", "query", "key", "value", "hidden"):
            weights[name][:] = rng.normal(0, shape.width**-0.5, weights[name].shape)
        weights["bias"][:] = np.log(class_priors)
        return cls(shape, flat_weights)

    def _forward(self, inputs: np.ndarray, start_pos: int) -> _Activations:
        """Run the forward pass from ``start_pos``, using earlier positions only as context."""
        w = self._weights
        width = self.shape.width
        window = self.shape.window
        x = w["embedding"].take(inputs, axis=0)
        x += w["position"]
        query_inputs = x[:, start_pos:].reshape(-1, width)
        queries = (query_inputs @ (w["query"] @ w["key"].T)).reshape(len(x), -1, width)
        x_transposed = np.ascontiguousarray(_transpose_batch(x))
        attention = queries @ x_transposed
        np.exp(attention.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=attention), out=attention)
        attention *= self._causal[start_pos:]
        scale = 1 / _row_sums(attention.reshape(-1, window))[:, None]
        context = (attention @ x).reshape(-1, width)
        context *= scale
        h = context @ w["value"]
        h += query_inputs
        features = np.tanh(h @ w["hidden"])
        scores = features @ w["output"]
        if np.abs(w["output"]).sum(axis=0).max() > LOGIT_LIMIT:
            scores.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=scores)
        softmax_denom = np.exp(scores, out=scores) @ np.exp(w["bias"])
        return _Activations(
            x,
            x_transposed,
            queries,
            attention,
            scale,
            context,
            h,
            features,
            scores,
            softmax_denom,
        )

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return natural log probabilities of the target classes at each window's last positions."""
        cache = self._forward(inputs, self.shape.window - targets.shape[1])
        target_scores = cache.odds.take(
            np.arange(targets.size) * self.shape.classes + targets.ravel()
        )
        log_probs_before_bias = np.log(target_scores / cache.odds_total).reshape(
            targets.shape
        )
        return log_probs_before_bias + self._weights["bias"].take(targets)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the flat gradient of the mean negative log-likelihood over ``loss_mask``."""
        w = self._weights
        width = self.shape.width
        cache = self._forward(inputs, 0)
        flat_grad = np.empty_like(self.flat)
        grad = self.shape.views(flat_grad)
        x = cache.x.reshape(-1, width)

        # The loss gradient with respect to a position's logits is ``weight * errors * prior``.
        errors, prior = cache.odds, np.exp(w["bias"])
        target_indices = np.arange(targets.size) * self.shape.classes + targets.ravel()
        errors.ravel()[target_indices] -= cache.odds_total / prior.take(targets.ravel())
        weight = loss_mask.ravel() / (cache.odds_total * int(loss_mask.sum()))
        grad["bias"][:] = weight @ errors * prior
        grad["output"][:] = (errors.T @ (cache.features * weight[:, None])).T * prior
        d_hidden = errors @ (w["output"] * prior).T
        d_hidden *= weight[:, None]
        d_hidden *= 1 - cache.features * cache.features
        grad["hidden"][:] = cache.mixed.T @ d_hidden
        d_x = d_hidden @ w["hidden"].T
        grad["value"][:] = cache.context.T @ d_x

        d_context = d_x @ w["value"].T
        d_context *= cache.attention_scale
        softmax_correction = _row_sums(d_context * cache.context).reshape(
            *inputs.shape, 1
        )
        d_context = d_context.reshape(cache.x.shape)
        d_scores = d_context @ cache.x_swapped
        d_scores -= softmax_correction
        d_scores *= cache.attention
        d_queries = (d_scores @ cache.x).reshape(-1, width)
        d_query_key = x.T @ d_queries
        grad["query"][:], grad["key"][:] = (
            d_query_key @ w["key"],
            d_query_key.T @ w["query"],
        )

        d_x += d_queries @ (w["key"] @ w["query"].T)
        d_x += (_transpose_batch(cache.attention) @ d_context).reshape(-1, width)
        d_x += (_transpose_batch(d_scores) @ cache.probes).reshape(-1, width)
        grad["position"][:] = d_x.reshape(cache.x.shape).sum(axis=0)
        row_indices = inputs.ravel().astype(np.intp)
        for feature, column in enumerate(d_x.T.astype(np.float64, order="C")):
            grad["embedding"][:, feature] = np.bincount(
                row_indices, column, self.shape.rows
            )
        return flat_grad


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a flat weight vector in place."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.99, 1e-6

    def __init__(self, flat_weights: np.ndarray, learning_rate: float) -> None:
        self._flat = flat_weights
        self._learning_rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(flat_weights)
        self._square = np.zeros_like(flat_weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimisation step using the given gradient."""
        self._steps += 1
        # The tiny offset keeps the moments of unused rows out of the slow subnormal range.
        gradient = gradient + 1e-15
        self._mean += (1 - self.MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SQUARE_DECAY) * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - self.SQUARE_DECAY**self._steps) / (
            1 - self.MEAN_DECAY**self._steps
        )
        step_size = self._learning_rate * bias_correction
        self._flat -= step_size * self._mean / (np.sqrt(self._square) + self.EPSILON)
