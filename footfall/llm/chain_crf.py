"""A linear-chain conditional random field with the labels bad (0) and good (1) (Lafferty et al. 2001)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from footfall.llm.arrays import lengths_to_offsets

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


@dataclass(frozen=True, eq=False)
class ChainCrf:
    """Binary CRF that scores `features @ weights + bias` per good item and `transitions[a, b]` per transition.

    Sequences are processed in batches: their items are concatenated, and `lengths` gives each sequence's length.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def from_parameters(cls, parameters: np.ndarray) -> ChainCrf:
        return cls(
            parameters[:-5], float(parameters[-5]), parameters[-4:].reshape(2, 2)
        )

    @property
    def parameters(self) -> np.ndarray:
        return np.concatenate([self.weights, [self.bias], self.transitions.ravel()])

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        penalties: np.ndarray,
        max_iter: int,
    ) -> ChainCrf:
        """Fit by minimising the negative log-likelihood plus the L2 penalty `penalties @ parameters**2 / 2`."""

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls.from_parameters(parameters).loss(
                features, lengths, labels
            )
            return (
                loss + penalties @ parameters**2 / 2,
                gradient + penalties * parameters,
            )

        return cls.from_parameters(
            _minimise(objective, np.zeros(len(penalties)), max_iter)
        )

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is good, given its entire sequence."""
        _, forward, backward = self._messages(features, lengths)
        return _softmax(forward + backward)[:, 1]

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient with respect to `parameters`."""
        emissions, forward, backward = self._messages(features, lengths)
        offsets = lengths_to_offsets(lengths[lengths > 0])
        next_indices = np.delete(np.arange(len(labels)), offsets[:-1])
        observed_counts = np.bincount(
            2 * labels[next_indices - 1] + labels[next_indices], minlength=4
        )
        log_partition = np.logaddexp.reduce(forward[offsets[1:] - 1], axis=1).sum()
        loss = (
            log_partition
            - emissions[:, 1] @ labels
            - observed_counts @ self.transitions.ravel()
        )

        residuals = _softmax(forward + backward)[:, 1] - labels
        scores = (
            forward[next_indices - 1, :, None]
            + self.transitions
            + (emissions + backward)[next_indices, None, :]
        )
        expected_counts = _softmax(scores.reshape(-1, 4)).sum(axis=0)
        return loss, np.concatenate(
            [residuals @ features, [residuals.sum()], expected_counts - observed_counts]
        )

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return log-space emission scores, forward messages and backward messages for each item and label.

        The forward message includes the item's own emission score; the backward message excludes it.
        """
        emissions = np.column_stack(
            [np.zeros(len(features)), features @ self.weights + self.bias]
        )
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        # Sort by descending length so that the sequences still active at each position form a prefix.
        order = np.argsort(-lengths)
        starts = lengths_to_offsets(lengths)[order]
        positions = np.arange(1, lengths.max(initial=0))
        active_counts = np.searchsorted(-lengths[order], -positions)
        step_indices = [
            starts[:count] + position
            for position, count in zip(positions, active_counts, strict=True)
        ]
        for indices in step_indices:
            prev = forward[indices - 1]
            forward[indices] += np.logaddexp(
                prev[:, :1] + self.transitions[0], prev[:, 1:] + self.transitions[1]
            )
        for indices in reversed(step_indices):
            next_scores = emissions[indices] + backward[indices]
            incoming = self.transitions.T
            backward[indices - 1] = np.logaddexp(
                next_scores[:, :1] + incoming[0], next_scores[:, 1:] + incoming[1]
            )
        return emissions, forward, backward


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search (Nocedal 1980)."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = _quasi_newton_step(gradient, history)
        while (expected_decrease := -step @ gradient) > _TOLERANCE * max(abs(value), 1):
            new_value, new_gradient = objective(point + step)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            return point
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _quasi_newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
