"""A factorization machine for binary classification of term sets (Rendle, "Factorization Machines", 2010).

An example's logit is the sum of a bias, a weight per term, and the dot product of the latent factors of every pair
of its terms. Pairwise interactions therefore take time linear in the number of terms and need no per-pair weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 256
_WEIGHT_LEARNING_RATE = 1.0
_FACTOR_LEARNING_RATE = 0.1
_FACTOR_INIT_SCALE = 0.02
_INITIAL_ACCUMULATOR = 1e-4
_SMALL_ERROR = 0.05
# An example updates all its terms in the same direction. Above these term counts, damp the update to avoid overshoot.
_UNDAMPED_WEIGHTS, _UNDAMPED_FACTORS = 256, 32


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. Term ids are 0-based, and each term has one weight and one row of factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, terms: np.ndarray) -> float:
        """Return the probability of label 1 for a set of distinct `terms`."""
        factors = self.factors[terms]
        interactions = (
            np.square(factors.sum(axis=0)).sum() - np.square(factors).sum()
        ) / 2
        return float(_sigmoid(self.bias + self.weights[terms].sum() + interactions))


def fit_factorization_machine(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    n_terms: int,
    rank: int,
    l1_penalty: float,
    n_steps: int,
    seed: int,
) -> FactorizationMachine:
    """Minimise the summed log loss plus `l1_penalty` times the parameters' L1 norm, using proximal AdaGrad.

    L1 regularisation keeps most terms at exactly zero, so long texts do not accumulate a score from noise. A zeroed
    term still receives gradients and can become nonzero at any step. Examples with many terms apply a smaller update
    to each.

    `examples` is read one batch at a time. Unless both classes are present, the model predicts a constant: the
    smoothed positive rate, or 0.1 if there are no examples.
    """
    positive_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    rng = np.random.default_rng(seed)
    bias = np.log(positive_rate / (1 - positive_rate))
    bias_accumulator = _INITIAL_ACCUMULATOR
    if not 0 < labels.sum() < len(labels):
        return FactorizationMachine(
            float(bias), np.zeros(n_terms), np.zeros((n_terms, rank))
        )
    params = _AdaGradParameters(n_terms, rank, l1_penalty / len(labels), rng)

    for step in range(n_steps):
        indices = rng.choice(len(labels), min(_BATCH_ROWS, len(labels)), replace=False)
        batch = [examples[index] for index in indices]
        logits, factor_sums = params.evaluate(batch, step)
        errors = _sigmoid(bias + logits) - labels[indices]
        bias_accumulator += errors.mean() ** 2
        bias -= _WEIGHT_LEARNING_RATE * errors.mean() / np.sqrt(bias_accumulator)
        # Subsample examples with small errors and weight them by inverse probability to keep the gradient unbiased.
        sample_probs = np.minimum(np.abs(errors) / _SMALL_ERROR, 1)
        if len(sampled := np.flatnonzero(rng.random(len(indices)) < sample_probs)):
            params.learn(
                [batch[i] for i in sampled],
                errors[sampled] / sample_probs[sampled] / len(indices),
                factor_sums[sampled],
                step,
            )
    values = params.settle(n_steps)
    return FactorizationMachine(float(bias), values[:, 0], values[:, 1:])


class _AdaGradParameters:
    """Parameter table with one row per term (its weight, then its factors) and per-element step sizes.

    The L1 penalty is applied lazily when a term is next read, so a step's cost depends on batch size, not table size.
    """

    def __init__(
        self, n_terms: int, rank: int, l1_penalty: float, rng: np.random.Generator
    ) -> None:
        self._penalty, self._random = l1_penalty, rng
        self._rates = np.array(
            [_WEIGHT_LEARNING_RATE] + [_FACTOR_LEARNING_RATE] * rank, np.float32
        )
        self._values = np.zeros((n_terms, 1 + rank), np.float32)
        self._step_sizes = np.tile(
            self._rates / _INITIAL_ACCUMULATOR**0.5, (n_terms, 1)
        )
        self._steps_paid = np.zeros(n_terms, np.int32)
        self._nonzero = np.zeros(n_terms, bool)
        self._places = np.zeros(n_terms, np.int32)

    def evaluate(
        self, batch: list[np.ndarray], step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's logit, excluding the bias, and the sum of its factors."""
        batch_terms = np.concatenate(batch, dtype=np.intp)
        active_indices = np.flatnonzero(self._nonzero[batch_terms])
        offsets = np.searchsorted(active_indices, np.cumsum([0, *map(len, batch)]))
        terms, inverse = self._distinct(batch_terms[active_indices])
        values, _ = self._read(terms, step)
        squared_norms = np.einsum("ij,ij->i", values[:, 1:], values[:, 1:])
        self._nonzero[terms] = (squared_norms > 0) | (values[:, 0] != 0)
        values[:, 0] -= squared_norms / 2
        sums = np.zeros((len(batch), values.shape[1]))
        nonempty = np.diff(offsets) > 0
        sums[nonempty] = np.add.reduceat(
            values.take(inverse, axis=0), offsets[:-1][nonempty]
        )
        return sums[:, 0] + np.square(sums[:, 1:]).sum(axis=1) / 2, sums[:, 1:]

    def learn(
        self,
        batch: list[np.ndarray],
        errors: np.ndarray,
        factor_sums: np.ndarray,
        step: int,
    ) -> None:
        """Apply one gradient step to every term in `batch`, given the per-example `errors` and `factor_sums`."""
        term_counts = np.array(list(map(len, batch)))
        terms, inverse = self._distinct(np.concatenate(batch, dtype=np.intp))
        values, step_sizes = self._read(terms, step)

        def sum_by_term(per_example: np.ndarray) -> np.ndarray:
            return np.bincount(
                inverse, np.repeat(per_example, term_counts), len(terms)
            ).astype(np.float32)

        errors = errors / np.maximum(term_counts / _UNDAMPED_WEIGHTS, 1)
        damping = 1 / np.maximum(term_counts / _UNDAMPED_FACTORS, 1)
        damped_errors = errors * damping
        gradient = np.column_stack(
            [sum_by_term(errors), *map(sum_by_term, damped_errors * factor_sums.T)]
        )
        gradient[:, 1:] -= sum_by_term(damped_errors)[:, None] * values[:, 1:]
        unseen = np.flatnonzero(self._steps_paid[terms] == 0)
        initial_factors = self._random.normal(
            0, _FACTOR_INIT_SCALE, (len(unseen), factor_sums.shape[1])
        )
        values[unseen, 1:] = initial_factors * np.minimum(
            sum_by_term(damping)[unseen, None], 1
        )
        step_sizes /= np.sqrt(1 + np.square(gradient * step_sizes / self._rates))
        self._values[terms] = _soft_threshold(
            values - step_sizes * gradient, step_sizes * self._penalty
        )
        self._step_sizes[terms], self._steps_paid[terms], self._nonzero[terms] = (
            step_sizes,
            step + 1,
            True,
        )

    def settle(self, n_steps: int) -> np.ndarray:
        """Apply the L1 penalties still pending after `n_steps` steps and return all parameter values."""
        for terms in np.array_split(np.arange(len(self._values)), 64):
            self._values[terms], self._steps_paid[terms] = (
                self._read(terms, n_steps)[0],
                n_steps,
            )
        return self._values

    def _read(self, terms: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        step_sizes = self._step_sizes.take(terms, axis=0)
        pending_penalty = ((step - self._steps_paid[terms]) * self._penalty).astype(
            np.float32
        )
        return (
            _soft_threshold(
                self._values.take(terms, axis=0), step_sizes * pending_penalty[:, None]
            ),
            step_sizes,
        )

    def _distinct(self, batch_terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique terms in `batch_terms` and the inverse indices, without sorting."""
        positions = np.arange(len(batch_terms), dtype=np.int32)
        self._places[batch_terms] = positions
        terms = batch_terms[self._places[batch_terms] == positions]
        self._places[terms] = positions[: len(terms)]
        return terms, self._places[batch_terms].astype(np.intp)


def _soft_threshold(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return values - np.minimum(np.maximum(values, -thresholds), thresholds)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
