"""A second-order factorization machine (Rendle, 2010) for binary classification on sparse features.

Training never collects the rows. It only needs sums over batches, which can be computed where the data resides.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from wickline.llm.quasi_newton import minimise

# Approximate per-row second derivative of the loss with respect to the log odds, once most rows are well classified.
_TYPICAL_CURVATURE = 0.02

# Errors below the first threshold are not evidence of an interaction. A relative gain below the second ends the search.
_NEGLIGIBLE_ERROR = 0.02
_NEGLIGIBLE_GAIN = 0.01


class SparseRows(NamedTuple):
    """A sparse matrix of ``count`` rows in coordinate (COO) format, with no duplicate coordinates."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, vectors: np.ndarray, power: int = 1) -> np.ndarray:
        """Multiply the matrix, raised element-wise to ``power``, by a vector or by each vector in a stack."""
        return _sparse_matmul(
            self.rows, self.columns, self.values**power, vectors, self.count
        )

    def transposed_times(
        self, vectors: np.ndarray, width: int, power: int = 1
    ) -> np.ndarray:
        """Like :meth:`times`, but for the transposed matrix."""
        return _sparse_matmul(
            self.columns, self.rows, self.values**power, vectors, width
        )

    def within(self, columns: np.ndarray, width: int) -> SparseRows:
        """Select a subset of the ``width`` columns and reindex them from 0."""
        index_map = np.full(width, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        selected = (
            np.flatnonzero((index_map >= 0)[self.columns]) if len(columns) else columns
        )
        return SparseRows(
            self.rows[selected],
            index_map[self.columns[selected]],
            self.values[selected],
            self.count,
        )


class Batch(NamedTuple):
    """A batch of feature rows and their class labels."""

    features: SparseRows
    labels: np.ndarray


# Applies a function to every batch and sums the results, which are flat arrays of the given size.
BatchAggregator = Callable[[Callable[[Batch], np.ndarray], int], np.ndarray]


class FactorizationMachine(NamedTuple):
    """Model parameters: a bias, a weight per feature, and a column of ``factors`` per ``paired`` feature.

    The weight of a pairwise interaction is the dot product of the two features' factors.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    paired: np.ndarray

    def log_odds(self, features: SparseRows) -> np.ndarray:
        """Return each row's log odds of class 1. Interactions are summed in linear time by completing the square."""
        paired_features = features.within(self.paired, len(self.weights))
        self_interactions = paired_features.times(_squared_norms(self.factors), power=2)
        interactions = (
            _squared_norms(paired_features.times(self.factors)) - self_interactions
        ) / 2
        return self.bias + features.times(self.weights) + interactions

    def scores(self, features: SparseRows) -> np.ndarray:
        """Return the sigmoid of each row's log odds, a score from 0 to 1."""
        return _logistic(self.log_odds(features))

    def gradient(
        self, features: SparseRows, errors: np.ndarray
    ) -> FactorizationMachine:
        """Return the loss gradient for all parameters, given the gradient with respect to each row's log odds."""
        width = len(self.weights)
        paired_features = features.within(self.paired, width)
        factor_grads = _factor_gradients(
            paired_features, self.factors, paired_features.times(self.factors), errors
        )
        return FactorizationMachine(
            errors.sum(),
            features.transposed_times(errors, width),
            factor_grads,
            self.paired,
        )

    def flat(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([[self.bias], self.weights, self.factors.ravel()])

    def with_parameters(self, params: np.ndarray) -> FactorizationMachine:
        """Build a single-precision model from a parameter vector. The inverse of :meth:`flat`."""
        _, weights, factors = np.split(
            params.astype(np.float32), [1, 1 + len(self.weights)]
        )
        return FactorizationMachine(
            float(params[0]), weights, factors.reshape(self.factors.shape), self.paired
        )


class TrainingConfig(NamedTuple):
    """Hyperparameters for model size, passes over the data, and regularisation of the summed log loss.

    ``sparsity`` and ``pair_sparsity`` are L1 penalties on the weights and factors, which zero out parameters not
    supported by several rows. ``shrinkage`` and ``pair_shrinkage`` are the L2 penalties. Rows of the minority class 1
    are weighted by ``positive_weight``, which inflates the predicted odds by the same factor. A feature gets latent
    factors once their gradient is ``pair_evidence`` times that expected by chance. The search over all features repeats
    until no new feature helps, at most ``searches`` times.
    """

    rank: int = 8
    linear_passes: int = 40
    joint_passes: int = 40
    sparsity: float = 0.5
    shrinkage: float = 0.2
    pair_sparsity: float = 0.1
    pair_shrinkage: float = 6.0
    positive_weight: float = 5.0
    seed: int = 0
    searches: int = 6
    search_passes: int = 12
    pair_evidence: float = 3.0


def fit_machine(
    total: BatchAggregator, width: int, fitting: TrainingConfig
) -> FactorizationMachine:
    """Fit the linear weights, then all parameters jointly, so interactions explain only what linear terms cannot.

    Wide rows have so many feature pairs that randomly initialising factors for every feature would overfit. A feature
    therefore gets factors only once the residuals show evidence of an interaction involving it.
    """
    stats = total(partial(_feature_statistics, width=width), 2 + 3 * width)
    (positives, negatives), (pos_counts, neg_counts, squares) = stats[:2], stats[
        2:
    ].reshape(3, width)
    prior = np.log((positives + 0.5) / (negatives + 1))
    pos_rate = (positives + 1) / (positives + negatives + 2)
    machine = FactorizationMachine(
        prior, np.zeros(width, np.float32), np.zeros((fitting.rank, 0)), np.arange(0)
    )
    if not positives + negatives:
        return machine

    # Adaptive lasso (Zou, 2006): penalise a weight less if its feature is far more likely in one class. With few rows,
    # a uniform penalty keeps only one of several correlated terms, and the model then misses the others.
    trust = np.maximum(
        np.abs(np.log((pos_counts / pos_rate + 1) / (neg_counts / (1 - pos_rate) + 1)))
        / 2,
        1,
    )
    optimise = partial(
        _minimise_loss, total=total, trust=trust, squares=squares, fitting=fitting
    )
    machine, objective = optimise(machine, fitting.linear_passes)
    for search_round in range(fitting.searches if fitting.rank else 0):
        new_features = np.setdiff1d(
            _select_interaction_features(machine, total, search_round, fitting),
            machine.paired,
        )
        if not len(new_features):
            break
        new_factors = 0.05 * np.random.default_rng(
            [fitting.seed, search_round]
        ).standard_normal((fitting.rank, len(new_features)))
        expanded = machine._replace(
            factors=np.hstack([machine.factors, new_factors]),
            paired=np.append(machine.paired, new_features),
        )
        prev_objective, (machine, objective) = objective, optimise(
            expanded, fitting.joint_passes
        )
        if objective > (1 - _NEGLIGIBLE_GAIN) * prev_objective:
            break
    return machine


def _feature_statistics(batch: Batch, width: int) -> np.ndarray:
    """Return the row count per class, each feature's nonzero count per class, and each feature's sum of squares."""
    features = batch.features
    class_masks = np.stack([batch.labels, 1 - batch.labels])
    feature_counts = features._replace(
        values=np.float32(features.values != 0)
    ).transposed_times(class_masks, width)
    squares = features.transposed_times(class_masks.sum(axis=0), width, power=2)
    return np.concatenate([class_masks.sum(axis=1), feature_counts.ravel(), squares])


def _minimise_loss(
    machine: FactorizationMachine,
    passes: int,
    total: BatchAggregator,
    trust: np.ndarray,
    squares: np.ndarray,
    fitting: TrainingConfig,
) -> tuple[FactorizationMachine, float]:
    """Optimise for at most ``passes`` passes and return the model and its regularised loss."""

    def per_parameter(
        bias_value: float, weight_values: np.ndarray, factor_values: np.ndarray | float
    ) -> np.ndarray:
        factors = np.broadcast_to(factor_values, machine.factors.shape)
        return FactorizationMachine(
            bias_value, weight_values, factors, machine.paired
        ).flat()

    l1 = per_parameter(0, fitting.sparsity / trust, fitting.pair_sparsity)
    l2 = per_parameter(0, fitting.shrinkage / trust**2, fitting.pair_shrinkage)
    curvatures = l2 + _TYPICAL_CURVATURE * per_parameter(
        squares.max() + 1, squares, squares[machine.paired]
    )

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        sums = total(
            partial(_loss_and_gradient, machine.with_parameters(params), fitting),
            1 + len(params),
        )
        return float(sums[0]) + params @ (l2 * params) / 2, sums[1:] + l2 * params

    best_params, objective = minimise(evaluate, machine.flat(), l1, curvatures, passes)
    return machine.with_parameters(best_params), objective


def _loss_and_gradient(
    machine: FactorizationMachine, fitting: TrainingConfig, batch: Batch
) -> np.ndarray:
    logits = machine.log_odds(batch.features)
    weights = _row_weights(batch, fitting)
    loss = weights @ (np.logaddexp(0, logits) - batch.labels * logits)
    return np.append(
        loss,
        machine.gradient(
            batch.features, weights * (_logistic(logits) - batch.labels)
        ).flat(),
    )


def _select_interaction_features(
    machine: FactorizationMachine,
    total: BatchAggregator,
    search_round: int,
    fitting: TrainingConfig,
) -> np.ndarray:
    """Select the features whose interactions correlate with the residuals over all rows, ignoring main effects.

    With random factors, a feature's gradient is a random projection of its interactions' gradients. Its evidence is the
    norm of that gradient divided by the norm expected for residuals of random sign. Each pass draws larger factors for
    features with more evidence and raises the threshold, so interacting features amplify each other's signal.
    """
    width = len(machine.weights)
    evidence = scales = np.ones(width, np.float32)
    for step, threshold in enumerate(
        fitting.pair_evidence ** np.linspace(0, 1, fitting.search_passes) ** 3
    ):
        gradient_fn = partial(
            _interaction_gradients,
            machine,
            scales,
            [fitting.seed, search_round, step + 1],
            fitting,
        )
        sums = total(gradient_fn, (fitting.rank + 1) * width).reshape(-1, width)
        evidence = (
            evidence + np.sqrt(_squared_norms(sums[:-1]) / (sums[-1] + 1e-20))
        ) / 2
        scales = np.maximum(evidence - float(threshold), 0)
        if not scales.any():
            break
    return np.flatnonzero(scales)


def _interaction_gradients(
    machine: FactorizationMachine,
    scales: np.ndarray,
    seed: list[int],
    fitting: TrainingConfig,
    batch: Batch,
) -> np.ndarray:
    """Return the gradients for random factors scaled by ``scales``, then their squared norms expected by chance."""
    features = batch.features
    width = len(scales)
    active = np.flatnonzero(scales)
    errors = _row_weights(batch, fitting) * (machine.scores(features) - batch.labels)
    factors = np.zeros((fitting.rank, width), np.float32)
    factors[:, active] = np.random.default_rng(seed).standard_normal(
        (fitting.rank, len(active)), np.float32
    )
    factors *= scales
    sums = features.within(active, width).times(factors[:, active])
    # Small errors mostly share the majority class's sign, so floor each variance at the typical squared error.
    variances = np.maximum(errors**2, max(np.mean(errors**2), _NEGLIGIBLE_ERROR**2))
    expected_sq_norms = features.transposed_times(
        variances * _squared_norms(sums), width, power=2
    )
    return np.append(
        _factor_gradients(features, factors, sums, errors), expected_sq_norms
    )


def _row_weights(batch: Batch, fitting: TrainingConfig) -> np.ndarray:
    return np.where(batch.labels > 0, fitting.positive_weight, 1)


def _factor_gradients(
    features: SparseRows, factors: np.ndarray, sums: np.ndarray, errors: np.ndarray
) -> np.ndarray:
    """Return the loss gradient with respect to the factors, where ``sums`` is ``features.times(factors)``."""
    width = factors.shape[1]
    return features.transposed_times(
        errors * sums, width
    ) - factors * features.transposed_times(errors, width, power=2)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _squared_norms(columns: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", columns, columns)


def _sparse_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    vectors: np.ndarray,
    size: int,
) -> np.ndarray:
    result = np.zeros((*vectors.shape[:-1], size), values.dtype)
    for out, vector in zip(
        np.atleast_2d(result), np.atleast_2d(vectors).astype(values.dtype, order="C")
    ):
        np.add.at(out, rows, values * vector.take(columns))
    return result
