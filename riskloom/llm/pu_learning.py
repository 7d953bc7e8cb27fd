"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk of Kiryo et al. (2017).

The class prior is the fraction of unlabelled examples that are positive. The negative-class risk is therefore estimated
as the loss on unlabelled examples treated as negatives, minus the prior times the same loss on the known positives.
A flexible model can drive this estimate below zero by overfitting the positives, so it is clipped at zero, and a
gradient ascent step is taken on it whenever it is negative.
"""

from dataclasses import dataclass

import numpy as np

from riskloom.models.predictors import sigmoid

# Adam's decay rates for the first and second moments, and its epsilon to avoid division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True, eq=False)
class SparseExamples:
    """``count`` examples with binary features in COO format: example ``rows[i]`` has feature ``features[i]``."""

    count: int
    rows: np.ndarray
    features: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's log-odds. ``weights`` holds one weight per feature, followed by the intercept."""
        return weights[-1] + np.bincount(self.rows, weights[self.features], self.count)

    def mean_loss(self, weights: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss ``|score - label|`` and its gradient, assigning ``label`` to every example."""
        scores = sigmoid(self.margins(weights))
        margin_grads = (1 - 2 * label) * scores * (1 - scores) / self.count
        gradient = np.append(
            np.bincount(self.features, margin_grads[self.rows], len(weights) - 1),
            margin_grads.sum(),
        )
        return float(np.abs(scores - label).mean()), gradient


def estimate_class_risks(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    weights: np.ndarray,
) -> tuple[tuple[float, np.ndarray], tuple[float, np.ndarray]]:
    """Return unbiased ``(risk, gradient)`` estimates of the positive and negative class terms of the mean loss."""
    loss_as_positive = positives.mean_loss(weights, 1)
    loss_as_negative = positives.mean_loss(weights, 0)
    negative_terms = (
        unlabelled_term - prior * positive_term
        for unlabelled_term, positive_term in zip(
            unlabelled.mean_loss(weights, 0), loss_as_negative
        )
    )
    return tuple(prior * term for term in loss_as_positive), tuple(negative_terms)


def fit_weights(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    num_features: int,
    prior: float,
    sparsity: float = 0.02,
    steps: int = 400,
    learning_rate: float = 0.2,
) -> np.ndarray:
    """Minimise the non-negative risk with full-batch Adam, returning the feature weights followed by the intercept.

    Features can only be evidence for the positive class, so their weights are constrained to be non-negative. An L1
    penalty of ``sparsity`` times the cost of misclassifying one known positive keeps most weights at zero.
    """
    weights = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    l1_penalty = np.append(
        np.full(num_features, sparsity * prior / positives.count), 0.0
    )
    first_moment, second_moment = np.zeros((2, num_features + 1))
    for step in range(1, steps + 1):
        (_, positive_grad), (negative_risk, negative_grad) = estimate_class_risks(
            positives, unlabelled, prior, weights
        )
        gradient = l1_penalty + (
            positive_grad + negative_grad if negative_risk >= 0 else -negative_grad
        )
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        step_size = learning_rate * (1 - (step - 1) / steps) / (1 - _MEAN_DECAY**step)
        weights -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + _EPSILON)
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights
