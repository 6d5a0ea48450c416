"""A linear positive-unlabelled (PU) classifier trained with the non-negative risk estimator (Kiryo et al., 2017)."""

import numpy as np

from wattloom.llm.optimizer import run_gradient_descent


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_non_negative_pu(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    *,
    n_signs: int = 0,
    l1_penalty: float = 2e-5,
    steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimise `prior * R(positive, 1) + max(0, R(unlabelled, 0) - prior * R(positive, 0))`.

    R(rows, y) is the mean sigmoid loss of those rows against label y. The second term estimates the negative-class
    risk by subtracting the contribution of positives in the unlabelled data. It only goes negative through
    overfitting, in which case the gradient step uses the first term alone.

    L1 regularisation of strength `l1_penalty` keeps the weights of redundant features at zero. The first `n_signs`
    features can only indicate the positive class, so their weights are constrained to be non-negative.
    """
    positive, unlabelled = (
        np.pad(rows, ((0, 0), (0, 1)), constant_values=1)
        for rows in (positive, unlabelled)
    )
    is_constrained = np.arange(positive.shape[1]) < n_signs

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_scores, unlabelled_scores = (
            sigmoid(rows @ weights.astype(rows.dtype))
            for rows in (positive, unlabelled)
        )
        penalty_grad = l1_penalty * np.append(
            np.where(is_constrained, 1, np.sign(weights))[:-1], 0
        )
        positive_risk_grad = -prior * _compute_mean_score_gradient(
            positive_scores, positive
        )
        if unlabelled_scores.mean() < prior * positive_scores.mean():
            return penalty_grad + positive_risk_grad
        negative_risk_grad = (
            _compute_mean_score_gradient(unlabelled_scores, unlabelled)
            + positive_risk_grad
        )
        return penalty_grad + positive_risk_grad + negative_risk_grad

    weights = run_gradient_descent(
        compute_gradient,
        np.zeros(len(is_constrained)),
        steps,
        rate=0.2,
        floor=np.where(is_constrained, 0, -np.inf),
    )
    return weights[:-1], float(weights[-1])


def _compute_mean_score_gradient(
    scores: np.ndarray, features: np.ndarray
) -> np.ndarray:
    return scores * (1 - scores) @ features / len(features)
