"""Newton's method for multinomial logistic regression, split into aggregation and update steps.

:func:`compute_loss_and_derivatives` returns statistics that Spark can sum across blocks of rows.
:class:`NewtonState` uses the totals to choose the next trial parameters. The parameter vector
holds, for each class in turn, the coefficients followed by the intercept.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np

MAX_STEPS = 100
RELATIVE_TOLERANCE = 1e-7


def log_softmax(margins: np.ndarray) -> np.ndarray:
    """Compute log probabilities from margins of shape (n_classes, n_rows)."""
    shifted = margins - margins.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def compute_loss_and_derivatives(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Return the log loss, correct prediction count, gradient and Hessian as one flat array.

    ``x`` has shape (n_features, n_rows).
    """
    design = np.vstack([x, np.ones(len(labels))])
    n_terms = len(design)
    log_probs = log_softmax(parameters.reshape(-1, n_terms) @ design)
    probs = np.exp(log_probs)
    n_classes = len(log_probs)
    one_hot = labels == np.arange(n_classes)[:, None]
    loss = -(log_probs * one_hot).sum(axis=0) @ weights
    n_correct = np.count_nonzero(log_probs.argmax(axis=0) == labels)
    gradient = (probs - one_hot) * weights @ design.T
    hessian = np.empty((n_classes, n_terms, n_classes, n_terms))
    for a, b in combinations_with_replacement(range(n_classes), 2):
        curvature = weights * probs[a] * ((a == b) - probs[b])
        hessian[a, :, b] = hessian[b, :, a] = design * curvature @ design.T
    return np.concatenate([[loss, n_correct], gradient.ravel(), hessian.ravel()])


@dataclass(frozen=True)
class NewtonState:
    """The ``best`` parameters so far, their loss and correct predictions, and the next ``trial``.

    The loss includes the L2 penalty: half the sum of the squared coefficients. ``reach`` is the
    step size as a fraction of a full step; it shrinks when outliers cause overshoot, then recovers.
    """

    trial: np.ndarray
    best: np.ndarray
    loss: float = np.inf
    correct: float = 0.0
    done: bool = False
    reach: float = 1.0

    def advanced(self, sums: np.ndarray, n_classes: int) -> NewtonState:
        """Take a Newton step from the trial parameters, or backtrack if the loss got worse."""
        n_params = self.trial.size
        penalty_mask = np.tile(
            np.append(np.ones(n_params // n_classes - 1), 0.0), n_classes
        )
        loss = sums[0] + penalty_mask @ self.trial**2 / 2
        if not loss <= self.loss * (1 + 1e-12):
            backtracked = self.best + (self.trial - self.best) / 4
            return replace(self, trial=backtracked, reach=self.reach / 4)
        gradient = sums[2 : 2 + n_params] + penalty_mask * self.trial
        hessian = sums[2 + n_params :].reshape(n_params, n_params) + np.diag(
            penalty_mask
        )
        # Feature scales may differ by many orders of magnitude, so precondition the Hessian. It
        # is singular, because adding a constant to all intercepts leaves the loss unchanged.
        scale = 1 / np.sqrt(np.maximum(np.diag(hessian), 1e-12))
        step = (
            scale
            * np.linalg.lstsq(
                hessian * np.outer(scale, scale), scale * gradient, 1e-12
            )[0]
        )
        converged = bool(gradient @ step <= RELATIVE_TOLERANCE * loss)
        step_size = min(1.0, 2 * self.reach)
        return NewtonState(
            self.trial - step_size * step,
            self.trial,
            loss,
            sums[1],
            converged,
            step_size,
        )


def solve(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_classes: int
) -> NewtonState:
    """Run Newton's method on in-memory data until it converges or reaches ``MAX_STEPS``."""
    initial_params = np.zeros(n_classes * (len(x) + 1))
    state = NewtonState(initial_params, initial_params)
    for _ in range(MAX_STEPS):
        state = state.advanced(
            compute_loss_and_derivatives(x, labels, weights, state.trial), n_classes
        )
        if state.done:
            break
    return state
