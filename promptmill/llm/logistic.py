"""Logistic regression on a bounded sample, with L2 regularisation towards a prior model."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert ``logits`` to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Logistic:
    """A linear model of the log odds of label 1."""

    weights: np.ndarray
    intercept: float = 0.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of ``features``."""
        return features @ self.weights + self.intercept

    def refit(
        self, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> "Logistic":
        """Fit a new model by damped Newton steps, using this model as the prior.

        ``penalty`` scales an L2 penalty on the distance to the prior, which keeps the result well
        defined and reasonable even for single-class or empty input.
        """
        design_matrix = np.column_stack([features, np.ones(len(features))])
        prior = np.append(self.weights, self.intercept)

        def loss(candidate: np.ndarray) -> float:
            logits = design_matrix @ candidate
            log_loss = (np.logaddexp(0, logits) - labels * logits).sum()
            return log_loss + penalty / 2 * np.square(candidate - prior).sum()

        coefficients = prior
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(design_matrix @ coefficients)
            gradient = design_matrix.T @ (probs - labels) + penalty * (
                coefficients - prior
            )
            scaled = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                scaled.T @ scaled + penalty * np.eye(len(prior)), gradient
            )
            if gradient @ step < _TOLERANCE:
                break
            while loss(coefficients - step) > loss(coefficients):
                step /= 2
            coefficients = coefficients - step
        return Logistic(coefficients[:-1], float(coefficients[-1]))
