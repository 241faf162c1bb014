"""A linear-chain conditional random field (CRF) with two labels, good and bad.

The model is from Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). An element's
emission score for the good label is linear in its own features and those of its two neighbours.
Adjacent elements with the same label add a transition score, `bonus`. With two labels, each
forward-backward message is a single log-odds value, and each step is vectorised across chains.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tickledger.llm.arrays import lengths_to_offsets, positions_in_runs

_MAX_STEPS, _REMEMBERED_STEPS = 80, 10


class Chains:
    """A batch of concatenated chains of the given lengths, with one `features` row per element."""

    def __init__(self, features: np.ndarray, lengths: np.ndarray):
        self.features = features
        positions = positions_in_runs(lengths)
        # Indices of elements that have a predecessor; `steps` groups them by position in the chain.
        self.followers = np.flatnonzero(positions)
        by_position = np.argsort(positions, kind="stable")
        self.steps = np.split(
            by_position, lengths_to_offsets(np.bincount(positions))[1:-1]
        )[1:]


@dataclass(frozen=True)
class ChainModel:
    """A binary CRF whose `weights` columns apply to the current, previous and next elements."""

    weights: np.ndarray
    bonus: float

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return each element's marginal probability of the good label, given its whole chain."""
        emissions, forward, backward = self._messages(chains)
        return _logistic(forward + backward - emissions)

    def loss(self, chains: Chains, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of 0/1 labels and its gradient (weights, bonus)."""
        emissions, forward, backward = self._messages(chains)
        current = chains.followers
        previous = chains.followers - 1
        agreements = np.count_nonzero(labels[current] == labels[previous])
        outgoing_bonus = np.zeros(len(labels))
        outgoing_bonus[previous] = self.bonus
        log_partition = np.logaddexp(outgoing_bonus, forward).sum()

        same_label_score = self.bonus + np.logaddexp(
            0, forward[previous] + backward[current]
        )
        expected_agreements = _logistic(
            same_label_score - np.logaddexp(forward[previous], backward[current])
        ).sum()
        errors = np.zeros((len(labels), 3))
        errors[:, 0] = _logistic(forward + backward - emissions) - labels
        errors[previous, 1], errors[current, 2] = (
            errors[current, 0],
            errors[previous, 0],
        )
        gradient = np.append(
            chains.features.T @ errors, expected_agreements - agreements
        )
        return log_partition - emissions @ labels - self.bonus * agreements, gradient

    def _messages(self, chains: Chains) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return emission, forward and backward log-odds. Both directions include the emission."""
        as_current, as_previous, as_next = (chains.features @ self.weights).T
        emissions = as_current.copy()
        emissions[chains.followers] += as_previous[chains.followers - 1]
        emissions[chains.followers - 1] += as_next[chains.followers]
        forward = emissions.copy()
        backward = emissions.copy()
        for step in chains.steps:
            forward[step] += self._passed_on(forward[step - 1])
        for step in reversed(chains.steps):
            backward[step - 1] += self._passed_on(backward[step])
        return emissions, forward, backward

    def _passed_on(self, log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(0, log_odds + self.bonus) - np.logaddexp(
            self.bonus, log_odds
        )


def fit_chain_model(
    chains: Chains, labels: np.ndarray, l2_penalty: float
) -> ChainModel:
    """Fit a CRF by maximising the conditional likelihood with an L2 penalty (Gaussian prior)."""

    def build_model(params: np.ndarray) -> ChainModel:
        return ChainModel(params[:-1].reshape(-1, 3), float(params[-1]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(params).loss(chains, labels)
        return loss + l2_penalty * params @ params / 2, gradient + l2_penalty * params

    return build_model(
        _minimize_lbfgs(objective, np.zeros(3 * chains.features.shape[1] + 1))
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_MAX_STEPS):
        step = -_newton_direction(gradient, history)
        while -gradient @ step > 1e-7 * max(loss, 1):
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss + 1e-4 * gradient @ step:
                break
            step /= 2
        else:
            return params
        history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
