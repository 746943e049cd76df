"""The forward-backward algorithm for a hidden Markov model, vectorized across sequences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from candlewick.llm.arrays import lengths_to_offsets

_PRIOR_COUNT = 1.0
_INITIAL_PERSISTENCE = 0.95


@dataclass(frozen=True)
class Hmm:
    """A hidden Markov model defined by its start, transition and emission probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, n_states: int, seed: int) -> "Hmm":
        """Initialize with sticky transitions and randomly perturbed frequencies as emissions."""
        noise = np.random.default_rng(seed).lognormal(
            sigma=0.5, size=(n_states, len(frequencies))
        )
        transition = (
            _INITIAL_PERSISTENCE * np.eye(n_states)
            + (1 - _INITIAL_PERSISTENCE) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states), transition, _normalize(frequencies * noise)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, frequencies: np.ndarray) -> "Hmm":
        """Estimate a model from summed `expected_counts` (M-step), smoothing to avoid zeros."""
        start, incoming_counts, emission = np.split(
            counts, [1, 1 + len(counts)], axis=1
        )
        emission = emission + _PRIOR_COUNT * len(frequencies) * _normalize(frequencies)
        smoothed_counts = (
            start[:, 0] + _PRIOR_COUNT,
            incoming_counts.T + _PRIOR_COUNT,
            emission,
        )
        return cls(*map(_normalize, smoothed_counts))

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood, marginalized over all state paths."""
        longest_first = np.argsort(-lengths, kind="stable")
        log_likelihoods = np.zeros(len(lengths))
        for _, _, scale in self._forward(symbols, lengths, longest_first):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(longest_first)]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return expected start, incoming transition and emission counts, one row per state."""
        steps = list(
            self._forward(symbols, lengths, np.argsort(-lengths, kind="stable"))
        )
        transition_weights = np.zeros_like(self.transition)
        weighted_beta = np.zeros((len(self.start), 0))
        for observations, alpha, scale in reversed(steps):
            continuing = slice(weighted_beta.shape[1])
            transition_weights += alpha[:, continuing] @ weighted_beta.T
            beta = np.ones_like(alpha)
            beta[:, continuing] = self.transition @ weighted_beta
            alpha *= beta
            weighted_beta = beta * self.emission.take(observations, axis=1) / scale
        observations = np.concatenate([step[0] for step in steps])
        emission_counts = [
            np.bincount(
                observations,
                np.concatenate([step[1][state] for step in steps]),
                len(row),
            )
            for state, row in enumerate(self.emission)
        ]
        start_counts = steps[0][1].sum(axis=1, keepdims=True)
        return np.hstack(
            (start_counts, (transition_weights * self.transition).T, emission_counts)
        )

    def _forward(
        self, symbols: np.ndarray, lengths: np.ndarray, longest_first: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield `(observations, alpha, scale)` for the sequences still active at each position.

        The forward probabilities `alpha` are normalized to sum to one to prevent underflow. The
        scale is the probability of the observed symbol given all previous symbols.
        """
        offsets = lengths_to_offsets(lengths)[longest_first]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        state_prior = self.start[:, None]
        for position, n_active in enumerate(active_counts.tolist()):
            observations = symbols[offsets[:n_active] + position].astype(np.intp)
            alpha = state_prior[:, :n_active] * self.emission.take(observations, axis=1)
            scale = alpha.sum(axis=0)
            alpha /= scale
            state_prior = self.transition.T @ alpha
            yield observations, alpha, scale


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
