"""A hidden Markov model over integer-encoded symbols. Runs on the executors for the language model.

Sequences are processed in batches, one position per step, so that each step is a few matrix operations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with `start[state]`, `transition[state, next state]` and `emission[symbol, state]` probabilities.

    Sequences are passed as `starts` and `lengths` into a flat `symbols` array and must be sorted longest first.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, symbol_counts: np.ndarray, states: int, seed: int = 0
    ) -> "HiddenMarkovModel":
        """Initialise a model from the symbol frequencies, with random noise to break the symmetry between states."""
        weights = np.append(np.full(1 + states, 100.0), symbol_counts / states)
        return cls.from_counts(
            np.random.default_rng(seed).gamma(0.5, 2, (len(weights), states))
            * weights[:, None]
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Run the M-step. Each row gets one pseudocount, split across the states, to avoid zero probabilities."""
        states = counts.shape[1]
        start, transition, emission = np.split(counts + 1 / states, [1, 1 + states])
        return cls(
            start[0] / start.sum(),
            transition / transition.sum(1, keepdims=True),
            emission / emission.sum(0),
        )

    def log10_likelihoods(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        totals = np.zeros(len(lengths))
        for _, _, scale in self._forward(symbols, starts, lengths):
            totals[: len(scale)] += np.log10(scale[:, 0])
        return totals

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the E-step and return the expected counts, with one column per state.

        The rows are the start counts, then the transition counts per previous state and the emission counts per symbol.
        """
        states = len(self.start)
        steps = list(self._forward(symbols, starts, lengths))
        transition_sums = np.zeros((states, states))
        weighted_beta = np.zeros((0, states))
        for observations, state_probs, scale in reversed(steps):
            continuing = slice(len(weighted_beta))
            beta = weighted_beta @ self.transition.T
            transition_sums += state_probs[continuing].T @ weighted_beta
            state_probs[continuing] *= beta
            weighted_beta = self.emission.take(observations, axis=0) / scale
            weighted_beta[continuing] *= beta
        observations, posterior, _ = (np.concatenate(column) for column in zip(*steps))
        emission_counts = np.column_stack(
            [
                np.bincount(observations, probs, len(self.emission))
                for probs in posterior.T
            ]
        )
        return np.vstack(
            [
                posterior[: len(lengths)].sum(0),
                transition_sums * self.transition,
                emission_counts,
            ]
        )

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Run the forward pass, yielding the observations, filtered state distribution and scale at each position.

        The scale is the probability of each observation given the previous ones. Dividing by it at every step prevents
        underflow on long sequences.
        """
        prior = self.start[None, :]
        ones = np.ones((len(self.start), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            observations = symbols[starts[:n_active] + position].astype(np.intp)
            state_probs = self.emission.take(observations, axis=0)
            state_probs *= prior[:n_active]
            scale = state_probs @ ones
            state_probs /= scale
            prior = state_probs @ self.transition
            yield observations, state_probs, scale
