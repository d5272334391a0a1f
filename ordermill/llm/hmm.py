"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Sequences are concatenated into one symbol array and delimited by offsets. They are processed
together in time-major order, so each time step is a single matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ordermill.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A hidden Markov model with discrete emissions.

    Probabilities are indexed as ``initial[state]``, ``transition[state, next_state]`` and
    ``emission[symbol, state]``.
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        order, step_offsets = _time_major_order(offsets)
        _, scales = self._forward(
            self.emission.take(symbols[order], axis=0), step_offsets
        )
        log_scales = np.empty(len(order))
        log_scales[order] = np.log10(scales)
        return sum_segments(log_scales, offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the expected initial, transition and emission counts, stacked row-wise."""
        order, step_offsets = _time_major_order(offsets)
        symbols = symbols[order].astype(np.intp)
        emission_probs = self.emission.take(symbols, axis=0)
        forward, scales = self._forward(emission_probs, step_offsets)

        backward = np.ones_like(forward)
        transition_sums = np.zeros_like(self.transition)
        for step in range(len(step_offsets) - 2, 0, -1):
            curr = slice(step_offsets[step], step_offsets[step + 1])
            prev = slice(
                step_offsets[step - 1], step_offsets[step - 1] + curr.stop - curr.start
            )
            weighted_backward = (
                emission_probs[curr] * backward[curr] / scales[curr, None]
            )
            transition_sums += forward[prev].T @ weighted_backward
            backward[prev] = weighted_backward @ self.transition.T

        posteriors = np.multiply(forward, backward, out=forward)
        emission_counts = [
            np.bincount(symbols, probs, len(self.emission)) for probs in posteriors.T
        ]
        initial_counts = posteriors[: step_offsets[1]].sum(axis=0)
        return np.vstack(
            [
                initial_counts,
                transition_sums * self.transition,
                np.transpose(emission_counts),
            ]
        )

    def _forward(
        self, emission_probs: np.ndarray, step_offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state distribution and conditional likelihood for each symbol."""
        forward = np.empty_like(emission_probs)
        scales = np.empty(len(emission_probs))
        prior = self.initial[None, :]
        ones = np.ones_like(self.initial)
        for start, stop in pairwise(step_offsets):
            joint = prior[: stop - start] * emission_probs[start:stop]
            scale = np.dot(joint, ones, out=scales[start:stop])
            prior = (
                np.divide(joint, scale[:, None], out=forward[start:stop])
                @ self.transition
            )
        return forward, scales


def _time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return symbol indices in time-major order (longest sequence first) and each step's offset."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    step_offsets = lengths_to_offsets(
        np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    )
    steps = offsets_to_segment_ids(step_offsets)
    return (
        offsets[longest_first][np.arange(step_offsets[-1]) - step_offsets[steps]]
        + steps,
        step_offsets.tolist(),
    )
