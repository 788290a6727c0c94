"""Estimate mixture weights by expectation-maximisation and select components by penalised likelihood.

Texts are fitted in batches, and each result is independent of the rest of its batch. Arrays have a row per component.
"""

from typing import NamedTuple

import numpy as np

from stayline.llm.arrays import lengths_to_offsets, concat_ranges

# Number of EM steps between convergence checks. Converged texts are excluded from later passes.
STEPS_PER_PASS = 4
MAX_PASSES = 25
TOLERANCE = 1e-3


class Evidence(NamedTuple):
    """Per-component likelihoods and counts of distinct observations. Every text has at least one observation."""

    likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def of(self, text_ids: np.ndarray) -> "Evidence":
        sizes = np.diff(self.offsets)[text_ids]
        indices = concat_ranges(self.offsets[text_ids], sizes)
        return Evidence(
            self.likelihoods.take(indices, axis=1),
            self.counts[indices],
            lengths_to_offsets(sizes),
        )

    def total(self, values: np.ndarray | float = 1.0) -> np.ndarray:
        """Return the count-weighted sum of ``values`` over each text's observations."""
        return np.add.reduceat(values * self.counts, self.offsets[:-1], axis=-1)

    def mixed(self, weights: np.ndarray) -> np.ndarray:
        """Return the likelihood of each observation under its text's mixture."""
        return (self.likelihoods * weights.repeat(np.diff(self.offsets), axis=1)).sum(
            axis=0
        )


def fit_mixture_weights(
    evidence: Evidence, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood weights of each text's ``allowed`` components, and their log-likelihood."""
    weights = (allowed / allowed.sum(axis=0)).astype(np.float32)
    active = np.arange(weights.shape[1])
    batch = evidence
    for _ in range(MAX_PASSES):
        current, sizes = weights[:, active], batch.total()
        for _ in range(STEPS_PER_PASS):
            previous = current
            current = (
                current * batch.total(batch.likelihoods / batch.mixed(current)) / sizes
            )
        weights[:, active] = current
        unconverged = np.flatnonzero(abs(current - previous).max(axis=0) > TOLERANCE)
        if not len(unconverged):
            break
        active = active[unconverged]
        batch = batch.of(unconverged)
    return weights, evidence.total(np.log(evidence.mixed(weights)))


def select_components(
    evidence: Evidence, max_components: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights of each text's best set of components, and the confidence in that set.

    Components are added in descending order of weight in the full mixture. Each after the first must improve the
    log-likelihood by ``penalty`` times the log of the text's size. The full mixture gives an upper bound on the fit,
    so a set size is tried only for texts where it could outweigh the penalty. The confidence is the probability
    that, if the text had a single component, it would be among those selected.
    """
    single_fits = evidence.total(np.log(evidence.likelihoods))
    best_weights = np.eye(len(single_fits), dtype=np.float32)[
        :, single_fits.argmax(axis=0)
    ]
    best_fit = single_fits.max(axis=0)
    full_weights, upper_bound = fit_mixture_weights(evidence, np.ones_like(single_fits))
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    component_penalty = penalty * np.log1p(evidence.total())
    for num_extra in range(1, min(max_components, len(single_fits))):
        candidates = np.flatnonzero(
            upper_bound - num_extra * component_penalty > best_fit
        )
        if not len(candidates):
            break
        weights, fit = fit_mixture_weights(
            evidence.of(candidates), ranks[:, candidates] <= num_extra
        )
        fit -= num_extra * component_penalty[candidates]
        improved = fit > best_fit[candidates]
        best_weights[:, candidates[improved]], best_fit[candidates[improved]] = (
            weights[:, improved],
            fit[improved],
        )
    odds = np.exp(single_fits - single_fits.max(axis=0), dtype=np.float64)
    return best_weights / best_weights.sum(axis=0, dtype=np.float64), (
        odds * (best_weights > 0)
    ).sum(axis=0) / odds.sum(axis=0)
