"""A linear-chain conditional random field (CRF) for BIO tagging over hashed token features."""

from typing import NamedTuple

import numpy as np
import pandas as pd

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
FEATURE_BITS = 20

CHAIN_TOKENS = 24
BATCH_CHAINS = 64


class ChainModel(NamedTuple):
    """CRF weights: emission scores indexed by (feature, tag) and transition scores by (previous tag, tag)."""

    emissions: np.ndarray
    transitions: np.ndarray

    def token_scores(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores of shape (tokens, tags) for ``features`` of shape (templates, tokens)."""
        return sum(self.emissions.take(row, axis=0) for row in features)

    def viterbi(self, features: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Decode the most likely tags for a batch of texts. The previous tag resets to ``OUTSIDE`` at ``text_starts``."""
        scores = self.token_scores(features).T
        # Normalize against the all-OUTSIDE path so that sums over long texts stay small and do not lose precision.
        scores = scores - scores[OUTSIDE] - self.transitions[OUTSIDE, OUTSIDE]
        step_scores = self.transitions[:, :, None] + np.ascontiguousarray(scores)
        step_scores[:, :, text_starts] = step_scores[OUTSIDE][:, text_starts]
        return _viterbi_path(step_scores)


def _viterbi_path(step_scores: np.ndarray) -> np.ndarray:
    """Run divide-and-conquer Viterbi, where ``step_scores[a, b, i]`` scores the transition from tag a to b at token i.

    Adjacent steps are combined pairwise with a max-plus product and the half-length chain is solved recursively.
    The middle tag of each pair is then recovered from its neighbors. This avoids a Python loop over the tokens.
    """
    num_tokens = step_scores.shape[2]
    if num_tokens <= 1:
        return step_scores[OUTSIDE].argmax(axis=0)
    if num_tokens % 2:
        step_scores = np.concatenate(
            [step_scores, np.zeros_like(step_scores[:, :, :1])], axis=2
        )
    first = step_scores[:, :, 0::2].copy()
    second = step_scores[:, :, 1::2].copy()
    end_tags = _viterbi_path((first[:, :, None] + second).max(axis=1))
    pair_indices = np.arange(len(end_tags))
    middle_tags = (
        first[np.append(OUTSIDE, end_tags[:-1]), :, pair_indices]
        + second[:, end_tags, pair_indices].T
    ).argmax(axis=1)
    return np.column_stack([middle_tags, end_tags]).ravel()[:num_tokens]


def fit_crf(
    features: np.ndarray, tags: np.ndarray, epochs: int = 4, learning_rate: float = 0.5
) -> ChainModel:
    """Maximize the conditional likelihood of a tagged token stream with Adagrad on mini-batches of short chains."""
    model = ChainModel(
        np.zeros((1 << FEATURE_BITS, len(TAGS)), np.float32),
        np.zeros((len(TAGS),) * 2, np.float32),
    )
    squared_grad_sums = ChainModel(*(np.ones_like(weights) for weights in model))
    prev_tags = np.append(OUTSIDE, tags[:-1])
    chains = np.arange(len(tags) - len(tags) % CHAIN_TOKENS).reshape(-1, CHAIN_TOKENS)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        shuffled = rng.permutation(chains)
        for start in range(0, len(chains), BATCH_CHAINS):
            tokens = shuffled[start : start + BATCH_CHAINS].T
            batch_features = features[:, tokens.ravel()]
            scores = model.token_scores(batch_features).reshape(
                *tokens.shape, len(TAGS)
            )
            pair_grads = compute_pair_marginals(
                scores, model.transitions, prev_tags[tokens[0]]
            ).reshape(-1, len(TAGS), len(TAGS))
            pair_grads[
                np.arange(tokens.size), prev_tags[tokens.ravel()], tags[tokens.ravel()]
            ] -= 1

            tag_grads = np.tile(pair_grads.sum(axis=1).T, len(batch_features))
            feature_codes, unique_features = pd.factorize(batch_features.ravel())
            feature_grads = np.column_stack(
                [np.bincount(feature_codes, row) for row in tag_grads]
            )
            for weights, accumulator, index, gradient in zip(
                model,
                squared_grad_sums,
                (unique_features, ...),
                (feature_grads, pair_grads.sum(axis=0)),
            ):
                accumulator[index] += gradient**2
                weights[index] -= learning_rate * gradient / np.sqrt(accumulator[index])
    return model


def compute_pair_marginals(
    scores: np.ndarray, transitions: np.ndarray, initial_tags: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of each (previous tag, tag) by position and chain, using forward-backward."""
    scores = scores.astype(np.float64)
    exp_emissions = np.exp(scores - scores.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = [np.eye(len(TAGS))[initial_tags]]
    backward = [exp_emissions[-1]]
    for position in range(len(scores) - 1):
        alpha = forward[-1] @ exp_transitions * exp_emissions[position]
        beta = backward[-1] @ exp_transitions.T * exp_emissions[-position - 2]
        forward.append(alpha / alpha.sum(axis=1, keepdims=True))
        backward.append(beta / beta.sum(axis=1, keepdims=True))
    marginals = (
        np.stack(forward)[..., None]
        * exp_transitions
        * np.stack(backward[::-1])[:, :, None]
    )
    return marginals / marginals.sum(axis=(2, 3), keepdims=True)
