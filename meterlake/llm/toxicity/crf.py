"""A linear-chain conditional random field (CRF) with binary tags.

The score of a tag sequence is the emission score of each tagged token plus a transition score for each pair of
adjacent tagged tokens. With binary tags, the forward and backward messages are scalar odds, and each step of either
recursion is a linear fractional transformation. These compose, so all sequences in a batch are solved together by a
parallel scan in a logarithmic number of array operations, however long they are.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from meterlake.llm.support.fitting import minimize
from meterlake.llm.support.ragged import RaggedArray

# Clip log odds to avoid overflow; beyond this, probabilities are already saturated in floating point.
_MAX_LOG_ODDS = 40.0
# Initial bias, low because tagged tokens are rare.
_PRIOR_LOG_ODDS = -6.0


class Posterior(NamedTuple):
    """Per-token probability of being tagged, joint probability with the previous token, and contribution to log Z."""

    marginals: np.ndarray
    pair_marginals: np.ndarray
    log_normalizers: np.ndarray


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the successive values of ``x = (a[i] * x + b[i]) / (c[i] * x + 1)``, starting from ``x = 0``."""
    values = b.copy()
    if len(a) > 1:
        (a0, b0, c0), (a1, b1, c1) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
            a[1::2],
            b[1::2],
            c[1::2],
        )
        scale = 1 / (c1 * b0 + 1)
        values[1::2] = _solve_recurrence(
            (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
        )
        previous = values[1:-1:2]
        values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values


def forward_backward(emissions: RaggedArray, transition_score: float) -> Posterior:
    """Compute exact marginals for each row of ``emissions``, a sequence of per-token log odds."""
    odds = np.exp(np.clip(emissions.values, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    ones = np.ones(len(emissions.values))
    # A transition factor of 1 makes adjacent tokens independent, which separates the sequences.
    transitions = np.full(
        len(odds) + 1, np.exp(np.clip(transition_score, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    )
    transitions[emissions.offsets] = 1
    forward = _solve_recurrence(odds * transitions[:-1], odds, ones)
    backward = _solve_recurrence((odds * transitions[1:])[::-1], odds[::-1], ones)[::-1]
    marginal_odds = forward * backward / odds
    pair_weights = forward[:-1] * transitions[1:-1] * backward[1:]
    pair_marginals = np.zeros(len(odds) + 1)
    pair_marginals[1:-1] = pair_weights / (
        1 + forward[:-1] + backward[1:] + pair_weights
    )
    pair_marginals[emissions.offsets] = 0
    clip_correction = np.maximum(emissions.values - _MAX_LOG_ODDS, 0) + pair_marginals[
        :-1
    ] * max(transition_score - _MAX_LOG_ODDS, 0)
    return Posterior(
        marginal_odds / (1 + marginal_odds),
        pair_marginals[:-1],
        np.log1p(forward) + clip_correction,
    )


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: a weight per feature, a bias, and the transition score (``coupling``) for adjacent tags.

    Tokens are given as vocabulary indices. ``feature_indices`` has one row per feature template and one column per
    vocabulary entry, holding a feature index, or -1 if there is none.
    """

    weights: np.ndarray
    bias: float
    coupling: float

    def posterior(self, tokens: RaggedArray, feature_indices: np.ndarray) -> Posterior:
        """Run forward-backward over each row of ``tokens``."""
        emissions = self.bias + np.append(self.weights, 0.0)[feature_indices].sum(
            axis=0
        )
        return forward_backward(tokens.holding(emissions[tokens.values]), self.coupling)


def fit_chain(
    tokens: RaggedArray,
    tags: np.ndarray,
    sample_weights: np.ndarray,
    feature_indices: np.ndarray,
    feature_count: int,
    penalty: float,
) -> ChainModel:
    """Fit a CRF by maximizing the conditional likelihood of ``tags``, weighting sequences by ``sample_weights``."""
    token_weights = np.repeat(sample_weights, tokens.lengths)
    tagged_pairs = tags & np.roll(tags, 1) & (tokens.places() > 0)

    def compute_sufficient_stats(
        marginals: np.ndarray, pair_marginals: np.ndarray
    ) -> np.ndarray:
        word_totals = np.bincount(
            tokens.values, token_weights * marginals, feature_indices.shape[1]
        )
        feature_totals = np.bincount(
            feature_indices.ravel() + 1,
            np.tile(word_totals, len(feature_indices)),
            feature_count + 1,
        )
        return np.concatenate(
            [feature_totals[1:], [word_totals.sum(), token_weights @ pair_marginals]]
        )

    observed_stats = compute_sufficient_stats(tags, tagged_pairs)
    initial_params = np.concatenate([np.zeros(feature_count), [_PRIOR_LOG_ODDS, 0.0]])

    def build_model(params: np.ndarray) -> ChainModel:
        return ChainModel(params[:-2], params[-2], params[-1])

    def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = build_model(initial_params + delta).posterior(
            tokens, feature_indices
        )
        loss = token_weights @ posterior.log_normalizers - observed_stats @ (
            initial_params + delta
        )
        return (
            loss,
            compute_sufficient_stats(posterior.marginals, posterior.pair_marginals)
            - observed_stats,
        )

    return build_model(
        initial_params + minimize(objective, len(initial_params), penalty)
    )
