"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

A tag sequence's score is the sum of its tagged words' potentials, plus ``coupling`` for each pair
of adjacent tagged words. Its probability is proportional to ``exp(score)``. With binary tags and
untagged boundaries around each text, any transition matrix reduces to ``coupling`` and a bias.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hourbook.llm.arrays import lengths_to_offsets
from hourbook.llm.words import Words, lookup_hash_indices

# Affix lengths used as features in addition to the whole word, most informative first.
PREFIX_LENGTHS = (8, 7, 6, 5, 4, 3)
SUFFIX_LENGTHS = (5,)

# Probabilities saturate in double precision beyond these log-odds; clipping prevents overflow.
_MAX_LOG_ODDS = 40.0

_TEXTS_PER_STEP = 64


@dataclass(frozen=True)
class Chains:
    """Featurized word sequences, one per text. Text ``t`` starts at word ``offsets[t]``.

    ``table`` has one row of feature hashes per distinct word: the whole-word hash, then the affix
    hashes, with 0 where the word is shorter than the affix. Word ``i`` maps to row ``rows[i]``.
    """

    table: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Chains":
        rows, unique_indices = _factorize_hashes(words.hashes)
        starts = words.starts[unique_indices]
        ends = words.ends[unique_indices]
        spans = [(starts, ends, 0)]
        spans += [
            (starts, np.minimum(starts + length, ends), length)
            for length in PREFIX_LENGTHS
        ]
        spans += [
            (np.maximum(ends - length, starts), ends, length)
            for length in SUFFIX_LENGTHS
        ]
        features = [
            (words.rolling.between(start, end) + feature_type) * (end - start >= length)
            for feature_type, (start, end, length) in enumerate(spans)
        ]
        return cls(np.column_stack(features), rows, words.offsets)

    @classmethod
    def of_texts(cls, texts: Sequence[str]) -> "Chains":
        """Featurize texts in small batches, since characters use far more memory than words."""
        batch_starts = range(0, len(texts) + 1, _TEXTS_PER_STEP)
        batches = [
            cls.of(Words(texts[start : start + _TEXTS_PER_STEP]))
            for start in batch_starts
        ]
        table = np.concatenate([batch.table for batch in batches])
        _, unique_indices, inverse = np.unique(
            table[:, 0], return_index=True, return_inverse=True
        )
        row_offsets = lengths_to_offsets(
            np.array([len(batch.table) for batch in batches])
        )
        rows = np.concatenate(
            [inverse[batch.rows + start] for batch, start in zip(batches, row_offsets)]
        )
        lengths = np.concatenate([np.diff(batch.offsets) for batch in batches])
        return cls(table[unique_indices], rows, lengths_to_offsets(lengths))


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the hashes, returning the codes and one representative index per code."""
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = np.arange(len(hashes))
    return codes, unique_indices


class ForwardBackward:
    """Exact forward-backward inference on a batch of texts. Text ``t`` starts at ``offsets[t]``.

    The texts are concatenated into one chain with no coupling across text boundaries. Messages are
    stored as the odds of a word being tagged, so they need no rescaling at any chain length.
    """

    def __init__(
        self, potentials: np.ndarray, coupling: float, offsets: np.ndarray
    ) -> None:
        self._odds = np.exp(potentials.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        self._ties = np.full(
            len(potentials) + 1,
            np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)),
        )
        self._ties[offsets] = 1.0
        self._forward = _compute_messages(self._odds, self._ties[:-1])
        self._backward = _compute_messages(self._odds[::-1], self._ties[:0:-1])[::-1]

    def log_partition(self) -> float:
        return float(np.log1p(self._forward).sum())

    def marginals(self) -> np.ndarray:
        """Return the marginal probability that each word is tagged."""
        message_product = self._forward * self._backward
        return message_product / (message_product + self._odds)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that both words are tagged, for each adjacent pair."""
        left = self._forward[:-1]
        right = self._backward[1:]
        joint_weight = left * self._ties[1:-1] * right
        return joint_weight / (1 + left + right + joint_weight)


def _compute_messages(odds: np.ndarray, transition_factors: np.ndarray) -> np.ndarray:
    return _solve_recurrence(odds * transition_factors, odds, np.ones(len(odds)))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[i] = (a[i] x[i-1] + b[i]) / (c[i] x[i-1] + 1)`` from ``x[-1] = 0``.

    Two consecutive steps compose into one of the same form, so each recursion halves the chain.
    """
    if len(a) <= 1:
        return b.copy()
    a0, b0, c0 = a[:-1:2], b[:-1:2], c[:-1:2]
    a1, b1, c1 = a[1::2], b[1::2], c[1::2]
    scale = 1 / (c1 * b0 + 1)
    x = np.empty(len(a))
    x[0] = b[0]
    x[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    x_prev = x[1:-1:2]
    x[2::2] = (a[2::2] * x_prev + b[2::2]) / (c[2::2] * x_prev + 1)
    return x


@dataclass(frozen=True)
class Tagger:
    """CRF tagger. A word's potential is ``bias`` plus the ``weights`` of its ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(cls, chains: Chains, tags: np.ndarray, l2_penalty: float = 1.0) -> "Tagger":
        """Maximize the log-likelihood of ``tags`` minus ``l2_penalty * sum(weights**2) / 2``.

        Only features of tagged words get a weight; words with none of them use only the bias.
        """
        table, rows = chains.table, chains.rows
        features = np.setdiff1d(table[np.unique(rows[tags])], np.zeros(1, np.uint64))
        if not len(features):
            return cls(features, np.zeros(0), -_MAX_LOG_ODDS, 0.0)
        feature_ids = lookup_hash_indices(table.ravel(), features).reshape(table.shape)
        active_rows = np.nonzero(feature_ids >= 0)[0]
        active_features = feature_ids[feature_ids >= 0]
        is_coupled = ~np.isin(np.arange(1, len(rows)), chains.offsets)

        def count_features(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
            feature_counts = np.bincount(
                active_features, np.bincount(rows, unary)[active_rows]
            )
            return np.append(
                feature_counts, [unary.sum(), pairwise.sum(where=is_coupled)]
            )

        observed = count_features(tags.astype(float), tags[:-1] & tags[1:])
        penalties = np.append(np.full(len(features), l2_penalty), [0.0, l2_penalty])

        def compute_loss_and_gradient(theta: np.ndarray) -> tuple[float, np.ndarray]:
            potentials = (
                np.bincount(active_rows, theta[active_features], len(table)) + theta[-2]
            )[rows]
            inference = ForwardBackward(potentials, theta[-1], chains.offsets)
            expected = count_features(inference.marginals(), inference.pair_marginals())
            # Add back the excess clipped during inference, or overshooting would lower the loss.
            log_partition = (
                inference.log_partition() + (potentials - _MAX_LOG_ODDS).clip(0).sum()
            )
            log_partition += max(theta[-1] - _MAX_LOG_ODDS, 0) * len(rows)
            loss = log_partition - theta @ observed + theta @ (penalties * theta) / 2
            return loss, expected - observed + penalties * theta

        initial_theta = np.append(
            np.zeros(len(features)), [np.log(tags.mean() / 2), 0.0]
        )
        theta = minimize(
            compute_loss_and_gradient, initial_theta, 1 / np.sqrt(observed + 1)
        )
        return cls(features, theta[:-2], float(theta[-2]), float(theta[-1]))

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability that each word is inside a span."""
        table, rows = chains.table, chains.rows
        weights = np.append(self.weights, 0.0)[
            lookup_hash_indices(table.ravel(), self.features)
        ]
        potentials = (weights.reshape(table.shape).sum(axis=1) + self.bias)[rows]
        return ForwardBackward(potentials, self.coupling, chains.offsets).marginals()


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    preconditioner: np.ndarray | float = 1.0,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimize a convex, non-negative loss with L-BFGS.

    Stops once a step's relative improvement is at most ``tolerance``. ``loss_fn`` returns the loss
    and its gradient, and ``preconditioner`` estimates the diagonal of the inverse Hessian.
    """
    x, history = x0, deque(maxlen=10)
    loss, gradient = loss_fn(x)
    gamma = 1 / max(np.abs(preconditioner * gradient).max(), 1.0)
    while True:
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        step = step * preconditioner * gamma
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x

        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        improvement = loss - trial[0]
        delta_grad = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if not improvement > tolerance * max(loss, 1.0):
            return x
        if step @ delta_grad > 0:
            history.append((step, delta_grad))
            gamma = step @ delta_grad / (delta_grad @ (preconditioner * delta_grad))
