"""Weak supervision: infer word labels from text labels to train a tagger without labeled spans."""

import numpy as np

from hourbook.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from hourbook.llm.crf import Chains

# Minimum ratio of a cue's frequency in positive texts to its frequency in negative texts.
MIN_CUE_ENRICHMENT = 8.0

# Maximum number of occurrences per text that count as evidence for a cue.
MAX_CUE_REPEATS = 3

# Among cues that reach this fraction of the best gain, pick the one with the best per-hit score.
_NEAR_BEST_RATIO = 0.9

_MIN_GAIN = 0.1


def tag_by_cues(chains: Chains, is_positive: np.ndarray) -> np.ndarray:
    """Tag the words that match a cue in positively labeled texts.

    A cue is a word, prefix or suffix that is significantly enriched in positive texts. Cues are
    selected greedily and scored only on untagged words, so a prefix needs support beyond a word
    already selected. Each selection also halves the weight of the texts it covers, so words that
    merely co-occur in a few positive texts rank below the cues those texts share with others.
    """
    tags = np.zeros(len(chains.rows), bool)
    text_ids = offsets_to_parent_indices(chains.offsets)
    if is_positive[text_ids].all() or not is_positive[text_ids].any():
        return tags
    table, rows = chains.table, chains.rows
    # Words too rare to ever pass are excluded from the multiple-testing correction.
    enrichment_test = _EnrichmentTest(
        is_positive[text_ids].mean(), (np.bincount(rows) > MAX_CUE_REPEATS).sum() + 1
    )
    positions, cue_ids, misses = zip(
        *(
            _find_candidate_cues(hashes, rows, text_ids, is_positive, enrichment_test)
            for hashes in table.T
        )
    )
    cue_offsets = lengths_to_offsets(
        np.array([len(miss_counts) for miss_counts in misses])
    )
    cue_ids = np.concatenate(
        [local_ids + offset for local_ids, offset in zip(cue_ids, cue_offsets)]
    )
    positions, misses = np.concatenate(positions), np.concatenate(misses)

    text_weights = np.ones(len(is_positive))
    while len(positions):
        pair_cues, pair_texts, counts = _count_per_text(
            cue_ids, text_ids[positions], len(is_positive)
        )
        scores = enrichment_test.strengths(
            np.bincount(pair_cues, counts, len(misses)), misses
        )
        gains = scores * np.bincount(
            pair_cues, text_weights[pair_texts] * counts, len(misses)
        )
        if gains.max() < _MIN_GAIN:
            break
        best_cue = np.where(
            gains >= _NEAR_BEST_RATIO * gains.max(), scores.round(9), 0
        ).argmax()
        tags[positions[cue_ids == best_cue]] = True
        text_weights[pair_texts[pair_cues == best_cue]] /= 2
        is_candidate = ~tags[positions] & (scores[cue_ids] > 0)
        positions, cue_ids = positions[is_candidate], cue_ids[is_candidate]
    return tags


class _EnrichmentTest:
    """Likelihood-ratio test for features that are overrepresented in positive texts.

    ``base_rate`` is the fraction of all words that occur in positive texts.
    """

    def __init__(self, base_rate: float, num_features: int) -> None:
        self._share = base_rate
        # Multiple-testing correction: chance alone yields a ratio of about log(num_features).
        self._least_ratio = np.log(num_features)

    def strengths(self, hits: np.ndarray, misses: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio per hit for significant features, and 0 otherwise."""
        total = np.maximum(hits + misses, 1)
        llr = hits * np.log(np.maximum(hits, 1) / (total * self._share))
        llr += misses * np.log(np.maximum(misses, 1) / (total * (1 - self._share)))
        is_enriched = hits / self._share >= MIN_CUE_ENRICHMENT * misses / (
            1 - self._share
        )
        is_significant = (
            is_enriched & (llr > self._least_ratio) & (hits > MAX_CUE_REPEATS)
        )
        return is_significant * llr / np.maximum(hits, 1)


def _find_candidate_cues(
    hashes: np.ndarray,
    rows: np.ndarray,
    text_ids: np.ndarray,
    is_positive: np.ndarray,
    enrichment_test: _EnrichmentTest,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate word positions, their cue ids and per-cue misses for one feature type."""
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    feature_ids = inverse[rows]
    pair_features, pair_texts, counts = _count_per_text(
        feature_ids, text_ids, len(is_positive)
    )
    hits = np.bincount(pair_features, counts * is_positive[pair_texts])
    misses = np.bincount(pair_features, counts) - hits
    is_candidate = (enrichment_test.strengths(hits, misses) > 0) & (unique_hashes != 0)
    positions = np.flatnonzero(is_candidate[feature_ids] & is_positive[text_ids])
    return (
        positions,
        (is_candidate.cumsum() - 1)[feature_ids[positions]],
        misses[is_candidate],
    )


def _count_per_text(
    feature_ids: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pair_keys, counts = np.unique(
        feature_ids * num_texts + text_ids, return_counts=True
    )
    return *np.divmod(pair_keys, num_texts), np.minimum(counts, MAX_CUE_REPEATS)
