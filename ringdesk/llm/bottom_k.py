"""Bottom-k sketches of shingle sets, and near-duplicate detection within a tile.

A sketch retains the k smallest values of one hash function over a set. The k smallest values of two
merged sketches are a uniform sample of the union of the sets, and the fraction of that sample
present in both sketches estimates their Jaccard similarity (Broder, 1997).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import ceil, comb

import numpy as np
import pyarrow as pa

from ringdesk.llm.arrays import distinct, hash_shingles, hash_words

# Sentinel that pads the sketch of a set with fewer than k elements. Sorts after all values.
EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch accuracy settings for near-duplicate detection.

    Texts match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least
    `threshold`. Sketches prefilter pairs before the exact check, with a false negative rate of
    `miss` for pairs exactly at the threshold and a much lower rate for those above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and the sizes must be positive"
            )

    def least_shared(self) -> int:
        """Return the minimum overlap in a full union sketch required for an exact check."""
        size = self.sketch_size
        threshold = Fraction(str(self.threshold))
        probabilities = (
            comb(size, count) * threshold**count * (1 - threshold) ** (size - count)
            for count in range(ceil(size * threshold) - 1)
        )
        return max(1, sum(cdf <= self.miss for cdf in accumulate(probabilities)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted distinct shingle hashes. The first k form its sketch."""
        return [
            distinct(hash_shingles(words, self.shingle_words))
            for words in hash_words(texts)
        ]


def find_spanning_edges(
    sets: list[np.ndarray],
    labels: np.ndarray,
    config: SimilarityConfig,
    min_overlap: int,
) -> Iterator[tuple[int, int]]:
    """Yield index pairs forming a spanning forest of the similarity graph of non-empty `sets`.

    Sets with the same label are treated as already connected and are not compared, so a tile of
    near-duplicates needs about one comparison per set.
    """
    size, labels = config.sketch_size, labels.copy()
    sketches = np.full((len(sets), size), EMPTY_SLOT)
    for sketch, shingles in zip(sketches, sets):
        sketch[: len(shingles)] = shingles[:size]
    order = np.argsort(sketches, axis=None)
    sorted_hashes = sketches.ravel()[order]
    set_ids = order // size
    threshold = Fraction(str(config.threshold))

    for i, shingles in enumerate(sets):
        unconnected = labels[i + 1 :] != labels[i]
        if not unconnected.any():
            continue
        query = shingles[:size]
        posting_slices = map(
            slice,
            sorted_hashes.searchsorted(query),
            sorted_hashes.searchsorted(query, "right"),
        )
        overlaps = np.bincount(
            np.concatenate([set_ids[span] for span in posting_slices]), None, len(sets)
        )
        has_min_overlap = overlaps[i + 1 :] * size >= min_overlap * len(query)
        candidates = i + 1 + np.flatnonzero(unconnected & has_min_overlap)
        n_shared, n_sampled = _count_sketch_overlap(sketches[i], sketches[candidates])
        candidates = candidates[n_shared * size >= min_overlap * n_sampled]
        if len(candidates):
            matches = candidates[
                _meets_jaccard_threshold(
                    shingles, [sets[j] for j in candidates], threshold
                )
            ]
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = labels[i]
            yield from ((i, j) for j in matches[first_indices])


def _count_sketch_overlap(
    sketch: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared value count and the size of the union sketch for each candidate."""
    merged = np.sort(np.hstack([candidates, np.broadcast_to(sketch, candidates.shape)]))
    is_duplicate = np.zeros(merged.shape, bool)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_sample = (merged != EMPTY_SLOT) & (
        np.cumsum(~is_duplicate, axis=1) <= len(sketch)
    )
    return (in_sample & is_duplicate).sum(axis=1), (in_sample & ~is_duplicate).sum(
        axis=1
    )


def _meets_jaccard_threshold(
    shingles: np.ndarray, candidates: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Check each candidate's exact Jaccard similarity against `threshold` in integer arithmetic."""
    sizes = np.array([len(candidate) for candidate in candidates])
    candidate_shingles = np.concatenate(candidates)
    is_shared = (
        shingles.take(shingles.searchsorted(candidate_shingles), mode="clip")
        == candidate_shingles
    )
    n_shared = np.add.reduceat(
        is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
    ).astype(object)
    return (
        n_shared * threshold.denominator
        >= (len(shingles) + sizes - n_shared) * threshold.numerator
    )
