"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures (Ertl 2020)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brinelab.llm.batches import GOLDEN_RATIO_64, WordBatch, mix64, counts_to_offsets


@dataclass
class Shingles:
    """The distinct shingles of each text in a batch, as flat arrays of hash, text index and count, grouped by text."""

    hashes: np.ndarray
    owner: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Extract shingles of ``width`` lowercased words. A shorter text with at least one word is a single shingle."""
        words = WordBatch(pc.utf8_lower(texts))
        hashes = words.window_hashes(width)
        for length in np.unique(
            words.counts[(words.counts > 0) & (words.counts < width)]
        ):
            length_mask = words.counts[words.owner] == length
            hashes[length_mask] = words.window_hashes(length)[length_mask]
        is_shingle_start = words.fits(width) | (words.place == 0)
        hashes = hashes[is_shingle_start]
        text_indices = words.owner[is_shingle_start]
        for text_hashes in np.split(hashes, np.flatnonzero(np.diff(text_indices)) + 1):
            text_hashes.sort()
        run_starts = np.flatnonzero(
            (np.diff(text_indices, prepend=-1) != 0) | (hashes != np.roll(hashes, 1))
        )
        offsets = counts_to_offsets(
            np.bincount(text_indices[run_starts], minlength=len(texts))
        )
        return cls(
            hashes[run_starts],
            text_indices[run_starts],
            np.diff(run_starts, append=len(hashes)).astype(float),
            offsets,
        )


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` shingle hashes for each text.

    The collision probability of two texts in any slot equals their probability Jaccard similarity.

    Each shingle is a Poisson process with its weight as the rate and its hash as the seed. Every arrival is assigned
    to a random slot, and each slot keeps the shingle that arrives first. Sampling stops for a shingle once its arrival
    time exceeds the minimum of every slot, so a long text needs little more than one arrival per shingle.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * n_slots, np.inf)
    signatures = np.zeros(n_texts * n_slots, np.uint64)
    active = np.arange(len(shingles.hashes))
    last_times = np.zeros(len(shingles.hashes))
    n_draws = 0
    while len(active):
        # Short texts need many arrivals per shingle, so draw them in batches of increasing size.
        draw_indices = np.arange(
            n_draws + 1, n_draws + 2 + n_draws // 3, dtype=np.uint64
        )
        hashes = shingles.hashes[active]
        text_indices = shingles.owner[active]
        random_bits = mix64(hashes + draw_indices[:, None] * GOLDEN_RATIO_64)
        intervals = -np.log(((random_bits >> 24).view(np.int64) + 1) / 2**40)
        arrival_times = (
            last_times + np.cumsum(intervals, axis=0) / shingles.weights[active]
        )
        slots = text_indices * n_slots + (
            (random_bits & 0xFFFFFF) * n_slots >> 24
        ).view(np.int64)
        np.minimum.at(min_times, slots.ravel(), arrival_times.ravel())
        min_indices = np.nonzero(arrival_times == min_times[slots])
        signatures[slots[min_indices]] = hashes[min_indices[1]]
        still_active = (
            arrival_times[-1]
            < min_times.reshape(n_texts, n_slots).max(axis=1)[text_indices]
        )
        active = active[still_active]
        last_times = arrival_times[-1][still_active]
        n_draws = n_draws + len(draw_indices)
    return signatures.reshape(n_texts, n_slots)


def probability_jaccard(p: np.ndarray, q: np.ndarray) -> float:
    """Return the probability Jaccard similarity of two distributions (Moulton, Jiang 2018).

    It is defined as the sum over i of 1 / sum over j of max(p[j] / p[i], q[j] / q[i]). ``p`` and ``q`` hold only the
    probabilities of the shared elements; any remaining probability mass belongs to unshared elements.
    """
    order = np.argsort(p / q)
    p, q = p[order], q[order]
    # After sorting, the max is q[j] / q[i] for j <= i and p[j] / p[i] for j > i.
    return float(
        np.sum(1 / ((1 - np.cumsum(p)) / p + (1 - q.sum() + np.cumsum(q)) / q))
    )
