"""Executor-side utilities for Arrow text batches: size-bounded slicing, word tokenization and 64-bit n-gram hashing."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20
# The increment of the SplitMix64 generator; ``mix64`` is its output function.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def counts_to_offsets(counts) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def slice_by_size(sizes, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding each slice's last item, is below ``limit``."""
    _, starts = np.unique(counts_to_offsets(sizes)[:-1] // limit, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(sizes)])


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size_func: Callable[[pa.Array], np.ndarray] = text_sizes,
    limit: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of a batch at a time to bound memory usage."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(size_func(batch), limit):
                yield func(batch[row_slice])

    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for every filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce the window of ``width`` values starting at each position by repeated doubling, zero-padding the end."""
    values = np.concatenate([values, np.zeros(width - 1, values.dtype)])
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


class WordBatch:
    """A batch of texts tokenized on ASCII whitespace and stored in flat arrays. Nulls are treated as empty strings.

    ``starts`` and ``ends`` are byte offsets into ``octets``, where a newline follows each text. For each word,
    ``owner`` is the index of its text and ``place`` is its position among that text's ``counts[owner]`` words.
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        # Seven padding bytes allow a 64-bit integer to be read at any offset.
        self._padded = b"\n".join([*encoded, bytes(7)])
        self.octets = np.frombuffer(self._padded, np.uint8)[:-7]
        self.text_starts = counts_to_offsets(text_sizes(texts) + 1)[:-1]
        self.in_word = (self.octets != 32) & (self.octets - np.uint8(9) > 4)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self.in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        first_word_indices = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(first_word_indices, append=len(self.starts))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.place = np.arange(len(self.starts)) - first_word_indices[self.owner]
        self.hashes = self.hash_ranges(self.starts, self.ends)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash non-empty ranges of ``octets``, eight bytes at a time."""
        n_chunks = (ends - starts + 7) >> 3
        chunk_bounds = counts_to_offsets(n_chunks)
        chunk_idx = np.arange(chunk_bounds[-1]) - np.repeat(chunk_bounds[:-1], n_chunks)
        offsets = np.repeat(starts, n_chunks) + 8 * chunk_idx
        excess_bits = 8 * np.maximum(offsets + 8 - np.repeat(ends, n_chunks), 0)
        chunks = np.ndarray(len(self.octets), "<u8", self._padded, strides=(1,))[
            offsets
        ] << excess_bits.view(np.uint64)
        sums = np.add.reduceat(
            mix64(chunks + (chunk_idx + 1).view(np.uint64) * GOLDEN_RATIO_64),
            chunk_bounds[:-1],
        )
        return mix64(sums + (ends - starts).view(np.uint64))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word. Hashes are only valid where ``fits`` is true."""
        return rolling_reduce(
            self.hashes,
            width,
            lambda left, right: mix64(left * GOLDEN_RATIO_64 + right),
        )

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a complete window of ``width`` words within a single text."""
        return self.place + width <= self.counts[self.owner]

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall within any of the given word ranges."""
        size = len(self.starts) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )
