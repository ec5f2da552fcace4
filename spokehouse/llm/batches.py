"""Vectorized helpers for the Arrow batches within a task. They avoid Python loops over bytes and words."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Variable-length rows stored in one flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def sums(self) -> np.ndarray:
        non_empty = self.lengths() > 0
        sums = np.zeros(
            len(non_empty), np.float64 if self.values.dtype.kind == "f" else np.int64
        )
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        return Ragged(
            self.values[mask], lengths_to_offsets(Ragged(mask, self.offsets).sums())
        )

    def as_binary(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.append(0, ends[:-1]))
    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [size]]
    ).astype(np.int64)
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def flatten_binary(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert a binary column to a ragged byte array. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def balanced_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into slices of roughly equal size, each at most ``max_size`` plus its last row."""
    n_slices = max(1, -(-int(offsets[-1] - offsets[0]) // max_size))
    bounds = np.searchsorted(
        offsets, np.linspace(offsets[0], offsets[-1], n_slices, endpoint=False)
    )
    bounds = np.unique(np.append(bounds, len(offsets) - 1)).tolist()
    return map(slice, bounds, bounds[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text`` to bound the memory used by intermediate arrays."""
    for batch in batches:
        for row_slice in balanced_slices(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), max_bytes
        ):
            yield batch[row_slice]
    release_unused_memory()


def release_unused_memory() -> None:
    """Release unused allocator memory to the OS. Spark reuses workers, which would otherwise hold it between tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def ascii_lowercase(text: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Ragged(
        text.values | (text.values - ord("A") < 26).view(np.uint8) * np.uint8(32),
        text.offsets,
    )


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - 0x09 > 0x0D - 0x09)


def find_word_bounds(text: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the byte offsets of word starts, grouped by text, and a flat array of exclusive end offsets."""
    is_word_byte = non_whitespace_mask(text.values)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[text.offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, text.offsets)), ends


def hash_words(text: Ragged, bounds: tuple[Ragged, np.ndarray] | None = None) -> Ragged:
    """Compute a 64-bit hash of each word in each text. Words are read eight bytes at a time."""
    (starts, offsets), ends = bounds or find_word_bounds(text)
    padded = np.append(text.values, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(text.values), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _GOLDEN_GAMMA
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        mix64(
            hash_chunks(
                starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
        ),
    )
    hashes[long_words] = mix64(hashes[long_words])
    return Ragged(hashes, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram. Each step doubles the hashed length, up to ``ngram_size``."""
    hashes, length = symbols.astype(np.uint64), 1
    while length < ngram_size:
        step = min(length, ngram_size - length)
        combined = hashes[:-step] * _MULTIPLIERS[0]
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, length = combined, length + step
    return mix64(hashes)


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of each duplicated key, and all but one occurrence of each."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    adjacent_matches = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[adjacent_matches + 1]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[adjacent_matches]] = True
    return is_duplicate, is_redundant
