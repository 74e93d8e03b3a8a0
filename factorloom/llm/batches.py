"""Vectorised helpers for Arrow text batches: word splitting, word hashing and rolling hashes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BATCH_BYTES = 2_000_000
_HASH_BASE = 0x9E3779B97F4A7C1B
_LONG_WORD_BYTES = 32
_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array with one list per document: list i is values[offsets[i]:offsets[i + 1]]."""

    values: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> np.ndarray:
        """Return the values of one document."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the document index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def places(self) -> np.ndarray:
        """Return the position of each value within its document."""
        return np.arange(len(self.values)) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )

    def where(self, keep: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all documents."""
        return Ragged(self.values[keep], lengths_to_offsets(keep)[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per document."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def to_ragged(lists: pa.ListArray) -> Ragged:
    """Convert a numeric Arrow list array to a Ragged, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return Ragged(lists.flatten().to_numpy(), lengths_to_offsets(lengths))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into about 2 MB of `text` each to bound task memory. Texts are never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        split_points = np.flatnonzero(np.diff(byte_offsets // _BATCH_BYTES, prepend=-1))
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release unused memory to the OS before memory-intensive work.

    Spark reuses Python workers across jobs. The Arrow and C library allocators each retain their
    peak allocation, so a worker would otherwise grow to the sum of its jobs' memory needs.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_byte_arrays(values: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of each string or binary value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def hash_words(texts: pa.Array, seed: int = 0) -> Ragged:
    """Compute a 64-bit hash of every word. Different seeds give independent hashes."""
    # Padding separates the texts and keeps an 8-byte read from anywhere in a word within bounds.
    data, text_offsets = to_byte_arrays(
        pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    )
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = (lengths.view(np.uint64) + (seed << 32)) * _HASH_BASE
    for offset in range(0, _LONG_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset) if offset else slice(None)
        chunk = (
            uint64_view[starts[active] + offset]
            & _BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        )
        hashes[active] = splitmix64(hashes[active] ^ chunk)
    for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] :][: lengths[word_idx]], seed
        )
    return Ragged(hashes, np.searchsorted(starts, text_offsets))


def hash_windows(word_hashes: Ragged, width: int, cover_short: bool = False) -> Ragged:
    """Compute the Rabin-Karp hash, modulo 2 ** 64, of every `width`-word window in each document.

    A window's polynomial is the difference of two prefix sums, so the cost is independent of the
    width. With `cover_short`, a document of 1 to `width` - 1 words is hashed as a single window.
    """
    n_words = np.diff(word_hashes.offsets)
    n_windows = np.maximum(n_words - width + 1, (n_words > 0) & cover_short)
    offsets = lengths_to_offsets(n_windows)
    starts = np.arange(offsets[-1]) + np.repeat(
        word_hashes.offsets[:-1] - offsets[:-1], n_windows
    )
    ends = starts + np.repeat(np.minimum(n_words, width), n_windows)

    prefix_sums = np.zeros(len(word_hashes.values) + 1, np.uint64)
    np.cumsum(
        word_hashes.values * _powers(_HASH_BASE, len(word_hashes.values)),
        out=prefix_sums[1:],
    )
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(word_hashes.values))
    return Ragged(
        splitmix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]),
        offsets,
    )


def hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's word shingles in order. A text under `width` words is a single shingle."""
    return hash_windows(hash_words(texts), width, cover_short=True)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
