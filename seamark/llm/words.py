"""Vectorized word tokenization over UTF-8 bytes with NumPy, so tasks avoid creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BYTES = np.arange(256, dtype=np.uint8)
_LOWERCASE_TABLE = np.frombuffer(_BYTES.tobytes().lower(), np.uint8)

# Lookup tables of the bytes that belong to words. Both include every byte of a non-ASCII character.
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))
ALPHANUMERIC = np.array([byte >= 128 or bytes([byte]).isalnum() for byte in range(256)])

_CHUNK_BYTES = 2**20
_CHUNK_TEXTS = 2**14
_MAX_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_constants(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit constants that are deterministic across machines."""
    return np.array(
        [xxhash.xxh64_intdigest(str(i), seed) | 1 for i in range(count)], np.uint64
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the indices covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the values that occur in `value_set`."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def iter_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Yield consecutive slices of about a megabyte each, without splitting texts. Empty input yields one slice."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy() + _CHUNK_BYTES // _CHUNK_TEXTS
    )
    split_points = find_run_starts(np.cumsum(sizes, dtype=np.int64) // _CHUNK_BYTES)[
        1:
    ].tolist()
    return (
        slice(start, end) for start, end in pairwise([0, *split_points, len(texts)])
    )


def get_bytes_and_offsets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets, including the end offset. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Words are indexed across the batch: text `n` spans `bounds[n]:bounds[n + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        alphabet: np.ndarray = NOT_SPACE,
        *,
        lower: bool = False
    ) -> "Words":
        """Tokenize texts into maximal runs of bytes in `alphabet`. `lower` lowercases ASCII letters only."""
        data, offsets = get_bytes_and_offsets(texts)
        in_word = alphabet[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            _LOWERCASE_TABLE[data] if lower else data,
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time and vectorized across words."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(lengths.astype(np.uint64))
        for offset in range(0, _MAX_SHORT_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            chunk = (
                uint64_view[self.starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunk)
        for word_idx in np.flatnonzero(lengths > _MAX_SHORT_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh64_intdigest(
                padded[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.bounds]
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def window_hashes(
        self, start_idx: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the `length` words at each start index. Different seeds give independent hashes."""
        hashes = np.zeros(len(start_idx), np.uint64)
        for offset, multiplier in enumerate(odd_constants(length, seed)):
            hashes += self.hashes[offset:][start_idx] * multiplier
        return mix64(hashes)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's start index, length and hash, in order. A shorter non-empty text is one shingle."""
        start_idx = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - length + 1, self.counts > 0)
        )
        lengths = np.minimum(self.counts, length)[self.owners[start_idx]]
        hashes = np.zeros(len(start_idx), np.uint64)
        for size in np.unique(np.minimum(self.counts, length)):
            hashes[lengths == size] = self.window_hashes(
                start_idx[lengths == size], size
            )
        return start_idx, lengths, hashes

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by a space, and their offsets, including the end offset."""
        lengths = self.ends - self.starts + 1
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        word_bytes = np.append(self.data, np.uint8(0))[
            concat_ranges(self.starts, lengths)
        ]
        word_bytes[offsets[1:] - 1] = ord(" ")
        return word_bytes, offsets

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end index of each run of words selected by `mask` within a text."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def cut(self, texts: pa.Array | pa.ChunkedArray, mask: np.ndarray) -> pa.Array:
        """Remove each run of words selected by `mask` from the original `texts`. Null texts stay null."""
        data, offsets = get_bytes_and_offsets(texts)
        run_starts, run_ends = self.runs(mask)
        starts = self.starts[run_starts]
        lengths = self.ends[run_ends - 1] - self.starts[run_starts]
        n_removed = np.concatenate([[0], np.cumsum(lengths)])[
            np.searchsorted(starts, offsets)
        ]
        new_data = np.delete(data, concat_ranges(starts, lengths))
        result = pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets - n_removed), pa.py_buffer(new_data)
        )
        return pc.if_else(
            texts.is_valid().to_numpy(zero_copy_only=False), result, None
        ).cast(texts.type)
