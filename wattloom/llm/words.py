"""Vectorized tokenization of text batches, using byte offsets to avoid creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.batches import counts_to_offsets, ranges

# Lookup tables that flag which of the 256 byte values are part of a word.
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
NOT_BLANK = bytes(byte > 0x20 for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _get_byte_shape(byte: int) -> int:
    character = chr(byte)
    if byte > 0x7F or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


# Maps A-Z to A, digits to 0, and a-z and non-ASCII bytes to a. ASCII punctuation is unchanged.
SHAPES = bytes(map(_get_byte_shape, range(256)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Word `i` is `data[starts[i]:ends[i]]`, and text `t` spans words `offsets[t]:offsets[t + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes) -> Words:
        """Tokenize texts into maximal runs of the bytes flagged in `word_byte_table`. Texts must not be null."""
        data = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
        is_word_byte = np.frombuffer(data.translate(word_byte_table), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Lowercase A-Z and tokenize into runs of ASCII letters, digits and non-ASCII characters."""
        return cls.of(pc.ascii_lower(texts), ALPHANUMERIC)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(table), np.uint8)

    def spellings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a little-endian uint64."""
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.lengths
        hashes = mix64(self.packed(self.starts, lengths))
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_idx = ranges(1, n_extra_chunks)
        chunks = self.packed(
            self.starts[word_idx] + 8 * chunk_idx, lengths[word_idx] - 8 * chunk_idx
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(chunks + chunk_idx.astype(np.uint64) * _HASH_MULTIPLIER),
            counts_to_offsets(n_extra_chunks)[:-1],
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `width`-word shingle hashes and per-text offsets. A shorter, non-empty text yields one shingle."""
        counts = self.counts
        padded_starts = self.offsets[:-1] + np.arange(len(counts)) * width
        padded_hashes = np.zeros(len(self) + (len(counts) + 1) * width, np.uint64)
        padded_hashes[ranges(padded_starts, counts)] = self.hashes()
        shingle_hashes = padded_hashes[:-width].copy()
        for step in range(1, width):
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes += padded_hashes[step : step - width]
        n_shingles = np.maximum(counts - width + 1, counts > 0)
        return mix64(
            shingle_hashes[ranges(padded_starts, n_shingles)]
        ), counts_to_offsets(n_shingles)

    def code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within the given texts."""
        continuation_offsets = np.flatnonzero(np.frombuffer(self.data, np.int8) < -64)
        text_starts = self.text_starts[text_indices]
        n_continuations = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return byte_offsets - text_starts - n_continuations
