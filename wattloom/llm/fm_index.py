"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000), with batched phrase queries."""

import numpy as np

from wattloom.llm.batches import counts_to_offsets, ranges

SENTINEL = 0
PADDING = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text whose last symbol, SENTINEL, occurs nowhere else.

    Uses prefix doubling: each pass sorts only the suffixes still tied, by the rank of the suffix after the tied prefix.
    """
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_len = 62 // symbol_bits
    padded = np.concatenate([text, np.zeros(prefix_len, text.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    suffixes = np.arange(size)
    tied_rows = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        suffixes[tied_rows] = tied
        is_run_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[tied] = np.maximum.accumulate(tied_rows * is_run_start[:-1])
        still_tied = np.flatnonzero(~(is_run_start[:-1] & is_run_start[1:]))
        tied = tied[still_tied]
        tied_rows = tied_rows[still_tied]
        keys = rank[tied] * size + rank[tied + prefix_len]
        prefix_len *= 2
    return suffixes


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class WaveletTree:
    """A balanced wavelet tree stored as one bit vector per level, left children first (wavelet matrix layout)."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        symbols = symbols.astype(np.min_scalar_type(n_symbols))
        for shift in reversed(range(max(1, (n_symbols - 1).bit_length()))):
            is_right = symbols & (1 << shift) != 0
            left_children = symbols.compress(~is_right)
            self._levels.append((shift, BitVector(is_right), len(left_children)))
            symbols = np.concatenate([left_children, symbols.compress(is_right)])
        run_starts = np.flatnonzero(
            np.concatenate([[True], symbols[1:] != symbols[:-1]])
        )
        self._leaf_starts = np.zeros(n_symbols, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts
        self._present = np.bincount(symbols[run_starts], minlength=n_symbols)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for shift, bits, n_left in self._levels:
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> shift & 1, n_left + n_ones, positions - n_ones
            )
        return (positions - self._leaf_starts[symbols]) * self._present[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, n_left in self._levels:
            is_right = bits[positions]
            n_ones = bits.rank(positions)
            symbols = symbols * 2 + is_right
            positions = np.where(is_right, n_left + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols in a wavelet tree, with every `stride`-th position sampled."""

    def __init__(self, symbols: np.ndarray, stride: int = 8):
        text = np.append(symbols, SENTINEL)
        suffixes = build_suffix_array(text)
        self._first_row = counts_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffixes - 1], len(self._first_row) - 1)
        is_sampled = suffixes % stride == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match. Each phrase is a row left-padded with PADDING."""
        starts, ends = self._backward_search(phrases)
        return np.repeat(np.arange(len(phrases)), ends - starts), self._locate(
            ranges(starts, ends - starts)
        )

    def _backward_search(self, phrases: np.ndarray) -> np.ndarray:
        """Return the suffix array range of the suffixes that start with each phrase."""
        rows = np.repeat([[0], [self._first_row[-1]]], len(phrases), axis=1)
        for column in phrases.T[::-1]:
            active = np.flatnonzero((rows[0] < rows[1]) & (column != PADDING))
            symbols = column[active]
            rows[:, active] = self._first_row[symbols] + self._transform.rank(
                symbols, rows[:, active]
            )
        return rows

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying LF-mapping until a sampled position is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
