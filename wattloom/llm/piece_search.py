"""The `piece_lattice` search vectorized over thousands of words, with one array operation per character position.

Text is split into words wherever two adjacent characters never occur together in a piece, so no path is lost. Symbol
ids are assigned to pieces first, then to characters that occur only inside pieces. Every lookup table ends with a
sentinel entry at `NO_ENTRY`, which represents both the start of a word and an out-of-vocabulary character.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import inf

import numpy as np
import pandas as pd

from wattloom.llm.batches import counts_to_offsets
from wattloom.llm.piece_lattice import ROOT, MergeHistory, Lattice

NO_ENTRY = -1
# Each vectorized step has a fixed overhead however few words remain, so the rare longer words use the scalar search.
MAX_VECTORIZED_LENGTH = 64
PAIR_BITS = 22


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class MergeOrder:
    """The concatenated merge histories of all symbols, and the score of every pairwise merge."""

    history_starts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    next_scores: np.ndarray
    merges: pd.Index
    merge_scores: np.ndarray

    @classmethod
    def of(
        cls,
        symbol_ids: Mapping[str, int],
        scores: Mapping[str, float],
        piece_histories: Mapping[str, MergeHistory],
    ) -> MergeOrder:
        histories = [
            piece_histories.get(symbol) or [(symbol, symbol, -inf)]
            for symbol in symbol_ids
        ]
        steps = [
            (symbol_ids[first], symbol_ids[last], score)
            for history in histories
            for first, last, score in history
        ]
        merges = {
            symbol_ids[piece[:split]] << 32 | symbol_ids[piece[split:]]: score
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        starts = counts_to_offsets(np.array([len(history) for history in histories]))[
            :-1
        ]
        merge_scores = np.array([*merges.values(), -inf])
        return cls(
            starts,
            *map(np.array, zip(*steps)),
            pd.Index(list(merges), np.int64),
            merge_scores,
        )

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether both symbols of each pair are fully merged before any merge across their boundary applies."""
        pair_indices, unique_pairs = pd.factorize(
            self.history_starts[left_ids] << 32 | self.history_starts[right_ids]
        )
        left, right = np.divmod(unique_pairs, 1 << 32)
        is_compatible = np.ones(len(unique_pairs), bool)
        pending = np.arange(len(unique_pairs))
        while len(pending):
            boundary_score = self.merge_scores[
                self.merges.get_indexer(self.lasts[left] << 32 | self.firsts[right])
            ]
            left_score = self.next_scores[left]
            right_score = self.next_scores[right]
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_compatible[pending[merged]] = False
            advance_right = right_score > left_score
            active = np.flatnonzero(~merged & (advance_right | (left_score > -inf)))
            pending = pending[active]
            left = (left + ~advance_right)[active]
            right = (right + advance_right)[active]
        return is_compatible[pair_indices]


class PieceSearch:
    """An array-backed vocabulary automaton, designed to be built once and broadcast."""

    def __init__(self, scores: Mapping[str, float], is_byte_pair: bool):
        self._lattice = lattice = Lattice(scores, is_byte_pair)
        alphabet = sorted(set("".join(scores)))
        self.symbols = list(dict.fromkeys([*scores, *alphabet, ""]))
        self._numbers = symbol_ids = {
            symbol: symbol_id for symbol_id, symbol in enumerate(self.symbols)
        }
        self._sizes = np.array([len(symbol) or 1 for symbol in symbol_ids])
        self._scores = np.array([scores.get(symbol, -inf) for symbol in symbol_ids])
        self._alphabet = pd.Index(code_points("".join(alphabet)))
        self._lone_symbols = np.array([*map(symbol_ids.get, alphabet), NO_ENTRY])
        self._order = (
            MergeOrder.of(symbol_ids, scores, lattice.histories)
            if is_byte_pair
            else None
        )

        edges, failure_links, output_links, state_pieces = lattice.automaton
        targets = {
            state << 32 | ord(label): target
            for state, outgoing in enumerate(edges)
            for label, target in outgoing.items()
        }
        self._edges = pd.Index(list(targets), np.int64)
        self._targets = np.array([*targets.values(), ROOT])
        self._failure = np.array(failure_links)
        self._output = np.array(output_links)
        self._spelled = np.array(
            [symbol_ids.get(piece, NO_ENTRY) for piece in state_pieces]
        )

        bigrams = code_points(
            "".join(
                {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
            )
        )
        self._never_joined = np.ones(1 << PAIR_BITS, bool)
        self._never_joined[_hash_pairs_to_slots(bigrams[::2], bigrams[1::2])] = False

    def word_offsets(
        self, characters: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each word's start offset, then the last word's end. A hash collision only makes a word longer."""
        is_boundary = np.zeros(len(characters) + 1, bool)
        is_boundary[1:-1] = self._never_joined[
            _hash_pairs_to_slots(characters[:-1], characters[1:])
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def segment(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment concatenated words, returning the symbol ids on the best paths and their inclusive end positions."""
        starts, ends = offsets[:-1], offsets[1:]
        is_short = ends - starts <= MAX_VECTORIZED_LENGTH
        last_symbols = self._last_symbols(characters, starts[is_short], ends[is_short])
        on_path = np.zeros(len(characters), bool)
        positions = ends[is_short] - 1
        word_starts = starts[is_short]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._sizes[last_symbols[positions]]
            positions, word_starts = (
                positions[positions >= word_starts],
                word_starts[positions >= word_starts],
            )
        for start, end in zip(starts[~is_short], ends[~is_short]):
            pieces = self._lattice.segment(
                characters[start:end].tobytes().decode("utf-32-le")
            )
            positions = start - 1 + np.cumsum([len(piece) for piece in pieces])
            on_path[positions], last_symbols[positions] = True, [
                self._numbers.get(piece, NO_ENTRY) for piece in pieces
            ]
        end_positions = np.flatnonzero(on_path)
        return last_symbols[end_positions], end_positions

    def _last_symbols(
        self, characters: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run the Viterbi forward pass over the words spanning `positions` to `ends`.

        Returns the last symbol on the best path to each position.
        """
        last_symbols = np.append(
            self._lone_symbols[self._alphabet.get_indexer(characters)], NO_ENTRY
        )
        best_scores = np.append(np.full(len(characters), -inf), 0.0)
        states, depth = np.full(len(positions), ROOT), 0
        while len(positions):
            states = self._next_states(states, characters[positions])
            if self._order is None:
                unknown = positions[self._scores[last_symbols[positions]] == -inf]
                best_scores[unknown] = (
                    best_scores[unknown - 1 if depth else NO_ENTRY]
                    + self._lattice.unknown_score
                )
            self._relax(best_scores, last_symbols, positions, states, depth)
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]
            depth = depth + 1
        return last_symbols

    def _next_states(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        next_states = self._targets[self._edges.get_indexer(states << 32 | characters)]
        failed = np.flatnonzero((next_states == ROOT) & (states != ROOT))
        if len(failed):
            next_states[failed] = self._next_states(
                self._failure[states[failed]], characters[failed]
            )
        return next_states

    def _relax(
        self,
        best_scores: np.ndarray,
        last_symbols: np.ndarray,
        positions: np.ndarray,
        states: np.ndarray,
        depth: int,
    ) -> None:
        """Update the best paths in place with the pieces that end at offset `depth` in each word, longest first."""
        matches = np.where(
            self._spelled[states] == NO_ENTRY, self._output[states], states
        )
        while len(active := np.flatnonzero(matches)):
            positions = positions[active]
            pieces = self._spelled[matches[active]]
            matches = self._output[matches[active]]
            sizes = self._sizes[pieces]
            prev_positions = np.where(sizes > depth, NO_ENTRY, positions - sizes)
            if self._order is None:
                scores = best_scores[prev_positions] + self._scores[pieces]
            else:
                # Allowed transitions score 0 and disallowed ones -inf, so no shorter piece can beat an allowed one.
                is_allowed = self._order.stay_apart(
                    last_symbols[prev_positions], pieces
                )
                scores = np.where(is_allowed, 0.0, -inf)
                matches = np.where(is_allowed, ROOT, matches)
            improved = np.flatnonzero(scores > best_scores[positions])
            best_scores[positions[improved]], last_symbols[positions[improved]] = (
                scores[improved],
                pieces[improved],
            )


def _hash_pairs_to_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    slots = left * np.uint32(0x9E3779B1)
    slots += right
    slots &= np.uint32((1 << PAIR_BITS) - 1)
    return slots
