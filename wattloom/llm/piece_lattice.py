"""Single-pass SentencePiece segmentation, using a Viterbi search over the matches of an Aho-Corasick automaton.

For a unigram model, the best path maximises the sum of piece scores. For a byte-pair encoding (BPE) model, scores are
merge priorities, so their sum is meaningless. The BPE segmentation is the only one in which no two adjacent pieces
would merge across their boundary (Berglund and van der Merwe, 2023), so the same search finds it by allowing
transitions only between such compatible pairs.
"""

from collections import deque
from collections.abc import Iterable, Mapping
from math import inf

from wattloom.llm.batches import BoundedCache

UNKNOWN_PENALTY = 10.0
ROOT = 0

Automaton = tuple[list[dict[str, int]], list[int], list[int], list[str | None]]
# One entry per stage of merging a piece from its characters: (first symbol, last symbol, score of the next merge).
MergeHistory = list[tuple[str, str, float]]


def build_automaton(pieces: Iterable[str]) -> Automaton:
    """Build an Aho-Corasick automaton over `pieces`.

    Returns each state's edges, failure link, output link to the next shorter piece, and matched piece (if any).
    """
    edges, state_pieces = [{}], [None]
    for piece in pieces:
        state = ROOT
        for character in piece:
            state = edges[state].setdefault(character, len(edges))
            if state == len(edges):
                edges.append({})
                state_pieces.append(None)
        state_pieces[state] = piece

    failure_links = [ROOT] * len(edges)
    output_links = [ROOT] * len(edges)
    queue = deque(edges[ROOT].values())
    while queue:
        parent = queue.popleft()
        for character, state in edges[parent].items():
            suffix = failure_links[parent]
            while suffix and character not in edges[suffix]:
                suffix = failure_links[suffix]
            suffix = failure_links[state] = edges[suffix].get(character, ROOT)
            output_links[state] = (
                suffix if state_pieces[suffix] else output_links[suffix]
            )
            queue.append(state)
    return edges, failure_links, output_links, state_pieces


class Lattice:
    """Segments one text at a time using a vocabulary's automaton and, for a BPE model, its merge histories."""

    def __init__(self, scores: Mapping[str, float], is_byte_pair: bool):
        self._scores = scores
        self.histories = None
        if is_byte_pair:
            self.histories = {
                piece: history
                for piece in scores
                if (history := _build_merge_history(piece, scores))
            }
        self.automaton = build_automaton(self.histories if is_byte_pair else scores)
        self.unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def segment(self, text: str) -> list[str]:
        """Split normalised text into pieces. A character not covered by any piece is emitted on its own."""
        last_pieces = self._last_pieces(text)
        pieces = []
        end = len(text)
        while end:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _last_pieces(self, text: str) -> list[str]:
        """Return the last piece on the best path to each position. Output links yield candidates longest first."""
        edges, failure_links, output_links, state_pieces = self.automaton
        scores = self._scores
        can_follow = (
            None if self.histories is None else BoundedCache(self._stay_apart, 16 << 20)
        )
        state = ROOT
        best_scores = [0.0]
        last_pieces = [""]
        for character in text:
            while state and character not in edges[state]:
                state = failure_links[state]
            state = edges[state].get(character, ROOT)

            best_piece = character
            best_score = (
                -inf
                if can_follow is not None or character in scores
                else best_scores[-1] + self.unknown_score
            )
            match = state if state_pieces[state] else output_links[state]
            while match:
                piece = state_pieces[match]
                if can_follow is None:
                    score = best_scores[-len(piece)] + scores[piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                elif can_follow[last_pieces[-len(piece)], piece]:
                    # Allowed transitions score 0 and disallowed ones -inf, so no later candidate can score higher.
                    best_score, best_piece = 0.0, piece
                    break
                match = output_links[match]
            best_scores.append(best_score)
            last_pieces.append(best_piece)
        return last_pieces

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether two adjacent pieces are both fully merged before any merge across their boundary applies."""
        if not pair[0]:
            return True
        left_history, right_history = (
            iter(self.histories.get(piece) or [(piece, piece, -inf)]) for piece in pair
        )
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_history
        ), next(right_history)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_symbol, _, right_score = next(right_history)
            elif left_score > -inf:
                _, left_symbol, left_score = next(left_history)
            else:
                return True


def _build_merge_history(
    piece: str, scores: Mapping[str, float]
) -> MergeHistory | None:
    """Return the BPE merge steps that build a piece from its characters, or None if the piece is unreachable."""
    symbols, history = list(piece), []
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, -inf) for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(merge_scores)
        if best_score == -inf:
            return None
        history.append((symbols[0], symbols[-1], best_score))
        index = merge_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return [*history, (piece, piece, -inf)]
