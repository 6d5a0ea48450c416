"""Regex patterns for personal data: e-mail addresses, IPv4 addresses, card numbers and international phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

Span = tuple[str, int, int]


class Pattern(NamedTuple):
    """A regex with a validator and a cheap prefilter.

    Every match of `expression` that passes `valid` must contain a match of the prefilter, `clue`.
    """

    kind: str
    clue: str
    expression: str
    valid: Callable[[str], bool]


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in match.split("."))
    )


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# An address can only start at the beginning of a run of its characters or at the end of the previous match. Anchoring
# it there does not change the matches, and keeps the search linear in the length of the run.
PATTERNS = (
    Pattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
    ),
    Pattern(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    Pattern(
        "card", r"[0-9][ -]?[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])+", _is_card_number
    ),
    Pattern("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)


def match_patterns(texts: pa.Array) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches that pass validation, ordered by kind and then start."""
    spans_by_text = [[] for _ in range(len(texts))]
    candidate_rows = _find_matching_indices(
        texts, "|".join(pattern.clue for pattern in PATTERNS)
    )
    for kind, prefilter, expression, is_valid in PATTERNS:
        find_matches = regex.compile(expression).finditer
        for row in candidate_rows[
            _find_matching_indices(texts.take(candidate_rows), prefilter)
        ]:
            spans_by_text[row] += [
                (kind, *match.span())
                for match in find_matches(texts[row].as_py())
                if is_valid(match[0])
            ]
    return spans_by_text


def _find_matching_indices(texts: pa.Array, expression: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, expression).to_numpy(zero_copy_only=False)
    )
