"""Personal data (PII) detection using regex patterns, plus a CRF over word shapes for what the patterns miss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    concat,
    greatest,
    lit,
    signum,
    struct,
    substr,
    substring,
    upper,
    when,
    xxhash64,
)

from wattloom.llm.batches import (
    Kernel,
    find_run_starts,
    sanitize_text,
    with_kernel_columns,
)
from wattloom.llm.crf import OUTSIDE_LABEL, ChainCRF
from wattloom.llm.personal_patterns import Span, match_patterns
from wattloom.llm.words import NOT_BLANK, SHAPES, Words

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"

TEMPLATE_BITS = 14
N_TEMPLATES = 7
# Character classes tracked in a word's shape. All other characters share one additional class.
CHARACTER_CLASSES = ("a", "A", "0", "@", ".", "-", "/")
ENCLOSING_PUNCTUATION = b"\"'.,;:!?<>[]{}"

_CLASS_BITS = bytes(
    1
    << (
        CHARACTER_CLASSES.index(chr(shape))
        if chr(shape) in CHARACTER_CLASSES
        else len(CHARACTER_CLASSES)
    )
    for shape in SHAPES
)
_LENGTH_CLASSES = np.searchsorted(
    [1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 19, 24, 31], np.arange(33)
).astype(np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PersonalDataTagger:
    """Sequence tagger that assigns each whitespace-separated word one of `kinds` or the outside label."""

    kinds: tuple[str, ...]
    field: ChainCRF

    @classmethod
    def fit(
        cls, training_data: DataFrame, *, max_examples: int = 4000
    ) -> PersonalDataTagger:
        """Train on at most `max_examples` short passages, sampled by content hash.

        Each row has a `text` and its `spans`, each with a `kind` and `start` and `end` code point offsets. Null texts
        are treated as empty, and null or incomplete spans are ignored. If there are no training spans, the tagger
        returns only regex matches.
        """
        sample = training_data.select(sanitize_text("text").alias("text"), "spans")
        rows = sample.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
        spans = [
            (row_index, span.kind, span.start, span.end)
            for row_index, row in enumerate(rows)
            for span in row.spans or []
            if span and None not in (span.kind, span.start, span.end)
        ]
        kinds = tuple(sorted({kind for _, kind, _, _ in spans}))
        words = Words.of(pa.array([row.text for row in rows], pa.string()), NOT_BLANK)
        starts, ends = words.code_points(
            words.owners, np.stack([words.starts, words.ends])
        )
        labels = np.full(len(words), OUTSIDE_LABEL)
        for row_index, kind, start, end in spans:
            row_slice = slice(*words.offsets[row_index : row_index + 2])
            labels[row_slice][(starts[row_slice] < end) & (ends[row_slice] > start)] = (
                kinds.index(kind) + 1
            )
        n_features = N_TEMPLATES << TEMPLATE_BITS
        return cls(
            kinds,
            ChainCRF.fit(
                extract_shape_features(words),
                labels,
                words.offsets,
                n_features,
                len(kinds) + 1,
            ),
        )

    def find(self, documents: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add a `spans` column: kind, start and exclusive end in code points, and whether a regex matched the span.

        Regex matches come first, ordered by kind and start. CRF spans follow, ordered by start, excluding any contained
        in a regex match. A null text has no spans. Each text is tagged in full and independently, without a shuffle.
        """
        kinds = self.kinds
        broadcast_params = documents.sparkSession.sparkContext.broadcast(
            (self.field.weights, self.field.transitions)
        )

        def make_kernel() -> Kernel:
            tagger = PersonalDataTagger(kinds, ChainCRF(*broadcast_params.value))
            return lambda texts: (tagger.all_spans(texts),)

        return with_kernel_columns(
            documents,
            sanitize_text(text_column),
            f"spans {SPANS_TYPE}",
            make_kernel,
            slice_size=1 << 18,
        )

    def all_spans(self, texts: pa.Array) -> list[list[tuple]]:
        return [
            [(*span, True) for span in regex_spans]
            + [(*span, False) for span in _drop_covered_spans(crf_spans, regex_spans)]
            for regex_spans, crf_spans in zip(match_patterns(texts), self.tag(texts))
        ]

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans of consecutive words with the same label, trimmed of surrounding punctuation."""
        spans_by_text = [[] for _ in range(len(texts))]
        if not self.kinds:
            return spans_by_text
        words = Words.of(texts, NOT_BLANK)
        labels = self.field.decode(extract_shape_features(words), words.offsets)
        text_indices = words.owners
        first_words = find_run_starts(text_indices * (len(self.kinds) + 1) + labels)
        last_words = np.append(first_words, len(words))[1:] - 1
        first_words, last_words = (
            first_words[labels[first_words] != OUTSIDE_LABEL],
            last_words[labels[first_words] != OUTSIDE_LABEL],
        )
        bounds = [
            _trim_span_punctuation(words.data, start, end)
            for start, end in zip(words.starts[first_words], words.ends[last_words])
        ]
        starts, ends = words.code_points(
            text_indices[first_words], np.array(bounds, np.int64).reshape(-1, 2).T
        ).tolist()
        for first_word, start, end in zip(first_words, starts, ends):
            if start < end:
                spans_by_text[text_indices[first_word]].append(
                    (self.kinds[labels[first_word] - 1], start, end)
                )
        return spans_by_text


def redact_spans(text_column: str = "text", spans_column: str = "spans") -> Column:
    """Replace each span in the text with a `[KIND]` placeholder. Overlapping spans share the first placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(
            text_column, acc.position + 1, span.start - acc.position
        )
        with_placeholder = concat(
            acc.text, preceding_text, lit("["), upper(span.kind), lit("]")
        )
        redacted = when(span.start >= acc.position, with_placeholder).otherwise(
            acc.text
        )
        return struct(
            redacted.alias("text"),
            greatest(acc.position, span["end"]).alias("position"),
        )

    sorted_spans = array_sort(
        spans_column, lambda left, right: signum(left.start - right.start).cast("int")
    )
    initial = struct(lit(""), lit(0)).cast("struct<text: string, position: long>")
    return aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: concat(acc.text, substr(text_column, acc.position + 1)),
    )


def extract_shape_features(words: Words) -> np.ndarray:
    """Return hashed features for each word, with one row per feature template.

    A word's shape is the set of character classes it contains plus the classes of its first and last characters. The
    templates cover its classes, shape and length bucket, the shapes of both neighbours, and the spelling of the two
    preceding words, since cues such as "Dr." or "password:" have no distinctive shape.
    """
    char_shapes = words.translated(SHAPES)
    boundaries = np.column_stack([words.starts, words.ends]).ravel()
    class_masks = np.bitwise_or.reduceat(words.translated(_CLASS_BITS), boundaries)[
        ::2
    ].astype(np.uint64)
    word_shapes = (class_masks << 8 | char_shapes[words.starts]) << 8 | char_shapes[
        words.ends - 1
    ]
    packed_words = words.packed(words.starts, words.lengths)
    text_indices = words.owners

    def get_neighbour_values(values: np.ndarray, offset: int) -> np.ndarray:
        position = np.arange(len(words)) + offset
        in_text = (
            (position >= words.offsets[text_indices])
            if offset < 0
            else (position < words.offsets[1:][text_indices])
        )
        return np.roll(values, -offset) * in_text

    templates = (
        class_masks,
        word_shapes,
        class_masks << 8
        | _LENGTH_CLASSES[np.minimum(words.lengths, len(_LENGTH_CLASSES) - 1)],
        get_neighbour_values(word_shapes, -1) << 8 | class_masks,
        get_neighbour_values(word_shapes, 1) << 8 | class_masks,
        get_neighbour_values(packed_words, -1),
        get_neighbour_values(packed_words, -2),
    )
    hashed = (np.stack(templates) * _HASH_MULTIPLIER >> 64 - TEMPLATE_BITS).view(
        np.int64
    )
    return hashed + (np.arange(N_TEMPLATES) << TEMPLATE_BITS)[:, None]


def _trim_span_punctuation(data: bytes, start: int, end: int) -> tuple[int, int]:
    return end - len(data[start:end].lstrip(ENCLOSING_PUNCTUATION)), start + len(
        data[start:end].rstrip(ENCLOSING_PUNCTUATION)
    )


def _drop_covered_spans(spans: list[Span], covering_spans: list[Span]) -> list[Span]:
    if not spans or not covering_spans:
        return spans
    starts, ends = np.array(sorted(span[1:] for span in covering_spans)).T
    max_ends = np.maximum.accumulate(np.insert(ends, 0, 0))
    return [
        span
        for span in spans
        if max_ends[np.searchsorted(starts, span[1], side="right")] < span[2]
    ]
