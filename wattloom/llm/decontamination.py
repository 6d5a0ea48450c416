"""Detect and remove benchmark contamination in training text, using one FM-index per shard of documents."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_sort,
    array_union,
    col,
    concat,
    greatest,
    length,
    lit,
    size,
    struct,
    substring,
    try_element_at,
    when,
    zip_with,
)

from wattloom.llm.batches import (
    build_list_array,
    counts_to_offsets,
    ranges,
    sanitize_text,
    make_temp_column_name,
    with_kernel_columns,
)
from wattloom.llm.fm_index import PADDING, FMIndex
from wattloom.llm.words import Words
from wattloom.scratch import materialize

SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
HITS_SCHEMA = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"

ABSENT, SEPARATOR, FIRST_WORD = 0, 1, 2

BenchmarkItem = tuple[str | None, str]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window: int = 13,
    one_in: int = 20,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the items (`item_id`, `text`) of `benchmark`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's n-grams are
    all runs of `window` consecutive words, or the whole item if it is shorter. The added columns are:

    - `n_words`, and `n_hit`, the number of words covered by a matching n-gram;
    - `spans`, the matches merged where overlapping or adjacent, as end-exclusive word and code point offsets;
    - `item_ids`, the distinct ids of items with a matching n-gram, as sorted strings;
    - `contaminated`, true if the fraction of matched words is at least 1 / `one_in`.

    Null text counts as empty in both inputs. Items with a null id are matched but not listed, and duplicate items count
    once. Each document row is evaluated independently, so duplicate rows get identical results.

    Documents are not shuffled: each task indexes its partition in shards of `shard_bytes`. The benchmark is broadcast
    in blocks of `block_bytes`, with one pass over the documents per block. Neither size affects the result.
    """
    hits = None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        if hits is None:
            hits = _search_benchmark_block(documents, text, items, window, shard_bytes)
            continue
        previous_col = make_temp_column_name()
        previous_hits = materialize(
            hits.withColumn(previous_col, struct("spans", "item_ids"))
        )
        merged_cols = {
            "spans": _merge_spans(concat(col(previous_col)["spans"], "spans")),
            "item_ids": array_union(col(previous_col)["item_ids"], "item_ids"),
        }
        hits = (
            _search_benchmark_block(previous_hits, text, items, window, shard_bytes)
            .withColumns(merged_cols)
            .drop(previous_col)
        )

    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    with_counts = hits.withColumns(
        {"item_ids": array_sort(array_compact("item_ids")), "n_hit": n_hit}
    )
    return with_counts.withColumn(
        "contaminated", (col("n_hit") > 0) & (col("n_hit") * one_in >= col("n_words"))
    )


def remove_spans(text: str = "text", spans: str = "spans") -> Column:
    """Remove sorted, disjoint spans from the text. Text without spans, including null, is returned unchanged."""
    starts = concat(array(lit(0).cast("long")), col(spans)["end"])
    ends = concat(col(spans)["start"], array(length(text).cast("long")))
    segments = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return when(size(spans) > 0, array_join(segments, "")).otherwise(col(text))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield blocks of at most `block_bytes`, or of one oversized item. An empty benchmark yields one empty block."""
    block, used_bytes = [], 0
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), sanitize_text("text")
    ).toLocalIterator():
        item_bytes = len(text.encode()) + len(item_id or "") + 1
        if block and used_bytes + item_bytes > block_bytes:
            yield block
            block, used_bytes = [], 0
        block.append((item_id, text))
        used_bytes += item_bytes
    yield block


def _search_benchmark_block(
    documents: DataFrame,
    text: str,
    items: list[BenchmarkItem],
    window: int,
    shard_bytes: int,
) -> DataFrame:
    block = documents.sparkSession.sparkContext.broadcast(
        _build_benchmark_ngrams(items, window)
    )
    return with_kernel_columns(
        documents,
        sanitize_text(text),
        HITS_SCHEMA,
        lambda: partial(_find_shard_hits, **block.value),
        shard_bytes,
    )


def _build_benchmark_ngrams(items: list[BenchmarkItem], window: int) -> dict:
    """Build the distinct n-grams, as rows of `vocabulary` indices, and an inverted index from n-gram to items."""
    ids = pa.array([item_id for item_id, _ in items], pa.string()).dictionary_encode(
        null_encoding="encode"
    )
    words = Words.folded(pa.array([text for _, text in items], pa.string()))
    encoded = words.spellings().dictionary_encode()
    ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
    item_idx = np.repeat(np.arange(len(items)), ngram_counts)
    ends = ranges(words.offsets[:-1] + np.minimum(words.counts, window), ngram_counts)
    phrases = np.full((len(ends), window), PADDING, np.int32)
    for column in range(window):
        position = ends - window + column
        in_bounds = position >= words.offsets[item_idx]
        phrases[in_bounds, column] = encoded.indices.to_numpy()[position[in_bounds]]
    phrases, phrase_idx = np.unique(phrases, axis=0, return_inverse=True)
    phrase_idx, postings = _deduplicate_pairs(
        phrase_idx.ravel(), ids.indices.to_numpy()[item_idx]
    )
    return {
        "vocabulary": encoded.dictionary,
        "phrases": phrases,
        "holder_offsets": counts_to_offsets(
            np.bincount(phrase_idx, minlength=len(phrases))
        ),
        "holders": postings,
        "item_ids": ids.dictionary,
    }


def _find_shard_hits(
    texts: pa.Array,
    vocabulary: pa.Array,
    phrases: np.ndarray,
    holder_offsets: np.ndarray,
    holders: np.ndarray,
    item_ids: pa.Array,
) -> tuple:
    """Index one shard, with a separator after each document, and search it for all benchmark n-grams."""
    words = Words.folded(texts)
    encoded = words.spellings().dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy() + FIRST_WORD, words.offsets[1:], SEPARATOR
    )
    symbol_map = (
        pc.index_in(vocabulary, encoded.dictionary)
        .fill_null(ABSENT - FIRST_WORD)
        .to_numpy()
        + FIRST_WORD
    )
    encoded_phrases = np.append(symbol_map, np.int32(PADDING))[phrases]
    candidates = np.flatnonzero((encoded_phrases != ABSENT).all(axis=1))

    match_idx, positions = FMIndex(symbols).find(encoded_phrases[candidates])
    phrase_idx = candidates[match_idx]
    doc_idx = (
        np.searchsorted(
            words.offsets + np.arange(len(texts) + 1), positions, side="right"
        )
        - 1
    )
    spans = _build_removal_spans(
        words,
        doc_idx,
        positions,
        positions + (phrases[phrase_idx] != PADDING).sum(axis=1),
    )

    doc_idx, phrase_idx = _deduplicate_pairs(doc_idx, phrase_idx)
    n_items = holder_offsets[phrase_idx + 1] - holder_offsets[phrase_idx]
    doc_idx, item_idx = _deduplicate_pairs(
        np.repeat(doc_idx, n_items),
        holders[ranges(holder_offsets[phrase_idx], n_items)],
    )
    return (
        words.counts,
        spans,
        build_list_array(item_ids.take(item_idx), doc_idx, len(texts)),
    )


def _build_removal_spans(
    words: Words, doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge matches, given as shard positions, into spans. Separators prevent merging across documents."""
    order = np.argsort(starts)
    doc_idx = doc_idx[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_gap = np.append(starts, np.iinfo(np.int64).max) > np.insert(max_ends, 0, -1)
    doc_idx = doc_idx[is_gap[:-1]]
    first = starts[is_gap[:-1]] - doc_idx
    end = max_ends[is_gap[1:]] - doc_idx
    char_bounds = words.code_points(
        doc_idx, np.stack([words.starts[first], words.ends[end - 1]])
    )
    word_bounds = np.stack([first, end]) - words.offsets[doc_idx]
    spans = pa.StructArray.from_arrays(
        [*word_bounds, *char_bounds], ["first_word", "end_word", "start", "end"]
    )
    return build_list_array(spans, doc_idx, len(words.counts))


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans from different benchmark blocks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last.withField("end_word", greatest(last.end_word, span.end_word))
        merged = merged.withField("end", greatest(last["end"], span["end"]))
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        return when(span.first_word <= last.end_word, extended).otherwise(
            array_append(acc, span)
        )

    return aggregate(array_sort(spans), array().cast(SPANS_TYPE), merge_span)
