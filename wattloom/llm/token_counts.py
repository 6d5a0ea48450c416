"""Count byte-pair encoding (BPE) tokens without materializing them."""

import json
import re
from collections.abc import Iterable, Mapping
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wattloom.llm.batches import (
    Kernel,
    BoundedCache,
    sanitize_text,
    with_kernel_columns,
)
from wattloom.llm.vocabulary_files import read_vocabulary_file

# The Latin, Greek and Cyrillic letters lie below this code point.
END_OF_COMMON_LETTERS = 0x530
# Covers every type of chunk boundary. A tokenizer must produce the same words with and without chunking.
PROBE_TEXT = "Ab cd, éf.\nGh\n\nij  kl!? 12\nmn's \n op"

# Merge ranks, keyed by left symbol and then by right symbol.
MergeRanks = Mapping[str | None, Mapping[str, int]]


def with_token_counts(
    documents: DataFrame, tokenizer_file: str, *, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, using a byte-level BPE file from the `tokenizers` library.

    No special tokens are added, and there is no truncation or padding. A special token within the text counts as one,
    and null text has zero tokens. Rows are counted independently, without a shuffle, so duplicate rows get equal
    counts. Each task runs BPE once per distinct word and caches the count.
    """
    spark = documents.sparkSession
    config = spark.sparkContext.broadcast(
        _parse_tokenizer_config(json.loads(read_vocabulary_file(spark, tokenizer_file)))
    )
    return with_kernel_columns(
        documents,
        sanitize_text(text),
        "n_tokens long",
        lambda: _make_token_counter(**config.value),
    )


def build_merge_ranks(merges: Iterable[tuple[str, str]]) -> MergeRanks:
    ranks = {}
    for rank, (left, right) in enumerate(merges):
        ranks.setdefault(left, {})[right] = rank
    return ranks


def count_bpe_tokens(symbols: list[str | None], ranks: MergeRanks) -> int:
    """Count the tokens left after applying merges, lowest rank first and leftmost on ties. Mutates `symbols`.

    The symbols form a doubly linked list, and a heap holds the rank and position of each mergeable pair, packed into
    one integer. Entries made stale by an earlier merge no longer match `pair_ranks` and are skipped when popped.
    """
    size = count = len(symbols)
    # A single sentinel terminates both ends of the list, as index `size` and as index -1.
    symbols.append(None)
    prev_index = [*range(-1, size)]
    next_index = [*range(1, size + 1)]
    pair_ranks = [None] * (size + 1)
    heap, get_merges, no_merges = [], ranks.get, {}
    for left in range(size - 1):
        if (
            rank := get_merges(symbols[left], no_merges).get(symbols[left + 1])
        ) is not None:
            pair_ranks[left] = rank
            heap.append(rank * size + left)
    heapify(heap)
    while heap:
        entry = heappop(heap)
        left = entry % size
        if pair_ranks[left] != entry // size:
            continue
        previous = prev_index[left]
        right = next_index[left]
        following = next_index[left] = next_index[right]
        prev_index[following] = left
        merged = symbols[left] = symbols[left] + symbols[right]
        pair_ranks[right] = None
        count -= 1
        rank = pair_ranks[previous] = get_merges(symbols[previous], no_merges).get(
            merged
        )
        if rank is not None:
            heappush(heap, rank * size + previous)
        rank = pair_ranks[left] = get_merges(merged, no_merges).get(symbols[following])
        if rank is not None:
            heappush(heap, rank * size + left)
    return count


class WordSplitter:
    """Splits text into frequently recurring chunks, and pre-tokenizes each chunk as the tokenizer would.

    The tokenizer's normalizer and pre-tokenizer are slow, so their mid-word output for each common letter is
    precomputed. Chunks containing only those letters are then translated with that lookup table.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        probed = {
            code: self.ask(f"a{chr(code)}a")
            for code in range(END_OF_COMMON_LETTERS)
            if chr(code).isalpha()
        }
        translations = {
            code: words[0][1:-1] for code, words in probed.items() if len(words) == 1
        }
        letter = f"[{''.join(map(chr, translations))}]"
        self._spellings = translations | {ord(" "): self.ask(" a")[0][:-1]}
        self._is_plain = re.compile(f" ?{letter}+").fullmatch
        word_pattern = rf" ?{letter}+(?=[ \n!-&(-/:-@])"
        fallback_pattern = r"\s*\S+(?:[^\S \n]\s*\S*)*"
        self.chunks = re.compile(
            rf"{word_pattern}|\n(?={letter})|{fallback_pattern}|\s+"
        ).findall

    def ask(self, text: str) -> list[str]:
        return [word for word, _ in self._pre_tokenize(self._normalize(text))]

    def words(self, chunk: str) -> list[str]:
        return (
            [chunk.translate(self._spellings)]
            if self._is_plain(chunk)
            else self.ask(chunk)
        )


def _parse_tokenizer_config(config: dict) -> dict:
    """Extract the settings needed to count tokens, rejecting options that would silently change the counts."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model.get("type", "BPE") != "BPE" or "ByteLevel" not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("Only byte-level BPE tokenizers are supported.")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name
        for name in ("single_word", "lstrip", "rstrip")
        if any(token[name] for token in added_tokens)
    ]
    if config["normalizer"] and any(token["normalized"] for token in added_tokens):
        unsupported.append("normalized")
    if unsupported:
        raise ValueError(
            f"These tokenizer options are not supported: {', '.join(unsupported)}."
        )

    without_model = json.dumps(
        config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
    )
    splitter = WordSplitter(Tokenizer.from_str(without_model))
    if [
        word for chunk in splitter.chunks(PROBE_TEXT) for word in splitter.words(chunk)
    ] != splitter.ask(PROBE_TEXT):
        raise ValueError(
            "The tokenizer's words must end before blanks, line feeds and punctuation."
        )
    return {
        "without_model": without_model,
        "ranks": build_merge_ranks(
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ),
        "word_end": model.get("end_of_word_suffix") or "",
        "specials": sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        ),
    }


def _make_token_counter(
    without_model: str, ranks: MergeRanks, word_end: str, specials: list[str]
) -> Kernel:
    splitter = WordSplitter(Tokenizer.from_str(without_model))
    special_token_pattern = re.compile("|".join(map(re.escape, specials)) or "(?!)")

    def count_chunk(chunk: str) -> int:
        count = 0
        for word in splitter.words(chunk):
            count += count_bpe_tokens([*word[:-1], word[-1] + word_end], ranks)
        return count

    count_chunk_cached = BoundedCache(count_chunk).__getitem__

    def count_text(text: str) -> int:
        parts = special_token_pattern.split(text)
        return (
            len(parts)
            - 1
            + sum(sum(map(count_chunk_cached, splitter.chunks(part))) for part in parts)
        )

    return lambda texts: ([count_text(text) for text in texts.to_pylist()],)
