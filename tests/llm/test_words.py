import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import find_words
from wattloom.llm.batches import BoundedCache, iter_slices, align_batches_to_groups
from wattloom.llm.words import Words

TEXTS = st.lists(st.text("aAb é😀.\n\0", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_offsets_and_hashes_match_regex_reference(texts):
    words = Words.folded(pa.array(texts, pa.string()))
    expected = [match for text in texts for match in find_words(text)]
    assert list(words.counts) == [len(find_words(text)) for text in texts]
    assert words.spellings().to_pylist() == [match[0].encode() for match in expected]
    assert list(words.code_points(words.owners, words.ends)) == [
        match.end() for match in expected
    ]
    tokens = [match[0] for match in expected]
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_map_one_to_one_to_ngrams(texts, width):
    hashes, offsets = Words.folded(pa.array(texts, pa.string())).shingles(width)
    tokenized = [tuple(match[0] for match in find_words(text)) for text in texts]
    ngrams = [
        words[i : i + width]
        for words in tokenized
        if words
        for i in range(max(1, len(words) - width + 1))
    ]
    assert offsets[-1] == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_iter_slices_does_not_split_values():
    values = ["a" * size for size in (0, 3, 50, 1, 1, 9, 0)]
    chunks = [chunk.to_pylist() for chunk in iter_slices(pa.array(values), 10)]
    assert sum(chunks, []) == values
    assert len(chunks) > 2


def test_groups_are_merged_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3], [4])
    ]
    groups = [
        np.split(rows["key"].to_numpy(), offsets[1:-1])
        for rows, offsets in align_batches_to_groups(batches, "key")
    ]
    assert [list(group) for batch_groups in groups for group in batch_groups] == [
        [1, 1, 1],
        [2],
        [3, 3],
        [4],
    ]


def test_cache_size_stays_bounded():
    cache = BoundedCache(len, capacity=2000)
    assert all(cache["x" * size] == size for size in range(100))
    assert len(cache) < 20
