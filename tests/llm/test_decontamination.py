import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    find_words,
)
from wattloom.llm import queries, queries_sql
from wattloom.llm.decontamination import find_contamination, remove_spans
from wattloom.llm.fm_index import PADDING, FMIndex, build_suffix_array

SYMBOLS = st.sampled_from([1, 1, 1, 2, 5, 70_000])


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def find_contamination_brute_force(text: str | None, items: list[tuple]) -> tuple:
    matches = find_words(text)
    words = [match[0] for match in matches]
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_words(item_text)]
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hits.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    runs = zip(
        sorted(i for i in hits if i - 1 not in hits),
        sorted(i for i in hits if i + 1 not in hits),
    )
    spans = [
        (first, last + 1, matches[first].start(), matches[last].end())
        for first, last in runs
    ]
    return (
        len(words),
        spans,
        sorted(map(str, item_ids - {None})),
        len(hits),
        bool(hits) and 20 * len(hits) >= len(words),
    )


@settings(deadline=None)
@given(st.lists(SYMBOLS, max_size=200))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert list(build_suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(
    st.lists(SYMBOLS, max_size=150),
    st.lists(st.lists(SYMBOLS, min_size=1, max_size=4), min_size=1, max_size=5),
)
def test_fm_index_matches_naive_search(symbols, phrases):
    text = [*symbols, 70_000]
    padded = np.array([[PADDING] * (4 - len(phrase)) + phrase for phrase in phrases])
    expected = [
        (n, i)
        for n, row in enumerate(phrases)
        for i in range(len(text))
        if text[i : i + len(row)] == row
    ]
    assert sorted(zip(*FMIndex(np.array(text), stride=5).find(padded))) == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 700, "block_bytes": 400}],
    ids=["whole", "shards and blocks"],
)
def test_contamination_matches_brute_force(spark, sizes):
    rng = random.Random(0)
    words = generate_text(rng, 40).split()
    items = [
        (10, " ".join(words[:30])),
        (9, " ".join(words[10:])),
        (2, "Short, É item"),
        (2, "Short, É item"),
    ]
    items += [(3, None), (4, "?!"), (None, "nameless one"), (5, "word word")]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:12]),
        " ".join(words[12:20]),
        "é " + "!\n".join(words) + " end",
        "short é item",
    ]
    texts += [f"{generate_text(rng, n_words)} SHORT É item" for n_words in (57, 58)]
    texts += [
        f"nameless one short É item {generate_text(rng, 3)} {' '.join(words[:13])}"
    ] * 2
    result = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), **sizes
    )
    result = collect_sorted_by_id(
        result.select("doc_id", "n_words", "spans", "item_ids", "n_hit", "contaminated")
    )
    assert [row[1:] for row in result] == [
        find_contamination_brute_force(text, items) for text in texts
    ]


def test_removes_spans_and_preserves_other_columns(spark):
    docs = make_documents_df(
        spark, ["é 😀 One two; x one, TWO", None, "clean"]
    ).withColumn("spans", lit(0))
    result = find_contamination(
        docs.withColumn("extra", lit(7)), make_benchmark_df(spark, [(1, "one two")])
    )
    cleaned_rows = collect_sorted_by_id(
        result.select("doc_id", remove_spans(), "extra")
    )
    assert cleaned_rows == [(0, "é 😀 ; x ", 7), (1, None, 7), (2, "clean", 7)]


def test_handles_empty_benchmark_or_documents(spark):
    docs = make_documents_df(spark, ["some words"])
    assert find_contamination(docs, make_benchmark_df(spark, [])).select(
        "n_words", "contaminated"
    ).collect() == [(2, False)]
    assert (
        find_contamination(
            docs.limit(0), make_benchmark_df(spark, [(1, "some")])
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.build_contamination_report(spark, sample_dir), expected)
