import json
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents_df
from wattloom.llm import queries
from wattloom.llm.token_counts import (
    count_bpe_tokens,
    build_merge_ranks,
    with_token_counts,
)
from wattloom.llm.vocabulary_files import resolve_vocabulary_path

TEXT_FRAGMENTS = [
    *(
        "The",
        "don't",
        "'LL",
        "2024",
        "3.5",
        "...",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "ΟΔΟΣ",
        "İ",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        "\x1c",
        "᠎",
        " ",
        "　",
        "é",
        "́",
    ),
]


@given(
    st.text("ab", min_size=1, max_size=25),
    st.permutations(["a a", "a b", "b a", "aa a", "ab ab", "a ab", "b aa"]),
)
def test_heap_based_bpe_matches_naive_lowest_rank_merging(word, merges):
    ranks = {tuple(merge.split()): rank for rank, merge in enumerate(merges)}
    symbols = list(word)
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert count_bpe_tokens(list(word), build_merge_ranks(ranks)) == len(symbols)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_hugging_face_tokenizers(spark, name):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(1500)),
    ]
    texts += [
        "".join(chr(rng.randrange(0xD800)) + rng.choice(["", " "]) for _ in range(20))
        for _ in range(1500)
    ]
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    docs = make_documents_df(spark, texts).withColumn("n_tokens", lit("replaced"))
    result = with_token_counts(docs, Path(resolve_vocabulary_path(name)).as_uri())
    assert [row.n_tokens for row in collect_sorted_by_id(result)] == [
        len(tokens) for tokens in expected
    ]
    assert (
        with_token_counts(docs.limit(0), resolve_vocabulary_path(name)).collect() == []
    )


def test_rejects_tokenizer_options_that_affect_counts(spark, tmp_path):
    config = json.loads(Path(resolve_vocabulary_path("word_bpe_49k.json")).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        with_token_counts(
            make_documents_df(spark, ["a"]), str(tmp_path / "dropout.json")
        )


def test_rejects_pre_tokenizer_that_matches_across_newlines(spark, tmp_path):
    config = json.loads(
        Path(resolve_vocabulary_path("word_bpe_49k.json")).read_text()
    ) | {"normalizer": None}
    config["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {
        "Regex": r"\w+|[^\w\s]+\n*"
    }
    (tmp_path / "lines.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="must end before"):
        with_token_counts(make_documents_df(spark, ["a"]), str(tmp_path / "lines.json"))


def test_job_counts_tokens_for_every_document(spark, sample_dir, sample_documents):
    tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path(queries.COUNTING_VOCABULARY)
    )
    counts = map(
        len,
        tokenizer.encode_batch(list(sample_documents.text), add_special_tokens=False),
    )
    rows = sample_documents.itertuples()
    expected = [
        (row.doc_id, len(row.text.encode()), count, count > 2048)
        for row, count in zip(rows, counts)
    ]
    assert (
        collect_sorted_by_id(queries.count_document_tokens(spark, sample_dir))
        == expected
    )
