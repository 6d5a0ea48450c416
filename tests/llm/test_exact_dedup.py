import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    folded,
)
from wattloom.llm import queries, queries_sql
from wattloom.llm.exact_dedup import ascii_lower, find_copies


def make_mixed_texts() -> list:
    shared_prefix_texts = ["same beginning " * 10 + str(i % 9) for i in range(30)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Hot", "hOT"] * 40,
        *shared_prefix_texts,
        "É",
        "é",
        "x ",
        "X",
    ]
    random.Random(0).shuffle(texts)
    return texts


def compute_expected_rows(texts: list, choose_id) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[folded(text)].append(doc_id)
    return sorted(
        (
            doc_id,
            choose_id(ids),
            len(ids),
            doc_id == choose_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_partitions_and_batches(splintered, keep, choose):
    texts = make_mixed_texts()
    result = find_copies(
        make_documents_df(splintered, texts), ascii_lower(col("text")), keep=keep
    )
    assert collect_sorted_by_id(result) == compute_expected_rows(texts, choose)


def test_hash_collisions_do_not_merge_distinct_texts(splintered, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: (length(column) % 2).cast("long"))
    texts = [folded(text) for text in make_mixed_texts()]
    assert collect_sorted_by_id(
        find_copies(make_documents_df(splintered, texts))
    ) == compute_expected_rows(texts, min)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(splintered):
    docs = make_documents_df(
        splintered, ["a"] * 40 + ["b"] * 20, [5] * 20 + [None] * 40
    ).withColumn("bytes", lit(1))
    result = find_copies(docs)
    assert result.count() == 60
    assert {row[:3] for row in result.filter("kept").collect()} == {
        (5, 5, 40),
        (None, None, 20),
    }
    assert result.filter("kept").count() == 2
    assert find_copies(docs.limit(0)).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.find_exact_duplicates(spark, sample_dir),
        run_sql(queries_sql.EXACT_DUPLICATES, sample_dir),
    )
