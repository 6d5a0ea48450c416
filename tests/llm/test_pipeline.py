import random

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpus import generate_text
from wattloom.llm import stages
from wattloom.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, JUNK = range(40), range(40, 60)
COPY, NEAR_COPY, CONTAMINATED, QUOTING, EMPTY, NULL = range(60, 66)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = "quiz " + generate_text(rng, 14)
    texts = [generate_text(rng, 120) for _ in CLEAN] + [
        generate_text(rng, 50).replace(" ", "### ") for _ in JUNK
    ]
    texts += [
        texts[0].replace("b", "B", 1),
        texts[1] + " more",
        f"{generate_text(rng, 40)} {benchmark_text}",
    ]
    texts += [f"{generate_text(rng, 400)} {benchmark_text} end", "", None]
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": spark.createDataFrame([*rows, rows[2]], DOCUMENTS_SCHEMA),
        "labels": spark.createDataFrame(
            [(i, int(i in CLEAN)) for i in range(5, 55)], "doc_id long, quality int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, corpus_dir):
    conflicting_cols = {
        name: lit(name) for name in ("score", "spans", "row", "survives", "class_id")
    }
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumns(
        conflicting_cols
    )
    docs = docs.select(sorted(docs.columns))
    removed = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, corpus_dir))
        assert result.dtypes == docs.dtypes
        removed.append(
            sorted(
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(result.select("doc_id"))
                .collect()
            )
        )
        docs = result
    assert removed == [list(JUNK), [0, 2, EMPTY], [NEAR_COPY], [CONTAMINATED]]
    assert docs.select(*conflicting_cols).distinct().collect() == [
        tuple(conflicting_cols)
    ]
    cleaned = docs.filter(col("doc_id") == QUOTING).first()
    assert (
        "quiz" not in cleaned.text
        and cleaned.text.endswith(" end")
        and cleaned.n_chars == len(cleaned.text)
    )


def test_pipeline_tokenizes_retained_documents(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == [*CLEAN[1:], COPY, QUOTING, NULL]
    assert all(
        row.round_trip and (row.n_pieces > 0) == (row.doc_id != NULL) for row in rows
    )


@pytest.mark.parametrize("stage", [stages.drop_exact_copies, stages.drop_near_copies])
def test_dedup_removes_duplicate_rows_but_keeps_all_null_ids(spark, corpus_dir, stage):
    docs = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (None, "c"), (None, "c")], "doc_id long, text string"
    )
    assert sorted(row.text for row in stage(spark, docs, corpus_dir).collect()) == [
        "a b",
        "c",
        "c",
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, corpus_dir, name, stage):
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), corpus_dir).collect()
        == []
    )
