import zlib

import pandas as pd
import pytest

from wattloom.llm import queries
from wattloom.llm.sharding import assign_shards, write_shards

STRATUM_SIZES = {"hot": 700, "warm": 203, "small": 17, None: 40}


@pytest.fixture
def rows(spark):
    sources = [source for source, size in STRATUM_SIZES.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


def assert_balanced_and_contiguous(assignments: pd.DataFrame, n_shards: int) -> None:
    counts = assignments.shard.value_counts().reindex(range(n_shards), fill_value=0)
    assert counts.sum() == len(assignments)
    assert counts.max() - counts.min() <= 1
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in assignments.groupby("shard")
    )


def test_shards_are_stratified_by_source(rows):
    assignments = assign_shards(rows, 7).toPandas()
    assert_balanced_and_contiguous(assignments, 7)
    for source, size in STRATUM_SIZES.items():
        stratum = assignments[assignments.source.fillna("") == (source or "")]
        assert (
            stratum.shard.value_counts().reindex(range(7), fill_value=0) - size / 7
        ).abs().max() < 2.5
    hot_stratum = assignments[assignments.source == "hot"]
    assert abs(hot_stratum.doc_id.corr(hot_stratum.shard)) < 0.15


def test_assignment_depends_on_seed_not_input_order_or_partitioning(rows, splintered):
    reordered_df = splintered.createDataFrame(
        rows.collect()[::-1], rows.schema
    ).repartition(3)
    first, second, reseeded = (
        set(assign_shards(df, 4, seed=seed).collect())
        for df, seed in ((rows, 1), (reordered_df, 1), (rows, 2))
    )
    assert first == second != reseeded


def test_single_row_sources_are_distributed_across_all_shards(spark):
    docs = spark.range(800).selectExpr(
        "id AS doc_id", "IF(id < 600, 'hot', string(id)) AS source"
    )
    counts = (
        assign_shards(docs, 4).where("source != 'hot'").toPandas().shard.value_counts()
    )
    assert len(counts) == 4 and counts.min() > 25


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    schema = "doc_id long, source string, rank int, row string, shard string"
    docs = spark.createDataFrame(
        [(1, "a", 5, "r", "old")] * 3 + [(None, None, 5, "r", None)] * 2, schema
    )
    assignments = assign_shards(docs, 8).toPandas()
    assert_balanced_and_contiguous(assignments, 8)
    assert list(assignments.columns) == [
        "doc_id",
        "source",
        "rank",
        "row",
        "shard",
        "slot",
    ]
    assert list(assignments["rank"]) == [5] * 5
    assert assign_shards(docs.limit(0), 8).count() == 0


def test_written_shards_are_in_slot_order(rows, tmp_path):
    write_shards(assign_shards(rows, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert list(pd.concat(map(pd.read_parquet, files)).slot) == list(range(320))


def test_job_reports_size_and_checksum_for_every_document(
    spark, sample_dir, sample_documents
):
    assignments = (
        queries.get_shard_assignments(spark, sample_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    assert_balanced_and_contiguous(assignments, 8)
    encoded = [text.encode() for text in sample_documents.text]
    assert list(zip(assignments["size"], assignments.text_crc32)) == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded
    ]
