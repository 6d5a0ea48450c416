"""Corpus pipeline stages. Each takes a session, the current documents and the directory of labels and benchmark data.

Filter stages preserve their input columns regardless of name, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, length, size, struct, when

from wattloom.llm.decontamination import find_contamination, remove_spans
from wattloom.llm.jaccard_join import cluster_by_jaccard
from wattloom.llm.queries import (
    MIN_QUALITY,
    find_case_insensitive_duplicates,
    encode_and_verify,
    fit_quality_model,
    read_table,
)
from wattloom.operators.joins import broadcast_if_small
from wattloom.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents by quality score. Null and empty texts score the mean label, so they are usually kept."""
    scored_df = fit_quality_model(spark, data_dir).score(_pack_into_struct(docs))
    return scored_df.filter(col("score") >= MIN_QUALITY).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty.

    Duplicate rows are reduced to one. Rows with a null id cannot be distinguished, so all are kept.
    """
    duplicates_df = find_case_insensitive_duplicates(docs).filter("group_size > 1")
    return _deduplicate_by_group(
        docs, duplicates_df.select("doc_id", col("keep_id").alias("survivor"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Duplicate rows are reduced to one.

    Rows with no words or a null id never match, so all are kept.
    """
    clustered_df = cluster_by_jaccard(docs).filter("n_links > 0")
    return _deduplicate_by_group(
        docs, clustered_df.select("doc_id", col("class_id").alias("survivor"))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop contaminated documents, and remove benchmark spans from those below the contamination threshold.

    `n_chars` is recomputed for modified texts. Rows with no matching spans, including null texts, are unchanged.
    """
    retained_df = find_contamination(
        _pack_into_struct(docs), read_table(spark, data_dir, "benchmark")
    ).filter("NOT contaminated")
    cleaned_df = retained_df.withColumn(
        "row", col("row").withField("text", remove_spans("row.text"))
    )
    if "n_chars" in docs.columns:
        n_chars = when(size("spans") > 0, length("row.text")).otherwise(
            col("row.n_chars")
        )
        cleaned_df = cleaned_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return cleaned_df.select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and verify the round trip. Null text produces no pieces."""
    return encode_and_verify(docs)


def _pack_into_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that result columns cannot overwrite them."""
    return docs.select(struct("*").alias("row"), "text")


def _deduplicate_by_group(docs: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, given the `doc_id` and `survivor` id of every row that has a duplicate."""
    status_df = (
        groups_df.dropna()
        .groupBy("doc_id")
        .agg(
            bool_or(col("doc_id") == col("survivor")).alias("survives"),
            count("*").alias("n_rows"),
        )
    )
    affected_df = materialize(status_df.filter("NOT survives OR n_rows > 1"))
    deduplicated_df = docs.join(
        broadcast_if_small(affected_df).select("doc_id"), "doc_id", "left_anti"
    )
    duplicate_ids_df = affected_df.filter("survives").select("doc_id")
    if duplicate_ids_df.count():
        duplicate_rows_df = docs.join(
            broadcast_if_small(duplicate_ids_df), "doc_id", "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            duplicate_rows_df.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated_df.to(docs.schema)
