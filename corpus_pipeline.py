"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.llm import stages
from wattloom.llm.queries import read_table
from wattloom.scratch import materialize

STAGES = [
    ("quality", stages.drop_low_quality),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("decontamination", stages.decontaminate),
    ("sentence_pieces", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
