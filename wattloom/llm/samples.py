"""Size-limited training samples and the holdout split for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, xxhash64

N_FOLDS = 5


def is_held_out(id_column: str = "doc_id") -> Column:
    """Flag one in five documents as holdout, using the CRC-32 of the id string so any tool can reproduce the split."""
    return crc32(col(id_column).cast("string").cast("binary")) % N_FOLDS == 0


def sample_with_texts(
    df: DataFrame, documents: DataFrame, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows of `df` by a seeded hash of `doc_id`, and join each to its document's `text`.

    Rows with a null id or no matching document are dropped. Duplicate rows and documents are deduplicated.
    """
    distinct_df = df.filter(col("doc_id").isNotNull()).distinct()
    sampled_df = distinct_df.orderBy(xxhash64(lit(seed), "doc_id"), *df.columns).limit(
        size
    )
    joined_df = documents.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    return joined_df.groupBy(*df.columns).agg(F.min("text").alias("text"))
