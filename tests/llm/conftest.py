import pandas as pd
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


@pytest.fixture
def splintered(spark):
    """Return a session with tiny Arrow batches and AQE coalescing disabled, so groups span batches and partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session
