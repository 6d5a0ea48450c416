"""Locate and read the vocabulary files of public tokenizers."""

import os
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return f"{directory.rstrip('/')}/{name}"


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a file from the submitting machine or any URI that Spark supports. Executors don't need a local copy."""
    if urlparse(path).scheme:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    return Path(path).read_bytes()
