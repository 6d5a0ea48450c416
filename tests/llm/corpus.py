"""Small test corpora and reference text-processing helpers. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "x",
    "a\0b",
    "É é İ ΣΑΣ 😀 中文",
    "word " * 30_000,
    "y" * 100_000,
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def folded(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def find_words(text: str | None) -> list[re.Match]:
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text)))


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = [
        "ba",
        "ke",
        "lo",
        "mi",
        "nu",
        "ré",
        "sta",
        "tor",
        "un",
        "vi",
        "the",
        "añ",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(spark, texts, ids=None) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
