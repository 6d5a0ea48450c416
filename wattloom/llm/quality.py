"""A k-nearest-neighbours document quality classifier over latent semantic analysis (LSA) embeddings."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattloom.llm.batches import (
    Kernel,
    list_array_to_matrix,
    matrix_to_list_array,
    sanitize_text,
    with_kernel_columns,
)
from wattloom.llm.samples import sample_with_texts
from wattloom.llm.words import NOT_BLANK, SHAPES, Words, mix64

WORD_TERMS = 512
SHAPE_TERMS = 508
REPEAT_TERMS = 4
N_TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS
BLOCK_ROWS = 256
# Votes are weighted by cosine similarity raised to this power, so a few close examples outweigh many distant ones.
SHARPNESS = 8


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: `projection` maps term vectors to the latent space; `examples` holds the labelled unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        *,
        max_examples: int = 8000,
        dimensions: int = 48,
        neighbours: int = 15,
        seed: int = 0,
    ) -> QualityModel:
        """Train on at most `max_examples` rows of `labels` (`doc_id` and a 0/1 label). Null labels are ignored.

        The latent space comes from a truncated singular value decomposition of the sample's TF-IDF matrix.
        """
        valid_labels = labels.select(
            "doc_id", col(label_column).cast("float").alias("label")
        ).dropna()
        sample = sample_with_texts(valid_labels, documents, max_examples, seed)
        features = with_kernel_columns(
            sample, sanitize_text("text"), "terms array<float>", lambda: _describe
        )
        table = (
            features.drop("text")
            .toArrow()
            .sort_by([("doc_id", "ascending"), ("label", "ascending")])
        )
        terms = list_array_to_matrix(table["terms"], N_TERMS)

        idf = (
            1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
        ).astype(np.float32)
        tfidf = _l2_normalise_rows(terms * idf)
        _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
        projection = (idf[:, None] * eigenvectors[:, -dimensions:]).astype(np.float32)
        return cls(
            projection,
            _l2_normalise_rows(terms @ projection),
            table["label"].to_numpy(),
            neighbours,
        )

    def score(self, documents: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add a `score` column: the mean label of the nearest examples, weighted by cosine similarity.

        Each full text is compared with every example, without a shuffle. Texts with no similar example, including null
        and empty ones, fall back to the mean of all labels. A model with no examples returns 0.5.
        """
        broadcast_params = documents.sparkSession.sparkContext.broadcast(asdict(self))

        def make_kernel() -> Kernel:
            return lambda texts: (QualityModel(**broadcast_params.value).vote(texts),)

        return with_kernel_columns(
            documents, sanitize_text(text_column), "score double", make_kernel
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score one batch of texts. All examples tied with the k-th nearest neighbour are included in the vote."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        embeddings = _l2_normalise_rows(compute_term_vectors(texts) @ self.projection)
        scores = np.full(len(texts), self.labels.mean(dtype=np.float64))
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(embeddings), BLOCK_ROWS):
            similarities = embeddings[start : start + BLOCK_ROWS] @ self.examples.T
            cutoffs = np.maximum(np.partition(similarities, -k, axis=1)[:, -k], 1e-6)
            row, neighbour = np.divmod(
                np.flatnonzero(similarities >= cutoffs[:, None]), len(self.labels)
            )
            weights = similarities[row, neighbour].astype(np.float64) ** SHARPNESS
            total_weight, positive_weight = (
                np.bincount(row, w, len(similarities))
                for w in (weights, weights * self.labels[neighbour])
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + BLOCK_ROWS],
                where=total_weight > 0,
            )
        return scores


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed terms in each text.

    Each word contributes a term for its spelling, one for the shape of its first and last two characters, and one for
    each of the previous `REPEAT_TERMS` words that it repeats. Spelling captures topic and language; shape and
    repetition distinguish prose from noise.
    """
    words = Words.of(texts, NOT_BLANK)
    hashes = words.hashes()
    char_shapes = words.translated(SHAPES)
    row_offsets = words.owners * N_TERMS
    word_shapes = (
        char_shapes[words.starts].astype(np.uint32) << 16
        | char_shapes[words.ends - 2].astype(np.uint32) << 8
    )
    word_shapes |= char_shapes[words.ends - 1]
    flat_indices = [
        row_offsets + _hash_to_bucket(hashes, WORD_TERMS),
        row_offsets + WORD_TERMS + _hash_to_bucket(mix64(word_shapes), SHAPE_TERMS),
    ]
    for lag in range(1, REPEAT_TERMS + 1):
        is_repeat = (hashes[lag:] == hashes[:-lag]) & (
            row_offsets[lag:] == row_offsets[:-lag]
        )
        flat_indices.append(row_offsets[lag:][is_repeat] + N_TERMS - lag)
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * N_TERMS
    ).reshape(-1, N_TERMS)
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None], dtype=np.float32)


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def _describe(texts: pa.Array) -> tuple:
    return (matrix_to_list_array(compute_term_vectors(texts)),)


def _l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
