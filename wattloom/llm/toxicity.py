"""A positive-unlabelled (PU) toxicity classifier, trained on confirmed toxic documents and unlabelled text."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wattloom.llm.batches import (
    Kernel,
    build_list_array,
    map_batches,
    find_run_starts,
    iter_slices,
    sanitize_text,
    with_kernel_columns,
)
from wattloom.llm.positive_unlabelled import fit_non_negative_pu, sigmoid
from wattloom.llm.samples import sample_with_texts
from wattloom.llm.words import Words
from wattloom.scratch import materialize

SLOT_BITS = 22
STEM_BYTES = (4, 5, 6, 7)
# Length normalization has little effect on texts with fewer words than this.
SMOOTHING_WORDS = 200
TYPICAL_WORDS = 300
# Term selection thresholds: minimum count and fraction of confirmed documents with the term, and minimum z-score.
MIN_DOCUMENTS = 3
MIN_SHARE = 0.005
MIN_EVIDENCE = 3.0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over text length and the log counts of `terms`, which are hashed words and word prefixes.

    Term weights are non-negative, so benign words cannot offset abuse. `length_weight` learns how much extra evidence
    a long text needs; dividing by the length would hide a few insults in a long page.
    """

    terms: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        confirmed_df: DataFrame,
        prior: float,
        *,
        max_confirmed: int = 4000,
        bag_size: int = 16000,
        max_terms: int = 512,
        seed: int = 0,
    ) -> ToxicityModel:
        """Train on the toxic `doc_id`s in `confirmed_df` and on `documents`, of which the fraction `prior` is toxic.

        Training uses up to `max_confirmed` toxic documents as positives and the whole corpus as unlabelled data. Term
        counts from both are used to select the `max_terms` most discriminative terms. The corpus is then hashed into
        bags of about `bag_size` documents, a task fits one classifier per bag, and the coefficients are averaged. If
        there are no confirmed documents or no discriminative terms, every text gets the prior as its score.
        """
        if not 0 <= prior <= 1:
            raise ValueError("The prior is a share, from 0 to 1.")
        corpus_df = documents.select("doc_id", sanitize_text("text").alias("text"))
        toxic_df = materialize(
            sample_with_texts(
                confirmed_df.select("doc_id"), corpus_df, max_confirmed, seed
            )
        )
        n_documents = corpus_df.count()
        terms = _select_discriminative_terms(
            toxic_df, corpus_df, n_documents, max_terms
        )
        if not len(terms):
            clipped_prior = np.clip(prior, 1e-6, 1 - 1e-6)
            return cls(
                terms,
                np.zeros(0),
                0.0,
                float(np.log(clipped_prior / (1 - clipped_prior))),
            )

        positives = documents.sparkSession.sparkContext.broadcast(
            _extract_term_features(toxic_df, terms).toArrow()
        )

        def fit_bag(bag: pa.Table) -> pa.Table:
            positive = _to_dense_matrix(positives.value, len(terms))
            unlabelled = _to_dense_matrix(bag, len(terms))
            coefficients = np.append(
                *fit_non_negative_pu(positive, unlabelled, prior, n_signs=len(terms))
            )
            return pa.table(
                {"index": np.arange(len(coefficients)), "value": coefficients}
            )

        bag_id = pmod(
            xxhash64(lit(seed), "doc_id", "counts"), math.ceil(n_documents / bag_size)
        )
        bags = (
            _extract_term_features(corpus_df, terms)
            .withColumn("bag", bag_id)
            .groupBy("bag")
        )
        means_df = (
            bags.applyInArrow(fit_bag, "index long, value double")
            .groupBy("index")
            .avg("value")
        )
        *weights, length_weight, bias = (mean for _, mean in sorted(means_df.collect()))
        return cls(terms, np.array(weights), length_weight, bias)

    def score(self, documents: DataFrame, *, text: str = "text") -> DataFrame:
        """Add a `score` from 0 to 1 for the full text, without a shuffle. Null and empty texts use only the bias."""
        terms = self.terms
        weights = self.weights
        length_weight = self.length_weight
        bias = self.bias

        def make_kernel() -> Kernel:
            column_of = _map_slots_to_columns(terms)

            def score(texts: pa.Array) -> tuple:
                row_indices, columns, counts, n_words = _count_terms(texts, column_of)
                term_scores = np.bincount(
                    row_indices, np.log1p(counts) * weights[columns], len(texts)
                )
                return (
                    sigmoid(
                        term_scores
                        + length_weight * _compute_length_feature(n_words)
                        + bias
                    ),
                )

            return score

        return with_kernel_columns(
            documents, sanitize_text(text), "score double", make_kernel
        )


def _iter_term_slots(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hash slots for whole words, then for word prefixes, which match inflected forms."""
    row_indices, lengths = words.owners, words.lengths
    yield row_indices, (words.hashes() >> 64 - SLOT_BITS).view(np.int64)
    prefixes = words.packed(words.starts, 8)
    for size in STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= size)
        row_indices = row_indices[long_enough]
        lengths = lengths[long_enough]
        prefixes = prefixes[long_enough]
        yield row_indices, (
            (prefixes & np.uint64((1 << 8 * size) - 1)) * _HASH_MULTIPLIER
            >> 64 - SLOT_BITS
        ).view(np.int64)


def _select_discriminative_terms(
    toxic_df: DataFrame, corpus_df: DataFrame, n_documents: int, max_terms: int
) -> np.ndarray:
    """Return the sorted hash slots overrepresented in toxic documents relative to the corpus, by two-sample z-score."""
    n_toxic = toxic_df.count()
    slots = _find_frequent_slots(
        toxic_df, at_least=max(MIN_DOCUMENTS, MIN_SHARE * n_toxic)
    )
    if not len(slots):
        return slots
    toxic_sums = _sum_term_strengths(toxic_df, slots)
    corpus_sums = _sum_term_strengths(corpus_df, slots)
    mean, mean_square = (toxic_sums + corpus_sums) / (n_toxic + n_documents + 1)
    mean_diff = toxic_sums[0] / n_toxic - corpus_sums[0] / n_documents
    z_scores = mean_diff / np.sqrt(
        (mean_square - mean**2) * (1 / n_toxic + 1 / n_documents)
    )
    top_indices = np.argsort(-z_scores.round(9), kind="stable")[:max_terms]
    return np.sort(slots[top_indices[z_scores[top_indices] >= MIN_EVIDENCE]])


def _find_frequent_slots(df: DataFrame, at_least: float) -> np.ndarray:
    """Return the sorted slots of the fixed-size hash space whose document frequency is `at_least` or more."""

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int32)
        for texts in (
            texts for batch in batches for texts in iter_slices(batch["text"])
        ):
            pairs = np.concatenate(
                [
                    row << SLOT_BITS | slot
                    for row, slot in _iter_term_slots(Words.folded(texts))
                ]
            )
            pairs.sort()
            np.add.at(
                counts, pairs[find_run_starts(pairs)] & len(counts) - 1, np.int32(1)
            )
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "n": counts[slots]})

    totals_df = (
        map_batches(df.select("text"), count_slots, "slot long, n int")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
    )
    return np.sort(
        totals_df.filter(col("n") >= at_least)
        .select("slot")
        .toArrow()["slot"]
        .to_numpy()
    )


def _sum_term_strengths(df: DataFrame, slots: np.ndarray) -> np.ndarray:
    """Return each slot's sum of strengths (first row) and sum of squared strengths (second row) over all texts.

    Strength is the log of the term count normalized by the square root of the text length. Without normalization,
    rare words that occur by chance in a long text would look as informative as a stem repeated in a short one.
    """
    broadcast_slots = df.sparkSession.sparkContext.broadcast(slots)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_of, (total, total_sq) = _map_slots_to_columns(
            broadcast_slots.value
        ), np.zeros((2, len(broadcast_slots.value)))
        for texts in (
            texts for batch in batches for texts in iter_slices(batch["text"])
        ):
            row_indices, columns, counts, n_words = _count_terms(texts, column_of)
            strengths = np.log1p(
                counts / np.sqrt(1 + n_words / SMOOTHING_WORDS)[row_indices]
            )
            np.add.at(total, columns, strengths)
            np.add.at(total_sq, columns, strengths * strengths)
        nonzero = np.flatnonzero(total)
        yield pa.record_batch(
            {"column": nonzero, "total": total[nonzero], "square": total_sq[nonzero]}
        )

    partials_df = map_batches(
        df.select("text"), sum_partition, "column long, total double, square double"
    )
    nonzero, *totals = (
        column.to_numpy()
        for column in partials_df.groupBy("column").sum("total", "square").toArrow()
    )
    sums = np.zeros((2, len(slots)))
    sums[:, nonzero] = totals
    return sums


def _map_slots_to_columns(terms: np.ndarray) -> np.ndarray:
    """Build a lookup table from each hash slot to its one-based index in `terms`, or 0 if absent."""
    column_of = np.zeros(1 << SLOT_BITS, np.min_scalar_type(len(terms)))
    column_of[terms] = np.arange(1, len(terms) + 1)
    return column_of


def _count_terms(
    texts: pa.Array, column_of: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term counts as row, column and count arrays, plus the word count of each text."""
    words, packed_indices = Words.folded(texts), []
    for row_indices, slots in _iter_term_slots(words):
        columns = column_of[slots]
        matches = np.flatnonzero(columns)
        packed_indices.append(
            (row_indices[matches] << SLOT_BITS) + columns[matches] - 1
        )
    packed_indices, counts = np.unique(
        np.concatenate(packed_indices), return_counts=True
    )
    return (
        packed_indices >> SLOT_BITS,
        packed_indices & (1 << SLOT_BITS) - 1,
        counts,
        words.counts,
    )


def _compute_length_feature(n_words: np.ndarray) -> np.ndarray:
    """Return 0 for an empty text and 1 for a typical one. Values stay below 2, so padding cannot outweigh the terms."""
    return 2 * n_words / (n_words + TYPICAL_WORDS)


def _extract_term_features(df: DataFrame, terms: np.ndarray) -> DataFrame:
    """Replace `text` with `n_words` and a sparse term count vector stored as `columns` and `counts`."""

    def featurize(texts: pa.Array, column_of: np.ndarray) -> tuple:
        row_indices, columns, counts, n_words = _count_terms(texts, column_of)
        return (
            build_list_array(columns, row_indices, len(texts)),
            build_list_array(counts, row_indices, len(texts)),
            n_words,
        )

    def make_kernel() -> Kernel:
        return partial(featurize, column_of=_map_slots_to_columns(terms))

    schema = "columns array<int>, counts array<int>, n_words long"
    return with_kernel_columns(df, col("text"), schema, make_kernel).drop("text")


def _to_dense_matrix(features: pa.Table, n_terms: int) -> np.ndarray:
    """Build a matrix of log counts followed by the length feature, sorted by `doc_id` for a deterministic row order."""
    sorted_features = features.sort_by("doc_id").combine_chunks()
    columns, counts = (
        pc.list_flatten(sorted_features[name]).to_numpy()
        for name in ("columns", "counts")
    )
    matrix = np.zeros((len(sorted_features), n_terms + 1), np.float32)
    matrix[pc.list_parent_indices(sorted_features["columns"]).to_numpy(), columns] = (
        np.log1p(counts)
    )
    matrix[:, n_terms] = _compute_length_feature(sorted_features["n_words"].to_numpy())
    return matrix
