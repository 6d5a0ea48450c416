"""Jaccard similarity self-join of documents on their word n-grams."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, when

from wattloom.llm.batches import (
    matrix_to_list_array,
    sanitize_text,
    with_kernel_columns,
)
from wattloom.llm.chosen_path import SKETCH_TOKENS, ChosenPathLSH, compute_minhashes
from wattloom.llm.components import connected_components
from wattloom.llm.exact_links import ExactJaccardLinker
from wattloom.llm.words import Words, mix64
from wattloom.operators.joins import broadcast_if_small
from wattloom.scratch import materialize


def cluster_by_jaccard(
    documents: DataFrame,
    lsh: ChosenPathLSH = ChosenPathLSH(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    sets_per_block: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Link documents with similar sets of `width`-word shingles and cluster them into connected components.

    Returns one row per input row: the integer id, `class_id` (the smallest id in its component) and `n_links` (the
    number of other rows whose similarity to it meets the threshold, including duplicates).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Shingles are compared by
    64-bit hash, and a text of fewer than `width` words is a single shingle. A row with no words or a null id has no
    links and forms its own cluster. Rows that share an id must have the same text, and count as duplicates. Empty
    input returns no rows.

    Texts with the same words are first deduplicated to one set. Chosen Path LSH then generates candidate groups,
    using as many runs as the target recall requires. Links are verified exactly within each group, in blocks of about
    `sets_per_block` sets, so there are no false positives and no link is counted twice.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("node"),
        sanitize_text(text_column).alias("text"),
    )
    rng = np.random.default_rng(seed)
    candidates = None
    miss_probability = 1.0
    n_runs = lsh.runs_needed(1.0)
    while n_runs:
        sketches = materialize(_compute_sketches(texts, width, n_runs, rng))
        unique_sets = materialize(_deduplicate_sets(sketches))
        new_candidates, depth = lsh.search(unique_sets)
        candidates = (
            new_candidates
            if candidates is None
            else candidates.unionByName(new_candidates)
        )
        miss_probability *= lsh.miss_chance(depth) ** n_runs
        n_runs = lsh.runs_needed(miss_probability, depth)

    groups = connected_components(materialize(candidates.distinct()))
    members = groups.unionByName(
        groups.select(col("root").alias("node"), "root").distinct()
    )
    members = materialize(
        members.join(unique_sets.select("node", "size", "copies").hint("merge"), "node")
    )
    links = materialize(
        ExactJaccardLinker(texts, width, lsh.threshold, sets_per_block).within(members)
    )
    clusters = connected_components(links.select("node", "other"))
    degrees = materialize(links.groupBy("node").agg(F.sum("n_links").alias("n_links")))

    joined = unique_sets.join(broadcast_if_small(degrees), "node", "left").join(
        broadcast_if_small(clusters), "node", "left"
    )
    assignments = joined.select(
        "words",
        coalesce("root", "node").alias("class_id"),
        (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
    )
    return sketches.join(
        broadcast_if_small(materialize(assignments.filter("n_links > 0"))),
        "words",
        "left",
    ).select(
        col("node").alias(id_column),
        coalesce("class_id", "node").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _compute_sketches(
    texts: DataFrame, width: int, n_runs: int, rng: np.random.Generator
) -> DataFrame:
    """Replace each text with a digest of its `words`, its shingle count and its MinHash sketch.

    `words` is null for rows with a null id or no words. The `roots` that seed each LSH run are 64-bit hashes, to avoid
    collisions between unrelated sets regardless of corpus size.
    """
    root_multipliers = rng.integers(1 << 64, size=n_runs, dtype=np.uint64) | 1
    sketch_multipliers = rng.integers(1 << 32, size=SKETCH_TOKENS, dtype=np.uint32) | 1

    def sketch_batch(batch: pa.Array) -> tuple:
        shingles, offsets = Words.folded(batch).shingles(width)
        return (
            [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            np.diff(offsets),
            matrix_to_list_array(
                compute_minhashes(shingles, offsets, root_multipliers).view(np.int64)
            ),
            matrix_to_list_array(
                mix64(compute_minhashes(shingles, offsets, sketch_multipliers)).astype(
                    np.int16
                )
            ),
        )

    schema = "words binary, size long, roots array<long>, sketch array<short>"
    sketches = with_kernel_columns(
        texts, col("text"), schema, lambda: sketch_batch
    ).drop("text")
    return sketches.withColumn(
        "words", when(col("node").isNotNull() & (col("size") > 0), col("words"))
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    first_values = [first(name).alias(name) for name in ("size", "roots", "sketch")]
    valid_sketches = sketches.filter(col("words").isNotNull())
    return valid_sketches.groupBy("words").agg(
        F.min("node").alias("node"), count("*").alias("copies"), *first_values
    )
