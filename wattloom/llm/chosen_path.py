"""Candidate generation for a set similarity join using Chosen Path LSH (Christiani, Pagh and Sivertsen, 2018).

Each run buckets sets by a sampled token. Oversized buckets are split recursively on an average of 1 / threshold more
sampled tokens, so a similar pair is expected to collide on one path. Small buckets are compared by brute force.
Sets are represented by MinHash sketches, and tokens are sampled from the sketch entries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, count
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from wattloom.llm.batches import (
    map_batches,
    list_array_to_matrix,
    align_batches_to_groups,
)
from wattloom.operators.joins import broadcast_if_small
from wattloom.scratch import materialize

SKETCH_TOKENS = 128
PLANNED_DEPTH = 8
DENSITY_SAMPLES = 7


@dataclass(frozen=True)
class ChosenPathLSH:
    """Finds each pair with a Jaccard similarity of at least `threshold` with probability `recall` or more."""

    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 2000

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_size >= 2
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], the recall in (0, 1), and a bucket must hold a pair."
            )

    @property
    def min_agreement(self) -> int:
        """Minimum matching sketch tokens for a candidate pair. Uses up to 10% of the false negative budget."""
        n, p = SKETCH_TOKENS, self.threshold
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(k for k, prob in enumerate(cdf) if prob > (1 - self.recall) / 10)

    def miss_chance(self, depth: int) -> float:
        """Return the probability that one run misses a pair at the threshold after `depth` levels of bucket splits."""
        n_splits, extra_prob = divmod(1 / self.threshold, 1)
        miss_prob = 1 - self.threshold
        for _ in range(depth):
            miss_prob = 1 - self.threshold * (
                1 - miss_prob**n_splits * (1 - extra_prob + extra_prob * miss_prob)
            )
        return miss_prob

    def runs_needed(self, miss_prob: float, depth: int = PLANNED_DEPTH) -> int:
        """Return how many more runs at `depth` reach the target recall, given the miss probability so far."""
        max_miss_prob = (1 - self.recall) * 0.9
        run_miss_prob = self.miss_chance(depth)
        if miss_prob <= max_miss_prob:
            return 0
        return (
            ceil(log(max_miss_prob / miss_prob, run_miss_prob)) if run_miss_prob else 1
        )

    def search(self, sets: DataFrame) -> tuple[DataFrame, int]:
        """Execute one run per entry of `roots`, in parallel, over a materialized table of (`node`, `roots`, `sketch`).

        Returns edges (`node`, `other`) that connect every candidate pair, and the maximum depth reached.
        The edges of a bucket form star graphs, so each bucket has fewer edges than sets.
        """
        sketches = sets.select("node", "sketch")
        members = sets.select("node", "sketch", posexplode("roots"))
        members = members.select(xxhash64("pos", "col").alias("path"), "node", "sketch")
        small, edges = [], []
        for depth in count():
            large = materialize(
                members.groupBy("path")
                .count()
                .filter(col("count") > self.bucket_size)
                .drop("count")
            )
            if not large.count():
                small.append(members.drop("sketch"))
                break
            large = broadcast_if_small(large)
            small.append(members.drop("sketch").join(large, "path", "left_anti"))
            pivot_edges, remaining = self._take_out_dense_cores(
                materialize(members.join(large, "path", "left_semi"))
            )
            edges.append(pivot_edges)
            members = remaining.select(
                explode(self._child_paths()).alias("path"), "node", "sketch"
            )
        edges.append(self._brute_force(reduce(DataFrame.unionByName, small), sketches))
        return reduce(DataFrame.unionByName, edges), depth

    def _child_paths(self) -> Column:
        """Compute a set's child bucket keys by hashing its tokens at sketch positions derived from the current path."""
        n_splits, extra_prob = divmod(1 / self.threshold, 1)

        def hash_child_path(index: int) -> Column:
            position = pmod(xxhash64("path", lit(index)), SKETCH_TOKENS).cast("int")
            return xxhash64("path", lit(index), col("sketch")[position])

        has_extra = pmod(xxhash64("path"), 1 << 20) < extra_prob * (1 << 20)
        return F.slice(
            array(*map(hash_child_path, range(int(n_splits) + 1))),
            1,
            has_extra.cast("int") + int(n_splits),
        )

    def _take_out_dense_cores(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Remove dense clusters of near-duplicates from the recursion, since further splits would not separate them.

        If most sampled members of a bucket are candidates of its pivot, all the pivot's candidates are removed. By the
        triangle inequality, their own candidates lie within twice that distance, and these are linked to the pivot.
        """

        def sample_member(seed: int) -> Column:
            return min_by(struct("node", "sketch"), xxhash64("path", "node", lit(seed)))

        samples = array(
            *(sample_member(seed)["sketch"] for seed in range(1, DENSITY_SAMPLES + 1))
        )
        pivots = members.groupBy("path").agg(
            sample_member(0).alias("pivot"), samples.alias("samples")
        )
        n_similar = size(
            F.filter(
                "samples",
                lambda sketch: _count_sketch_matches(sketch, "pivot.sketch")
                >= self.min_agreement,
            )
        )
        dense_buckets = materialize(
            pivots.filter(2 * n_similar > DENSITY_SAMPLES).drop("samples")
        )
        with_pivot = members.join(broadcast_if_small(dense_buckets), "path", "left")
        agreement = _count_sketch_matches("sketch", "pivot.sketch")
        near_pivot = with_pivot.filter(
            agreement >= 2 * self.min_agreement - SKETCH_TOKENS
        )
        remaining = with_pivot.filter(
            coalesce(agreement < self.min_agreement, lit(True))
        )
        return near_pivot.select("node", col("pivot.node").alias("other")), remaining

    def _brute_force(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Compare sketches pairwise within each small bucket, deduplicating identical buckets across runs first."""
        buckets = members.groupBy("path").agg(
            sort_array(collect_list("node")).alias("nodes")
        )
        distinct = (
            buckets.filter(size("nodes") > 1)
            .groupBy("nodes")
            .agg(F.min("path").alias("path"))
        )
        with_sketches = distinct.select("path", explode("nodes").alias("node")).join(
            sketches.hint("merge"), "node"
        )
        link_candidates = partial(
            _link_bucket_candidates, min_agreement=self.min_agreement
        )
        partitioned = with_sketches.repartition("path").sortWithinPartitions(
            "path", "node"
        )
        return map_batches(partitioned, link_candidates, "node long, other long")


def compute_minhashes(
    tokens: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute one MinHash per odd multiplier for each set of hashed tokens. Empty sets get zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    tokens = tokens.astype(multipliers.dtype)
    minhashes = np.zeros((len(offsets) - 1, len(multipliers)), tokens.dtype)
    permuted = np.empty_like(tokens)
    for i, multiplier in enumerate(multipliers):
        minhashes[non_empty, i] = np.minimum.reduceat(
            np.multiply(tokens, multiplier, out=permuted), offsets[non_empty]
        )
    return minhashes


def _count_sketch_matches(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: (a == b).cast("int")),
        lit(0),
        lambda acc, x: acc + x,
    )


def _link_bucket_candidates(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Link each set to the first set of its connected component in the bucket's candidate graph.

    Every pair in a bucket is compared unless it is already connected.
    """
    for rows, offsets in align_batches_to_groups(batches, "path"):
        nodes = rows["node"].to_numpy()
        sketches = list_array_to_matrix(rows["sketch"], SKETCH_TOKENS)
        roots = np.arange(len(nodes))
        for start, end in zip(offsets, offsets[1:]):
            unvisited, frontier = np.arange(start, end), []
            while len(unvisited) + len(frontier) > 1 and len(unvisited):
                if not frontier:
                    frontier = [unvisited[0]]
                    unvisited = unvisited[1:]
                row = frontier.pop()
                matches = (sketches[unvisited] == sketches[row]).view(np.uint8)
                is_candidate = matches.sum(axis=1, dtype=np.uint8) >= min_agreement
                roots[unvisited[is_candidate]] = roots[row]
                frontier.extend(unvisited[is_candidate])
                unvisited = unvisited[~is_candidate]
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )
