"""Exact Jaccard verification of candidate groups. Computes link counts and connectivity without emitting every pair."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, expr, lit, min_by, xxhash64

from wattloom.llm.batches import (
    map_batches,
    find_run_starts,
    iter_slices,
    align_batches_to_groups,
)
from wattloom.llm.words import Words
from wattloom.operators.joins import broadcast_if_small
from wattloom.scratch import materialize

BLOCK_SHINGLES = 600_000
MATRIX_CELLS = 1 << 22
CONSENSUS_SAMPLES = 5
MEMBER, SAMPLE = 0, 1


@dataclass(frozen=True)
class ExactJaccardLinker:
    """Compares the `width`-word shingles of `texts` (`node`, `text`). A task holds two blocks of ~`block_sets` sets."""

    texts: DataFrame
    width: int
    threshold: float
    block_sets: int

    def within(self, members: DataFrame) -> DataFrame:
        """Link similar sets within each group of a materialized table (group key `root`, `node`, `size`, `copies`).

        Returns rows (`node`, `other`, `n_links`). Summing `n_links` per node gives the number of documents linked to
        it, and the pairs form the same connected components as the full edge list.

        In a multi-block group, the sets within half the maximum distance of the consensus set form a core. Jaccard
        distance is a metric, so all core sets are linked to each other and need no comparison, whatever the core size.
        Only non-core sets are compared, with each other and with the core.
        """
        members = materialize(self._with_core(members))
        core = members.filter("in_core")
        totals = materialize(
            core.groupBy("root").agg(
                F.min("node").alias("other"), F.sum("copies").alias("total")
            )
        )
        core_edges = core.join(broadcast_if_small(totals), "root").selectExpr(
            "node", "other", "total - copies AS n_links"
        )
        compare = partial(_compare_tiles, width=self.width, threshold=self.threshold)
        return map_batches(
            self._tiles(members), compare, "node long, other long, n_links long"
        ).unionByName(core_edges)

    def _with_core(self, members: DataFrame) -> DataFrame:
        """Add `in_core`. A large group's samples are replicated to every block so all compute the same consensus."""
        sample_exprs = (
            min_by("node", xxhash64("node", lit(seed)))
            for seed in range(CONSENSUS_SAMPLES)
        )
        samples = array_distinct(array(*sample_exprs)).alias("samples")
        groups = members.groupBy("root").agg(
            expr(f"{self._blocks_for('true')} AS n_blocks"), samples
        )
        large_groups = materialize(groups.filter("n_blocks > 1"))
        if not large_groups.count():
            return members.withColumn("in_core", lit(False))
        assigned = members.join(broadcast_if_small(large_groups), "root")
        assigned = assigned.selectExpr(
            "node",
            "xxhash64(root, pmod(xxhash64(node), n_blocks)) AS tile",
            f"{MEMBER} AS side",
        )
        sampled = large_groups.selectExpr(
            "*", "explode(sequence(0L, n_blocks - 1)) AS block"
        )
        sampled = sampled.selectExpr(
            "explode(samples) AS node",
            "xxhash64(root, block) AS tile",
            f"{SAMPLE} AS side",
        )
        filter_core = partial(
            _filter_near_consensus,
            width=self.width,
            similarity=(1 + self.threshold) / 2 + 1e-9,
        )
        core = materialize(
            map_batches(
                _partition_by_tile(self._with_texts(assigned.union(sampled))),
                filter_core,
                "node long",
            )
        )
        core_flags = broadcast_if_small(core).withColumn("in_core", lit(True))
        return members.join(core_flags, "node", "left").fillna({"in_core": False})

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition each group into non-core and core blocks, and pair every non-core block with every block."""
        block_counts = members.groupBy("root").agg(
            expr(f"{self._blocks_for('NOT in_core')} AS n_outer"),
            expr(f"{self._blocks_for('in_core')} AS n_core"),
        )
        assigned = members.join(
            broadcast_if_small(materialize(block_counts.filter("n_outer > 0"))), "root"
        ).selectExpr(
            "root",
            "node",
            "copies",
            "IF(in_core, n_outer + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_outer)) AS block",
            "IF(in_core, n_outer, n_outer + n_core) AS n_facing",
        )
        replicated = self._with_texts(assigned).selectExpr(
            "*", "explode(sequence(0L, n_facing - 1)) AS facing"
        )
        tile_expr = (
            "xxhash64(root, least(block, facing), greatest(block, facing)) AS tile"
        )
        return _partition_by_tile(
            replicated.selectExpr(
                tile_expr, "int(sign(block - facing)) AS side", "node", "copies", "text"
            )
        )

    def _blocks_for(self, condition: str) -> str:
        """Build a SQL aggregate for the number of blocks needed by sets matching `condition`, by count and size."""
        n_sets = f"count_if({condition})"
        n_shingles = f"sum(IF({condition}, size, 0))"
        return f"ceil(greatest({n_sets} / {self.block_sets}, least({n_shingles} / {BLOCK_SHINGLES}, {n_sets})))"

    def _with_texts(self, nodes: DataFrame) -> DataFrame:
        return self.texts.join(broadcast_if_small(materialize(nodes)), "node")


def _partition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition and sort by tile, dropping duplicate document rows before the shuffle."""
    return df.distinct().repartition("tile").sortWithinPartitions("tile", "node")


def _filter_near_consensus(
    batches: Iterator[pa.RecordBatch], width: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield members with at least `similarity` to the consensus: the shingles found in most of their tile's samples."""
    for rows, offsets in align_batches_to_groups(batches, "tile"):
        sides, shingle_sets, is_near = (
            rows["side"].to_numpy(),
            _iter_shingle_sets(rows["text"], width),
            [],
        )
        for start, end in zip(offsets, offsets[1:]):
            sets = [next(shingle_sets) for _ in range(start, end)]
            samples = [sets[row] for row in np.flatnonzero(sides[start:end] == SAMPLE)]
            shingles, counts = np.unique(np.concatenate(samples), return_counts=True)
            consensus = shingles[2 * counts > len(samples)]
            for shingle_set in sets:
                n_common = len(
                    np.intersect1d(shingle_set, consensus, assume_unique=True)
                )
                is_near.append(
                    n_common / (len(shingle_set) + len(consensus) - n_common)
                    >= similarity
                )
        yield rows.select(["node"]).filter(np.array(is_near) & (sides == MEMBER))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each set with links in a tile, yield its linked document count and its component's smallest node there."""
    for rows, offsets in align_batches_to_groups(batches, "tile"):
        nodes, copies, sides = (
            rows[name].to_numpy() for name in ("node", "copies", "side")
        )
        shingle_sets = _iter_shingle_sets(rows["text"], width)
        roots = nodes.copy()
        n_links = np.zeros(len(nodes), np.int64)
        for start, end in zip(offsets, offsets[1:]):
            left = np.flatnonzero(sides[start:end] <= 0)
            right = np.flatnonzero(sides[start:end] >= 0)
            adjacency = np.zeros((end - start, end - start), bool)
            sets = [next(shingle_sets) for _ in range(start, end)]
            adjacency[np.ix_(left, right)] = (
                _compute_jaccard_similarities(sets, left, right) >= threshold
            )
            adjacency |= adjacency.T
            np.fill_diagonal(adjacency, False)
            n_links[start:end] = adjacency @ copies[start:end]
            roots[start:end] = nodes[start + _find_component_roots(adjacency)]
        yield pa.record_batch(
            {"node": nodes, "other": roots, "n_links": n_links}
        ).filter(n_links > 0)


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for chunk in iter_slices(texts):
        shingles, offsets = Words.folded(chunk).shingles(width)
        for start, end in zip(offsets, offsets[1:]):
            sorted_shingles = np.sort(shingles[start:end])
            yield sorted_shingles[find_run_starts(sorted_shingles)]


def _compute_jaccard_similarities(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities using incidence matrix products over shingles that occur more than once."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    set_idx = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1

    n_common = np.zeros((len(left), len(right)))
    n_columns = columns.max(initial=-1) + 1
    step = max(1, MATRIX_CELLS // len(sets))
    for start in range(0, n_columns, step):
        entries = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sets), min(step, n_columns - start)), np.float32)
        incidence[set_idx[entries], columns[entries] - start] = 1
        n_common += incidence[left] @ incidence[right].T
    return n_common / (sizes[left, None] + sizes[right] - n_common)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix, return the smallest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for row in range(len(adjacency)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
