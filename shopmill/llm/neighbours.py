"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, then every vector is assigned to a leaf. A query traverses
the tree in best-bin-first order and is scored against the vectors in the leaves it probes. The
probe count is calibrated by running exact search on a sample of queries and probing more leaves
until the target recall is reached.

Vectors are sorted by leaf and split into equal-sized blocks, so small leaves share a block and a
large leaf spans several. Each query is sent once to every block it probes. A block with many
queries is replicated across several tiles, each of which handles a subset of those queries.

Rows with a null id are dropped, as are vectors that are null, empty, all zero, contain a null or
non-finite component, or differ from the most common dimension. Rows are deduplicated by id, keeping
the smallest vector. Other columns are ignored, and an empty input produces an empty result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from shopmill.llm.arrays import (
    to_list_array,
    iter_groups,
    lengths_to_offsets,
    concat_ranges,
    run_boundaries,
    align_batches_to_groups,
)
from shopmill.llm.kmeans_tree import KMeansTree
from shopmill.llm.tables import checkpoint_step, get_shuffle_partitions
from shopmill.operators.ordering import with_row_numbers
from shopmill.session import create_literal_df

log = logging.getLogger(__name__)

BLOCK_ROWS = 2048

_TOP_K_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

# Batch size limits that bound per-task memory usage.
_QUERIES_PER_BATCH = 256
_ELEMENTS_PER_BATCH = 1 << 20
_CANDIDATES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query and the recall measured against brute force."""

    visits: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    **index_options,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query at the target recall.

    Both inputs have ``vec_id, embedding``, and the result has ``query_id, rank, vec_id, score``.
    Extra keyword arguments are passed to ``NeighbourIndex.build``.
    """
    index = NeighbourIndex.build(vectors, **index_options)
    if index is None:
        return create_literal_df(vectors.sparkSession, [], _RESULT_SCHEMA)
    queries = index.prepare(queries)
    return index.search(queries, k, index.calibrate(queries, k, recall).visits)


@dataclass(frozen=True, eq=False)
class NeighbourIndex:
    """A k-means tree, its leaf ``sizes``, and the valid ``vectors`` with their leaf and block."""

    tree: KMeansTree
    sizes: np.ndarray
    vectors: DataFrame
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching: int = 16,
        leaf_size: int = 96,
        sample_numbers: int = 1 << 22,
        seed: int = 0,
        block_rows: int = BLOCK_ROWS,
    ) -> NeighbourIndex | None:
        """Build an index over all valid vectors, or return ``None`` if there are none.

        The tree is fitted on a sample of about ``sample_numbers`` vector components in total, with
        at most ``leaf_size`` sampled vectors per leaf. This also bounds the size of the tree.
        Each task holds ``block_rows`` vectors and roughly as many queries at a time.
        """
        dim_counts_df = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        most_common = dim_counts_df.orderBy(desc("count"), "length").first()
        if most_common is None:
            return None
        valid_df = _deduplicate_vectors(vectors, most_common["length"])
        _, sample = _sample_vectors(
            valid_df, max(sample_numbers // most_common["length"], 1), seed
        )
        tree = KMeansTree.fit(sample, branching, leaf_size, seed)
        assigned_df = checkpoint_step(valid_df.withColumn("leaf", _assign_leaf(tree)))
        sizes = np.zeros(len(tree.centres), np.int64)
        for leaf, size in assigned_df.groupBy("leaf").count().collect():
            sizes[leaf] = size
        numbered_df = with_row_numbers(
            assigned_df, ["leaf", "vec_id"], "place", start=0
        )
        block = floor(col("place") / block_rows)
        return cls(
            tree,
            sizes,
            numbered_df.withColumn("block", block).drop("place"),
            block_rows,
        )

    def prepare(self, queries: DataFrame) -> DataFrame:
        """Filter and deduplicate queries for use with ``calibrate`` and ``search``."""
        return _deduplicate_vectors(queries, self.tree.centres.shape[1])

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 256
    ) -> Calibration:
        """Probe more leaves until sample recall minus two standard errors reaches ``recall``."""
        tree = self.tree
        ids, sample = _sample_vectors(queries, sample_queries, seed=1)
        if not len(ids):
            return Calibration(tree.leaf_count, 1.0)
        ground_truth_df = _merge_top_k(
            self.vectors.mapInArrow(
                partial(_brute_force_search, ids, sample, k), _TOP_K_SCHEMA
            ),
            k,
        )
        # Safe to broadcast: the ground truth has only k rows per sampled query.
        neighbour_leaves = (
            self.vectors.join(broadcast(ground_truth_df), "vec_id")
            .select("query_id", "leaf")
            .toArrow()
        )
        if not len(neighbour_leaves):
            return Calibration(tree.leaf_count, 1.0)
        probe_ranks = np.zeros((len(ids), len(tree.centres)), np.int32)
        for row, query in zip(probe_ranks, sample, strict=True):
            row[list(tree.best_leaves(query))] = np.arange(tree.leaf_count)
        query_idx = ids.searchsorted(neighbour_leaves["query_id"].to_numpy())
        neighbour_probe_ranks = probe_ranks[
            query_idx, neighbour_leaves["leaf"].to_numpy()
        ]
        query_idx = np.unique(query_idx, return_inverse=True)[1]
        visits = 1
        while True:
            recalls = np.bincount(
                query_idx, neighbour_probe_ranks < visits
            ) / np.bincount(query_idx)
            recall_lower_bound = recalls.mean() - 2 * recalls.std() / math.sqrt(
                len(recalls)
            )
            if recall_lower_bound >= recall or visits == tree.leaf_count:
                break
            visits = min(math.ceil(visits * 1.05), tree.leaf_count)
        log.info(
            "recall %.3f with %d of %d leaves", recalls.mean(), visits, tree.leaf_count
        )
        return Calibration(visits, float(recalls.mean()))

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return the top ``k`` neighbours of each query, probing ``visits`` leaves.

        More leaves are probed if those contain too few vectors. A query never matches its own id.
        Scores are exact, in double precision. Ties are broken by smaller id, and ranks start at 1.
        """
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        queries = queries.repartition(
            min(queries.count() // _QUERIES_PER_BATCH + 1, num_partitions)
        )
        route = partial(
            _route_queries, self.tree, self.sizes, self.block_rows, visits, k
        )
        schema = f"{queries.schema.toDDL()}, block bigint, visited array<int>"
        routed_df = checkpoint_step(queries.mapInArrow(route, schema))
        tiles_df = _assign_tiles(self.vectors, routed_df, self.block_rows)
        # Tiles are small but compute-heavy, so set the partition count to prevent AQE coalescing.
        partitioned_df = tiles_df.repartition(
            num_partitions, "tile"
        ).sortWithinPartitions("tile")
        return _merge_top_k(
            partitioned_df.mapInArrow(partial(_search_probed_leaves, k), _TOP_K_SCHEMA),
            k,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists(embedding, lambda x: x != 0)
    return vectors.filter(is_valid).select(col("vec_id").cast("bigint"), embedding)


def _deduplicate_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors).filter(F.size("embedding") == dim)
    return checkpoint_step(
        valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(
    vectors: DataFrame, sample_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ids and vectors for the lowest-hash rows, independent of partitioning."""
    hash_bucket = pmod(xxhash64(lit(seed), "vec_id"), lit(max(vectors.count(), 1)))
    sample_df = (
        vectors.filter(hash_bucket < 2 * sample_size + 32)
        .orderBy(hash_bucket, "vec_id")
        .limit(sample_size)
    )
    sample = sample_df.toArrow().sort_by("vec_id")
    return sample["vec_id"].to_numpy(), _to_matrix(sample["embedding"].combine_chunks())


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    values = embeddings.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(embeddings), len(values) // max(len(embeddings), 1))


def _assign_leaf(tree: KMeansTree) -> Column:
    @arrow_udf("int")
    def find_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(_to_matrix(embeddings)))

    return find_leaf("embedding")


def _iter_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def _route_queries(
    tree: KMeansTree,
    sizes: np.ndarray,
    block_rows: int,
    visits: int,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed block, with the leaves to probe there in ``visited``."""

    def select_leaves(query: np.ndarray) -> np.ndarray:
        ranked_leaves = tree.best_leaves(query)
        leaves = list(islice(ranked_leaves, visits))
        while (
            sizes[leaves].sum() <= k and (leaf := next(ranked_leaves, None)) is not None
        ):
            leaves.append(leaf)
        return np.sort(leaves)

    leaf_offsets = lengths_to_offsets(sizes)
    first_block = leaf_offsets[:-1] // block_rows
    block_count = leaf_offsets[-1] // block_rows + 1
    blocks_per_leaf = np.where(
        sizes > 0, (leaf_offsets[1:] - 1) // block_rows - first_block + 1, 0
    )
    max_elements_per_query = blocks_per_leaf.sum() + block_count * tree.centres.shape[1]
    batch_size = max(_ELEMENTS_PER_BATCH // max_elements_per_query, 1)
    for queries in (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_slices(len(batch), batch_size)
    ):
        leaves_per_query = [
            select_leaves(query) for query in _to_matrix(queries["embedding"])
        ]
        leaves = np.concatenate(leaves_per_query, dtype=np.int32)
        query_idx = np.repeat(np.arange(len(queries)), list(map(len, leaves_per_query)))
        blocks = concat_ranges(first_block[leaves], blocks_per_leaf[leaves])
        query_idx, leaves = np.repeat(query_idx, blocks_per_leaf[leaves]), np.repeat(
            leaves, blocks_per_leaf[leaves]
        )
        bounds = run_boundaries(query_idx * block_count + blocks)
        routed_batch = queries.take(query_idx[bounds[:-1]])
        routed_batch = routed_batch.append_column(
            "block", pa.array(blocks[bounds[:-1]])
        )
        yield routed_batch.append_column("visited", to_list_array(leaves, bounds))


def _assign_tiles(
    vectors: DataFrame, routed_df: DataFrame, block_rows: int
) -> DataFrame:
    """Union vectors and queries by ``tile``: one full block and about ``block_rows`` queries."""
    replica_counts_df = checkpoint_step(
        routed_df.groupBy("block").agg(ceil(count("*") / block_rows).alias("copies"))
    )
    all_salts = explode(sequence(lit(0), col("copies") - 1))
    query_salt = pmod(xxhash64("vec_id"), "copies")
    replicated_vectors_df = vectors.join(replica_counts_df, "block").withColumn(
        "copy", all_salts
    )
    salted_queries_df = routed_df.join(replica_counts_df, "block").withColumn(
        "copy", query_salt
    )
    tile = (shiftleft("copy", 32) + col("block")).alias("tile")
    combined_df = replicated_vectors_df.unionByName(
        salted_queries_df, allowMissingColumns=True
    )
    return combined_df.select(tile, "vec_id", "embedding", "leaf", "visited")


def _brute_force_search(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def scan_blocks() -> Iterator[tuple[np.ndarray, ...]]:
        for block in (_VectorBlock(batch, k) for batch in filter(len, batches)):
            for query_slice in _iter_slices(len(ids), _QUERIES_PER_BATCH):
                probe_mask = np.ones((len(ids[query_slice]), len(block.leaves)), bool)
                yield block.candidates(
                    ids[query_slice], queries[query_slice], probe_mask
                )

    return _local_top_k(scan_blocks(), k)


def _search_probed_leaves(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def scan_block(
        block: _VectorBlock, query_batch: pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        query_idx = pc.list_parent_indices(query_batch["visited"]).to_numpy()
        leaf_idx = block.leaves.searchsorted(
            query_batch["visited"].flatten().to_numpy()
        )
        probe_mask = np.zeros((len(query_batch), len(block.leaves)), bool)
        probe_mask[query_idx, leaf_idx] = True
        queries = _to_matrix(query_batch["embedding"])
        return block.candidates(query_batch["vec_id"].to_numpy(), queries, probe_mask)

    def scan_tiles() -> Iterator[tuple[np.ndarray, ...]]:
        for tile in iter_groups(batches, "tile"):
            block = _VectorBlock(tile.filter(tile["leaf"].is_valid()), k)
            query_batch = tile.filter(tile["leaf"].is_null())
            for query_slice in _iter_slices(len(query_batch), _QUERIES_PER_BATCH):
                yield scan_block(block, query_batch[query_slice])

    return _local_top_k(scan_tiles(), k)


class _VectorBlock:
    """A block of vectors grouped by leaf for top-``k`` search.

    Identical vectors have equal scores, so within a leaf only the ``k + 1`` duplicates with the
    smallest ids need to be scored.
    """

    def __init__(self, batch: pa.RecordBatch, k: int):
        batch = batch.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
        leaves = batch["leaf"].to_numpy()
        vectors = _to_matrix(batch["embedding"])
        leaf_vectors = np.column_stack([leaves, vectors])
        dedup_keys = leaf_vectors.view(f"V{leaf_vectors[0].nbytes}").ravel()
        order = np.argsort(dedup_keys, kind="stable")
        duplicate_counts = np.diff(run_boundaries(dedup_keys[order]))
        keep_idx = np.sort(
            order[concat_ranges(np.zeros_like(duplicate_counts), duplicate_counts) <= k]
        )
        self._k = k
        self._ids = batch["vec_id"].to_numpy()[keep_idx]
        self._vectors = vectors[keep_idx]
        self._bounds = run_boundaries(leaves[keep_idx])
        self._rounding = (
            4 * vectors.shape[1] * np.finfo(float).eps * np.abs(vectors).max(axis=0)
        )
        self.leaves = leaves[keep_idx][self._bounds[:-1]]

    def candidates(
        self, ids: np.ndarray, queries: np.ndarray, probe_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query ids, vector ids and scores of the top candidates in the probed leaves.

        ``probe_mask[query, leaf]`` selects the leaves to search. Matrix multiplication is fast, but
        its rounding varies with position in the matrix. Every candidate within rounding error of
        the top ``k`` is therefore rescored with a fixed summation order, which preserves ties.
        """
        approx_scores = np.full((len(ids), len(self._ids)), -np.inf)
        for query_mask, (start, end) in zip(
            probe_mask.T, pairwise(self._bounds), strict=True
        ):
            approx_scores[query_mask, start:end] = (
                queries[query_mask] @ self._vectors[start:end].T
            )
        approx_scores[ids[:, None] == self._ids] = -np.inf
        kth_idx = max(len(self._ids) - self._k, 0)
        thresholds = (
            np.partition(approx_scores, kth_idx)[:, kth_idx]
            - np.abs(queries) @ self._rounding
        )
        query_idx, vec_idx = np.nonzero(
            approx_scores >= np.fmax(thresholds, np.finfo(float).min)[:, None]
        )
        scores = np.empty(len(query_idx))
        for pair_slice in _iter_slices(
            len(query_idx), max(_ELEMENTS_PER_BATCH // queries.shape[1], 1)
        ):
            scores[pair_slice] = np.einsum(
                "pd,pd->p",
                queries[query_idx[pair_slice]],
                self._vectors[vec_idx[pair_slice]],
            )
        return ids[query_idx], self._ids[vec_idx], scores


def _select_top_k(
    candidates: list[tuple[np.ndarray, ...]], k: int
) -> tuple[np.ndarray, ...]:
    """Return query ids, vector ids, scores and ranks of the top ``k`` candidates per query."""
    query_ids, vec_ids, scores = (
        np.concatenate(arrays) for arrays in zip(*candidates, strict=True)
    )
    order = np.lexsort((vec_ids, -scores, query_ids))
    group_sizes = np.diff(run_boundaries(query_ids[order]))
    ranks = concat_ranges(np.ones_like(group_sizes), group_sizes)
    top_idx = order[ranks <= k]
    return (
        query_ids[top_idx],
        vec_ids[top_idx],
        scores[top_idx],
        ranks[ranks <= k].astype(np.int32),
    )


def _local_top_k(
    candidates: Iterator[tuple[np.ndarray, ...]], k: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's candidates to the top ``k`` per query before the shuffle."""
    for first_batch in candidates:
        buffer = [first_batch]
        num_buffered = len(first_batch[0])
        while num_buffered < _CANDIDATES_PER_BATCH and (
            next_batch := next(candidates, None)
        ):
            buffer.append(next_batch)
            num_buffered += len(next_batch[0])
        query_ids, vec_ids, scores, _ = _select_top_k(buffer, k)
        bounds = run_boundaries(query_ids)
        list_columns = {
            "ids": to_list_array(vec_ids, bounds),
            "scores": to_list_array(scores, bounds),
        }
        yield pa.record_batch({"query_id": query_ids[bounds[:-1]], **list_columns})


def _merge_top_k(local_top_k_df: DataFrame, k: int) -> DataFrame:
    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "query_id"):
            query_ids = np.repeat(
                batch["query_id"].to_numpy(), batch["ids"].value_lengths().to_numpy()
            )
            vec_ids, scores = (
                batch[name].flatten().to_numpy() for name in ("ids", "scores")
            )
            query_ids, vec_ids, scores, ranks = _select_top_k(
                [(query_ids, vec_ids, scores)], k
            )
            columns = {
                "query_id": query_ids,
                "rank": ranks,
                "vec_id": vec_ids,
                "score": scores,
            }
            yield pa.record_batch(columns)

    partitioned_df = local_top_k_df.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    return partitioned_df.mapInArrow(merge_partition, _RESULT_SCHEMA)
