"""Exact Jaccard similarity self-join on word shingles, using size, prefix and bitmap filters.

1. Documents with identical shingle sets form an equivalence class, represented by a single set.
2. A tile groups the sets in one size band that share a rare shingle in their prefix. Any two
   similar sets share at least one tile. Large tiles are split into cells of bounded size.
3. Within a cell, the Hamming distance of two bitmaps gives an upper bound on the sets' overlap
   (Sandes, Teodoro and Melo, "Bitmap Filter", 2020). This prunes most pairs before any text is
   shuffled.
4. The texts of the remaining candidates are shuffled to their cells, once per cell, and verified
   by intersecting their sorted shingle arrays.

Similar pairs are the edges of a similarity graph. ``near_duplicates`` skips pairs that are already
connected, so even a very large cluster of near duplicates takes roughly linear work.
``find_similar_pairs`` returns every edge.

Null texts and texts without words match nothing. Texts are never truncated, and the threshold is
inclusive. Rows with a null or duplicate id are compared by text like any other row. Other columns
are ignored, and empty input produces empty results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    signum,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shopmill.llm.arrays import (
    to_list_array,
    iter_groups,
    lengths_to_offsets,
    run_boundaries,
    align_batches_to_groups,
)
from shopmill.llm.shingles import JaccardSimilarity, intersection_sizes, sketch_texts
from shopmill.llm.tables import (
    to_keyed_rows,
    to_keyed_texts,
    checkpoint_result,
    checkpoint_step,
    unwrap_rows,
)
from shopmill.llm.words import SLICE_BYTES, utf8_bytes
from shopmill.operators.components import star_edges
from shopmill.operators.joins import join_aggregate

# Target number of sets per block, reduced when the sets are large. A cell holds one or two blocks.
SETS_PER_BLOCK = 256
_SHINGLES_PER_BLOCK = 1 << 19

# Tiles are ordered by descending size, and two sets that share an earlier tile are compared there.
# Each posting tracks this many of its set's earlier tiles: the previous one and the first few.
_MAX_EARLIER_TILES = 4

_EDGES_PER_TASK = 1_000_000
_TILE_KEY = ["tile", "band"]


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs in a corpus, with identical shingle sets grouped into classes.

    Attributes:
        members: ``doc_id, n_shingles, class_id, n_links`` for each row. ``class_id`` is the
            smallest id in the class. ``n_links`` counts other similar rows, including duplicates.
        pairs: ``class_id, other_class_id, similarity``, one row per pair of similar classes.
    """

    members: DataFrame
    pairs: DataFrame


def near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, class_id`` for each ``doc_id, text`` row.

    ``component_id`` is the smallest id in the row's connected component, and ``class_id`` is the
    smallest id with an identical shingle set. Each is null only if all ids in its group are null.
    """

    def assign_component_ids() -> DataFrame:
        join = _SimilarityJoin(docs, similarity, block_sets)
        sets = join.sets_with_components()
        component_ids = sets.groupBy("component").agg(
            F.min("class_id").alias("component_id")
        )
        rows = join.each_row(join_aggregate(sets, component_ids, ["component"]))
        component_id = coalesce("component_id", "doc_id").alias("component_id")
        return rows.select("doc_id", "n_shingles", component_id, "class_id")

    return checkpoint_result(docs.sparkSession, assign_component_ids)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each connected component.

    Texts without words are kept, once per id.
    """

    def select_keys_to_keep() -> DataFrame:
        join = _SimilarityJoin(docs, similarity, block_sets)
        representatives = (
            join.sets_with_components()
            .groupBy("component")
            .agg(_first_by_key("key").alias("key"))
        )
        return representatives.select("key").union(
            join.sketches.filter(col("size") == 0).select("key")
        )

    keys_to_keep = checkpoint_result(docs.sparkSession, select_keys_to_keep).distinct()
    return unwrap_rows(
        to_keyed_rows(docs).dropDuplicates(["key"]).join(keys_to_keep, "key")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_sets: int = SETS_PER_BLOCK,
) -> SimilarPairs:
    """Find all similar pairs in ``doc_id, text``; n distinct near duplicates yield up to n^2/2."""
    join = _SimilarityJoin(docs, similarity, block_sets)
    singleton_cols = {
        "component": col("set_id"),
        "is_open": lit(True),
        "open_sets": col("sets"),
    }
    candidates = join.candidates(
        _build_all_cells(join.postings.withColumns(singleton_cols))
    )
    edges = join.links(candidates, join.texts_of(candidates), every_link=True)
    edges = checkpoint_step(edges.distinct())
    sets = join.sets.select("set_id", "digest", "class_id", "copies")
    symmetric_edges = edges.union(edges.select("other", "one", "similarity"))
    neighbours = sets.select(
        col("set_id").alias("other"), col("class_id").alias("other_class_id"), "copies"
    )
    symmetric_edges = symmetric_edges.withColumnRenamed("one", "set_id").join(
        neighbours, "other"
    )
    neighbour_counts = symmetric_edges.groupBy("set_id").agg(
        F.sum("copies").alias("linked")
    )
    n_links = zeroifnull(col("copies") - 1) + zeroifnull("linked")
    members = join.each_row(sets.join(neighbour_counts, "set_id", "left"))
    pairs = symmetric_edges.filter(col("set_id") < col("other")).join(sets, "set_id")
    return SimilarPairs(
        members.select("doc_id", "n_shingles", "class_id", n_links.alias("n_links")),
        pairs.select("class_id", "other_class_id", "similarity"),
    )


class _SimilarityJoin:
    """Checkpointed intermediate results of a similarity self-join.

    Attributes:
        sketches: one row per document, as returned by ``sketch_texts``.
        sets: the sketch of each class's first row, with ``set_id``, ``class_id`` and ``copies``.
        postings: one row per set and tile, with the tile's ``sets``, ``leader`` and ``per_block``.
    """

    def __init__(self, docs: DataFrame, similarity: JaccardSimilarity, block_sets: int):
        self.texts = to_keyed_texts(docs)
        self.similarity = similarity
        self.sketches = checkpoint_step(sketch_texts(self.texts, similarity))
        self.sets = checkpoint_step(
            self.sketches.filter(col("size") > 0)
            .groupBy("digest")
            .agg(
                _first_by_key(struct("key", "size", "prefix", "bands")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select(
                "digest", "copies", "first.*", col("first.key.doc_id").alias("class_id")
            )
            .withColumn("set_id", monotonically_increasing_id())
        )
        self.postings = checkpoint_step(
            _prune_redundant_tiles(
                checkpoint_step(_find_shared_tiles(self.sets)), block_sets
            )
        )

    def each_row(self, class_attrs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_shingles`` for every document, joined with its class attributes."""
        rows = self.sketches.select(
            "key.doc_id", col("size").alias("n_shingles"), "digest"
        )
        joined = join_aggregate(rows, class_attrs, ["digest"], "left")
        return joined.withColumn("class_id", coalesce("class_id", "doc_id"))

    def sets_with_components(self) -> DataFrame:
        """Return ``digest, key, class_id, component``, giving each set's connected component.

        The first pass compares sets within each block and against the tile's leader, which fully
        resolves small tiles and connects most of a large cluster. The second pass covers large
        tiles, comparing each set outside the largest component with all other sets in the tile.
        """
        diagonal_candidates = self.candidates(_build_diagonal_cells(self.postings))
        large_tiles = self.postings.filter(col("sets") > col("per_block"))
        texts = self.texts_of(
            diagonal_candidates.select("set_id").union(large_tiles.select("set_id"))
        )
        components = _find_components(self.links(diagonal_candidates, texts))
        unresolved = checkpoint_step(
            _filter_unresolved_tiles(
                checkpoint_step(_with_components(large_tiles, components))
            )
        )
        if not unresolved.isEmpty():
            edges = self.links(self.candidates(_build_all_cells(unresolved)), texts)
            components = _find_components(
                edges.select("one", "other").union(components)
            )
        sets = self.sets.select("set_id", "digest", "key", "class_id")
        return checkpoint_step(_with_components(sets, components))

    def candidates(self, cells: DataFrame) -> DataFrame:
        """Return ``cell, set_id, partners`` for the pairs that pass the bitmap filter."""
        return checkpoint_step(
            cells.join(self.sets.select("set_id", inline("bands")), ["set_id", "band"])
            .repartition("cell")
            .sortWithinPartitions("band", "cell", "set_id")
            .mapInArrow(
                partial(_filter_by_bitmap, self.similarity),
                "cell bigint, set_id bigint, partners array<bigint>",
            )
        )

    def texts_of(self, set_ids: DataFrame) -> DataFrame:
        """Look up ``set_id, text`` for the given sets. Only this step shuffles the full corpus."""
        keys = self.sets.join(set_ids.select("set_id").distinct(), "set_id").select(
            "set_id", "key"
        )
        return checkpoint_step(
            keys.join(self.texts.dropDuplicates(["key"]), "key").drop("key")
        )

    def links(
        self, candidates: DataFrame, texts: DataFrame, every_link: bool = False
    ) -> DataFrame:
        """Verify the candidates and return the edges as ``one, other, similarity``.

        Unless ``every_link`` is set, pairs already connected within their cell are skipped.
        """
        return (
            candidates.join(texts, "set_id")
            .repartition("cell")
            .sortWithinPartitions("cell", "set_id")
            .mapInArrow(
                partial(_verify_candidates, self.similarity, every_link),
                "one bigint, other bigint, similarity double",
            )
        )


def _first_by_key(value: Column | str) -> Column:
    return min_by(value, struct(isnull("key.doc_id"), "key"))


def _find_shared_tiles(sets: DataFrame) -> DataFrame:
    """For each set and band, collect the ``tiles`` it shares with other sets, largest first."""
    postings = (
        sets.select("set_id", "prefix", explode("bands.band").alias("band"))
        .select("set_id", "band", explode("prefix").alias("shingle"))
        .select("set_id", "band", col("shingle").bitwiseXOR(col("band")).alias("tile"))
    )
    shared_tiles = checkpoint_step(
        postings.groupBy("tile").count().filter(col("count") > 1)
    )
    largest_first = sort_array(collect_list(struct("count", "tile")), asc=False)
    return (
        postings.join(shared_tiles, "tile")
        .groupBy("set_id", "band")
        .agg(largest_first["tile"].alias("tiles"))
        .join(sets.select("set_id", "size", "class_id"), "set_id")
    )


def _prune_redundant_tiles(shared_tiles: DataFrame, block_sets: int) -> DataFrame:
    """Build the postings, dropping tiles fully covered by an earlier tile or a higher band."""

    def with_earlier_tiles(tile: Column, index: Column) -> Column:
        # Use the set's own id as the sentinel for a missing tile, since no other set shares it.
        leading_indices = [
            least(index - 1, lit(i)) for i in range(_MAX_EARLIER_TILES - 1)
        ]
        earlier_tiles = [
            coalesce(get("tiles", i), "set_id") for i in (index - 1, *leading_indices)
        ]
        return struct(tile.alias("tile"), array(*earlier_tiles).alias("earlier"))

    postings = shared_tiles.select(
        "set_id",
        "band",
        "size",
        "class_id",
        inline(transform("tiles", with_earlier_tiles)),
    )
    prev_tile = col("earlier")[0]
    first_tile = col("earlier")[1]
    block_capacity = greatest(floor(_SHINGLES_PER_BLOCK / F.max("size")), lit(2))
    tiles = (
        postings.groupBy(*_TILE_KEY)
        .agg(
            F.count("*").alias("sets"),
            min_by("set_id", struct("class_id", "set_id")).alias("leader"),
            least(block_capacity, lit(block_sets)).alias("per_block"),
            (
                (F.min(prev_tile) < F.max(prev_tile))
                & (F.min(first_tile) < F.max(first_tile))
            ).alias("is_new"),
            (F.min("size") < F.pow(2, col("band") + 1)).alias("is_home"),
        )
        .filter(col("is_new") & col("is_home"))
    )
    return join_aggregate(postings, tiles, _TILE_KEY).drop(
        "class_id", "is_new", "is_home"
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("set_id", "component"), "set_id", "left")
    return joined.withColumn("component", coalesce("component", "set_id"))


def _filter_unresolved_tiles(postings: DataFrame) -> DataFrame:
    """Keep tiles with multiple components, flagging sets outside the largest as ``is_open``."""
    tiles = (
        postings.groupBy(*_TILE_KEY, "component")
        .count()
        .groupBy(*_TILE_KEY)
        .agg(
            max_by("component", struct("count", "component")).alias("largest"),
            (F.sum("count") - F.max("count")).alias("open_sets"),
        )
        .filter(col("open_sets") > 0)
    )
    is_open = col("component") != col("largest")
    return join_aggregate(postings, tiles, _TILE_KEY).withColumn("is_open", is_open)


def _num_blocks(num_sets: Column) -> Column:
    return ceil(num_sets / col("per_block"))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("tile", "set_id"), num_blocks)


def _build_diagonal_cells(postings: DataFrame) -> DataFrame:
    """Build one cell per block, replicating the tile's leader into each."""
    num_blocks = _num_blocks(col("sets"))
    is_leader = col("set_id") == col("leader")
    block_ids = when(is_leader, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_assign_block(num_blocks))
    )
    assignments = postings.withColumn("block", explode(block_ids))
    return _assign_cell_ids(
        assignments.withColumns({"against": col("block"), "component": col("set_id")})
    )


def _build_all_cells(postings: DataFrame) -> DataFrame:
    """Build cells pairing each block of ``is_open`` sets with itself and every other block."""
    num_open_blocks = _num_blocks(col("open_sets"))
    num_resolved_blocks = _num_blocks(col("sets") - col("open_sets"))
    is_open = col("is_open")
    resolved_block = num_open_blocks + _assign_block(num_resolved_blocks)
    block = when(is_open, _assign_block(num_open_blocks)).otherwise(resolved_block)
    num_paired_blocks = when(is_open, num_open_blocks + num_resolved_blocks).otherwise(
        num_open_blocks
    )
    paired_block = explode(sequence(lit(0), num_paired_blocks - 1))
    return _assign_cell_ids(
        postings.withColumn("block", block).withColumn("against", paired_block)
    )


def _assign_cell_ids(assignments: DataFrame) -> DataFrame:
    """Add ``cell`` and ``side``, which is 0 in a single-block cell and -1 or 1 per block otherwise."""
    cell = xxhash64("tile", least("block", "against"), greatest("block", "against"))
    side = signum(col("block") - col("against")).cast("tinyint")
    return assignments.select(
        "set_id",
        "band",
        "size",
        "earlier",
        "component",
        cell.alias("cell"),
        side.alias("side"),
    )


def _filter_by_bitmap(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep sets in a pair that passes the bitmap filter, listing each pair on its earlier row."""
    for batch in align_batches_to_groups(batches, "cell"):
        for rows in iter_groups([batch], "band"):
            left, right = _find_candidate_pairs(similarity, rows)
            order = np.argsort(left, kind="stable")
            offsets = left[order].searchsorted(np.arange(len(rows) + 1))
            partners = to_list_array(rows["set_id"].take(right[order]), offsets)
            is_paired = np.zeros(len(rows), bool)
            is_paired[left] = is_paired[right] = True
            with_partners = rows.select(["cell", "set_id"]).append_column(
                "partners", partners
            )
            yield with_partners.filter(is_paired)


def _find_candidate_pairs(
    similarity: JaccardSimilarity, rows: pa.RecordBatch
) -> np.ndarray:
    """Return the row indices of the candidate pairs in one band.

    Comparisons are vectorised across cells: each iteration checks all rows that are ``gap`` apart.
    """
    cell, side, size, component = (
        rows[name].to_numpy() for name in ("cell", "side", "size", "component")
    )
    earlier_tiles = rows["earlier"].flatten().to_numpy().reshape(len(rows), -1)
    bitmaps = utf8_bytes(rows["bitmap"])[0].view(np.uint64).reshape(len(rows), -1)
    band_limit = 2 << rows["band"][0].as_py()
    bounds = run_boundaries(cell)
    cell_end = np.repeat(bounds[1:], np.diff(bounds))
    pairs = [np.zeros((2, 0), np.int32)]
    starts = np.arange(len(rows), dtype=np.int32)
    for gap in count(1):
        starts = starts[starts + gap < cell_end[starts]]
        if not len(starts):
            return np.concatenate(pairs, axis=1)
        left, right = starts, starts + gap
        left = left[
            (side[left] == -side[right])
            & (component[left] != component[right])
            & (np.minimum(size[left], size[right]) < band_limit)
            & (earlier_tiles[left, 0] != earlier_tiles[right, 0])
        ]
        left = left[
            ~(earlier_tiles[left, :, None] == earlier_tiles[left + gap, None, :]).any(
                axis=(1, 2)
            )
        ]
        right = left + gap
        hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        total_size = size[left] + size[right]
        max_overlap = np.minimum(
            (total_size - hamming_distance) // 2, np.minimum(size[left], size[right])
        )
        pairs.append(
            np.stack([left, right])[:, similarity.is_reached(max_overlap, total_size)]
        )


def _verify_candidates(
    similarity: JaccardSimilarity, every_link: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "cell"):
        bounds = run_boundaries(batch["cell"].to_numpy())
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            bounds[:-1]
        ]
        for start, end in pairwise(
            bounds[run_boundaries(byte_offsets // SLICE_BYTES)].tolist()
        ):
            if edges := list(
                _compute_exact_edges(similarity, every_link, batch[start:end])
            ):
                columns = [
                    np.concatenate(column) for column in zip(*edges, strict=True)
                ]
                yield pa.record_batch(columns, ["one", "other", "similarity"])


def _compute_exact_edges(
    similarity: JaccardSimilarity, every_link: bool, rows: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    sets = similarity.sets(rows["text"])
    set_ids = rows["set_id"].to_numpy()
    sizes = np.array(list(map(len, sets)))
    component = np.arange(len(rows))
    for start, end in pairwise(run_boundaries(rows["cell"].to_numpy()).tolist()):
        for i in range(start, end):
            partners = start + set_ids[start:end].searchsorted(
                rows["partners"][i].values
            )
            partners = partners[component[partners] != component[i]]
            if not len(partners):
                continue
            overlap = intersection_sizes(sets[i], [sets[j] for j in partners])
            total_size = sizes[i] + sizes[partners]
            is_match = similarity.is_reached(overlap, total_size)
            partners, scores = (
                partners[is_match],
                (overlap / (total_size - overlap))[is_match],
            )
            yield np.full(len(partners), set_ids[i]), set_ids[partners], scores
            if len(partners) and not every_link:
                cell_components = component[start:end]
                cell_components[np.isin(cell_components, component[partners])] = (
                    component[i]
                )


def _find_components(edges: DataFrame) -> DataFrame:
    """Return ``node, peer``, mapping each non-root set to its component's root (the smallest id).

    Each partition first contracts its edges locally, which avoids most distributed iterations.
    """
    edges = checkpoint_step(edges.select("one", "other"))
    partitioned = edges.repartition(edges.count() // _EDGES_PER_TASK + 1)
    return star_edges(
        partitioned.mapInArrow(_contract_edges, "one bigint, other bigint"),
        "one",
        "other",
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"one": nodes, "other": nodes[parents]})
