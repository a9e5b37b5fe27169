import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from shopmill.llm import jobs, neighbours
from shopmill.llm.kmeans_tree import KMeansTree
from shopmill.llm.neighbours import NeighbourIndex, find_nearest_neighbours
from shopmill.session import create_literal_df
from tests.llm.support import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>"
BLOCK_ROWS = 1024


def group_by_query(results_df):
    by_query = defaultdict(list)
    for row in results_df.orderBy("rank").collect():
        assert row.rank == len(by_query[row.query_id]) + 1
        by_query[row.query_id].append(row)
    return by_query


def compute_recall(results_df, vectors, query_ids, k):
    """Return recall@k and verify all scores and their order. ``vectors`` is indexed by id, from 0."""
    by_query = group_by_query(results_df)
    vectors = vectors.astype(np.float64)
    hits = 0
    assert sorted(by_query) == list(query_ids)
    for query_id, rows in by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        assert len({row.vec_id for row in rows}) == k
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], 1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 24))[rng.integers(60, size=count)]
    scaled = (centroids + 0.4 * rng.normal(size=(count, 24))) * rng.uniform(
        0.5, 2, (count, 1)
    )
    return scaled.astype(np.float32)


def test_traversal_visits_every_leaf_once():
    vectors = make_clustered_vectors(3_000).astype(np.float64)
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=20, seed=0)
    leaves = tree.leaf_of(vectors)
    assert np.bincount(leaves).max() <= 20
    assert sorted(tree.best_leaves(vectors[0])) == np.unique(leaves).tolist()


def test_calibrated_recall_generalizes_while_probing_few_leaves(spark):
    vectors = make_clustered_vectors(8_000)
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = NeighbourIndex.build(vectors_df, leaf_size=16, sample_numbers=24 * 3_000)
    queries_df = index.prepare(vectors_df.filter("vec_id % 10 = 0"))
    low, high = (
        index.calibrate(queries_df, 10, recall, sample_queries=100)
        for recall in (0.5, 0.95)
    )
    assert low.visits < high.visits < index.tree.leaf_count / 5
    results_df = index.search(queries_df, 10, high.visits)
    assert compute_recall(results_df, vectors, range(0, 8_000, 10), 10) >= 0.93


def test_identical_vectors_are_split_across_blocks_and_ties_break_by_id(spark):
    vectors = make_clustered_vectors(3 * BLOCK_ROWS)
    vectors[::2] = vectors[0] * 9
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = NeighbourIndex.build(vectors_df, block_rows=BLOCK_ROWS)
    block_sizes = [size for _, size in index.vectors.groupBy("block").count().collect()]
    assert max(block_sizes) <= BLOCK_ROWS and sum(block_sizes) == len(vectors)
    by_query = group_by_query(
        index.search(
            index.prepare(vectors_df.filter("vec_id IN (4, 3000)")), 4, visits=1
        )
    )
    assert {
        query_id: [row.vec_id for row in by_query[query_id]] for query_id in by_query
    } == {
        4: [0, 2, 6, 8],
        3000: [0, 2, 4, 6],
    }


def test_exhaustive_search_is_exact_across_blocks_and_ties(spark, many_partitions):
    vectors = np.random.default_rng(1).choice([-2.0, -1.0, 1.0, 2.0], (600, 4))
    vectors[::3] = vectors[0]
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = NeighbourIndex.build(vectors_df, leaf_size=16, block_rows=70)
    results_df = index.search(index.prepare(vectors_df), 7, index.tree.leaf_count)
    assert compute_recall(results_df, vectors, range(600), 7) == 1


def test_queries_for_hot_block_are_spread_across_replicas(spark):
    vectors_df = spark.range(300).selectExpr(
        "id vec_id", "id embedding", "0 leaf", "id div 100 block"
    )
    queries_df = spark.range(2_050).selectExpr(
        "id vec_id", "id embedding", "array(0) visited", "id div 2000 block"
    )
    tiles = (
        neighbours._assign_tiles(vectors_df, queries_df, block_rows=100)
        .toPandas()
        .groupby("tile")
    )
    assert tiles["leaf"].count().tolist() == [100] * 21
    assert (
        tiles["visited"].count().sum() == 2_050 and tiles["visited"].count().max() < 150
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 2, 3],
    ]
    rows = [
        (1, [1, 0]),
        (2, [-1, 0]),
        (3, [2, 1]),
        (3, [2, 1]),
        (3, [5, 5]),
        (None, [9, 9]),
    ]
    vectors_df = create_literal_df(
        spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df, "leaf", "score", "rank")
    assert sorted(find_nearest_neighbours(vectors_df, vectors_df, k=5).collect()) == [
        *[(1, 1, 3, 2), (1, 2, 2, -1)],
        *[(2, 1, 1, -1), (2, 2, 3, -2)],
        *[(3, 1, 1, 2), (3, 2, 2, -2)],
    ]


def test_returns_no_rows_without_vectors_queries_or_candidates(spark):
    empty_df = create_literal_df(spark, [], SCHEMA)
    single_row_df = create_literal_df(spark, [(1, [1.0])], SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(vectors_df, queries_df).collect() == []


def test_job_meets_target_recall(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results_df = jobs.search_embeddings(spark, sample_dir)
    assert compute_recall(results_df, vectors, range(0, len(vectors), 20), 20) >= 0.95
