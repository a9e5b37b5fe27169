import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shopmill.llm import jobs
from shopmill.llm.definitions import NEAR_DUPLICATE_GROUPS
from shopmill.llm.jaccard import (
    drop_near_duplicates,
    near_duplicates,
    find_similar_pairs,
)
from shopmill.llm.shingles import JaccardSimilarity, parity_bitmap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    query_multiset,
    documents,
    random_words,
    with_conflicting_columns,
    split_words,
)


def make_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force(rows, width, threshold):
    """Return per-row shingle sets, similarity edges, and each row's connected component as row indices."""
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if shingle_sets[i]
        and len(shingle_sets[i] & shingle_sets[j])
        >= Fraction(str(threshold)) * len(shingle_sets[i] | shingle_sets[j])
    ]
    components = [[index] for index in range(len(rows))]
    for i, j in edges:
        if components[i] is not components[j]:
            merged = components[i] + components[j]
            for index in merged:
                components[index] = merged
    return shingle_sets, edges, components


def smallest_id(rows, indices):
    return min((rows[i][0] for i in indices if rows[i][0] is not None), default=None)


@pytest.fixture(scope="module")
def rows():
    """Generate chain and star clusters of near-threshold edits, boilerplate, duplicates and edge cases."""
    rng = random.Random(3)
    texts = list(EDGE_CASE_TEXTS)
    boilerplate = random_words(rng, 40)
    for length in (3, 8, 20, 33, 36, 66, 70, 128, 135, 260, 3000):
        original = words = random_words(rng, length)
        for step in range(24 if length in (70, 135) else 8):
            words = list(words if step % 2 else original)
            for _ in range(rng.randint(0, 1 + length // 60)):
                position = rng.randrange(len(words) + 1)
                inserted = random_words(rng, rng.randint(0, 2))
                words[position : position + rng.randint(0, 1)] = inserted
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += [
        " ".join(boilerplate + random_words(rng, rng.randint(1, 9))) for _ in range(40)
    ]
    texts += [" ".join(random_words(rng, rng.randint(4, 60), 2)) for _ in range(40)]
    base_rows = list(zip(rng.sample(range(-50, 2_000), len(texts)), texts, strict=True))
    return [
        *base_rows,
        base_rows[30],
        (base_rows[31][0], texts[90]),
        (None, texts[60]),
        (None, "no id"),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(4, 0.85, 256), (5, 0.8, 3)]
)
def test_components_match_brute_force(spark, rows, width, threshold, block_sets):
    shingle_sets, _, components = brute_force(rows, width, threshold)
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_shingles", "component_id"
    )
    result_df = near_duplicates(
        docs_df, JaccardSimilarity(width, threshold), block_sets
    )
    assert collect_multiset(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == Counter(
        (row[0], len(shingles), smallest_id(rows, component))
        for row, shingles, component in zip(rows, shingle_sets, components, strict=True)
    )


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (2, 0.4)])
def test_each_similar_pair_is_emitted_once_with_small_blocks(
    spark, rows, width, threshold
):
    shingle_sets, edges, _ = brute_force(rows, width, threshold)
    result = find_similar_pairs(
        documents(spark, rows), JaccardSimilarity(width, threshold), block_sets=4
    )
    degrees = Counter(index for edge in edges for index in edge)
    assert collect_multiset(result.members, "doc_id", "n_links") == Counter(
        (row[0], degrees[index]) for index, row in enumerate(rows)
    )
    pairs = {
        frozenset((shingle_sets[a], shingle_sets[b]))
        for a, b in edges
        if shingle_sets[a] != shingle_sets[b]
    }
    assert collect_multiset(result.pairs, "similarity") == Counter(
        (len(a & b) / len(a | b),) for a, b in pairs
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    result_df = near_duplicates(documents(spark, rows), JaccardSimilarity(1, 0.85))
    assert set(collect_multiset(result_df, "doc_id", "component_id")) == {
        (1, 1),
        (2, 1),
        (3, 3),
    }


def test_deduplication_keeps_one_full_row_per_component(spark, rows):
    _, _, components = brute_force(rows, 5, 0.8)
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "key") == Counter(
        (smallest_id(rows, component), "mine")
        for component in set(map(tuple, components))
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    rng = np.random.default_rng(0)
    shingles = rng.integers(0, 1 << 64, 600, dtype=np.uint64)
    for shift in (0, 1, 30, 300):
        left, right = (
            parity_bitmap(shingles[start : start + 300], 8) for start in (0, shift)
        )
        hamming_distance = (
            int.from_bytes(left, "big") ^ int.from_bytes(right, "big")
        ).bit_count()
        assert shift / 2 <= hamming_distance <= 2 * shift


def test_job_matches_reference_sql(spark, small_dir):
    expected = query_multiset(NEAR_DUPLICATE_GROUPS, small_dir, "documents")
    assert collect_multiset(jobs.group_near_duplicates(spark, small_dir)) == expected
