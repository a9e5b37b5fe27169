import random
import string

import numpy as np
import pytest

from shopmill.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    fingerprint,
    fingerprint_similarity,
)
from shopmill.session import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def random_text(rng, length):
    return "".join(rng.choices(string.ascii_lowercase + "  é", k=length))


def decode_bucket_codes(digest):
    body = bytes.fromhex(digest[4:])
    return np.array([byte >> shift & 3 for byte in body for shift in (6, 4, 2, 0)])


def reference_distance(left, right):
    code_diffs = abs(decode_bucket_codes(left) - decode_bucket_codes(right))
    fields = [(slice(0, 2), 8), (slice(2, 3), 4), (slice(3, 4), 4)]
    header_diffs = [
        min(abs(int(left[span], 16) - int(right[span], 16)), 12) * weight
        for span, weight in fields
    ]
    return np.where(code_diffs == 3, 6, code_diffs).sum() + sum(header_diffs)


def test_fingerprint_is_deterministic_and_covers_full_text(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:150_000] + random_text(rng, 50_000),
        "a",
        "b",
    ]
    rows = list(enumerate(texts)) * 3
    rng.shuffle(rows)
    docs_df = with_conflicting_columns(documents(spark, rows), "fingerprint")
    distinct_rows = {
        tuple(row) for row in docs_df.select("doc_id", fingerprint("text")).collect()
    }
    digests = [digest for _, digest in sorted(distinct_rows)]
    assert len(digests) == len(texts)
    assert digests[0] == digests[1] == "0" * 132
    assert len(set(digests)) == len(texts) - 1
    assert np.bincount(
        decode_bucket_codes(digests[len(EDGE_CASE_TEXTS)])
    ) == pytest.approx([64] * 4, abs=5)
    assert documents(spark, []).select(fingerprint("text")).isEmpty()


def test_distance_matches_reference_and_is_bounded(spark):
    rng = random.Random(1)
    pairs = [(rng.randbytes(66).hex(), rng.randbytes(66).hex()) for _ in range(50)]
    pairs += [("0" * 132, "f" * 132), ("a5" * 66, "a5" * 66), (None, "0" * 132)]
    pairs_df = create_literal_df(spark, pairs, "one string, other string")
    scores = pairs_df.select(
        fingerprint_distance("one", "other"), fingerprint_similarity("other", "one")
    ).collect()
    assert [row[0] for row in scores[:-1]] == [
        reference_distance(*pair) for pair in pairs[:-1]
    ]
    assert scores[-3:] == [(MAX_DISTANCE, 0), (0, 1), (None, None)]


@pytest.mark.parametrize(
    ("length", "threshold"), [(60, 0.25), (1_000, 0.25), (40_000, 0.65)]
)
def test_similarity_decreases_with_edits_but_stays_higher_for_long_texts(
    spark, length, threshold
):
    rng = random.Random(length)
    text = random_text(rng, length)
    replacement = random_text(rng, length)
    prefix_lengths = [length, length * 19 // 20, length * 3 // 5, 0]
    pairs = [(text, text[:n] + replacement[n:]) for n in prefix_lengths]
    pairs_df = create_literal_df(spark, pairs, "a string, b string")
    scores = [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > threshold > scores[3] >= 0
