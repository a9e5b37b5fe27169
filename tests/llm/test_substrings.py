import math
import random
from collections import Counter
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopmill.llm import jobs, substrings
from shopmill.llm.definitions import WORDS_LEFT_AFTER_REPEATS
from shopmill.llm.substrings import deduplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    query_multiset,
    documents,
    random_words,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    rank = {doc_id: math.inf if doc_id is None else doc_id for doc_id, _ in rows}
    min_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: rank[row[0]], reverse=True):
        min_rank |= dict.fromkeys(get_ngrams(text), rank[doc_id])
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if min_rank[ngram] < rank[doc_id]
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        remaining = tuple(
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        )
        yield doc_id, len(remaining) + len(removed), len(removed), remaining


def make_corpus(window):
    """Build documents from overlapping excerpts of a few passages, about one window long, at every alignment."""
    rng = random.Random(window)
    passages = [random_words(rng, 3 * window + 5) for _ in range(4)]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 3 * window,
        "la " * window,
        " ".join(random_words(rng, 30_000)),
    ]
    texts.append(texts[-1][9_000:])
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(2 * window)
            length = window + rng.randint(-2, 3)
            words += random_words(rng, rng.randrange(window), 2)
            words += rng.choice(passages)[start : start + length]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    rows = list(zip(rng.sample(range(-50, 2_000), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[20],
        (rows[21][0], texts[22]),
        (None, texts[23]),
        (None, texts[23]),
    ]


@pytest.mark.parametrize(("window", "partitions"), [(50, 1), (50, 16), (7, 5), (1, 3)])
def test_deduplication_matches_brute_force(spark, many_partitions, window, partitions):
    rows = make_corpus(window)
    cleaned = deduplicate_substrings(
        documents(spark, rows, partitions), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in cleaned
    ]
    assert Counter(actual) == Counter(brute_force(rows, window))


@pytest.mark.parametrize(("window", "partitions"), [(50, 16), (7, 5)])
def test_deduplication_with_relay_stage_matches_brute_force(
    spark, many_partitions, window, partitions
):
    rows = make_corpus(window)
    cleaned = deduplicate_substrings(
        documents(spark, rows, partitions), window, direct_buckets=0
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in cleaned
    ]
    assert Counter(actual) == Counter(brute_force(rows, window))


@pytest.mark.parametrize(
    "step", [substrings._AnchorProbe(1), substrings._MatchExtension(1)]
)
def test_hot_key_is_relayed_to_its_bucket_once_per_lane(monkeypatch, step):
    exchange = substrings._Exchange(step, buckets=100, lanes=10)
    emitted = []
    for partition_id in range(300):
        task_context = SimpleNamespace(partitionId=partial(int, partition_id))
        monkeypatch.setattr(substrings.TaskContext, "_taskContext", task_context)
        key = {"doc_id": partition_id, "text_hash": 0}
        matches = pa.array([[(0, 1)]], substrings._SPANS_TYPE)
        batch = pa.record_batch({"key": [key], "text": ["hot"], "matches": matches})
        emitted += substrings._emit_entries(exchange, [batch])
    relayed = substrings._relay_entries(
        exchange, [pa.concat_batches(emitted).sort_by("bucket")]
    )
    buckets = [
        bucket
        for bucket in pa.concat_batches(list(relayed))["bucket"].to_pylist()
        if bucket >= 0
    ]
    assert len(buckets) == 10 and len(set(buckets)) == 1


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [
        (1, "a b c d e"),
        (2, " x\n\na b  c d y\tc d e"),
        (3, None),
        (4, "p q r p q r "),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_words")
    cleaned_df = deduplicate_substrings(docs_df, window=3)
    assert cleaned_df.columns == [*docs_df.columns, "n_removed", "repeats"]
    assert {
        row.doc_id: (row.text, row.repeats, row.n_words, row.key)
        for row in cleaned_df.collect()
    } == {
        1: ("a b c d e", [], 5, "mine"),
        2: (" x\n\ny\t", [(1, 5), (6, 9)], 9, "mine"),
        3: (None, [], 0, "mine"),
        4: ("p q r p q r ", [], 6, "mine"),
    }


def test_empty_input_returns_empty_result(spark):
    assert deduplicate_substrings(documents(spark, [])).isEmpty()
    assert deduplicate_substrings(documents(spark, []), direct_buckets=0).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_multiset(WORDS_LEFT_AFTER_REPEATS, sample_dir, "documents")
    assert (
        collect_multiset(jobs.remove_repeated_passages(spark, sample_dir)) == expected
    )


def test_job_matches_reference_sql_on_null_and_edge_case_texts(spark, tmp_path):
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    expected = query_multiset(WORDS_LEFT_AFTER_REPEATS, str(tmp_path), "documents")
    assert (
        collect_multiset(jobs.remove_repeated_passages(spark, str(tmp_path)))
        == expected
    )
