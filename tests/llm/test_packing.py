import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopmill.llm import jobs
from shopmill.llm.packing import (
    TOKEN_DTYPE,
    PackingConfig,
    explode_chunks,
    pack_documents,
)
from shopmill.llm.tokenizing import TextEncoder, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\n\t\r\x1c\x85\xa0 　a1é.'<\U0001f600",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer(jobs.DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [jobs.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = TextEncoder(read_tokenizer(name))
    tokenizer = Tokenizer.from_str(read_tokenizer(name))

    @settings(deadline=None, database=None, max_examples=400)
    @given(st.lists(TEXTS, max_size=8))
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
            expected = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert token_ids[start:end].tolist() == expected

    assert_token_ids_match()


@pytest.mark.parametrize("max_padding", [2, 64])
def test_every_token_is_packed_into_exactly_one_chunk(
    spark, vocabulary, ids_of, max_padding
):
    rng = random.Random(2)
    texts = [" ".join(random_words(rng, rng.randint(1, 25))) for _ in range(400)]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *texts]), (7, texts[0]), (None, texts[1])]
    docs_df = with_conflicting_columns(
        documents(spark, rows, 4), "pieces", "sequence_id"
    )
    config = PackingConfig(length=64, open_windows=6, max_padding=max_padding, pad_id=9)
    sequences = pack_documents(docs_df, vocabulary, config).collect()

    packed_tokens = Counter()
    for sequence in sequences:
        token_ids, end = np.frombuffer(sequence.token_ids, TOKEN_DTYPE).tolist(), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == end and length > 0
            assert max_padding < 64 or doc_tokens > 64 or length == doc_tokens
            end += length
            packed_tokens.update(
                (doc_id, doc_tokens, *token)
                for token in enumerate(token_ids[offset:end], start)
            )
        assert end == sequence.n_tokens <= 64
        assert token_ids[end:] == ([] if end.bit_count() == 1 else [9] * (64 - end))
    expected = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(token_ids), *token)
        for doc_id, token_ids in expected
        for token in enumerate(token_ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert packed_tokens.total() / (64 * len(sequences)) > (
        0.98 if max_padding == 2 else 0.9
    )


def test_uses_best_fit_and_evicts_fullest_window(spark, vocabulary):
    rows = [
        (doc_id, " a" * (n_tokens - 1))
        for doc_id, n_tokens in enumerate([6, 7, 2, 5, 4])
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    sequences_df = pack_documents(
        docs_df, vocabulary, PackingConfig(10, open_windows=2, max_padding=10)
    )
    packed_doc_ids = [
        [chunk.doc_id for chunk in row.pieces] for row in sorted(sequences_df.collect())
    ]
    assert packed_doc_ids == [[1, 2], [0, 4], [3]]


def test_partial_sequences_are_merged_across_partitions(spark, vocabulary):
    docs_df = documents(spark, [(doc_id, "a") for doc_id in range(8)], partitions=8)
    (sequence,) = pack_documents(docs_df, vocabulary).collect()
    assert sequence.n_tokens == 16 == len(sequence.token_ids) // TOKEN_DTYPE.itemsize


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert explode_chunks(pack_documents(documents(spark, []), vocabulary)).isEmpty()


def test_job_returns_chunks_with_token_checksums(spark, small_dir, ids_of):
    chunks_by_doc = defaultdict(list)
    for chunk in (
        jobs.pack_training_sequences(spark, small_dir).orderBy("start").collect()
    ):
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        token_ids = np.array(ids_of(doc["text"]), TOKEN_DTYPE)
        end = 0
        for chunk in chunks_by_doc[doc["doc_id"]]:
            assert (chunk.start, chunk.doc_tokens) == (end, len(token_ids))
            end += chunk.length
            assert chunk.ids_crc32 == zlib.crc32(token_ids[chunk.start : end])
        assert end == len(token_ids)
