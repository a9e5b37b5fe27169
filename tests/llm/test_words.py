import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmill.llm.arrays import iter_groups, align_batches_to_groups
from shopmill.llm.words import (
    SLICE_BYTES,
    WordIndex,
    rolling_hashes,
    slice_by_text_size,
)
from tests.llm.support import split_words

TEXTS = st.lists(
    st.none() | st.text("ab\x00é \n\x0b ", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, width):
    word_index = WordIndex(pa.array(["skipped", *texts], pa.string())[1:])
    assert word_index.counts.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    hashes = rolling_hashes(word_index.hashes(), width).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a", "b" * 2 * SLICE_BYTES, None, "c"])
    assert slice_by_text_size(texts) == [slice(0, 2), slice(2, 4)]
    assert slice_by_text_size(texts[:0]) == []


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 20)))
def test_groups_are_merged_across_batch_boundaries(values, split_points):
    values = sorted(values)
    batches = [
        pa.record_batch({"v": chunk})
        for chunk in np.split(np.array(values, int), sorted(split_points))
    ]
    groups = [group["v"].to_pylist() for group in iter_groups(batches, "v")]
    assert groups == [[value] * values.count(value) for value in sorted(set(values))]
    aligned = [
        batch["v"].to_pylist() for batch in align_batches_to_groups(batches, "v")
    ]
    assert sum(aligned, []) == values
    assert all(aligned) and sum(len(set(batch)) for batch in aligned) == len(groups)
