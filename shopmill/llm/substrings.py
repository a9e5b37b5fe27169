"""Substring deduplication: remove passages seen in an earlier document, using fixed-block anchors.

1. Split each document into non-overlapping anchor blocks of half a window. Every window contains
   at least one complete anchor of the document in which it first occurs.
2. Probe the anchors with the rolling hash of every half window. Only a short fingerprint is
   shuffled, so there are a few false positives but no false negatives.
3. Extend each hit left and right to all full windows that contain it, and compare those windows.
   Overlapping or adjacent confirmed windows are merged into maximal repeats.

Documents are never compared pairwise, so the cost of a passage is linear in its occurrences. Probes
are packed into one message per input slice and hash bucket. Duplicates within a slice are resolved
map-side and sent only once.

The numbers of slices and buckets both grow with the corpus. When messages would shrink to a few
entries each, they are routed through relays, an intermediate aggregation stage. Each relay serves
the square root of the number of slices and of buckets, and resolves duplicates among its slices.
This avoids skew: no single task collects all occurrences of a frequent passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, pmod
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from shopmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    iter_groups,
    mix64,
    concat_ranges,
    run_boundaries,
)
from shopmill.llm.tables import (
    KEY_TYPE,
    to_keyed_rows,
    to_keyed_texts,
    checkpoint_step,
    get_shuffle_partitions,
    unwrap_rows,
)
from shopmill.llm.words import (
    LARGE_SLICE_BYTES,
    WordIndex,
    split_batches,
    combine_hashes,
    rolling_hashes,
    slice_by_text_size,
    utf8_bytes,
)

_KEY_ARROW_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": _SPANS_TYPE,
    }
)

# Requests carry entries in ``load``; responses carry the positions of the entries that matched.
# Each slice also sends itself a local message, with a negative bucket, that lists its documents.
# A relay acts as a bucket for its slices and as a slice for its buckets; its local message lists
# those slices in ``first``.
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "slice": pa.int64(),
        "load": pa.binary(),
        "keys": pa.list_(_KEY_ARROW_TYPE),
        "first": pa.list_(pa.int64()),
    }
)
_POSITION_DTYPE = np.dtype("<u4")

# The upper 32 bits hold the entry's bucket until it reaches a relay, and its sender index after that.
_RELAYED_POSITION_DTYPE = np.dtype("<i8")
_FIRST_RELAY_ID = 1 << 62

# At this bucket count, a slice has about ten entries per bucket.
MAX_DIRECT_BUCKETS = 1 << 16


def deduplicate_substrings(
    docs: DataFrame, window: int = 50, direct_buckets: int = MAX_DIRECT_BUCKETS
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Returns every row of ``docs`` with its ``text`` deduplicated, plus ``n_words``, ``n_removed`` and
    ``repeats`` (the removed spans as half-open ``[start, end)`` word indices). These three replace
    existing columns of the same name. Windows are matched against the original input, and words are
    compared without normalization, using hashes of at least 64 bits. Each span is removed with its
    trailing whitespace; all other whitespace is preserved.

    Texts that are null, empty or shorter than a window are unchanged. Passages repeated only within
    one document, or among rows with the same id, are kept. Null ids sort last.
    Empty input produces empty output.

    One bucket is used per 4 MiB of text. Above ``direct_buckets`` buckets, the shuffle goes through
    relays, which gives the same result while shuffling more bytes in far fewer rows.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    texts = to_keyed_texts(docs)
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        4 * get_shuffle_partitions(docs.sparkSession), text_bytes // LARGE_SLICE_BYTES
    )
    num_lanes = math.isqrt(num_buckets) if num_buckets > direct_buckets else 0
    anchor_hits = _find_matches(
        texts, _Exchange(_AnchorProbe(window), num_buckets, num_lanes)
    )
    candidates = texts.dropDuplicates(["key"]).join(anchor_hits, "key")
    duplicates = _find_matches(
        candidates, _Exchange(_MatchExtension(window), num_buckets, num_lanes)
    )
    dedup_result = _remove_spans(col("row.text"), col("matches"), window)
    # Use a shuffled hash join to avoid sorting the texts.
    joined = to_keyed_rows(docs).join(duplicates.hint("shuffle_hash"), "key", "left")
    joined = joined.select("row", dedup_result.alias("cut"))
    new_columns = {
        name: col("cut")[name] for name in ("n_words", "n_removed", "repeats")
    }
    return unwrap_rows(joined, text=coalesce("cut.text", "row.text"), **new_columns)


@dataclass(frozen=True)
class _AnchorProbe:
    """Match half windows: a position matches if it shares its hash with an anchor (rank 0)."""

    window: int

    print_type, rank_type = "<u4", "u1"

    def list_entries(
        self, docs: pa.RecordBatch, words: WordIndex
    ) -> tuple[np.ndarray, ...]:
        block_size = (self.window + 1) // 2
        probe_counts = np.where(
            words.counts >= self.window, words.counts - block_size + 1, 0
        )
        positions = concat_ranges(words.first[:-1], probe_counts)
        hashes = rolling_hashes(words.hashes(), block_size)[positions]
        is_unaligned = (
            positions - np.repeat(words.first[:-1], probe_counts)
        ) % block_size > 0
        return hashes, hashes.astype(np.uint32), positions, is_unaligned.view(np.uint8)

    def settle(self, groups: _HashGroups) -> tuple[np.ndarray, np.ndarray]:
        return groups.size > 1, groups.is_first

    def matches(self, groups: _HashGroups) -> np.ndarray:
        return (groups.size > 1) & (groups.lowest == 0)


@dataclass(frozen=True)
class _MatchExtension:
    """Verify full windows around anchor hits: a window matches if it also occurs under a lower id."""

    window: int

    print_type, rank_type = "<u8", "<i8"

    def list_entries(
        self, docs: pa.RecordBatch, words: WordIndex
    ) -> tuple[np.ndarray, ...]:
        block_size = (self.window + 1) // 2
        max_shift = self.window // 2
        doc_idx, starts, ends = _flatten_spans(docs["matches"], words)
        starts = np.maximum(starts - max_shift, words.first[doc_idx])
        ends = np.minimum(ends, words.first[doc_idx + 1] - self.window + 1)
        doc_idx, starts, ends = _merge_spans(doc_idx, starts, ends)
        positions = concat_ranges(starts, ends - starts)
        block_hashes = rolling_hashes(words.hashes(), block_size)
        left = block_hashes[positions]
        right = block_hashes[positions + max_shift]
        doc_ids = (
            docs["key"].field("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        )
        ranks = np.repeat(doc_ids[doc_idx], ends - starts)
        return (
            combine_hashes(left, right),
            combine_hashes(right, left),
            positions,
            ranks,
        )

    def settle(self, groups: _HashGroups) -> tuple[np.ndarray, np.ndarray]:
        is_duplicate = self.matches(groups)
        return is_duplicate, ~is_duplicate

    def matches(self, groups: _HashGroups) -> np.ndarray:
        return groups.rank > groups.lowest


class _HashGroups:
    """Entries sorted by hash (via ``order``), each with the size and minimum rank of its hash group."""

    def __init__(self, hashes: np.ndarray, ranks: np.ndarray):
        self.order = np.argsort(hashes)
        self.hashes, self.rank = hashes[self.order], ranks[self.order]
        bounds = run_boundaries(self.hashes)
        sizes = np.diff(bounds)
        self.size = np.repeat(sizes, sizes)
        self.lowest = np.repeat(np.minimum.reduceat(self.rank, bounds[:-1]), sizes)
        self.is_first = np.zeros(len(hashes), bool)
        self.is_first[bounds[:-1]] = True


@dataclass(frozen=True)
class _Exchange:
    """Shuffle configuration for one matching step.

    Attributes:
        step: produces entries as hash, fingerprint, position and rank. It decides which entries
            are resolved locally, which must be shuffled, and which match within a complete bucket.
        lanes: the number of groups that slices are hashed into, and also the number of buckets
            that one relay serves for one such group; 0 disables relays.
    """

    step: _AnchorProbe | _MatchExtension
    buckets: int
    lanes: int

    @property
    def entry(self) -> np.dtype:
        step = self.step
        position_dtype = _RELAYED_POSITION_DTYPE if self.lanes else _POSITION_DTYPE
        return np.dtype(
            [
                ("print", step.print_type),
                ("place", position_dtype),
                ("rank", step.rank_type),
            ]
        )


def _find_matches(texts: DataFrame, exchange: _Exchange) -> DataFrame:
    """Return ``key, matches``: the spans of matching positions for each document that has any."""
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    num_partitions = get_shuffle_partitions(texts.sparkSession)

    def partition_by_bucket(messages: DataFrame) -> DataFrame:
        partition_id = pmod("bucket", lit(num_partitions)).cast("int")
        return messages.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("bucket")

    def partition_by_slice(messages: DataFrame) -> DataFrame:
        return messages.repartition("slice").sortWithinPartitions("slice", "bucket")

    # Sort so that a recomputed partition is split into the same slices.
    sorted_texts = texts.sortWithinPartitions("key.doc_id", "key.text_hash")
    messages = sorted_texts.mapInArrow(partial(_emit_entries, exchange), schema)
    if exchange.lanes:
        messages = partition_by_bucket(messages).mapInArrow(
            partial(_relay_entries, exchange), schema
        )
    messages = partition_by_bucket(messages).mapInArrow(
        partial(_match_entries, exchange), schema
    )
    if exchange.lanes:
        messages = partition_by_slice(messages).mapInArrow(_relay_matches, schema)
    return checkpoint_step(
        partition_by_slice(messages)
        .mapInArrow(
            _collect_matches,
            f"key {KEY_TYPE}, matches {from_arrow_type(_SPANS_TYPE).simpleString()}",
        )
        .dropDuplicates(["key"])
    )


def _emit_entries(
    exchange: _Exchange, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    step = exchange.step
    num_lanes = exchange.lanes
    slices = split_batches(batches, LARGE_SLICE_BYTES)
    for slice_id, docs in enumerate(slices, TaskContext.get().partitionId() << 32):
        words = WordIndex(docs["text"])
        hashes, fingerprints, positions, ranks = step.list_entries(docs, words)
        groups = _HashGroups(hashes, ranks)
        is_local_match, should_send = step.settle(groups)
        local_matches = positions[groups.order[is_local_match]].astype(_POSITION_DTYPE)
        send_idx = groups.order[should_send]
        keys = to_list_array(docs["key"].cast(_KEY_ARROW_TYPE), [0, len(docs)])
        yield _build_local_message(slice_id, local_matches, keys, words.first)

        entries = np.empty(len(send_idx), exchange.entry)
        entries["print"], entries["place"] = fingerprints[send_idx], positions[send_idx]
        entries["rank"] = groups.lowest[should_send]
        bucket_ids = ((groups.hashes[should_send] >> 32) * exchange.buckets >> 32).view(
            np.int64
        )
        if num_lanes:
            entries["place"] |= bucket_ids << 32
            lane = int(mix64(np.array([slice_id], np.uint64))[0]) % num_lanes
            bucket_ids = _FIRST_RELAY_ID + bucket_ids - bucket_ids % num_lanes + lane
        yield _pack_entries(entries, bucket_ids, slice_id)


def _relay_entries(
    exchange: _Exchange, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for messages in iter_groups(batches, "bucket"):
        relay_id = messages["bucket"][0].as_py()
        if relay_id < 0:
            yield messages
            continue
        # Sort so that a recomputed relay assigns the same sender indices.
        messages = messages.sort_by("slice")
        entries, offsets = _unpack_entries(messages, exchange)
        entries, bucket_ids = entries.copy(), entries["place"] >> 32
        sender_idx = np.repeat(np.arange(len(messages)), np.diff(offsets))
        entries["place"] = sender_idx << 32 | entries["place"].astype(_POSITION_DTYPE)
        groups = _HashGroups(
            entries["print"] ^ bucket_ids.view(np.uint64) << 32, entries["rank"]
        )
        is_local_match, should_send = exchange.step.settle(groups)
        local_matches = entries["place"][groups.order[is_local_match]]
        send_idx = groups.order[should_send]
        yield _build_local_message(
            relay_id, local_matches, [None], messages["slice"].to_numpy()
        )

        entries["rank"][send_idx] = groups.lowest[should_send]
        send_idx = send_idx[np.argsort(bucket_ids[send_idx])]
        yield _pack_entries(entries[send_idx], bucket_ids[send_idx], relay_id)


def _match_entries(
    exchange: _Exchange, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for messages in iter_groups(batches, "bucket"):
        bucket_id = messages["bucket"][0].as_py()
        if bucket_id < 0:
            yield messages
            continue
        entries, offsets = _unpack_entries(messages, exchange)
        groups = _HashGroups(entries["print"].copy(), entries["rank"].copy())
        match_idx = np.sort(groups.order[exchange.step.matches(groups)])
        bounds = match_idx.searchsorted(offsets)
        positions = to_binary_array(entries["place"][match_idx], bounds)
        yield _build_messages(
            bucket_id, messages["slice"].to_numpy(), positions
        ).filter(np.diff(bounds) > 0)


def _relay_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for messages in iter_groups(batches, "slice"):
        relay_id = messages["slice"][0].as_py()
        if relay_id < _FIRST_RELAY_ID:
            yield messages
            continue
        positions = np.sort(
            utf8_bytes(messages["load"])[0].view(_RELAYED_POSITION_DTYPE)
        )
        bounds = run_boundaries(positions >> 32)
        sender_ids = messages["first"][0].values.to_numpy()[
            positions[bounds[:-1]] >> 32
        ]
        yield _build_messages(
            relay_id,
            sender_ids,
            to_binary_array(positions.astype(_POSITION_DTYPE), bounds),
        )


def _collect_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for messages in iter_groups(batches, "slice"):
        keys = messages["keys"][0].values
        doc_offsets = messages["first"][0].values.to_numpy()
        positions = np.sort(
            utf8_bytes(messages["load"])[0].view(_POSITION_DTYPE)
        ).astype(np.int64)
        doc_idx, starts, ends = _merge_spans(
            doc_offsets.searchsorted(positions, "right") - 1, positions, positions + 1
        )
        bounds = run_boundaries(doc_idx)
        spans = _to_span_array(
            starts - doc_offsets[doc_idx], ends - doc_offsets[doc_idx], bounds
        )
        yield pa.record_batch(
            {"key": keys.take(doc_idx[bounds[:-1]]), "matches": spans}
        )


def _build_local_message(
    slice_id: int, local_matches: np.ndarray, keys: pa.Array | list, lookup: np.ndarray
) -> pa.RecordBatch:
    lookup_list = to_list_array(lookup, [0, len(lookup)])
    return pa.record_batch(
        [[-1 - slice_id], [slice_id], [local_matches.tobytes()], keys, lookup_list],
        _MESSAGE_SCHEMA,
    )


def _pack_entries(
    entries: np.ndarray, bucket_ids: np.ndarray, slice_id: int
) -> pa.RecordBatch:
    """Pack each run of consecutive entries with the same bucket into one message."""
    bounds = run_boundaries(bucket_ids)
    return _build_messages(
        bucket_ids[bounds[:-1]], slice_id, to_binary_array(entries, bounds)
    )


def _unpack_entries(
    messages: pa.RecordBatch, exchange: _Exchange
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated entries of all messages and the per-message offsets."""
    content, offsets = utf8_bytes(messages["load"])
    return content.view(exchange.entry), offsets // exchange.entry.itemsize


def _build_messages(
    bucket_ids: np.ndarray | int, slice_ids: np.ndarray | int, payloads: pa.Array
) -> pa.RecordBatch:
    routing_columns = [
        np.full(len(payloads), ids, np.int64) for ids in (bucket_ids, slice_ids)
    ]
    null_columns = [
        pa.nulls(len(payloads), _MESSAGE_SCHEMA.field(name).type)
        for name in ("keys", "first")
    ]
    return pa.record_batch([*routing_columns, payloads, *null_columns], _MESSAGE_SCHEMA)


def _remove_spans(text: Column, duplicate_windows: Column, window: int) -> Column:
    """Return a struct of the remaining text (null if unchanged), word counts and removed spans."""

    @arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_duplicate_spans(texts: pa.Array, matches: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans_in_slice(texts[rows], matches[rows], window)
                for rows in slice_by_text_size(texts)
            ]
        )

    # Mark as nondeterministic so that a downstream filter on the counts does not run the UDF twice.
    return remove_duplicate_spans.asNondeterministic()(text, duplicate_windows)


def _remove_spans_in_slice(texts: pa.Array, matches: pa.Array, window: int) -> pa.Array:
    words = WordIndex(texts)
    doc_idx, starts, ends = _flatten_spans(matches, words)
    doc_idx, starts, ends = _merge_spans(doc_idx, starts, ends + window - 1)
    word_starts = np.append(words.starts, len(words.content))
    byte_starts = word_starts[starts]
    byte_ends = np.minimum(word_starts[ends], words.offsets[doc_idx + 1])
    cleaned_texts: list[bytes | None] = [None] * len(texts)
    for low, high in pairwise(run_boundaries(doc_idx)):
        doc_start, doc_end = words.offsets[doc_idx[low] : doc_idx[low] + 2]
        retained_ranges = zip(
            [doc_start, *byte_ends[low:high]],
            [*byte_starts[low:high], doc_end],
            strict=True,
        )
        cleaned_texts[doc_idx[low]] = b"".join(
            words.content[start:stop] for start, stop in retained_ranges
        )
    removed_counts = np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64)
    bounds = doc_idx.searchsorted(np.arange(len(texts) + 1))
    spans = _to_span_array(
        starts - words.first[doc_idx], ends - words.first[doc_idx], bounds
    )
    text = pa.array(cleaned_texts, pa.binary()).view(pa.string())
    return pa.StructArray.from_arrays(
        [text, words.counts, removed_counts, spans], fields=list(_DEDUP_RESULT_TYPE)
    )


def _flatten_spans(spans: pa.ListArray, words: WordIndex) -> tuple[np.ndarray, ...]:
    """Return each span's document index, start and end, with word positions relative to the slice."""
    doc_idx = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        field.to_numpy() + words.first[doc_idx] for field in spans.flatten().flatten()
    )
    return doc_idx, starts, ends


def _merge_spans(
    doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per document. Starts and ends must both be ascending."""
    is_boundary = np.ones(len(doc_idx) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return doc_idx[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _to_span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )
