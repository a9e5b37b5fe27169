"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of open bins, and each chunk goes into the bin with the tightest
fit. If no bin fits and the open-bin limit is reached, the fullest bin is emitted to make room. Only
the bins still open at the end are shuffled, so that they can be merged across partitions.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import count, islice, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, substring, transform
from pyspark.sql.pandas.types import from_arrow_schema

from shopmill.llm.arrays import iter_groups
from shopmill.llm.tables import checkpoint_step
from shopmill.llm.tokenizing import TextEncoder
from shopmill.llm.words import LARGE_SLICE_BYTES, split_batches

TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_CHUNK_FIELDS, pa.int64()))),
        "left_over": pa.bool_(),
    }
)
_SEQUENCES_PER_BATCH = 512

# Each partition assigns sequence ids from its own range. The upper half of a range is reserved
# for sequences merged from the leftovers of that partition and subsequent ones.
_IDS_PER_PARTITION = 1 << 32
_PARTITIONS_PER_MERGE = 256


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        length: Maximum number of tokens per sequence.
        open_windows: Maximum number of open bins (unfinished sequences) per task.
        max_padding: If a bin must be emitted with more free space than this, it is first filled
            with the start of the chunk that did not fit. Set to ``length`` to split only
            documents that are longer than a sequence.
        end_id: End-of-document token id, appended to each document.
        pad_id: Token id used to pad a sequence to ``length``.
        pad_powers_of_two: Whether to pad a sequence whose token count is already a power of two.
    """

    length: int = 1024
    open_windows: int = 32
    max_padding: int = 8
    end_id: int = 0
    pad_id: int = 0
    pad_powers_of_two: bool = False

    def __post_init__(self):
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "length and open_windows must be positive, max_padding at least 0"
            )


def pack_documents(
    docs: DataFrame, tokenizer_json: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows and pack every token into exactly one sequence.

    Returns one row per sequence with a unique ``sequence_id``, ``n_tokens`` (excluding padding),
    ``token_ids`` (including padding, as little-endian uint32) and ``pieces``. Each entry of
    ``pieces`` describes a chunk: ``doc_id``, its ``start`` in the document, ``length``,
    ``doc_tokens`` and its ``offset`` in the sequence.

    A null or empty text produces only the end token, and a long text spans multiple sequences.
    Duplicate rows and rows with a null id are packed normally. Ties between bins go to the least
    recently used one. Other columns are ignored, and an empty input produces no sequences.
    The output is deterministic given the same rows and partitioning.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        chunks = _tokenize_batches(
            batches, TextEncoder(tokenizer_broadcast.value), config.end_id
        )
        packer = _BestFitPacker(config)
        sequence_ids = count(TaskContext.get().partitionId() * _IDS_PER_PARTITION)
        yield from _to_record_batches(
            packer.place_all(chunks), sequence_ids, config, left_over=False
        )
        yield from _to_record_batches(
            packer.windows, sequence_ids, config, left_over=True
        )

    def merge_leftovers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leftovers in iter_groups(batches, "first_id"):
            packer = _BestFitPacker(replace(config, open_windows=1))
            bins = [*packer.place_all(_unpack_sequences(leftovers)), *packer.windows]
            sequence_ids = count(leftovers["first_id"][0].as_py())
            yield from _to_record_batches(bins, sequence_ids, config, left_over=False)

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts_df = docs.select(col("doc_id").cast("bigint"), "text")
    packed_df = checkpoint_step(texts_df.mapInArrow(pack_partition, schema))
    sequence_id = col("sequence_id")
    ids_per_merge = _IDS_PER_PARTITION * _PARTITIONS_PER_MERGE
    merged_df = (
        packed_df.filter("left_over")
        .withColumn(
            "first_id",
            sequence_id - sequence_id % ids_per_merge + _IDS_PER_PARTITION // 2,
        )
        .repartition("first_id")
        .sortWithinPartitions("sequence_id")
        .mapInArrow(merge_leftovers, schema)
    )
    return packed_df.filter(~col("left_over")).unionByName(merged_df).drop("left_over")


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Return one row per chunk with ``sequence_id``, the chunk's fields and its ``token_ids``."""

    def with_tokens(chunk: Column) -> Column:
        start = chunk["offset"] * TOKEN_DTYPE.itemsize + 1
        length = chunk["length"] * TOKEN_DTYPE.itemsize
        tokens = substring("token_ids", start.cast("int"), length.cast("int"))
        return chunk.withField("token_ids", tokens)

    return sequences.select("sequence_id", inline(transform("pieces", with_tokens)))


@dataclass
class _Chunk:
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut_off(self, length: int) -> _Chunk:
        """Remove up to ``length`` leading tokens and return them as a new chunk."""
        head = _Chunk(
            self.doc_id, self.start, self.doc_tokens, self.ids[:length].copy()
        )
        self.start, self.ids = self.start + len(head.ids), self.ids[length:]
        return head


@dataclass
class _Bin:
    room: int
    pieces: list[_Chunk] = field(default_factory=list)

    def take_from(self, chunk: _Chunk) -> None:
        """Move as many tokens from ``chunk`` into this bin as will fit."""
        self.pieces.append(chunk.cut_off(self.room))
        self.room -= len(self.pieces[-1].ids)


class _BestFitPacker:
    """Best-fit bin packer. ``windows`` holds the open bins, sorted fullest first."""

    def __init__(self, config: PackingConfig):
        self._packing = config
        self.windows: list[_Bin] = []

    def place_all(self, chunks: Iterable[_Chunk]) -> Iterator[_Bin]:
        """Pack chunks in arrival order, yielding each bin as it is closed."""
        config = self._packing
        open_bins = self.windows
        get_free_space = attrgetter("room")
        for chunk in chunks:
            while size := len(chunk.ids):
                best_fit_idx = bisect_left(open_bins, size, key=get_free_space)
                if best_fit_idx < len(open_bins):
                    target_bin = open_bins.pop(best_fit_idx)
                elif size >= config.length or len(open_bins) < config.open_windows:
                    target_bin = _Bin(config.length)
                elif open_bins[0].room > config.max_padding:
                    target_bin = open_bins.pop(0)
                else:
                    yield open_bins.pop(0)
                    continue
                target_bin.take_from(chunk)
                if target_bin.room:
                    insort(open_bins, target_bin, key=get_free_space)
                else:
                    yield target_bin


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[_Chunk]:
    for batch in split_batches(batches, LARGE_SLICE_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        terminated_ids = np.insert(token_ids, offsets[1:], end_id)
        bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), bounds, strict=True
        ):
            yield _Chunk(doc_id, 0, end - start, terminated_ids[start:end])


def _unpack_sequences(sequences: pa.RecordBatch) -> Iterator[_Chunk]:
    for token_bytes, chunks in zip(
        sequences["token_ids"], sequences["pieces"], strict=True
    ):
        token_ids = np.frombuffer(token_bytes.as_buffer(), TOKEN_DTYPE)
        for chunk in chunks.as_py():
            chunk_token_ids = token_ids[
                chunk["offset"] : chunk["offset"] + chunk["length"]
            ]
            yield _Chunk(
                chunk["doc_id"], chunk["start"], chunk["doc_tokens"], chunk_token_ids
            )


def _to_record_batches(
    bins: Iterable[_Bin],
    sequence_ids: Iterator[int],
    config: PackingConfig,
    left_over: bool,
) -> Iterator[pa.RecordBatch]:
    pad_bytes = np.array(config.pad_id, TOKEN_DTYPE).tobytes()

    def to_row(packed_bin: _Bin) -> dict:
        chunks, num_tokens = [], 0
        for chunk in packed_bin.pieces:
            chunks.append(
                (
                    chunk.doc_id,
                    chunk.start,
                    len(chunk.ids),
                    chunk.doc_tokens,
                    num_tokens,
                )
            )
            num_tokens += len(chunk.ids)
        padding = (
            packed_bin.room
            if config.pad_powers_of_two or num_tokens.bit_count() > 1
            else 0
        )
        return {
            "sequence_id": next(sequence_ids),
            "n_tokens": num_tokens,
            "token_ids": b"".join(
                [*(chunk.ids for chunk in packed_bin.pieces), pad_bytes * padding]
            ),
            "pieces": chunks,
            "left_over": left_over,
        }

    rows = map(to_row, bins)
    while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)
