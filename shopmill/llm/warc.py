"""Deterministic, sharded writer and reader for WARC archives.

Records are range-partitioned by URL into shards of roughly equal byte size. A task writes each
shard as a series of files, rolling over at a configured compressed size. Each file is written under
a temporary name and renamed once complete, and the archive exists once Spark has committed the
manifest that lists the files. The same pages always produce the same bytes regardless of input
partitioning, so task retries are idempotent.

The folder must be accessible to every executor through ``pyarrow.fs``: HDFS, an object store or
a shared mount.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    lit,
    lpad,
    min_by,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shopmill.llm.tables import checkpoint_step, get_shuffle_partitions
from shopmill.llm.warc_records import (
    CorruptArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from shopmill.llm.words import SLICE_BYTES, slice_by_text_size
from shopmill.operators.joins import join_aggregate
from shopmill.sources import files

MANIFEST_DIR = "manifest"

# Cap the shard count to bound the key sample. Past this limit, shards exceed their target size.
MAX_SHARDS = 1 << 15
_SAMPLES_PER_SHARD = 16
_SORT_KEY_CHARS = 200
_HEADER_BYTES = 500

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for writing an archive.

    Attributes:
        shard_bytes: target number of uncompressed bytes written per task.
        file_bytes: maximum compressed file size, exceeded only by a file with one oversized page.
        revisit_from: minimum payload size, in bytes, for deduplication.
        date: capture time written to every record; a naive datetime is treated as UTC.
        level: gzip compression level.
    """

    shard_bytes: int = 32 << 20
    file_bytes: int = 1 << 30
    revisit_from: int = 100
    date: datetime = datetime(1970, 1, 1)
    level: int = 6


def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record for each row of ``page_id, url, html`` and return the manifest.

    Identical payloads of at least ``revisit_from`` bytes are deduplicated: the page with the
    smallest id is written as a response and the others as revisits of it. Null ids sort last, ties
    are broken by URL, and exact duplicates of the selected page are also written as responses. Null
    html becomes an empty payload, a null URL is written as ``about:invalid``, and whitespace in a
    URL is percent-encoded. Payloads are never truncated. Other columns are ignored, and empty input
    produces an empty manifest.

    Raises ``FileExistsError`` if the folder already holds an archive. A failed write can be retried.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST_DIR}"):
        raise FileExistsError(f"{folder} already holds an archive")
    files.make_folder(spark, folder)
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("bigint"),
        "url",
        unhex(sha2(payload, 256)).alias("digest"),
        payload.alias("payload"),
    )
    page_index = checkpoint_step(
        records.withColumn("bytes", length("payload")).drop("payload")
    )
    # Each revisit marker sorts directly before its page, so payloads are shuffled only once.
    revisit_markers = _find_revisits(
        page_index.filter(col("bytes") >= layout.revisit_from)
    )
    num_shards, shard_id = _range_partition(page_index, layout.shard_bytes)
    manifest = (
        records.unionByName(revisit_markers, allowMissingColumns=True)
        .withColumn("shard", shard_id)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "url", "page_id", "digest", isnull("original"))
        .mapInArrow(
            partial(_write_shards, folder, layout), from_arrow_schema(_MANIFEST_SCHEMA)
        )
    )
    temp_path = f"{folder}/{MANIFEST_DIR}.{uuid.uuid4().hex}.tmp"
    manifest.write.parquet(temp_path)
    files.publish(spark, temp_path, f"{folder}/{MANIFEST_DIR}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file, records, bytes, sha256, first_url, last_url`` for each file in an archive."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/{MANIFEST_DIR}"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records of the files listed in the manifest, verifying their digests.

    The columns are ``page_id, url, record_type, record_id, refers_to_record, payload_bytes,
    payload, file``. A revisit has no payload; use ``resolve_revisits`` to fill it in.
    """
    manifest = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    read_partition = partial(_read_files, files.qualify_path(spark, folder))
    return manifest.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response and add that page's id as ``refers_to``."""
    responses = records.filter(col("record_type") == "response")
    response_lookup = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.filter(col("record_type") == "revisit").drop(*columns)
    resolved = revisits.join(response_lookup, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(page_index: DataFrame) -> DataFrame:
    """Return ``page_id, url, digest, original`` for pages that duplicate an earlier page's payload."""
    page_key = struct("page_id", "url")
    first_page = min_by(page_key, struct(isnull("page_id"), page_key))
    originals = (
        page_index.groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    duplicates = join_aggregate(page_index, originals, ["digest"]).filter(
        page_key != col("original")
    )
    return duplicates.select("page_id", "url", "digest", "original")


def _range_partition(page_index: DataFrame, shard_bytes: int) -> tuple[int, Column]:
    """Return the number of shards and a column expression for each row's shard id.

    Spark's own range bounds vary between runs. These bounds come from a hash-based sample weighted
    by byte size, so they depend only on the pages.
    """
    record_bytes = col("bytes") + _HEADER_BYTES
    total_bytes = page_index.agg(F.sum(record_bytes)).first()[0] or 1
    num_shards = min(-(-total_bytes // shard_bytes), MAX_SHARDS)
    # Page ids break ties within a URL. Flipping the sign bit makes their hex strings sort numerically.
    sortable_id = lpad(F.hex(col("page_id").bitwiseXOR(lit(-1 << 63))), 16, "0")
    url_prefix = substring(coalesce("url", lit("")), 1, _SORT_KEY_CHARS)
    sort_key = concat_ws("\0", url_prefix, sortable_id)
    if num_shards == 1:
        return 1, lit(0)
    bytes_per_sample = max(total_bytes // (num_shards * _SAMPLES_PER_SHARD), 1)
    sample = page_index.filter(
        pmod(xxhash64(sort_key), lit(bytes_per_sample)) < record_bytes
    )
    sample_keys = sorted(row[0] for row in sample.select(sort_key).distinct().collect())
    bounds = sorted(
        {
            sample_keys[i * len(sample_keys) // num_shards]
            for i in range(1, num_shards)
            if sample_keys
        }
    )

    @arrow_udf("int")
    def find_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    return len(bounds) + 1, find_shard(sort_key)


def _write_shards(
    folder: str, layout: ArchiveLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    utc_date = (
        layout.date.astimezone(timezone.utc) if layout.date.tzinfo else layout.date
    )
    date = utc_date.strftime("%Y-%m-%dT%H:%M:%SZ")
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_size(batch["payload"])
    )
    rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
        members = (
            (url, _gzip(record, layout.level))
            for url, record in _build_page_records(shard_rows, date)
        )
        yield pa.RecordBatch.from_pylist(
            list(_write_rolling_files(folder, shard_id, members, date, layout)),
            _MANIFEST_SCHEMA,
        )


def _build_page_records(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[str | None, bytes]]:
    for _, page_rows in groupby(rows, itemgetter("page_id", "url", "digest")):
        original, copy_counter = None, count()
        for row in page_rows:
            if row["original"]:
                original = row["original"]
            else:
                yield row["url"], build_page_record(
                    row, next(copy_counter), original, date
                )


def _write_rolling_files(
    folder: str,
    shard_id: int,
    members: Iterator[tuple[str | None, bytes]],
    date: str,
    layout: ArchiveLayout,
) -> Iterator[dict]:
    """Write a shard's gzip members to size-limited files, yielding a manifest entry per file."""
    fs, path = _resolve_filesystem(folder)
    url, member = next(members)
    for file_index in count():
        file_name = f"shard-{shard_id:05d}-{file_index:05d}.warc.gz"
        temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}.tmp"
        warcinfo = _gzip(build_warcinfo_record(file_name, date), layout.level)
        entry = {
            "file": file_name,
            "records": 0,
            "bytes": len(warcinfo),
            "first_url": url,
        }
        checksum = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            file.write(warcinfo)
            while member and (
                not entry["records"]
                or entry["bytes"] + len(member) <= layout.file_bytes
            ):
                file.write(member)
                checksum.update(member)
                entry["records"] += 1
                entry["bytes"] += len(member)
                entry["last_url"] = url
                url, member = next(members, (None, None))
        fs.move(temp_path, f"{path}/{file_name}")
        yield entry | {"sha256": checksum.hexdigest()}
        if not member:
            return


def _read_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        pages, buffered_bytes, record_count = [], 0, 0
        with fs.open_input_stream(f"{path}/{entry['file']}", compression=None) as file:
            for page in read_pages(file):
                pages.append(page | {"file": entry["file"]})
                record_count += 1
                buffered_bytes += len(page["payload"] or b"") + _HEADER_BYTES
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
                    pages, buffered_bytes = [], 0
        if record_count != entry["records"]:
            raise CorruptArchiveError(
                f"{entry['file']} has {record_count} of {entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)


def _gzip(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member with no timestamp."""
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    return compressor.compress(record) + compressor.flush()


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    # Hadoop formats mounted paths as unescaped file:/path URIs and uses the s3a scheme for S3.
    return FileSystem.from_uri(
        folder.removeprefix("file:").replace("s3a://", "s3://", 1)
    )
