import gzip
import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from shopmill.llm import jobs
from shopmill.llm.definitions import ARCHIVED_PAGES
from shopmill.llm.warc import ArchiveLayout, read_warc, resolve_revisits, write_warc
from shopmill.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    query_multiset,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string, html string"
SMALL_FILE_LAYOUT = ArchiveLayout(shard_bytes=60_000, file_bytes=8_000)


def pages():
    """Generate synthetic pages, including a payload that mimics a WARC record and a header injection URL."""
    rng = random.Random(0)
    payloads = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4,
    ]
    payloads += [
        rng.randbytes(length).hex() for length in (20_000, *range(50, 900, 10))
    ]
    page_ids = rng.sample(range(-100, 900), 3 * len(payloads))
    urls = ["https://a.example/", "https://é.example/?q=1"]
    urls += [f"http://{i}.test/" for i in range(9)]
    rows = [
        (page_id, rng.choice([None, *urls]), html)
        for page_id, html in zip(page_ids, payloads * 3)
    ]
    return [
        *rows,
        *rows[15:30],
        (None, urls[0], payloads[20]),
        (999, "x\r\nWARC-Type: y", "z"),
    ]


def read_archives(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


def test_pages_round_trip_with_revisits_resolved(spark, out_dir):
    rows = pages()
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA), "payload", "digest", "shard"
    )
    write_warc(pages_df, out_dir, SMALL_FILE_LAYOUT)
    expected = Counter()
    for page_id, url, html in rows:
        payload = (html or "").encode()
        first_id = min(
            row[0]
            for row in rows
            if row[0] is not None and (row[2] or "") == (html or "")
        )
        refers_to = first_id if len(payload) >= 100 and page_id != first_id else None
        url = url and url.replace("\r\n", "%0D%0A").replace(" ", "%20")
        record_type = "response" if refers_to is None else "revisit"
        expected[page_id, url, payload, len(payload), record_type, refers_to] += 1
    records_df = resolve_revisits(read_warc(spark, out_dir), "payload")
    column_names = (
        "page_id",
        "url",
        "payload",
        "payload_bytes",
        "record_type",
        "refers_to",
    )
    assert collect_multiset(records_df, *column_names) == expected
    assert len(collect_multiset(records_df, "record_id")) == len(rows)


def test_files_are_deterministic_sorted_size_limited_and_listed_in_manifest(
    spark, tmp_path
):
    pages_df = create_literal_df(spark, pages(), SCHEMA)
    manifest = write_warc(
        pages_df.repartition(5), f"{tmp_path}/a b", SMALL_FILE_LAYOUT
    ).collect()
    write_warc(pages_df.orderBy("html"), f"{tmp_path}/again", SMALL_FILE_LAYOUT)
    files = read_archives(tmp_path / "a b")
    assert files == read_archives(tmp_path / "again")
    assert {entry.file: (entry.bytes, entry.sha256) for entry in manifest} == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert all(
        entry.bytes <= SMALL_FILE_LAYOUT.file_bytes or entry.records == 1
        for entry in manifest
    )
    assert 3 < len({name[:11] for name in files}) < len(files)
    assert not list(tmp_path.rglob("*.tmp"))
    warc_text = gzip.decompress(b"".join(files.values())).decode()
    urls = re.findall(r"\nWARC-Target-URI: (?!about:)(.*)\r", warc_text)
    assert urls == sorted(urls)
    assert warc_text.count("WARC-Type: warcinfo") == len(files)


def test_failed_write_can_be_retried_but_completed_write_cannot(spark, tmp_path):
    # Simulate stale files from a write that failed before publishing its manifest.
    (tmp_path / "shard-00000-00000.warc.gz").write_bytes(b"stale")
    (tmp_path / "shard-00007-00000.warc.gz").write_bytes(b"stale")
    pages_df = create_literal_df(spark, [(1, "https://a.example/", "hi")], SCHEMA)
    write_warc(pages_df, str(tmp_path))
    assert list(
        collect_multiset(read_warc(spark, str(tmp_path)), "page_id", "payload")
    ) == [(1, b"hi")]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_read_detects_corrupted_payload(spark, tmp_path):
    write_warc(
        create_literal_df(spark, [(1, "https://a.example/", "genuine")], SCHEMA),
        str(tmp_path),
    )
    (path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload.
    corrupted = gzip.decompress(path.read_bytes()).replace(b"genuine", b"altered")
    path.write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="does not match"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, out_dir):
    assert write_warc(create_literal_df(spark, [], SCHEMA), out_dir).isEmpty()
    assert read_warc(spark, out_dir).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_multiset(ARCHIVED_PAGES, sample_dir, "pages")
    assert collect_multiset(jobs.archive_pages(spark, sample_dir)) == expected
