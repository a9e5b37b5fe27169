"""Serialize and parse WARC 1.1 records, each a gzip member with newly computed headers and digests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Used for pages with a null URL, since the format requires a target URI.
PLACEHOLDER_URL = "about:invalid"

# Control characters and spaces would break a header line and never appear in a valid URL.
_PERCENT_ENCODING_TABLE = {code: f"%{code:02X}" for code in (*range(0x21), 0x7F)}


class CorruptArchiveError(ValueError):
    """Raised when a file's contents do not match its headers or the manifest."""


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id derived from ``key_parts``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: shopmill\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Mapping, copy_index: int, original: Mapping | None, date: str
) -> bytes:
    """Build a response record with the page's payload, or a revisit of ``original`` if given."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(
            page["page_id"], page["url"], page["digest"], copy_index, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    )
    if not original:
        return _serialize_record(headers, http_headers + page["payload"])
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": record_id(
            original["page_id"], original["url"], page["digest"], 0, date
        ),
        "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(headers, http_headers)


def read_pages(compressed_stream: BinaryIO) -> Iterator[dict]:
    """Yield a file's response and revisit records, verifying their SHA-256 digests."""
    with gzip.GzipFile(fileobj=compressed_stream, mode="rb") as file:
        while version := file.readline():
            if not version.startswith(b"WARC/"):
                raise CorruptArchiveError(f"a record begins with {version[:20]!r}")
            headers = _parse_headers(iter(lambda: file.readline().rstrip(b"\r\n"), b""))
            block = file.read(int(headers["content-length"]))
            if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise CorruptArchiveError(
                    f"record {headers['warc-record-id']} has the wrong length"
                )
            _verify_digest(headers, "warc-block-digest", block)
            if headers["warc-type"] in ("response", "revisit"):
                yield _parse_page(headers, block)


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    if headers["warc-type"] == "response":
        _verify_digest(headers, "warc-payload-digest", payload)
        length = len(payload)
    else:
        payload = None
        length = _parse_headers(http_headers.split(b"\r\n")[1:]).get("content-length")
    page_id = headers.get("warc-page-id")
    url = headers["warc-target-uri"]
    return {
        "page_id": page_id and int(page_id),
        "url": None if url == PLACEHOLDER_URL else url,
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": length and int(length),
        "payload": payload,
    }


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    digest = _format_digest(hashlib.sha256(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_headers(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    fields = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    expected = headers.get(header_name, "")
    if expected.startswith("sha256:") and expected != _format_digest(
        hashlib.sha256(content).digest()
    ):
        raise CorruptArchiveError(
            f"record {headers['warc-record-id']} does not match its {header_name}"
        )


def _format_digest(digest: bytes) -> str:
    return f"sha256:{base64.b32encode(digest).decode()}"


def _to_target_uri(url: str | None) -> str:
    return PLACEHOLDER_URL if url is None else url.translate(_PERCENT_ENCODING_TABLE)
