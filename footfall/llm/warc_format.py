"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member.

Serialization is deterministic, so writing the same page twice gives the same bytes. Three extension fields hold
data that the standard does not cover: `Page-Id`, `Refers-To-Page-Id`, and `Payload-Length`, the size of the
payload omitted from a revisit.
"""

from __future__ import annotations

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_COMPRESSION_LEVEL = 4


def info_record(file_name: str, date: str) -> bytes:
    """Build the compressed warcinfo record that starts a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id("file", file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: footfall\r\nformat: WARC File Format 1.1\r\n"
    )


def page_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """Build a compressed response record, or a revisit record if `refers_to` identifies a page with the same payload."""
    digest = _digest(payload)
    http_headers = _HTTP_HEAD % len(payload)
    fields = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-Id": page_id,
    }
    if refers_to is None:
        return _compress_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(refers_to, digest, date),
        "Refers-To-Page-Id": refers_to,
        "Payload-Length": len(payload),
    }
    return _compress_record(fields | revisit_fields, http_headers)


def read_pages(archive: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a compressed file, raising an error on a corrupt record."""
    with gzip.open(archive) as stream:
        while version := stream.readline():
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = stream.read(int(fields.get("Content-Length", 0)))
            is_well_formed = (
                version == _VERSION and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
            )
            if not is_well_formed or fields.get("WARC-Block-Digest") != _digest(block):
                raise ValueError(f"damaged WARC record {fields.get('WARC-Record-ID')}")
            if fields["WARC-Type"] in (RESPONSE, REVISIT):
                yield _parse_page(fields, block)


def _parse_page(fields: Mapping[str, str], block: bytes) -> dict:
    page = {
        "page_id": int(fields["Page-Id"]),
        "target_uri": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    }
    if page["record_type"] == REVISIT:
        return page | {
            "payload_bytes": int(fields["Payload-Length"]),
            "refers_to": int(fields["Refers-To-Page-Id"]),
        }
    payload = block.partition(_BLANK_LINE)[2]
    if _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"damaged payload in WARC record {fields['WARC-Record-ID']}")
    return page | {"payload_bytes": len(payload), "payload": payload}


def _compress_record(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    return gzip.compress(
        _VERSION + header + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"
