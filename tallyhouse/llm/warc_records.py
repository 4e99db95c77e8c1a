"""Build and parse WARC 1.1 records, deriving every header from the record's content."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import quote

# Constants defined by the WARC 1.1 specification.
_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_NO_URL = "about:blank"


class Page(NamedTuple):
    """Identifies a record's page. ``copy`` distinguishes records with the same page and payload."""

    page_id: int | None
    url: str | None
    copy: int = 0

    def target(self) -> str:
        """Return a header-safe URL, with spaces, line breaks and non-ASCII percent-encoded."""
        return quote(self.url, safe=string.punctuation) if self.url else _NO_URL


def build_warcinfo_record(
    shard: int, file_index: int, first_page: Page, date: str
) -> bytes:
    """Build the warcinfo record that starts each file."""
    block = f"software: tallyhouse\r\nformat: WARC File Format 1.1\r\npart: {shard}.{file_index}\r\n"
    fields = {"Content-Type": "application/warc-fields"}
    return _build_record(
        "warcinfo",
        _make_record_id(first_page, block, date),
        date,
        fields,
        block.encode(),
    )


def build_page_record(page: Page, payload: bytes, original: Page, date: str) -> bytes:
    """Build a response record, or a revisit with no payload if ``page`` isn't the ``original``."""
    digest = _digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Target-URI": page.target(),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if page == original:
        return _build_record(
            "response",
            _make_record_id(page, digest, date),
            date,
            fields,
            block + payload,
        )
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _make_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_record(
        "revisit", _make_record_id(page, digest, date), date, fields, block
    )


def read_pages(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield responses and revisits from a decompressed stream; raise on a bad length or digest."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = _read_fields(iter(stream.readline, b""))
        block = stream.read(int(fields["content-length"]))
        if (
            stream.read(4) != _RECORD_END
            or _digest(block) != fields["warc-block-digest"]
        ):
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_page_row(fields, block)


def _parse_page_row(fields: Mapping[str, str], block: bytes) -> dict[str, Any]:
    http_header, _, payload = block.partition(_RECORD_END)
    is_response = fields["warc-type"] == "response"
    if is_response and _digest(payload) != fields["warc-payload-digest"]:
        raise ValueError(
            f"record {fields['warc-record-id']} has a wrong payload digest"
        )
    page_id = fields.get("warc-page-id")
    refers_to = fields.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "payload_bytes": int(
            _read_fields(iter(http_header.split(b"\r\n")[1:]))["content-length"]
        ),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "url": fields["warc-target-uri"],
        "payload": payload if is_response else None,
    }


def _read_fields(lines: Iterator[bytes]) -> dict[str, str]:
    fields = {}
    while line := next(lines, b"").strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _build_record(
    record_type: str, record_id: str, date: str, fields: Mapping[str, Any], block: bytes
) -> bytes:
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in header.items() if value is not None
    )
    return b"".join([_VERSION, lines.encode(), b"\r\n", block, _RECORD_END])


def _make_record_id(page: Page, content: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((*page, content, date))).urn}>"


def _digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"
