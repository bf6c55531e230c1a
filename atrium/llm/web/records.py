"""WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import uuid
import zlib
from typing import NamedTuple

from atrium.llm.web.urls import to_target_uri

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# WARC extension field that stores the page's id in the source table.
PAGE_ID = "Atrium-Page-Id"

_HEADER_TERMINATOR = b"\r\n\r\n"


class Page(NamedTuple):
    page_id: int | None
    url: str | None


class Record(NamedTuple):
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message in the content block."""
        return self.block.partition(_HEADER_TERMINATOR)[2]

    @property
    def page_id(self) -> int | None:
        return int(self.fields[PAGE_ID]) if PAGE_ID in self.fields else None

    def compress(self, level: int) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return gzip.compress(
            _HEADER_TERMINATOR.join([header.encode(), self.block, b""]), level, mtime=0
        )


def parse_record(gzip_member: bytes) -> Record:
    """Parse a record from one gzip member, raising an error if it is corrupt or truncated."""
    header, _, rest = zlib.decompress(gzip_member, wbits=31).partition(
        _HEADER_TERMINATOR
    )
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or rest[length:] != _HEADER_TERMINATOR:
        raise ValueError("Not a whole WARC record")
    return Record(fields, rest[:length])


def build_warcinfo_record(file_name: str, date: str) -> Record:
    """Build the ``warcinfo`` record written at the start of a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: atrium\r\nformat: WARC File Format 1.1\r\n")


def build_capture_record(
    page: Page, date: str, digest: str, size: int, payload: bytes | None, original: Page
) -> Record:
    """Build a response record, or a revisit record of ``original`` if ``payload`` is None."""
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _make_record_id(*page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": to_target_uri(page.url),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if page.page_id is not None:
        fields[PAGE_ID] = str(page.page_id)
    if payload is None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(*original, date, digest)
        fields["WARC-Refers-To-Target-URI"] = to_target_uri(original.url)
        fields["WARC-Refers-To-Date"] = date
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return Record(fields, http_header.encode() + _HEADER_TERMINATOR + (payload or b""))


def _make_record_id(*key_parts: object) -> str:
    """Derive a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"
