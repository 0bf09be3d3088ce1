"""Record serialization and archive parsing for the WARC 1.1 format (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_HTML_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Visit(NamedTuple):
    """The page id, URL and fetch time of a capture."""

    page_id: int | None
    url: str | None
    date: str


class Record(NamedTuple):
    """A parsed record. A response's digest is computed from its payload; a revisit's is read from its header."""

    record_type: str | None
    record_id: str | None
    page_id: int | None
    url: str | None
    date: str | None
    payload_digest: str | None
    refers_to_record: str | None
    http_head: bytes | None
    payload_bytes: int
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    visit: Visit, payload: bytes, http_head: bytes | None, original: Visit | None
) -> bytes:
    """Serialize a response record, or a revisit record without the payload if ``original`` is given."""
    digest = payload_digest(payload)
    head = http_head or _HTML_HEAD % len(payload)
    block = head + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(visit, digest),
        "WARC-Date": visit.date,
        "WARC-Target-URI": _escape_url(visit.url),
        "WARC-Page-ID": visit.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _escape_url(original.url)
        fields["WARC-Refers-To-Date"] = original.date
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_archive(content: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive. Raises ``ValueError`` or ``EOFError`` on corrupt data."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = _read_fields(stream)
        length = int(fields.get("content-length", "missing"))
        block = stream.read(length)
        if len(block) != length:
            raise EOFError("the archive ends inside a record")
        yield _to_record(fields, block)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, b""
    while line := stream.readline().rstrip(b"\r\n"):
        if line[:1].isspace() and fields:
            fields[name] += b" " + line.strip()
        else:
            name, _, value = line.partition(b":")
            fields[name] = value
    return {
        name.decode("latin-1").lower(): value.strip().decode(errors="replace")
        for name, value in fields.items()
    }


def _to_record(fields: dict[str, str], block: bytes) -> Record:
    head, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(_BLANK_LINE)
    declared_digest = (
        fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    page_id = fields.get("warc-page-id", "")
    return Record(
        record_type=fields.get("warc-type"),
        record_id=fields.get("warc-record-id"),
        page_id=int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None,
        url=fields.get("warc-target-uri"),
        date=fields.get("warc-date"),
        payload_digest=(
            declared_digest
            if fields.get("warc-type") == "revisit"
            else payload_digest(payload)
        ),
        refers_to_record=fields.get("warc-refers-to"),
        http_head=head,
        payload_bytes=len(payload),
        payload=payload,
    )


def _record_id(visit: Visit, digest: str) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((*visit, digest))).urn}>"


def _escape_url(url: str | None) -> str | None:
    return url and _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)
