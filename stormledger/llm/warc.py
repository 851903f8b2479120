"""Build and parse individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import base64
import hashlib
import json
import re
from collections.abc import Mapping
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADERS = re.compile(r"[\s\x00-\x1F\x7F<>]")
_AUTHORITY = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(:[0-9]+)?([^#]*)"
)


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used by web archives, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def escape_header_url(url: str) -> str:
    """Percent-encode whitespace, control characters and angle brackets in a URL."""
    return _UNSAFE_IN_HEADERS.sub(lambda match: quote(match[0]), url)


def build_record(
    headers: Mapping[str, object], payload: bytes, include_payload: bool
) -> bytes:
    """Build a WARC record for an HTTP response, with or without its payload. Headers set to None are omitted."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + _BLANK_LINE + (payload if include_payload else b"")
    fields = {
        **headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse a record into its WARC headers, HTTP headers and raw payload. Header names are lowercased."""
    if not record.startswith(b"WARC/"):
        raise ValueError("these bytes don't start a WARC record")
    headers, body = _split_headers(record)
    length = int(headers["content-length"])
    if len(body) < length:
        raise ValueError(f"the record {headers.get('warc-record-id')} is cut off")
    if headers.get("content-type", "").startswith("application/http"):
        return headers, *_split_headers(body[:length])
    return headers, {}, body[:length]


def format_index_line(url: str, date: str, fields: Mapping[str, object]) -> str:
    """Format a CDXJ line. The SURT-style key reverses the host's labels so that sorting groups URLs by site."""
    key = url.lower()
    if match := _AUTHORITY.match(key):
        host, port, path = match.groups("")
        key = f"{','.join(reversed(host.split('.')))}{port}){path or '/'}"
    return f"{key} {re.sub(r'[^0-9]', '', date)} {json.dumps({'url': url, **fields})}\n"


def parse_index_line(line: bytes) -> dict:
    """Parse the JSON fields of a CDXJ line."""
    return json.loads(line.split(b" ", 2)[2])


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body
