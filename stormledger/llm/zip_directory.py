"""Locate and read ZIP members using range reads, following PKWARE's APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from stormledger.llm.storage import read_range

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """The signature of a ZIP record type and the ``struct`` format of its fixed-size fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError(
                f"the ZIP file is damaged: expected the record {self.signature!r}"
            )
        return struct.unpack_from(self.layout, data, offset)


# Pad bytes (``x``) skip the signature and unused fields.
_END = _RecordLayout(b"PK\x05\x06", "<10xHIIH")
_END_64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_END_64 = _RecordLayout(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_EXTRA_HEADER = _RecordLayout(b"", "<HH")

_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11
_READ_BYTES = 1 << 20


class Member(NamedTuple):
    """Metadata for one file in a ZIP archive."""

    name: str
    method: int
    crc32: int
    size: int
    packed_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Return the members keyed by name, reading only the end of the file and its central directory."""
    entry_count, size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = {}
    for _ in range(entry_count):
        flags, method, crc32, compressed_size, size, *lengths, header_offset = (
            _CENTRAL_HEADER.unpack(directory, pos)
        )
        name_length, extra_length, _ = lengths
        pos += _CENTRAL_HEADER.size
        name = directory[pos : pos + name_length].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"the member {name} is encrypted")
        extra = directory[pos + name_length : pos + name_length + extra_length]
        members[name] = Member(
            name,
            method,
            crc32,
            *_resolve_zip64_values((size, compressed_size, header_offset), extra),
        )
        pos += sum(lengths)
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its directory entry."""
    fixed_size = _LOCAL_HEADER.size
    return (
        member.header_offset
        + fixed_size
        + sum(_LOCAL_HEADER.unpack(read_range(file, member.header_offset, fixed_size)))
    )


def stream_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the contents of a stored or deflated member in chunks, then verify its CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"the member {member.name} uses the unsupported method {member.method}"
        )
    start = data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for pos in range(0, member.packed_size, _READ_BYTES):
        chunk = read_range(
            file, start + pos, min(_READ_BYTES, member.packed_size - pos)
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise ValueError(f"the member {member.name} fails its checksum")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset, using the ZIP64 record if present."""
    locator = _END_64_LOCATOR
    tail_length = min(file.size(), locator.size + _END.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_length, tail_length)

    # The signature can also appear in the archive comment; the real record's comment ends exactly at EOF.
    pos = tail.rfind(
        _END.signature, 0, max(0, tail_length - _END.size + len(_END.signature))
    )
    while pos >= 0 and pos + _END.size + _END.unpack(tail, pos)[-1] != tail_length:
        pos = tail.rfind(_END.signature, 0, pos)
    if pos < 0:
        raise ValueError("this is not a ZIP file, or its end is missing")

    if pos >= locator.size and tail.startswith(locator.signature, pos - locator.size):
        (offset,) = locator.unpack(tail, pos - locator.size)
        return _END_64.unpack(read_range(file, offset, _END_64.size))
    return _END.unpack(tail, pos)[:3]


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores only overflowed values."""
    pos = 0
    while pos + _EXTRA_HEADER.size <= len(extra):
        header_id, length = _EXTRA_HEADER.unpack(extra, pos)
        pos += _EXTRA_HEADER.size
        if header_id == _ZIP64_EXTRA:
            zip64_values = list(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos)
            )
            return [
                zip64_values.pop(0) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += length
    return list(values)
