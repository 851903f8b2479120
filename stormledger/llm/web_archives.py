"""Write web pages as WARC records in WACZ-layout ZIP packages, and read them without extraction.

A package contains ``archive/*.warc.gz``, stored uncompressed with each record gzipped individually, and a CDXJ
index under ``indexes/``. The reader locates both through the ZIP central directory and loads the index as a
DataFrame of byte ranges. Filter that DataFrame to read only the matching ranges.
"""

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm import warc
from stormledger.llm.storage import (
    MANIFEST,
    create_file,
    resolve_folder_uri,
    unique_file_name,
    open_file,
    read_range,
)
from stormledger.llm.tasks import map_stream
from stormledger.llm.zip_directory import (
    STORED,
    data_offset,
    read_directory,
    stream_member,
)
from stormledger.operators.joins import lookup_join
from stormledger.operators.series import repartition_for_compute
from stormledger.sources.scratch import materialize

# Each package's index is sorted in memory, at about 300 bytes per record.
RECORDS_PER_PACKAGE = 100_000
# Records that start in the same split of a package are read by the same task.
READ_SPLIT_BYTES = 4 << 20
UNKNOWN_URL = "about:blank"

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
# Reading through a gap up to this size is cheaper than issuing another request.
_MAX_RANGE_GAP_BYTES = 64 << 10

_RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, record_id string, captured_at string,
    payload_digest string, payload_bytes bigint, refers_to bigint, payload binary
"""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a folder with no existing manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest page id is written as a
    response record and the rest as revisit records that refer to it. Rows tied for that id are all responses,
    and null ids sort lowest. Null html becomes an empty payload, and a null or empty URL becomes
    ``UNKNOWN_URL``. Other columns are ignored, and empty input produces an empty manifest. Records are
    timestamped with ``captured_at``, which defaults to the current time.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(
            F.nullif(F.make_valid_utf8("url"), F.lit("")), F.lit(UNKNOWN_URL)
        ).alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, since SHA-1 collisions can be crafted.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "content", "original.page_id AS original_id", "original.url AS original_url"
        )
    )
    captures = lookup_join(
        hashed_pages, materialize(originals, "original-pages"), ["content"]
    ).select(
        "page_id", "url", "payload", F.nullif("original_id", "page_id"), "original_url"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_packages,
        uri=resolve_folder_uri(pages.sparkSession, folder),
        date=date,
        limit=records_per_package,
    )
    map_stream(
        captures, write_partition, "file string, n_records bigint"
    ).write.parquet(f"{folder}/{MANIFEST}")


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each package that ``write_archives`` committed to a folder."""
    path = F.concat(F.lit(f"{resolve_folder_uri(spark, folder)}/"), "file")
    return spark.read.parquet(f"{folder}/{MANIFEST}").select(path.alias("path"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return each record's byte range, URL, media type and digest for the package URIs in ``path``."""
    schema = "path string, offset bigint, length bigint, url string, mime string, digest string"
    return map_stream(
        repartition_for_compute(packages.select("path").dropna(), "path"),
        _read_indexes,
        schema,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by the given ``read_index`` rows.

    A revisit record has a null ``payload`` but carries the original payload's digest and size, with the
    original page id in ``refers_to``. A corrupt package, record or payload raises an error.
    """
    ranges = index.select(
        "path",
        "offset",
        "length",
        F.expr(f"offset DIV {READ_SPLIT_BYTES}").alias("stretch"),
    )
    return map_stream(
        repartition_for_compute(ranges, "path", "stretch").sortWithinPartitions(
            "path", "offset"
        ),
        _read_ranges,
        _RECORD_SCHEMA,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records that ``write_archives`` wrote to a folder."""
    return read_records(read_index(list_packages(spark, folder)))


def _write_packages(
    captures: Iterator[tuple], uri: str, date: str, limit: int
) -> Iterator[tuple]:
    for _, batch in groupby(enumerate(captures), lambda pair: pair[0] // limit):
        file_name, index_lines, digest, offset = (
            unique_file_name("wacz"),
            [],
            hashlib.sha256(),
            0,
        )
        with create_file(f"{uri}/{file_name}") as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
                for _, capture in batch:
                    url, fields, record = _build_capture_record(*capture, date)
                    location = {
                        "filename": _ARCHIVE.rpartition("/")[2],
                        "offset": offset,
                        "length": len(record),
                    }
                    index_lines.append(
                        warc.format_index_line(url, date, fields | location)
                    )
                    archive.write(record)
                    digest.update(record)
                    offset += len(record)

            index = "".join(sorted(index_lines)).encode()
            package.writestr(_INDEX, index)
            resources = [
                {
                    "name": path.rpartition("/")[2],
                    "path": path,
                    "hash": f"sha256:{sha.hexdigest()}",
                    "bytes": size,
                }
                for path, sha, size in (
                    (_ARCHIVE, digest, offset),
                    (_INDEX, hashlib.sha256(index), len(index)),
                )
            ]
            descriptor = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(descriptor))
        yield file_name, len(index_lines)


def _build_capture_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
    date: str,
) -> tuple[str, dict, bytes]:
    """Return a page's escaped URL, index fields and gzipped WARC record."""
    url = warc.escape_header_url(url)
    digest = f"sha1:{warc.sha1_base32(payload)}"
    is_revisit = original_id is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "WARC-Page-Number": page_id,
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": warc.REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": warc.escape_header_url(original_url),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-Number": original_id,
        }
    record = zlib.compress(
        warc.build_record(headers, payload, not is_revisit), level=3, wbits=_GZIP_WBITS
    )
    return (
        url,
        {
            "mime": "warc/revisit" if is_revisit else "text/html",
            "status": 200,
            "digest": digest,
        },
        record,
    )


def _read_indexes(packages: Iterator[tuple]) -> Iterator[tuple]:
    for (path,) in packages:
        with open_file(path) as file:
            members = read_directory(file)
            archive_offsets = {
                name.removeprefix("archive/"): data_offset(file, member)
                for name, member in members.items()
                if name.startswith("archive/") and member.method == STORED
            }
            index_members = [
                member
                for name, member in members.items()
                if name.startswith("indexes/")
                and name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
            ]
            if not index_members:
                raise ValueError(f"{path} has no index")
            for member in index_members:
                chunks = stream_member(file, member)
                for line in _iter_index_lines(
                    _gunzip(chunks) if member.name.endswith(".gz") else chunks
                ):
                    entry = warc.parse_index_line(line)
                    if entry["filename"] not in archive_offsets:
                        raise ValueError(
                            f"{path} doesn't hold {entry['filename']} as a stored member"
                        )
                    offset = archive_offsets[entry["filename"]] + int(entry["offset"])
                    yield path, offset, int(entry["length"]), entry.get(
                        "url"
                    ), entry.get("mime"), entry.get("digest")


def _gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)


def _iter_index_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield index lines, skipping blank and metadata lines."""
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!")
        )


def _read_ranges(ranges: Iterator[tuple]) -> Iterator[tuple]:
    for (path, _), split in groupby(ranges, itemgetter(0, 3)):
        with open_file(path) as file:
            for range_group in _coalesce_ranges(
                (offset, offset + length) for _, offset, length, _ in split
            ):
                base_offset = range_group[0][0]
                data = read_range(
                    file, base_offset, max(end for _, end in range_group) - base_offset
                )
                yield from (
                    _parse_record_row(data[start - base_offset : end - base_offset])
                    for start, end in range_group
                )


def _coalesce_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Group nearby byte ranges so that each group can be fetched in one read. The input must be sorted."""
    groups = []
    for start, end in ranges:
        if not groups or start > groups[-1][-1][1] + _MAX_RANGE_GAP_BYTES:
            groups.append([])
        groups[-1].append((start, end))
    return groups


def _parse_record_row(data: bytes) -> tuple:
    headers, http_headers, payload = warc.parse_record(
        zlib.decompress(data, _GZIP_WBITS) if data.startswith(_GZIP_MAGIC) else data
    )
    algorithm, _, digest = headers.get("warc-payload-digest", "").rpartition(":")
    if headers["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
    else:
        expected_digest = digest
        digest = warc.sha1_base32(payload)
        size = len(payload)
        if (
            algorithm == "sha1"
            and len(expected_digest) == len(digest)
            and expected_digest != digest
        ):
            raise ValueError(
                f"the payload of {headers.get('warc-record-id')} fails its digest"
            )
    return (
        _parse_optional_int(headers.get("warc-page-number")),
        *(
            headers.get(f"warc-{name}")
            for name in ("target-uri", "type", "record-id", "date")
        ),
        digest or None,
        size,
        _parse_optional_int(headers.get("warc-refers-to-page-number")),
        payload,
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
