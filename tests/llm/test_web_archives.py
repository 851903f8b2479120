"""Tests for writing and range-reading ZIP-packaged web archives (WACZ). All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from stormledger.llm.web_archives import (
    list_packages,
    read_archives,
    read_index,
    read_records,
    write_archives,
)
from stormledger.llm.zip_directory import read_directory, stream_member
from tests.comparing import assert_rows
from tests.llm.corpora import create_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
ZIP_MEMBERS = {
    "archive/é.warc": b"stored " * 50,
    "empty": b"",
    "indexes/index.cdx": b"deflated " * 500_000,
}


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_zip(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, contents in members.items():
            package.writestr(
                name,
                contents,
                zipfile.ZIP_DEFLATED if name.endswith("cdx") else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_locates_every_member(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    data = build_zip(
        ZIP_MEMBERS, comment=b"PK\x05\x06 in a comment that is long enough to mislead"
    )
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    assert {
        name: b"".join(stream_member(file, member))
        for name, member in read_directory(file).items()
    } == ZIP_MEMBERS


def test_rejects_corrupt_packages():
    data = build_zip(ZIP_MEMBERS)
    for corrupt_data in (b"", b"not a package" * 10, data[:-5]):
        with pytest.raises(ValueError, match="not a ZIP file"):
            read_directory(pa.BufferReader(corrupt_data))
    file = pa.BufferReader(data.replace(b"stored", b"Stored", 1))
    with pytest.raises(ValueError, match="checksum"):
        list(stream_member(file, read_directory(file)["archive/é.warc"]))


def test_edge_case_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"
    cases = [
        ((1, "http://example.com/a", adversarial_html), 9),
        ((9, "http://example.com/b\r\nWARC-Type: revisit", adversarial_html), None),
        ((9, "http://example.com/b", adversarial_html), None),
        ((None, "", adversarial_html), 9),
        ((2, None, None), 3),
        ((3, "no url at all", ""), None),
        ((-4, "http://example.com/long", "long " * 2_000_000), None),
        ((None, None, "alone"), None),
    ]
    pages = create_df(
        spark, [(*page, "x") for page, _ in cases], f"{PAGE_SCHEMA}, payload string"
    )
    write_archives(pages, str(tmp_path), records_per_package=2)

    expected = []
    for (page_id, _, html), refers_to in cases:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        expected.append(
            (
                page_id,
                record_type,
                digest(payload),
                len(payload),
                refers_to,
                stored_payload,
            )
        )
    assert_rows(
        read_archives(spark, str(tmp_path)).drop("url", "record_id", "captured_at"),
        expected,
    )

    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = create_df(
        spark,
        [(1, "a", "éé"), (2, "b", "éé"), (3, "c", "abc"), (4, "d", "abc")],
        PAGE_SCHEMA,
    )
    write_archives(pages, str(tmp_path), min_revisit_bytes=4)
    records = read_archives(spark, str(tmp_path))
    assert_rows(
        records.select("page_id", "refers_to"),
        [(1, 2), (2, None), (3, None), (4, None)],
    )


def test_reads_only_requested_byte_ranges(spark, tmp_path):
    pages = create_df(
        spark,
        [(n, f"http://example.com/{n}", f"page {n}") for n in range(3)],
        PAGE_SCHEMA,
        partitions=1,
    )
    write_archives(pages, str(tmp_path))
    index = read_index(list_packages(spark, str(tmp_path)))
    (path,) = tmp_path.glob("*.wacz")
    data = bytearray(path.read_bytes())
    data[index.filter("url LIKE '%/1'").first().offset + 40] ^= 0xFF
    path.write_bytes(data)

    assert_rows(
        read_records(index.filter("url NOT LIKE '%/1'")).select("payload"),
        [(b"page 0",), (b"page 2",)],
    )
    with pytest.raises(PythonException):
        read_records(index).collect()


def test_reads_third_party_package(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:note\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    entries = (
        {"filename": "plain.warc", "offset": str(offset), "length": str(len(record))}
        for offset in (0, len(record))
    )
    index = b"".join(
        gzip.compress(f"urn:note 2024 {json.dumps(entry)}\n".encode())
        for entry in entries
    )
    path = tmp_path / "other.wacz"
    path.write_bytes(
        build_zip({"indexes/index.cdx.gz": index, "archive/plain.warc": record * 2})
    )
    records = read_records(
        read_index(create_df(spark, [(path.as_uri(),), (None,)], "path string"))
    )
    assert_rows(
        records.select("url", "record_type", "payload"),
        [("urn:note", "resource", b"hi")] * 2,
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).count() == 0
