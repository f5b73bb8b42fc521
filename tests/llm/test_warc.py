"""Tests for reading and writing WARC packages. The pages and corrupt packages defined here are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest

from placelake.llm import warc
from placelake.llm.queries import get_reference_sql, warc_round_trip
from placelake.llm.warc.records import parse_record
from placelake.llm.warc.zip_directory import read_central_directory
from tests.helpers import (
    NO_BROADCAST_CONF,
    make_df,
    sort_rows,
    collect_sorted,
    settings,
)
from tests.llm.corpus import generate_text, add_conflicting_columns

LARGE_TEXT = "é" * 500
ROWS = [
    *((i, f"https://www.example.org/{i}", LARGE_TEXT) for i in range(30)),
    (40, "http://example.org/small", "x" * 999),
    (41, "http://example.org/small", "x" * 999),
    (42, None, None),
    (
        43,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nPK\x05\x06\x00",
    ),
    (44, "", generate_text(1, 300_000)),
]


def pages(spark, rows):
    return make_df(spark, "page_id bigint, url string, html string", rows)


def resource(body: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(body), body)
    )


def write_third_party_package(
    path, index_name="indexes/index.cdx.gz", warc_method=zipfile.ZIP_STORED
):
    """Write a package as another tool might: two WARC files (one not gzipped) and a multi-member gzip index."""
    members = {
        "a.warc": [resource(b"one"), resource(b"two")],
        "b.warc.gz": [gzip.compress(resource(b"three"))],
    }
    index_lines = [b"!meta 0 {}\n"]
    with zipfile.ZipFile(path, "w") as package:
        for name, records in members.items():
            package.writestr(f"archive/{name}", b"".join(records), warc_method)
            for i, record in enumerate(records):
                location = {
                    "offset": str(sum(map(len, records[:i]))),
                    "length": str(len(record)),
                    "filename": name,
                }
                index_lines.append(
                    f"key 2024 {json.dumps({'url': f'{name}/{i}', **location})}\n".encode()
                )
        package.writestr(
            index_name, b"".join(map(gzip.compress, index_lines)), zipfile.ZIP_DEFLATED
        )


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 20])
def test_central_directory_matches_zipfile(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    buffer = io.BytesIO()
    contents = {"empty": b"", "größe/x": b"abc" * 400_000, "last": b"PK\x05\x06" * 9}
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"a comment with PK\x05\x06 inside, and enough bytes after it"
        for i, (name, content) in enumerate(contents.items()):
            archive.writestr(
                name, content, zipfile.ZIP_DEFLATED if i == 1 else zipfile.ZIP_STORED
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (limit == 20)
    package = pa.BufferReader(buffer.getvalue())
    members = read_central_directory(package)
    assert [tuple(vars(member).values()) for member in members] == [
        (
            info.filename,
            info.compress_type,
            info.header_offset,
            info.compress_size,
            info.file_size,
        )
        for info in archive.infolist()
    ]
    assert {
        member.name: b"".join(member.blocks(package)) for member in members
    } == contents
    for corrupt_zip in (b"", buffer.getvalue()[:-1], buffer.getvalue()[5:]):
        with pytest.raises(ValueError):
            read_central_directory(pa.BufferReader(corrupt_zip))


def test_corrupt_record_raises():
    wrong_digest = resource(b"body").replace(
        b"Content-", b"WARC-Payload-Digest: sha1:AAAA\r\nContent-"
    )
    for corrupt_record in (b"junk", resource(b"a long body")[:-9], wrong_digest):
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [*ROWS, (None, "no id", LARGE_TEXT), ROWS[0], ROWS[29]]
    output_dir = f"{tmp_path}/my packages"
    with settings(spark, NO_BROADCAST_CONF):
        pages_df = add_conflicting_columns(
            pages(spark, rows), "payload", "digest", "original"
        )
        packages_df = warc.write_packages(pages_df, output_dir, records_per_package=4)
        records = warc.resolve_revisits(
            warc.read_records(warc.read_index(spark, output_dir), split_bytes=500)
        )
        actual = collect_sorted(
            records.selectExpr(
                "page_id", "record_type", "coalesce(payload, original.payload)"
            )
        )
    assert actual == sort_rows(
        (
            i,
            "revisit" if html == LARGE_TEXT and i != 29 else "response",
            (html or "").encode(),
        )
        for i, _, html in rows
    )
    counts = [n for (n,) in collect_sorted(packages_df, "n_records")]
    assert sum(counts) == len(rows) and max(counts) == 4
    with pytest.raises(FileExistsError):
        warc.write_packages(pages_df, output_dir)


def test_packages_are_valid_deterministic_zip_files(spark, tmp_path):
    for name, rows in (("first", ROWS[:-1]), ("second", ROWS[-2::-1])):
        warc.write_packages(
            pages(spark, rows), f"{tmp_path}/{name}", datetime(2024, 1, 8)
        )
    for path in (tmp_path / "first").iterdir():
        assert path.read_bytes() == (tmp_path / "second" / path.name).read_bytes()
        with zipfile.ZipFile(path) as package:
            for entry in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    entry["hash"]
                    == f"sha256:{hashlib.sha256(package.read(entry['path'])).hexdigest()}"
                )
    assert set(
        collect_sorted(
            warc.list_members(spark, f"{tmp_path}/first"), "name", "is_stored"
        )
    ) == {
        ("archive/data.warc.gz", True),
        ("indexes/index.cdxj", True),
        ("datapackage.json", True),
    }


def test_reads_only_requested_byte_ranges(spark, tmp_path):
    path = tmp_path / "foreign.wacz"
    write_third_party_package(path)
    path.write_bytes(
        path.read_bytes().replace(resource(b"one"), b"?" * len(resource(b"one")))
    )
    index = warc.read_index(spark, str(tmp_path))
    assert collect_sorted(
        warc.read_records(index.filter("url != 'a.warc/0'")), "record_type", "payload"
    ) == [("resource", b"three"), ("resource", b"two")]
    with pytest.raises(Exception, match="cannot read .*foreign.wacz"):
        warc.read_records(index).collect()


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"index_name": "notes"}, "no index"),
        ({"warc_method": zipfile.ZIP_DEFLATED}, "by range"),
    ],
)
def test_rejects_package_without_range_read_support(spark, tmp_path, fault, message):
    write_third_party_package(tmp_path / "foreign.zip", **fault)
    with pytest.raises(Exception, match=message):
        warc.read_index(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [None, ROWS, []], ids=["sample", "revisits", "empty"])
def test_warc_round_trip_matches_reference_sql(spark, data_dir, tmp_path, rows):
    pages_df = (
        spark.read.parquet(f"{data_dir}/pages.parquet")
        if rows is None
        else pages(spark, rows)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'")
        expected = pa.table(conn.sql(get_reference_sql("warc_round_trip")))
    actual = warc_round_trip(spark, str(tmp_path)).toArrow()
    assert actual.schema.types == expected.schema.types and collect_sorted(
        actual
    ) == collect_sorted(expected)
