"""Read WARC records directly from ZIP packages without extracting them.

A package's central directory locates its indexes, which give each record's byte range. The index is a DataFrame, so
filtering it limits which bytes are fetched, and the ranges of a large package are distributed across tasks.
"""

import json
import posixpath
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, first, struct

from placelake.lake.scratch import materialize
from placelake.llm.batches import ddl_to_arrow_schema
from placelake.llm.warc.records import parse_record
from placelake.llm.warc.zip_directory import (
    STORED,
    resolve_filesystem,
    decompress_blocks,
    read_central_directory,
)
from placelake.operators.joins import join_lookup
from placelake.session import get_shuffle_partitions

SPLIT_BYTES = 16 << 20

_BATCH_ROWS, _BATCH_BYTES = 4096, 4 << 20
_MEMBER_SCHEMA = "package string, name string, is_stored boolean, offset bigint, stored_bytes bigint, size bigint"
_INDEX_SCHEMA = "package string, offset bigint, length bigint, url string, timestamp string, mime string, digest string"
_RECORD_SCHEMA = (
    "package string, offset bigint, record_id string, record_type string, page_id bigint, url string, "
    "captured_at string, refers_to string, status int, content_type string, payload_digest string, payload binary"
)

PackageReader = Callable[[pa.NativeFile, Iterator[dict]], Iterator[dict]]


def list_members(spark: SparkSession, path: str) -> DataFrame:
    """List the members of the ``.wacz`` and ``.zip`` files under ``path``, with each member's data ``offset``."""
    return _map_packages(_list_packages(spark, path), _read_members, _MEMBER_SCHEMA)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per indexed record under ``path``: its ``package``, byte range, ``url``, ``mime`` and more.

    Indexes are streamed and may be stored, deflated or gzipped. A folder without packages returns no rows. A package
    that is corrupt, has no index, or has a ZIP-compressed WARC member raises an error naming the package.
    """
    return _map_packages(
        _list_packages(spark, path), _read_index_entries, _INDEX_SCHEMA
    )


def read_records(index_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the fields and ``payload`` of the record at each ``package``, ``offset`` and ``length`` in the index.

    Adjacent records are coalesced into one range read. Payloads are returned as archived, and are null for revisit
    records. A truncated record or a checksum mismatch raises an error.
    """
    split_id = expr(f"offset div {split_bytes:d}")
    ranges_df = index_df.select("package", "offset", "length")
    partitioned_df = ranges_df.repartition(
        get_shuffle_partitions(index_df.sparkSession), "package", split_id
    )
    return _map_packages(
        partitioned_df.sortWithinPartitions("package", "offset"),
        _read_records,
        _RECORD_SCHEMA,
    )


def resolve_revisits(
    records_df: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each revisit refers to.

    It is null for other record types and when the referenced record is missing.
    """
    records_df = materialize(records_df)
    revisits_df = records_df.filter("record_type = 'revisit'")
    referenced_ids_df = revisits_df.select(
        col("refers_to").alias("record_id")
    ).distinct()
    grouped_originals = records_df.join(
        referenced_ids_df, "record_id", "left_semi"
    ).groupBy(col("record_id").alias("refers_to"))
    resolved_df = join_lookup(
        revisits_df,
        grouped_originals.agg(first(struct(*columns)).alias("original")),
        ["refers_to"],
        "left",
    )
    return records_df.filter("NOT record_type <=> 'revisit'").unionByName(
        resolved_df, allowMissingColumns=True
    )


def _list_packages(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup="true"
    )
    return reader.load(path).select(col("path").alias("package"))


def _map_packages(
    requests_df: DataFrame, read_fn: PackageReader, ddl: str
) -> DataFrame:
    """Open each ``package`` once per run of consecutive requests and emit the rows of ``read_fn`` in bounded batches."""
    schema = ddl_to_arrow_schema(ddl)

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for uri, package_requests in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("package"),
        ):
            filesystem, path = resolve_filesystem(uri)
            with filesystem.open_input_file(path) as package:
                try:
                    yield from (
                        row | {"package": uri}
                        for row in read_fn(package, package_requests)
                    )
                except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
                    raise ValueError(f"cannot read {uri}: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in read_rows(batches):
            rows.append(row)
            n_bytes += len(row.get("payload") or b"")
            if len(rows) == _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return requests_df.mapInArrow(read_partition, ddl)


def _read_members(package: pa.NativeFile, _: Iterator[dict]) -> Iterator[dict]:
    for member in read_central_directory(package):
        yield vars(member) | {
            "is_stored": member.method == STORED,
            "offset": member.data_offset(package),
        }


def _read_index_entries(package: pa.NativeFile, _: Iterator[dict]) -> Iterator[dict]:
    members = read_central_directory(package)
    archives = {
        posixpath.basename(member.name): (member, member.data_offset(package))
        for member in members
        if re.search(r"\.warc(\.gz)?$", member.name)
    }
    indexes = [
        member for member in members if re.search(r"\.cdxj?(\.gz)?$", member.name)
    ]
    if archives and not indexes:
        raise ValueError("it has WARC files but no index")
    for index in indexes:
        blocks = index.blocks(package)
        for line in _iter_lines(
            decompress_blocks(blocks, 16 + zlib.MAX_WBITS)
            if index.name.endswith(".gz")
            else blocks
        ):
            if not line.strip() or line.startswith(b"!"):
                continue
            _, timestamp, entry_json = line.decode().split(" ", 2)
            entry = json.loads(entry_json)
            archive, base_offset = archives[posixpath.basename(entry["filename"])]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if archive.method != STORED:
                raise ValueError(
                    f"{archive.name} is compressed as a whole, so its records cannot be read by range"
                )
            if not 0 <= offset < offset + length <= archive.size:
                raise ValueError(f"{index.name} points outside {archive.name}")
            yield entry | {
                "offset": base_offset + offset,
                "length": length,
                "timestamp": timestamp,
            }


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line


def _read_records(package: pa.NativeFile, entries: Iterator[dict]) -> Iterator[dict]:
    for group in _group_contiguous_ranges(
        (entry["offset"], entry["offset"] + entry["length"]) for entry in entries
    ):
        base_offset = group[0][0]
        data = package.read_at(group[-1][1] - base_offset, base_offset)
        for start, stop in group:
            yield parse_record(data[start - base_offset : stop - base_offset]) | {
                "offset": start
            }


def _group_contiguous_ranges(
    byte_ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Split sorted byte ranges into contiguous groups of bounded size."""
    group: list[tuple[int, int]] = []
    for start, stop in byte_ranges:
        if group and (start != group[-1][1] or stop - group[0][0] > _BATCH_BYTES):
            yield group
            group = []
        group.append((start, stop))
    if group:
        yield group
