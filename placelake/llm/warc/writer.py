"""Write pages as ZIP packages of WARC records, deduplicating identical payloads."""

import gzip
import hashlib
import json
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
)

from placelake.lake.folders import Folder
from placelake.lake.scratch import materialize
from placelake.llm.batches import ddl_to_arrow_schema, iter_text_slices
from placelake.llm.rows import sanitize_text
from placelake.llm.warc.records import format_record, format_cdxj_line
from placelake.llm.warc.zip_directory import resolve_filesystem
from placelake.operators.joins import join_lookup
from placelake.session import get_shuffle_partitions

MIN_REVISIT_BYTES = 1000
RECORDS_PER_PACKAGE = 100_000

_WRITE_RESULT_SCHEMA = "package string, n_records bigint"
_WARC_NAME = "data.warc.gz"


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return each ``package`` with ``n_records``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as
    the ``response`` and the rest as ``revisit`` records. Deduplication uses only digests; payloads are then shuffled
    once, by record id, so that duplicates do not cause skew. ``captured_at`` is in UTC and defaults to now.

    ``output_dir`` must be new or empty, and accessible from all executors. Each package is written to a temporary path
    and renamed when complete. Task retries are idempotent: they write the same bytes under the same name.

    Null html becomes an empty payload, a null or empty URL is replaced by the record id, and a null id sorts lowest.
    Duplicate rows produce duplicate records, empty input produces no packages, and other columns are ignored.
    """
    target = Folder(pages_df.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    target.create()
    root_uri = target.file_system.makeQualified(target.path).toString()
    schema = ddl_to_arrow_schema(_WRITE_RESULT_SCHEMA)
    captured_at = captured_at or datetime.now(timezone.utc)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
        )
        pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for package_idx, first_page in enumerate(pages):
            package_uri = f"{root_uri}/pages-{TaskContext.get().partitionId():06d}-{package_idx:04d}.wacz"
            n_records = _write_package(
                package_uri,
                chain([first_page], islice(pages, records_per_package - 1)),
                captured_at,
            )
            yield pa.record_batch([[package_uri], [n_records]], schema=schema)

    return materialize(
        _plan_records(pages_df, min_revisit_bytes).mapInArrow(
            write_partition, _WRITE_RESULT_SCHEMA
        )
    )


def _plan_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Attach the ``original`` to each revisit, and partition and sort the pages deterministically."""
    normalized_df = pages_df.select(
        col("page_id").cast("bigint").alias("page_id"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    records_df = normalized_df.withColumn("record_id", record_uuid)
    candidates_df = materialize(
        records_df.filter(length("payload") >= min_revisit_bytes).drop("payload")
    )
    original = F.max(struct("page_id", "record_id", "url")).alias("original")
    originals_df = (
        candidates_df.groupBy("digest")
        .agg(original, count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    revisits_df = join_lookup(candidates_df, originals_df, ["digest"]).filter(
        "record_id != original.record_id"
    )
    n_partitions = get_shuffle_partitions(pages_df.sparkSession)
    revisits_df = (
        revisits_df.select("record_id", "original")
        .repartition(n_partitions, "record_id")
        .distinct()
    )
    planned_df = records_df.repartition(n_partitions, "record_id").join(
        revisits_df, "record_id", "left"
    )
    return planned_df.sortWithinPartitions("record_id")


def _write_package(
    package_uri: str, pages: Iterable[dict], captured_at: datetime
) -> int:
    index_lines: list[str] = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record = gzip.compress(
                format_record(page, captured_at), compresslevel=1, mtime=0
            )
            index_lines.append(
                format_cdxj_line(page, captured_at, _WARC_NAME, offset, len(record))
            )
            offset += len(record)
            yield record

    filesystem, path = resolve_filesystem(package_uri)
    temp_path = f"{path}.{TaskContext.get().taskAttemptId()}.open"
    with filesystem.open_output_stream(
        temp_path, buffer_size=1 << 20
    ) as stream, zipfile.ZipFile(stream, "w") as archive:
        resources = [
            _write_zip_member(archive, f"archive/{_WARC_NAME}", generate_records())
        ]
        resources.append(
            _write_zip_member(
                archive, "indexes/index.cdxj", map(str.encode, sorted(index_lines))
            )
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _write_zip_member(archive, "datapackage.json", [json.dumps(manifest).encode()])
    filesystem.move(temp_path, path)
    return len(index_lines)


def _write_zip_member(
    archive: zipfile.ZipFile, name: str, chunks: Iterable[bytes]
) -> dict:
    """Write a member uncompressed, to allow range reads, and return its manifest entry."""
    zip_info = zipfile.ZipInfo(name)
    digest = hashlib.sha256()
    with archive.open(zip_info, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    return {
        "name": name.split("/")[-1],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": zip_info.file_size,
    }
