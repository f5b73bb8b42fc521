"""Select the best snapshot of each raw file: a fresh download, the bundled copy or a copy from an earlier run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, md5, when

from placelake.functions.documents import parse_json_document, decode_utf8
from placelake.operators.joins import MaterializedLookup
from placelake.operators.ranking import first_row
from placelake.operators.sequences import add_lag_columns

SURVEY = "survey"
PLACES = "places"
RULES = "rules"
HOLIDAYS = "holidays"
# Identifies a file across its snapshots.
FILE_KEY = ["source", "path"]


def read_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read the files under a path or glob into the ``landed_files`` schema, with one snapshot per ``path``."""
    modified_at = "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(modificationTime))"
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.withColumn("source", lit(source)).selectExpr(
        "xxhash64(source, path) AS file_id",
        "source",
        "path",
        "'bundled' AS origin",
        f"{modified_at} AS landed_at",
        "int(NULL) AS status",
        "content",
    )


def assign_file_ids(files: DataFrame) -> DataFrame:
    """Renumber each source's ``file_id`` from 1 in ``path`` order. For rule files, this sets their priority."""
    return add_lag_columns(
        files.drop("file_id"), ["source"], ["path"], number="file_id"
    )


def is_usable() -> Column:
    """Check whether a snapshot has content and, if it was downloaded, has HTTP status 200.

    A downloaded map must also be a complete, non-empty JSON object, since servers can return error pages with status 200.
    """
    text = decode_utf8(col("content"))
    is_json_object = (
        text.rlike(r'\A\s*\{\s*"')
        & parse_json_document(text, "struct<version: string>").isNotNull()
    )
    return coalesce(
        when(expr("content IS NULL OR length(content) = 0"), False)
        .when(expr("origin != 'download'"), True)
        .when(expr("status IS DISTINCT FROM 200"), False)
        .when(col("source") != PLACES, True)
        .otherwise(is_json_object),
        lit(False),
    )


def extract_snapshot_metadata(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots, replacing ``content`` with its MD5 ``digest`` and counting the ``copies`` of each."""
    grouped = snapshots.groupBy(
        "file_id", *FILE_KEY, "origin", "landed_at", md5("content").alias("digest")
    )
    return grouped.agg(count("*").alias("copies"))


def get_best_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one snapshot per ``source`` and ``path``, ranked by origin (download, bundled, other), then latest first."""
    origin_priority = expr(
        "CASE origin WHEN 'download' THEN 1 WHEN 'bundled' THEN 2 ELSE 3 END"
    )
    return first_row(
        snapshots, [origin_priority, desc("landed_at"), desc("file_id")], FILE_KEY
    )


def select_snapshot_metadata(landed_files: DataFrame) -> DataFrame:
    """Return the metadata of each file's best usable snapshot. Files with no usable snapshot are omitted."""
    return get_best_snapshots(
        extract_snapshot_metadata(landed_files.filter(is_usable()))
    )


def fetch_snapshot_content(landed_files: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the deduplicated rows of ``landed_files`` that match ``metadata``, with their ``digest``.

    File content is shuffled only if there are too many IDs to broadcast or a snapshot has duplicates.
    """
    lookup = MaterializedLookup(metadata.select("file_id", "digest", "copies"))
    files = lookup.join(landed_files, ["file_id"])
    if not lookup.rows.filter("copies > 1").isEmpty():
        files = files.filter("copies = 1").union(
            first_row(files.filter("copies > 1"), ["file_id"], FILE_KEY)
        )
    return files.drop("copies")


def select_snapshot(landed_files: DataFrame) -> DataFrame:
    """Return the best usable snapshot of each file, including its content."""
    return fetch_snapshot_content(landed_files, select_snapshot_metadata(landed_files))
