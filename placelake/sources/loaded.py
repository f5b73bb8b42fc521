"""The result type shared by the raw source loaders."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LoadResult:
    """The valid ``rows`` and the ``rejected`` files and records from loading a source.

    Both derive from ``parsed``, so caching it lets them be written with one pass over the raw bytes.
    """

    parsed: DataFrame
    rows: DataFrame
    rejected: DataFrame


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files with a non-null ``rejection`` in the quarantine schema."""
    return files.filter("rejection IS NOT NULL").selectExpr(
        "file_id",
        "path",
        "bigint(NULL) AS record_no",
        "rejection AS reason",
        "string(NULL) AS record",
    )
