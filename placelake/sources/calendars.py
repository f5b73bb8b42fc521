"""Load the holiday calendar from database rows and JSON files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from placelake.functions.clock import parse_date
from placelake.functions.documents import (
    pushdown_barrier,
    parse_json_document,
    decode_utf8,
)
from placelake.sources.loaded import LoadResult, get_rejected_files
from placelake.sources.snapshots import HOLIDAYS


def load_holidays(files: DataFrame, database: DataFrame | None = None) -> LoadResult:
    """Load the ``date`` and ``name`` of each valid entry in the calendar files and ``database``, keeping duplicates.

    ``database`` has ``holiday_id``, ``date`` and ``name`` and may come from any reader, such as JDBC. Invalid entries
    are rejected individually; a file that is not a complete JSON array of objects is rejected entirely.
    """
    items = parse_json_document(
        decode_utf8(col("content")), "array<struct<date: string, name: string>>"
    )
    parsed = (
        files.filter(col("source") == HOLIDAYS)
        .select("file_id", "path", pushdown_barrier(items).alias("items"))
        .selectExpr(
            "*",
            "if(items IS NULL OR exists(items, i -> i IS NULL), 'not_a_json_array', NULL) AS rejection",
        )
    )
    exploded = parsed.filter("rejection IS NULL").select(
        "file_id", "path", posexplode("items")
    )
    entries = exploded.selectExpr("file_id", "path", "pos + 1L AS record_no", "col.*")
    if database is not None:
        db_entries = database.selectExpr(
            "holiday_id AS record_no", "string(date) AS date", "name"
        )
        entries = entries.unionByName(db_entries, allowMissingColumns=True)
    validated = entries.withColumn("day", parse_date("date")).selectExpr(
        "*",
        "CASE WHEN day IS NULL THEN 'bad_date' WHEN name IS NULL THEN 'no_name' END AS reason",
    )
    rejected_entries = validated.filter("reason IS NOT NULL").selectExpr(
        "file_id",
        "path",
        "record_no",
        "reason",
        "to_json(struct(date, name)) AS record",
    )
    calendar = validated.filter("reason IS NULL").selectExpr("day AS date", "name")
    return LoadResult(
        parsed, calendar, get_rejected_files(parsed).unionByName(rejected_entries)
    )
