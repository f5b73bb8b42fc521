"""Input Parquet tables and their declared schemas. All timestamps are UTC."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placelake.lake.catalog import RULES_DATA
from placelake.lake.raw_content import read_parquet, get_read_session
from placelake.operators.survey import FORM_COLUMNS

SCHEMAS = {
    "map_elements": (
        "element_id bigint, element_type string, version int, area_id bigint, fetched_at timestamp_ntz, "
        "lat double, lon double, center struct<lat: double, lon: double>, tags map<string, string>"
    ),
    "survey_responses": "response_id bigint, area_id bigint, "
    + ", ".join(f"{column} string" for column in FORM_COLUMNS),
    "run_contexts": "context_id bigint, area_id bigint, ts timestamp_ntz, status int, body string",
    "pick_requests": (
        "request_id bigint, session_id bigint, area_id bigint, ts timestamp_ntz, received_at timestamp_ntz, "
        "archetype string"
    ),
    "landed_files": (
        "file_id bigint, source string, path string, origin string, landed_at timestamp_ntz, status int, "
        "content binary"
    ),
    "bundled_files": "file_id bigint, source string, path string, content binary",
    "time_rules": RULES_DATA.schema,
    "holidays": "holiday_id bigint, date string, name string",
}


def _table_property(name: str, description: str) -> property:
    return property(lambda inputs: inputs.read(name), doc=description)


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory that stores each input table as a ``<name>.parquet`` file or subdirectory."""

    spark: SparkSession
    folder: str

    map_elements = _table_property(
        "map_elements", "One row per map element per download of an area."
    )
    survey_responses = _table_property(
        "survey_responses", "One row per submitted form, with its cells as typed."
    )
    run_contexts = _table_property(
        "run_contexts",
        "One row per refresh of an area: its instant and raw weather response.",
    )
    pick_requests = _table_property(
        "pick_requests", "One row per delivery of a dashboard request."
    )
    landed_files = _table_property(
        "landed_files", "One row per snapshot of a raw survey or map file."
    )
    bundled_files = _table_property(
        "bundled_files", "The rule and calendar files shipped with the application."
    )
    time_rules = _table_property(
        "time_rules", "Which kinds of place suit which day and hours, by priority."
    )
    holidays = _table_property("holidays", "The rows of the calendar database.")

    def read(self, name: str) -> DataFrame:
        return read_parquet(
            self.spark,
            StructType.fromDDL(SCHEMAS[name]),
            f"{self.folder}/{name}.parquet",
        )


def read_stream(
    spark: SparkSession,
    table_name: str,
    path: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, using the schema of ``table_name``."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    reader = (
        get_read_session(spark, schema)
        .readStream.schema(schema)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)
