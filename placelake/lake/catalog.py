"""Definitions and schemas of all lake tables."""

import dataclasses
from collections.abc import Iterable

from placelake.lake import folds
from placelake.lake.folders import Folder
from placelake.lake.store import Lake, Table

_PLACE_SCHEMA = "kategori string, nama_tempat string, lat double, lon double"
_WEATHER_SCHEMA = "area_id bigint, context_id bigint, ts timestamp_ntz, main string, temp double, description string"
_RULE_SCHEMA = (
    "rule_id bigint, day_category string, start_hour int, end_hour int, phase_name string, "
    "status_kampus string, status_sosial string, rekomendasi_prioritas string"
)
_LOCATION_SCHEMA = "file_id bigint, element_no bigint, nama_tempat string, kategori string, lat double, lon double"
_RECOMMENDATION_SCHEMA = (
    "archetype string, nama_tempat string, lat double, lon double, kategori string, score bigint, "
    "metode string, pesan_strategi string, warna_border string, rank_urutan bigint"
)
_SNAPSHOT_SCHEMA = (
    "file_id bigint, source string, path string, origin string, landed_at timestamp_ntz"
)

# Each refresh appends the changed files, plus a tombstone (null ``file_id``) for each deleted file.
RAW_FILES = Table(
    "bronze",
    "raw_files",
    f"{_SNAPSHOT_SCHEMA}, digest string, content binary",
    fold=folds.latest_files,
)

# Fully overwritten by each refresh.
CONFIG_FILES = Table(
    "bronze",
    "config_files",
    "file_id bigint, source string, path string, content binary",
)
SURVEY_DATA = Table(
    "silver",
    "survey_data",
    "file_id bigint, record_no bigint, archetype string, timestamp string, gender string, "
    "ciri_fisik string, habitat string",
)
RULES_DATA = Table("silver", "rules_data", _RULE_SCHEMA)
LOCATIONS = Table("silver", "locations", _LOCATION_SCHEMA)
HOLIDAYS = Table("silver", "holidays", "date date, name string")
CONTEXT_WEATHER = Table("gold", "context_weather", _WEATHER_SCHEMA)
GOLD_LOCATIONS = Table(
    "gold", "gold_locations", f"position int, {_PLACE_SCHEMA}, score bigint"
)
GOLD_FEATURES = Table(
    "gold", "gold_features", "archetype string, jumlah bigint, position int"
)
GOLD_RULES = Table("gold", "gold_rules", _RULE_SCHEMA)
GOLD_HOLIDAYS = Table("gold", "gold_holidays", HOLIDAYS.schema)
RECOMMENDATIONS = Table(
    "gold",
    "recommendations",
    f"context_id bigint, ts timestamp_ntz, {_RECOMMENDATION_SCHEMA}",
)

SILVER_TABLES = (SURVEY_DATA, RULES_DATA, LOCATIONS, HOLIDAYS)
REFRESHED_TABLES = (
    *SILVER_TABLES,
    CONTEXT_WEATHER,
    GOLD_LOCATIONS,
    GOLD_FEATURES,
    RECOMMENDATIONS,
)
RECOMMENDATION_INPUTS = (
    GOLD_LOCATIONS,
    GOLD_FEATURES,
    GOLD_RULES,
    CONTEXT_WEATHER,
    GOLD_HOLIDAYS,
)

# Written by the other batch jobs.
ELEMENTS = Table(
    "silver",
    "elements",
    "element_type string, element_id bigint, version int, area_id bigint, fetched_at timestamp_ntz, "
    "nama_tempat string, kategori string, lat double, lon double",
    bucket_by="element_type, element_id",
    fold=folds.current_elements,
)
PLACE_SCORES = Table(
    "gold",
    "place_scores",
    f"{_PLACE_SCHEMA}, score bigint, first_seen timestamp_ntz, last_seen timestamp_ntz",
    bucket_by="kategori, nama_tempat, lat, lon",
    fold=folds.total_scores,
)
RECOMMENDATION_HISTORY = Table(
    "gold",
    "recommendation_history",
    f"context_id bigint, local_date date, {_RECOMMENDATION_SCHEMA}",
    partition_by="local_date",
)
AREA_PLACES = Table(
    "gold",
    "area_places",
    f"area_id bigint, position int, {_PLACE_SCHEMA}, score bigint, fetched_at timestamp_ntz",
    bucket_by="area_id",
)
AREA_DOWNLOADS = Table(
    "gold", "area_downloads", "area_id bigint, latest_download timestamp_ntz"
)
AREA_RECOMMENDATIONS = Table(
    "gold",
    "area_recommendations",
    f"area_id bigint, context_id bigint, {_RECOMMENDATION_SCHEMA}",
    bucket_by="area_id",
)
INVALID_ELEMENTS = Table(
    "quarantine",
    "invalid_elements",
    "element_id bigint, element_type string, version int, area_id bigint, fetched_at timestamp_ntz, lat double, "
    "lon double, center struct<lat: double, lon: double>, tags map<string, string>, reason string",
)

# Maintained by the streaming jobs.
LOADED_SNAPSHOTS = Table(
    "bronze", "loaded_snapshots", _SNAPSHOT_SCHEMA, bucket_by="path"
)
LOCATIONS_BY_PATH = Table(
    "silver", "locations_by_path", f"path string, {_LOCATION_SCHEMA}", bucket_by="path"
)
SURVEY_BY_PATH = Table(
    "silver",
    "survey_data_by_path",
    f"path string, {SURVEY_DATA.schema}",
    bucket_by="path",
)
STREAMED_TOP_PLACES = Table("gold", "streamed_top_places", GOLD_LOCATIONS.schema)
AREA_SCORES = Table(
    "gold",
    "area_scores",
    f"area_id bigint, {_PLACE_SCHEMA}, score bigint",
    bucket_by="area_id",
    fold=folds.total_area_scores,
)
AREA_TOP_PLACES = Table(
    "gold",
    "area_top_places",
    f"area_id bigint, {GOLD_LOCATIONS.schema}",
    bucket_by="area_id",
)
RUN_LOG = Table(
    "silver",
    "run_log",
    "context_id bigint, area_id bigint, ts timestamp_ntz",
    daily_by="ts",
)
AREA_WEATHER = Table("gold", "area_weather", f"{_WEATHER_SCHEMA}, is_default boolean")
AREA_FEATURES = Table(
    "gold",
    "area_features",
    "area_id bigint, archetype string, jumlah bigint, needs_fallback boolean",
    fold=folds.total_answers,
)
SERVED_PICKS = Table(
    "gold",
    "served_picks",
    "request_id bigint, position int, role string, archetype string, nama_tempat string, kategori string, "
    "lat double, lon double, pesan_strategi string, warna_border string, maps_url string, batch string",
    partition_by="batch",
)
HOURLY_DEMAND = Table(
    "gold",
    "hourly_demand",
    "area_id bigint, hour_start timestamp_ntz, wanted string, n_requests bigint, n_late bigint",
    daily_by="hour_start",
    fold=folds.total_demand,
)
VISITS = Table(
    "gold",
    "visits",
    "session_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, n_requests bigint, n_choices bigint",
    daily_by="end_ts",
    fold=folds.whole_visits,
)
REQUEST_FRESHNESS = Table(
    "gold",
    "request_freshness",
    "request_id bigint, area_id bigint, ts timestamp_ntz, context_id bigint, run_ts timestamp_ntz, "
    "age_seconds bigint, is_stale boolean",
    daily_by="ts",
    fold=folds.best_matches,
)
# Written by Spark's streaming file sink, so it must be read with ``streaming.sinks.read_appended``.
ALLOWED_CATEGORIES = Table(
    "gold", "allowed_categories", "context_id bigint, kategori string, rule_id bigint"
)


def seen_requests(job: str) -> Table:
    """Return the state table of requests that a streaming job has already processed."""
    return Table(
        "checkpoints",
        f"{job}_requests",
        "request_id bigint, ts timestamp_ntz",
        daily_by="ts",
    )


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for files and records rejected from ``table``.

    ``record_no`` and ``record`` are null when an entire file was rejected.
    """
    schema = (
        "file_id bigint, path string, record_no bigint, reason string, record string"
    )
    return dataclasses.replace(table, layer="quarantine", schema=schema)


def list_existing_tables(lake: Lake, with_auxiliary: bool = False) -> list[Table]:
    """List the catalog tables that exist in the lake, optionally including quarantine and streaming state tables."""
    tables = [table for table in globals().values() if isinstance(table, Table)]
    if with_auxiliary:
        jobs = (Folder(lake.spark, lake.root) / "streams").names()
        tables += [
            *(
                get_quarantine_table(table)
                for table in tables
                if table.layer == "silver"
            ),
            *map(seen_requests, jobs),
        ]
    return [table for table in tables if lake.exists(table)]


def register_views(lake: Lake, tables: Iterable[Table] = RECOMMENDATION_INPUTS) -> None:
    """Register each table's current rows as a temporary view of the same name for ``spark.sql``."""
    for table in tables:
        lake.read(table).createOrReplaceTempView(table.name)
