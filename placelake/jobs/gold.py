"""Publish the gold tables. Empty input never overwrites existing data."""

import hashlib
import json
import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placelake.functions.clock import instant
from placelake.lake import Lake, Table, catalog
from placelake.operators.places import score_places, top_places
from placelake.operators.recommend import recommend_now
from placelake.operators.survey import count_archetypes, rank_archetypes
from placelake.operators.weather import get_latest_run, parse_weather
from placelake.settings import DEFAULT_SETTINGS, Settings
from placelake.vocabulary import DEFAULT_SEED

log = logging.getLogger(__name__)


def publish_locations(lake: Lake, locations: DataFrame) -> DataFrame:
    """Publish and return the top places among the valid ``locations``."""
    return _publish_table(
        lake, catalog.GOLD_LOCATIONS, top_places(score_places(locations)), locations
    )


def publish_features(lake: Lake, answers: DataFrame) -> DataFrame:
    """Publish and return the count of survey ``answers`` per archetype."""
    return _publish_table(
        lake, catalog.GOLD_FEATURES, rank_archetypes(count_archetypes(answers)), answers
    )


def publish_weather(lake: Lake, runs: DataFrame) -> DataFrame:
    """Publish and return the weather reading of the latest run. Only that run's response is parsed."""
    return _publish_table(
        lake, catalog.CONTEXT_WEATHER, parse_weather(get_latest_run(runs)), runs
    )


def build_context(
    spark: SparkSession, as_of: datetime, weather: str, context_id: int | None = None
) -> DataFrame:
    """Build a single-row context from a timestamp and weather condition, which the optimizer treats as constants."""
    return spark.sql("SELECT 1").select(
        lit(context_id).cast("bigint").alias("context_id"),
        instant(as_of).alias("ts"),
        lit(weather).alias("main"),
    )


def publish_recommendations(
    lake: Lake,
    context: DataFrame,
    places: DataFrame,
    features: DataFrame,
    rules: DataFrame,
    holidays: DataFrame,
    seed: int | None = DEFAULT_SEED,
    settings: Settings = DEFAULT_SETTINGS,
) -> bool:
    """Publish the recommendations for a single-row ``context`` and return whether they were published.

    If ``places`` is empty, the existing table is kept. If there are places but none match, an empty table is published.
    """
    recommendations = recommend_now(
        context, places, features, rules, holidays, seed, settings
    )
    published = lake.publish_guarded(
        catalog.RECOMMENDATIONS, recommendations, guard=places
    )
    if not published:
        log.warning("no valid place: the earlier recommendations stay")
    return published


def publish_run(
    lake: Lake,
    ts: datetime,
    context_id: int | None,
    weather: str,
    seed: int,
    settings: Settings = DEFAULT_SETTINGS,
) -> bool:
    """Call ``publish_recommendations`` for one run using the gold tables. Shared by the batch and streaming jobs.

    Each run breaks ties with its own seed. A table retained only because its last input was empty is treated as empty.
    """
    input_tables = (
        catalog.GOLD_LOCATIONS,
        catalog.GOLD_FEATURES,
        catalog.GOLD_RULES,
        catalog.GOLD_HOLIDAYS,
    )
    input_dfs = (
        lake.empty(table) if lake.is_kept(table) else lake.read(table)
        for table in input_tables
    )
    tagged_lake = lake.noting(json.dumps(_run_key(ts, context_id)))
    context = build_context(lake.spark, ts, weather, context_id)
    return publish_recommendations(
        tagged_lake,
        context,
        *input_dfs,
        derive_run_seed(seed, ts, context_id),
        settings
    )


def is_newer_than_published(lake: Lake, ts: datetime, context_id: int) -> bool:
    """Return whether a run is newer than the last published run. Rejected runs do not count as published."""
    return _run_key(ts, context_id) > json.loads(
        lake.note(catalog.RECOMMENDATIONS) or "[]"
    )


def derive_run_seed(seed: int, ts: datetime, context_id: int | None) -> int:
    """Derive a deterministic per-run seed for tie-breaking."""
    digest = hashlib.sha256(
        json.dumps([seed, *_run_key(ts, context_id)]).encode()
    ).digest()
    return int.from_bytes(digest[:7], "big")


def count_published(lake: Lake) -> int:
    """Count the currently published recommendations."""
    return lake.read(catalog.RECOMMENDATIONS).count()


def _run_key(ts: datetime, context_id: int | None) -> list:
    return [
        ts.isoformat(timespec="microseconds"),
        *([] if context_id is None else [context_id]),
    ]


def _publish_table(
    lake: Lake, table: Table, df: DataFrame, source: DataFrame
) -> DataFrame:
    """Publish ``df`` and read it back. If ``source`` is empty, keep the existing table and return no rows."""
    return (
        lake.read(table)
        if lake.publish_guarded(table, df, guard=source)
        else lake.empty(table)
    )
