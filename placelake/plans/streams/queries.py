"""Each query replays full tables through a streaming job in micro-batches and returns the job's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placelake.jobs.refresh import publish_config
from placelake.lake import Lake, catalog
from placelake.operators.survey import count_archetypes
from placelake.operators.time_rules import parse_dates
from placelake.plans.shared import publish_gold_inputs, publish_as_of
from placelake.sources.tables import Inputs
from placelake.streaming import files, ingest, requests, runs
from placelake.streaming.replay import replay
from placelake.streaming.sinks import read_appended


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all runs and return the final published recommendations."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    publish_gold_inputs(inputs, lake)
    lake.write(catalog.GOLD_HOLIDAYS, parse_dates(inputs.holidays))
    replay(runs.start_refresh, inputs, lake, "run_contexts")
    return lake.read(catalog.RECOMMENDATIONS)


def stream_lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw files and runs through the lake and return recommendations with answer counts per archetype."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    publish_config(lake, inputs.bundled_files, inputs.holidays)
    replay(files.start_lake_refresh, inputs, lake, "landed_files", "run_contexts")
    answer_counts = count_archetypes(lake.read(catalog.SURVEY_BY_PATH))
    return _join_answer_counts(
        lake.read(catalog.RECOMMENDATIONS).drop("ts"), answer_counts, ["archetype"]
    )


def stream_area_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all map elements, survey responses and runs and return per-area recommendations with answer counts."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    lake.write(catalog.GOLD_RULES, inputs.time_rules)
    lake.write(catalog.GOLD_HOLIDAYS, parse_dates(inputs.holidays))
    replay(
        ingest.start_area_refresh,
        inputs,
        lake,
        "map_elements",
        "survey_responses",
        "run_contexts",
    )
    answer_counts = lake.read(catalog.AREA_FEATURES)
    return _join_answer_counts(
        lake.read(catalog.AREA_RECOMMENDATIONS), answer_counts, ["area_id", "archetype"]
    )


def stream_allowed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed categories for each run, evaluated on arrival."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    start_query = partial(
        runs.start_allowed_categories, rules=inputs.time_rules, holidays=inputs.holidays
    )
    replay(start_query, inputs, lake, "run_contexts")
    return read_appended(lake, catalog.ALLOWED_CATEGORIES)


def stream_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather reading for each area."""
    lake = Lake.temporary(spark)
    replay(runs.start_latest_weather, Inputs(spark, data_dir), lake, "run_contexts")
    return lake.read(catalog.AREA_WEATHER)


def stream_location_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver locations from the best map snapshot for each path."""
    lake = Lake.temporary(spark)
    replay(files.start_location_ingest, Inputs(spark, data_dir), lake, "landed_files")
    return lake.read(catalog.LOCATIONS_BY_PATH)


def stream_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 300 places, updated incrementally as map elements arrive."""
    lake = Lake.temporary(spark)
    replay(ingest.start_top_places, Inputs(spark, data_dir), lake, "map_elements")
    return lake.read(catalog.GOLD_LOCATIONS)


def stream_archetype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answer counts per area and archetype, flagging archetypes that still need the fallback."""
    lake = Lake.temporary(spark)
    replay(
        ingest.start_archetype_counts, Inputs(spark, data_dir), lake, "survey_responses"
    )
    return lake.read(catalog.AREA_FEATURES)


def stream_serve_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picks served for each request, deduplicating redelivered requests."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    publish_as_of(inputs, lake)
    replay(requests.start_serve_picks, inputs, lake, "pick_requests")
    return lake.read(catalog.SERVED_PICKS).drop("batch")


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per area, hour and requested archetype, including late arrivals."""
    lake = Lake.temporary(spark)
    replay(requests.start_hourly_demand, Inputs(spark, data_dir), lake, "pick_requests")
    return lake.read(catalog.HOURLY_DEMAND)


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each session's requests into visits, allowing gaps of at most 30 minutes."""
    lake = Lake.temporary(spark)
    replay(requests.start_visits, Inputs(spark, data_dir), lake, "pick_requests")
    return lake.read(catalog.VISITS)


def stream_request_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of the area's last refresh for each request, or flag that none ran in the preceding hour."""
    lake = Lake.temporary(spark)
    replay(
        requests.start_request_freshness,
        Inputs(spark, data_dir),
        lake,
        "pick_requests",
        "run_contexts",
    )
    return lake.read(catalog.REQUEST_FRESHNESS).drop("area_id", "ts", "run_ts")


def _join_answer_counts(
    recommendations: DataFrame, answer_counts: DataFrame, join_keys: list[str]
) -> DataFrame:
    return recommendations.join(answer_counts, join_keys, "left").selectExpr(
        *recommendations.columns, "nvl(jumlah, 0) AS jumlah"
    )
