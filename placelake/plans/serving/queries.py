"""Queries on the dashboard requests."""

from pyspark.sql import DataFrame, SparkSession

from placelake.jobs import gold
from placelake.jobs.dashboard import serve_area_requests, serve_requests
from placelake.lake import Lake, catalog
from placelake.operators import serving
from placelake.plans.shared import (
    DEFAULT_AS_OF,
    DEFAULT_WEATHER,
    build_refresh_history,
    compute_places_and_features,
    publish_areas,
    publish_as_of,
)
from placelake.reports import audience
from placelake.session import run_concurrently
from placelake.sources.tables import Inputs


def serve_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a hero place, up to four alternatives, their map links and the current weather summary per request."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    run_concurrently(
        spark,
        lambda: publish_as_of(inputs, lake),
        lambda: gold.publish_weather(lake, inputs.run_contexts),
    )
    return serve_requests(inputs.pick_requests, lake)


def serve_area_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's picks and weather summary from the data published for its area."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    publish_areas(inputs, lake)
    return serve_area_requests(inputs.pick_requests, lake)


def dashboard_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the list shown to each visitor, accounting for session state and menu changes between refreshes."""
    inputs = Inputs(spark, data_dir)
    return build_refresh_history(inputs).dashboard_views(inputs.pick_requests)


def archetype_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's menu options: the archetypes with published recommendations, in display order."""
    menu = serving.get_archetype_options(
        publish_as_of(Inputs(spark, data_dir), Lake.temporary(spark))
    )
    return menu.selectExpr("posexplode(options) AS (pos, archetype)").selectExpr(
        "pos + 1 AS position", "archetype"
    )


def resolve_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's archetype against the options available in the published recommendations."""
    inputs = Inputs(spark, data_dir)
    requests = serving.distinct_requests(inputs.pick_requests, "archetype")
    return serving.resolve_selection(
        requests, publish_as_of(inputs, Lake.temporary(spark))
    )


def lookup_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's full list in a stable order, or the most popular places if its archetype has no list."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    places, features = compute_places_and_features(inputs)
    context = gold.build_context(spark, DEFAULT_AS_OF, DEFAULT_WEATHER)
    gold.publish_recommendations(
        lake, context, places, features, inputs.time_rules, inputs.holidays, seed=None
    )
    popular_places = serving.build_popular_list(places)
    recommendations = (
        lake.read(catalog.RECOMMENDATIONS)
        .select(*popular_places.columns)
        .union(popular_places)
    )
    return serving.lookup_recommendations(
        serving.distinct_requests(inputs.pick_requests, "archetype"), recommendations
    ).select(
        "request_id",
        "rank_urutan",
        "archetype",
        "is_fallback",
        "kategori",
        "nama_tempat",
        "lat",
        "lon",
        "score",
    )


def session_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archetype held in session state at each request, flagging changes."""
    return audience.session_choices(Inputs(spark, data_dir).pick_requests)


def approx_rolling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's daily and rolling seven-day distinct session counts."""
    return audience.estimate_rolling_sessions(Inputs(spark, data_dir).pick_requests)
