"""Serve dashboard requests from the published recommendations.

The published table has at most ten rows per archetype, so everything derived from it is broadcast. Requests
only pass through broadcast joins and row-wise expressions, which also makes each step suitable for streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    lit,
    map_contains_key,
    size,
    struct,
    when,
)

from placelake.functions.lookups import all_archetypes
from placelake.operators.joins import join_lookup
from placelake.operators.places import PLACE_KEY, add_map_links
from placelake.operators.weather import (
    READING_COLUMNS,
    SUMMARY_COLUMNS,
    constant_reading,
    get_latest_weather_or_default,
    add_weather_summary,
)
from placelake.vocabulary import (
    AREA_KEY,
    DEFAULT_ARCHETYPE,
    RECOMMENDATIONS_PER_LIST,
    OFFLINE_READING,
    PICKS_PER_REQUEST,
    POPULAR_LIST_NAME,
    UNKNOWN,
)

CARD_COLUMNS = (
    "nama_tempat",
    "kategori",
    "lat",
    "lon",
    "pesan_strategi",
    "warna_border",
    "maps_url",
)
_POSITION_AND_ROLE_EXPRS = (
    "draw + 1 AS position",
    "if(draw = 0, 'hero', 'alternative') AS role",
)


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate redelivered requests, keeping only ``request_id`` and the given columns."""
    return requests.select("request_id", *columns).distinct()


def choice() -> Column:
    """Return the requested ``archetype``, or the default archetype if it is null."""
    return coalesce("archetype", lit(DEFAULT_ARCHETYPE))


def wanted() -> Column:
    """Return ``choice()`` if it exactly matches a known archetype, otherwise ``unknown``."""
    return when(array_contains(all_archetypes(), choice()), choice()).otherwise(UNKNOWN)


def get_available_archetypes(recommendations: DataFrame) -> DataFrame:
    """Return a single row whose ``available`` array lists the archetypes with recommendations, in display order."""
    return recommendations.agg(
        array_intersect(all_archetypes(), collect_set("archetype")).alias("available")
    )


def get_archetype_options(recommendations: DataFrame) -> DataFrame:
    """Return a single row with the dashboard's ``options``: the available archetypes, or all if none is available."""
    options = when(size("available") > 0, col("available")).otherwise(all_archetypes())
    return get_available_archetypes(recommendations).select(options.alias("options"))


def resolve_selection(requests: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Resolve each request's ``archetype`` to its selection if that is a valid option, otherwise to the first option.

    The original value is kept in ``requested``. ``outcome`` is ``chosen``, ``default`` or ``replaced``.
    """
    selection_lookup = (
        get_archetype_options(recommendations)
        .withColumn("wanted", explode(array_append(all_archetypes(), UNKNOWN)))
        .selectExpr("*", "int(array_position(options, wanted)) AS found")
        .selectExpr(
            "wanted",
            "found",
            "greatest(found, 1) AS option_position",
            "options[greatest(found, 1) - 1] AS archetype",
        )
    )
    outcome_sql = "CASE WHEN found = 0 THEN 'replaced' WHEN requested IS NULL THEN 'default' ELSE 'chosen' END AS outcome"
    return (
        requests.select(
            "request_id", col("archetype").alias("requested"), wanted().alias("wanted")
        )
        .join(broadcast(selection_lookup), "wanted")
        .selectExpr(
            "request_id", "requested", "archetype", "option_position", outcome_sql
        )
    )


def build_popular_list(places: DataFrame) -> DataFrame:
    """Build the ``Global`` list of top-ranked places, the fallback for requests whose own list is empty."""
    return places.filter(f"position <= {RECOMMENDATIONS_PER_LIST}").selectExpr(
        f"'{POPULAR_LIST_NAME}' AS archetype",
        "bigint(position) AS rank_urutan",
        *PLACE_KEY,
        "score",
    )


def lookup_recommendations(
    requests: DataFrame, recommendation_lists: DataFrame
) -> DataFrame:
    """Join each request to all rows of its requested list, or to ``Global`` with ``is_fallback`` set if it is missing."""
    list_names = recommendation_lists.selectExpr(
        "archetype AS asked", "archetype AS found"
    ).distinct()
    return (
        requests.select("request_id", choice().alias("asked"))
        .join(broadcast(list_names), "asked", "left")
        .selectExpr(
            "request_id",
            f"coalesce(found, '{POPULAR_LIST_NAME}') AS archetype",
            "found IS NULL AS is_fallback",
        )
        .join(broadcast(recommendation_lists), "archetype")
    )


def sample_picks(
    resolved_requests: DataFrame,
    recommendations: DataFrame,
    seed: int,
    n: int = PICKS_PER_REQUEST,
) -> DataFrame:
    """Sample up to ``n`` rows from each request's list without replacement; the first is its ``hero``.

    The list's ranks are sorted by a hash of seed, request ID and rank. Every permutation is equally likely, and a
    request gets the same sample regardless of which task or batch processes it.
    """
    ranks = recommendations.groupBy("archetype").agg(
        collect_list("rank_urutan").alias("ranks")
    )
    sampled = resolved_requests.join(broadcast(ranks), "archetype").selectExpr(
        "request_id", "archetype", _build_sampling_expr(seed, n)
    )
    return sampled.join(
        broadcast(add_map_links(recommendations)), ["archetype", "rank_urutan"]
    ).selectExpr("request_id", *_POSITION_AND_ROLE_EXPRS, "archetype", *CARD_COLUMNS)


def pick_places(
    requests: DataFrame, recommendations: DataFrame, seed: int
) -> DataFrame:
    """Return the hero and alternative places for each row of ``requests``."""
    return sample_picks(
        resolve_selection(requests, recommendations), recommendations, seed
    )


def serve(
    requests: DataFrame, recommendations: DataFrame, weather: DataFrame, seed: int
) -> DataFrame:
    """Build the dashboard response for each distinct request: its picks and the current weather summary."""
    weather_summary = (
        add_weather_summary(get_latest_weather_or_default(weather))
        .select(struct(*SUMMARY_COLUMNS))
        .scalar()
    )
    picks = pick_places(distinct_requests(requests, "archetype"), recommendations, seed)
    return picks.withColumn("panel", weather_summary).select(*picks.columns, "panel.*")


def serve_by_area(
    requests: DataFrame, recommendations: DataFrame, weather: DataFrame, seed: int
) -> DataFrame:
    """Serve each request from its area's recommendations and weather. Areas without recommendations yield no rows.

    These tables grow with the number of areas, so they are broadcast only if small; otherwise hot keys are salted.
    """
    ranks = recommendations.groupBy(*AREA_KEY, "archetype").agg(
        collect_list("rank_urutan").alias("ranks")
    )
    area_options = ranks.groupBy(*AREA_KEY).agg(
        expr("map_from_entries(collect_list(struct(archetype, ranks))) AS lists"),
        get(array_intersect(all_archetypes(), collect_list("archetype")), 0).alias(
            "first_option"
        ),
    )
    resolved_archetype = when(map_contains_key("lists", choice()), choice()).otherwise(
        col("first_option")
    )
    sampled = (
        join_lookup(
            distinct_requests(requests, *AREA_KEY, "archetype"), area_options, AREA_KEY
        )
        .withColumn("archetype", resolved_archetype)
        .withColumn("ranks", expr("lists[archetype]"))
        .selectExpr(
            "request_id",
            *AREA_KEY,
            "archetype",
            _build_sampling_expr(seed, PICKS_PER_REQUEST),
        )
    )
    with_weather = recommendations.join(
        weather.select(*AREA_KEY, struct(*READING_COLUMNS).alias("reading")),
        AREA_KEY,
        "left",
    )
    with_weather = with_weather.withColumn(
        "reading", coalesce("reading", constant_reading(OFFLINE_READING))
    )
    join_keys = [*AREA_KEY, "archetype", "rank_urutan"]
    cards = add_weather_summary(
        add_map_links(with_weather).select("*", "reading.*")
    ).select(*join_keys, "context_id", *CARD_COLUMNS, *SUMMARY_COLUMNS)
    return join_lookup(sampled, cards, join_keys).selectExpr(
        "request_id",
        *_POSITION_AND_ROLE_EXPRS,
        *AREA_KEY,
        "context_id",
        "archetype",
        *CARD_COLUMNS,
        *SUMMARY_COLUMNS,
    )


def _build_sampling_expr(seed: int, n: int) -> str:
    hashed_ranks_sql = f"transform(ranks, r -> struct(xxhash64({seed:d}L, request_id, r) AS lot, r AS rank))"
    return f"posexplode(slice(sort_array({hashed_ranks_sql}), 1, {n:d}).rank) AS (draw, rank_urutan)"
