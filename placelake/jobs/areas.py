"""Per-area publishing, so that one lake can serve many towns. Publishing one area never modifies another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from placelake.lake import Lake, catalog
from placelake.lake.scratch import materialize, scratch_scope
from placelake.operators.joins import MaterializedLookup
from placelake.operators.places import (
    annotate_elements,
    score_places,
    top_places,
    valid_places,
)
from placelake.operators.recommend import recommend_by_area
from placelake.operators.weather import get_latest_run, parse_weather
from placelake.session import run_concurrently
from placelake.settings import DEFAULT_SETTINGS, Settings
from placelake.vocabulary import AREA_KEY, DOWNLOAD_KEY


def publish_area_places(lake: Lake, elements: DataFrame) -> None:
    """Upsert each area's top places from its latest download that contains a valid place.

    A download that is invalid, or no newer than the published list, leaves that list unchanged. Only the selected
    downloads are scored.
    """
    with scratch_scope():
        incoming = materialize(
            annotate_elements(elements)
            .groupBy(*AREA_KEY)
            .agg(
                expr("max(fetched_at) AS latest_download"),
                expr("max(fetched_at) FILTER (WHERE reason IS NULL) AS fetched_at"),
            )
        )
        published = (
            lake.read(catalog.AREA_PLACES)
            .filter("position = 1")
            .selectExpr(*AREA_KEY, "fetched_at AS published_at")
        )
        is_newer = "fetched_at IS NOT NULL AND (published_at IS NULL OR fetched_at > published_at)"
        new_downloads = MaterializedLookup(
            incoming.join(published, AREA_KEY, "left")
            .filter(is_newer)
            .select(*DOWNLOAD_KEY)
        )
        locations = new_downloads.join(
            valid_places(elements), DOWNLOAD_KEY, "left_semi"
        )
        ranked_places = top_places(score_places(locations, DOWNLOAD_KEY), DOWNLOAD_KEY)
        lake.upsert(
            catalog.AREA_PLACES, ranked_places, AREA_KEY, replacing=new_downloads.rows
        )

        download_times = incoming.drop("fetched_at")
        latest = F.max("latest_download").alias("latest_download")
        lake.merge(
            catalog.AREA_DOWNLOADS,
            download_times,
            lambda stored: stored.unionByName(download_times)
            .groupBy(*AREA_KEY)
            .agg(latest),
        )


def read_area_places(lake: Lake) -> DataFrame:
    """Read the published places per area. ``is_stale`` flags areas with a newer download that was rejected."""
    joined = lake.read(catalog.AREA_PLACES).join(
        lake.read(catalog.AREA_DOWNLOADS), AREA_KEY, "left"
    )
    return joined.selectExpr(
        *catalog.AREA_PLACES.columns,
        "coalesce(latest_download > fetched_at, false) AS is_stale"
    )


def publish_area_recommendations(
    lake: Lake,
    runs: DataFrame,
    places: DataFrame,
    features: DataFrame,
    rules: DataFrame,
    holidays: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Publish the weather of each area's latest run, and call ``update_area_recommendations`` for those runs."""
    with scratch_scope():
        places, contexts = run_concurrently(
            lake.spark,
            lambda: materialize(places),
            lambda: materialize(parse_weather(get_latest_run(runs, AREA_KEY))),
        )
        run_concurrently(
            lake.spark,
            lambda: publish_area_weather(lake, contexts),
            lambda: update_area_recommendations(
                lake, contexts, places, features, rules, holidays, settings
            ),
        )


def update_area_recommendations(
    lake: Lake,
    contexts: DataFrame,
    places: DataFrame,
    features: DataFrame,
    rules: DataFrame,
    holidays: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Replace the recommendations of each area that has a context and ranked ``places``. Other areas are unchanged."""
    refreshed_areas = (
        places.filter("position = 1")
        .select(*AREA_KEY)
        .join(contexts, AREA_KEY, "left_semi")
    )
    recommendations = recommend_by_area(
        contexts, places, features, rules, holidays, settings
    )
    lake.upsert(
        catalog.AREA_RECOMMENDATIONS,
        recommendations,
        AREA_KEY,
        replacing=refreshed_areas,
    )


def publish_area_weather(lake: Lake, readings: DataFrame) -> None:
    """Merge ``readings`` into the area weather table, keeping the latest reading per area."""
    lake.merge(
        catalog.AREA_WEATHER,
        readings,
        lambda stored: get_latest_run(stored.unionByName(readings), AREA_KEY),
    )
