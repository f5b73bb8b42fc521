"""Serve dashboard requests from the lake's published tables."""

from pyspark.sql import DataFrame

from placelake.lake import Lake, catalog
from placelake.operators.serving import serve, serve_by_area
from placelake.vocabulary import DEFAULT_SEED


def serve_requests(
    requests: DataFrame, lake: Lake, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the picks and weather summary for each request.

    No picks are returned if the lake has no recommendations. Missing weather falls back to the offline reading.
    """
    return serve(
        requests,
        lake.read(catalog.RECOMMENDATIONS),
        lake.read(catalog.CONTEXT_WEATHER),
        seed,
    )


def serve_area_requests(
    requests: DataFrame, lake: Lake, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Like ``serve_requests``, but return the picks and weather for each request's own area."""
    return serve_by_area(
        requests,
        lake.read(catalog.AREA_RECOMMENDATIONS),
        lake.read(catalog.AREA_WEATHER),
        seed,
    )
