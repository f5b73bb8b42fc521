"""Transform map elements into scored and ranked places."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    negative,
    nullif,
    struct,
)

from placelake.functions.numbers import build_map_url
from placelake.operators.ranking import top_k
from placelake.vocabulary import CATEGORY_TAGS, NUM_TOP_PLACES, UNCLASSIFIED

# Natural key of a place. Strings and coordinates are compared exactly.
PLACE_KEY = ("kategori", "nama_tempat", "lat", "lon")


def place_sort_keys() -> list[Column | str]:
    """Return ascending sort keys for the canonical place order: highest score first, then ``PLACE_KEY``."""
    return [negative("score"), *PLACE_KEY]


def top_place_agg() -> Column:
    """Return an aggregate that yields a struct with the key of the group's top-ranked place."""
    return F.min(struct(*place_sort_keys()))


def clean_coordinate(col_name: str) -> Column:
    """Return the coordinate, or null if it is zero or not finite. Exporters write zero for 'unknown'."""
    return expr(
        f"if({col_name} != 0 AND abs({col_name}) < double('Infinity'), {col_name}, NULL)"
    )


def classify_tags(
    elements: DataFrame, tag_keys: Sequence[str] = CATEGORY_TAGS
) -> DataFrame:
    """Add ``nama_tempat`` (the name tag) and ``kategori`` (the first non-empty tag in ``tag_keys``) from ``tags``."""
    tags, empty_string = col("tags"), lit("")
    name, *categories = (nullif(tags[key], empty_string) for key in ("name", *tag_keys))
    return elements.withColumns(
        {"nama_tempat": name, "kategori": coalesce(*categories, lit(UNCLASSIFIED))}
    )


def resolve_coordinates(elements: DataFrame) -> DataFrame:
    """Resolve ``lat`` and ``lon`` independently from the element, falling back to its ``center`` and then to null."""
    return elements.withColumns(
        {
            axis: coalesce(clean_coordinate(axis), clean_coordinate(f"center.{axis}"))
            for axis in ("lat", "lon")
        }
    )


def annotate_elements(elements: DataFrame) -> DataFrame:
    """Add the place columns and a rejection ``reason``, which is null for valid places."""
    reason_sql = "CASE WHEN nama_tempat IS NULL THEN 'no_name' WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates' END"
    return resolve_coordinates(classify_tags(elements)).withColumn(
        "reason", expr(reason_sql)
    )


def valid_places(elements: DataFrame) -> DataFrame:
    """Return the elements that have a name and coordinates, with their place columns. Duplicates are kept."""
    return (
        annotate_elements(elements)
        .filter("reason IS NULL")
        .drop("center", "tags", "reason")
    )


def score_places(locations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per place in each ``by`` group, with its record count as ``score``."""
    return locations.groupBy(*by, *PLACE_KEY).agg(count("*").alias("score"))


def top_places(
    scored: DataFrame, by: Sequence[str] = (), k: int = NUM_TOP_PLACES
) -> DataFrame:
    """Return the top ``k`` scored places in each ``by`` group, with their rank as ``position``."""
    return top_k(scored, place_sort_keys(), k, by).select(
        *by, "position", *PLACE_KEY, "score"
    )


def add_map_links(places: DataFrame) -> DataFrame:
    """Add a ``maps_url`` column built from each place's coordinates."""
    return places.withColumn("maps_url", build_map_url(col("lat"), col("lon")))
