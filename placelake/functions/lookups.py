"""Vocabulary lookups embedded in the query plan as literals, so they need no join."""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    contains,
    from_json,
    lit,
    try_element_at,
)

from placelake.vocabulary import AFFINITIES, ARCHETYPES, INDOOR_CATEGORIES, Lookup


def typed_literal(value: object, data_type: str) -> Column:
    """Return a nested literal of the given SQL type. Catalyst constant-folds it once during plan optimization."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup_values(lookup: Lookup, key: Column | str) -> Column:
    """Return the values for ``key`` in ``lookup``, or an empty array if the key is missing."""
    return coalesce(
        try_element_at(typed_literal(dict(lookup), "map<string,array<string>>"), key),
        array(),
    )


def all_archetypes() -> Column:
    """Return all archetypes in display order."""
    return typed_literal(ARCHETYPES, "array<string>")


def admirers(kategori: Column | str, affinities: Lookup = AFFINITIES) -> Column:
    """Return the archetypes with an affinity for the given category."""
    archetypes_by_category = defaultdict(list)
    for archetype, categories in affinities.items():
        for category in dict.fromkeys(categories):
            archetypes_by_category[category].append(archetype)
    return lookup_values(archetypes_by_category, kategori)


def is_indoor(
    kategori: Column, indoor_categories: Sequence[str] = INDOOR_CATEGORIES
) -> Column:
    """Return whether the category is indoors, and therefore suitable in rain."""
    return array_contains(
        typed_literal(list(indoor_categories), "array<string>"), kategori
    )


def is_rain(condition: Column | str) -> Column:
    """Return whether a weather condition triggers the rain advice. ``Drizzle`` and lower-case ``rain`` do not."""
    return contains(condition, lit("Rain"))
