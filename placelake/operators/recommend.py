"""Recommend the top ten places per archetype at a given timestamp.

``places`` holds ranked places as returned by ``top_places``, and ``features`` has one row per archetype with
survey responses. With ``by=["area_id"]``, both inputs and the result are per area.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from placelake.functions.lookups import admirers, all_archetypes
from placelake.operators.places import PLACE_KEY
from placelake.operators.ranking import top_k
from placelake.operators.time_rules import (
    SLOT_KEY,
    assign_slots,
    match_time_rule,
    week_slots,
)
from placelake.operators.weather import weather_advice
from placelake.settings import DEFAULT_SETTINGS, Settings
from placelake.vocabulary import (
    AFFINITIES,
    METHOD_FALLBACK,
    FALLBACK_POOL_SIZE,
    INDOOR_CATEGORIES,
    LABEL_CATEGORIES,
    RECOMMENDATIONS_PER_LIST,
    METHOD_PERSONALIZED,
    Lookup,
)

RECOMMENDATION_COLUMNS = (
    "archetype",
    "nama_tempat",
    "lat",
    "lon",
    "kategori",
    "score",
    "metode",
    "pesan_strategi",
    "warna_border",
    "rank_urutan",
)


def join_affinities(
    places: DataFrame,
    features: DataFrame,
    by: Sequence[str] = (),
    affinities: Lookup = AFFINITIES,
) -> DataFrame:
    """Return one row per place and surveyed archetype with an affinity for the place's category."""
    place_archetypes = places.withColumn(
        "archetype", explode(admirers("kategori", affinities))
    )
    return place_archetypes.join(
        _get_surveyed_archetypes(features, by), [*by, "archetype"], "left_semi"
    ).withColumn("metode", lit(METHOD_PERSONALIZED))


def missing_archetypes(
    df: DataFrame, features: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row for every ``archetype`` that has no survey responses in its group."""
    exploded = df.withColumn("archetype", explode(all_archetypes()))
    return exploded.join(
        _get_surveyed_archetypes(features, by), [*by, "archetype"], "left_anti"
    )


def select_fallback_pool(places: DataFrame, k: int = FALLBACK_POOL_SIZE) -> DataFrame:
    """Return the ``k`` most popular places, which can be recommended to any archetype."""
    return places.filter(f"position <= {k:d}")


def fallback_candidates(
    places: DataFrame, features: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per fallback place and archetype without survey responses."""
    return missing_archetypes(select_fallback_pool(places), features, by).withColumn(
        "metode", lit(METHOD_FALLBACK)
    )


def union_candidates(
    places: DataFrame,
    features: DataFrame,
    by: Sequence[str] = (),
    affinities: Lookup = AFFINITIES,
) -> DataFrame:
    """Union personalized and fallback candidates, before time filtering. Each archetype has a single ``metode``."""
    return join_affinities(places, features, by, affinities).unionByName(
        fallback_candidates(places, features, by)
    )


def filter_allowed(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose category is in the allowed ``categories``. Fallback candidates bypass the time rules."""
    return candidates.filter(
        f"metode = '{METHOD_FALLBACK}' OR array_contains(categories, kategori)"
    ).drop("categories")


def rank_candidates(
    candidates: DataFrame,
    by: Sequence[str],
    seed: int | None,
    n: int = RECOMMENDATIONS_PER_LIST,
) -> DataFrame:
    """Return the top ``n`` candidates per group and archetype, with their rank in ``rank_urutan``.

    A ``seed`` breaks score ties pseudo-randomly, so changing it rotates tied places; without one, ties follow
    ``position``. The tie-breaker is a hash of the row, so it is unaffected by partitioning and task retries.
    """
    seeded_sort_keys = (
        []
        if seed is None
        else [
            desc("score"),
            xxhash64(lit(seed).cast("bigint"), "archetype", *PLACE_KEY),
        ]
    )
    return top_k(
        candidates,
        [*seeded_sort_keys, "position"],
        n,
        [*by, "archetype"],
        "rank_urutan",
    ).withColumn("rank_urutan", expr("bigint(rank_urutan)"))


def build_timetable(
    places: DataFrame,
    features: DataFrame,
    rules: DataFrame,
    seed: int | None = None,
    affinities: Lookup = AFFINITIES,
    dictionary: Lookup = LABEL_CATEGORIES,
) -> DataFrame:
    """Precompute the ranked lists for every slot of the week: at most 168 x 8 x 10 rows, regardless of input size.

    The ranking depends on a timestamp only through its slot, so this table covers a history of any length.
    """
    candidates = union_candidates(places, features, affinities=affinities).select(
        "*", inline(week_slots())
    )
    allowed = filter_allowed(match_time_rule(candidates, rules, dictionary))
    ranked = rank_candidates(allowed, SLOT_KEY, seed)
    return ranked.select(
        *SLOT_KEY, "archetype", "rank_urutan", "position", *PLACE_KEY, "score", "metode"
    )


def recommend(
    contexts: DataFrame,
    timetable: DataFrame,
    holidays: DataFrame,
    time_zone: str | None = None,
    indoor_categories: Sequence[str] = INDOOR_CATEGORIES,
) -> DataFrame:
    """Look up the recommendations for each context (``ts``, ``main``) in a ``timetable`` from ``build_timetable``.

    Context columns are preserved and local time columns are added. ``contexts`` is not shuffled.
    """
    return weather_advice(
        assign_slots(contexts, holidays, time_zone).join(
            broadcast(timetable), SLOT_KEY
        ),
        indoor_categories,
    )


def recommend_now(
    context: DataFrame,
    places: DataFrame,
    features: DataFrame,
    rules: DataFrame,
    holidays: DataFrame,
    seed: int | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the recommendations for a single-row ``context``, ranking only its time slot.

    The manually maintained rules, the holiday calendar and the candidates from 300 places each fit in one
    partition, so they are coalesced to avoid a shuffle.
    """
    context_cols = inline(
        array(context.select(struct("context_id", "ts", "main")).scalar())
    )
    candidates = union_candidates(
        places, features, affinities=settings.affinities
    ).select("*", context_cols)
    allowed = filter_allowed(
        _add_allowed_categories(
            candidates, rules.coalesce(1), holidays.coalesce(1), settings
        )
    )
    return weather_advice(
        rank_candidates(allowed.coalesce(1), [], seed), settings.indoor
    )


def recommend_by_area(
    contexts: DataFrame,
    places: DataFrame,
    features: DataFrame,
    rules: DataFrame,
    holidays: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each area's recommendations from its own places and survey. ``contexts`` has one row per area."""
    area_contexts = _add_allowed_categories(contexts, rules, holidays, settings).select(
        "area_id", "context_id", "main", "categories"
    )
    allowed = filter_allowed(
        union_candidates(places, features, ["area_id"], settings.affinities).join(
            area_contexts, "area_id"
        )
    )
    ranked = rank_candidates(allowed, ["area_id"], seed=None)
    return weather_advice(ranked, settings.indoor).select(
        "area_id", "context_id", *RECOMMENDATION_COLUMNS
    )


def _add_allowed_categories(
    contexts: DataFrame, rules: DataFrame, holidays: DataFrame, settings: Settings
) -> DataFrame:
    return match_time_rule(
        assign_slots(contexts, holidays, settings.zone), rules, settings.labels
    )


def _get_surveyed_archetypes(features: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the surveyed archetypes, broadcast if ungrouped (one row each at most); otherwise the planner decides."""
    surveyed = features.select(*by, "archetype")
    return surveyed if by else broadcast(surveyed)
