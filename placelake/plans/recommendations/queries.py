"""Queries that generate or analyse recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from placelake.jobs.backfill import backfill_recommendations
from placelake.lake import Lake, catalog
from placelake.operators import recommend
from placelake.operators.places import PLACE_KEY
from placelake.plans.shared import (
    DEFAULT_AS_OF,
    DEFAULT_WEATHER,
    compute_answer_counts,
    build_refresh_history,
    publish_areas,
    publish_as_of,
    compute_top_places,
    build_deterministic_timetable,
    compute_place_scores,
)
from placelake.reports import coverage, history
from placelake.settings import Settings, lookup_to_df
from placelake.sources.tables import Inputs
from placelake.vocabulary import (
    AFFINITIES,
    AREA_KEY,
    DEFAULT_SEED,
    INDOOR_CATEGORIES,
    LABEL_CATEGORIES,
)


def gold_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    weather: str = DEFAULT_WEATHER,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Publish and return the top ten places per archetype at ``as_of``, with weather advice."""
    published = publish_as_of(
        Inputs(spark, data_dir), Lake.temporary(spark), as_of, weather, seed
    )
    return published.select(*recommend.RECOMMENDATION_COLUMNS)


def recommendation_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute ranked lists for all 168 hours of the week, so any timestamp can be served without a refresh."""
    return build_deterministic_timetable(Inputs(spark, data_dir)).drop("position")


def affinity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each place to the surveyed archetypes that have an affinity for its category."""
    inputs = Inputs(spark, data_dir)
    return recommend.join_affinities(
        compute_place_scores(inputs), compute_answer_counts(inputs)
    ).select("archetype", *PLACE_KEY, "score", "metode")


def missing_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archetypes with no survey answers in each mapped area, to guide further surveying."""
    inputs = Inputs(spark, data_dir)
    return recommend.missing_archetypes(
        inputs.map_elements.select(*AREA_KEY).distinct(),
        compute_answer_counts(inputs, AREA_KEY),
        AREA_KEY,
    )


def fallback_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's top twenty places for every archetype missing from its survey."""
    inputs = Inputs(spark, data_dir)
    return recommend.fallback_candidates(
        compute_top_places(inputs, AREA_KEY),
        compute_answer_counts(inputs, AREA_KEY),
        AREA_KEY,
    )


def area_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each area's current recommendations, based on its own places, survey and weather."""
    return publish_areas(Inputs(spark, data_dir), Lake.temporary(spark))


def configured_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's recommendations for an Adelaide deployment with custom lookup tables."""
    labels = {
        **LABEL_CATEGORIES,
        "cafe": ("cafe", "bakery"),
        "pasar malam": ("marketplace", "food_court"),
    }
    affinities = {
        **AFFINITIES,
        "Social Butterfly": ("bakery", "hotel", "marketplace", "restaurant"),
    }
    indoor_categories = sorted({*INDOOR_CATEGORIES, "bakery", "hotel"} - {"cafe"})
    settings = Settings.from_tables(
        "Australia/Adelaide",
        lookup_to_df(spark, labels, "label"),
        lookup_to_df(spark, affinities, "archetype"),
        lookup_to_df(spark, {"indoor": indoor_categories}, "shelter"),
    )
    return publish_areas(Inputs(spark, data_dir), Lake.temporary(spark), settings)


def refresh_replay(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Recompute each past run's recommendations from point-in-time data, varying the tie-break order per run."""
    return build_refresh_history(Inputs(spark, data_dir)).recommendations(seed)


def recommendation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill recommendations for all past runs and return the history table, partitioned by local date."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    backfill_recommendations(
        lake,
        inputs.run_contexts,
        build_deterministic_timetable(inputs),
        inputs.holidays,
    )
    return lake.read(catalog.RECOMMENDATION_HISTORY)


def place_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each place was recommended to each archetype across all runs."""
    inputs = Inputs(spark, data_dir)
    return history.place_exposure(
        inputs.run_contexts, build_deterministic_timetable(inputs), inputs.holidays
    )


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each refresh changed the recommendations, to show which runs were needed."""
    inputs = Inputs(spark, data_dir)
    return history.recommendation_churn(
        inputs.run_contexts, build_deterministic_timetable(inputs), inputs.holidays
    )


def holiday_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommendations on each holiday with those on a regular day."""
    inputs = Inputs(spark, data_dir)
    return history.holiday_impact(
        inputs.run_contexts, build_deterministic_timetable(inputs), inputs.holidays
    )


def weekly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's top place per archetype for all 168 hours of the week."""
    inputs = Inputs(spark, data_dir)
    return coverage.weekly_schedule(
        compute_top_places(inputs, AREA_KEY),
        compute_answer_counts(inputs, AREA_KEY),
        inputs.time_rules,
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours per week without recommendations for each area and archetype, and the reasons."""
    inputs = Inputs(spark, data_dir)
    return coverage.coverage_gaps(
        compute_place_scores(inputs, AREA_KEY),
        compute_answer_counts(inputs, AREA_KEY),
        inputs.time_rules,
    )


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requests for which their area had no recommendations at request time."""
    inputs = Inputs(spark, data_dir)
    places = compute_top_places(inputs, AREA_KEY)
    features = compute_answer_counts(inputs, AREA_KEY)
    return coverage.unmet_demand(
        inputs.pick_requests, places, features, inputs.time_rules, inputs.holidays
    )


def uncut_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's best matches per archetype without the top-300 limit, to show what the limit excludes."""
    return coverage.uncut_recommendations(
        compute_place_scores(Inputs(spark, data_dir), AREA_KEY)
    )


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories can be recommended and which the top-300 limit, affinities or time rules exclude."""
    inputs = Inputs(spark, data_dir)
    return coverage.category_reach(compute_place_scores(inputs), inputs.time_rules)
