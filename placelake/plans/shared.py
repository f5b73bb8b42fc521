"""Intermediate results shared by multiple queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from placelake.jobs import gold
from placelake.jobs.areas import publish_area_recommendations
from placelake.lake import Lake, catalog
from placelake.lake.scratch import materialize
from placelake.operators.places import score_places, top_places, valid_places
from placelake.operators.recommend import build_timetable
from placelake.operators.survey import count_archetypes, extract_survey_answers
from placelake.reports.replay import Refreshes
from placelake.session import run_concurrently
from placelake.settings import DEFAULT_SETTINGS, Settings
from placelake.sources.tables import Inputs
from placelake.vocabulary import AREA_KEY, DEFAULT_SEED

# Default timestamp (UTC) and weather for point-in-time queries: Monday 18:00 local time, raining.
DEFAULT_AS_OF = datetime(2024, 1, 8, 10)
DEFAULT_WEATHER = "Rain"


def compute_place_scores(inputs: Inputs, by: Sequence[str] = ()) -> DataFrame:
    return score_places(valid_places(inputs.map_elements), by)


def compute_top_places(inputs: Inputs, by: Sequence[str] = ()) -> DataFrame:
    return top_places(compute_place_scores(inputs, by), by)


def compute_answer_counts(inputs: Inputs, by: Sequence[str] = ()) -> DataFrame:
    return count_archetypes(extract_survey_answers(inputs.survey_responses), by)


def compute_places_and_features(inputs: Inputs) -> list[DataFrame]:
    """Materialize the global top places and answer counts concurrently. Both are large scans with small results."""
    return run_concurrently(
        inputs.spark,
        lambda: materialize(compute_top_places(inputs)),
        lambda: materialize(compute_answer_counts(inputs)),
    )


def build_deterministic_timetable(inputs: Inputs) -> DataFrame:
    """Build the timetable for the full input, breaking score ties by place sort order."""
    return build_timetable(*compute_places_and_features(inputs), inputs.time_rules)


def publish_as_of(
    inputs: Inputs,
    lake: Lake,
    as_of: datetime = DEFAULT_AS_OF,
    weather: str = DEFAULT_WEATHER,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Publish the recommendations for ``as_of`` and return the published table."""
    context = gold.build_context(inputs.spark, as_of, weather)
    gold.publish_recommendations(
        lake,
        context,
        *compute_places_and_features(inputs),
        inputs.time_rules,
        inputs.holidays,
        seed
    )
    return lake.read(catalog.RECOMMENDATIONS)


def publish_gold_inputs(inputs: Inputs, lake: Lake) -> None:
    """Publish the top places, answer counts and time rules to the gold layer."""
    run_concurrently(
        inputs.spark,
        lambda: gold.publish_locations(lake, valid_places(inputs.map_elements)),
        lambda: gold.publish_features(
            lake, extract_survey_answers(inputs.survey_responses)
        ),
        lambda: lake.write(catalog.GOLD_RULES, inputs.time_rules),
    )


def publish_areas(
    inputs: Inputs, lake: Lake, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish recommendations and weather for every area and return the recommendations table."""
    places = compute_top_places(inputs, AREA_KEY)
    features = compute_answer_counts(inputs, AREA_KEY)
    tables = inputs.run_contexts, places, features, inputs.time_rules, inputs.holidays
    publish_area_recommendations(lake, *tables, settings)
    return lake.read(catalog.AREA_RECOMMENDATIONS)


def build_refresh_history(inputs: Inputs) -> Refreshes:
    """Reconstruct each run with the data available at the time it ran."""
    return Refreshes.reconstruct(
        inputs.run_contexts,
        inputs.map_elements,
        inputs.survey_responses,
        inputs.time_rules,
        inputs.holidays,
    )
