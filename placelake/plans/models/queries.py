"""Queries that train a model and return its predictions. Held-out metrics are logged."""

from pyspark.sql import DataFrame, SparkSession

from placelake.learning import archetypes, place_categories, rain, segments, suggestions
from placelake.plans.shared import compute_place_scores
from placelake.sources.tables import Inputs


def learn_place_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each place's category from its name, to impute a category for places classified as ``other``."""
    return place_categories.learn_place_category(
        compute_place_scores(Inputs(spark, data_dir))
    ).predictions


def learn_archetype_from_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each answer's archetype from its traits, so visitors can enter traits instead of picking an archetype."""
    return archetypes.learn_archetype_from_traits(
        Inputs(spark, data_dir).survey_responses
    ).predictions


def learn_rain_next_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, for each reading, the probability of rain at its area's next refresh."""
    return rain.learn_rain_next_run(Inputs(spark, data_dir).run_contexts).predictions


def learn_respondent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each respondent to one of five audience segments."""
    return segments.learn_respondent_segments(Inputs(spark, data_dir).survey_responses)


def learn_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional categories for each respondent, each with its ``rank`` and the ``label`` it is based on."""
    return suggestions.learn_category_suggestions(
        Inputs(spark, data_dir).survey_responses
    ).predictions
