"""Queries on the survey responses."""

from pyspark.sql import DataFrame, SparkSession

from placelake.jobs import gold
from placelake.lake import Lake
from placelake.operators import survey
from placelake.reports import respondents
from placelake.sources.tables import Inputs


def survey_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per response and answered archetype."""
    return survey.extract_survey_answers(
        Inputs(spark, data_dir).survey_responses
    ).select(
        "response_id",
        "archetype",
        "area_id",
        "timestamp",
        "gender",
        "ciri_fisik",
        "habitat",
    )


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the answer count per archetype."""
    return gold.publish_features(Lake.temporary(spark), survey_answers(spark, data_dir))


def survey_double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers per area and archetype, with and without duplicate submissions."""
    return respondents.duplicate_submission_report(
        Inputs(spark, data_dir).survey_responses
    )


def survey_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers per archetype and submission date, with a running total."""
    return respondents.daily_trend(Inputs(spark, data_dir).survey_responses)


def archetype_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each archetype's answers by the respondent's stated gender."""
    return respondents.gender_profile(Inputs(spark, data_dir).survey_responses)


def archetype_top_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently mentioned traits for each archetype."""
    return respondents.top_traits(Inputs(spark, data_dir).survey_responses)


def trait_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four traits for each archetype."""
    return respondents.trait_itemsets(Inputs(spark, data_dir).survey_responses)


def habitat_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the place categories that respondents report for each archetype with the built-in affinities."""
    return respondents.habitat_affinity(Inputs(spark, data_dir).survey_responses)


def archetype_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute archetype co-occurrence across responses, used to suggest a related archetype when a list is empty."""
    return respondents.archetype_cooccurrence(Inputs(spark, data_dir).survey_responses)
