"""Classify archetypes from free-text trait descriptions."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, struct, to_json, xxhash64

from placelake.functions.lookups import typed_literal
from placelake.lake.scratch import materialize
from placelake.learning.evaluation import EvaluationResult, mark_holdout, report
from placelake.operators.survey import (
    ASKED_ARCHETYPE_PREFIXES,
    normalize_nulls,
    drop_unanswered,
    submission_dedup_key,
    unpivot_survey,
)
from placelake.vocabulary import DEFAULT_SEED

NUM_HASH_FEATURES = 1 << 15


def fit_trait_model(answers_df: DataFrame) -> PipelineModel | None:
    """Fit a Naive Bayes model that maps ``ciri_fisik`` to ``predicted_archetype``. Return None for empty input.

    Feature hashing keeps the model size fixed regardless of the vocabulary size.
    """
    labels = sorted(
        archetype
        for (archetype,) in answers_df.select("archetype").distinct().collect()
    )
    if not labels:
        return None
    stages = [
        RegexTokenizer(
            inputCol="ciri_fisik",
            outputCol="words",
            pattern=r"[\p{L}\p{M}\p{N}]+",
            gaps=False,
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol="predicted_archetype", labels=labels
        ),
    ]
    label_index = (
        array_position(typed_literal(labels, "array<string>"), col("archetype")) - 1
    )
    return Pipeline(stages=stages).fit(answers_df.withColumn("label", label_index))


def learn_archetype_from_traits(
    responses_df: DataFrame, seed: int = DEFAULT_SEED
) -> EvaluationResult:
    """Predict the archetype of every answer. Duplicate submissions stay in the same split to avoid leakage."""
    submission_hash = xxhash64(to_json(struct(*submission_dedup_key())))
    submissions_df = normalize_nulls(responses_df).withColumn(
        "submission", submission_hash
    )
    answers_df = materialize(
        drop_unanswered(
            unpivot_survey(submissions_df, ASKED_ARCHETYPE_PREFIXES)
        ).selectExpr(
            "response_id", "submission", "archetype", "lower(ciri_fisik) AS ciri_fisik"
        )
    )
    respondents_df = answers_df.select("response_id", "submission").distinct()
    answers_df = answers_df.withColumn(
        "is_held_out", mark_holdout(respondents_df, "submission", seed)
    )
    model = fit_trait_model(answers_df.filter("NOT is_held_out"))
    scored_df = (
        model.transform(answers_df)
        if model
        else answers_df.selectExpr("*", "string(NULL) AS predicted_archetype")
    )
    predictions_df = scored_df.select(
        "response_id", "archetype", "is_held_out", "predicted_archetype"
    )
    accuracy_expr = "avg(int(predicted_archetype = archetype))"
    return report(
        "archetype from traits",
        predictions_df,
        predictions_df.filter("is_held_out"),
        accuracy=accuracy_expr,
    )
