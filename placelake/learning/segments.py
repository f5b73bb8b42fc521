"""Audience segmentation based on which archetypes each respondent answers."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from placelake.lake.scratch import materialize
from placelake.operators.survey import ASKED_ARCHETYPE_PREFIXES, has_answer
from placelake.session import run_concurrently
from placelake.vocabulary import DEFAULT_SEED

RESTARTS = 4
MAX_STARTS = 40


def learn_respondent_segments(
    responses: DataFrame, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign a ``segment`` from 1 to ``k`` to each response with at least one answer.

    There are at most 127 distinct profiles. K-means on the profiles, weighted by response count, has the same
    objective as k-means on the responses, so the responses only need to be counted and joined to their segment.
    """
    bitmask = sum(
        (
            has_answer(name).cast("int") * (1 << bit)
            for bit, name in enumerate(ASKED_ARCHETYPE_PREFIXES)
        ),
        lit(0),
    )
    response_profiles = responses.select(
        "response_id", bitmask.alias("profile")
    ).filter("profile > 0")
    # Write a single sorted file so that the random initialization depends only on the seed.
    profile_counts = materialize(
        response_profiles.groupBy("profile")
        .count()
        .coalesce(1)
        .sortWithinPartitions("profile")
    )
    n_segments = min(k, profile_counts.count())
    if n_segments > 1:
        flags = expr(
            f"transform(sequence(0, {len(ASKED_ARCHETYPE_PREFIXES) - 1}), bit -> double(bit_get(profile, bit)))"
        )
        features_df = profile_counts.withColumn("features", array_to_vector(flags))
        clustered = _fit_best_kmeans(features_df, n_segments, seed).transform(
            features_df
        )
    else:
        clustered = profile_counts.withColumn("prediction", lit(0))
    segments = clustered.selectExpr(
        "profile", "bit_count(profile) AS n_answered", "prediction + 1 AS segment"
    )
    return response_profiles.join(broadcast(segments), "profile").drop("profile")


def _fit_best_kmeans(features_df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit a batch of random restarts and return the lowest-cost model with no empty cluster, retrying if needed."""
    for base_seed in range(seed, seed + MAX_STARTS, RESTARTS):
        estimators = [
            KMeans(k=k, seed=base_seed + i, initMode="random", weightCol="count")
            for i in range(RESTARTS)
        ]
        models = run_concurrently(
            features_df.sparkSession,
            *(partial(kmeans.fit, features_df) for kmeans in estimators),
        )
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if all(model.summary.clusterSizes):
                return model
    raise RuntimeError(f"none of {MAX_STARTS} random starts gave {k} segments")
