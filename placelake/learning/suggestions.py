"""Place category recommendations based on the labels selected by similar respondents."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    bit_get,
    broadcast,
    concat_ws,
    desc,
    expr,
    get,
    lit,
    posexplode,
    transform,
    try_element_at,
)

from placelake.functions.lookups import typed_literal, lookup_values
from placelake.lake.scratch import materialize
from placelake.learning.evaluation import EvaluationResult, mark_holdout, report
from placelake.operators.ranking import top_k
from placelake.operators.survey import ASKED_ARCHETYPE_PREFIXES
from placelake.operators.time_rules import expand_labels, split_labels
from placelake.vocabulary import DEFAULT_SEED, HABITAT_SUFFIX, LABEL_CATEGORIES

RIDGE_PENALTY = 10.0
_LABELS = list(LABEL_CATEGORIES)


def learn_category_suggestions(
    responses: DataFrame, k: int = 3, seed: int = DEFAULT_SEED
) -> EvaluationResult:
    """Suggest the categories of the ``k`` highest-scoring unselected labels for each response.

    Each label is predicted from all the others by ridge regression, which is item-based collaborative filtering
    in closed form (Steck, 2019). Responses with no labels fall back to the most popular labels. Categories already
    covered by a response's own labels are never suggested. ``score`` is comparable within a response.

    Each response is encoded as a ``profile`` bitmask with one bit per label, and scoring runs once per distinct
    profile. The metrics are the leave-one-out hit rate at ``k`` on held-out respondents and the same hit rate for a
    baseline that always suggests the most popular labels.
    """
    response_profiles = materialize(
        responses.select("response_id", _label_bitmask().alias("profile"))
    )
    is_held_out = mark_holdout(
        response_profiles, "response_id", seed, eligible="profile > 0"
    ).alias("is_held_out")
    profile_counts = materialize(
        response_profiles.groupBy("profile", is_held_out).count()
    )
    weights, popularity = _fit_ridge(
        profile_counts.filter("profile > 0 AND NOT is_held_out")
    )

    suggestions = _suggest_top_categories(
        _score_profiles(
            profile_counts.select("profile").distinct(), weights, popularity
        ),
        k,
    )
    predictions = response_profiles.join(broadcast(suggestions), "profile").select(
        "response_id", "rank", "kategori", "label", "score"
    )

    leave_one_out = (
        profile_counts.filter("is_held_out AND bit_count(profile) > 1")
        .selectExpr(
            "profile", "count", f"explode(sequence(0, {len(_LABELS) - 1})) AS hidden"
        )
        .filter("bit_get(profile, hidden) = 1")
        .selectExpr("profile ^ shiftleft(1, hidden) AS profile", "hidden", "count")
    )

    def hit_rate_sql(scores_col: str) -> str:
        rank_sql = f"size(filter({scores_col}, (score, bit) -> bit_get(profile, bit) = 0 AND score >= {scores_col}[hidden]))"
        return f"sum(if({rank_sql} <= {k:d}, count, 0)) / sum(count)"

    held_out = _score_profiles(leave_one_out, weights, popularity)
    return report(
        "category suggestions",
        predictions,
        held_out,
        hit_rate=hit_rate_sql("scores"),
        baseline_hit_rate=hit_rate_sql("popularity"),
    )


def _label_bitmask() -> Column:
    """Encode the labels in all of a response's habitat columns as an integer bitmask."""
    labels = split_labels(
        concat_ws(
            ",",
            *(prefix + HABITAT_SUFFIX for prefix in ASKED_ARCHETYPE_PREFIXES.values()),
        )
    )
    label_to_bit = typed_literal(
        {label: 1 << bit for bit, label in enumerate(_LABELS)}, "map<string,int>"
    )
    bits = array_compact(
        transform(labels, lambda label: try_element_at(label_to_bit, label))
    )
    return aggregate(bits, lit(0), lambda acc, bit: acc.bitwiseOR(bit))


def _fit_ridge(profile_counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each label's regression weights (other labels plus intercept) and the share of respondents selecting it.

    The co-occurrence matrix is aggregated in Spark. Its size depends only on the label dictionary.
    """
    n = len(_LABELS)
    set_bits_sql = (
        f"filter(sequence(0, {n}), bit -> bit = {n} OR bit_get(profile, bit) = 1)"
    )
    cooccurrences = (
        expr(f"sum(count * bit_get(profile | {1 << n}, {other_bit}))")
        for other_bit in range(n + 1)
    )
    gram = np.zeros((n + 1, n + 1))
    for bit, *sums in (
        profile_counts.selectExpr("*", f"explode({set_bits_sql}) AS bit")
        .groupBy("bit")
        .agg(*cooccurrences)
        .collect()
    ):
        gram[bit] = sums
    inverse = np.linalg.inv(gram + RIDGE_PENALTY * np.eye(n + 1))
    weights = np.eye(n + 1) - inverse / np.diag(inverse)[:, None]
    return weights[:n], gram[n, :n] / max(gram[n, n], 1)


def _score_profiles(
    profiles: DataFrame, weights: np.ndarray, popularity: np.ndarray
) -> DataFrame:
    """Add ``scores`` and ``popularity`` array columns, each with one value per label."""
    n = len(_LABELS)
    score_sql = " + ".join(
        [f"row[{n}]", *(f"row[{bit}] * bit_get(profile, {bit})" for bit in range(n))]
    )
    model_columns = {
        "weights": typed_literal(weights.tolist(), "array<array<double>>"),
        "popularity": typed_literal(popularity.tolist(), "array<double>"),
    }
    return profiles.withColumns(model_columns).selectExpr(
        "* EXCEPT (weights)",
        f"if(profile = 0, popularity, transform(weights, row -> {score_sql})) AS scores",
    )


def _suggest_top_categories(scored_profiles: DataFrame, k: int) -> DataFrame:
    """Rank the new categories of each profile's top ``k`` labels. Output size is bounded by the label dictionary."""
    labels = typed_literal(_LABELS, "array<string>")
    covered = expand_labels(
        F.filter(labels, lambda _, bit: bit_get("profile", bit) == 1)
    )
    candidates = (
        scored_profiles.select("profile", "scores", covered.alias("covered"))
        .select("profile", "covered", posexplode("scores").alias("bit", "score"))
        .withColumn("label", get(labels, "bit"))
        .withColumn(
            "new", array_except(lookup_values(LABEL_CATEGORIES, "label"), "covered")
        )
        .filter("size(new) > 0")
    )
    categories = top_k(candidates, [desc("score"), "label"], k, ["profile"]).selectExpr(
        "*", "explode(new) AS kategori"
    )
    best_labels = categories.groupBy("profile", "kategori").agg(
        expr("min(struct(position, label, score)) AS via")
    )
    n_categories = sum(map(len, LABEL_CATEGORIES.values()))
    return top_k(
        best_labels.select("profile", "kategori", "via.*"),
        ["position", "kategori"],
        n_categories,
        ["profile"],
        "rank",
    )
