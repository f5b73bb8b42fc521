"""Predict a place's category from its name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from placelake.lake.scratch import materialize
from placelake.learning.evaluation import EvaluationResult, mark_holdout, report
from placelake.operators.joins import MaterializedLookup, join_lookup
from placelake.operators.places import PLACE_KEY
from placelake.vocabulary import DEFAULT_SEED, UNCLASSIFIED

# Pseudo-count added to the denominator of each word's reliability score to down-weight rare words.
SMOOTHING = 5


def learn_place_category(
    places_df: DataFrame, seed: int = DEFAULT_SEED
) -> EvaluationResult:
    """Predict a category for each distinct place, including those categorised as ``other``.

    The model is a decision list (Yarowsky, 1994): each word maps to its most frequent category, and a name is
    assigned the category of its most reliable word. Words and categories both have unbounded cardinality, so the
    model is a table with one row per word rather than an in-memory word-by-category matrix.
    """
    places_df = materialize(
        places_df.selectExpr(*PLACE_KEY, f"kategori != '{UNCLASSIFIED}' AS is_labelled")
    )
    names_df = places_df.groupBy("nama_tempat").agg(
        F.max("is_labelled").alias("is_labelled")
    )
    places_df = places_df.withColumn(
        "is_held_out",
        mark_holdout(names_df, "nama_tempat", seed, eligible="is_labelled"),
    )
    train_df = places_df.filter("is_labelled AND NOT is_held_out")

    word_col = explode(
        array_distinct(
            regexp_extract_all(lower("nama_tempat"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        )
    )
    word_counts_df = (
        train_df.select("kategori", word_col.alias("word"))
        .groupBy("word", "kategori")
        .agg(count("*").alias("n"))
    )
    rule_expr = f"struct(max(n) / (sum(n) + {SMOOTHING}) AS reliability, max(struct(n, kategori)).kategori AS kategori) AS rule"
    rules_df = word_counts_df.groupBy("word").agg(expr(rule_expr))
    matched_rules_df = join_lookup(
        names_df.select("nama_tempat", word_col.alias("word")), rules_df, ["word"]
    )
    category_lookup = MaterializedLookup(
        matched_rules_df.groupBy("nama_tempat").agg(
            expr("max(rule).kategori AS decided")
        )
    )

    most_common_category = (
        train_df.groupBy("kategori")
        .count()
        .agg(expr("max(struct(count, kategori)).kategori"))
        .first()[0]
    )
    predictions_df = category_lookup.join(places_df, ["nama_tempat"], "left").select(
        *PLACE_KEY,
        "is_labelled",
        "is_held_out",
        coalesce("decided", lit(most_common_category)).alias("predicted_kategori"),
    )
    accuracy_expr = "avg(int(predicted_kategori = kategori))"
    return report(
        "place category",
        predictions_df,
        predictions_df.filter("is_held_out"),
        accuracy=accuracy_expr,
    )
