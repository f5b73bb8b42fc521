"""Survey reports. Every function takes wide-format responses, including duplicate submissions."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    nullif,
    posexplode,
    try_divide,
)

from placelake.functions.clock import submission_date
from placelake.functions.lookups import all_archetypes, lookup_values
from placelake.functions.text import fold
from placelake.lake.scratch import materialize
from placelake.operators.itemsets import find_frequent_itemsets
from placelake.operators.ranking import top_k
from placelake.operators.survey import (
    has_answer,
    normalize_nulls,
    count_archetypes,
    drop_unanswered,
    submission_dedup_key,
    extract_survey_answers,
    parse_traits,
    unpivot_survey,
)
from placelake.operators.time_rules import expand_labels, split_labels
from placelake.session import single_row_df
from placelake.vocabulary import AFFINITIES, ARCHETYPES, UNKNOWN


def duplicate_submission_report(responses: DataFrame) -> DataFrame:
    """Count answers per area and archetype, before and after deduplicating submissions."""
    submissions = (
        normalize_nulls(responses)
        .groupBy(*submission_dedup_key())
        .agg(count("*").alias("times"))
    )
    return (
        drop_unanswered(unpivot_survey(submissions))
        .groupBy("area_id", "archetype")
        .agg(
            expr("sum(times) AS jumlah"),
            expr("count(*) AS jumlah_distinct"),
            expr("sum(times - 1) AS n_repeats"),
        )
    )


def daily_trend(responses: DataFrame) -> DataFrame:
    """Count answers per archetype and submission date, with a running total that excludes unparseable dates."""
    answers = extract_survey_answers(
        responses.withColumn("day", submission_date(col("timestamp")))
    )
    running_total = F.sum(expr("if(day IS NULL, NULL, jumlah)")).over(
        Window.partitionBy("archetype").orderBy("day")
    )
    return (
        count_archetypes(answers, ["day"])
        .withColumn("running_jumlah", running_total)
        .selectExpr(
            "archetype",
            f"coalesce(string(day), '{UNKNOWN}') AS day",
            "jumlah",
            "running_jumlah",
        )
    )


def gender_profile(responses: DataFrame) -> DataFrame:
    """Count answers per archetype and self-reported gender. Gender values are only trimmed and lowercased."""
    raw_counts = (
        extract_survey_answers(responses)
        .groupBy("archetype", "gender")
        .agg(count("*").alias("n"), count("habitat").alias("n_with_habitat"))
    )
    gender = coalesce(nullif(fold("gender"), lit("")), lit(UNKNOWN))
    profile = raw_counts.groupBy("archetype", gender.alias("gender")).agg(
        F.sum("n").alias("jumlah"), F.sum("n_with_habitat").alias("n_with_habitat")
    )
    return profile.join(
        broadcast(_count_answers_by_archetype(responses)), "archetype"
    ).selectExpr(*profile.columns, "jumlah / total AS share")


def top_traits(responses: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` traits per archetype, ranked by the number of answers that mention them."""
    mentions = extract_survey_answers(responses).select(
        "archetype", explode(parse_traits("ciri_fisik")).alias("trait")
    )
    counts = mentions.groupBy("archetype", "trait").agg(count("*").alias("n_answers"))
    ranked = top_k(counts, [desc("n_answers"), "trait"], k, ["archetype"], "rank")
    return ranked.join(
        broadcast(_count_answers_by_archetype(responses)), "archetype"
    ).selectExpr(
        "archetype", "rank", "trait", "n_answers", "n_answers / total AS share"
    )


def trait_itemsets(
    responses: DataFrame, min_percent: int = 1, max_traits: int = 4
) -> DataFrame:
    """Find the sets of traits that co-occur in at least two, and at least ``min_percent``, of an archetype's answers."""
    totals = broadcast(materialize(_count_answers_by_archetype(responses)))
    min_support_count = expr(
        f"greatest(2, (total * {min_percent:d} + 99) div 100) AS needed"
    )
    answers = extract_survey_answers(responses).join(totals, "archetype")
    baskets = answers.select(
        "archetype", parse_traits("ciri_fisik").alias("items"), min_support_count
    )
    itemsets = find_frequent_itemsets(baskets, "archetype", max_traits).filter(
        "size(items) > 1"
    )
    return itemsets.join(totals, "archetype").selectExpr(
        "archetype",
        "array_join(items, ',') AS traits",
        "size(items) AS n_traits",
        "n AS n_answers",
        "n / total AS support",
    )


def habitat_affinity(responses: DataFrame) -> DataFrame:
    """Compare the place categories that respondents report for each archetype with the built-in affinities."""
    mentions = extract_survey_answers(responses).select(
        "archetype", posexplode(expand_labels(split_labels("habitat")))
    )
    archetypes = single_row_df(responses.sparkSession).select(
        explode(all_archetypes()).alias("archetype")
    )
    built_in = archetypes.select(
        "archetype", explode(lookup_values(AFFINITIES, "archetype"))
    )
    # The label dictionary bounds the number of pairs. Each answer with any category has exactly one row at position 0.
    combined = mentions.unionByName(built_in, allowMissingColumns=True)
    pairs = combined.groupBy("archetype", col("col").alias("kategori")).agg(
        expr("count(pos) AS n_answers"),
        expr("count_if(pos = 0) AS n_first"),
        expr("any(pos IS NULL) AS is_builtin"),
    )
    share = try_divide(
        "n_answers", F.sum("n_first").over(Window.partitionBy("archetype"))
    )
    return pairs.select(
        "archetype", "kategori", "n_answers", share.alias("share"), "is_builtin"
    )


def archetype_cooccurrence(responses: DataFrame) -> DataFrame:
    """Count how often each pair of archetypes is answered by the same respondent, in one pass with a counter per pair."""
    pairs = list(combinations(sorted(ARCHETYPES), 2))
    counts = responses.select(
        *(has_answer(name).alias(name) for name in ARCHETYPES)
    ).selectExpr(
        "count(*) AS n",
        *(f"count_if(`{name}`) AS `n {name}`" for name in ARCHETYPES),
        *(f"count_if(`{a}` AND `{b}`) AS `n {a} {b}`" for a, b in pairs),
    )
    stack_args = ", ".join(
        f"'{a}', '{b}', `n {a}`, `n {b}`, `n {a} {b}`" for a, b in pairs
    )
    return (
        counts.selectExpr(
            "n",
            f"stack({len(pairs)}, {stack_args}) AS (archetype_a, archetype_b, n_a, n_b, n_both)",
        )
        .filter("n_both > 0")
        .selectExpr(
            "* EXCEPT (n)",
            "n_both / (n_a + n_b - n_both) AS jaccard",
            "double(n_both) * n / (double(n_a) * n_b) AS lift",
        )
    )


def _count_answers_by_archetype(responses: DataFrame) -> DataFrame:
    """Return the ``total`` answer count per archetype (at most eight rows)."""
    return count_archetypes(extract_survey_answers(responses)).withColumnRenamed(
        "jumlah", "total"
    )
