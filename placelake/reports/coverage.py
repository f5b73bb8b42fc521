"""Reports on gaps in recommendation coverage and their causes.

Inputs are per area: ``places`` holds the ranked top places, ``scored_places`` all scored places, and
``features`` the survey answer counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from placelake.functions.lookups import (
    admirers,
    all_archetypes,
    typed_literal,
    lookup_values,
)
from placelake.lake.scratch import materialize
from placelake.operators.places import PLACE_KEY, place_sort_keys, top_places
from placelake.operators.ranking import top_k
from placelake.operators.recommend import union_candidates
from placelake.operators.sequences import add_lag_columns
from placelake.operators.serving import distinct_requests, wanted
from placelake.operators.time_rules import (
    SLOT_KEY,
    assign_slots,
    match_time_rule,
    resolve_slot_rules,
)
from placelake.vocabulary import (
    AFFINITIES,
    AREA_KEY,
    METHOD_FALLBACK,
    LABEL_CATEGORIES,
    RECOMMENDATIONS_PER_LIST,
    METHOD_PERSONALIZED,
    NUM_TOP_PLACES,
)


def summarize_affinity_slots(rules: DataFrame) -> DataFrame:
    """Group the weekly ``slots`` by archetype, allowed affinity categories (``open``) and ``has_rule``.

    The result has at most 8 x 168 rows, and usually a few dozen.
    """
    slots = resolve_slot_rules(rules).withColumn("archetype", explode(all_archetypes()))
    allowed_affinities = array_intersect(
        lookup_values(AFFINITIES, "archetype"), "categories"
    )
    grouped = slots.groupBy(
        "archetype",
        allowed_affinities.alias("open"),
        isnotnull("rule_id").alias("has_rule"),
    )
    return grouped.agg(collect_list(struct(*SLOT_KEY)).alias("slots"))


def summarize_area_candidates(places: DataFrame, features: DataFrame) -> DataFrame:
    """Summarize candidates per area, archetype and ``metode``, with each category's ``best`` candidate and count."""
    group_keys = [*AREA_KEY, "archetype", "metode"]
    category_stats = (
        union_candidates(materialize(places), features, AREA_KEY)
        .groupBy(*group_keys, "kategori")
        .agg(
            F.min(struct("position", *PLACE_KEY, "score")).alias("best"),
            count("*").alias("n"),
        )
    )
    return category_stats.groupBy(*group_keys).agg(
        sort_array(collect_list(struct("best", "n"))).alias("offers")
    )


def weekly_schedule(
    places: DataFrame, features: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the top place per area, archetype and weekly slot. Slots are only exploded at the end."""
    allowed_offers_sql = f"filter(offers, offer -> metode = '{METHOD_FALLBACK}' OR array_contains(open, offer.best.kategori))"
    n_recommended_sql = f"int(least(aggregate(offers, 0L, (total, offer) -> total + offer.n), {RECOMMENDATIONS_PER_LIST}))"
    return (
        summarize_area_candidates(places, features)
        .join(broadcast(summarize_affinity_slots(rules)), "archetype")
        .withColumn("offers", expr(allowed_offers_sql))
        .filter("size(offers) > 0")
        .selectExpr(
            *AREA_KEY,
            "slots",
            "archetype",
            "offers[0].best AS best",
            "metode",
            f"{n_recommended_sql} AS n_recommended",
        )
        .selectExpr(
            *AREA_KEY, "inline(slots)", "archetype", "best.*", "metode", "n_recommended"
        )
        .drop("position")
    )


def unmet_demand(
    requests: DataFrame,
    places: DataFrame,
    features: DataFrame,
    rules: DataFrame,
    holidays: DataFrame,
) -> DataFrame:
    """Count personalized, fallback and unmet requests per area and requested archetype."""
    requests_with_slots = assign_slots(
        distinct_requests(requests, *AREA_KEY, "ts", "archetype"), holidays
    )
    demand = requests_with_slots.groupBy(
        *AREA_KEY, wanted().alias("wanted"), *SLOT_KEY
    ).agg(count("*").alias("n"))
    candidates = summarize_area_candidates(places, features).selectExpr(
        *AREA_KEY, "archetype AS wanted", "metode", "offers.best.kategori AS offered"
    )
    is_personalized_sql = (
        f"metode = '{METHOD_PERSONALIZED}' AND arrays_overlap(offered, categories)"
    )
    return (
        match_time_rule(demand.join(candidates, [*AREA_KEY, "wanted"], "left"), rules)
        .groupBy(*AREA_KEY, "wanted")
        .agg(
            expr("sum(n) AS n_requests"),
            expr(f"sum(if({is_personalized_sql}, n, 0)) AS n_personalized"),
            expr(f"sum(if(metode = '{METHOD_FALLBACK}', n, 0)) AS n_fallback"),
        )
        .selectExpr(
            "*",
            "n_requests - n_personalized - n_fallback AS n_unmet",
            "n_unmet / n_requests AS unmet_share",
        )
    )


def coverage_gaps(
    scored_places: DataFrame, features: DataFrame, rules: DataFrame
) -> DataFrame:
    """Split the week's 168 hours into served hours and the four causes of an empty list, per area and archetype."""
    area_categories = _get_affinity_categories(scored_places).withColumn(
        "archetype", explode(all_archetypes())
    )
    key_cols = [*AREA_KEY, "archetype"]
    with_survey_flag = area_categories.join(
        features.select(*key_cols, "jumlah"), key_cols, "left"
    ).selectExpr("*", "jumlah IS NOT NULL AS is_surveyed")
    cause_conditions = {
        "served": "NOT is_surveyed OR arrays_overlap(open, in_top)",
        "no_rule": "NOT has_rule",
        "not_allowed": "size(open) = 0",
        "cut": "arrays_overlap(open, anywhere)",
        "no_place": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{cause}'"
        for cause, condition in cause_conditions.items()
    )
    hour_counts = summarize_affinity_slots(rules).selectExpr(
        "* EXCEPT (slots)", "size(slots) AS hours"
    )
    return (
        with_survey_flag.join(broadcast(hour_counts), "archetype")
        .selectExpr("*", f"CASE {when_clauses} END AS cause")
        .groupBy(*key_cols, "is_surveyed")
        .agg(
            *(
                expr(f"int(sum(if(cause = '{cause}', hours, 0))) AS hours_{cause}")
                for cause in cause_conditions
            )
        )
    )


def _get_affinity_categories(scored_places: DataFrame) -> DataFrame:
    """Return each area's affinity categories across all its places (``anywhere``) and its top places (``in_top``).

    Taking the top K per affinity category, with all other categories as one group, retains both the area's overall
    top places and at least one place per affinity category. This bounds the rows per area in a single pass.
    """
    with_affinity = scored_places.withColumn(
        "liked", when(size(admirers("kategori")) > 0, col("kategori"))
    )
    top_per_category = top_k(
        with_affinity, place_sort_keys(), NUM_TOP_PLACES, [*AREA_KEY, "liked"]
    )
    ranked = top_per_category.withColumn(
        "position",
        row_number().over(Window.partitionBy(*AREA_KEY).orderBy(*place_sort_keys())),
    )
    return ranked.groupBy(*AREA_KEY).agg(
        expr("collect_set(liked) AS anywhere"),
        expr(
            f"collect_set(liked) FILTER (WHERE position <= {NUM_TOP_PLACES}) AS in_top"
        ),
    )


def uncut_recommendations(scored_places: DataFrame) -> DataFrame:
    """Return the top ten matches per area and archetype, ignoring the top-K cutoff; ``is_hidden`` flags those it drops."""
    ranked = add_lag_columns(
        scored_places, AREA_KEY, place_sort_keys(), number="area_position"
    )
    candidates = ranked.withColumn("archetype", explode(admirers("kategori")))
    return top_k(
        candidates,
        ["area_position"],
        RECOMMENDATIONS_PER_LIST,
        [*AREA_KEY, "archetype"],
    ).selectExpr(
        *AREA_KEY,
        "archetype",
        "bigint(position) AS rank_urutan",
        *PLACE_KEY,
        "score",
        "area_position",
        f"area_position > {NUM_TOP_PLACES} AS is_hidden",
    )


def category_reach(scored_places: DataFrame, rules: DataFrame) -> DataFrame:
    """Report whether each category passes the top-K cutoff, affinity and time rule filters, across all areas."""
    totals = scored_places.groupBy("kategori").agg(
        count("*").alias("n_places"), F.sum("score").alias("total_score")
    )
    top_place_counts = (
        top_places(scored_places)
        .groupBy("kategori")
        .agg(expr("int(count(*)) AS n_in_top"))
    )
    allowed_categories = resolve_slot_rules(rules).selectExpr(
        "explode(categories) AS kategori"
    )
    allowed_hours = allowed_categories.groupBy("kategori").agg(
        expr("int(count(*)) AS hours_allowed")
    )
    labelled_categories = typed_literal(
        sorted(
            {
                category
                for categories in LABEL_CATEGORIES.values()
                for category in categories
            }
        ),
        "array<string>",
    )
    return (
        totals.join(broadcast(top_place_counts), "kategori", "left")
        .withColumns(
            {
                "n_archetypes": size(admirers("kategori")),
                "has_label": array_contains(labelled_categories, col("kategori")),
            }
        )
        .join(broadcast(allowed_hours), "kategori", "left")
        .fillna(0, ["n_in_top", "hours_allowed"])
        .selectExpr(
            "*", "least(n_in_top, n_archetypes, hours_allowed) > 0 AS is_reachable"
        )
    )


def rule_coverage(rules: DataFrame, runs: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the rule coverage ``verdict`` (gap, empty, overlap or ok) and run count for each of the 168 slots."""
    run_counts = (
        assign_slots(runs, holidays).groupBy(*SLOT_KEY).agg(count("*").alias("n_runs"))
    )
    verdict_sql = (
        "CASE WHEN n_matching = 0 THEN 'gap' WHEN n_categories = 0 THEN 'empty' "
        "WHEN n_matching > 1 THEN 'overlap' ELSE 'ok' END AS verdict"
    )
    return (
        resolve_slot_rules(rules)
        .join(broadcast(run_counts), SLOT_KEY, "left")
        .selectExpr(
            *SLOT_KEY,
            "n_matching",
            "rule_id",
            "size(categories) AS n_categories",
            verdict_sql,
            "coalesce(n_runs, 0) AS n_runs",
        )
    )
