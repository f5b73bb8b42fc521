"""Point-in-time replay of the recommendations each past refresh would have published and each visitor saw."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from placelake.functions.clock import parse_submission_timestamp
from placelake.functions.lookups import all_archetypes, typed_literal
from placelake.lake.scratch import materialize
from placelake.operators.automata import run_automaton
from placelake.operators.joins import join_lookup
from placelake.operators.places import PLACE_KEY, score_places, top_places, valid_places
from placelake.operators.recommend import (
    RECOMMENDATION_COLUMNS,
    filter_allowed,
    union_candidates,
)
from placelake.operators.sequences import join_as_of
from placelake.operators.serving import distinct_requests
from placelake.operators.survey import extract_survey_answers
from placelake.operators.time_rules import (
    SLOT_KEY,
    assign_slots,
    match_time_rule,
    resolve_slot_rules,
)
from placelake.operators.weather import parse_weather, weather_advice
from placelake.session import single_row_df, run_concurrently
from placelake.vocabulary import (
    ARCHETYPES,
    AREA_KEY,
    DEFAULT_ARCHETYPE,
    DEFAULT_SEED,
    DOWNLOAD_KEY,
    RECOMMENDATIONS_PER_LIST,
    PICKS_PER_REQUEST,
)

# Every candidate row carries this key, so it avoids arrays: a slot encodes its categories and a bitmask the archetypes.
_SCENARIO_KEY = [*DOWNLOAD_KEY, *SLOT_KEY, "surveyed"]
# The columns that determine an archetype's candidates before time rules filter them.
_CANDIDATE_KEY = [*DOWNLOAD_KEY, "archetype", "is_surveyed"]


@dataclass(frozen=True)
class Refreshes:
    """Historical ``runs``, each keyed by scenario: its download, allowed categories and archetypes surveyed so far.

    Many runs share a scenario and differ only in tie-breaking. ``lists`` therefore stores the candidates that can be
    recommended (``contenders``) once per scenario and archetype, bounded by the download's 300 places.
    """

    runs: DataFrame
    lists: DataFrame

    @classmethod
    def reconstruct(
        cls,
        runs: DataFrame,
        elements: DataFrame,
        responses: DataFrame,
        rules: DataFrame,
        holidays: DataFrame,
    ) -> "Refreshes":
        """Rebuild each run from its area's latest download with a valid place and the answers dated at or before the run."""
        first_answers = extract_survey_answers(responses).groupBy(
            *AREA_KEY, "archetype"
        )
        first_answers = first_answers.agg(
            F.min(parse_submission_timestamp(col("timestamp"))).alias("since")
        )
        survey_agg = expr(
            "sort_array(collect_list(struct(archetype, since))) AS survey"
        )
        places, surveys = run_concurrently(
            runs.sparkSession,
            lambda: materialize(
                top_places(
                    score_places(valid_places(elements), DOWNLOAD_KEY), DOWNLOAD_KEY
                )
            ),
            lambda: materialize(first_answers.groupBy(*AREA_KEY).agg(survey_agg)),
        )
        downloads = places.filter("position = 1").selectExpr(
            *AREA_KEY, "fetched_at AS ts", "0L AS tie"
        )
        contexts = parse_weather(runs).select("context_id", *AREA_KEY, "ts", "main")
        enriched = join_lookup(
            join_as_of(contexts, downloads, AREA_KEY, "context_id", "tie"),
            surveys,
            AREA_KEY,
            "left",
        )
        answered = expr("filter(survey, answer -> answer.since <= ts).archetype")
        surveyed_mask = aggregate(
            answered, lit(0), lambda acc, archetype: acc + _archetype_bitmask(archetype)
        )
        with_slots = assign_slots(enriched, holidays).join(
            broadcast(_map_to_canonical_slots(rules)), SLOT_KEY
        )
        scenario_runs = materialize(
            with_slots.withColumns(
                {"fetched_at": col("state.ts"), "surveyed": zeroifnull(surveyed_mask)}
            ).select(*contexts.columns, "fetched_at", "first_alike.*", "surveyed")
        )
        scenarios = materialize(scenario_runs.select(_SCENARIO_KEY).distinct())
        is_surveyed = (
            col("surveyed").bitwiseAND(_archetype_bitmask(col("archetype"))) != 0
        )
        exploded = scenarios.withColumn(
            "archetype", explode(all_archetypes())
        ).withColumn("is_surveyed", is_surveyed)
        # Force a sort-merge join: both sides grow with the area count and are far larger in memory than on disk,
        # so neither is safe to broadcast.
        allowed = filter_allowed(
            match_time_rule(
                exploded.join(_build_candidates(places).hint("merge"), _CANDIDATE_KEY),
                rules,
            )
        )
        lists = _prune_candidates(
            allowed,
            [*_CANDIDATE_KEY, *SLOT_KEY, "surveyed", "metode"],
            flatten(collect_list("contenders")),
        )
        return cls(
            scenario_runs,
            lists.select(*_SCENARIO_KEY, "archetype", "metode", "contenders"),
        )

    def recommendations(self, seed: int = DEFAULT_SEED) -> DataFrame:
        """Return the recommendations for every run.

        Ties are broken by a hash of seed, run, archetype and place, using an array sort within each run's row.
        """
        tie_breaker = f"xxhash64({seed:d}L, context_id, archetype, place.position)"
        sorted_indices = f"sort_array(transform(contenders, (place, no) -> struct(-place.score, {tie_breaker}, no AS no))).no"
        top_candidates = f"transform(slice({sorted_indices}, 1, {RECOMMENDATIONS_PER_LIST}), no -> contenders[no])"
        exploded = join_lookup(
            self.runs, self.lists, _SCENARIO_KEY, bulky=True
        ).selectExpr(
            "context_id",
            *DOWNLOAD_KEY,
            "main",
            "archetype",
            "metode",
            f"posexplode({top_candidates}) AS (no, place)",
        )
        ranked = exploded.selectExpr("*", "place.*", "no + 1L AS rank_urutan")
        return weather_advice(ranked).select(
            "context_id", *DOWNLOAD_KEY, *RECOMMENDATION_COLUMNS
        )

    def dashboard_views(self, requests: DataFrame) -> DataFrame:
        """Return the list shown for each request, given the options from its area's latest refresh and its session state.

        A selection that is no longer available falls back to the first option, which is then kept in the session state.
        """
        list_lengths = expr(
            "map_from_entries(collect_list(struct(archetype, size(contenders)))) AS lengths"
        )
        run_options = join_lookup(
            self.runs,
            self.lists.groupBy(*_SCENARIO_KEY).agg(list_lengths),
            _SCENARIO_KEY,
            "left",
        )
        unique_requests = distinct_requests(
            requests, "session_id", *AREA_KEY, "ts", "archetype"
        )
        joined = join_as_of(
            unique_requests,
            run_options.select("context_id", *AREA_KEY, "ts", "lengths"),
            AREA_KEY,
            "request_id",
            "context_id",
        )
        options = coalesce(
            array_intersect(all_archetypes(), map_keys("state.lengths")),
            all_archetypes(),
        )
        session_key = expr(
            "struct(session_id, if(session_id IS NULL, request_id, NULL) AS alone)"
        )
        views = joined.withColumns({"options": options, "session": session_key})

        def next_state(previous: Column) -> Column:
            requested = coalesce("archetype", previous)
            displayed = when(array_contains("options", requested), requested).otherwise(
                get("options", 0)
            )
            return array_position(all_archetypes(), displayed) - 1

        transitions = transform(all_archetypes(), next_state)
        initial_state = ARCHETYPES.index(DEFAULT_ARCHETYPE)
        previous, displayed = (
            get(all_archetypes(), state) for state in ("state_before", "state_after")
        )
        return run_automaton(
            views, ["session"], ["ts", "request_id"], transitions, initial_state
        ).select(
            "request_id",
            "state.context_id",
            size("options").alias("n_options"),
            coalesce("archetype", previous).alias("wanted"),
            displayed.alias("archetype"),
            least(
                zeroifnull(try_element_at("state.lengths", displayed)),
                lit(PICKS_PER_REQUEST),
            ).alias("n_picks"),
        )


def _map_to_canonical_slots(rules: DataFrame) -> DataFrame:
    """Map each of the 168 slots to ``first_alike``, the lowest slot that allows the same categories."""
    categories_window = Window.partitionBy(sort_array("categories"))
    return resolve_slot_rules(rules).select(
        *SLOT_KEY, F.min(struct(*SLOT_KEY)).over(categories_window).alias("first_alike")
    )


def _archetype_bitmask(archetype: Column) -> Column:
    """Return the archetype's bit flag in the ``surveyed`` bitmask."""
    return typed_literal(
        {name: 1 << i for i, name in enumerate(ARCHETYPES)}, "map<string,int>"
    )[archetype]


def _build_candidates(places: DataFrame) -> DataFrame:
    """Build ``contenders`` per download, category and archetype, for both the surveyed and unsurveyed case.

    Pruning per category is safe: rules allow whole categories, so a place below the cutoff in its own category is
    below it in every scenario.
    """
    flagged_places = places.selectExpr(
        "*", "explode(array(true, false)) AS is_surveyed"
    )
    archetypes = single_row_df(places.sparkSession).select(
        explode(all_archetypes()).alias("archetype")
    )
    features = broadcast(archetypes.withColumn("is_surveyed", lit(True)))
    # Repartition once so the aggregation here, the scenario join and the list aggregation share a single shuffle.
    candidates = union_candidates(
        flagged_places, features, ["is_surveyed"]
    ).repartition(*_CANDIDATE_KEY)
    place = struct("position", *PLACE_KEY, "score")
    return _prune_candidates(
        candidates, [*_CANDIDATE_KEY, "metode", "kategori"], collect_list(place)
    )


def _prune_candidates(
    df: DataFrame, group_cols: list[str], places_agg: Column
) -> DataFrame:
    """Collect each group's places with ``places_agg`` and keep the top ``RECOMMENDATIONS_PER_LIST`` by score, plus ties."""
    min_score = f"nvl(get(everyone, {RECOMMENDATIONS_PER_LIST - 1}).score, 0)"
    grouped = df.groupBy(*group_cols).agg(sort_array(places_agg).alias("everyone"))
    return grouped.selectExpr(
        *group_cols,
        f"filter(everyone, place -> place.score >= {min_score}) AS contenders",
    )
