"""Tests for replaying historical refreshes and dashboard views, per-area serving, and custom deployment settings."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from placelake.jobs.dashboard import serve_area_requests
from placelake.jobs.gold import build_context
from placelake.lake import catalog
from placelake.operators import joins
from placelake.operators.automata import run_automaton
from placelake.operators.places import PLACE_KEY, score_places, top_places, valid_places
from placelake.operators.recommend import recommend_now
from placelake.plans.recommendations.queries import refresh_replay
from placelake.plans.serving.queries import serve_area_picks
from placelake.reports import replay
from placelake.reports.replay import Refreshes
from placelake.settings import DEFAULT_SETTINGS, Settings
from placelake.vocabulary import (
    ARCHETYPES,
    METHOD_FALLBACK,
    METHOD_PERSONALIZED,
    RAIN_BORDER_COLOR,
)
from tests.helpers import (
    at,
    run_reference_sql,
    element,
    make_df,
    make_request,
    collect_sorted,
    run,
    settings,
    table,
)

MONDAY_GYM_RULE = (1, "Senin", 0, 24, None, None, None, "Gym")


def reconstruct_refreshes(
    spark, runs, elements, responses=(), rules=(MONDAY_GYM_RULE,)
):
    tables = {
        "run_contexts": runs,
        "map_elements": elements,
        "survey_responses": responses,
    }
    tables |= {"time_rules": rules, "holidays": []}
    return Refreshes.reconstruct(
        *(table(spark, name, rows) for name, rows in tables.items())
    )


def answer(prefix, timestamp):
    return {
        "response_id": 1,
        "area_id": 1,
        "timestamp": timestamp,
        f"{prefix}_fisik_cowo": "kuat",
    }


@pytest.fixture
def large_lookups(monkeypatch):
    """Treat every lookup as too large to broadcast and return a list that records those materialized."""
    materialized_dfs = []
    original_store_in = joins.store_in
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        joins,
        "store_in",
        lambda folder, df: materialized_dfs.append(df) or original_store_in(folder, df),
    )
    return materialized_dfs


def get_per_area_broadcast_schemas(*dfs):
    """Return the schemas of planned broadcasts that contain ``area_id`` and therefore grow with the input."""
    nodes = [df._jdf.queryExecution().executedPlan() for df in dfs]
    schemas = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "BroadcastExchange":
            schemas.append(node.schema().catalogString())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return [schema for schema in schemas if "area_id" in schema]


def test_run_automaton_matches_sequential_loop_on_skewed_key(spark):
    df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 99) AS key", "int(pmod(hash(id), 5)) AS add"
    )
    states, expected = {}, []
    for row_id, key, increment in collect_sorted(df):
        expected.append(
            (row_id, states.get(key, 3), (2 * states.get(key, 3) + increment) % 5)
        )
        states[key] = expected[-1][2]
    transition = expr("transform(sequence(0, 4), state -> (2 * state + add) % 5)")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert (
            collect_sorted(
                run_automaton(df, ["key"], ["id"], transition, 3),
                "id",
                "state_before",
                "state_after",
            )
            == expected
        )


def test_replay_uses_point_in_time_data_and_session_keeps_fallback_archetype(spark):
    elements = [
        element("Bank", "bank"),
        element(None, fetched_at=at(20)),
        element("Gym", "gym", fetched_at=at(60)),
    ]
    responses = [
        answer("sporty", "1/8/2024 8:30:00"),
        answer("techie", "soon"),
        answer("relig", None),
    ]
    refreshes = reconstruct_refreshes(
        spark,
        [run(n, at(minute)) for n, minute in enumerate((-1, 0, 30, 60))],
        elements,
        responses,
    )
    recommendations = refreshes.recommendations().filter("archetype = 'Sporty'")
    assert collect_sorted(
        recommendations, "context_id", "fetched_at", "nama_tempat", "metode"
    ) == [(1, at(), "Bank", METHOD_FALLBACK), (3, at(60), "Gym", METHOD_PERSONALIZED)]
    requests = [
        make_request(n, at(minute)) for n, minute in enumerate((-2, -1, 0, 30, 60))
    ] + [make_request(5, at(61), "Sporty")]
    assert collect_sorted(
        refreshes.dashboard_views(table(spark, "pick_requests", requests * 2))
    ) == [
        (0, None, 8, "Sporty", "Sporty", 0),
        (1, 0, 8, "Sporty", "Sporty", 0),
        (2, 1, 8, "Sporty", "Sporty", 1),
        (3, 2, 7, "Sporty", "Active", 1),
        (4, 3, 8, "Active", "Active", 1),
        (5, 3, 8, "Sporty", "Sporty", 1),
    ]


def test_dashboard_views_do_not_broadcast_per_area_data(spark, large_lookups):
    runs = [run(n, at(), area_id=n) for n in (1, 2)]
    elements = [element("Bank", "bank", area_id=n) for n in (1, 2)]
    refreshes = reconstruct_refreshes(
        spark, runs, elements, [answer("sporty", "1/8/2024 7:00:00")]
    )
    requests = [make_request(n, at(), session_id=n, area_id=n) for n in (1, 2)]
    views = refreshes.dashboard_views(table(spark, "pick_requests", requests))
    assert collect_sorted(views) == [
        (1, 1, 7, "Sporty", "Active", 1),
        (2, 2, 8, "Sporty", "Sporty", 1),
    ]
    assert large_lookups and get_per_area_broadcast_schemas(views, *large_lookups) == []


def test_hours_with_same_allowed_categories_share_candidate_lists_without_broadcast(
    spark, large_lookups
):
    hourly_rules = [
        (1, 8, "Gym, Taman Kota"),
        (1, 9, "Taman Kota"),
        (2, 10, "Taman Kota, Gym"),
    ]
    rules = [
        (rule_id, "Senin", hour, hour + 1, None, None, None, labels)
        for rule_id, hour, labels in hourly_rules
    ]
    runs = [run(n, at(60 * n)) for n in range(4)]
    elements = [element("Gym", "gym")] * 2 + [element("Taman", "park")]
    refreshes = reconstruct_refreshes(
        spark, runs, elements, [answer("sporty", "1/8/2024 7:00:00")], rules
    )
    recommendations = refreshes.recommendations().filter("archetype = 'Sporty'")
    assert collect_sorted(
        recommendations, "context_id", "rank_urutan", "nama_tempat"
    ) == [
        (0, 1, "Gym"),
        (0, 2, "Taman"),
        (1, 1, "Taman"),
        (2, 1, "Gym"),
        (2, 2, "Taman"),
    ]
    assert (
        large_lookups
        and get_per_area_broadcast_schemas(recommendations, *large_lookups) == []
    )
    assert refreshes.lists.filter("archetype = 'Sporty'").count() == 2


def test_candidate_lists_are_not_materialized_or_broadcast_even_when_small(spark):
    refreshes = reconstruct_refreshes(spark, [run(1, at())], [element("Bank", "bank")])
    recommendations = refreshes.recommendations()
    assert collect_sorted(recommendations, "archetype", "nama_tempat") == [
        (archetype, "Bank") for archetype in sorted(ARCHETYPES)
    ]
    assert get_per_area_broadcast_schemas(recommendations) == []
    assert not any(
        "contenders" in spark.read.parquet(path).columns
        for path in recommendations.inputFiles()
    )


def test_replay_joins_at_category_grain_and_keeps_all_tied_candidates(
    spark, monkeypatch
):
    filter_inputs = []
    original_filter_allowed = replay.filter_allowed
    monkeypatch.setattr(
        replay,
        "filter_allowed",
        lambda df: filter_inputs.append(df) or original_filter_allowed(df),
    )
    hourly_rules = [(8, "Gym"), (9, "Taman Kota"), (10, "Gym, Taman Kota")]
    rules = [
        (hour, "Senin", hour, hour + 1, None, None, None, labels)
        for hour, labels in hourly_rules
    ]
    scores_by_category = {"gym": [4] * 6 + [2] * 6 + [1] * 5, "park": [3] * 5 + [1] * 9}
    elements = [
        element(f"{category} {i}", category)
        for category, place_scores in scores_by_category.items()
        for i, score in enumerate(place_scores)
        for _ in range(score)
    ]
    runs = [run(n, at(60 * n)) for n in range(3)]
    refreshes = reconstruct_refreshes(
        spark, runs, elements, [answer("sporty", "1/8/2024 7:00:00")], rules
    )
    candidate_scores = (
        refreshes.lists.filter("archetype = 'Sporty'")
        .select("local_hour", "contenders.score")
        .collect()
    )
    assert dict(candidate_scores) == {
        8: [4] * 6 + [2] * 6,
        9: [3] * 5 + [1] * 9,
        10: [4] * 6 + [3] * 5,
    }
    assert [df.filter("archetype = 'Sporty'").count() for df in filter_inputs] == [
        len(hourly_rules) * len(scores_by_category)
    ]


def test_tie_breaking_is_uniform_beyond_top_ten_and_deterministic_per_seed(spark):
    runs = [run(n, at()) for n in range(300)]
    elements = [element(f"Kopi {n}") for n in range(15)]
    recommendations = (
        reconstruct_refreshes(spark, runs, elements).recommendations(seed=5).toArrow()
    )
    top_rank_counts = Counter(
        name
        for rank, name in collect_sorted(recommendations, "rank_urutan", "nama_tempat")
        if rank == 1
    )
    assert len(top_rank_counts) == 15 and all(
        110 < n < 210 for n in top_rank_counts.values()
    )
    single_run_df = reconstruct_refreshes(spark, runs[7:8], elements).recommendations(
        seed=5
    )
    assert collect_sorted(single_run_df) == [
        row for row in collect_sorted(recommendations) if row[0] == 7
    ]


def test_refresh_replay_matches_reference_sql_scores_and_candidates(spark, any_dir):
    actual = refresh_replay(spark, any_dir).toArrow()
    candidates = run_reference_sql(any_dir, "replayed_candidates")
    rank_cols = (
        "rank_urutan",
        "context_id",
        "archetype",
        "fetched_at",
        "score",
        "metode",
    )
    assert collect_sorted(actual, *rank_cols) == [
        row for row in collect_sorted(candidates, *rank_cols) if row[0] <= 10
    ]
    picks = set(collect_sorted(actual, "context_id", "archetype", *PLACE_KEY, "score"))
    assert len(picks) == len(actual) and picks <= set(
        collect_sorted(candidates, "context_id", "archetype", *PLACE_KEY, "score")
    )


def test_requests_are_served_only_their_area_recommendations_and_weather(spark, lake):
    requests = [make_request(area, at(), "Sporty", area_id=area) for area in (1, 2, 3)]
    assert (
        serve_area_requests(table(spark, "pick_requests", requests), lake).count() == 0
    )
    recommendations = [
        (1, "Sporty", "Gym"),
        (1, "Active", "Taman"),
        (2, "Techie", "Toko"),
        (2, "Creative", "Galeri"),
    ]
    rows = [
        dict(zip(("area_id", "archetype", "nama_tempat"), row), rank_urutan=1)
        for row in recommendations
    ]
    lake.write(
        catalog.AREA_RECOMMENDATIONS,
        make_df(spark, catalog.AREA_RECOMMENDATIONS.schema, rows),
    )
    reading = 1, 7, at(), "Rain", 24.0, "hujan", False
    lake.write(
        catalog.AREA_WEATHER, make_df(spark, catalog.AREA_WEATHER.schema, [reading])
    )
    served = serve_area_requests(table(spark, "pick_requests", requests * 2), lake)
    assert collect_sorted(served, "request_id", "nama_tempat", "title") == [
        (1, "Gym", "Hujan"),
        (2, "Galeri", "Offline"),
    ]


def test_serve_area_picks_samples_from_each_area_recommendations(spark, data_dir):
    pick_cols = "area_id", "archetype", "context_id", *PLACE_KEY, "warna_border"
    published = collect_sorted(
        run_reference_sql(data_dir, "area_recommendations"), *pick_cols
    )
    recommendation_counts = Counter(row[:2] for row in published)
    expected = []
    requests_df = spark.read.parquet(f"{data_dir}/pick_requests.parquet")
    for request_id, area, requested_archetype in set(
        collect_sorted(requests_df, "request_id", "area_id", "archetype")
    ):
        available_archetypes = (
            name
            for name in (
                "Sporty" if requested_archetype is None else requested_archetype,
                *ARCHETYPES,
            )
            if recommendation_counts[area, name]
        )
        served_archetype = next(available_archetypes, None)
        expected += [
            (request_id, n + 1, area, served_archetype)
            for n in range(min(5, recommendation_counts[area, served_archetype]))
        ]
    served = serve_area_picks(spark, data_dir).toArrow()
    assert collect_sorted(
        served, "request_id", "position", "area_id", "archetype"
    ) == sorted(expected)
    assert set(collect_sorted(served, *pick_cols)) <= set(published)
    assert len(set(collect_sorted(served, "request_id", *pick_cols))) == len(served)


def test_custom_settings_fully_override_defaults_and_respect_daylight_saving(spark):
    custom_settings = Settings.from_tables(
        "Australia/Adelaide",
        make_df(
            spark,
            "label string, kategori string",
            [(" GYM", "bank"), ("gym", "bank"), (None, "gym")],
        ),
        make_df(
            spark,
            "archetype string, kategori string",
            [("Techie", "bank"), ("Techie", "bank"), ("Sporty", "gym")],
        ),
        make_df(spark, "kategori string", []),
    )
    elements = table(
        spark, "map_elements", [element("Bank", "bank"), element("Gym", "gym")]
    )
    places = top_places(score_places(valid_places(elements)))
    features = make_df(spark, "archetype string", zip(ARCHETYPES))
    rules = table(spark, "time_rules", [(1, "Senin", 10, 11, None, None, None, "Gym")])

    def get_recommendations(timestamp, active_settings):
        context = build_context(spark, timestamp, "Rain")
        df = recommend_now(
            context,
            places,
            features,
            rules,
            table(spark, "holidays", []),
            None,
            active_settings,
        )
        return collect_sorted(df, "archetype", "nama_tempat", "warna_border")

    assert get_recommendations(at(), custom_settings) == [
        ("Techie", "Bank", RAIN_BORDER_COLOR)
    ]
    assert (
        get_recommendations(datetime(2024, 7, 8), custom_settings)
        == get_recommendations(at(), DEFAULT_SETTINGS)
        == []
    )
    assert Settings.from_tables() == DEFAULT_SETTINGS
