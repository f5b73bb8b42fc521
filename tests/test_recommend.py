"""Unit tests for place validation, time rules and recommendation ranking."""

from datetime import date

import pytest

from placelake.jobs.backfill import backfill_recommendations
from placelake.lake import catalog
from placelake.operators import time_rules
from placelake.operators.places import top_places, valid_places
from placelake.operators.recommend import build_timetable
from placelake.operators.survey import extract_survey_answers
from placelake.operators.weather import parse_weather, weather_advice
from placelake.plans.recommendations.queries import gold_recommendations
from placelake.vocabulary import (
    ARCHETYPES,
    DEFAULT_READING,
    FAIR_WEATHER_BORDER_COLOR,
    INDOOR_CATEGORIES,
    RAIN_BORDER_COLOR,
)
from tests.helpers import (
    at,
    run_reference_sql,
    element,
    make_df,
    collect_sorted,
    run,
    table,
)

SCORED_SCHEMA = (
    "kategori string, nama_tempat string, lat double, lon double, score bigint"
)


def rule(rule_id, day_category, start_hour, end_hour, labels):
    return {
        "rule_id": rule_id,
        "day_category": day_category,
        "start_hour": start_hour,
        "end_hour": end_hour,
        "rekomendasi_prioritas": labels,
    }


def build_weekly_timetable(
    spark, scored_places, labels, surveyed=ARCHETYPES, **options
):
    places = top_places(make_df(spark, SCORED_SCHEMA, scored_places).repartition(3))
    features = make_df(spark, "archetype string", [(name,) for name in surveyed])
    return build_timetable(
        places,
        features,
        table(spark, "time_rules", [rule(1, "Senin", 8, 9, labels)]),
        **options,
    )


def test_valid_places_requires_name_and_usable_coordinates(spark):
    center = {"lat": 1.0, "lon": 2.0}
    elements = [
        element("zero latitude", lat=0.0, center=center),
        element("not finite", lat=float("nan"), lon=float("-inf"), center=center),
        element(" ", amenity=None),
        element(
            None,
            tags={
                "name": "shop first",
                "amenity": "",
                "shop": "clothes",
                "building": "yes",
            },
        ),
        element("nowhere", lat=-0.0),
        element("zero centre", lon=None, center={"lat": 1.0, "lon": 0.0}),
        element(""),
        element(None, tags={"Name": "wrong case"}),
        element(None, tags=None),
    ]
    assert collect_sorted(
        valid_places(table(spark, "map_elements", elements)),
        "nama_tempat",
        "kategori",
        "lat",
        "lon",
    ) == [
        (" ", "other", -3.3, 114.6),
        ("not finite", "cafe", 1.0, 2.0),
        ("shop first", "clothes", -3.3, 114.6),
        ("zero latitude", "cafe", 1.0, 114.6),
    ]


def test_survey_skips_archetype_without_columns_but_raises_on_incomplete_column_pair(
    spark,
):
    survey_df = make_df(
        spark,
        "gender string, active_fisik_cowo string, active_lokasi string",
        [("NA", "tinggi", "")],
    )
    assert collect_sorted(extract_survey_answers(survey_df)) == [
        (None, "Active", "tinggi", None),
        (None, "Healing", "tinggi", None),
    ]
    with pytest.raises(Exception, match="active_lokasi"):
        extract_survey_answers(survey_df.drop("active_lokasi"))


def test_parse_weather_falls_back_to_default_reading_for_invalid_responses(spark):
    # Synthetic malformed responses, derived from one valid body.
    valid_body = (
        '{"weather": [{"main": "", "description": "d"}, 5], "main": {"temp": 0}}'
    )
    malformed_bodies = [valid_body[:-1], valid_body + "x", f"[{valid_body}]", None]
    malformed_bodies += [
        valid_body.replace(*edit)
        for edit in [
            ("0", '"0"'),
            ("0", "NaN"),
            ("0", "null"),
            ('"d"', "null"),
            ("[{", "[5, {"),
        ]
    ]
    responses = [
        (200, valid_body),
        (500, valid_body),
        (None, valid_body),
        *((200, body) for body in malformed_bodies),
    ]
    runs = table(
        spark,
        "run_contexts",
        [(i, 1, at(), *response) for i, response in enumerate(responses)],
    )
    readings = collect_sorted(
        parse_weather(runs), "main", "temp", "description", "is_default"
    )
    assert readings == [("", 0.0, "d", False)] + [(*DEFAULT_READING, True)] * (
        len(responses) - 1
    )


def test_weather_advice_warns_only_for_outdoor_places_in_rain(spark):
    cases = [
        ("Light Rain", "park"),
        ("Rain", "Cafe"),
        ("Rain", "cafe"),
        ("Thunderstorm", "park"),
        ("rain", "park"),
    ]
    advice_df = weather_advice(make_df(spark, "main string, kategori string", cases))
    assert [row[3] for row in collect_sorted(advice_df)] == [RAIN_BORDER_COLOR] * 2 + [
        FAIR_WEATHER_BORDER_COLOR
    ] * 3


def test_allowed_categories_uses_active_rule_for_local_time(spark):
    rules = [
        rule(5, "Senin", 7, 30, "Hotel"),
        rule(4, "Senin", 9, 10, None),
        rule(3, "Senin", 22, 2, "Gym"),
        rule(2, "senin", 0, 24, "Gym"),
        rule(1, "Senin", None, 24, "Gym"),
        rule(6, "Minggu", -5, 24, ' "KOST" ,\trumah, Jogging Track,'),
    ]
    run_timestamps = {
        1: at(-60.5),
        2: at(-60),
        3: at(60),
        4: at(15 * 60),
        5: at(16 * 60),
    }
    runs = table(spark, "run_contexts", [run(*pair) for pair in run_timestamps.items()])
    holidays = table(
        spark,
        "holidays",
        [(1, "2024-01-09", "b"), (2, "2024-01-09", "a"), (3, "2024-1-8", "misspelt")],
    )
    allowed = time_rules.allowed_categories(
        runs, table(spark, "time_rules", rules), holidays
    )
    assert collect_sorted(allowed) == [
        (2, "hotel", 5),
        (4, "hotel", 5),
        (5, "residential", 6),
    ]
    allowed_in_jakarta = time_rules.allowed_categories(
        runs, table(spark, "time_rules", rules), holidays, zone="Asia/Jakarta"
    )
    assert collect_sorted(allowed_in_jakarta) == [(i, "hotel", 5) for i in (3, 4, 5)]


def test_top_300_limit_is_applied_before_category_matching(spark):
    hotels = [("hotel", f"Hotel {i}", 1.0, 1.0, 2) for i in range(300)]
    library = ("library", "Pustaka", 1.0, 1.0, 1)
    assert (
        build_weekly_timetable(spark, [*hotels, library], "Perpustakaan").count() == 0
    )
    assert collect_sorted(
        build_weekly_timetable(spark, [*hotels[1:], library], "Perpustakaan"),
        "archetype",
    ) == [("Intellectual",)]


def test_seed_breaks_ties_deterministically(spark):
    tied_places = [("library", f"Pustaka {i:02}", 1.0, 1.0, 1) for i in range(15)]

    def get_ranked_names(scored_places, seed):
        return [
            name
            for _, name in collect_sorted(
                build_weekly_timetable(spark, scored_places, "Perpustakaan", seed=seed),
                "rank_urutan",
                "nama_tempat",
            )
        ]

    assert get_ranked_names(tied_places, None) == [
        place[1] for place in tied_places[:10]
    ]
    assert (
        get_ranked_names(tied_places, 1)
        == get_ranked_names(tied_places[::-1], 1)
        != get_ranked_names(tied_places, 2)
    )


def test_default_lookups_can_be_overridden(spark):
    lookups = {"affinities": {"Techie": ["lab"]}, "dictionary": {"bengkel": ["lab"]}}
    timetable = build_weekly_timetable(
        spark, [("lab", "Lab", 1.0, 1.0, 1)], "Bengkel", **lookups
    )
    assert collect_sorted(timetable, "archetype", "day_category", "local_hour") == [
        ("Techie", "Senin", 8)
    ]


def test_backfill_overwrites_only_requested_dates(spark, lake):
    runs = table(spark, "run_contexts", [run(1, at()), run(2, at(16 * 60))])
    for name, dates in (("old", None), ("new", [date(2024, 1, 9)])):
        timetable = build_weekly_timetable(
            spark, [("park", name, 1.0, 1.0, 1)], None, surveyed=ARCHETYPES[1:]
        )
        backfill_recommendations(
            lake, runs, timetable, table(spark, "holidays", []), dates
        )
    history = lake.read(catalog.RECOMMENDATION_HISTORY)
    assert collect_sorted(history, "local_date", "nama_tempat") == [
        (date(2024, 1, 8), "old"),
        (date(2024, 1, 9), "new"),
    ]
    backfill_recommendations(
        lake, runs, timetable.limit(0), table(spark, "holidays", []), [date(2024, 1, 8)]
    )
    assert collect_sorted(lake.read(catalog.RECOMMENDATION_HISTORY), "nama_tempat") == [
        ("new",)
    ]


def test_randomized_recommendations_match_reference_except_for_ties(spark, any_dir):
    recommendations = gold_recommendations(spark, any_dir)
    rank_cols = ("archetype", "rank_urutan", "score", "metode")
    assert collect_sorted(recommendations, *rank_cols) == collect_sorted(
        run_reference_sql(any_dir, "monday_evening_lists"), *rank_cols
    )
    entries = collect_sorted(
        recommendations, "archetype", "kategori", "nama_tempat", "lat", "lon", "score"
    )
    assert len(set(entries)) == len(entries)
    assert {entry[1:] for entry in entries} <= {
        row[1:] for row in collect_sorted(run_reference_sql(any_dir, "gold_locations"))
    }
    for category, border_color in collect_sorted(
        recommendations, "kategori", "warna_border"
    ):
        assert border_color == (
            FAIR_WEATHER_BORDER_COLOR
            if category in INDOOR_CATEGORIES
            else RAIN_BORDER_COLOR
        )
    clear_weather_df = gold_recommendations(spark, any_dir, weather="Clear")
    assert collect_sorted(
        clear_weather_df, *rank_cols, "nama_tempat"
    ) == collect_sorted(recommendations, *rank_cols, "nama_tempat")
