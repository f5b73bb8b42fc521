"""Tests of queries against hand-computed results, using small synthetic inputs that cover boundary conditions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from placelake.lake import Lake, catalog
from placelake.plans.definitions import get_all_queries
from placelake.vocabulary import (
    ARCHETYPES,
    FAIR_WEATHER_BORDER_COLOR,
    METHOD_FALLBACK,
    METHOD_PERSONALIZED,
    RAIN_BORDER_COLOR,
)
from tests.helpers import (
    assert_same_rows,
    at,
    element,
    make_request,
    collect_sorted,
    run,
    write_tables,
)

QUERIES = get_all_queries()
NEW_YEAR, SUNDAY, MONDAY, TUESDAY = (date(2024, 1, day) for day in (1, 7, 8, 9))


def response(
    response_id: int,
    timestamp: str | None = None,
    gender: str | None = None,
    **answers: str,
) -> dict:
    answers_by_column = {
        name if name.endswith("_lokasi") else f"{name}_fisik_cowo": text
        for name, text in answers.items()
    }
    return {
        "response_id": response_id,
        "area_id": 1,
        "timestamp": timestamp,
        "gender": gender,
        **answers_by_column,
    }


def make_map_element(name: str | None, amenity: str = "cafe", **overrides) -> dict:
    return element(name, amenity, -3.305, 114.605) | overrides


VILLAGE_INPUTS = {
    "map_elements": [
        *[element("Gym", "gym")] * 2,
        element("Buku", "library"),
        element("Bank", "bank"),
        element("Surau", "mosque", area_id=2),
    ],
    "survey_responses": [
        response(
            1, relig="a", intel="a", creative="a", social="a", sporty="a", active="a"
        )
    ],
    "time_rules": [
        (1, "Senin", 8, 10, "pagi", None, None, "Gym"),
        (2, "Senin", 9, 11, "siang", None, None, "Perpustakaan"),
        (3, "Minggu", 8, 9, "libur", None, None, "Tempat Ibadah"),
        (4, "Selasa", 0, 1, "malam", None, None, "No Such Label"),
    ],
    "holidays": [
        (1, "2024-01-01", "Tahun Baru"),
        (2, "2024-01-01", "Libur"),
        (3, "2024-01-07", "Pekan"),
    ],
    "run_contexts": [
        run(1, at(days=-7)),
        run(2, at(days=-1), "Rain"),
        run(3, at()),
        run(4, at(120)),
        run(5, at(180), "Rain", area_id=2),
    ],
    "pick_requests": [
        *[make_request(1, at())] * 2,
        make_request(2, at(120), "Sporty"),
        make_request(3, at(), "Techie"),
        make_request(4, at(), "sporty"),
        make_request(5, at(), area_id=9),
    ],
}
# The gym ranks 300th and the library 301st, on either side of the top-300 cutoff.
CROWDED_INPUTS = VILLAGE_INPUTS | {
    "map_elements": [
        *(element(f"{n}", "bank") for n in range(299)),
        element("Gym", "gym"),
        element("Buku", "library"),
    ],
    "survey_responses": [
        response(
            n,
            intel="a,b" if n < 2 else "c",
            sporty="b, A" if n < 2 else "c" if n < 200 else "",
        )
        for n in range(201)
    ],
}
RAINY_DAY_INPUTS = {
    "run_contexts": [
        run(1, at(), "Rain", 25),
        run(2, at(60), "Light Rain", 24),
        run(3, at(120.1), "Rain", 26),
        run(4, at(150), None),
        (5, 1, at(300.1), 200, "<html>"),
        run(6, at(300.2), None),
        run(7, at(959), "Rain", 20, area_id=2),
        run(8, at(960), None, area_id=2),
        run(9, at(970), "rain", 30, area_id=2),
        run(10, at(980), "Rain", 21, area_id=2),
    ],
    "pick_requests": [
        make_request(1, at(-1)),
        make_request(2, at(60), "Techie"),
        *[make_request(3, at(61))] * 2,
        make_request(4, at(150), "Techie"),
        make_request(5, at(120.1), "Active", session_id=None),
    ],
    "map_elements": [
        element("Kopi", area_id=2),
        *(element("Taman", "park", area_id=area) for area in (1, 2, 3)),
    ],
}
SURVEY_AND_MAP_INPUTS = {
    "survey_responses": [
        response(
            1,
            "1/8/2024 9:05:00",
            " P ",
            sporty="Tinggi, kuat,tinggi",
            sporty_lokasi="Gym, Moon",
            techie="N/A",
        ),
        response(
            2,
            "1/8/2024 9:05:00",
            " P ",
            sporty="Tinggi, kuat,tinggi",
            sporty_lokasi="Gym, Moon",
        ),
        response(
            3,
            "2024-01-09 10:00:00",
            "L",
            sporty="kuat",
            relig="tenang",
            relig_lokasi="Hotel",
        ),
        response(4, None, "", relig="tenang"),
        response(5, None, "", relig="tenang"),
        response(6),
    ],
    "map_elements": [
        *[make_map_element("Kopi")] * 2,
        make_map_element("Taman", "park", element_id=2),
        make_map_element(None, element_id=3),
        make_map_element("Kopi", fetched_at=at(60)),
        make_map_element(
            None, element_id=4, fetched_at=at(60), lat=None, center={"lat": 1.0}
        )
        | {"tags": {"name": "Tugu", "historic": "monument"}},
        make_map_element("Nol", element_id=5, fetched_at=at(60), lat=0.0),
        make_map_element("Jauh", element_id=6, fetched_at=at(60), lat=95.0),
        make_map_element(None, element_id=3, fetched_at=at(120)),
    ],
}
INPUTS_BY_SCENARIO = {
    "village": VILLAGE_INPUTS,
    "crowded": CROWDED_INPUTS,
    "wet day": RAINY_DAY_INPUTS,
    "forms and maps": SURVEY_AND_MAP_INPUTS,
}

# Maps (scenario, query name) to (columns to select, filter condition, expected rows). An empty string selects all columns.
EXPECTED = {
    ("village", "affinity_candidates"): (
        "archetype nama_tempat score metode",
        "true",
        [
            ("Intellectual", "Buku", 1, METHOD_PERSONALIZED),
            ("Religius", "Surau", 1, METHOD_PERSONALIZED),
            ("Sporty", "Gym", 2, METHOD_PERSONALIZED),
        ],
    ),
    ("village", "missing_archetypes"): (
        "",
        "true",
        [(1, "Techie"), *((2, name) for name in ARCHETYPES)],
    ),
    ("village", "fallback_candidates"): (
        "area_id archetype position nama_tempat metode",
        "true",
        [
            (1, "Techie", 1, "Gym", METHOD_FALLBACK),
            (1, "Techie", 2, "Bank", METHOD_FALLBACK),
            (1, "Techie", 3, "Buku", METHOD_FALLBACK),
            *((2, name, 1, "Surau", METHOD_FALLBACK) for name in ARCHETYPES),
        ],
    ),
    ("village", "place_exposure"): (
        "archetype nama_tempat n_runs n_first n_rain_warnings mean_rank last_ts",
        "true",
        [
            ("Intellectual", "Buku", 1, 1, 0, 1.0, at(120)),
            ("Religius", "Surau", 2, 2, 0, 1.0, at(days=-1)),
            ("Sporty", "Gym", 1, 1, 0, 1.0, at()),
            ("Techie", "Gym", 5, 5, 0, 1.0, at(180)),
            ("Techie", "Bank", 5, 0, 2, 2.0, at(180)),
            ("Techie", "Buku", 5, 0, 0, 3.0, at(180)),
            ("Techie", "Surau", 5, 0, 0, 4.0, at(180)),
        ],
    ),
    ("village", "recommendation_churn"): (
        "",
        "true",
        [
            (2, 1, 1, 0, 0, 5, 0, 1),
            (3, 2, 1, 1, 1, 4, 0, 1),
            (4, 3, 1, 1, 1, 4, 0, 0),
        ],
    ),
    ("village", "holiday_impact"): (
        "",
        "archetype IN ('Active', 'Religius', 'Sporty', 'Techie')",
        [
            (NEW_YEAR, "Active", "Libur", 1, 0, 0, 0),
            (NEW_YEAR, "Religius", "Libur", 1, 1, 0, 1),
            (NEW_YEAR, "Sporty", "Libur", 1, 0, 1, 1),
            (NEW_YEAR, "Techie", "Libur", 1, 4, 4, 0),
            (SUNDAY, "Active", "Pekan", 1, 0, 0, 0),
            (SUNDAY, "Religius", "Pekan", 1, 1, 1, 0),
            (SUNDAY, "Sporty", "Pekan", 1, 0, 0, 0),
            (SUNDAY, "Techie", "Pekan", 1, 4, 4, 0),
        ],
    ),
    ("village", "weekly_schedule"): (
        "day_category local_hour archetype nama_tempat n_recommended",
        "area_id = 1 AND (archetype != 'Techie' OR day_category = 'Rabu' AND local_hour = 3)",
        [
            ("Rabu", 3, "Techie", "Gym", 3),
            ("Senin", 8, "Sporty", "Gym", 1),
            ("Senin", 9, "Sporty", "Gym", 1),
            ("Senin", 10, "Intellectual", "Buku", 1),
        ],
    ),
    ("village", "coverage_gaps"): (
        "",
        "area_id = 1",
        [
            *(
                (1, name, True, 0, 163, 5, 0, 0)
                for name in ("Active", "Creative", "Healing", "Social Butterfly")
            ),
            (1, "Intellectual", True, 1, 163, 4, 0, 0),
            (1, "Religius", True, 0, 163, 4, 0, 1),
            (1, "Sporty", True, 2, 163, 3, 0, 0),
            (1, "Techie", False, 168, 0, 0, 0, 0),
        ],
    ),
    ("village", "unmet_demand"): (
        "",
        "true",
        [
            (1, "Sporty", 2, 1, 0, 1, 0.5),
            (1, "Techie", 1, 0, 1, 0, 0.0),
            (1, "unknown", 1, 0, 0, 1, 1.0),
            (9, "Sporty", 1, 0, 0, 1, 1.0),
        ],
    ),
    ("village", "context_time_rules"): (
        "",
        "true",
        [
            (1, NEW_YEAR, 8, "Senin", "Libur", "Minggu", 3, "libur"),
            (2, SUNDAY, 8, "Minggu", "Pekan", "Minggu", 3, "libur"),
            (3, MONDAY, 8, "Senin", None, "Senin", 1, "pagi"),
            (4, MONDAY, 10, "Senin", None, "Senin", 2, "siang"),
            (5, MONDAY, 11, "Senin", None, "Senin", None, None),
        ],
    ),
    ("village", "rule_coverage_audit"): (
        "",
        "n_matching > 0 OR n_runs > 0",
        [
            ("Minggu", 8, 1, 3, 2, "ok", 2),
            ("Selasa", 0, 1, 4, 0, "empty", 0),
            ("Senin", 8, 1, 1, 3, "ok", 1),
            ("Senin", 9, 2, 1, 3, "overlap", 0),
            ("Senin", 10, 1, 2, 1, "ok", 1),
            ("Senin", 11, 0, None, 0, "gap", 1),
        ],
    ),
    ("crowded", "uncut_recommendations"): (
        "archetype rank_urutan nama_tempat area_position is_hidden",
        "true",
        [
            ("Intellectual", 1, "Buku", 301, True),
            ("Sporty", 1, "Gym", 300, False),
        ],
    ),
    ("crowded", "coverage_gaps"): (
        "archetype hours_served hours_cut",
        "is_surveyed",
        [
            ("Intellectual", 0, 1),
            ("Sporty", 2, 0),
        ],
    ),
    ("crowded", "category_reach"): (
        "",
        "true",
        [
            ("bank", 299, 299, 299, 0, False, 0, False),
            ("gym", 1, 1, 1, 1, True, 2, True),
            ("library", 1, 1, 0, 1, True, 1, False),
        ],
    ),
    ("crowded", "trait_itemsets"): ("", "true", [("Sporty", "a,b", 2, 2, 0.01)]),
    ("wet day", "rain_spells"): (
        "",
        "true",
        [
            (1, 1, at(), at(60), 2, 24.0),
            (3, 1, at(120.1), at(120.1), 1, 26.0),
            (7, 2, at(959), at(959), 1, 20.0),
            (10, 2, at(980), at(980), 1, 21.0),
        ],
    ),
    ("wet day", "weather_last_good"): (
        "",
        "context_id BETWEEN 3 AND 8",
        [
            (3, 3, "Rain", 26.0, "langit"),
            (4, 3, "Rain", 26.0, "langit"),
            (5, 3, "Rain", 26.0, "langit"),
            (6, None, "Clouds", 29.5, "berawan (default)"),
            (7, 7, "Rain", 20.0, "langit"),
            (8, 7, "Rain", 20.0, "langit"),
        ],
    ),
    ("wet day", "weather_daily_report"): (
        "",
        "true",
        [
            (1, MONDAY, 6, 2, 1, 3, 3, 24.0, 26.0, 25.0),
            (2, MONDAY, 1, 0, 0, 1, 1, 20.0, 20.0, 20.0),
            (2, TUESDAY, 3, 1, 0, 2, 1, 21.0, 30.0, 25.5),
        ],
    ),
    ("wet day", "refresh_gaps"): (
        "",
        "true",
        [
            (2, 3, 1, at(60), at(120.1), 3606, 1),
            (4, 5, 1, at(150), at(300.1), 9006, 0),
        ],
    ),
    ("wet day", "weather_panel"): (
        "",
        "true",
        [
            (1, None, "Unknown", "0°C", "Offline", "OUTDOOR MODE", "Aman"),
            (2, 2, "Light Rain", "24°C", "Langit", "INDOOR MODE", "Waspada"),
            (3, 2, "Light Rain", "24°C", "Langit", "INDOOR MODE", "Waspada"),
            (4, 4, "Clouds", "29.5°C", "Berawan (Default)", "OUTDOOR MODE", "Aman"),
            (5, 3, "Rain", "26°C", "Langit", "INDOOR MODE", "Waspada"),
        ],
    ),
    ("wet day", "weather_advice"): (
        "area_id nama_tempat main warna_border",
        "true",
        [
            (1, "Taman", "Clouds", FAIR_WEATHER_BORDER_COLOR),
            (2, "Kopi", "Rain", FAIR_WEATHER_BORDER_COLOR),
            (2, "Taman", "Rain", RAIN_BORDER_COLOR),
            (3, "Taman", "Clouds", FAIR_WEATHER_BORDER_COLOR),
        ],
    ),
    ("wet day", "session_choices"): (
        "",
        "true",
        [
            (1, 1, 1, "Sporty", False),
            (2, 1, 2, "Techie", True),
            (3, 1, 3, "Techie", False),
            (4, 1, 4, "Techie", False),
            (5, None, 1, "Active", False),
        ],
    ),
    ("forms and maps", "survey_double_submissions"): (
        "",
        "true",
        [(1, "Religius", 3, 3, 0), (1, "Sporty", 3, 2, 1)],
    ),
    ("forms and maps", "survey_daily_trend"): (
        "",
        "true",
        [
            ("Religius", "2024-01-09", 1, 1),
            ("Religius", "unknown", 2, None),
            ("Sporty", "2024-01-08", 2, 2),
            ("Sporty", "2024-01-09", 1, 3),
        ],
    ),
    ("forms and maps", "archetype_gender_profile"): (
        "",
        "true",
        [
            ("Religius", "l", 1, 1, 1 / 3),
            ("Religius", "unknown", 2, 0, 2 / 3),
            ("Sporty", "l", 1, 0, 1 / 3),
            ("Sporty", "p", 2, 2, 2 / 3),
        ],
    ),
    ("forms and maps", "archetype_top_traits"): (
        "",
        "true",
        [
            ("Religius", 1, "tenang", 3, 1.0),
            ("Sporty", 1, "kuat", 3, 1.0),
            ("Sporty", 2, "tinggi", 2, 2 / 3),
        ],
    ),
    ("forms and maps", "habitat_affinity"): (
        "",
        "archetype = 'Religius' OR kategori IN ('gym', 'library')",
        [
            ("Intellectual", "library", 0, None, True),
            ("Religius", "hotel", 1, 1.0, False),
            ("Religius", "mosque", 0, 0.0, True),
            ("Religius", "place_of_worship", 0, 0.0, True),
            ("Sporty", "gym", 2, 1.0, True),
        ],
    ),
    ("forms and maps", "archetype_cooccurrence"): (
        "",
        "true",
        [("Religius", "Sporty", 3, 3, 1, 0.2, 2 / 3)],
    ),
    ("forms and maps", "download_diff"): (
        "fetched_at nama_tempat old_score new_score change",
        "true",
        [
            (at(60), "Jauh", 0, 1, "added"),
            (at(60), "Kopi", 2, 1, "rescored"),
            (at(60), "Taman", 1, 0, "removed"),
            (at(60), "Tugu", 0, 1, "added"),
            *((at(120), name, 1, 0, "removed") for name in ("Jauh", "Kopi", "Tugu")),
        ],
    ),
    ("forms and maps", "place_quality_report"): (
        "",
        "true",
        [
            (1, at(), 4, 1, 0, 3, 0, 0, 0, 1),
            (1, at(60), 4, 0, 1, 3, 1, 1, 1, 0),
            (1, at(120), 1, 1, 0, 0, 0, 0, 0, 0),
        ],
    ),
    ("forms and maps", "tag_key_profile"): (
        "",
        "true",
        [
            ("amenity", 8, 0, 2, "cafe", 7),
            ("historic", 1, 1, 1, "monument", 1),
            ("name", 7, 1, 5, "Kopi", 3),
        ],
    ),
    ("forms and maps", "place_grid_density"): (
        "",
        "true",
        [
            *(
                (-331, 11460, name, 1, 1, 3, "Kopi")
                for name in ("Creative", "Social Butterfly", "Techie")
            ),
            *(
                (-331, 11460, name, 1, 0, 1, "Taman")
                for name in ("Active", "Healing", "Sporty")
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    return {
        name: write_tables(spark, tmp_path_factory.mktemp("worked"), tables)
        for name, tables in INPUTS_BY_SCENARIO.items()
    }


@pytest.fixture(scope="module")
def results(spark, folders):
    def run_case(case):
        columns, condition, _ = EXPECTED[case]
        return collect_sorted(
            QUERIES[case[1]](spark, folders[case[0]]).filter(condition),
            *columns.split(),
        )

    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, case) for case in EXPECTED}


@pytest.mark.parametrize("case", EXPECTED, ids=" / ".join)
def test_query_returns_expected_rows(results, case):
    assert_same_rows(results[case].result(), EXPECTED[case][2])


def test_quality_report_quarantines_invalid_elements(spark, folders, lake, monkeypatch):
    monkeypatch.setattr(Lake, "temporary", lambda session: lake)
    QUERIES["place_quality_report"](spark, folders["forms and maps"])
    assert collect_sorted(
        lake.read(catalog.INVALID_ELEMENTS), "element_id", "fetched_at", "reason"
    ) == [(3, at(), "no_name"), (3, at(120), "no_name"), (5, at(60), "no_coordinates")]
