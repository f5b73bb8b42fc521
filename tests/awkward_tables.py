"""Small synthetic input tables with low-cardinality values, so ties, boundary cases and duplicates are common."""

import random
from datetime import timedelta

from placelake.operators.survey import ASKED_ARCHETYPE_PREFIXES
from placelake.vocabulary import ARCHETYPES, DAY_NAMES, LABEL_CATEGORIES
from tests import town
from tests.helpers import at, element, make_map_file, run

AREA_IDS = [-(2**63), 0, 0, 0, 5, 2**63 - 1]
CATEGORIES = [
    "cafe",
    "park",
    "gym",
    "library",
    "mosque",
    "mall",
    "hotel",
    "Cafe",
    "",
    None,
]
PLACE_NAMES = ["Kopi", "kopi", "Kopi ", " ", "", None, "Zoo", "ｚoo", "😊", "é", "é"]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)

    def random_timestamp():
        """Return a timestamp near the session time zone's DST start, within a microsecond of a half-hour boundary."""
        return at(30 * rng.randrange(160), days=61) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1, -1])
        )

    def random_labels():
        label_pool = [*LABEL_CATEGORIES, ' "CAFE" ', "toko  buku", "", "Jogging Track"]
        return (
            ",".join(rng.choices(label_pool, k=rng.randrange(7)))
            if rng.random() < 0.9
            else None
        )

    downloads = [
        (area_id, random_timestamp()) for area_id in [*AREA_IDS, 6] for _ in range(2)
    ]
    elements = [
        element(
            rng.choice(PLACE_NAMES) if i % 5 else None,
            rng.choice(CATEGORIES),
            rng.choice([-0.01, -0.0100001, 0.003, 1e-9, 0.0, None, float("nan"), 95.0]),
            rng.choice([179.9993, -179.9998, 180.0, 0.29, None, float("inf")]),
            center=rng.choice(
                [None, {"lat": 0.0021, "lon": 0.29}, {"lat": None, "lon": 0.0}]
            ),
            element_id=element_id,
            element_type=rng.choice(["node", "way"]),
            version=rng.randrange(3),
            area_id=area_id,
            fetched_at=fetched_at,
        )
        for i, (area_id, fetched_at) in enumerate(dict.fromkeys(downloads))
        for element_id in rng.sample(range(400), 250 if area_id == 0 else 30)
    ]

    raw_timestamps = [
        "3/10/2024 2:30:00",
        "2024-03-09 23:59:59",
        "12/31/2023 0:00:00",
        "2/30/2024 1:00:00",
        "NA",
        None,
    ]
    traits = ["tinggi", " Tinggi\t", "rapi", "ramah", "ÉLOK", "😊", "", "NA"]
    responses = []
    for response_id in range(200):
        form = {
            "area_id": rng.choice([*AREA_IDS, 7]),
            "timestamp": rng.choice(raw_timestamps),
        }
        form["gender"] = rng.choice(["P", " p　", "Unknown", " ", "", None])
        for prefix in rng.sample(
            list(ASKED_ARCHETYPE_PREFIXES.values())[: 6 if form["area_id"] == 0 else 3],
            rng.randrange(3),
        ):
            form[f"{prefix}_fisik_cowo"] = ",".join(
                rng.choices(traits, k=rng.randrange(7))
            )
            form[f"{prefix}_lokasi"] = random_labels()
        responses.append(
            {**rng.choice([form, form, *responses[-1:]]), "response_id": response_id}
        )

    weather_conditions = ["Rain", "Rain", "Light Rain", "rain", "Clear", None]
    runs = [
        run(
            context_id,
            random_timestamp(),
            rng.choice(weather_conditions),
            rng.choice([-3.5, 0, 30, 999.25]),
            rng.choice([*AREA_IDS, 8]),
        )
        for context_id in rng.sample(range(-500, 500), 350)
    ]
    requests = [
        (
            request_id,
            rng.choice([None, 1, 1, 1, 2, rng.randrange(50)]),
            rng.choice([*AREA_IDS, 6, 9]),
            request_ts := random_timestamp(),
            request_ts + timedelta(minutes=rng.choice([0, 30, 30.001, 9000])),
            rng.choice(
                [*ARCHETYPES, None, None, None, "Global", "unknown", "", "sporty"]
            ),
        )
        for request_id in rng.sample(range(-500, 500), 400)
    ]
    rules = [
        (
            rule_id,
            rng.choice([*DAY_NAMES, "senin", None]),
            rng.choice([None, *range(-2, 24)]),
            rng.randrange(30),
            "fase",
            None,
            None,
            random_labels(),
        )
        for rule_id in rng.sample(range(-50, 50), 70)
    ]
    contents_by_source = {
        "places": [
            town.MAP_JSON,
            town.MAP_JSON[:-2],
            make_map_file("a", ""),
            b"{}",
            b"",
            None,
        ],
        "survey": [town.SURVEY_CSV, b"\xff", None],
    }
    landed_files = [
        (
            file_id,
            source,
            str(rng.randrange(12)),
            rng.choice(["download", "bundled", "leftover"]),
            at(rng.randrange(4)),
        )
        + (rng.choice([200, 200, 500, None]), rng.choice(contents_by_source[source]))
        for file_id, source in enumerate(rng.choices(list(contents_by_source), k=90))
    ]
    return {
        "map_elements": elements + rng.choices(elements, k=300),
        "survey_responses": responses,
        "run_contexts": runs,
        "pick_requests": requests + rng.choices(requests, k=80),
        "landed_files": landed_files,
        "bundled_files": [
            (1, "rules", "rules", town.RULES_CSV),
            (2, "holidays", "calendar", town.CALENDAR_JSON),
        ],
        "time_rules": rules,
        "holidays": [
            (1, "2024-03-10", "Sunday"),
            (2, "2024-03-11", "b"),
            (3, "2024-03-11", ""),
            (4, "2024-3-12", "c"),
        ],
    }
