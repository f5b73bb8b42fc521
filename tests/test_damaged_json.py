"""Fuzz the JSON readers with randomly corrupted synthetic documents and compare them with a strict JSON parser."""

import json
import random

from placelake.operators.weather import parse_weather
from placelake.sources.calendars import load_holidays
from placelake.sources.map_files import load_locations
from placelake.sources.snapshots import select_snapshot
from tests.helpers import at, collect_sorted, table

WEATHER_JSON = (
    '{"id": [1, {}], "weather": [{"main": "Rain", "description": "hujan"}, {"main": "Haze"}], '
    '"main": {"temp": 25.5, "humidity": 90}, "wind": {"speed": 2}}'
)
MAP_JSON = (
    '{"version": 6, "elements": [{"lat": 1.5, "lon": 2, "nodes": [1, 2], "tags": {"name": "A", "x": "y"}}, '
    '{"center": {"lat": 3, "lon": -4.25}, "tags": {"name": "B"}}], "meta": {"a": null}}'
)
CALENDAR_JSON = '[{"date": "2024-01-01", "name": "Tahun Baru"}]'
# Each suffix would close or extend a JSON wrapper placed around the document.
JSON_SUFFIXES = [
    '],"x":[1',
    '],"ended":true} junk',
    "]} junk",
    ',{}],"x":[1',
    ',[{}]],"x":[1',
    ",null]}",
    ",{}",
]


def generate_corrupted_copies(document: str, seed: int, n: int = 6000) -> list[str]:
    rng, copies = random.Random(seed), []
    for _ in range(n):
        text = document
        for _ in range(rng.choice([1, 1, 2, 3])):
            offset = rng.randrange(len(text) + 1)
            replacement = rng.choice(
                [
                    "",
                    "",
                    *"{}[]\",:0. -e\\'\n\t",
                    "null",
                    "true",
                    "[]",
                    "{}",
                    '""',
                    "/**/",
                    "NaN",
                ]
            )
            text = (
                text[:offset]
                + replacement
                + text[offset + rng.choice([0, 1, 1, 2, 4, 12, 30]) :]
            )
        copies.append(text)
    return copies


def strictly(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_nested_value(value, *keys):
    for key in keys:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and value else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def number(value) -> float | None:
    return float(value) if type(value) in (int, float) else None


def test_corrupted_weather_responses_match_strict_parser(spark):
    bodies = generate_corrupted_copies(WEATHER_JSON, seed=9)
    expected = []
    for i, body in enumerate(map(strictly, bodies)):
        temp = number(get_nested_value(body, "main", "temp"))
        if None not in (
            temp,
            get_nested_value(body, "weather", 0, "main"),
            get_nested_value(body, "weather", 0, "description"),
        ):
            expected.append((i, temp))
    readings = parse_weather(
        table(
            spark,
            "run_contexts",
            [(i, 1, at(), 200, body) for i, body in enumerate(bodies)],
        )
    )
    assert (
        len(expected) > 200
        and collect_sorted(readings.filter("NOT is_default"), "context_id", "temp")
        == expected
    )


def test_corrupted_map_documents_match_strict_parser(spark):
    texts = generate_corrupted_copies(MAP_JSON, seed=10)
    documents = list(enumerate(map(strictly, texts)))
    expected_places = []
    for i, document in documents:
        elements = get_nested_value(document, "elements")
        for element_no, element in enumerate(
            elements if isinstance(elements, list) else [], 1
        ):
            lat, lon = (
                number(get_nested_value(element, axis))
                or number(get_nested_value(element, "center", axis))
                for axis in ("lat", "lon")
            )
            if (
                lat
                and lon
                and get_nested_value(element, "tags", "name") not in (None, "")
            ):
                expected_places.append((i, element_no, lat, lon))
    downloads = [
        (i, "places", str(i), "download", at(), 200, text.encode())
        for i, text in enumerate(texts)
    ]
    landed_df = table(spark, "landed_files", downloads)
    loaded = load_locations(landed_df)
    assert collect_sorted(select_snapshot(landed_df), "file_id") == [
        (i,) for i, document in documents if document
    ]
    assert collect_sorted(loaded.rejected, "file_id") == [
        (i,) for i, document in documents if document is None
    ]
    assert (
        len(expected_places) > 200
        and collect_sorted(loaded.rows, "file_id", "element_no", "lat", "lon")
        == expected_places
    )


def test_rejects_documents_with_trailing_content(spark):
    def append_suffixes(document):
        return list(enumerate(document + suffix for suffix in [" \n", *JSON_SUFFIXES]))

    runs = table(
        spark,
        "run_contexts",
        [(i, 1, at(), 200, body) for i, body in append_suffixes(WEATHER_JSON)],
    )
    assert collect_sorted(
        parse_weather(runs).filter("NOT is_default"), "context_id"
    ) == [(0,)]
    downloads = [
        (i, "places", str(i), "download", at(), 200, text.encode())
        for i, text in append_suffixes(MAP_JSON)
    ]
    landed_df = table(spark, "landed_files", downloads)
    assert collect_sorted(select_snapshot(landed_df), "file_id") == [(0,)]
    assert collect_sorted(load_locations(landed_df).rows, "file_id") == [(0,), (0,)]
    calendars = [
        (i, "holidays", str(i), text.encode())
        for i, text in append_suffixes(CALENDAR_JSON)
    ]
    loaded = load_holidays(table(spark, "bundled_files", calendars))
    assert (loaded.rows.count(), loaded.rejected.count()) == (1, len(JSON_SUFFIXES))


def test_json_encoded_string_is_not_parsed_as_object(spark):
    place = {"lat": 1, "lon": 2, "tags": {"name": 'A "B" \\'}}
    condition = {"main": "Rain", "description": "hujan"}
    document = json.dumps({"elements": [json.dumps(place), place, [place]]}).encode()
    loaded = load_locations(
        table(
            spark,
            "landed_files",
            [(1, "places", "map", "bundled", at(), None, document)],
        )
    )
    assert collect_sorted(loaded.rows, "element_no", "nama_tempat") == [(2, 'A "B" \\')]
    weather_arrays = [json.dumps(condition)], [condition, json.dumps(condition)]
    runs = [
        (i, 1, at(), 200, json.dumps({"weather": items, "main": {"temp": 1}}))
        for i, items in enumerate(weather_arrays)
    ]
    readings = parse_weather(table(spark, "run_contexts", runs))
    assert collect_sorted(readings, "context_id", "main") == [
        (0, "Clouds"),
        (1, "Rain"),
    ]
