"""Test the spatial reports against brute-force references, including dense clusters, poles and the antimeridian."""

import math
import random
from collections import defaultdict
from functools import partial
from itertools import combinations
from statistics import fmean

import pytest

from placelake.plans.places import queries
from placelake.reports import geography
from placelake.vocabulary import INDOOR_CATEGORIES
from tests.by_hand import reference_components, haversine_metres, place_order
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    run_reference_sql,
    make_df,
    collect_sorted,
    settings,
)

SCORED_SCHEMA = (
    "kategori string, nama_tempat string, lat double, lon double, score bigint"
)
DEGREES_PER_METRE = 1 / 111_195


def filter_valid_coordinates(places):
    return [place for place in places if abs(place[2]) <= 90 and abs(place[3]) <= 180]


def nearest_by_hand(places):
    indoor_places = [
        place
        for place in filter_valid_coordinates(places)
        if place[0] in INDOOR_CATEGORIES
    ]
    for place in set(filter_valid_coordinates(places)) - set(indoor_places):
        distance, _, nearest = min(
            (haversine_metres(*place[2:4], *other[2:4]), place_order(other), other)
            for other in indoor_places
        )
        yield (
            (*place[:4], *nearest[:4], distance)
            if distance <= 500
            else (*place[:4], *[None] * 5)
        )


def duplicates_by_hand(places):
    places_by_name = defaultdict(list)
    for place in filter_valid_coordinates(places):
        places_by_name[" ".join(place[1].lower().split())].append(place)
    pairs = (
        pair
        for name, candidates in places_by_name.items()
        if name
        for pair in combinations(candidates, 2)
    )
    for group in reference_components(
        filter_valid_coordinates(places),
        ((a, b) for a, b in pairs if haversine_metres(*a[2:4], *b[2:4]) <= 50),
    ):
        summary = (
            *min(group, key=place_order)[:4],
            len(group),
            sum(place[4] for place in group),
        )
        yield from ((*place[:4], *summary) for place in group)


def hotspots_by_hand(places):
    places_by_cell = defaultdict(list)
    for place in filter_valid_coordinates(places):
        places_by_cell[math.floor(place[2] * 500), math.floor(place[3] * 500)].append(
            place
        )
    dense_cells = [
        cell for cell, cell_places in places_by_cell.items() if len(cell_places) >= 3
    ]
    adjacent_pairs = (
        (a, b)
        for a, b in combinations(dense_cells, 2)
        if abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1
    )
    for cluster in reference_components(dense_cells, adjacent_pairs):
        categories, _, lats, lons, scores = zip(
            *(place for cell in cluster for place in places_by_cell[cell])
        )
        yield *min(cluster), len(cluster), len(categories), len(set(categories)), sum(
            scores
        ), fmean(lats), fmean(lons)


@pytest.fixture(scope="module")
def awkward_places():
    rng = random.Random(7)
    places = {}

    def add_place(lat, lon, name=None, category=None):
        name = name or rng.choice(["Kopi Dua", " kopi  DUA", "Taman", " "])
        places[category or rng.choice(["cafe", "mall", "park"]), name, lat, lon] = (
            rng.randint(1, 3)
        )

    for spread, n in ((3000, 500), (150, 500), (1, 300), (0.001, 100)):
        for _ in range(n):
            add_place(
                -3.3 + rng.uniform(-spread, spread) * DEGREES_PER_METRE,
                114.6 + rng.uniform(-spread, spread) * DEGREES_PER_METRE,
            )
    for _ in range(80):
        add_place(
            rng.uniform(-200, 200) * DEGREES_PER_METRE,
            rng.choice([-1, 1]) * (180 - rng.uniform(0, 120) * DEGREES_PER_METRE),
        )
        add_place(90 - rng.uniform(0, 250) * DEGREES_PER_METRE, rng.uniform(-180, 180))
    for step in range(300):
        add_place(
            10 + (step * 49.9 + (step > 200) * 0.2) * DEGREES_PER_METRE,
            20.0,
            "Trail\x00 with a NUL",
        )
    for name, gap in (("Just linked", 49.7), ("Just apart", 50.001)):
        for _ in range(150):
            add_place(
                30 - rng.uniform(0, 8) * DEGREES_PER_METRE,
                40 + rng.uniform(0, 8) * DEGREES_PER_METRE,
                name,
            )
            add_place(
                30 + (gap + rng.uniform(0, 8)) * DEGREES_PER_METRE,
                40 + rng.uniform(0, 8) * DEGREES_PER_METRE,
                name,
            )
    for category in ("park", "mall", "cafe", "gym"):
        add_place(5.0, 5.0, "Same spot", category)
        add_place(114.6, -3.3, "Swapped", category)
    add_place(-60.0, 7.0, "Alone", "park")
    return [(*place, score) for place, score in places.items()]


REPORT_CASES = [
    (geography.indoor_alternatives, nearest_by_hand),
    (geography.near_duplicates, duplicates_by_hand),
    (geography.hotspots, hotspots_by_hand),
]


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"])
@pytest.mark.parametrize(("report", "by_hand"), REPORT_CASES)
def test_report_matches_brute_force(spark, awkward_places, report, by_hand, conf):
    with settings(spark, conf):
        assert_same_rows(
            collect_sorted(report(make_df(spark, SCORED_SCHEMA, awkward_places))),
            by_hand(awkward_places),
        )


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"])
def test_nearest_neighbour_matches_brute_force_with_small_blocks(
    spark, awkward_places, monkeypatch, conf
):
    monkeypatch.setattr(
        geography,
        "nearest_within",
        partial(geography.nearest_within, sites_per_block=40),
    )
    with settings(spark, conf):
        actual = geography.indoor_alternatives(
            make_df(spark, SCORED_SCHEMA, awkward_places)
        )
        assert_same_rows(collect_sorted(actual), nearest_by_hand(awkward_places))


@pytest.mark.parametrize("report", [report for report, _ in REPORT_CASES])
def test_report_handles_empty_input(spark, report):
    assert report(make_df(spark, SCORED_SCHEMA, [])).count() == 0


def test_near_duplicate_and_hotspot_queries_match_brute_force(spark, any_dir):
    places = collect_sorted(run_reference_sql(any_dir, "place_scores"))
    assert_same_rows(
        collect_sorted(queries.near_duplicate_places(spark, any_dir)),
        duplicates_by_hand(places),
    )
    assert_same_rows(
        collect_sorted(queries.place_hotspots(spark, any_dir)), hotspots_by_hand(places)
    )
