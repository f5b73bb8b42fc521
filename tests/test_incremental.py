"""Test that incremental jobs merge out-of-order and replayed batches into stored tables correctly."""

import pytest

from placelake.jobs import areas, incremental
from placelake.lake import catalog
from placelake.operators.places import score_places, top_places, valid_places
from placelake.vocabulary import ARCHETYPES
from tests.helpers import (
    at,
    element,
    failing_writes,
    make_df,
    collect_sorted,
    run,
    table,
)


def delivery(spark, *elements):
    return table(spark, "map_elements", elements)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_upsert_keeps_latest_version_regardless_of_batch_order(spark, lake, order):
    batches = [
        [
            element("new", version=2),
            element("area 2", element_id=2, area_id=2),
            element("named", element_type="way"),
        ],
        [
            element("late", fetched_at=at(9)),
            element("area 1", element_id=2),
            element(None, element_type="way", version=2),
        ],
    ]
    for batch_index in order:
        incremental.upsert_elements(lake, delivery(spark, *batches[batch_index]))
    assert collect_sorted(
        lake.read(catalog.ELEMENTS), "element_type", "element_id", "nama_tempat", "lat"
    ) == [("node", 1, "new", -3.3), ("node", 2, "area 1", -3.3), ("way", 1, None, None)]


def test_merge_place_scores_recovers_from_failure_and_is_idempotent(
    spark, lake, monkeypatch
):
    first_batch = delivery(
        spark, element("a", fetched_at=at(5)), element("a", fetched_at=at(5))
    )
    second_batch = delivery(spark, element("a"), element("b", lat=40.0))
    incremental.merge_place_scores(lake, first_batch, "first")
    with failing_writes(monkeypatch, catalog.PLACE_SCORES):
        incremental.merge_place_scores(lake, second_batch, "second")
    for batch_df, batch_id in (
        (second_batch, "second"),
        (first_batch, "first"),
        (second_batch, "second"),
        (delivery(spark), "empty"),
    ):
        incremental.merge_place_scores(lake, batch_df, batch_id)
    assert collect_sorted(
        lake.read(catalog.PLACE_SCORES),
        "nama_tempat",
        "score",
        "first_seen",
        "last_seen",
    ) == [("a", 3, at(), at(5)), ("b", 1, at(), at())]


def test_invalid_or_outdated_download_does_not_overwrite_area_places(spark, lake):
    def publish_and_read(*elements):
        areas.publish_area_places(lake, delivery(spark, *elements))
        return collect_sorted(
            areas.read_area_places(lake), "area_id", "nama_tempat", "is_stale"
        )

    assert publish_and_read() == []
    assert publish_and_read(
        element("a"), element("b"), element("c", area_id=2), element(None, area_id=3)
    ) == [(1, "a", False), (1, "b", False), (2, "c", False)]
    newer_elements = [
        element("d", fetched_at=at(9)),
        element(None, area_id=2, fetched_at=at(9)),
    ]
    assert publish_and_read(*newer_elements) == [(1, "d", False), (2, "c", True)]
    late_elements = [
        element("e", fetched_at=at(5)),
        element("f", area_id=2, fetched_at=at(5)),
    ]
    assert publish_and_read(*late_elements) == [(1, "d", False), (2, "f", True)]


def test_area_keeps_previous_recommendations_only_when_it_has_no_places(spark, lake):
    runs = table(
        spark, "run_contexts", [run(area, at(), area_id=area) for area in (1, 2, 3)]
    )
    features = make_df(
        spark,
        "area_id bigint, archetype string",
        [(area, name) for area in (1, 2, 3) for name in ARCHETYPES],
    )
    rules = table(spark, "time_rules", [(1, "Senin", 0, 24, None, None, None, "Gym")])

    def publish_and_read(*elements):
        places = top_places(
            score_places(valid_places(delivery(spark, *elements)), ["area_id"]),
            ["area_id"],
        )
        areas.publish_area_recommendations(
            lake, runs, places, features, rules, table(spark, "holidays", [])
        )
        return collect_sorted(
            lake.read(catalog.AREA_RECOMMENDATIONS), "area_id", "nama_tempat"
        )

    assert publish_and_read(
        *(element("old", "gym", area_id=area) for area in (1, 2, 3, 4))
    ) == [(1, "old"), (2, "old"), (3, "old")]
    assert publish_and_read(
        element("new", "gym"),
        element(None, area_id=2),
        element("no match", "bank", area_id=3),
    ) == [(1, "new"), (2, "old")]
