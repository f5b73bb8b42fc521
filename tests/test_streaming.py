"""Tests for the streaming jobs with late, duplicate and out-of-order data, restarting before every batch."""

import pytest

from placelake.jobs import gold
from placelake.jobs.dashboard import serve_area_requests
from placelake.jobs.refresh import publish_config, refresh_gold, refresh_lake
from placelake.lake import Lake, catalog
from placelake.lake.scratch import scratch_scope
from placelake.operators.places import valid_places
from placelake.plans.ingestion.queries import lake_refresh
from placelake.plans.recommendations.queries import gold_recommendations
from placelake.plans.streams.queries import stream_lake_refresh, stream_refresh
from placelake.sources.tables import Inputs, read_stream
from placelake.streaming import files, ingest, requests, runs
from placelake.streaming.replay import replay
from placelake.vocabulary import (
    DEFAULT_SEED,
    FAIR_WEATHER_BORDER_COLOR,
    METHOD_FALLBACK,
    METHOD_PERSONALIZED,
    RAIN_BORDER_COLOR,
)
from tests import town
from tests.helpers import (
    at,
    run_reference_sql,
    element,
    failing_writes,
    make_map_file,
    published,
    make_request,
    collect_sorted,
    run,
    table,
)


@pytest.fixture
def feed(spark, lake, tmp_path):
    """Return a function that appends rows to the named tables' source directories and runs a job until caught up."""

    def append_and_run(start_job, **rows_by_table):
        for name, rows in rows_by_table.items():
            (tmp_path / name).mkdir(exist_ok=True)
            if rows:
                table(spark, name, rows).write.mode("append").parquet(
                    str(tmp_path / name)
                )
        streams = [
            read_stream(spark, name, str(tmp_path / name)) for name in rows_by_table
        ]
        start_job(*streams, lake, interval=None).awaitTermination()

    return append_and_run


def test_refresh_publishes_only_newer_runs_and_rereads_lake(
    spark, lake, feed, monkeypatch
):
    def publish_place(name):
        gold.publish_locations(
            lake, valid_places(table(spark, "map_elements", [element(name, "park")]))
        )

    def read_recommendations():
        return set(
            collect_sorted(
                lake.read(catalog.RECOMMENDATIONS),
                "context_id",
                "nama_tempat",
                "warna_border",
            )
        )

    feed(runs.start_refresh, run_contexts=[run(1, at())])
    assert not lake.exists(catalog.RECOMMENDATIONS)
    publish_place("first")
    feed(runs.start_refresh, run_contexts=[run(3, at(30), "Rain"), run(2, at(30))])
    publish_place("second")
    feed(runs.start_refresh, run_contexts=[run(9, at(29)), run(3, at(30), "Rain")])
    assert read_recommendations() == {(3, "first", RAIN_BORDER_COLOR)}
    with failing_writes(monkeypatch, catalog.CONTEXT_WEATHER):
        feed(runs.start_refresh, run_contexts=[run(4, at(30), None)])
    feed(runs.start_refresh, run_contexts=[])
    assert read_recommendations() == {(4, "second", FAIR_WEATHER_BORDER_COLOR)}
    assert collect_sorted(lake.read(catalog.CONTEXT_WEATHER), "context_id", "main") == [
        (4, "Clouds")
    ]


def test_streaming_refresh_matches_batch_for_latest_run(spark, any_dir):
    *_, (_, context_id, ts, main) = collect_sorted(
        run_reference_sql(any_dir, "context_weather"),
        "is_current",
        "context_id",
        "ts",
        "main",
    )
    seed = gold.derive_run_seed(DEFAULT_SEED, ts, context_id)
    expected = collect_sorted(
        gold_recommendations(spark, any_dir, as_of=ts, weather=main, seed=seed)
    )
    assert collect_sorted(stream_refresh(spark, any_dir)) == [
        (context_id, ts, *row) for row in expected
    ]


def test_late_run_does_not_overwrite_newer_weather(lake, feed):
    feed(
        runs.start_latest_weather,
        run_contexts=[run(1, at(30), None), run(2, at(), area_id=2)],
    )
    feed(
        runs.start_latest_weather,
        run_contexts=[run(3, at(), "Rain"), run(4, at(), "Rain", area_id=2)],
    )
    assert collect_sorted(lake.read(catalog.AREA_WEATHER), "context_id", "main") == [
        (1, "Clouds"),
        (4, "Rain"),
    ]


def test_job_processes_live_data_after_historical_replay(spark, lake, feed, tmp_path):
    history = [element("Kopi", fetched_at=at(days=day)) for day in range(6)]
    table(spark, "map_elements", history).write.parquet(
        f"{tmp_path}/history/map_elements.parquet"
    )
    with scratch_scope():
        replay(
            ingest.start_top_places,
            Inputs(spark, f"{tmp_path}/history"),
            lake,
            "map_elements",
        )
    assert len(lake.superseded(catalog.GOLD_LOCATIONS)) == 2
    feed(ingest.start_top_places, map_elements=[element("Kopi")])
    assert collect_sorted(lake.read(catalog.GOLD_LOCATIONS), "score") == [(7,)]


def test_job_with_trigger_interval_keeps_running(spark, lake, tmp_path):
    query = runs.start_latest_weather(
        read_stream(spark, "run_contexts", f"{tmp_path}/in*"), lake, "100 milliseconds"
    )
    try:
        for context_id in (1, 2):
            table(spark, "run_contexts", [run(context_id, at())]).write.parquet(
                f"{tmp_path}/ready"
            )
            (tmp_path / "ready").rename(tmp_path / f"in{context_id}")
            query.processAllAvailable()
            assert collect_sorted(lake.read(catalog.AREA_WEATHER), "context_id") == [
                (context_id,)
            ]
    finally:
        query.stop()


def test_higher_priority_snapshot_overwrites_path_even_without_valid_rows(
    lake, feed, monkeypatch
):
    def make_snapshot(file_id, path, origin, content):
        return file_id, "places", path, origin, at(), 200, content

    def read_locations_and_quarantine():
        quarantined = collect_sorted(
            lake.read(catalog.get_quarantine_table(catalog.LOCATIONS_BY_PATH)),
            "file_id",
        )
        return (
            collect_sorted(lake.read(catalog.LOCATIONS_BY_PATH), "path", "nama_tempat"),
            quarantined,
        )

    job = files.start_location_ingest
    truncated_json = make_map_file("x")[:-1]
    feed(
        job,
        landed_files=[
            make_snapshot(1, "a", "leftover", make_map_file("a1", "a2")),
            make_snapshot(2, "b", "bundled", make_map_file("b")),
        ],
    )
    with failing_writes(monkeypatch, catalog.LOADED_SNAPSHOTS):
        feed(
            job,
            landed_files=[
                make_snapshot(3, "a", "bundled", truncated_json),
                make_snapshot(4, "b", "download", truncated_json),
            ],
        )
    feed(
        job,
        landed_files=[
            make_snapshot(5, "a", "leftover", make_map_file("worse")),
            make_snapshot(2, "b", "bundled", make_map_file("b")),
        ],
    )
    assert read_locations_and_quarantine() == ([("b", "b")], [(3,)])
    feed(
        job, landed_files=[make_snapshot(6, "a", "download", make_map_file("best"))] * 2
    )
    assert read_locations_and_quarantine() == ([("a", "best"), ("b", "b")], [])


def test_place_enters_top_places_with_cumulative_score(lake, feed):
    other_places = [element(f"Kopi {i}") for i in range(300)]
    feed(
        ingest.start_top_places,
        map_elements=other_places * 3 + [element("Outsider")] * 2,
    )
    feed(ingest.start_top_places, map_elements=[element("Outsider")] * 2)
    top_places = collect_sorted(
        lake.read(catalog.GOLD_LOCATIONS), "position", "nama_tempat", "score"
    )
    assert (
        top_places[:2] == [(1, "Outsider", 4), (2, "Kopi 0", 3)]
        and len(top_places) == 300
    )


def test_counts_are_applied_exactly_once_after_write_failure(lake, feed, monkeypatch):
    response = {
        "response_id": 1,
        "area_id": 1,
        "active_fisik_cowo": "tinggi",
        "techie_fisik_cowo": "N/A",
    }
    for fail_after_write in (False, True):
        with failing_writes(monkeypatch, catalog.AREA_FEATURES, fail_after_write):
            feed(ingest.start_archetype_counts, survey_responses=[response])
        feed(ingest.start_archetype_counts, survey_responses=[])
    counts_df = lake.read(catalog.AREA_FEATURES)
    assert collect_sorted(
        counts_df.filter("NOT needs_fallback"), "archetype", "jumlah"
    ) == [("Active", 2), ("Healing", 2)]
    assert counts_df.count() == 8


def test_late_and_duplicate_requests_are_served_and_counted_once(spark, lake, feed):
    lake.write(catalog.RECOMMENDATIONS, published(spark, Sporty=2))
    late_request = (3, 1, 1, at(59), at(days=365), "Night Owl")
    for batch in (
        [make_request(1, at()), make_request(2, at(days=300))],
        [make_request(1, at()), late_request, late_request],
    ):
        feed(requests.start_serve_picks, pick_requests=batch)
        feed(requests.start_hourly_demand, pick_requests=[])
    assert collect_sorted(
        lake.read(catalog.SERVED_PICKS), "request_id", "position"
    ) == [(i, n) for i in (1, 2, 3) for n in (1, 2)]
    assert collect_sorted(lake.read(catalog.HOURLY_DEMAND)) == [
        (1, at(), "Sporty", 1, 0),
        (1, at(), "unknown", 1, 1),
        (1, at(days=300), "Sporty", 1, 0),
    ]


def test_late_request_merges_two_visits_across_midnight(lake, feed, monkeypatch):
    job = requests.start_visits
    feed(
        job,
        pick_requests=[
            make_request(1, at(-20)),
            make_request(2, at(40), "Techie"),
            make_request(3, at(70.01)),
            make_request(4, at(), session_id=None),
        ],
    )
    assert lake.read(catalog.VISITS).count() == 3
    with failing_writes(monkeypatch, catalog.VISITS, after_writing=True):
        feed(job, pick_requests=[make_request(5, at(10), ""), make_request(1, at(-20))])
    feed(job, pick_requests=[])
    assert collect_sorted(lake.read(catalog.VISITS)) == [
        (1, at(-20), at(40), 3, 2),
        (1, at(70.01), at(70.01), 1, 0),
    ]


def test_late_run_corrects_request_freshness(lake, feed):
    def read_freshness():
        return collect_sorted(
            lake.read(catalog.REQUEST_FRESHNESS),
            "request_id",
            "context_id",
            "age_seconds",
            "is_stale",
        )

    job = requests.start_request_freshness
    feed(
        job,
        pick_requests=[make_request(1, at(50)), make_request(2, at(50.01))],
        run_contexts=[run(7, at(50), area_id=2)],
    )
    assert read_freshness() == [(1, None, None, True), (2, None, None, True)]
    feed(job, pick_requests=[], run_contexts=[run(9, at(-10), None), run(8, at(-10))])
    assert read_freshness() == [(1, 9, 3600, False), (2, None, None, True)]
    feed(
        job,
        pick_requests=[make_request(1, at(50)), make_request(3, at(0.01))],
        run_contexts=[],
    )
    assert read_freshness() == [
        (1, 9, 3600, False),
        (2, None, None, True),
        (3, 9, 600, False),
    ]


def test_late_request_or_run_writes_only_affected_row(lake, feed):
    tables = (
        catalog.VISITS,
        catalog.HOURLY_DEMAND,
        catalog.seen_requests("visits"),
        catalog.REQUEST_FRESHNESS,
    )

    def feed_and_count_stored_rows(new_requests, late_runs):
        feed(requests.start_visits, pick_requests=new_requests)
        feed(requests.start_hourly_demand, pick_requests=[])
        feed(requests.start_request_freshness, pick_requests=[], run_contexts=late_runs)
        return [lake.read_stored(lake_table).count() for lake_table in tables]

    assert (
        feed_and_count_stored_rows(
            [make_request(i, at(90 * i), session_id=i % 7) for i in range(60)], []
        )
        == [60] * 4
    )
    assert feed_and_count_stored_rows(
        [make_request(99, at(1), session_id=0)], [run(1, at(80))]
    ) == [61, 61, 61, 62]
    assert lake.read(catalog.VISITS).count() == 60


@pytest.mark.parametrize(
    "job", [runs.start_latest_weather, runs.start_allowed_categories]
)
def test_new_checkpoint_on_existing_tables_raises(feed, tmp_path, monkeypatch, job):
    feed(job, run_contexts=[run(1, at())])
    monkeypatch.setattr(
        Lake, "checkpoint_location", lambda lake, name: f"{tmp_path}/reset"
    )
    with pytest.raises(RuntimeError, match="not its checkpoint"):
        feed(job, run_contexts=[run(2, at(30))])


def test_streaming_top_places_overwrite_batch_output(spark, lake, feed):
    gold.publish_locations(
        lake,
        valid_places(
            table(spark, "map_elements", [element("Kopi"), element("Gone")] * 5)
        ),
    )
    feed(ingest.start_top_places, map_elements=[element("Kopi")] * 2)
    assert collect_sorted(
        lake.read(catalog.GOLD_LOCATIONS), "nama_tempat", "score"
    ) == [("Kopi", 2)]


def test_skipped_run_is_processed_on_redelivery_and_tie_breaks_vary_by_run(
    spark, lake, feed
):
    def feed_and_read_recommendations(*new_runs):
        feed(runs.start_refresh, run_contexts=new_runs)
        return collect_sorted(
            lake.read(catalog.RECOMMENDATIONS),
            "archetype",
            "rank_urutan",
            "nama_tempat",
        )

    assert feed_and_read_recommendations(run(1, at())) == [] and not lake.exists(
        catalog.CONTEXT_WEATHER
    )
    gold.publish_locations(
        lake,
        valid_places(
            table(spark, "map_elements", [element(f"Kopi {i}") for i in range(20)])
        ),
    )
    first = feed_and_read_recommendations(run(1, at()))
    second = feed_and_read_recommendations(run(2, at(30)))
    assert len(first) == len(second) == 80 and first != second


def test_batch_and_stream_match_after_empty_survey(spark, lake, feed):
    later_run = run(2, at(630), "Rain")
    refresh_lake(town.build_raw_inputs(spark), lake)
    refresh_lake(town.build_raw_inputs(spark, survey=b""), lake)
    feed(runs.start_refresh, run_contexts=[later_run])
    streamed_rows = collect_sorted(lake.read(catalog.RECOMMENDATIONS))
    assert refresh_gold(table(spark, "run_contexts", [later_run]), lake) == 40
    assert collect_sorted(lake.read(catalog.RECOMMENDATIONS)) == streamed_rows


def test_new_files_update_recommendations_without_new_run(
    spark, lake, feed, monkeypatch
):
    def make_snapshot(file_id, source, content):
        return file_id, source, "same path", "bundled", at(file_id), None, content

    def feed_and_read_top_sporty(new_files, new_runs=()):
        feed(files.start_lake_refresh, landed_files=new_files, run_contexts=new_runs)
        top_ranked_df = lake.read(catalog.RECOMMENDATIONS).filter(
            "archetype = 'Sporty' AND rank_urutan = 1"
        )
        return collect_sorted(top_ranked_df, "context_id", "nama_tempat", "metode")

    publish_config(lake, town.build_raw_inputs(spark).bundled_files)
    assert (
        feed_and_read_top_sporty(
            [
                make_snapshot(1, "places", town.MAP_JSON),
                make_snapshot(2, "survey", town.SURVEY_CSV),
            ]
        )
        == []
    )
    assert feed_and_read_top_sporty([], [town.RAINY_MONDAY_EVENING_RUN]) == [
        (1, "Taman B", METHOD_PERSONALIZED)
    ]
    with failing_writes(monkeypatch, catalog.RECOMMENDATIONS):
        feed_and_read_top_sporty(
            [make_snapshot(3, "survey", b"sporty_fisik_cowo\nno other column")],
            [run(9, at())],
        )
    assert feed_and_read_top_sporty([make_snapshot(4, "places", b"{}")]) == [
        (1, "Kopi A", METHOD_FALLBACK)
    ]
    assert collect_sorted(lake.read(catalog.RAW_FILES), "file_id") == [(3,), (4,)]
    assert collect_sorted(
        lake.read(catalog.get_quarantine_table(catalog.SURVEY_BY_PATH)), "reason"
    ) == [("missing_column",)]


def test_streaming_lake_refresh_matches_full_refresh(spark, any_dir):
    streamed_df = stream_lake_refresh(spark, any_dir)
    assert collect_sorted(streamed_df.drop("context_id", "jumlah")) == collect_sorted(
        lake_refresh(spark, any_dir)
    )
    assert all(
        (count == 0) == (method == METHOD_FALLBACK)
        for count, method in collect_sorted(streamed_df, "jumlah", "metode")
    )


def test_new_data_updates_picks_only_for_affected_area(spark, lake, feed, monkeypatch):
    requests_df = table(
        spark,
        "pick_requests",
        [make_request(area, at(), area_id=area) for area in (1, 2)],
    )

    def feed_and_serve(elements=(), responses=(), new_runs=()):
        feed(
            ingest.start_area_refresh,
            map_elements=elements,
            survey_responses=responses,
            run_contexts=new_runs,
        )
        return collect_sorted(
            serve_area_requests(requests_df, lake),
            "area_id",
            "archetype",
            "nama_tempat",
        )

    other_area_pick = 2, "Sporty", "Warung"
    area_runs = [run(area, at(), area_id=area) for area in (1, 2)]
    assert feed_and_serve([element("Warung", area_id=2)], new_runs=area_runs) == [
        other_area_pick
    ]
    with failing_writes(monkeypatch, catalog.AREA_TOP_PLACES):
        feed_and_serve([element("Kopi")])
    assert feed_and_serve() == [(1, "Sporty", "Kopi"), other_area_pick]
    first_response = {"response_id": 1, "area_id": 1, "sporty_fisik_cowo": "kuat"}
    assert feed_and_serve([element("Kopi")], [first_response]) == [
        (1, "Active", "Kopi"),
        other_area_pick,
    ]
    assert set(
        collect_sorted(lake.read(catalog.AREA_RECOMMENDATIONS), "area_id", "score")
    ) == {(1, 2), (2, 1)}
