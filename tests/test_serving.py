from collections import Counter, defaultdict

from placelake.jobs.dashboard import serve_requests
from placelake.lake import catalog
from placelake.operators import serving
from placelake.plans.recommendations.queries import gold_recommendations
from placelake.plans.serving.queries import serve_picks
from placelake.plans.streams.queries import stream_serve_picks
from tests.helpers import (
    at,
    run_reference_sql,
    make_df,
    published,
    make_request,
    collect_sorted,
    table,
)


def create_pick_requests(spark, *choices):
    return table(
        spark,
        "pick_requests",
        [make_request(i, at(), choice) for i, choice in enumerate(choices, 1)],
    )


def test_invalid_selection_resolves_to_first_available_option(spark):
    requests_df = create_pick_requests(spark, "Techie", None, "techie", "Global", "")
    resolved_df = serving.resolve_selection(
        requests_df, published(spark, Techie=1, Healing=1, Global=1)
    )
    assert [row[2:] for row in collect_sorted(resolved_df)] == [
        ("Techie", 2, "chosen")
    ] + [("Healing", 1, "replaced")] * 4
    resolved_df = serving.resolve_selection(requests_df, published(spark))
    assert [row[2:] for row in collect_sorted(resolved_df)][:3] == [
        ("Techie", 8, "chosen"),
        ("Sporty", 7, "default"),
        ("Active", 1, "replaced"),
    ]


def test_empty_recommendations_fall_back_to_global_list_when_available(spark):
    requests_df = create_pick_requests(spark, None, "Techie", "Global")
    columns = ("request_id", "archetype", "is_fallback")
    result_df = serving.lookup_recommendations(
        requests_df, published(spark, Sporty=1, Global=1)
    )
    assert collect_sorted(result_df, *columns) == [
        (1, "Sporty", False),
        (2, "Global", True),
        (3, "Global", False),
    ]
    result_df = serving.lookup_recommendations(requests_df, published(spark, Sporty=1))
    assert collect_sorted(result_df, *columns) == [(1, "Sporty", False)]


def test_serving_handles_missing_recommendations_and_weather_tables(spark, lake):
    duplicate_requests_df = create_pick_requests(spark, None).union(
        create_pick_requests(spark, None)
    )
    assert serve_requests(duplicate_requests_df, lake).count() == 0

    lake.write(catalog.RECOMMENDATIONS, published(spark, Sporty=3))
    picks_df = serve_requests(duplicate_requests_df, lake)
    assert collect_sorted(picks_df, "position", "role") == [
        (1, "hero"),
        (2, "alternative"),
        (3, "alternative"),
    ]
    panel_columns = ("maps_url", "temp_label", "title", "area_mode", "status")
    maps_url = "https://www.google.com/maps?q=-0.0000631,117.0"
    assert set(collect_sorted(picks_df, *panel_columns)) == {
        (maps_url, "0°C", "Offline", "OUTDOOR MODE", "Aman")
    }

    lake.write(
        catalog.CONTEXT_WEATHER,
        make_df(
            spark,
            catalog.CONTEXT_WEATHER.schema,
            [(1, 1, at(), "Rain", 25.5, "hujan deras")],
        ),
    )
    assert set(
        collect_sorted(serve_requests(duplicate_requests_df, lake), *panel_columns)
    ) == {(maps_url, "25.5°C", "Hujan Deras", "INDOOR MODE", "Waspada")}


def test_sampling_is_uniform_over_permutations(spark):
    requests_df = spark.range(72_000).selectExpr(
        "id AS request_id", "'Sporty' AS archetype"
    )
    picks_df = serving.pick_places(requests_df, published(spark, Sporty=6), seed=1)
    samples_by_request = defaultdict(list)
    for request_id, _, name in collect_sorted(
        picks_df, "request_id", "position", "nama_tempat"
    ):
        samples_by_request[request_id].append(name)
    counts = Counter(map(tuple, samples_by_request.values()))
    assert len(counts) == 720 and all(len(set(sample)) == 5 for sample in counts)
    # Chi-square with 719 degrees of freedom, within four standard deviations of its mean.
    assert 567 < sum((n - 100) ** 2 / 100 for n in counts.values()) < 871


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    requests_df = create_pick_requests(spark, *[None] * 50)
    recommendations_df = published(spark, Sporty=10)
    baseline = collect_sorted(
        serving.pick_places(requests_df, recommendations_df, seed=1)
    )
    assert baseline == collect_sorted(
        serving.pick_places(
            requests_df.repartition(7), recommendations_df.repartition(3), seed=1
        )
    )
    assert baseline != collect_sorted(
        serving.pick_places(requests_df, recommendations_df, seed=-(2**40))
    )


def test_batch_and_stream_serve_same_recommended_picks_for_all_requests(spark, any_dir):
    card_columns = (
        "archetype",
        "nama_tempat",
        "kategori",
        "lat",
        "lon",
        "pesan_strategi",
        "warna_border",
    )
    recommendations = collect_sorted(
        gold_recommendations(spark, any_dir), *card_columns
    )
    counts_by_archetype = Counter(archetype for archetype, *_ in recommendations)
    resolved = collect_sorted(
        run_reference_sql(any_dir, "resolve_selection"), "request_id", "archetype"
    )
    picks = serve_picks(spark, any_dir).toArrow()
    expected = [
        (i, archetype, n + 1)
        for i, archetype in resolved
        for n in range(min(5, counts_by_archetype[archetype]))
    ]
    assert collect_sorted(picks, "request_id", "archetype", "position") == expected
    assert set(collect_sorted(picks, *card_columns)) <= set(recommendations) and len(
        set(collect_sorted(picks, "request_id", *card_columns))
    ) == len(expected)
    streamed_df = stream_serve_picks(spark, any_dir)
    assert collect_sorted(streamed_df) == collect_sorted(picks, *streamed_df.columns)
