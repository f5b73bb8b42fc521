"""Test that each sketch-based estimate stays within its error bound of the exact result."""

from collections import Counter, defaultdict
from datetime import timedelta

from placelake.plans.places.queries import approx_distinct_places, approx_heavy_places
from placelake.plans.serving.queries import approx_rolling_sessions
from placelake.plans.weather.queries import approx_temperature_quantiles
from placelake.reports import map_quality
from tests.helpers import run_reference_sql, collect_sorted

LOCAL_UTC_OFFSET = timedelta(hours=8)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_distinct_place_counts_are_within_tolerance(spark, any_dir):
    places_by_category = defaultdict(list)
    for category, *place in collect_sorted(
        run_reference_sql(any_dir, "valid_places"),
        "kategori",
        "nama_tempat",
        "lat",
        "lon",
    ):
        places_by_category[category].append(tuple(place))
    for category, n_rows, n_places, n_names in collect_sorted(
        approx_distinct_places(spark, any_dir)
    ):
        places = places_by_category.pop(category)
        assert (
            n_rows == len(places)
            and is_within_tolerance(n_places, len(set(places)))
            and is_within_tolerance(n_names, len({p[0] for p in places}))
        )
    assert not places_by_category


def test_heavy_hitters_match_exact_counts(spark, any_dir):
    scored_places = collect_sorted(run_reference_sql(any_dir, "place_scores"))
    total = sum(place[4] for place in scored_places)
    heavy_hitters = [
        (*place, total) for place in scored_places if place[4] * 500 >= total
    ]
    assert (
        heavy_hitters
        and collect_sorted(approx_heavy_places(spark, any_dir)) == heavy_hitters
    )


def test_sketches_handle_high_cardinality_input(spark):
    name_expr = "if(id % 500 = 0, 'spread out', if(id < 1003, 'all at once', string(id))) AS nama_tempat"
    locations = spark.range(500_000, numPartitions=7).selectExpr(
        "'cafe' AS kategori", name_expr, "1D AS lat", "1D AS lon"
    )
    assert collect_sorted(
        map_quality.find_heavy_hitters(locations), "nama_tempat", "approx_score"
    ) == [("all at once", 1000), ("spread out", 1000)]
    assert is_within_tolerance(
        map_quality.estimate_distinct_places(locations).first().approx_places, 498_002
    )


def test_temperature_quantiles_are_within_rank_error(spark, any_dir):
    temps_by_hour = defaultdict(list)
    for ts, temp, is_default in collect_sorted(
        run_reference_sql(any_dir, "context_weather"), "ts", "temp", "is_default"
    ):
        if not is_default:
            temps_by_hour[(ts + LOCAL_UTC_OFFSET).hour].append(temp)
    for hour, n, *estimates in collect_sorted(
        approx_temperature_quantiles(spark, any_dir)
    ):
        temps = temps_by_hour.pop(hour)
        assert (
            n == len(temps)
            and estimates == sorted(estimates)
            and set(estimates) <= set(temps)
        )
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert sum(temp < estimate for temp in temps) <= (quantile + 0.01) * n + 1
            assert sum(temp <= estimate for temp in temps) >= (quantile - 0.01) * n - 1
    assert not temps_by_hour


def test_rolling_session_counts_are_within_tolerance(spark, any_dir):
    request_counts = Counter()
    sessions = defaultdict(set)
    for area, ts, session in collect_sorted(
        run_reference_sql(any_dir, "distinct_requests"), "area_id", "ts", "session_id"
    ):
        request_counts[area, (ts + LOCAL_UTC_OFFSET).date()] += 1
        sessions[area, (ts + LOCAL_UTC_OFFSET).date()] |= {session} - {None}
    for area, day, n_requests, daily_estimate, weekly_estimate in collect_sorted(
        approx_rolling_sessions(spark, any_dir)
    ):
        weekly_sessions = set().union(
            *(sessions[area, day - timedelta(days=days_ago)] for days_ago in range(7))
        )
        assert n_requests == request_counts.pop((area, day))
        assert is_within_tolerance(
            daily_estimate, len(sessions[area, day])
        ) and is_within_tolerance(weekly_estimate, len(weekly_sessions))
    assert not request_counts
