"""End-to-end tests for the lake refresh job."""

from datetime import datetime

import pytest

from placelake.jobs.refresh import RawInputs, refresh_gold, refresh_lake, refresh_silver
from placelake.lake import Lake, catalog
from placelake.lake.store import RETAINED_WRITES
from placelake.plans.ingestion import queries
from placelake.sources.tables import Inputs
from placelake.vocabulary import (
    ARCHETYPES,
    METHOD_FALLBACK,
    METHOD_PERSONALIZED,
    RAIN_ADVICE,
)
from tests import town
from tests.helpers import run_reference_sql, failing_writes, collect_sorted, run, table

CAFE_RECOMMENDATIONS = {
    "Creative": "Kopi A",
    "Social Butterfly": "Kopi A",
    "Religius": "Masjid C",
}
PARK_RECOMMENDATIONS = dict.fromkeys(["Active", "Healing", "Sporty"], "Taman B")


def read_refreshed_tables(lake):
    return {
        table.name: collect_sorted(lake.read(table))
        for table in catalog.REFRESHED_TABLES
    }


@pytest.fixture(scope="module")
def silver_lake(spark):
    lake = Lake.temporary(spark)
    refresh_silver(town.build_raw_inputs(spark), lake)
    return lake


@pytest.fixture(scope="module")
def uninterrupted(spark):
    lake = Lake.temporary(spark)
    refresh_lake(town.build_raw_inputs(spark), lake)
    return read_refreshed_tables(lake)


@pytest.mark.parametrize(
    ("instant", "weather", "personalized", "n_warnings"),
    [
        (
            datetime(2024, 1, 8, 10),
            "Rain",
            CAFE_RECOMMENDATIONS | PARK_RECOMMENDATIONS,
            5,
        ),
        (
            datetime(2024, 1, 8, 3),
            "Clouds",
            CAFE_RECOMMENDATIONS | {"Intellectual": "Pustaka D"},
            0,
        ),
        (datetime(2024, 1, 1, 3), "Drizzle", {"Religius": "Masjid C"}, 0),
        (datetime(2024, 1, 1, 16), "Rain", CAFE_RECOMMENDATIONS, 2),
        (datetime(2024, 1, 10, 3), None, {}, 0),
    ],
    ids=[
        "evening",
        "morning",
        "holiday",
        "midnight after the holiday",
        "no rule and no weather",
    ],
)
def test_refresh_gold_matches_hand_computed_results(
    spark, silver_lake, instant, weather, personalized, n_warnings
):
    published_count = refresh_gold(
        table(spark, "run_contexts", [run(1, instant, weather)]), silver_lake
    )
    rows = silver_lake.read(catalog.RECOMMENDATIONS).orderBy("rank_urutan").collect()
    assert published_count == len(rows) == len(personalized) + 5
    assert {
        row.archetype: row.nama_tempat
        for row in rows
        if row.metode == METHOD_PERSONALIZED
    } == personalized
    assert [
        (row.archetype, row.score) for row in rows if row.metode == METHOD_FALLBACK
    ] == [("Techie", n) for n in (3, 2, 1, 1, 1)]
    assert sum(row.pesan_strategi == RAIN_ADVICE for row in rows) == n_warnings


def test_explicit_timestamp_overrides_run_timestamp(spark, silver_lake):
    holiday_ts = datetime(2024, 1, 1, 3)
    assert (
        refresh_gold(
            table(spark, "run_contexts", [town.RAINY_MONDAY_EVENING_RUN]),
            silver_lake,
            holiday_ts,
        )
        == 6
    )
    assert refresh_gold(None, silver_lake, holiday_ts) == 6
    assert collect_sorted(
        silver_lake.read(catalog.CONTEXT_WEATHER), "main", "temp"
    ) == [("Clouds", 29.5)]


@pytest.mark.parametrize("run_name", [None, "nightly"])
@pytest.mark.parametrize(
    "failing",
    [catalog.LOCATIONS, catalog.RECOMMENDATIONS],
    ids=lambda table: table.name,
)
def test_retry_completes_failed_refresh(
    spark, lake, uninterrupted, monkeypatch, failing, run_name
):
    with failing_writes(monkeypatch, failing):
        refresh_lake(town.build_raw_inputs(spark), lake, run_name=run_name)
    assert not lake.exists(failing) and not lake.exists(catalog.RECOMMENDATIONS)
    survey_files = lake.read(catalog.SURVEY_DATA).inputFiles()
    assert refresh_lake(town.build_raw_inputs(spark), lake, run_name=run_name) == 11
    assert read_refreshed_tables(lake) == uninterrupted
    assert (lake.read(catalog.SURVEY_DATA).inputFiles() == survey_files) == (
        run_name is not None
    )


def test_handles_empty_inputs_after_successful_refresh(spark, lake, uninterrupted):
    refresh_lake(town.build_raw_inputs(spark), lake)

    assert refresh_lake(town.build_raw_inputs(spark, places=b"{}"), lake) is None
    assert read_refreshed_tables(lake) == uninterrupted | {"locations": []}

    assert refresh_lake(town.build_raw_inputs(spark, survey=b""), lake) == 5 * len(
        ARCHETYPES
    )
    assert set(collect_sorted(lake.read(catalog.RECOMMENDATIONS), "metode")) == {
        (METHOD_FALLBACK,)
    }
    assert (
        read_refreshed_tables(lake)["gold_features"] == uninterrupted["gold_features"]
    )

    all_archetypes_csv = (
        town.SURVEY_CSV.replace(b"Gender,", b"Gender,techie_fisik_cowo,techie_lokasi,")
        + b"\nt3,P"
        + b",x" * 14
    )
    assert (
        refresh_lake(
            town.build_raw_inputs(
                spark, survey=all_archetypes_csv, rules=b"day_category\n"
            ),
            lake,
        )
        == 0
    )
    assert (
        max(
            len(lake.superseded(refreshed_table))
            for refreshed_table in catalog.REFRESHED_TABLES
        )
        == RETAINED_WRITES
    )


def test_refresh_from_landed_files_matches_reference_and_queries(spark, any_dir):
    lake = Lake.temporary(spark)
    refresh_lake(RawInputs.from_tables(Inputs(spark, any_dir)), lake)
    tables = read_refreshed_tables(lake)
    assert tables["locations"] == collect_sorted(
        run_reference_sql(any_dir, "silver_locations")
    )
    assert collect_sorted(queries.lake_refresh(spark, any_dir)) == [
        row[2:] for row in tables["recommendations"]
    ]
    row_counts = collect_sorted(
        queries.lake_refresh_restart(spark, any_dir), "table_name", "n_rows"
    )
    assert dict(row_counts) == {
        name: len(rows) for name, rows in tables.items()
    } and all(tables.values())


def test_sql_views_expose_all_five_input_tables(spark, data_dir):
    assert dict(collect_sorted(queries.lake_sql_views(spark, data_dir))) == {
        "gold_locations": 300,
        "gold_features": run_reference_sql(data_dir, "gold_features").num_rows,
        "gold_rules": Inputs(spark, data_dir).time_rules.count(),
        "context_weather": 1,
        "gold_holidays": 0,
    }
