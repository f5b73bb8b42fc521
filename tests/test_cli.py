import pytest

from placelake.cli import main
from placelake.lake import catalog
from placelake.plans.definitions import get_all_queries
from placelake.streaming.sinks import read_appended
from tests import town
from tests.helpers import (
    at,
    element,
    make_map_file,
    make_request,
    collect_sorted,
    run,
    table,
    write_tables,
)


def test_end_to_end_from_raw_files_to_served_picks(spark, lake, tmp_path, capsys):
    files = {
        "survey": town.SURVEY_CSV,
        "places": town.MAP_JSON,
        "rules": town.RULES_CSV,
        "holidays": town.CALENDAR_JSON,
    }
    files["weather"] = town.RAINY_MONDAY_EVENING_RUN[-1].encode()
    for source, content in files.items():
        (tmp_path / source).write_bytes(content)
    main(
        [
            "refresh",
            "--lake",
            lake.root,
            "--as-of",
            "2024-01-08T18:00+08:00",
            *(f"--{s}={tmp_path / s}" for s in files),
        ]
    )

    main(
        [
            "sql",
            "--lake",
            lake.root,
            "SELECT concat(count(*), ' in ', max(main)) FROM recommendations, context_weather",
        ]
    )
    assert "11 in Rain" in capsys.readouterr().out

    table(spark, "pick_requests", [make_request(1, at(), "Creative")]).write.parquet(
        f"{tmp_path}/requests"
    )
    main(
        [
            "serve",
            "--lake",
            lake.root,
            "--requests",
            f"{tmp_path}/requests",
            "--output",
            f"{tmp_path}/picks",
        ]
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/picks"), "nama_tempat", "area_mode"
    ) == [("Kopi A", "INDOOR MODE")]

    table(spark, "run_contexts", [run(7, at(180, days=-7))]).write.parquet(
        f"{tmp_path}/inbox/run_contexts"
    )
    main(["backfill", "--lake", lake.root, "--runs", f"{tmp_path}/inbox/run_contexts"])
    main(
        [
            "sql",
            "--lake",
            lake.root,
            "SELECT concat(count(*), ' on ', max(local_date)) FROM recommendation_history",
        ]
    )
    assert "6 on 2024-01-01" in capsys.readouterr().out

    main(
        [
            "stream",
            "allowed-categories",
            "--lake",
            lake.root,
            "--inbox",
            f"{tmp_path}/inbox",
            "--once",
        ]
    )
    assert set(
        collect_sorted(
            read_appended(lake, catalog.ALLOWED_CATEGORIES), "context_id", "rule_id"
        )
    ) == {(7, 4)}


def test_loads_all_files_with_same_name_and_orders_rules_by_path(spark, lake, tmp_path):
    for name in "cab":
        (tmp_path / name).mkdir()
        (tmp_path / name / "map.json").write_bytes(make_map_file(name))
        (tmp_path / name / "rules.csv").write_text(f"phase_name\n{name}")
    main(
        [
            "refresh",
            "--lake",
            lake.root,
            "--places",
            f"{tmp_path}/?/map.json",
            "--rules",
            f"{tmp_path}/?/rules.csv",
        ]
    )
    assert collect_sorted(lake.read(catalog.LOCATIONS), "nama_tempat") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_sorted(lake.read(catalog.RULES_DATA), "rule_id", "phase_name") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_invalid_path_exits_with_error_message(spark, lake):
    with pytest.raises(SystemExit, match="Path does not exist"):
        main(["refresh", "--lake", lake.root, "--tables", f"{lake.root}-missing"])
    with pytest.raises(SystemExit, match="no tables"):
        main(["sql", "--lake", lake.root, "SELECT * FROM recommendations"])


def test_queries_are_listed_and_run_by_name(spark, data_dir, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        get_all_queries()
    )
    main(["query", "gold_features", "--tables", data_dir])
    assert "Social Butterfly" in capsys.readouterr().out


def test_refresh_requires_inputs(lake, capsys):
    with pytest.raises(SystemExit):
        main(["refresh", "--lake", lake.root])
    assert "--places and --rules" in capsys.readouterr().err


def test_publishes_and_serves_areas_with_custom_settings(spark, lake, tmp_path):
    tables = {
        "map_elements": [element("Bank", "bank"), element("Gym", "gym")],
        "survey_responses": [
            {"response_id": 1, "area_id": 1, "sporty_fisik_cowo": "kuat"}
        ],
        "run_contexts": [run(1, at())],
        "time_rules": [(1, "Senin", 0, 1, None, None, None, "Uang")],
        "pick_requests": [make_request(1, at())],
    }
    tables_dir = write_tables(spark, tmp_path / "tables", tables)
    (tmp_path / "labels").write_text("label,kategori\nuang,bank\nuang,gym\n")
    (tmp_path / "affinities").write_text("archetype,kategori\nSporty,bank\n")
    lookup_args = [f"--{name}={tmp_path / name}" for name in ("labels", "affinities")]
    main(
        [
            "areas",
            "--lake",
            lake.root,
            "--tables",
            tables_dir,
            "--zone",
            "UTC",
            *lookup_args,
        ]
    )
    main(["expire", "--lake", lake.root])
    requests_arg = f"--requests={tables_dir}/pick_requests.parquet"
    main(
        [
            "serve",
            "--by-area",
            "--lake",
            lake.root,
            requests_arg,
            "--output",
            f"{tmp_path}/picks",
        ]
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/picks"), "archetype", "nama_tempat"
    ) == [("Sporty", "Bank")]
