"""Tests that the lake writes only changed rows and expires only data that is safe to delete."""

from pathlib import Path

import pytest

from placelake.jobs import incremental, silver
from placelake.jobs.retention import expire_lake
from placelake.lake import Lake, Table, catalog, store
from placelake.plans.ingestion.queries import lake_retention
from tests.helpers import at, run_reference_sql, element, make_df, collect_sorted, table

UNPARTITIONED_TABLE = Table("gold", "plain", "key int")
PARTITIONED_TABLE = Table("gold", "split", "key int, value int", partition_by="key")


def count_stored_rows(lake, lake_table):
    return lake.read_stored(lake_table).count()


def test_bronze_stores_only_changed_files_and_drops_deleted_files(spark, lake):
    def ingest_files(**contents):
        files = [
            (ord(path), "survey", path, "bundled", at(), None, content)
            for path, content in contents.items()
        ]
        current_files = collect_sorted(
            silver.ingest_raw_files(lake, table(spark, "landed_files", files * 2)),
            "path",
            "content",
        )
        assert current_files == sorted(contents.items())
        return lake.read_stored(catalog.RAW_FILES).filter("content IS NOT NULL").count()

    assert [
        ingest_files(a=b"1", b=b"2"),
        ingest_files(a=b"1", b=b"2"),
        ingest_files(a=b"1", b=b"3"),
        ingest_files(b=b"3"),
        ingest_files(a=b"1"),
    ] == [2, 2, 3, 3, 4]
    assert expire_lake(lake) == []
    assert ingest_files(a=b"1") == count_stored_rows(lake, catalog.RAW_FILES) == 1


def test_small_batch_writes_only_its_rows_and_stays_idempotent_after_expiry(
    spark, lake
):
    def merge_batch(batch_id, num_rows, **overrides):
        elements_df = table(
            spark,
            "map_elements",
            [element(f"Kopi {i}", element_id=i, **overrides) for i in range(num_rows)],
        )
        incremental.upsert_elements(lake, elements_df)
        incremental.merge_place_scores(lake, elements_df, batch_id)
        return count_stored_rows(lake, catalog.ELEMENTS), count_stored_rows(
            lake, catalog.PLACE_SCORES
        )

    assert [
        merge_batch("all", 500),
        merge_batch("few", 20, version=2),
        merge_batch("all", 500),
    ] == [(500, 500), *[(520, 520)] * 2]
    rows_before_expiry = [
        collect_sorted(lake.read(lake_table))
        for lake_table in (catalog.ELEMENTS, catalog.PLACE_SCORES)
    ]
    expire_lake(lake)
    assert merge_batch("few", 20, version=2) == (500, 500)
    assert [
        collect_sorted(lake.read(lake_table))
        for lake_table in (catalog.ELEMENTS, catalog.PLACE_SCORES)
    ] == rows_before_expiry


def test_appends_are_compacted_periodically(spark, lake, monkeypatch):
    monkeypatch.setattr(store, "MAX_ADDITIONS", 2)
    for value in range(7):
        lake.once(f"d{value}").append(
            PARTITIONED_TABLE, make_df(spark, PARTITIONED_TABLE.schema, [(1, value)])
        )
        assert len(lake.read(PARTITIONED_TABLE).inputFiles()) <= 3
    assert collect_sorted(lake.read(PARTITIONED_TABLE)) == [
        (1, value) for value in range(7)
    ]


def test_expiry_bounds_revision_count_and_keeps_recent_snapshots_readable(spark, lake):
    snapshot_dfs = []
    for key in range(10):
        lake.write(
            UNPARTITIONED_TABLE, make_df(spark, UNPARTITIONED_TABLE.schema, [(key,)])
        )
        snapshot_dfs.append(lake.read(UNPARTITIONED_TABLE))
        lake.expire(store.RETAINED_WRITES)
    assert count_stored_rows(lake, UNPARTITIONED_TABLE) == 3 and collect_sorted(
        snapshot_dfs[7]
    ) == [(7,)]


def test_expiry_deletes_only_overwritten_partitions(spark, lake):
    lake.write(
        PARTITIONED_TABLE, make_df(spark, PARTITIONED_TABLE.schema, [(1, 1), (2, 2)])
    )
    lake.write(PARTITIONED_TABLE, make_df(spark, PARTITIONED_TABLE.schema, [(1, 3)]))
    lake.expire()
    assert (
        collect_sorted(lake.read(PARTITIONED_TABLE)) == [(1, 3), (2, 2)]
        and count_stored_rows(lake, PARTITIONED_TABLE) == 2
    )


def test_expiry_reports_but_keeps_revisions_with_earlier_run_or_external_files(
    spark, lake
):
    holidays_table = catalog.GOLD_HOLIDAYS
    table_dir = Path(lake.folder(catalog.GOLD_HOLIDAYS).uri)
    lake.empty(holidays_table).write.parquet(f"{table_dir}/revision=00000001-yesterday")
    for _ in range(3):
        lake.write(holidays_table, lake.empty(holidays_table))
    for external_file in (
        table_dir / "notes.txt",
        table_dir / "revision=00000002" / "notes.txt",
    ):
        external_file.write_text("not the lake's")
    assert expire_lake(lake) == [
        f"{table_dir}/revision=00000002",
        f"{table_dir}/revision=00000001-yesterday",
    ]
    assert sorted(path.name for path in table_dir.glob("[!_]*")) == [
        "notes.txt",
        "revision=00000001-yesterday",
        "revision=00000002",
        "revision=00000004",
    ]


@pytest.mark.parametrize("name", ["my [lake]", "{a,b}*"])
def test_glob_characters_in_lake_root_are_treated_literally(spark, tmp_path, name):
    Lake(spark, f"{tmp_path}/a").write(
        UNPARTITIONED_TABLE, make_df(spark, UNPARTITIONED_TABLE.schema, [(1,)])
    )
    lake = Lake(spark, f"{tmp_path}/{name}")
    assert not lake.exists(UNPARTITIONED_TABLE)
    lake.write(UNPARTITIONED_TABLE, make_df(spark, UNPARTITIONED_TABLE.schema, [(2,)]))
    assert lake.exists(UNPARTITIONED_TABLE)


def test_sample_lake_stores_only_current_rows_after_expiry(spark, data_dir):
    stats_by_table = {
        name: stats for name, *stats in collect_sorted(lake_retention(spark, data_dir))
    }
    assert len(stats_by_table) == 10 and all(
        n_rows == n_stored_rows > 0
        for n_rows, n_stored_rows, _ in stats_by_table.values()
    )
    for name, sql_name in (
        ("bronze_files", "bronze_landing"),
        ("locations", "silver_locations"),
    ):
        assert stats_by_table[name][0] == run_reference_sql(data_dir, sql_name).num_rows
    scores = run_reference_sql(data_dir, "place_scores")["score"].to_pylist()
    assert stats_by_table["place_scores"] == [len(scores), len(scores), sum(scores)]
