from pathlib import Path
from types import SimpleNamespace

import pytest

from placelake.lake import Lake, Table, catalog
from placelake.lake.scratch import materialize, scratch_scope
from tests.helpers import make_df, collect_sorted, settings

UNPARTITIONED_TABLE = Table("gold", "plain", "key int, value string")
PARTITIONED_TABLE = Table(
    "gold", "split", UNPARTITIONED_TABLE.schema, partition_by="key"
)
BUCKETED_TABLE = Table("gold", "bucketed", UNPARTITIONED_TABLE.schema, bucket_by="key")


def create_key_value_df(spark, *rows):
    return make_df(spark, UNPARTITIONED_TABLE.schema, rows)


def failing(spark):
    return spark.range(4).selectExpr(
        "int(id) AS key", "if(id = 3, raise_error('disk full'), 'half') AS value"
    )


def test_read_missing_table_returns_empty_df_with_schema(lake):
    df = lake.read(catalog.GOLD_HOLIDAYS)
    assert (df.dtypes, df.count(), lake.exists(catalog.GOLD_HOLIDAYS)) == (
        [("date", "date"), ("name", "string")],
        0,
        False,
    )


def test_read_raises_on_corrupt_files(spark, lake):
    lake.write(UNPARTITIONED_TABLE, create_key_value_df(spark, (1, "a")))
    for part_file in Path(lake.root).rglob("*.parquet"):
        part_file.write_bytes(b"corrupted on purpose for this test")
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}), pytest.raises(
        Exception, match="FAILED_READ_FILE"
    ):
        lake.read(UNPARTITIONED_TABLE).count()


def test_read_raises_when_committed_revision_has_no_data_files(spark, lake):
    revision_dir = Path(lake.folder(UNPARTITIONED_TABLE).uri, "revision=00000001")
    revision_dir.mkdir(parents=True)
    (revision_dir / "_SUCCESS").touch()
    with pytest.raises(OSError, match="no files"):
        lake.read(UNPARTITIONED_TABLE)


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_read_raises_on_data_outside_revision_directories(spark, lake, partition_by):
    create_key_value_df(spark, (1, "a")).write.parquet(
        lake.folder(UNPARTITIONED_TABLE).uri, partitionBy=partition_by
    )
    with pytest.raises(OSError, match="outside its revisions"):
        lake.read(UNPARTITIONED_TABLE)


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, lake):
    lake.write(UNPARTITIONED_TABLE, create_key_value_df(spark, (1, "old")))
    snapshot_df = lake.read(UNPARTITIONED_TABLE)
    lake.write(
        UNPARTITIONED_TABLE, snapshot_df.selectExpr("key + 1 AS key", "'new' AS value")
    )
    assert (
        collect_sorted(snapshot_df),
        collect_sorted(lake.read(UNPARTITIONED_TABLE)),
    ) == ([(1, "old")], [(2, "new")])


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_failed_write_raises_and_leaves_table_unchanged(spark, lake, table):
    lake.write(table, create_key_value_df(spark, (1, "old")))
    with pytest.raises(Exception, match="disk full"):
        lake.once("second").write(table, failing(spark), replacing=["1"])
    assert collect_sorted(lake.read(table)) == [(1, "old")]
    lake.once("second").write(table, create_key_value_df(spark, (1, "new")))
    assert collect_sorted(lake.read(table)) == [(1, "new")]


def test_read_ignores_revision_without_success_marker(spark, lake):
    lake.write(UNPARTITIONED_TABLE, create_key_value_df(spark, (1, "old")))
    uncommitted_writer = create_key_value_df(spark, (2, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(
        (lake.folder(UNPARTITIONED_TABLE) / "revision=00000002-second").uri
    )
    assert collect_sorted(lake.read(UNPARTITIONED_TABLE)) == [(1, "old")]
    assert not lake.once("second").already_has(UNPARTITIONED_TABLE)


def test_write_is_idempotent_per_batch_id(spark, lake):
    for batch_id, value in (("a", "first"), ("b-a", "second"), ("a", "replayed")):
        lake.once(batch_id).write(
            UNPARTITIONED_TABLE, create_key_value_df(spark, (1, value))
        )
    assert collect_sorted(lake.read(UNPARTITIONED_TABLE)) == [(1, "second")]
    with pytest.raises(ValueError):
        lake.once("../elsewhere")


def test_publish_guarded_writes_empty_table_only_when_guard_has_rows(spark, lake):
    lake.write(UNPARTITIONED_TABLE, create_key_value_df(spark, (1, "old")))
    assert not lake.publish_guarded(
        UNPARTITIONED_TABLE,
        create_key_value_df(spark),
        guard=create_key_value_df(spark),
    )
    assert collect_sorted(lake.read(UNPARTITIONED_TABLE)) == [(1, "old")]
    assert lake.publish_guarded(
        UNPARTITIONED_TABLE,
        create_key_value_df(spark),
        guard=create_key_value_df(spark, (1, "x")),
    )
    assert collect_sorted(lake.read(UNPARTITIONED_TABLE)) == []


def test_upsert_rewrites_only_affected_partitions_and_can_empty_a_partition(
    spark, lake
):
    lake.write(
        PARTITIONED_TABLE, create_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"))
    )
    lake.write(PARTITIONED_TABLE, create_key_value_df(spark, (3, "d")))
    unaffected_files = lake.read(PARTITIONED_TABLE, ["3"]).inputFiles()
    replaced_df = create_key_value_df(spark, (1, "a"), (2, "c"), (4, "E"))
    lake.upsert(
        PARTITIONED_TABLE,
        create_key_value_df(spark, (1, "A"), (4, "E")),
        ["key", "value"],
        replacing=replaced_df,
    )
    assert collect_sorted(lake.read(PARTITIONED_TABLE)) == [
        (1, "A"),
        (1, "b"),
        (3, "d"),
        (4, "E"),
    ]
    assert lake.read(PARTITIONED_TABLE, ["3"]).inputFiles() == unaffected_files
    assert (
        collect_sorted(lake.read(PARTITIONED_TABLE, ["2"]))
        == collect_sorted(lake.read(PARTITIONED_TABLE, []))
        == []
    )
    assert lake.superseded(PARTITIONED_TABLE) == [
        (lake.folder(PARTITIONED_TABLE) / "revision=00000001").uri
    ]


def test_bucketed_table_keeps_bucket_count_when_lake_config_changes(spark, lake):
    Lake(spark, lake.root, buckets=5).upsert(
        BUCKETED_TABLE,
        create_key_value_df(spark, *((key, "old") for key in range(50))),
        ["key"],
    )
    files_before = set(lake.read(BUCKETED_TABLE).inputFiles())
    Lake(spark, lake.root, buckets=3).upsert(
        BUCKETED_TABLE, create_key_value_df(spark, (7, "new")), ["key"]
    )
    assert collect_sorted(lake.read(BUCKETED_TABLE)) == [
        (key, "new" if key == 7 else "old") for key in range(50)
    ]
    assert (
        len(files_before) == 5
        and len(files_before & set(lake.read(BUCKETED_TABLE).inputFiles())) == 4
    )


def test_write_rejects_df_missing_a_schema_column(spark, lake):
    with pytest.raises(Exception, match="value"):
        lake.write(
            UNPARTITIONED_TABLE, create_key_value_df(spark, (1, "a")).drop("value")
        )


def test_lake_root_accepts_uri_with_spaces(spark, tmp_path):
    lake = Lake(spark, f"file://{tmp_path}/my lake/")
    lake.upsert(PARTITIONED_TABLE, create_key_value_df(spark, (1, "a")), ["key"])
    assert collect_sorted(lake.read(PARTITIONED_TABLE)) == [(1, "a")]


def test_scratch_scope_cleans_up_only_its_own_directories(spark, tmp_path):
    (tmp_path / "someone-elses").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            outer_df = materialize(create_key_value_df(spark, (1, "a")))
            with scratch_scope():
                materialize(outer_df)
                assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 2 and collect_sorted(outer_df) == [(1, "a")]


def test_temporary_lake_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Lake.temporary(SimpleNamespace(conf={}, sparkContext=spark_context))
