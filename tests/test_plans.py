"""Test that physical plans avoid the shuffles, reads and repeated work that would not scale to large inputs."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placelake.lake import catalog
from placelake.lake.raw_content import FILES_PER_BATCH
from placelake.lake.scratch import cached
from placelake.operators.recommend import recommend
from placelake.operators.serving import pick_places
from placelake.plans.definitions import get_all_queries
from placelake.plans.shared import build_deterministic_timetable
from placelake.sources.snapshots import select_snapshot_metadata, select_snapshot
from placelake.sources.survey_files import load_survey
from placelake.sources.tables import Inputs
from tests.helpers import NO_BROADCAST_CONF, get_executed_plan, published, settings

QUERIES = get_all_queries()


@pytest.fixture(autouse=True)
def as_if_tables_were_large(spark):
    with settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield


def get_plan_above_scan(plan: str, table_name: str) -> str:
    """Return the plan text above the first file scan, asserting that the scan reads ``table_name``."""
    above_scan, _, scan = plan.partition("FileScan")
    assert f"{table_name}.parquet" in scan.splitlines()[0]
    return above_scan


def test_recommend_does_not_shuffle_run_contexts(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    contexts = inputs.run_contexts.selectExpr("ts", "'Rain' AS main")
    plan = get_executed_plan(
        recommend(contexts, build_deterministic_timetable(inputs), inputs.holidays)
    )
    assert "Exchange" not in get_plan_above_scan(plan, "run_contexts")


def test_pick_places_does_not_shuffle_requests(spark, data_dir):
    plan = get_executed_plan(
        pick_places(
            Inputs(spark, data_dir).pick_requests, published(spark, Sporty=3), seed=1
        )
    )
    assert "Exchange" not in get_plan_above_scan(plan, "pick_requests")


def test_top_places_applies_partial_limit_before_shuffling_by_area(spark, data_dir):
    plan = get_executed_plan(QUERIES["area_top_places"](spark, data_dir))
    assert re.search(
        r"Exchange hashpartitioning\(area_id#\d+L, \d+\).*\n.*WindowGroupLimit .* 300, Partial",
        plan,
    )
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize(
    ("name", "read"),
    [
        ("allowed_categories", "struct<context_id:bigint,ts:timestamp_ntz>"),
        (
            "place_scores",
            "struct<lat:double,lon:double,center:struct<lat:double,lon:double>,tags:map<string,string>>",
        ),
        (
            "approx_temperature_quantiles",
            "EqualTo(status,200)], ReadSchema: struct<ts:timestamp_ntz,status:int,body:",
        ),
        (
            "csv_line_repair",
            "EqualTo(source,survey)], ReadSchema: struct<file_id:bigint,source:string,content:binary>",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(spark, data_dir, name, read):
    assert read in get_executed_plan(QUERIES[name](spark, data_dir))


def test_filter_on_weather_reading_does_not_reparse_json(spark, data_dir):
    plan_lines = get_executed_plan(
        QUERIES["approx_temperature_quantiles"](spark, data_dir)
    ).splitlines()
    assert sum("from_json" in line for line in plan_lines) == 1


def test_snapshot_selection_does_not_shuffle_file_content(spark, data_dir):
    landed_files = Inputs(spark, data_dir).landed_files
    assert (
        "content#"
        not in get_executed_plan(select_snapshot_metadata(landed_files)).rpartition(
            "HashAggregate"
        )[0]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Exchange" not in get_plan_above_scan(
            get_executed_plan(select_snapshot(landed_files)), "landed_files"
        )


def test_raw_files_use_small_row_groups_and_reader_batches(spark, lake, data_dir):
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    files_df = spark.range(40, numPartitions=1).selectExpr(
        "id AS file_id", "binary(repeat(id, 500000)) AS content"
    )
    with settings(spark, {"spark.sql.parquet.compression.codec": "none"}):
        lake.write(
            catalog.RAW_FILES,
            files_df.unionByName(
                lake.empty(catalog.RAW_FILES), allowMissingColumns=True
            ),
        )
    assert (
        sum(
            pq.read_metadata(path).num_row_groups
            for path in Path(lake.root).rglob("*.parquet")
        )
        >= 3
    )
    for df in (lake.read(catalog.RAW_FILES), Inputs(spark, data_dir).landed_files):
        scan = df._jdf.queryExecution().sparkPlan().collectLeaves().last()
        assert scan.relation().sparkSession().conf().get(batch_size_key) == str(
            FILES_PER_BATCH
        )
        assert df.sparkSession is spark and spark.conf.get(batch_size_key) == "4096"


def test_survey_records_are_parsed_once(spark, data_dir):
    survey = load_survey(Inputs(spark, data_dir).landed_files)
    with cached(survey.parsed):
        assert (
            "regexp"
            not in get_executed_plan(survey.rows).partition("InMemoryTableScan")[0]
        )
