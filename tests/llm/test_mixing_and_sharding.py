import re
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from placelake.llm.mixing import (
    OTHER_SOURCES,
    mix_sources,
    build_pfair_cycle,
    sample_mixture,
    compute_temperature_weights,
)
from placelake.llm.pfair import schedule_period
from placelake.llm.queries import source_mixing, stratified_sharding
from placelake.llm.rows import hash_to_uniform, add_running_total
from placelake.llm.sharding import assign_shards, write_shards
from tests.helpers import make_df, get_executed_plan, collect_sorted, settings
from tests.llm.corpus import add_conflicting_columns

SOURCE_SIZES = {"web": 1003, "books": 301, "code": 77, None: 40, "rare": 1}


def corpus(spark, sizes=SOURCE_SIZES):
    return make_df(
        spark, "doc_id bigint, source string", enumerate(Counter(sizes).elements())
    )


def make_edge_case_corpus(spark, *conflicting_columns):
    rows = [
        (None, None, None),
        (None, "a", ""),
        (1, "a", "x" * 100_000),
        (1, "a", "same"),
        (1, "a", "same"),
    ]
    return add_conflicting_columns(
        make_df(spark, "doc_id bigint, source string, text string", rows),
        *conflicting_columns,
    )


def assert_proportional_order(order, weights):
    counts = Counter()
    for slot, source in enumerate(order, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - Fraction(slot * weights[name], sum(weights.values())))
            < 1
            for name in weights
        )


def test_running_total_matches_window_function_and_distributes_skewed_key(spark):
    df = (
        spark.range(20_000)
        .selectExpr("id", "IF(id % 2 = 0, 0, id % 50) AS key")
        .withColumn("lot", hash_to_uniform(1, "id"))
    )
    window = Window.partitionBy("key")
    size = col("id") % 7
    expected = df.select(
        "id", F.sum(size).over(window.orderBy("lot")) - size, F.sum(size).over(window)
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        actual = (
            add_running_total(df, "key", "lot", ["id"], size)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert collect_sorted(actual, "id", "before", "total") == collect_sorted(expected)
    assert max(Counter(actual["task"].to_pylist()).values()) < 20_000 / 8


@pytest.mark.parametrize("parts", [(10,) + (1,) * 10, (97, 31, 31, 7, 2, 1), (1,)])
def test_pfair_cycle_is_earliest_deadline_first_with_lag_under_one_block(spark, parts):
    weights = {f"s{i:02d}": weight for i, weight in enumerate(parts)}
    period = sum(parts)
    actual = collect_sorted(
        build_pfair_cycle(spark, weights).selectExpr("explode(slots)", "stratum.source")
    )
    counts, expected = Counter(), []
    for slot in range(period):
        released = [
            name for name in weights if counts[name] * period // weights[name] <= slot
        ]
        expected.append(
            min(
                released,
                key=lambda name: -(-(counts[name] + 1) * period // weights[name]),
            )
        )
        counts[expected[-1]] += 1
    assert actual == list(enumerate(expected))
    assert_proportional_order(expected * 2, weights)


@pytest.mark.parametrize(
    "weights",
    [(40,) + (1,) * 6, (597, 131, 131, 17, 2, 1), (89, 55, 34, 21, 13, 8, 5, 3, 2, 1)],
)
def test_chunked_schedule_matches_sequential_schedule(spark, weights):
    period = sum(weights)
    counts = Counter()
    expected = []
    for slot in range(period):
        released = [
            lane
            for lane, weight in enumerate(weights)
            if counts[lane] * period // weight <= slot
        ]
        next_lane = min(
            released, key=lambda lane: -(-(counts[lane] + 1) * period // weights[lane])
        )
        expected.append((slot, next_lane, counts[next_lane]))
        counts[next_lane] += 1
    assert (
        collect_sorted(
            schedule_period(spark, weights, stretch=1), "slot", "lane", "turn"
        )
        == expected
    )


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    weights = {"web": 50, "books": 30, "code": 10, None: 4}
    scheduled = mix_sources(corpus(spark), weights | {"absent": 9, "rare": 0}).collect()
    selected = sorted(
        (row for row in scheduled if row.selected), key=lambda row: row.slot
    )
    assert len(scheduled) == sum(SOURCE_SIZES.values()) and [
        row.slot for row in selected
    ] == list(range(len(selected)))
    assert_proportional_order([row.source for row in selected], weights)
    assert all(row.release <= row.slot < row.deadline for row in selected)
    assert sum(row.source == "code" for row in selected) == SOURCE_SIZES["code"]
    assert [(row.slot, row.selected) for row in scheduled if row.source == "rare"] == [
        (None, False)
    ]


def test_temperature_weights_downsample_dominant_source_and_tiny_source_does_not_truncate_mixture(
    spark,
):
    docs = corpus(spark, {"hot": 6400, "a": 900, "b": 900, "stray": 1})
    weights, n_slots = compute_temperature_weights(docs)
    order = [
        source
        for _, source in collect_sorted(
            mix_sources(docs, weights, n_slots).where("selected"), "slot", "source"
        )
    ]
    expected_counts = {"hot": 4653, "a": 900, "b": 900, "stray": 1}
    assert (dict(weights.collect()), n_slots, Counter(order)) == (
        expected_counts,
        6454,
        expected_counts,
    )
    assert_proportional_order(order, expected_counts)


def test_temperature_weights_keep_all_rows_of_equal_sized_sources(spark):
    docs = spark.range(7000).selectExpr(
        "id AS doc_id", "concat('site', id % 700) AS source"
    )
    assert collect_sorted(
        sample_mixture(docs, *compute_temperature_weights(docs))
    ) == collect_sorted(docs)


def test_unlisted_sources_share_fallback_weight(spark):
    weights = {"web": 5, None: 1, "rare": 0, OTHER_SOURCES: 4}
    selected = collect_sorted(
        mix_sources(corpus(spark), weights).where("selected"), "slot", "source"
    )
    assert {source for _, source in selected} == {"web", None, "books", "code"}
    assert_proportional_order(
        [source if source in weights else OTHER_SOURCES for _, source in selected],
        weights,
    )


def test_temperature_weights_keep_long_tail_sources(spark):
    docs = spark.range(45_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', concat('site', id)) AS source"
    )
    weights, n_slots = compute_temperature_weights(docs)
    scheduled = mix_sources(docs, weights, n_slots).toArrow().to_pylist()
    assert (
        weights.count() == 30_001 and len({row["slot"] for row in scheduled}) == 45_000
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in scheduled)
    selected_counts = Counter(row["source"] for row in scheduled if row["selected"])
    assert len(selected_counts) == 30_001 and selected_counts["hot"] == round(
        45_000 * 15_000**0.5 / 30_122
    )


def test_lag_stays_under_one_block_with_thousands_of_sources(spark):
    docs = corpus(
        spark, {f"site{i}": 1 + i % 9 for i in range(3000)} | {"hot": 5000, None: 300}
    )
    weights, n_slots = compute_temperature_weights(docs)
    selected = collect_sorted(
        mix_sources(docs, weights).where("selected"), "slot", "source"
    )
    expected_counts = dict(weights.collect())
    counts = Counter()
    assert [slot for slot, _ in selected] == list(range(len(selected)))
    for slot, source in selected[:n_slots]:
        share = Fraction(expected_counts[source], n_slots)
        assert slot * share - 1 < counts[source] < (slot + 1) * share
        counts[source] += 1
    assert counts == expected_counts


def test_mixing_supports_size_based_blocks_and_multiple_epochs(spark):
    docs = corpus(spark, {"a": 40, "b": 10})
    size = expr("CASE WHEN doc_id > 0 THEN IF(source = 'a', 5, 20) END")
    selected = (
        mix_sources(docs, {"a": 1, "b": 2}, None, 20, size, epochs=2)
        .where("selected")
        .collect()
    )
    assert Counter(
        row.doc_id for row in selected if row.source == "b"
    ) == dict.fromkeys(range(40, 50), 2)
    assert sum(row.source == "a" and row.doc_id > 0 for row in selected) == 40


def test_mixing_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_corpus(spark, "slot", "weight", "lot", "size")
    weights, n_slots = compute_temperature_weights(docs)
    assert (dict(weights.collect()), n_slots) == ({"a": 3, None: 1}, 4)
    assert collect_sorted(mix_sources(docs, {"a": 4, None: 1}), "slot", "weight") == [
        (slot, "extra") for slot in range(5)
    ]
    sampled_df = sample_mixture(docs, {"a": 4, None: 1})
    assert sampled_df.dtypes == docs.dtypes and [
        row.source for row in sampled_df.collect()
    ] == ["a"] * 4 + [None]
    assert (
        sample_mixture(
            docs.limit(0), *compute_temperature_weights(docs.limit(0))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(docs, {"a": 0.5})


def test_shards_are_stratified_and_independent_of_input_partitioning(spark):
    sharded = collect_sorted(
        assign_shards(corpus(spark), 16), "shard", "slot", "source", "doc_id"
    )
    shards = defaultdict(list)
    for shard, slot, source, _ in sharded:
        assert slot == len(shards[shard])
        shards[shard].append(source)
    assert list(shards) == list(range(16)) and set(map(len, shards.values())) == {
        88,
        89,
    }
    assert all(
        abs(sources.count(source) - n / 16) < 2
        for sources in shards.values()
        for source, n in SOURCE_SIZES.items()
    )
    assert (
        collect_sorted(
            assign_shards(corpus(spark).repartition(7), 16),
            "shard",
            "slot",
            "source",
            "doc_id",
        )
        == sharded
    )
    assert (
        collect_sorted(
            assign_shards(corpus(spark), 16, seed=1),
            "shard",
            "slot",
            "source",
            "doc_id",
        )
        != sharded
    )


def test_sharding_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_corpus(spark, "Shard", "total", "fraction")
    assert collect_sorted(assign_shards(docs, 2), "shard", "slot", "total") == [
        (shard, slot, "extra")
        for shard, size in enumerate((3, 2))
        for slot in range(size)
    ]
    assert collect_sorted(assign_shards(docs, 16), "slot") == [(0,)] * 5
    assert assign_shards(docs.limit(0), 16).count() == 0


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(corpus(spark), 3), f"{tmp_path}/shards")
    for shard in range(3):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(474))


@pytest.mark.parametrize("query", [source_mixing, stratified_sharding])
def test_assigns_all_sample_documents_without_python_udfs(spark, any_dir, query):
    result_df = query(spark, any_dir)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|CartesianProduct|NestedLoopJoin",
        get_executed_plan(result_df),
    )
    assert collect_sorted(result_df, "doc_id") == collect_sorted(
        spark.read.parquet(f"{any_dir}/documents.parquet"), "doc_id"
    )
