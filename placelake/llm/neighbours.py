"""Nearest-neighbour search by inner product, using one vantage-point tree per bounded-size shard."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, desc, lit, pmod, size, xxhash64

from placelake.lake.scratch import materialize
from placelake.llm.batches import ddl_to_arrow_schema
from placelake.llm.vantage_tree import TreeSearch, build_tree
from placelake.operators.ranking import top_k

SHARD_VALUES = 1 << 20
QUERIES_PER_BLOCK = 2048
LEAF_SIZE = 256
RELAXATION = 2.0

_TREE_SCHEMA = "shard bigint, dimension int, position int, vec_id bigint, vector array<double>, near double, far double"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class ForestIndex:
    """A sharded vector index. ``trees`` is a plain table with one row per vector, so it can be saved and reloaded."""

    trees: DataFrame
    n_shards: int
    leaf_size: int


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (``embedding`` cast to doubles) for the valid rows.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros, or has a null or non-finite component.
    Other columns are ignored.
    """
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )


def build_forest(
    embeddings: DataFrame, shard_values: int = SHARD_VALUES, leaf_size: int = LEAF_SIZE
) -> ForestIndex:
    """Index all valid vectors, hash-partitioned by id into shards of about ``shard_values`` components each.

    Rows are deduplicated by id and dimension, keeping the minimum vector. The vectors are shuffled only once.
    """
    if leaf_size < 2:
        raise ValueError("a leaf holds at least two vectors")
    n_values = embeddings.agg(F.sum(array_size("embedding"))).first()[0] or 0
    n_shards = max(1, math.ceil(n_values / shard_values))
    schema = ddl_to_arrow_schema(_TREE_SCHEMA)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        order, distance_bounds = build_tree(_to_matrix(shard), leaf_size)
        input_columns = {
            name: shard[name].take(order)
            for name in ("shard", "dimension", "vec_id", "vector")
        }
        tree_columns = {
            "position": np.arange(len(order)),
            "near": distance_bounds[:, 0],
            "far": distance_bounds[:, 1],
        }
        return pa.table(input_columns | tree_columns, schema=schema)

    partition_keys = {
        "shard": pmod(xxhash64("vec_id"), lit(n_shards)),
        "dimension": size("vector"),
    }
    sharded = _deduplicate_vectors(
        select_valid_vectors(embeddings)
        .withColumns(partition_keys)
        .repartition(*partition_keys),
        *partition_keys,
    )
    return ForestIndex(
        materialize(
            sharded.groupBy(*partition_keys).applyInArrow(
                build_shard_tree, _TREE_SCHEMA
            )
        ),
        n_shards,
        leaf_size,
    )


def search_forest(
    forest: ForestIndex,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The search is exact when ``relaxation`` is 1. Larger values prune more of each tree, and a missed neighbour is at
    most that factor closer than the k-th result. Each task holds one block of queries and one tree.

    ``queries`` has ``vec_id`` and ``embedding``; it is filtered by ``select_valid_vectors`` and deduplicated by id.
    A query's candidates are the vectors of the same dimension, excluding its own id, and all are returned if there are
    fewer than ``k``. Scores are double precision and ties are broken by id. If either input is empty, so is the result.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and the relaxation are at least 1")
    n_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    leaf_size = forest.leaf_size
    schema = ddl_to_arrow_schema(_MATCH_SCHEMA)

    def search_tree(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(tree) or not len(query_block):
            return schema.empty_table()
        tree = tree.sort_by("position")
        query_ids = query_block["vec_id"].to_numpy()
        distance_bounds = np.column_stack([tree["near"], tree["far"]])
        searcher = TreeSearch(
            tree["vec_id"].to_numpy(), _to_matrix(tree), distance_bounds, leaf_size
        )
        matches = searcher.run(query_ids, _to_matrix(query_block), k, relaxation)
        query_idx, match_idx = np.nonzero(matches.scores > -np.inf)
        return pa.table(
            [
                query_ids[query_idx],
                matches.ids[query_idx, match_idx],
                matches.scores[query_idx, match_idx],
            ],
            schema=schema,
        )

    trees = forest.trees.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1}L)) AS block"
    )
    query_blocks = _deduplicate_vectors(select_valid_vectors(queries)).selectExpr(
        "*",
        "size(vector) AS dimension",
        f"pmod(xxhash64(vec_id), {n_blocks}) AS block",
        f"explode(sequence(0L, {forest.n_shards - 1}L)) AS shard",
    )
    group_keys = "shard", "dimension", "block"
    candidates = (
        trees.groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(search_tree, _MATCH_SCHEMA)
    )
    ranked = top_k(candidates, [desc("score"), "vec_id"], k, ["query_id"], "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved`` (1 if there are none), for tuning the relaxation."""
    joined = exact.join(
        retrieved.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    n_hits, n_exact = joined.agg(count("hit"), count("*")).first()
    return n_hits / n_exact if n_exact else 1.0


def _deduplicate_vectors(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols, "vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
