"""Stratified sharding: interleave sources proportionally so that each shard has the source mix of the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from placelake.llm.rows import (
    wrap_row,
    content_hash,
    hash_to_uniform,
    add_running_total,
    unwrap_row,
)


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, source_col: str = "source"
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a zero-based, contiguous ``slot`` within that shard.

    The rows of each source are randomly ordered by ``seed`` and ranked. Row ``r`` of ``n`` has the fractional rank
    ``(r + 1/2) / n``, so sorting all rows by it spreads every source evenly. That order is split into shards whose
    row counts differ by at most one. Each shard, and each contiguous range within it, has the source mix of the corpus.
    No single task has to process a whole source or shard, and the result does not depend on input partitioning.

    Null is treated as a separate source. Ties in fractional rank are broken by source. Rows with null or duplicate ids
    each get a slot. Text is not required, empty input gives empty output, and all input columns are preserved except
    for existing ``shard`` and ``slot`` columns, which are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    wrapped_df = wrap_row(
        docs,
        stratum=struct(source_col),
        lot=hash_to_uniform(seed, "doc_id"),
        content=content_hash(docs),
    )
    ranked_df = add_running_total(wrapped_df, "stratum", "lot", ["content"], lit(1))
    fractional_rank_df = ranked_df.selectExpr(
        "row", "stratum", "(before + 0.5D) / total AS fraction", "total > 0 AS corpus"
    )
    global_rank_df = add_running_total(
        fractional_rank_df, "corpus", "fraction", ["stratum"], lit(1)
    )
    sharded_df = global_rank_df.withColumn(
        "shard", expr(f"int(before * {n_shards:d} div total)")
    )
    shard_offset = expr(f"(shard * total + {n_shards - 1:d}) div {n_shards:d}")
    return unwrap_row(
        sharded_df.withColumn("slot", col("before") - shard_offset), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet partition ``shard=<n>`` per shard. Reading its files in name order yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
