"""Interleave sources to match target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Block ``j`` (zero-based) of a source with share ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline. After any number of slots
``t``, each source's block count therefore differs from ``w * t`` by less than one.

Weights are integers, so the schedule is periodic in their sum. Only one period is computed, and each block's slot is
derived from it arithmetically. For long periods, sources of equal weight share a lane and take its turns round-robin.
Each turn falls between the release and deadline of its assigned block, so the bound still holds for every source.
"""

import json
import math
from collections.abc import Callable, Mapping
from types import EllipsisType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from placelake.lake.scratch import materialize
from placelake.llm.pfair import schedule_period
from placelake.llm.rows import (
    wrap_row,
    content_hash,
    hash_to_uniform,
    add_running_total,
    unwrap_row,
)
from placelake.operators.joins import MaterializedLookup
from placelake.session import single_row_df

# Periods up to this length use a broadcast join; longer ones use a shuffle join.
MAX_SHORT_PERIOD = 10_000
# Sentinel key for a weights mapping that pools all unlisted sources into one.
OTHER_SOURCES = ...

Source = str | None | EllipsisType
Weights = Mapping[Source, int]
# Adds ``weight``, ``period`` and ``slot`` to rows with a ``stratum`` and a ``block``.
Schedule = Callable[[DataFrame], DataFrame]

_STRATUM_TYPE = "struct<source: string, pooled: boolean>"


def compute_temperature_weights(
    docs: DataFrame, temperature: float = 2.0
) -> tuple[DataFrame, int]:
    """Return a DataFrame of each ``source`` and its ``weight`` (target row count), along with the total weight.

    A source's share is proportional to its size to the power ``1 / temperature``, which downweights large sources.
    Targets are clamped between one and the source's row count, so a tiny source does not truncate the mixture.
    """
    scaled_size = F.pow("count", 1 / temperature)
    source_counts = materialize(
        docs.groupBy(col("source").cast("string").alias("source")).count()
    )
    # Sum as decimals so the result does not depend on row order.
    n_rows, scaled_total = source_counts.agg(
        F.sum("count"), F.sum(scaled_size.cast("decimal(38, 9)"))
    ).first()
    if not n_rows:
        return source_counts.withColumnRenamed("count", "weight"), 0
    target_rows = least(
        "count",
        greatest(
            bround(scaled_size * n_rows / float(scaled_total)).cast("bigint"), lit(1)
        ),
    )
    weights = source_counts.select("source", target_rows.alias("weight"))
    return weights, weights.agg(F.sum("weight")).first()[0]


def mix_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    n_slots: int | None = None,
    block_size: int = 1,
    size: Column | None = None,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Schedule every row, adding ``epoch``, ``block``, ``release``, ``deadline``, ``slot`` and ``selected`` columns.

    Each source is shuffled by ``seed``, independently per epoch, and split into blocks of ``block_size`` rows. If
    ``size`` is given (e.g. a token count), blocks are measured in that unit and a row belongs to the block it starts
    in. The mixture is the ``selected`` rows in slot order. It spans ``n_slots``, and an exhausted source leaves its
    slots empty; by default it ends before the first empty slot. No single task has to process an entire source.

    ``weights`` is a mapping or, to scale to any number of sources, a DataFrame with one ``weight`` per ``source``.
    Null is treated as a regular source. If a mapping has the key ``OTHER_SOURCES``, unlisted sources are pooled.
    A source without a positive weight gets no slots and is not selected; weights for sources with no rows are ignored.
    Null or negative sizes count as 0. Rows with null or duplicate ids are each scheduled, empty input gives empty
    output, and input columns are preserved unless a new column has the same name. Deadline ties are broken by source
    name for a mapping with a short period, and otherwise in favour of the larger weight.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs are at least 1")
    is_dataframe = isinstance(weights, DataFrame)
    rows = wrap_row(
        docs,
        stratum=_stratum_column({} if is_dataframe else weights),
        id=col("doc_id"),
        content=content_hash(docs),
        size=lit(1) if size is None else greatest(size.cast("bigint"), lit(0)),
        epoch=explode(sequence(lit(0), lit(epochs - 1))),
    )
    positive_weights = _build_stratum_weights(docs.sparkSession, weights).filter(
        "weight > 0"
    )
    block_counts = rows.groupBy("stratum").agg(
        expr(f"(sum(size) + {block_size - 1:d}) div {block_size:d} AS block")
    )
    sources = materialize(
        block_counts.filter("block > 0").join(positive_weights, "stratum")
    )
    assign_slots = (
        _schedule_with_dedicated_lanes(sources)
        if not is_dataframe and _has_short_period(weights)
        else _schedule_with_shared_lanes(sources, seed)
    )
    if n_slots is None:
        slot_limit = assign_slots(sources.drop("weight")).agg(F.min("slot")).scalar()
    else:
        slot_limit = lit(n_slots)

    shuffled = rows.withColumn(
        "lot", (col("epoch") + hash_to_uniform(seed, "epoch", "id")) / epochs
    )
    ranked = add_running_total(shuffled, "stratum", "lot", ["content"], col("size"))
    blocks = ranked.withColumn("block", expr(f"before div {block_size:d}"))
    scheduled = assign_slots(blocks).withColumns(
        {
            "release": expr("block * period div weight"),
            "deadline": expr("((block + 1) * period + weight - 1) div weight"),
            "selected": coalesce(col("slot") < slot_limit, lit(False)),
        }
    )
    return unwrap_row(
        scheduled, "epoch", "block", "release", "deadline", "slot", "selected"
    )


def sample_mixture(
    docs: DataFrame,
    weights: Weights | DataFrame,
    n_slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``mix_sources`` with one row per block, unchanged and ordered by slot."""
    scheduled = mix_sources(
        wrap_row(docs, doc_id=col("doc_id"), source=col("source")),
        weights,
        n_slots,
        seed=seed,
    )
    return unwrap_row(scheduled.filter("selected").orderBy("slot"))


def build_pfair_cycle(spark: SparkSession, weights: Weights) -> DataFrame:
    """Build one period for positive weights: each ``stratum``, its GCD-reduced ``weight``, ``period`` and ``slots``."""
    divisor = math.gcd(*weights.values())
    sources = sorted(
        weights, key=lambda source: (source is OTHER_SOURCES, source is None, source)
    )
    reduced_weights = [weights[source] // divisor for source in sources]
    turns = schedule_period(spark, reduced_weights).select(
        _array_literal(list(map(_source_to_stratum, sources)), _STRATUM_TYPE)[
            col("lane")
        ].alias("stratum"),
        _array_literal(reduced_weights, "bigint")[col("lane")].alias("weight"),
        lit(sum(reduced_weights)).alias("period"),
        "slot",
    )
    return turns.groupBy("stratum", "weight", "period").agg(
        sort_array(collect_list("slot")).alias("slots")
    )


def _has_short_period(weights: Weights) -> bool:
    return sum(weights.values()) <= MAX_SHORT_PERIOD * math.gcd(*weights.values())


def _schedule_with_dedicated_lanes(sources: DataFrame) -> Schedule:
    weight_rows = sources.select("stratum", "weight").collect()
    weights = {
        OTHER_SOURCES if pooled else source: weight
        for (source, pooled), weight in weight_rows
    }
    cycle = broadcast(build_pfair_cycle(sources.sparkSession, weights))
    slot = expr("(block div weight) * period + slots[int(block % weight)]")
    return lambda blocks: blocks.join(cycle, "stratum", "left").withColumn("slot", slot)


def _schedule_with_shared_lanes(sources: DataFrame, seed: int) -> Schedule:
    """Build a schedule in which sources of equal weight share a lane.

    Only distinct weights are collected to the driver; a period of ``n`` slots has fewer than ``sqrt(2 * n)`` of them.
    """
    spark = sources.sparkSession
    counts_by_weight = dict(
        sorted(sources.groupBy("weight").count().collect(), reverse=True)
    )
    lane_weights = [weight * count for weight, count in counts_by_weight.items()]
    lanes = single_row_df(spark).select(
        posexplode(_array_literal(list(counts_by_weight), "bigint")).alias(
            "lane", "weight"
        )
    )
    shuffled = sources.join(broadcast(lanes), "weight").withColumn(
        "lot", hash_to_uniform(seed, "stratum")
    )
    ranked = add_running_total(shuffled, "lane", "lot", ["stratum"], lit(1))
    lane_lookup = MaterializedLookup(
        ranked.selectExpr(
            "stratum", "weight", "lane", "before AS seat", "total AS n_seats"
        )
    )
    # Force a sort-merge join: the planner cannot tell there is one row per slot and would broadcast this side.
    turns = schedule_period(spark, lane_weights).hint("merge")
    # Rows without a weight match no turn; use their block as the join key to avoid skew.
    turn = expr("coalesce(block % weight * n_seats + seat, block)")

    def assign_slots(blocks: DataFrame) -> DataFrame:
        with_turns = lane_lookup.join(blocks, ["stratum"], "left").withColumns(
            {"turn": turn, "period": lit(sum(lane_weights))}
        )
        with_slots = with_turns.join(turns, ["lane", "turn"], "left")
        return with_slots.withColumn("slot", expr("(block div weight) * period + slot"))

    return assign_slots


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _source_to_stratum(source: Source) -> dict:
    return {
        "source": None if source is OTHER_SOURCES else source,
        "pooled": source is OTHER_SOURCES,
    }


def _stratum_column(weights: Weights) -> Column:
    source = col("source").cast("string")
    source_names = [name for name in weights if isinstance(name, str)]
    is_pooled = ~when(source.isNull(), None in weights).otherwise(
        source.isin(source_names)
    ) & (OTHER_SOURCES in weights)
    return struct(when(~is_pooled, source).alias("source"), is_pooled.alias("pooled"))


def _build_stratum_weights(
    spark: SparkSession, weights: Weights | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        if not isinstance(weights.schema["weight"].dataType, IntegralType):
            raise ValueError("a table of weights holds whole numbers")
        return weights.select(
            _stratum_column({}).alias("stratum"),
            col("weight").cast("bigint").alias("weight"),
        )
    if not all(isinstance(weight, int) and weight >= 0 for weight in weights.values()):
        raise ValueError(
            "weights are whole numbers of parts, such as 70, 25 and 5, and not negative"
        )
    entries = [
        {"stratum": _source_to_stratum(source), "weight": weight}
        for source, weight in weights.items()
    ]
    return single_row_df(spark).select(
        inline(
            _array_literal(entries, f"struct<stratum: {_STRATUM_TYPE}, weight: bigint>")
        )
    )
