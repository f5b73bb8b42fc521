"""Compute one period of an earliest-deadline-first schedule, of any length, in parallel chunks.

Each lane has ``weight`` turns per period. At the start of a chunk, all turns already due have been scheduled, so only
one turn per lane is ambiguous: released, but not yet due. The backlog at a slot (turns released before it minus
elapsed slots) does not depend on which lanes were served. A turn can still be pending only if every backlog since its
release had capacity for it, and that capacity goes to the latest deadlines. Each chunk therefore starts in exactly the
state that a sequential pass over the period would have reached.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
)

from placelake.session import get_shuffle_partitions

SLOTS_PER_CHUNK = 256


def _turn_struct_sql(lane: str, weight: str, turn: str) -> str:
    return f"""named_struct(
        'deadline', (({turn} + 1) * period + {weight} - 1) div {weight}, 'lane', {lane},
        'release', ({turn}) * period div {weight}, 'weight', {weight}, 'turn', {turn}
    )"""


# Each lane's first turn that is not due by ``start``, and the minimum backlog since its release in the previous chunk.
_AMBIGUOUS_TURNS_SQL = f"""
transform(
    array(transform(
        sequence(start, start - stretch + 1),
        slot -> aggregate(weights, -slot, (backlog, weight) -> backlog + (weight * slot + period - 1) div period)
    )),
    backlogs -> transform(
        transform(weights, (weight, lane) -> {_turn_struct_sql("lane", "weight", "weight * start div period")}),
        head -> named_struct(
            'head', head,
            'room', coalesce(array_min(slice(backlogs, 1, int(least(start - head.release, stretch)))), size(weights))
        )
    )
)[0]"""
# Each lane's next turn at ``start``. Expects ``doubts`` (the ambiguous turns) sorted by descending deadline.
_LANE_HEADS_SQL = f"""
aggregate(
    doubts,
    named_struct('rooms', transform(doubts, doubt -> doubt.room), 'heads', slice(doubts.head, 1, 0)),
    (state, doubt) -> transform(
        array(zip_with(state.rooms, doubts, (room, other) -> room - int(other.head.release >= doubt.head.release))),
        rooms -> IF(
            array_min(rooms) >= 0,
            named_struct('rooms', rooms, 'heads', array_append(state.heads, doubt.head)),
            named_struct('rooms', state.rooms, 'heads', array_append(
                state.heads, {_turn_struct_sql("doubt.head.lane", "doubt.head.weight", "doubt.head.turn + 1")}
            ))
        )
    )[0],
    state -> state.heads
)"""
_EARLIEST_DEADLINE_FIRST_SQL = f"""
aggregate(
    sequence(start, least(start + stretch, period) - 1),
    named_struct('heads', heads, 'picks', slice(heads, 1, 0)),
    (state, slot) -> transform(
        array(array_min(filter(state.heads, head -> head.release <= slot))),
        pick -> named_struct(
            'heads', transform(state.heads, head -> IF(
                head.lane = pick.lane, {_turn_struct_sql("pick.lane", "pick.weight", "pick.turn + 1")}, head
            )),
            'picks', array_append(state.picks, pick)
        )
    )[0],
    state -> state.picks
)"""


def schedule_period(
    spark: SparkSession, weights: Sequence[int], stretch: int = SLOTS_PER_CHUNK
) -> DataFrame:
    """Return the ``slot`` of each ``turn`` of each ``lane``, where a lane is an index into the positive ``weights``.

    Ties go to the lower lane. The cost per slot is linear in the number of lanes. ``stretch`` is the chunk size in
    slots; it only controls how the work is split and never affects the result.
    """
    period = sum(weights)
    stretch = max(stretch, len(weights))
    if (max(weights, default=0) + 2) * period >= 1 << 63:
        raise ValueError(
            f"the deadlines in a period of {period} slots cannot be worked out in 64 bits"
        )
    n_partitions = min(period // stretch + 1, get_shuffle_partitions(spark))
    constant_columns = {"period": lit(period).cast("bigint"), "stretch": lit(stretch)}
    chunk_starts = spark.range(0, period, stretch, n_partitions).select(
        col("id").alias("start"),
        from_json(lit(json.dumps(list(weights))), "array<bigint>").alias("weights"),
    )
    turn_window = Window.partitionBy("head.lane", "head.turn").orderBy("start")
    ambiguous_turns = (
        chunk_starts.withColumns(constant_columns)
        .selectExpr("start", f"inline({_AMBIGUOUS_TURNS_SQL})")
        .withColumn("room", F.min("room").over(turn_window))
        .repartition(n_partitions, "start")
        .groupBy("start")
        .agg(
            sort_array(collect_list(struct("head", "room")), asc=False).alias("doubts")
        )
    )
    lane_heads = ambiguous_turns.withColumns(constant_columns).withColumn(
        "heads", expr(_LANE_HEADS_SQL)
    )
    scheduled_turns = lane_heads.selectExpr(
        "start", f"posexplode({_EARLIEST_DEADLINE_FIRST_SQL}) AS (step, pick)"
    )
    return scheduled_turns.selectExpr("pick.lane", "pick.turn", "start + step AS slot")
