"""Skew-resistant window operations over ordered groups that may be too large for one task.

A window partitioned by area or session sends the largest group to a single task. This module splits large groups
into consecutive slices of roughly equal size. Windows run within each slice, and a per-slice summary carries
state forward to later slices. Split points only affect how work is distributed: every row is kept and the result
matches that of a plain window.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    isnotnull,
    last,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from placelake.functions.clock import minutes_interval, time_bucket
from placelake.lake.scratch import materialize
from placelake.operators.joins import join_lookup
from placelake.session import get_shuffle_partitions

ROWS_PER_SLICE = 1_000_000
MAX_SPLIT_POINTS = 1 << 18


def add_lag_columns(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    lag_exprs: Mapping[str, Column] | None = None,
    number: str | None = None,
) -> DataFrame:
    """Add columns computed from the strictly preceding rows of each row's group.

    ``order_by`` is ascending and must be unique within a group. Each entry in ``lag_exprs`` adds a column with the
    last non-null value of its expression on a preceding row. If given, ``number`` names an additional column with
    the 1-based row number within the group.
    """
    by, lag_exprs = list(by), dict(lag_exprs or {})
    sliced = slice_groups(materialize(df), by, order_by)
    sliced = sliced.select(
        "*", *(expr.alias(f"_own_{name}") for name, expr in lag_exprs.items())
    )
    slice_window = Window.partitionBy(*by, "_slice").orderBy("_order")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    windowed = sliced.select(
        *df.columns,
        "_slice",
        row_number().over(slice_window).alias("_number"),
        *(
            last(f"_own_{name}", ignorenulls=True).over(preceding_window).alias(name)
            for name in lag_exprs
        ),
    )
    output_exprs = [
        f"coalesce({name}, _carried_{name}) AS {name}" for name in lag_exprs
    ]
    if number:
        output_exprs.append(f"_number + coalesce(_rows_before, 0L) AS {number}")
    # Without row numbers, a summary only needs the rows with non-null values, plus one to represent each slice.
    summary_filter = (
        "true"
        if number
        else " OR ".join(
            ["_may_cut", *(f"_own_{name} IS NOT NULL" for name in lag_exprs)]
        )
    )
    # The rows are already partitioned and sorted by these keys, so a sort-merge join does not shuffle or sort them again.
    carryover = _compute_slice_carryover(
        sliced.filter(summary_filter), by, list(lag_exprs)
    ).hint("merge")
    return windowed.join(carryover, [*by, "_slice"], "left").selectExpr(
        *df.columns, *output_exprs
    )


def slice_groups(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the sort key ``_order`` and an ascending ``_slice`` index, null unless the group is split (``_is_cut``).

    Split points are sampled by hash, so each group is split in proportion to its size, even if many of its rows
    share a timestamp. There are at most ``MAX_SPLIT_POINTS``; if they contain variable-width types, their size is
    checked before they are broadcast.
    """
    by = list(by)
    total_rows = df.count()
    n_slices = min(
        max(8 * get_shuffle_partitions(df.sparkSession), total_rows // ROWS_PER_SLICE),
        MAX_SPLIT_POINTS // 2,
    )
    keyed = df.withColumn("_order", struct(*order_by))
    sample_hash = xxhash64(*by, "_order")
    keyed = keyed.withColumn(
        "_may_cut", pmod(sample_hash, lit(total_rows // n_slices + 1)) == 0
    )
    split_points = (
        keyed.filter("_may_cut")
        .select(*by, "_order")
        .orderBy(sample_hash)
        .limit(2 * n_slices)
        .groupBy(*by)
        .agg(sort_array(collect_list("_order")).alias("_cuts"))
    )
    is_variable_width = re.search(
        "string|binary|array<|map<", keyed.select(*by, "_order").schema.simpleString()
    )
    sliced = (
        join_lookup(keyed, split_points, by, "left")
        if is_variable_width
        else keyed.join(broadcast(split_points), by, "left")
    )
    sliced = sliced.withColumns(
        {"_is_cut": isnotnull("_cuts"), "_slice": F.expr("if(_cuts IS NULL, NULL, 0)")}
    )
    # Binary search for the number of split points at or before the row, unrolled to stay in whole-stage codegen.
    for power in reversed(range((2 * n_slices).bit_length())):
        step = 1 << power
        sliced = sliced.withColumn(
            "_slice",
            F.expr(
                f"_slice + if(get(_cuts, _slice + {step - 1}) <= _order, {step}, 0)"
            ),
        )
    return sliced.drop("_cuts")


def _compute_slice_carryover(
    sliced: DataFrame, by: list[str], lag_cols: list[str]
) -> DataFrame:
    """Return the state carried into each slice of a split group, at most two rows per split point."""
    last_value_exprs = (
        f"max_by(_own_{name}, _order) FILTER (WHERE _own_{name} IS NOT NULL) AS {name}"
        for name in lag_cols
    )
    summaries = (
        sliced.filter("_is_cut")
        .groupBy(*by, "_slice")
        .agg(F.expr("count(*) AS _rows"), *map(F.expr, last_value_exprs))
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return summaries.select(
        *by,
        "_slice",
        F.sum("_rows").over(preceding_window).alias("_rows_before"),
        *(
            last(name, ignorenulls=True)
            .over(preceding_window)
            .alias(f"_carried_{name}")
            for name in lag_cols
        ),
    )


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    by: Sequence[str],
    event_id_col: str,
    state_id_col: str,
) -> DataFrame:
    """Add a ``state`` struct to each event: the latest row of ``states`` in its group at or before its ``ts``.

    Timestamp ties are broken by the highest ``state_id_col``. ``state`` is null if there is no match.
    """
    state_changes = states.select(
        *by,
        "ts",
        col(state_id_col).alias("_id"),
        struct(*states.columns).alias("_change"),
    )
    timeline = events.withColumn("_id", col(event_id_col)).unionByName(
        state_changes, allowMissingColumns=True
    )
    is_event = col("_change").isNull()
    matched = add_lag_columns(
        timeline, by, ["ts", is_event, "_id"], {"state": col("_change")}
    )
    return matched.filter(is_event).drop("_id", "_change")


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    gap_minutes: int,
    measures: Mapping[str, str],
) -> DataFrame:
    """Merge each group's intervals (``start_ts``, ``end_ts``) that are at most ``gap_minutes`` apart.

    ``measures`` maps additional columns to their aggregate function, such as ``sum`` or ``min``. Intervals that
    start in the same ``gap_minutes`` time bucket always merge, so they are pre-aggregated before the shuffle. The
    window therefore processes one row per bucket, regardless of the group's size.
    """
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in {"start_ts": "min", "end_ts": "max", **measures}.items()
    ]
    buckets = intervals.groupBy(
        *by, time_bucket("start_ts", gap_minutes).alias("_period")
    ).agg(*agg_exprs)
    window = Window.partitionBy(*by).orderBy("_period")
    max_previous_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_opens", col("start_ts") - max_previous_end > minutes_interval(gap_minutes)
        )
        .withColumn(
            "_span",
            count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*by, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )
