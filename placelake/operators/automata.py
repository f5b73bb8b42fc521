"""Run a small finite-state machine over ordered groups that may be far too large for a single task.

Each row defines a transition function from every state to the next. Transitions compose, so each slice of a group can
be prefix-scanned for all states at once, before its entry state is known. A second scan, over one composed transition
per slice, then resolves the entry states.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, get, lit, max_by, row_number

from placelake.lake.scratch import materialize
from placelake.operators.joins import join_lookup
from placelake.operators.sequences import slice_groups


def run_automaton(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    transition: Column,
    initial_state: int,
) -> DataFrame:
    """Add ``state_before`` and ``state_after`` to each row, starting every group in ``initial_state``.

    States are numbered from 0, and ``transition`` is an array of next states indexed by the current state.
    ``order_by`` is ascending and must be unique within each group.
    """
    group_cols = list(group_cols)
    sliced_df = slice_groups(
        materialize(df.withColumn("_after", transition.cast("array<int>"))),
        group_cols,
        order_by,
    )
    scanned_df = materialize(
        _compose_transitions(sliced_df, [*group_cols, "_slice"], "_order")
    )
    slice_transitions_df = (
        scanned_df.filter("_is_cut")
        .groupBy(*group_cols, "_slice")
        .agg(max_by("_after", "_order").alias("_after"))
    )
    entry_states_df = _compose_transitions(
        slice_transitions_df, group_cols, "_slice"
    ).select(*group_cols, "_slice", get("_before", initial_state).alias("_entry"))
    entry_state = coalesce("_entry", lit(initial_state))
    return join_lookup(
        scanned_df, entry_states_df, [*group_cols, "_slice"], "left"
    ).select(
        *df.columns,
        get("_before", entry_state).alias("state_before"),
        get("_after", entry_state).alias("state_after"),
    )


def _compose_transitions(
    df: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Compose each group's transitions cumulatively: ``_after`` includes the current row and ``_before`` excludes it."""
    is_first_row = (
        row_number().over(Window.partitionBy(*group_cols).orderBy(order_col)) == 1
    )
    sorted_df = df.withColumns(
        {"_opens": is_first_row, "_before": col("_after")}
    ).sortWithinPartitions(*group_cols, order_col)

    # Defined as a closure so that executors only need numpy and pyarrow, not this package.
    def prefix_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None
        for batch in batches:
            transitions = batch["_after"].flatten().to_numpy().reshape(len(batch), -1)
            identity = np.arange(transitions.shape[1], dtype=transitions.dtype)
            composed = np.vstack([identity if carry is None else carry, transitions])
            row_idx = np.arange(len(composed))
            is_group_start = np.append(True, batch["_opens"])
            position_in_group = row_idx - np.maximum.accumulate(
                row_idx * is_group_start
            )
            stride = 1
            while len(active := np.flatnonzero(position_in_group >= stride)):
                composed[active] = np.take_along_axis(
                    composed[active], composed[active - stride], axis=1
                )
                stride *= 2
            carry = composed[-1]
            for name, values in (
                ("_after", composed[1:]),
                (
                    "_before",
                    np.where(is_group_start[1:, None], identity, composed[:-1]),
                ),
            ):
                column = pa.ListArray.from_arrays(
                    row_idx * len(identity), values.ravel(), batch[name].type
                )
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, column
                )
            yield batch

    return sorted_df.mapInArrow(prefix_scan, sorted_df.schema).drop("_opens")
