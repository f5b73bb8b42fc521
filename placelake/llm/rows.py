"""Helpers to avoid column name collisions and to number rows without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from placelake.session import get_shuffle_partitions

SEGMENTS_PER_PARTITION = 8


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string and invalid byte sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the full sanitized ``text`` and ``extra_cols``, dropping the rest to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols,
    )


def wrap_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``working_cols`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unwrap_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, which replace any original columns of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *added_cols
    )


def content_hash(df: DataFrame) -> Column:
    """Hash row contents to break ties between duplicate ids, keeping the order deterministic across task retries."""
    names = (
        name.replace("`", "``")
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return xxhash64(*(f"`{name}`" for name in names))


def hash_to_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def add_running_total(
    df: DataFrame,
    group_col: str,
    order_col: str,
    tiebreakers: Sequence[str],
    size: Column,
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``size`` within each ``group_col`` group, and the group's ``total``.

    Rows are ordered by ``order_col``, which should be uniform over [0, 1), and then by ``tiebreakers``. That range is
    split into segments that are summed and sorted independently, so only a group's segment totals go to a single task.
    ``group_col`` must not be null; wrap a nullable key in a struct.
    """
    n_segments = SEGMENTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    df = df.withColumns(
        {"segment": floor(col(order_col) * n_segments), "amount": size.cast("bigint")}
    )
    group_window = Window.partitionBy(group_col)
    offsets = (
        df.groupBy(group_col, "segment")
        .agg(F.sum("amount").alias("amount"))
        .select(
            group_col,
            "segment",
            (
                F.sum("amount").over(group_window.orderBy("segment")) - col("amount")
            ).alias("earlier_segments"),
            F.sum("amount").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(group_col, "segment")
        .orderBy(order_col, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        col("earlier_segments") + F.sum("amount").over(running_window) - col("amount")
    )
    result_df = df.join(offsets, [group_col, "segment"]).withColumn(
        "before", prefix_sum
    )
    return result_df.drop("segment", "amount", "earlier_segments")
