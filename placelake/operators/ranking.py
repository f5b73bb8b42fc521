"""Global and per-group top-k."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, row_number

from placelake.operators.joins import salt_hash
from placelake.session import get_shuffle_partitions

SortKeys = Sequence[Column | str]


def top_k(
    df: DataFrame,
    order_by: SortKeys,
    k: int,
    by: Sequence[str] = (),
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each ``by`` group, or of the whole table, with a 1-based rank in ``rank_col``.

    A large group is never shuffled to a single task in full, because each task first limits its own rows to ``k``.
    Spark plans this automatically up to a threshold for ``k``; above it, a partial top-k runs on salted groups.
    """
    if not by:
        # Rank the remaining k rows as one group. Spark would constant-fold a literal and warn about an unpartitioned window.
        top_df = (
            df.orderBy(*order_by).limit(k).selectExpr("*", "explode(array(0)) AS _all")
        )
        return _add_row_number(top_df, ["_all"], order_by, rank_col).drop("_all")
    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted_df = df.withColumn(
            "_salt", pmod(salt_hash(df), lit(get_shuffle_partitions(spark)))
        )
        df = (
            _add_row_number(salted_df, [*by, "_salt"], order_by, rank_col)
            .filter(f"{rank_col} <= {k:d}")
            .drop("_salt", rank_col)
        )
    return _add_row_number(df, by, order_by, rank_col).filter(f"{rank_col} <= {k:d}")


def first_row(df: DataFrame, order_by: SortKeys, by: Sequence[str] = ()) -> DataFrame:
    """Return the first row of each ``by`` group, or of the whole table."""
    if not by:
        return df.orderBy(*order_by).limit(1)
    return top_k(df, order_by, 1, by, "_rank").drop("_rank")


def _add_row_number(
    df: DataFrame, by: Sequence[str], order_by: SortKeys, rank_col: str
) -> DataFrame:
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
