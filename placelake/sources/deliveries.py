"""Split a stored table into deliveries (batches in arrival order) to replay its history through an incremental job.

``arrival_col`` must name a non-null ID or timestamp column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

NUM_DELIVERIES = 3
# Delivery boundaries have a relative error of 1 / accuracy. This only affects delivery sizes; no rows are lost.
_PERCENTILE_ACCURACY = 100


def assign_delivery_number(
    df: DataFrame, arrival_col: str, n: int = NUM_DELIVERIES
) -> Column:
    """Return a column that assigns each row to one of ``n`` similarly sized deliveries, numbered from 0."""
    return expr(
        " + ".join(
            [
                "0",
                *(
                    f"int({arrival_col} > {bound})"
                    for bound in _compute_boundaries(df, arrival_col, n)
                ),
            ]
        )
    )


def split_deliveries(
    df: DataFrame, arrival_col: str, n: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into ``n`` consecutive deliveries (one if it is empty), using range filters that can be pushed down."""
    bounds = _compute_boundaries(df, arrival_col, n)
    lower_filters = ["true", *(f"{arrival_col} > {bound}" for bound in bounds)]
    upper_filters = [*(f"{arrival_col} <= {bound}" for bound in bounds), "true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def _compute_boundaries(df: DataFrame, arrival_col: str, n: int) -> list[str]:
    """Return the inclusive upper bound of every delivery except the last, as SQL expressions."""
    quantiles = ", ".join(str(i / n) for i in range(1, n + 1))
    percentile_sql = (
        f"percentile_approx({arrival_col}, array({quantiles}), {_PERCENTILE_ACCURACY})"
    )
    bounds = df.selectExpr(f"CAST({percentile_sql} AS array<string>)").first()[0]
    return [
        f"CAST('{bound}' AS {dict(df.dtypes)[arrival_col]})"
        for bound in (bounds or [])[:-1]
    ]
