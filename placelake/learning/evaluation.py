"""Train/holdout splitting and model evaluation."""

import logging
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.2
NUM_HASH_BUCKETS = 1024


@dataclass(frozen=True)
class EvaluationResult:
    """A model's ``predictions`` for all rows and its ``metrics``, whose values are None if the holdout set is empty."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def mark_holdout(
    df: DataFrame, group_key: Column | str, seed: int, eligible: str = "true"
) -> Column:
    """Return a boolean column marking about 20% of the ``eligible`` rows, without splitting any ``group_key``.

    Keys are hashed into a fixed number of buckets, which are selected in order up to the target row count. Unlike a
    fixed hash range, this also yields about 20% on small inputs. Unlike an approximate quantile sketch, it does not
    depend on the partitioning.
    """
    bucket = pmod(xxhash64(lit(seed).cast("bigint"), group_key), lit(NUM_HASH_BUCKETS))
    bucket_sizes = sorted(df.filter(eligible).groupBy(bucket).count().collect())
    target_size = round(HOLDOUT_FRACTION * sum(size for _, size in bucket_sizes))
    num_selected = bisect_right(
        list(accumulate(size for _, size in bucket_sizes)), target_size
    )
    return (
        expr(eligible) & (bucket <= bucket_sizes[num_selected - 1][0])
        if num_selected
        else lit(False)
    )


def report(
    model_name: str, predictions_df: DataFrame, holdout_df: DataFrame, **metrics: str
) -> EvaluationResult:
    """Evaluate the SQL aggregates in ``metrics`` on ``holdout_df`` and log the results."""
    metric_values = (
        holdout_df.selectExpr(*(f"{sql} AS {name}" for name, sql in metrics.items()))
        .first()
        .asDict()
    )
    log.info("%s on held-out rows: %s", model_name, metric_values)
    return EvaluationResult(predictions_df, metric_values)
