"""Backfill the recommendation history with what each past run would have recommended."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from placelake.functions.clock import instant
from placelake.lake import Lake, catalog
from placelake.operators.recommend import recommend
from placelake.operators.time_rules import add_local_time
from placelake.operators.weather import parse_weather
from placelake.session import get_shuffle_partitions
from placelake.settings import DEFAULT_SETTINGS, Settings


def backfill_recommendations(
    lake: Lake,
    runs: DataFrame,
    timetable: DataFrame,
    holidays: DataFrame,
    dates: Collection[date] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Write recommendations for all runs, or those on the given local ``dates``, overwriting only their partitions.

    ``timetable`` comes from ``build_timetable``. Each run fans out to up to 80 rows, so the runs are range-partitioned
    by timestamp first and the output is never shuffled. A date with many runs is split across several tasks.
    """
    history_table = catalog.RECOMMENDATION_HISTORY
    dated_runs = add_local_time(runs, settings.zone)
    if dates is not None:
        dated_runs = dated_runs.filter(_local_date_filter(dates))
    partitioned_runs = dated_runs.select("context_id", "ts", "status", "body")
    partitioned_runs = partitioned_runs.repartitionByRange(
        get_shuffle_partitions(lake.spark), "ts", "context_id"
    )
    recommendations = recommend(
        parse_weather(partitioned_runs),
        timetable,
        holidays,
        settings.zone,
        settings.indoor,
    )
    lake.write(
        history_table,
        recommendations,
        replacing=lake.partitions_for(history_table, dated_runs),
    )


def _local_date_filter(dates: Collection[date]) -> Column:
    """Build a predicate for the given local dates. The wider ``ts`` range is redundant but enables file skipping."""
    if not dates:
        return lit(False)
    first, last = (datetime.combine(day, time()) for day in (min(dates), max(dates)))
    in_range = col("ts").between(
        instant(first - timedelta(days=1)), instant(last + timedelta(days=2))
    )
    return in_range & col("local_date").isin(*dates)
