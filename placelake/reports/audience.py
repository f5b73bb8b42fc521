"""Reports on dashboard sessions and archetype selections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_add, expr, hll_sketch_agg

from placelake.operators.sequences import add_lag_columns
from placelake.operators.serving import distinct_requests
from placelake.operators.time_rules import add_local_time
from placelake.reports.map_quality import SKETCH_PRECISION
from placelake.vocabulary import DEFAULT_ARCHETYPE


def session_choices(requests: DataFrame) -> DataFrame:
    """Return each request's ``step`` in its session, the forward-filled ``archetype`` and whether it changed."""
    default_sql = f"'{DEFAULT_ARCHETYPE}'"
    session_requests = distinct_requests(
        requests.filter("session_id IS NOT NULL"), "session_id", "ts", "archetype"
    )
    session_steps = add_lag_columns(
        session_requests,
        ["session_id"],
        ["ts", "request_id"],
        {"remembered": col("archetype")},
        number="step",
    )
    sessionless_steps = distinct_requests(
        requests.filter("session_id IS NULL"), "archetype"
    ).selectExpr("*", "1L AS step")
    return session_steps.unionByName(
        sessionless_steps, allowMissingColumns=True
    ).selectExpr(
        "request_id",
        "session_id",
        "step",
        f"coalesce(archetype, remembered, {default_sql}) AS archetype",
        f"step > 1 AND archetype IS NOT NULL AND archetype != coalesce(remembered, {default_sql}) AS is_switch",
    )


def estimate_rolling_sessions(requests: DataFrame) -> DataFrame:
    """Return exact request counts and approximate daily and rolling 7-day session counts per area and local date.

    Each day's HyperLogLog sketch is replicated to the next six days, so the requests are scanned only once.
    """
    daily_sketches = (
        add_local_time(distinct_requests(requests, "area_id", "ts", "session_id"))
        .groupBy("area_id", "local_date")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("session_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("area_id", date_add("local_date", "age").alias("local_date"))
        .agg(
            expr("max(n) FILTER (WHERE age = 0) AS n_requests"),
            expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS approx_sessions"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_sessions_7d"),
        )
        .filter("n_requests IS NOT NULL")
    )
