"""Reports on weather history and the health of the runs that fetch it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    percentile_approx,
    struct,
    when,
)

from placelake.functions.clock import minutes_interval, time_bucket, seconds_between
from placelake.functions.lookups import is_rain
from placelake.operators.joins import MaterializedLookup, join_lookup
from placelake.operators.places import PLACE_KEY
from placelake.operators.sequences import join_as_of, add_lag_columns, merge_intervals
from placelake.operators.serving import distinct_requests
from placelake.operators.time_rules import add_local_time
from placelake.operators.weather import (
    READING_COLUMNS,
    RUN_ORDER_COLUMNS,
    SUMMARY_COLUMNS,
    constant_reading,
    get_latest_run,
    parse_weather,
    filter_valid_readings,
    weather_advice,
    add_weather_summary,
)
from placelake.session import single_row_df
from placelake.vocabulary import AREA_KEY, DEFAULT_READING, OFFLINE_READING


def advice_by_area(locations: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each area's distinct places with advice for its latest reading, or the default reading if it has no runs."""
    latest_weather = parse_weather(get_latest_run(runs, AREA_KEY)).select(
        *AREA_KEY, "main"
    )
    places = join_lookup(
        locations.select(*AREA_KEY, *PLACE_KEY).distinct(),
        latest_weather,
        AREA_KEY,
        "left",
    )
    return weather_advice(places.fillna({"main": DEFAULT_READING[0]}))


def weather_as_of_requests(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the weather summary for each request's area as of the request time, falling back to the offline summary."""
    display_cols = ["main", *SUMMARY_COLUMNS]
    summaries = add_weather_summary(parse_weather(runs)).select(
        *AREA_KEY, *RUN_ORDER_COLUMNS, struct(*display_cols).alias("panel")
    )
    offline_reading = single_row_df(runs.sparkSession).select(
        constant_reading(OFFLINE_READING).alias("reading")
    )
    offline_summary = (
        add_weather_summary(offline_reading.select("reading.*"))
        .select(struct(*display_cols))
        .scalar()
    )
    joined = join_as_of(
        distinct_requests(requests, *AREA_KEY, "ts"),
        summaries,
        AREA_KEY,
        "request_id",
        "context_id",
    )
    filled = joined.withColumn("panel", coalesce("state.panel", offline_summary))
    return filled.select("request_id", "state.context_id", "panel.*")


def daily_report(runs: DataFrame) -> DataFrame:
    """Aggregate API call outcomes per area and local date, with rain and temperature statistics for valid readings."""
    readings = add_local_time(
        parse_weather(runs.selectExpr("*", "status <=> 200 AS answered"))
    )
    return readings.groupBy(*AREA_KEY, "local_date").agg(
        expr("count(*) AS n_runs"),
        expr("count_if(NOT answered) AS n_failed_calls"),
        expr("count_if(answered AND is_default) AS n_bad_bodies"),
        expr("count_if(NOT is_default) AS n_usable"),
        count_if(~col("is_default") & is_rain("main")).alias("n_rain"),
        *(
            expr(f"{agg}(temp) FILTER (WHERE NOT is_default) AS {agg}_temp")
            for agg in ("min", "max", "mean")
        ),
    )


def forward_fill_readings(runs: DataFrame, max_age_minutes: int = 180) -> DataFrame:
    """Return each run's reading, filling failed calls with the area's last valid reading if recent, else the default."""
    valid_reading = when(
        ~col("is_default"), struct(*RUN_ORDER_COLUMNS, *READING_COLUMNS)
    )
    readings = add_lag_columns(
        parse_weather(runs), AREA_KEY, RUN_ORDER_COLUMNS, {"earlier": valid_reading}
    )
    recent_reading = when(
        col("ts") - col("earlier.ts") <= minutes_interval(max_age_minutes),
        col("earlier"),
    )
    return readings.withColumn(
        "source", coalesce(valid_reading, recent_reading)
    ).selectExpr(
        "context_id",
        "source.context_id AS source_context_id",
        *(f"coalesce(source.{name}, {name}) AS {name}" for name in READING_COLUMNS),
    )


def rain_spells(runs: DataFrame, max_pause_minutes: int = 60) -> DataFrame:
    """Return the continuous periods of rain per area.

    A dry reading or a gap longer than ``max_pause_minutes`` ends a period; a failed call does not.
    """
    readings = filter_valid_readings(runs).select(
        *AREA_KEY, *RUN_ORDER_COLUMNS, "temp", is_rain("main").alias("rainy")
    )
    rainy = add_lag_columns(
        readings,
        AREA_KEY,
        RUN_ORDER_COLUMNS,
        {"last_dry": expr("if(rainy, NULL, context_id)")},
    ).filter("rainy")
    intervals = rainy.selectExpr(
        *AREA_KEY,
        "last_dry",
        "ts AS start_ts",
        "ts AS end_ts",
        "struct(ts, context_id) AS opening",
        "1L AS n_readings",
        "temp AS min_temp",
    )
    aggregations = {"opening": "min", "n_readings": "sum", "min_temp": "min"}
    return merge_intervals(
        intervals, [*AREA_KEY, "last_dry"], max_pause_minutes, aggregations
    ).selectExpr(
        "opening.context_id AS first_context_id",
        *AREA_KEY,
        "start_ts",
        "end_ts",
        "n_readings",
        "min_temp",
    )


def refresh_gaps(
    runs: DataFrame, requests: DataFrame, min_gap_minutes: int = 60
) -> DataFrame:
    """Find gaps longer than ``min_gap_minutes`` between an area's runs and count the requests made during each.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last runs are compared.
    The minimum length also bounds the gaps per day, so requests are matched with a lookup join on area and day.
    """
    run = struct(*RUN_ORDER_COLUMNS)
    buckets = runs.groupBy(
        *AREA_KEY, time_bucket("ts", min_gap_minutes).alias("period")
    ).agg(F.min(run).alias("after"), F.max(run).alias("closing"))
    gap_days = MaterializedLookup(
        buckets.withColumn(
            "before",
            lag("closing").over(Window.partitionBy(*AREA_KEY).orderBy("period")),
        )
        .filter(col("after.ts") - col("before.ts") > minutes_interval(min_gap_minutes))
        .selectExpr(
            "before.context_id",
            "after.context_id AS next_context_id",
            *AREA_KEY,
            "before.ts AS gap_start",
            "after.ts AS gap_end",
            "posexplode(sequence(to_date(before.ts), to_date(after.ts))) AS (day_no, day)",
        )
    )
    stale_request_counts = (
        gap_days.join(
            requests.selectExpr("request_id", *AREA_KEY, "ts", "to_date(ts) AS day"),
            [*AREA_KEY, "day"],
        )
        .filter("gap_start < ts AND ts < gap_end")
        .groupBy("context_id")
        .agg(count_distinct("request_id").alias("n_requests"))
    )
    gaps = gap_days.rows.filter("day_no = 0").drop("day_no", "day")
    with_duration = gaps.withColumn(
        "gap_seconds", seconds_between("gap_start", "gap_end")
    )
    return with_duration.join(stale_request_counts, "context_id", "left").fillna(
        {"n_requests": 0}
    )


def temperature_quantiles(runs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of valid temperatures per local hour with a mergeable sketch."""
    percentiles = percentile_approx("temp", [0.05, 0.5, 0.95], round(1 / rank_error))
    hourly = (
        add_local_time(filter_valid_readings(runs))
        .groupBy("local_hour")
        .agg(count("*").alias("n_readings"), percentiles.alias("q"))
    )
    return hourly.selectExpr(
        "local_hour", "n_readings", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
    )
