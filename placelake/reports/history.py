"""Reports on recommendation history.

A run's recommendations depend only on its slot and on whether it rained. These reports therefore aggregate the
runs first and compare lists per slot, instead of exploding each run into its 80 rows. ``timetable`` is always
the output of ``build_timetable``, whose size is fixed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    sort_array,
    struct,
    when,
)

from placelake.functions.lookups import all_archetypes, is_indoor, is_rain
from placelake.lake.scratch import materialize
from placelake.operators.places import PLACE_KEY
from placelake.operators.sequences import add_lag_columns
from placelake.operators.time_rules import SLOT_KEY, assign_slots
from placelake.operators.weather import RUN_ORDER_COLUMNS, parse_weather


def place_exposure(
    runs: DataFrame, timetable: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return recommendation counts, mean rank and first and last timestamps per archetype and place."""
    slot_stats = (
        assign_slots(parse_weather(runs), holidays)
        .groupBy(*SLOT_KEY)
        .agg(
            count("*").alias("n"),
            count_if(is_rain("main")).alias("n_rainy"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    exposures = timetable.withColumn("is_indoor", is_indoor(col("kategori"))).join(
        broadcast(slot_stats), SLOT_KEY
    )
    return exposures.groupBy("archetype", *PLACE_KEY).agg(
        expr("sum(n) AS n_runs"),
        expr("sum(if(rank_urutan = 1, n, 0)) AS n_first"),
        expr("sum(if(is_indoor, 0, n_rainy)) AS n_rain_warnings"),
        expr("sum(n * rank_urutan) / sum(n) AS mean_rank"),
        expr("min(first_ts) AS first_ts"),
        expr("max(last_ts) AS last_ts"),
    )


def recommendation_churn(
    runs: DataFrame, timetable: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Count entries added, removed, kept, reranked or with changed advice between consecutive runs in each area."""
    run_states = assign_slots(parse_weather(runs), holidays).select(
        "area_id",
        *RUN_ORDER_COLUMNS,
        concat_ws(" ", *SLOT_KEY).alias("slot"),
        is_rain("main").alias("rainy"),
    )
    transitions = materialize(
        add_lag_columns(
            run_states,
            ["area_id"],
            RUN_ORDER_COLUMNS,
            {"previous": struct("context_id", "slot", "rainy")},
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "context_id",
            "previous.context_id AS previous_context_id",
            "area_id",
            "previous.slot AS old_slot",
            "slot AS new_slot",
            "rainy != previous.rainy AS weather_turned",
        )
    )
    slot_diffs = _diff_slot_lists(
        transitions.select("old_slot", "new_slot").distinct(), timetable
    )
    return transitions.join(broadcast(slot_diffs), ["old_slot", "new_slot"]).selectExpr(
        "context_id",
        "previous_context_id",
        "area_id",
        "n_added",
        "n_removed",
        "n_kept",
        "n_reranked",
        "if(weather_turned, n_kept_outdoors, 0) AS n_advice_changed",
    )


def _diff_slot_lists(transitions: DataFrame, timetable: DataFrame) -> DataFrame:
    """Diff the recommendation lists of ``old_slot`` and ``new_slot``, for at most 168 x 168 transitions."""
    entry_key = concat_ws(" ", "archetype", "position")
    slot_lists = timetable.groupBy(concat_ws(" ", *SLOT_KEY).alias("slot")).agg(
        struct(
            collect_list(entry_key).alias("entries"),
            collect_list(concat_ws(" ", entry_key, "rank_urutan")).alias("ranked"),
            collect_list(when(~is_indoor(col("kategori")), entry_key)).alias(
                "outdoors"
            ),
        )
    )
    for side in ("old", "new"):
        transitions = transitions.join(
            broadcast(slot_lists.toDF(f"{side}_slot", side)), f"{side}_slot", "left"
        )

    def size_sql(array_sql: str) -> str:
        return f"coalesce(array_size({array_sql}), 0)"

    def intersection_size_sql(field: str) -> str:
        return size_sql(f"array_intersect(old.{field}, new.{field})")

    return transitions.selectExpr(
        "old_slot",
        "new_slot",
        f"{intersection_size_sql('entries')} AS n_kept",
        f"{size_sql('new.entries')} - n_kept AS n_added",
        f"{size_sql('old.entries')} - n_kept AS n_removed",
        f"n_kept - {intersection_size_sql('ranked')} AS n_reranked",
        f"{intersection_size_sql('outdoors')} AS n_kept_outdoors",
    )


def holiday_impact(
    runs: DataFrame, timetable: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compare each archetype's recommendations with and without the holiday calendar, for holidays that had runs."""
    holiday_slots = (
        assign_slots(runs, holidays)
        .filter("holiday_name IS NOT NULL")
        .groupBy("local_date", "holiday_name", "day_name", *SLOT_KEY)
        .agg(count("*").alias("n"))
        .withColumn("archetype", explode(all_archetypes()))
    )
    slot_lists = timetable.groupBy(*SLOT_KEY, "archetype").agg(
        sort_array(collect_list("position"))
    )
    for day_col, places_col in (
        ("day_category", "on_holiday"),
        ("day_name", "ordinarily"),
    ):
        join_keys = [day_col, "local_hour", "archetype"]
        holiday_slots = holiday_slots.join(
            broadcast(slot_lists.toDF(*join_keys, places_col)), join_keys, "left"
        )
        holiday_slots = holiday_slots.withColumn(
            places_col, coalesce(places_col, array())
        )
    return holiday_slots.groupBy("local_date", "archetype", "holiday_name").agg(
        expr("sum(n) AS n_runs"),
        expr("sum(n * size(on_holiday)) AS n_rows_holiday"),
        expr("sum(n * size(ordinarily)) AS n_rows_ordinary"),
        expr("sum(if(on_holiday = ordinarily, 0, n)) AS n_runs_changed"),
    )
