"""Streaming jobs for map elements and survey responses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from placelake.jobs.areas import publish_area_weather, update_area_recommendations
from placelake.lake import Lake, Table, catalog, folds
from placelake.lake.scratch import materialize
from placelake.operators.joins import join_lookup
from placelake.operators.places import PLACE_KEY, score_places, top_places, valid_places
from placelake.operators.survey import has_answer
from placelake.operators.weather import get_latest_run, parse_weather
from placelake.session import run_concurrently
from placelake.settings import DEFAULT_SETTINGS, Settings
from placelake.streaming.runs import REFRESH_INTERVAL
from placelake.streaming.sinks import merge_stream
from placelake.vocabulary import ARCHETYPES, AREA_KEY


def start_top_places(
    elements: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain every place's exact score in streaming state and overwrite the published top places after each batch.

    Scores only increase, so a place that a batch did not update cannot enter the list. The new list is computed from
    this job's previous list and the batch's top places, so the work per batch does not grow with history.
    """

    def publish_top_places(lake: Lake, batch_top_places: DataFrame) -> None:
        lake.write(
            catalog.STREAMED_TOP_PLACES,
            _merge_top_places(lake.read(catalog.STREAMED_TOP_PLACES), batch_top_places),
        )
        lake.write(catalog.GOLD_LOCATIONS, lake.read(catalog.STREAMED_TOP_PLACES))

    return merge_stream(
        score_places(valid_places(elements)),
        lake,
        "top_places",
        publish_top_places,
        interval,
        top_places,
    )


def start_archetype_counts(
    responses: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain the answer count and fallback flag of every archetype in each area."""

    def upsert_counts(lake: Lake, updated_counts: DataFrame) -> None:
        lake.upsert(
            catalog.AREA_FEATURES, _unpivot_answer_counts(updated_counts), AREA_KEY
        )

    return merge_stream(
        _count_answers_by_area(_flag_answered_archetypes(responses)),
        lake,
        "archetype_counts",
        upsert_counts,
        interval,
    )


def start_area_refresh(
    elements: DataFrame,
    responses: DataFrame,
    runs: DataFrame,
    lake: Lake,
    interval: str | None = REFRESH_INTERVAL,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Maintain each area's scores, answer counts and weather, and republish the areas affected by each batch.

    Counts are appended, and only the places in a batch are ranked against an area's current top places. Rules and
    holidays are read from the lake. This job includes the archetype counts and latest weather jobs.
    """
    streams_by_kind = {
        "place": valid_places(elements).select(*AREA_KEY, *PLACE_KEY),
        "response": _flag_answered_archetypes(responses),
        "run": runs,
    }

    def refresh_batch(lake: Lake, batch: DataFrame) -> None:
        rows_by_kind = {
            kind: batch.filter(col("kind") == kind).select(df.columns)
            for kind, df in streams_by_kind.items()
        }
        affected_areas, *_ = run_concurrently(
            lake.spark,
            lambda: materialize(batch.select(*AREA_KEY).distinct()),
            lambda: _merge_place_scores(lake, rows_by_kind["place"]),
            lambda: lake.append(
                catalog.AREA_FEATURES,
                _unpivot_answer_counts(
                    _count_answers_by_area(rows_by_kind["response"])
                ),
            ),
            lambda: publish_area_weather(
                lake, parse_weather(get_latest_run(rows_by_kind["run"], AREA_KEY))
            ),
        )
        contexts = lake.read(catalog.AREA_WEATHER).join(
            affected_areas, AREA_KEY, "left_semi"
        )
        features = lake.read(catalog.AREA_FEATURES).filter("NOT needs_fallback")
        rules = lake.read(catalog.GOLD_RULES)
        holidays = lake.read(catalog.GOLD_HOLIDAYS)
        places = _read_for_areas(lake, catalog.AREA_TOP_PLACES, affected_areas)
        update_area_recommendations(
            lake, contexts, places, features, rules, holidays, settings
        )

    tagged_streams = (
        df.withColumn("kind", lit(kind)) for kind, df in streams_by_kind.items()
    )
    combined_stream = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_streams
    )
    return merge_stream(combined_stream, lake, "area_refresh", refresh_batch, interval)


def _merge_place_scores(lake: Lake, locations: DataFrame) -> None:
    scores_table = catalog.AREA_SCORES
    top_places_table = catalog.AREA_TOP_PLACES
    join_keys = [*AREA_KEY, *PLACE_KEY]
    score_deltas = materialize(score_places(locations, AREA_KEY))
    if buckets := lake.partitions_for(scores_table, score_deltas):
        lake.append(scores_table, score_deltas)
        partial_scores = join_lookup(
            lake.read(scores_table, buckets, folded=False),
            score_deltas.select(join_keys),
            join_keys,
            "left_semi",
        )
        areas = materialize(score_deltas.select(*AREA_KEY).distinct())
        new_top_places = _merge_top_places(
            _read_for_areas(lake, top_places_table, areas),
            folds.total_area_scores(partial_scores),
            *AREA_KEY,
        )
        lake.upsert(top_places_table, new_top_places, AREA_KEY, replacing=areas)


def _read_for_areas(lake: Lake, table: Table, areas: DataFrame) -> DataFrame:
    return lake.read(table, lake.partitions_for(table, areas)).join(
        areas, AREA_KEY, "left_semi"
    )


def _merge_top_places(
    current_top_places: DataFrame, updated_scores: DataFrame, *group_keys: str
) -> DataFrame:
    candidates = current_top_places.unionByName(
        updated_scores, allowMissingColumns=True
    )
    return top_places(
        candidates.groupBy(*group_keys, *PLACE_KEY).agg(F.max("score").alias("score")),
        group_keys,
    )


def _flag_answered_archetypes(responses: DataFrame) -> DataFrame:
    return responses.select(
        *AREA_KEY, *(has_answer(archetype).alias(archetype) for archetype in ARCHETYPES)
    )


def _count_answers_by_area(answer_flags: DataFrame) -> DataFrame:
    return answer_flags.groupBy(*AREA_KEY).agg(
        *(count_if(archetype).alias(archetype) for archetype in ARCHETYPES)
    )


def _unpivot_answer_counts(counts: DataFrame) -> DataFrame:
    return counts.unpivot(AREA_KEY, ARCHETYPES, "archetype", "jumlah").selectExpr(
        "*", "jumlah = 0 AS needs_fallback"
    )
