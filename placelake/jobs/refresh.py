"""Full refresh from raw files through bronze, silver and gold to the published recommendations."""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession

from placelake.functions.clock import instant
from placelake.jobs import gold, silver
from placelake.lake import Lake, catalog
from placelake.lake.scratch import scratch_scope
from placelake.lake.store import RETAINED_WRITES
from placelake.operators.weather import parse_weather
from placelake.session import single_row_df, run_concurrently
from placelake.settings import DEFAULT_SETTINGS, Settings
from placelake.sources.snapshots import assign_file_ids, read_files
from placelake.sources.tables import Inputs
from placelake.vocabulary import DEFAULT_SEED

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawInputs:
    """Refresh inputs, with the schemas in ``sources.tables``. ``holidays`` and ``run_contexts`` are optional."""

    landed_files: DataFrame
    bundled_files: DataFrame
    holidays: DataFrame | None = None
    run_contexts: DataFrame | None = None

    @classmethod
    def from_tables(cls, tables: Inputs) -> "RawInputs":
        return cls(
            tables.landed_files,
            tables.bundled_files,
            tables.holidays,
            tables.run_contexts,
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        as_of: datetime,
        places: str,
        rules: str,
        survey: str | None = None,
        holidays: str | None = None,
        weather: str | None = None,
    ) -> "RawInputs":
        """Read raw files, each given as a path, folder or glob. ``weather`` is the response fetched at ``as_of``."""

        def read_sources(**paths: str | None) -> DataFrame:
            return reduce(
                DataFrame.union,
                (
                    read_files(spark, path, source)
                    for source, path in paths.items()
                    if path
                ),
            )

        runs = None
        if weather:
            run_exprs = (
                "file_id AS context_id",
                "bigint(NULL) AS area_id",
                "200 AS status",
                "string(content) AS body",
            )
            runs = (
                read_sources(weather=weather)
                .selectExpr(*run_exprs)
                .withColumn("ts", instant(as_of))
            )
        config_files = assign_file_ids(read_sources(rules=rules, holidays=holidays))
        return cls(
            read_sources(places=places, survey=survey), config_files, run_contexts=runs
        )


def refresh_lake(
    inputs: RawInputs,
    lake: Lake,
    as_of: datetime | None = None,
    seed: int = DEFAULT_SEED,
    run_name: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> int | None:
    """Refresh every table. Return the number of recommendations published, or None if no place was valid.

    The weather comes from the latest run, as does the timestamp unless ``as_of`` is given. Without a run, they fall
    back to the default reading and the current time. An interrupted refresh is always safe to rerun; with the same
    ``run_name`` it skips the tables it already completed. A process that refreshes repeatedly expires the older
    table versions that it wrote.
    """
    if run_name is not None:
        lake = lake.once(run_name)
    refresh_silver(inputs, lake)
    n_published = refresh_gold(inputs.run_contexts, lake, as_of, seed, settings)
    lake.expire(RETAINED_WRITES)
    return n_published


def refresh_silver(inputs: RawInputs, lake: Lake) -> None:
    """Ingest the raw files into bronze and clean them into silver. User-facing tables are not modified."""

    def load_data_files() -> None:
        files = silver.ingest_raw_files(lake, inputs.landed_files)
        run_concurrently(
            lake.spark,
            lambda: silver.build_survey(lake, files),
            lambda: silver.build_locations(lake, files),
        )

    with scratch_scope():
        run_concurrently(
            lake.spark,
            load_data_files,
            lambda: _load_config(lake, inputs.bundled_files, inputs.holidays),
        )


def refresh_gold(
    runs: DataFrame | None,
    lake: Lake,
    as_of: datetime | None = None,
    seed: int = DEFAULT_SEED,
    settings: Settings = DEFAULT_SETTINGS,
) -> int | None:
    """Build the gold tables from silver and publish the recommendations."""
    fallback_run = _build_run_without_weather(lake, as_of or datetime.now(timezone.utc))

    def publish_weather_and_get_run() -> Row:
        reading = gold.publish_weather(lake, fallback_run if runs is None else runs)
        context = reading if as_of is None else reading.withColumn("ts", instant(as_of))
        return context.first() or parse_weather(fallback_run).first()

    run, *_ = run_concurrently(
        lake.spark,
        publish_weather_and_get_run,
        lambda: gold.publish_locations(lake, lake.read(catalog.LOCATIONS)),
        lambda: gold.publish_features(lake, lake.read(catalog.SURVEY_DATA)),
        lambda: _promote_config_to_gold(lake),
    )
    if not gold.publish_run(lake, run.ts, run.context_id, run.main, seed, settings):
        return None
    n_published = gold.count_published(lake)
    log.info("%d recommendations published", n_published)
    return n_published


def publish_config(
    lake: Lake, bundled_files: DataFrame, holidays: DataFrame | None = None
) -> None:
    """Publish only the rules and holidays to gold, where the streaming refreshes read them for each micro-batch."""
    with scratch_scope():
        _load_config(lake, bundled_files, holidays)
    _promote_config_to_gold(lake)


def _load_config(
    lake: Lake, bundled_files: DataFrame, holidays: DataFrame | None
) -> None:
    files = silver.ingest_config_files(lake, bundled_files)
    run_concurrently(
        lake.spark,
        lambda: silver.build_rules(lake, files),
        lambda: silver.build_holidays(lake, files, holidays),
    )


def _promote_config_to_gold(lake: Lake) -> None:
    lake.write(catalog.GOLD_RULES, lake.read(catalog.RULES_DATA))
    lake.write(catalog.GOLD_HOLIDAYS, lake.read(catalog.HOLIDAYS))


def _build_run_without_weather(lake: Lake, ts: datetime) -> DataFrame:
    null_exprs = (
        "bigint(NULL) AS context_id",
        "bigint(NULL) AS area_id",
        "int(NULL) AS status",
        "string(NULL) AS body",
    )
    return (
        single_row_df(lake.spark).selectExpr(*null_exprs).withColumn("ts", instant(ts))
    )
