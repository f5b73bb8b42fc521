"""Streaming jobs for raw files. A higher-ranked snapshot replaces all rows previously loaded from its path."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from placelake.jobs import gold
from placelake.lake import Lake, Table, catalog
from placelake.lake.scratch import cached, materialize
from placelake.operators.weather import get_latest_run, parse_weather
from placelake.session import run_concurrently
from placelake.settings import DEFAULT_SETTINGS, Settings
from placelake.sources.loaded import LoadResult
from placelake.sources.map_files import load_locations
from placelake.sources.snapshots import (
    FILE_KEY,
    PLACES,
    SURVEY,
    get_best_snapshots,
    extract_snapshot_metadata,
    fetch_snapshot_content,
    is_usable,
)
from placelake.sources.survey_files import load_survey
from placelake.streaming.runs import REFRESH_INTERVAL
from placelake.streaming.sinks import merge_stream
from placelake.vocabulary import DEFAULT_SEED

_SILVER_LOADERS = {
    PLACES: (catalog.LOCATIONS_BY_PATH, load_locations),
    SURVEY: (catalog.SURVEY_BY_PATH, load_survey),
}
_GOLD_PUBLISHERS = {PLACES: gold.publish_locations, SURVEY: gold.publish_features}


def start_location_ingest(
    landed_files: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Replace a path's silver locations whenever a usable snapshot supersedes the one currently loaded.

    Loaded snapshots are tracked in a separate table, because a snapshot that produced no rows still takes part in
    ranking. That table is written last, so a partially applied batch is reprocessed on replay.
    """

    def ingest_batch(lake: Lake, batch: DataFrame) -> None:
        new_snapshots = _find_superseding_snapshots(lake, batch)
        _upsert_by_path(
            lake,
            *_SILVER_LOADERS[PLACES],
            fetch_snapshot_content(batch, new_snapshots),
            new_snapshots,
        )
        lake.upsert(catalog.LOADED_SNAPSHOTS, new_snapshots, FILE_KEY)

    map_files = landed_files.filter((col("source") == PLACES) & is_usable())
    return merge_stream(map_files, lake, "location_ingest", ingest_batch, interval)


def start_lake_refresh(
    landed_files: DataFrame,
    runs: DataFrame,
    lake: Lake,
    interval: str | None = REFRESH_INTERVAL,
    seed: int = DEFAULT_SEED,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Load survey and map files into bronze, silver and gold, and republish on new files or a newer run.

    Rules and holidays are read from the lake, where ``jobs.refresh.publish_config`` writes them. Only new files are
    parsed, and only the gold tables of changed sources are recomputed. This job includes the location ingest.
    """

    def refresh_batch(lake: Lake, batch: DataFrame) -> None:
        batch_files = batch.filter("file_id IS NOT NULL").select(landed_files.columns)
        new_snapshots = _find_superseding_snapshots(lake, batch_files)
        changed_sources = [
            source
            for (source,) in new_snapshots.select("source")
            .filter(is_known_source)
            .distinct()
            .collect()
        ]
        new_files = fetch_snapshot_content(batch_files, new_snapshots)

        def load_source(source: str) -> None:
            table, loader = _SILVER_LOADERS[source]
            _upsert_by_path(
                lake,
                table,
                loader,
                new_files,
                new_snapshots.filter(col("source") == source),
            )
            _GOLD_PUBLISHERS[source](lake, lake.read(table))

        readings = parse_weather(
            get_latest_run(batch.filter("file_id IS NULL").select(runs.columns))
        )
        latest_weather = get_latest_run(
            lake.read(catalog.CONTEXT_WEATHER).unionByName(readings.drop("is_default"))
        )
        run_concurrently(
            lake.spark,
            lambda: lake.publish_guarded(
                catalog.CONTEXT_WEATHER, latest_weather, guard=latest_weather
            ),
            lambda: new_snapshots.isEmpty()
            or lake.append(catalog.RAW_FILES, new_files),
            *(partial(load_source, source) for source in changed_sources),
        )
        run = lake.read(catalog.CONTEXT_WEATHER).first()
        if run and (
            changed_sources
            or gold.is_newer_than_published(lake, run.ts, run.context_id)
        ):
            gold.publish_run(lake, run.ts, run.context_id, run.main, seed, settings)
        lake.upsert(catalog.LOADED_SNAPSHOTS, new_snapshots, FILE_KEY)

    is_known_source = col("source").isin(*_SILVER_LOADERS)
    combined_stream = runs.unionByName(
        landed_files.filter(is_usable()), allowMissingColumns=True
    )
    return merge_stream(combined_stream, lake, "lake_refresh", refresh_batch, interval)


def _find_superseding_snapshots(lake: Lake, usable_files: DataFrame) -> DataFrame:
    """Return the metadata of each file's top-ranked incoming snapshot, unless the one already loaded ranks higher."""
    loaded = lake.read(
        catalog.LOADED_SNAPSHOTS,
        lake.partitions_for(catalog.LOADED_SNAPSHOTS, usable_files),
    )
    candidates = extract_snapshot_metadata(usable_files).join(
        loaded, [*FILE_KEY, "file_id"], "left_anti"
    )
    best_snapshots = get_best_snapshots(
        candidates.unionByName(loaded, allowMissingColumns=True)
    )
    return materialize(best_snapshots.filter("digest IS NOT NULL"))


def _upsert_by_path(
    lake: Lake,
    table: Table,
    loader: Callable[[DataFrame], LoadResult],
    files: DataFrame,
    snapshots: DataFrame,
) -> None:
    result = loader(files)
    paths = snapshots.select("path")
    with cached(result.parsed):
        run_concurrently(
            lake.spark,
            lambda: lake.upsert(table, result.rows, ["path"], replacing=paths),
            lambda: lake.upsert(
                catalog.get_quarantine_table(table),
                result.rejected,
                ["path"],
                replacing=paths,
            ),
        )
