"""Ingest raw files into bronze, then build the cleaned silver tables and their quarantine tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from placelake.lake import Lake, Table, catalog
from placelake.lake.scratch import cached, materialize
from placelake.sources.calendars import load_holidays
from placelake.sources.loaded import LoadResult
from placelake.sources.map_files import load_locations
from placelake.sources.rule_files import load_rules
from placelake.sources.snapshots import (
    FILE_KEY,
    select_snapshot_metadata,
    fetch_snapshot_content,
    select_snapshot,
)
from placelake.sources.survey_files import load_survey

log = logging.getLogger(__name__)


def ingest_raw_files(lake: Lake, landed_files_df: DataFrame) -> DataFrame:
    """Ingest the best valid snapshot of each raw file, unmodified, and return the current bronze table.

    Snapshots already in bronze are skipped. A stored file that no longer has a valid snapshot gets a tombstone.
    """
    bronze_table = catalog.RAW_FILES
    if not lake.exists(bronze_table):
        lake.write(bronze_table, select_snapshot(landed_files_df))
    elif not lake.already_has(bronze_table):
        selected_df = materialize(select_snapshot_metadata(landed_files_df))
        existing_df = lake.read(bronze_table).drop("content")
        new_df = materialize(
            selected_df.join(existing_df, existing_df.columns, "left_anti")
        )
        deleted_df = materialize(
            existing_df.join(selected_df, FILE_KEY, "left_anti").select(FILE_KEY)
        )
        if not (new_df.isEmpty() and deleted_df.isEmpty()):
            lake.append(
                bronze_table,
                fetch_snapshot_content(landed_files_df, new_df).unionByName(
                    deleted_df, allowMissingColumns=True
                ),
            )
    return lake.read(bronze_table)


def ingest_config_files(lake: Lake, bundled_files_df: DataFrame) -> DataFrame:
    """Ingest the rule and calendar files and return the current bronze table."""
    lake.write(catalog.CONFIG_FILES, bundled_files_df)
    return lake.read(catalog.CONFIG_FILES)


def build_survey(lake: Lake, files_df: DataFrame) -> DataFrame:
    """Overwrite the silver survey table with the answers from the survey files in ``files_df``."""
    return _write_with_quarantine(
        lake, catalog.SURVEY_DATA, lambda: load_survey(files_df)
    )


def build_locations(lake: Lake, files_df: DataFrame) -> DataFrame:
    """Overwrite the silver locations table with the locations from the map files in ``files_df``."""
    return _write_with_quarantine(
        lake, catalog.LOCATIONS, lambda: load_locations(files_df)
    )


def build_rules(lake: Lake, files_df: DataFrame) -> DataFrame:
    """Overwrite the silver rules table with the time rules from the rule files in ``files_df``."""
    return _write_with_quarantine(
        lake, catalog.RULES_DATA, lambda: load_rules(files_df)
    )


def build_holidays(
    lake: Lake, files_df: DataFrame, database_df: DataFrame | None = None
) -> DataFrame:
    """Overwrite the silver holidays table from the calendar files in ``files_df`` and from ``database_df``."""
    return _write_with_quarantine(
        lake, catalog.HOLIDAYS, lambda: load_holidays(files_df, database_df)
    )


def _write_with_quarantine(
    lake: Lake, table: Table, load_fn: Callable[[], LoadResult]
) -> DataFrame:
    """Write rejected records to quarantine and valid records to ``table``, then return the table.

    The quarantine is written first, so a retry can skip any table that an interrupted run already committed.
    """
    if not lake.already_has(table):
        result = load_fn()
        quarantine_table = catalog.get_quarantine_table(table)
        with cached(result.parsed):
            lake.write(quarantine_table, result.rejected)
            lake.write(table, result.rows)
        log.info(
            "quarantined files and records of %s: %d",
            table.name,
            lake.read(quarantine_table).count(),
        )
    return lake.read(table)
