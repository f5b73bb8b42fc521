"""Queries that ingest raw files and refresh and maintain the lake."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placelake.jobs import gold, incremental, silver
from placelake.jobs.refresh import RawInputs, refresh_lake, refresh_silver
from placelake.jobs.retention import expire_lake
from placelake.lake import Lake, catalog
from placelake.lake.scratch import materialize
from placelake.operators.recommend import RECOMMENDATION_COLUMNS
from placelake.plans.shared import publish_gold_inputs
from placelake.reports import file_audit
from placelake.session import run_concurrently
from placelake.sources import csv_files
from placelake.sources.deliveries import split_deliveries
from placelake.sources.snapshots import PLACES, SURVEY
from placelake.sources.tables import Inputs


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh a new lake for the latest run and return the published recommendations."""
    lake = Lake.temporary(spark)
    refresh_lake(_load_raw_inputs(spark, data_dir), lake)
    return lake.read(catalog.RECOMMENDATIONS).select(*RECOMMENDATION_COLUMNS)


def lake_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's size after restarting a refresh that was interrupted after the silver stage."""
    inputs = _load_raw_inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    refresh_silver(inputs, lake.once("first"))
    refresh_lake(inputs, lake, run_name="first")
    return file_audit.table_sizes(lake, catalog.REFRESHED_TABLES)


def lake_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visible and stored row counts for ten tables after two refreshes, expiry and a replay of all batches."""
    inputs = _load_raw_inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    batches = split_deliveries(Inputs(spark, data_dir).map_elements, "fetched_at")

    def refresh_offline_then_online() -> None:
        refresh_lake(
            replace(
                inputs, landed_files=inputs.landed_files.filter("origin != 'download'")
            ),
            lake,
        )
        refresh_lake(inputs, lake)

    def merge_scores() -> None:
        for batch_id, batch in enumerate(batches):
            incremental.merge_place_scores(lake, batch, f"delivery-{batch_id}")

    run_concurrently(spark, refresh_offline_then_online, merge_scores)
    expire_lake(lake)
    run_concurrently(
        spark, lambda: silver.ingest_raw_files(lake, inputs.landed_files), merge_scores
    )
    tables = {
        table.name: table for table in (*catalog.REFRESHED_TABLES, catalog.PLACE_SCORES)
    }
    return file_audit.storage_report(lake, tables | {"bronze_files": catalog.RAW_FILES})


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze snapshot of each raw file, with the size and MD5 checksum of its stored content."""
    bronze_files = silver.ingest_raw_files(
        Lake.temporary(spark), Inputs(spark, data_dir).landed_files
    )
    return bronze_files.selectExpr(
        "source",
        "path",
        "file_id",
        "origin",
        "bigint(length(content)) AS n_bytes",
        "md5(content) AS content_md5",
    )


def silver_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver survey table from the selected exports: one row per record and answered archetype."""
    lake = Lake.temporary(spark)
    return silver.build_survey(
        lake, silver.ingest_raw_files(lake, _load_survey_files(spark, data_dir))
    )


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver locations from the selected map documents: one row per element with a name and coordinates."""
    lake = Lake.temporary(spark)
    documents = Inputs(spark, data_dir).landed_files.filter(col("source") == PLACES)
    return silver.build_locations(lake, silver.ingest_raw_files(lake, documents))


def silver_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver time rules from the bundled rule files, typed and numbered by priority."""
    return silver.build_rules(
        Lake.temporary(spark), Inputs(spark, data_dir).bundled_files
    )


def silver_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver holidays from all valid entries in the calendar database and bundled calendar files."""
    inputs = Inputs(spark, data_dir)
    return silver.build_holidays(
        Lake.temporary(spark), inputs.bundled_files, inputs.holidays
    )


def csv_line_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the landed survey files, decoded and unwrapped."""
    return csv_files.repair_lines(_load_survey_files(spark, data_dir))


def csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the landed survey files to one row per cell, with its column name. Rejected records are quarantined."""
    records = materialize(
        csv_files.read_records(
            _load_survey_files(spark, data_dir).select("file_id", "path", "content")
        )
    )
    Lake.temporary(spark).write(
        catalog.get_quarantine_table(catalog.SURVEY_DATA),
        csv_files.get_rejected_records(records),
    )
    return csv_files.unpivot_records(records)


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's ingestion outcome and reconcile its records with the resulting silver rows."""
    return file_audit.landed_file_audit(Inputs(spark, data_dir).landed_files)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise quarantined records by silver table and reason, to show which exporter or file needs fixing."""
    lake = Lake.temporary(spark)
    refresh_silver(_load_raw_inputs(spark, data_dir), lake)
    return file_audit.quarantine_summary(lake, catalog.SILVER_TABLES)


def lake_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the SQL view of each recommendation input, in a lake with no holiday calendar loaded."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    run_concurrently(
        spark,
        lambda: publish_gold_inputs(inputs, lake),
        lambda: gold.publish_weather(lake, inputs.run_contexts),
    )
    catalog.register_views(lake)
    view_names = (table.name for table in catalog.RECOMMENDATION_INPUTS)
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS view_name, count(*) AS n_rows FROM {name}"
            for name in view_names
        )
    )


def _load_raw_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    return RawInputs.from_tables(Inputs(spark, data_dir))


def _load_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).landed_files.filter(col("source") == SURVEY)
