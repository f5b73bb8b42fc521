"""Audit reports on raw file ingestion, quarantined records and table sizes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from placelake.lake import Lake, Table, catalog
from placelake.lake.scratch import cached, materialize
from placelake.operators.joins import join_lookup
from placelake.sources.loaded import LoadResult
from placelake.sources.map_files import load_locations
from placelake.sources.snapshots import get_best_snapshots, is_usable
from placelake.sources.survey_files import load_survey


def landed_file_audit(landed_files: DataFrame) -> DataFrame:
    """Return each landed file's ``verdict`` (unusable, superseded, rejected or loaded) and, if loaded, record counts."""
    file_metadata = materialize(
        landed_files.withColumn("is_usable", is_usable()).drop("content")
    )
    selected_ids = materialize(
        get_best_snapshots(file_metadata.filter("is_usable")).selectExpr(
            "file_id", "true AS is_chosen"
        )
    )
    selected_files = join_lookup(landed_files, selected_ids, ["file_id"], "left_semi")
    survey_result = load_survey(selected_files)
    map_result = load_locations(selected_files)
    with cached(survey_result.parsed), cached(map_result.parsed):
        survey_counts = _count_file_records(
            survey_result, "count(record_no)", "record_no"
        )
        record_counts = materialize(
            survey_counts.union(
                _count_file_records(
                    map_result, "nvl(sum(array_size(elements)), 0)", "element_no"
                )
            )
        )
    verdict_sql = (
        "CASE WHEN NOT is_usable THEN 'unusable' WHEN is_chosen IS NULL THEN 'superseded' "
        "WHEN n_records IS NULL THEN 'rejected' ELSE 'loaded' END AS verdict"
    )
    audited = file_metadata.join(selected_ids, "file_id", "left").join(
        record_counts, "file_id", "left"
    )
    return audited.selectExpr(
        "file_id", "source", verdict_sql, "n_records", "n_dropped", "n_silver_rows"
    )


def _count_file_records(
    load_result: LoadResult, record_count_sql: str, record_id_col: str
) -> DataFrame:
    parsed_counts = (
        load_result.parsed.filter("rejection IS NULL")
        .groupBy("file_id")
        .agg(expr(record_count_sql).alias("n_records"))
    )
    valid_counts = load_result.rows.groupBy("file_id").agg(
        count_distinct(record_id_col).alias("n_kept"), count("*").alias("n_rows")
    )
    return parsed_counts.join(valid_counts, "file_id", "left").selectExpr(
        "file_id",
        "n_records",
        "n_records - coalesce(n_kept, 0) AS n_dropped",
        "coalesce(n_rows, 0) AS n_silver_rows",
    )


def quarantine_summary(lake: Lake, tables: tuple[Table, ...]) -> DataFrame:
    """Count affected files and individually quarantined records per table and reason."""
    quarantine_dfs = (
        lake.read(catalog.get_quarantine_table(table)).withColumn(
            "table_name", lit(table.name)
        )
        for table in tables
    )
    return (
        reduce(DataFrame.union, quarantine_dfs)
        .groupBy("table_name", "reason")
        .agg(
            count_distinct("file_id").alias("n_files"),
            count("record_no").alias("n_records"),
        )
    )


def table_sizes(lake: Lake, tables: tuple[Table, ...]) -> DataFrame:
    """Return each table's ``layer``, ``table_name`` and ``n_rows``, which is 0 if the table was never written."""
    row_counts = (
        lake.read(table).selectExpr(
            f"'{table.layer}' AS layer",
            f"'{table.name}' AS table_name",
            "count(*) AS n_rows",
        )
        for table in tables
    )
    return reduce(DataFrame.union, row_counts)


def storage_report(lake: Lake, tables: Mapping[str, Table]) -> DataFrame:
    """Return each table's logical row count (``n_rows``), physical row count (``n_stored_rows``) and ``total_score``."""

    def compute_table_metrics(name: str, table: Table) -> DataFrame:
        score_sql = "nvl(sum(score), 0)" if "score" in table.columns else "0L"
        logical_metrics = lake.read(table).selectExpr(
            "count(*) AS n_rows", "0L AS n_stored_rows", f"{score_sql} AS total_score"
        )
        physical_metrics = lake.read_stored(table).selectExpr("0L", "count(*)", "0L")
        return logical_metrics.union(physical_metrics).withColumn(
            "table_name", lit(name)
        )

    metrics = reduce(
        DataFrame.union,
        (compute_table_metrics(name, table) for name, table in tables.items()),
    )
    return metrics.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in metrics.columns[:-1])
    )
