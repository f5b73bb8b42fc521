"""Load survey CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from placelake.operators.survey import (
    ASKED_ARCHETYPE_PREFIXES,
    FORM_COLUMNS,
    RESPONDENT_COLUMNS,
    drop_unanswered,
    unpivot_survey,
)
from placelake.sources.csv_files import (
    filter_accepted_records,
    read_columns,
    get_rejected_records,
    split_files,
)
from placelake.sources.loaded import LoadResult, get_rejected_files
from placelake.sources.snapshots import SURVEY
from placelake.vocabulary import HABITAT_SUFFIX, TRAIT_SUFFIX


def load_survey(files: DataFrame) -> LoadResult:
    """Load one row per survey record and answered archetype.

    A file is rejected entirely if it has an archetype's trait column but lacks the matching location column, the
    timestamp or the gender. ``parsed`` holds the records split into columns, with their file's ``rejection``.
    """
    missing_respondent_col = " OR ".join(
        f"NOT array_contains(header, '{name}')" for name in RESPONDENT_COLUMNS
    )
    missing_required_col = " OR ".join(
        f"array_contains(header, '{prefix}{TRAIT_SUFFIX}') "
        f"AND (NOT array_contains(header, '{prefix}{HABITAT_SUFFIX}') OR {missing_respondent_col})"
        for prefix in ASKED_ARCHETYPE_PREFIXES.values()
    )
    all_pages = split_files(
        files.filter(col("source") == SURVEY).select("file_id", "path", "content")
    )
    validated = all_pages.selectExpr(
        "*",
        f"explode(array(if({missing_required_col}, 'missing_column', NULL))) AS rejection",
    )
    pages = validated.filter("rejection IS NULL OR page = 0")
    records = read_columns(
        pages.withColumn("records", expr("nvl2(rejection, NULL, records)")),
        FORM_COLUMNS,
    )
    responses = filter_accepted_records(records).select(
        "file_id", "path", "record_no", *FORM_COLUMNS
    )
    rejected = get_rejected_files(records).unionByName(get_rejected_records(records))
    return LoadResult(records, drop_unanswered(unpivot_survey(responses)), rejected)
