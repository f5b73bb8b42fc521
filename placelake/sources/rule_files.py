"""Load the manually maintained CSV files of day and hour rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placelake.functions.numbers import nearest_integer
from placelake.operators.sequences import add_lag_columns
from placelake.sources.csv_files import (
    filter_accepted_records,
    read_columns,
    get_rejected_records,
    split_files,
)
from placelake.sources.loaded import LoadResult
from placelake.sources.snapshots import RULES

_HOUR_COLUMNS = ("start_hour", "end_hour")
_RULE_COLUMNS = (
    "day_category",
    *_HOUR_COLUMNS,
    "phase_name",
    "status_kampus",
    "status_sosial",
    "rekomendasi_prioritas",
)


def load_rules(files: DataFrame) -> LoadResult:
    """Load one typed row per accepted record.

    ``rule_id`` is the rule's priority, assigned in order of ``file_id`` and ``record_no``. A non-numeric hour becomes
    null, which disables only that rule.
    """
    pages = split_files(
        files.filter(col("source") == RULES).select(
            "source", "file_id", "path", "content"
        )
    )
    records = read_columns(pages, _RULE_COLUMNS)
    typed = filter_accepted_records(records).withColumns(
        {name: nearest_integer(name) for name in _HOUR_COLUMNS}
    )
    numbered = add_lag_columns(
        typed, ["source"], ["file_id", "record_no"], number="rule_id"
    )
    return LoadResult(
        records,
        numbered.select("rule_id", *_RULE_COLUMNS),
        get_rejected_records(records),
    )
