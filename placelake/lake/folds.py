"""Merge-on-read functions (folds) that reduce a table's appended changes to its current rows.

Each fold gives the same result regardless of how the changes are batched, so a job can pre-aggregate a batch before
writing it, and compaction can run on any subset of partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, sort_array

from placelake.operators.joins import join_lookup
from placelake.operators.places import PLACE_KEY
from placelake.operators.ranking import first_row
from placelake.operators.sequences import merge_intervals

VISIT_GAP_MINUTES = 30


def latest_files(copies: DataFrame) -> DataFrame:
    """Return the latest revision of each raw file, excluding tombstones. The lookup does not read ``content``."""
    sorted_revisions = sort_array(collect_list("revision"), asc=False).alias(
        "revisions"
    )
    superseded_df = copies.groupBy("source", "path").agg(sorted_revisions)
    superseded_df = superseded_df.selectExpr(
        "source", "path", "explode(slice(revisions, 2, size(revisions))) AS revision"
    )
    return join_lookup(
        copies, superseded_df, superseded_df.columns, "left_anti"
    ).filter("file_id IS NOT NULL")


def current_elements(versions: DataFrame) -> DataFrame:
    """Return the highest version of each element, breaking ties by latest ``fetched_at``, then lowest ``area_id``."""
    return first_row(
        versions,
        [desc("version"), desc("fetched_at"), "area_id"],
        ["element_type", "element_id"],
    )


def total_scores(scores: DataFrame) -> DataFrame:
    agg_exprs = (
        "sum(score) AS score",
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
    )
    return scores.groupBy(*PLACE_KEY).agg(*map(expr, agg_exprs))


def total_area_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy("area_id", *PLACE_KEY).agg(F.sum("score").alias("score"))


def total_answers(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy("area_id", "archetype").agg(
        F.sum("jumlah").alias("jumlah")
    )
    return totals_df.withColumn("needs_fallback", col("jumlah") == 0)


def total_demand(counts: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in ("n_requests", "n_late"))
    return counts.groupBy("area_id", "hour_start", "wanted").agg(*agg_exprs)


def whole_visits(parts: DataFrame) -> DataFrame:
    """Merge each session's partial visits into complete visits, including across date partitions."""
    return merge_intervals(
        parts,
        ["session_id"],
        VISIT_GAP_MINUTES,
        {"n_requests": "sum", "n_choices": "sum"},
    )


def best_matches(matches: DataFrame) -> DataFrame:
    """Return the latest matched run for each request."""
    return first_row(matches, [desc("run_ts"), desc("context_id")], ["request_id"])
