"""Data quality, profiling and change reports for map downloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    struct,
    xxhash64,
)

from placelake.lake.scratch import materialize
from placelake.operators.joins import join_lookup
from placelake.operators.places import (
    PLACE_KEY,
    annotate_elements,
    clean_coordinate,
    valid_places,
)
from placelake.operators.sequences import add_lag_columns
from placelake.vocabulary import DOWNLOAD_KEY, UNCLASSIFIED

# 2^14 HyperLogLog registers give a 0.8% standard error and near-exact counts for a few hundred distinct values.
SKETCH_PRECISION = 14


def download_diff(elements: DataFrame) -> DataFrame:
    """Return the places whose score changed between consecutive downloads of an area.

    Each record counts as new in its own download's comparison and as old in the next, so a single aggregation
    replaces a full outer join.
    """
    downloads = add_lag_columns(
        elements.select(*DOWNLOAD_KEY).distinct(),
        ["area_id"],
        ["fetched_at"],
        {"previous": col("fetched_at")},
    )
    comparison_sides = downloads.filter("previous IS NOT NULL").selectExpr(
        "area_id",
        "fetched_at AS compared_at",
        "stack(2, fetched_at, true, previous, false) AS (fetched_at, is_new)",
    )
    change_type_sql = "CASE WHEN old_score = 0 THEN 'added' WHEN new_score = 0 THEN 'removed' ELSE 'rescored' END AS change"
    return (
        join_lookup(valid_places(elements), comparison_sides, DOWNLOAD_KEY)
        .groupBy("area_id", col("compared_at").alias("fetched_at"), *PLACE_KEY)
        .agg(
            expr("count_if(NOT is_new) AS old_score"),
            expr("count_if(is_new) AS new_score"),
        )
        .filter("old_score != new_score")
        .selectExpr("*", change_type_sql)
    )


def invalid_elements(elements: DataFrame) -> DataFrame:
    """Return the elements that fail validation, with their original values and rejection ``reason``."""
    annotated = annotate_elements(
        elements.withColumn("delivered", struct(*elements.columns))
    )
    return annotated.filter("reason IS NOT NULL").select("delivered.*", "reason")


def quality_report(elements: DataFrame) -> DataFrame:
    """Count valid rows, invalid rows by reason, and duplicates for each download."""
    uses_center = clean_coordinate("lat").isNull() | clean_coordinate("lon").isNull()
    metric_conditions = {
        "n_rows": "true",
        "n_no_name": "reason = 'no_name'",
        "n_no_coordinates": "reason = 'no_coordinates'",
        "n_valid": "reason IS NULL",
        "n_from_center": "reason IS NULL AND from_center",
        "n_other": f"reason IS NULL AND kategori = '{UNCLASSIFIED}'",
        "n_off_globe": "reason IS NULL AND (abs(lat) > 90 OR abs(lon) > 180)",
    }
    return (
        annotate_elements(elements.withColumn("from_center", uses_center))
        .groupBy(*DOWNLOAD_KEY, "element_type", "element_id")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
        .groupBy(*DOWNLOAD_KEY)
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in metric_conditions),
            expr("sum(n_rows - 1) AS n_repeated"),
        )
    )


def tag_key_profile(elements: DataFrame) -> DataFrame:
    """Profile each tag key: row count, unclassified place count, distinct value count and most frequent value."""
    is_unclassified_sql = f"reason IS NULL AND kategori = '{UNCLASSIFIED}' AS is_other"
    value_counts = (
        annotate_elements(elements)
        .selectExpr(is_unclassified_sql, "tags")
        .selectExpr("is_other", "explode(tags) AS (tag_key, value)")
        .filter("value != ''")
        .groupBy("tag_key", "value")
        .agg(count("*").alias("n"), count_if("is_other").alias("n_other"))
    )
    return value_counts.groupBy("tag_key").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(n_other) AS n_other_rows"),
        expr("count(*) AS n_values"),
        expr("min(struct(-n, value)).value AS top_value"),
        expr("max(n) AS top_value_rows"),
    )


def estimate_distinct_places(locations: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct place and name counts per category. Only sketches are shuffled."""

    def estimate_distinct(columns_sql: str, alias: str) -> Column:
        return expr(
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({columns_sql}), {SKETCH_PRECISION})) AS {alias}"
        )

    return locations.groupBy("kategori").agg(
        count("*").alias("n_rows"),
        estimate_distinct("nama_tempat, lat, lon", "approx_places"),
        estimate_distinct("nama_tempat", "approx_names"),
    )


def find_heavy_hitters(locations: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find places that account for at least ``1 / inverse_support`` of all records, which suggests a faulty import.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates with no false negatives. A second scan
    counts only those candidates, so other places are never shuffled. ``n_valid_rows`` is the total record count.
    """
    keyed = locations.select(*PLACE_KEY, xxhash64(*PLACE_KEY).alias("key"))
    candidates = keyed.stat.freqItems(["key"], 1 / (2 * inverse_support)).selectExpr(
        "explode(key_freqItems) AS key", "true AS suspect"
    )
    counts = materialize(
        keyed.join(broadcast(candidates), "key", "left")
        .groupBy(*(expr(f"if(suspect, {name}, NULL) AS {name}") for name in PLACE_KEY))
        .agg(count("*").alias("approx_score"))
    )
    counts_with_total = counts.withColumn(
        "n_valid_rows", counts.agg(F.sum("approx_score")).scalar()
    )
    return counts_with_total.filter(
        f"kategori IS NOT NULL AND approx_score * {inverse_support:d} >= n_valid_rows"
    )
