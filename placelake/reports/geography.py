"""Spatial reports on scored places. Places with out-of-range coordinates are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    nullif,
    struct,
    to_json,
)

from placelake.functions.geo import grid_cell, has_valid_coordinates
from placelake.functions.lookups import admirers, is_indoor
from placelake.functions.text import squeeze
from placelake.lake.scratch import materialize
from placelake.operators.components import connected_components
from placelake.operators.joins import join_lookup
from placelake.operators.places import PLACE_KEY, top_place_agg, place_sort_keys
from placelake.operators.spatial import chain_nearby, nearest_within

CELL_KEY = ["cell_lat", "cell_lon"]


def indoor_alternatives(scored: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Match each outdoor place to the nearest indoor place within ``radius_m``, as an alternative when it rains."""
    places = materialize(scored.filter(has_valid_coordinates()))
    is_indoor_place = is_indoor(col("kategori"))
    matched = nearest_within(
        places.filter(~is_indoor_place).select(*PLACE_KEY),
        places.filter(is_indoor_place),
        radius_m,
        place_sort_keys(),
    )
    return matched.selectExpr(
        *PLACE_KEY,
        *(f"nearest.{name} AS indoor_{name}" for name in PLACE_KEY),
        "distance_m",
    )


def grid_density(scored: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Return place counts, total score and the top place's name per grid cell and archetype."""
    places_with_cells = scored.filter(has_valid_coordinates()).withColumns(
        grid_cell(cells_per_degree)
    )
    return (
        places_with_cells.withColumn("archetype", explode(admirers("kategori")))
        .groupBy(*CELL_KEY, "archetype")
        .agg(
            count("*").alias("n_places"),
            count_if(is_indoor(col("kategori"))).alias("n_indoor"),
            F.sum("score").alias("total_score"),
            top_place_agg()["nama_tempat"].alias("top_nama_tempat"),
        )
    )


def near_duplicates(scored: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Return each place with the top place, size and total score of its near-duplicate cluster.

    Places with the same name are linked transitively when within ``radius_m`` of each other. Name matching is
    case-insensitive with whitespace normalized, and blank names never match.
    """
    normalized_name = lower(squeeze("nama_tempat"))
    # Normalized names never start with a space, so this key is unique to the place.
    fallback_key = concat(lit(" "), to_json(struct(*PLACE_KEY)))
    keyed = scored.filter(has_valid_coordinates()).withColumn(
        "name", coalesce(nullif(normalized_name, lit("")), fallback_key)
    )
    clustered = chain_nearby(keyed, "name", radius_m).drop("name")
    cluster_stats = clustered.groupBy("chain").agg(
        top_place_agg().alias("leader"),
        count("*").alias("n"),
        F.sum("score").alias("total"),
    )
    return join_lookup(
        clustered, cluster_stats.filter("n > 1"), ["chain"], "left"
    ).selectExpr(
        *PLACE_KEY,
        *(f"coalesce(leader.{name}, {name}) AS leader_{name}" for name in PLACE_KEY),
        "coalesce(n, 1) AS group_size",
        "coalesce(total, score) AS group_score",
    )


def hotspots(
    scored: DataFrame, cells_per_degree: int = 500, min_places: int = 3
) -> DataFrame:
    """Cluster dense grid cells that share an edge or corner into districts, each identified by its minimum cell."""
    # Cell IDs are row-major, with a padding column so that adjacency does not wrap around between rows.
    row_stride = 360 * cells_per_degree + 2
    agg_exprs = (
        "count(*) AS n",
        "sum(score) AS score",
        "sum(lat) AS lat",
        "sum(lon) AS lon",
    )
    cell_stats = materialize(
        scored.filter(has_valid_coordinates())
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(
            expr(f"cell_lat * {row_stride}L + cell_lon AS node"), *CELL_KEY, "kategori"
        )
        .agg(*map(expr, agg_exprs))
    )
    dense_cells = materialize(
        cell_stats.groupBy("node")
        .agg(F.sum("n").alias("n"))
        .filter(f"n >= {min_places:d}")
        .select("node")
    )
    forward_edges = dense_cells.selectExpr(
        "node AS a",
        f"explode(array(node + 1, node + {row_stride - 1}, node + {row_stride}, node + {row_stride + 1})) AS b",
    )
    components = connected_components(
        forward_edges.join(dense_cells.toDF("b"), "b", "left_semi")
    )
    cell_districts = dense_cells.join(components, "node", "left").selectExpr(
        "node", "coalesce(component, node) AS district"
    )
    return (
        join_lookup(cell_stats, cell_districts, ["node"])
        .groupBy("district")
        .agg(
            expr("min_by(cell_lat, node) AS cell_lat"),
            expr("min_by(cell_lon, node) AS cell_lon"),
            expr("count(DISTINCT node) AS n_cells"),
            expr("sum(n) AS n_places"),
            expr("count(DISTINCT kategori) AS n_categories"),
            expr("sum(score) AS total_score"),
            expr("sum(lat) / sum(n) AS center_lat"),
            expr("sum(lon) / sum(n) AS center_lon"),
        )
        .drop("district")
    )
