"""Single-linkage clustering of points by distance threshold."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from placelake.functions.geo import (
    AXES,
    chord_length_m,
    haversine_distance_m,
    to_cartesian,
)
from placelake.lake.scratch import materialize
from placelake.operators.components import connected_components
from placelake.operators.joins import MaterializedLookup, join_lookup
from placelake.operators.spatial import cells
from placelake.operators.spatial.cells import BBOX_COLUMNS, TOLERANCE_M

SITES_PER_LEAF = 32
# The neighbour search joins on blocks this many cubes wide, which bounds the number of rows per join key.
_CUBES_PER_BLOCK_SIDE = 12
_COORDINATE_COLUMNS = ("lat", "lon")


def chain_nearby(points: DataFrame, by: str, radius_m: float) -> DataFrame:
    """Add a cluster ID, ``chain``, shared by rows with the same ``by`` string linked by hops of at most ``radius_m``.

    Space is divided into cubes whose diagonal is just under the radius. Points in the same cube are connected
    without a distance check, so the graph has one node per cube and a bounded number of edges per node.
    """
    max_chord_m = chord_length_m(radius_m) + TOLERANCE_M
    cube_size = (max_chord_m - 2 * TOLERANCE_M) / math.sqrt(3)
    node_sql = (
        f"concat_ws(' ', {by}, {', '.join(cells.grid_indices_sql(cube_size))}) AS node"
    )
    indexed_points = materialize(
        points.withColumns(to_cartesian()).selectExpr("*", node_sql)
    )
    candidate_pairs = materialize(
        _find_neighbouring_cubes(indexed_points, by, cube_size, max_chord_m, radius_m)
    )
    edge_dfs = [candidate_pairs.filter("is_linked").select("a", "b")]
    unresolved_pairs = candidate_pairs.filter("NOT is_linked")
    if not unresolved_pairs.isEmpty():
        edge_dfs += _find_linked_pairs(
            unresolved_pairs, indexed_points, max_chord_m, radius_m
        )
    clustered = join_lookup(
        indexed_points,
        connected_components(reduce(DataFrame.union, edge_dfs)),
        ["node"],
        "left",
    )
    return clustered.selectExpr(*points.columns, "coalesce(component, node) AS chain")


def _find_neighbouring_cubes(
    indexed_points: DataFrame,
    by: str,
    cube_size: float,
    max_chord_m: float,
    radius_m: float,
) -> DataFrame:
    """Return nearby cube pairs (``a``, ``b``) with the box of ``b``; ``is_linked`` if their samples are within the radius."""
    block_size = _CUBES_PER_BLOCK_SIDE * cube_size
    cube_struct_sql = f"struct(node, sample, {', '.join(BBOX_COLUMNS)})"
    cubes = indexed_points.groupBy(by, "node").agg(
        *cells.bounding_box_aggs(), cells.sample(_COORDINATE_COLUMNS)
    )
    cubes_by_block = cubes.selectExpr(
        by, cells.grid_cell_id_sql(block_size, "min_{axis}"), f"{cube_struct_sql} AS a"
    )
    replicated_cubes = cells.explode_to_cells(
        cubes,
        f"min_{{axis}} - {max_chord_m + cube_size}D",
        f"max_{{axis}} + {max_chord_m}D",
        block_size,
    )
    squared_gaps = (
        f"pow(greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0D), 2)"
        for axis in AXES
    )
    is_linked = (
        haversine_distance_m(
            "a.sample.lat", "a.sample.lon", "b.sample.lat", "b.sample.lon"
        )
        <= radius_m
    )
    return (
        cubes_by_block.join(
            replicated_cubes.selectExpr(by, "cell", f"{cube_struct_sql} AS b"),
            ["cell", by],
        )
        .filter(
            f"a.node < b.node AND sqrt({' + '.join(squared_gaps)}) <= {max_chord_m}D"
        )
        .select(
            expr("a.node AS a"),
            expr("b.node AS b"),
            is_linked.alias("is_linked"),
            *(f"b.{col_name}" for col_name in BBOX_COLUMNS),
        )
    )


def _find_linked_pairs(
    candidate_pairs: DataFrame,
    indexed_points: DataFrame,
    max_chord_m: float,
    radius_m: float,
) -> list[DataFrame]:
    """Return the cube pairs that have at least one pair of points within the radius.

    The points of ``a`` are compared with the sites of ``b`` or, if ``b`` is dense, with its recursively subdivided
    bounding boxes. A pair is dropped from the search as soon as a link is found.
    """
    cubes = candidate_pairs.selectExpr("explode(array(a, b)) AS node").distinct()
    candidate_points = materialize(
        join_lookup(
            indexed_points.select("node", *AXES, *_COORDINATE_COLUMNS), cubes, ["node"]
        ).distinct()
    )
    sites = candidate_points.selectExpr(
        "node AS cell", "struct(x, y, z, lat, lon) AS site"
    )
    points_in_range = join_lookup(
        candidate_points.withColumnRenamed("node", "a"), candidate_pairs, ["a"]
    ).filter(cells.distance_to_box() <= max_chord_m)
    probes = points_in_range.selectExpr(
        "b AS cell", "a", "b", *AXES, *_COORDINATE_COLUMNS
    )

    def select_edges(candidates: DataFrame, target_col: str) -> DataFrame:
        distance = haversine_distance_m(
            "lat", "lon", f"{target_col}.lat", f"{target_col}.lon"
        )
        return candidates.filter(distance <= radius_m).select("a", "b").distinct()

    edge_dfs = []
    while dense_cells := cells.find_dense_cells(sites, SITES_PER_LEAF):
        child_sites = materialize(cells.split_cells(sites, dense_cells))
        leaf_candidates = join_lookup(
            probes, dense_cells.join(sites, ["cell"], "left_anti"), ["cell"]
        )
        box_candidates = join_lookup(
            probes,
            cells.compute_child_boxes(child_sites, _COORDINATE_COLUMNS),
            ["cell"],
        ).filter(cells.distance_to_box() <= max_chord_m)
        linked_pairs = MaterializedLookup(
            select_edges(leaf_candidates, "site").union(
                select_edges(box_candidates, "sample")
            )
        )
        edge_dfs.append(linked_pairs.rows)
        child_probes = box_candidates.selectExpr(
            "child AS cell", "a", "b", *AXES, *_COORDINATE_COLUMNS
        )
        probes = materialize(linked_pairs.join(child_probes, ["a", "b"], "left_anti"))
        sites = child_sites.selectExpr("child AS cell", "site")
        if probes.isEmpty():
            return edge_dfs
    return [*edge_dfs, select_edges(join_lookup(probes, sites, ["cell"]), "site")]
