"""Nearest-neighbour join between points and sites.

Spark partitions the sites into blocks of bounded size and routes each point to the few blocks that can contain
its nearest site. Distances within a block are computed with numpy.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, struct, when, xxhash64
from pyspark.sql.types import StructType

from placelake.functions.geo import (
    AXES,
    chord_length_m,
    haversine_distance_m,
    to_cartesian,
)
from placelake.lake.scratch import materialize
from placelake.operators.joins import join_lookup, salt_hot_keys
from placelake.operators.spatial import cells
from placelake.operators.spatial.cells import TOLERANCE_M

SITES_PER_BLOCK = 8192
# Grid cell width in search radii. Large enough that few points are replicated to a second cell.
_CELL_SIDE_IN_RADII = 64


def nearest_within(
    points: DataFrame,
    sites: DataFrame,
    radius_m: float,
    tie_order: Sequence[Column | str],
    sites_per_block: int = SITES_PER_BLOCK,
) -> DataFrame:
    """Add the ``nearest`` site within the radius and its ``distance_m`` to each distinct row of ``points``.

    Both inputs must have ``lat`` and ``lon``. ``nearest`` is a struct of the site's ``tie_order`` columns, which
    also break distance ties in ascending order. Both added columns are null if no site is within the radius.
    """
    # Put the coordinates first so that sort comparisons rarely need the remaining columns.
    key_cols = list(dict.fromkeys(["lat", "lon", *points.columns]))
    search_radius = chord_length_m(radius_m) + TOLERANCE_M
    cell_size = _CELL_SIDE_IN_RADII * search_radius
    deduped_sites = sites.groupBy("lat", "lon").agg(
        F.min(struct(*tie_order)).alias("identity")
    )
    site_cells = deduped_sites.withColumns(to_cartesian()).selectExpr(
        cells.grid_cell_id_sql(cell_size), "struct(*) AS site"
    )
    point_cells = cells.explode_to_cells(
        points.withColumns(to_cartesian()),
        f"{{axis}} - {search_radius}D",
        f"{{axis}} + {search_radius}D",
        cell_size,
    )

    point_cells, blocks = salt_hot_keys(
        *_partition_into_blocks(
            point_cells, site_cells, key_cols, search_radius, sites_per_block
        ),
        ["cell"],
    )
    candidates = (
        point_cells.groupBy("cell", "_salt")
        .cogroup(blocks.groupBy("cell", "_salt"))
        .applyInArrow(
            _make_block_search(key_cols, search_radius),
            StructType(
                [*(points.schema[name] for name in key_cols), blocks.schema["site"]]
            ),
        )
    )
    distance = haversine_distance_m("lat", "lon", "site.lat", "site.lon").alias(
        "distance_m"
    )
    return (
        candidates.select(
            *key_cols,
            when(distance <= radius_m, struct(distance, "site.identity")).alias(
                "found"
            ),
        )
        .unionByName(points, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(F.min("found").alias("best"))
        .selectExpr(*points.columns, "best.identity AS nearest", "best.distance_m")
    )


def _partition_into_blocks(
    point_cells: DataFrame,
    sites: DataFrame,
    key_cols: list[str],
    search_radius: float,
    max_sites: int,
) -> tuple[DataFrame, DataFrame]:
    """Split cells until none has more than ``max_sites`` sites. Return the points and sites of the final cells."""
    point_cells = point_cells.withColumn("reach", lit(search_radius))
    sites = materialize(sites)
    sample_distance = expr(
        "sqrt(pow(x - sample.x, 2) + pow(y - sample.y, 2) + pow(z - sample.z, 2))"
    )
    within_radius = cells.distance_to_box() <= col("reach")
    # Windows normalise double keys, which would prevent reuse of the partitioning and sort order below.
    # Hash those keys instead; the hash of a single double is collision-free.
    dtypes = dict(point_cells.dtypes)
    partition_keys = {
        f"_{name}": xxhash64(name) if dtypes[name] == "double" else col(name)
        for name in key_cols
    }
    final_point_cells, blocks = [], []
    while dense_cells := cells.find_dense_cells(sites, max_sites):
        final_point_cells.append(dense_cells.join(point_cells, ["cell"], "left_anti"))
        blocks.append(dense_cells.join(sites, ["cell"], "left_anti"))
        split_sites = materialize(cells.split_cells(sites, dense_cells))
        # Repartition and sort by point before joining the child boxes, so the window needs no extra shuffle or sort.
        dense_points = dense_cells.join(point_cells, ["cell"], "left_semi").withColumns(
            partition_keys
        )
        sorted_points = dense_points.repartition(*partition_keys).sortWithinPartitions(
            *partition_keys
        )
        point_cells = materialize(
            join_lookup(
                sorted_points, cells.compute_child_boxes(split_sites, AXES), ["cell"]
            )
            .filter(within_radius)
            .withColumn(
                "reach",
                least(
                    "reach",
                    F.min(sample_distance).over(Window.partitionBy(*partition_keys))
                    + TOLERANCE_M,
                ),
            )
            .filter(within_radius)
            .selectExpr("child AS cell", *key_cols, *AXES, "reach")
        )
        sites = split_sites.selectExpr("child AS cell", "site")
    return reduce(DataFrame.unionByName, final_point_cells, point_cells), reduce(
        DataFrame.unionByName, blocks, sites
    )


def _make_block_search(
    key_cols: list[str], search_radius: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the Arrow UDF that pairs each point with its nearest site in a block, plus any ties within tolerance.

    The UDF is a closure so that executors need only numpy and pyarrow, not this package.
    """
    leaf_size, batch_size = 64, 1024

    def norm(vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.einsum("...i,...i", vectors, vectors))

    def build_kd_leaves(coords: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
        """Split the sites into k-d tree leaves, padded to equal size by repeating indices."""
        if len(indices) <= leaf_size:
            return [np.resize(indices, min(leaf_size, len(coords)))]
        widest_axis_order = np.argsort(
            coords[indices, np.ptp(coords[indices], axis=0).argmax()]
        )
        return [
            leaf
            for half in np.array_split(indices[widest_axis_order], 2)
            for leaf in build_kd_leaves(coords, half)
        ]

    def search_block(points: pa.Table, sites: pa.Table) -> pa.Table:
        site_array = sites["site"].combine_chunks()
        encoded_pairs = [np.empty(0, dtype=np.int64)]
        if len(points) and len(site_array):
            point_coords = np.column_stack([points[axis].to_numpy() for axis in AXES])
            site_coords = np.column_stack(
                [site_array.field(axis).to_numpy() for axis in AXES]
            )
            leaves = np.array(build_kd_leaves(site_coords, np.arange(len(site_coords))))
            box_min = site_coords[leaves].min(axis=1)
            box_max = site_coords[leaves].max(axis=1)
            for start in range(0, len(point_coords), batch_size):
                batch = point_coords[start : start + batch_size, None]
                box_distances = norm(np.clip(batch, box_min, box_max) - batch)
                upper_bound = np.minimum(
                    norm(site_coords[leaves[box_distances.argmin(axis=1)]] - batch).min(
                        axis=1
                    ),
                    search_radius,
                )
                point_idx, leaf_idx = np.nonzero(
                    box_distances <= upper_bound[:, None] + TOLERANCE_M
                )
                distances = norm(site_coords[leaves[leaf_idx]] - batch[point_idx])
                np.minimum.at(upper_bound, point_idx, distances.min(axis=1))
                match_idx, leaf_offset = np.nonzero(
                    distances <= upper_bound[point_idx, None] + TOLERANCE_M
                )
                encoded_pairs.append(
                    np.unique(
                        (start + point_idx[match_idx]) * len(site_array)
                        + leaves[leaf_idx[match_idx], leaf_offset]
                    )
                )
        point_idx, site_idx = np.divmod(
            np.concatenate(encoded_pairs), max(len(site_array), 1)
        )
        return (
            points.select(key_cols)
            .take(point_idx)
            .append_column("site", site_array.take(site_idx))
        )

    return search_block
