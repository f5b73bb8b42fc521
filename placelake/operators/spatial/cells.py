"""Spatial grid indexing and subdivision of dense cells.

``sites`` has a ``cell`` column and a ``site`` struct with ``x``, ``y`` and ``z``. A dense cell is searched through
at most 64 child bounding boxes, each with one sample site. The distance to a box is a lower bound for all its
sites, and the distance to its sample is an upper bound for the nearest one, so most boxes can be pruned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from placelake.functions.geo import AXES
from placelake.operators.joins import MaterializedLookup

# Much larger than the floating-point error of a distance, so rounding never causes a site to be pruned.
TOLERANCE_M = 1e-6
BBOX_COLUMNS = [f"{bound}_{axis}" for axis in AXES for bound in ("min", "max")]

_MAX_EXTENT_SQL = "greatest(max_x - min_x, max_y - min_y, max_z - min_z)"


def grid_indices_sql(cell_size: float, point_template: str = "{axis}") -> list[str]:
    """Return SQL for the three grid indices of a point, given as a SQL template with an ``{axis}`` placeholder."""
    return [
        f"floor(({point_template.format(axis=axis)}) / {cell_size}D)" for axis in AXES
    ]


def grid_cell_id_sql(cell_size: float, point_template: str = "{axis}") -> str:
    """Return SQL for a point's ``cell`` ID. A hash collision only adds candidate sites to a search."""
    return f"xxhash64({', '.join(grid_indices_sql(cell_size, point_template))}) AS cell"


def explode_to_cells(
    df: DataFrame, min_corner: str, max_corner: str, cell_size: float
) -> DataFrame:
    """Repeat each row for every ``cell`` its bounding box intersects. The box must be no wider than a cell."""
    index_bounds = zip(
        AXES,
        grid_indices_sql(cell_size, min_corner),
        grid_indices_sql(cell_size, max_corner),
    )
    indexed = df.selectExpr(
        "*",
        *(
            f"array({min_index}, {max_index}) AS _{axis}"
            for axis, min_index, max_index in index_bounds
        ),
    )
    corner_cells_sql = ", ".join(
        f"xxhash64(_x[{i}], _y[{j}], _z[{k}])"
        for i in (0, 1)
        for j in (0, 1)
        for k in (0, 1)
    )
    return indexed.selectExpr(
        *df.columns, f"explode(array_distinct(array({corner_cells_sql}))) AS cell"
    )


def bounding_box_aggs(prefix: str = "") -> list[Column]:
    """Return the aggregate expressions for ``BBOX_COLUMNS``."""
    return [
        expr(f"{bound}({prefix}{axis}) AS {bound}_{axis}")
        for axis in AXES
        for bound in ("min", "max")
    ]


def sample(fields: tuple[str, ...], prefix: str = "") -> Column:
    """Return an aggregate that yields a struct with the ``fields`` of one point in the group, chosen by hash."""
    field_exprs = (
        f"min_by({prefix}{field}, xxhash64({prefix}lat, {prefix}lon)) AS {field}"
        for field in fields
    )
    return expr(f"struct({', '.join(field_exprs)}) AS sample")


def find_dense_cells(sites: DataFrame, max_sites: int) -> MaterializedLookup | None:
    """Return the bounding boxes of splittable cells with more than ``max_sites`` sites, or None if there are none."""
    boxes = sites.groupBy("cell").agg(
        expr("count(*) AS n_sites"), *bounding_box_aggs("site.")
    )
    dense_cells = MaterializedLookup(
        boxes.filter(f"n_sites > {max_sites:d} AND {_MAX_EXTENT_SQL} > 0")
    )
    return None if dense_cells.rows.isEmpty() else dense_cells


def split_cells(sites: DataFrame, dense_cells: MaterializedLookup) -> DataFrame:
    """Return the sites in dense cells, each assigned to a ``child`` cell.

    A cell is subdivided by the bounding box of its sites, so a tight cluster is reached in one step at any cell size.
    """
    child_indices_sql = ", ".join(
        f"least(floor(4 * (site.{axis} - min_{axis}) / {_MAX_EXTENT_SQL}), 3)"
        for axis in AXES
    )
    return dense_cells.join(sites, ["cell"]).selectExpr(
        "cell", f"xxhash64(cell, {child_indices_sql}) AS child", "site"
    )


def compute_child_boxes(
    child_sites: DataFrame, sample_fields: tuple[str, ...]
) -> DataFrame:
    """Compute the bounding box and ``sample`` site for each ``cell`` and ``child``."""
    return child_sites.groupBy("cell", "child").agg(
        *bounding_box_aggs("site."), sample(sample_fields, "site.")
    )


def distance_to_box() -> Column:
    """Return the Euclidean distance from (``x``, ``y``, ``z``) to the bounding box, or 0 for a point inside it."""
    squared_gaps = (
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D), 2)"
        for axis in AXES
    )
    return expr(f"sqrt({' + '.join(squared_gaps)})")
