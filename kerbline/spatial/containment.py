"""Exact point-in-polygon tests as an equi-join on grid cells.

Each polygon is tessellated into the cells it intersects. Interior cells need no test. Boundary cells store
only the edges that pass through them and the parity of the edges further right, which is enough for
ray casting from any point in the cell. The cost per point therefore does not grow with the vertex count,
and the index size is linear in it.

A polygon contains a point if it lies inside a shell, outside that shell's holes and on none of its rings.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import planar
from kerbline.functions.shapes import bounds, is_polygonal, vertex_count
from kerbline.functions.sql_text import let
from kerbline.spatial.boxes import BBOX_COLUMNS, log_size
from kerbline.spatial.crowds import join_on_cells
from kerbline.spatial.segments import paths, orient_segments_upward, segments
from kerbline.staging import (
    broadcast_if_small,
    size_in_bytes,
    stage_with_metrics,
    with_expensive_columns,
)

# A cell is 1 / scale wide. Scales are powers of two, so computing a point's cell has no rounding error.
CELL_COLUMNS = ("cell_x", "cell_y", "scale")

# Target cell width in typical edge lengths, and the minimum cell count for a small polygon table.
EDGES_PER_CELL = 12
DEFAULT_CELLS = 20_000

# Up to this many vertices fit in one task, even if they all fall in the same grid row.
FEW_VERTICES = 250_000


def with_size_metrics(shapes: DataFrame) -> DataFrame:
    """Add the ``box``, ``vertices`` and ``log_size`` columns used to choose the grid resolution."""
    with_bounds = shapes.select(
        "*", bounds().alias("box"), vertex_count().alias("vertices")
    )
    return with_bounds.selectExpr(
        "*", f"{log_size([f'box.{name}' for name in BBOX_COLUMNS])} AS log_size"
    )


def size_stats_exprs() -> dict[str, Column]:
    """Return aggregates over :func:`with_size_metrics` for polygon and vertex counts and typical sizes."""
    weight = "IF(geometry.type LIKE '%Polygon', vertices, NULL)"
    return {
        "polygons": F.expr(f"count({weight})"),
        "vertices": F.expr(f"coalesce(sum({weight}), 0)"),
        "log_size": F.expr(f"coalesce(sum({weight} * log_size) / sum({weight}), 0)"),
        "log_edge": F.expr(
            f"coalesce(sum({weight} * (log_size + log2(pi() / vertices))) / sum({weight}), 0)"
        ),
    }


def tessellate_polygons(
    sized_shapes: DataFrame,
    keys: Sequence[str],
    profile: Mapping[str, float],
    least_cells: int = DEFAULT_CELLS,
    spread_id: str | None = None,
) -> DataFrame:
    """Return one row per polygon, identified by ``keys``, and cell it intersects. Points and lines are ignored.

    ``rings`` is null if the polygon covers the whole cell; otherwise it is the input to :func:`contains`.
    A finer grid takes longer to build but leaves fewer points to test. Polygons that are already evenly
    partitioned need only one shuffle if ``spread_id`` names a unique integer column in ``keys``.
    """
    polygons = sized_shapes.where(is_polygonal()).select(
        *keys, _choose_grid_scale(profile, least_cells).alias("scale"), "geometry"
    )
    if profile["vertices"] <= FEW_VERTICES:
        # Partitioning by grid row alone saves a shuffle when cells are later merged across polygons.
        edges = _explode_edges_to_cells(polygons).repartition(
            sized_shapes.sparkSession.sparkContext.defaultParallelism, "cell_y"
        )
    elif spread_id:
        # Grouping normalises doubles, so partitioning by a key such as a bounding box would add a shuffle below.
        edges = _explode_edges_to_cells(polygons).repartition(spread_id, "cell_y")
    else:
        edges = _explode_edges_to_cells(polygons.hint("rebalance")).repartition(
            *keys, "cell_y"
        )
    scanline_keys = [*keys, "scale", "cell_y", "member_pos", "ring_pos"]
    scanline_window = Window.partitionBy(*scanline_keys).orderBy("cell_x")
    boundary_cells = (
        edges.groupBy(*scanline_keys, "cell_x")
        .agg(
            F.expr("concat(collect_list(edge), collect_list(beyond)) edges"),
            F.count_if("leaves_row").alias("exits"),
        )
        .withColumns(
            {
                "parity": F.sum("exits").over(scanline_window) % 2,
                "next_x": F.lead("cell_x").over(scanline_window),
            }
        )
    )
    # Scanline fill: with odd parity, the cells up to the next boundary cell are inside the ring.
    filled_cells = boundary_cells.selectExpr(
        "*", "explode(sequence(cell_x, IF(parity = 1, next_x - 1, cell_x))) AS filled_x"
    )
    ring = F.expr(
        """struct(
        IF(ring_pos = 0, 1, -1) * (member_pos + 1) AS tag, parity, IF(filled_x = cell_x, edges, array()) AS edges)"""
    )
    return (
        filled_cells.groupBy(
            *keys, "scale", F.col("filled_x").alias("cell_x"), "cell_y"
        )
        .agg(
            F.collect_list(ring).alias("rings"),
            F.expr("bool_or(filled_x = cell_x) AS on_border"),
        )
        .where(f"on_border OR {_in_shell_not_hole('rings.tag')}")
        .selectExpr(*keys, *CELL_COLUMNS, "IF(on_border, rings, NULL) AS rings")
    )


def _choose_grid_scale(profile: Mapping[str, float], least_cells: int) -> Column:
    """Return each polygon's grid scale, using a shared default unless the polygon is far too large or small for it."""
    edge_length_limit = profile["log_edge"] + math.log2(EDGES_PER_CELL)
    cell_budget_limit = (
        profile["log_size"] + math.log2(max(profile["polygons"], 1) / least_cells) / 2
    )
    log_cell_size = round(
        min(edge_length_limit, cell_budget_limit, profile["log_size"] + 1)
    )
    # Adjust by factors of 16 to keep each polygon between 1/16 and 64 * sqrt(vertices) cells across.
    coarsen_steps = f"greatest(ceil((log_size - log2(64 * sqrt(vertices)) - ({log_cell_size})) / 4), 0)"
    refine_steps = f"least(floor((log_size + 4 - ({log_cell_size})) / 4), 0)"
    return F.expr(
        f"pow(2, -({log_cell_size}) - 4 * ({coarsen_steps} + {refine_steps}))"
    )


def _explode_edges_to_cells(polygons: DataFrame) -> DataFrame:
    """Orient each edge upward and emit one row for every cell it may intersect."""
    upward_edges = orient_segments_upward(segments(paths(polygons)))
    edge_rows = upward_edges.selectExpr(
        "*", "explode(sequence(floor(y1 * scale), floor(y2 * scale))) AS cell_y"
    ).selectExpr(
        "*",
        "IF(y1 * scale >= cell_y, x1, x1 + (cell_y / scale - y1) / (y2 - y1) * (x2 - x1)) AS x_in",
        "IF(y2 * scale < cell_y + 1, x2, x1 + ((cell_y + 1) / scale - y1) / (y2 - y1) * (x2 - x1)) AS x_out",
    )

    def to_cell_x(x: str) -> str:
        return f"floor(least(greatest({x}, least(x1, x2)), greatest(x1, x2)) * scale)"

    epsilon = "1e-14 * (abs(x1) + abs(x2))"
    spans = edge_rows.selectExpr(
        "*",
        f"{to_cell_x(f'least(x_in, x_out) - {epsilon}')} AS first_x",
        f"{to_cell_x(f'greatest(x_in, x_out) + {epsilon}')} AS last_x",
    )
    ends_right_of_cell = "floor(greatest(x1, x2) * scale) > cell_x AND floor(IF(x1 > x2, y1, y2) * scale) = cell_y"
    infinity = "double('Infinity')"
    return spans.selectExpr(
        "*", "explode(sequence(first_x, last_x)) AS cell_x"
    ).selectExpr(
        "*",
        "cell_x = first_x AND floor(y2 * scale) > cell_y AS leaves_row",
        "struct(x1, y1, x2, y2) AS edge",
        f"IF({ends_right_of_cell}, struct({infinity} AS x1, -{infinity} AS y1, {infinity} AS x2, IF(x1 > x2, y1, y2) AS y2), NULL) AS beyond",
    )


def contains(rings: str, point: planar.Point) -> str:
    """Return a SQL point-in-polygon predicate, given the polygon's ``rings`` in the point's cell.

    Counts the edges crossed by a ray cast to the right; the count is null for a point on an edge. Edges to the
    right of the cell form chains, and whether the ray crosses a chain depends only on the y coordinates of its
    endpoints. ``parity`` accounts for endpoints above the grid row. Each endpoint within the row is shared with
    one of the cell's own edges, and is represented by a sentinel edge at x = infinity that rises to the same y.
    """
    x, y = point
    orientation = planar.orientation(*planar.ends("edge"), point)
    update_crossings = f"""IF({y} < edge.y1 OR {y} > edge.y2, crossed, crossed + CASE
        WHEN {x} > edge.x1 AND {x} > edge.x2 THEN 0
        WHEN {x} < edge.x1 AND {x} < edge.x2 THEN int({y} < edge.y2)
        ELSE element_at(array(0, NULL, int({y} < edge.y2)), {orientation} + 2) END)"""
    tags = f"transform({rings}, ring -> aggregate(ring.edges, ring.parity, (crossed, edge) -> {update_crossings}) % 2 * ring.tag)"
    return let("tags", tags, _in_shell_not_hole("tags"))


def _in_shell_not_hole(tags: str) -> str:
    """Return SQL that checks whether ``tags`` includes a shell but none of its holes.

    Shells are tagged 1, 2, ... and their holes -1, -2, ... A null tag prevents a true result.
    """
    return f"exists({tags}, tag -> tag > 0 AND NOT array_contains({tags}, -tag))"


def join_points_to_polygons(
    points: DataFrame, polygons: DataFrame, at: planar.Point = ("x", "y")
) -> DataFrame:
    """Inner join each point to every polygon that contains it.

    Columns other than ``geometry`` form the polygon's key and are added to the points. Both sides may be large.
    """
    sized_polygons, profile = stage_with_metrics(
        with_size_metrics(polygons.where(is_polygonal())), **size_stats_exprs()
    )
    keys = [name for name in polygons.columns if name != "geometry"]
    return join_points_to_cells(
        points, tessellate_polygons(sized_polygons, [*keys, "box"], profile), at
    )


def join_points_to_cells(
    points: DataFrame,
    cells: DataFrame,
    at: planar.Point,
    on: Sequence[str] = (),
    split_crowds: bool = False,
) -> DataFrame:
    """Join points to the tessellated polygons that contain them and match on the ``on`` keys.

    ``cells`` comes from :func:`tessellate_polygons` with ``box`` among its keys, and is broadcast only if its measured
    size allows. ``split_crowds`` instead salts cells with many point-polygon pairs, which scans the points twice.
    """
    x, y = at
    cells, metrics = stage_with_metrics(
        cells, scales=F.collect_set("scale"), bytes=size_in_bytes(cells)
    )
    points_by_scale = points.withColumn(
        "scale", F.explode(F.lit(sorted(metrics["scales"]) or [1.0]))
    )
    indexed_points = points_by_scale.selectExpr(
        "*", f"floor({x} * scale) AS cell_x", f"floor({y} * scale) AS cell_y"
    )
    if split_crowds:
        candidates = join_on_cells(indexed_points, cells, [*CELL_COLUMNS, *on])
    else:
        candidates = indexed_points.join(
            broadcast_if_small(cells, metrics["bytes"]), [*CELL_COLUMNS, *on]
        )
    bbox_matches = candidates.where(
        f"{x} > box.xmin AND {x} < box.xmax AND {y} > box.ymin AND {y} < box.ymax"
    )
    tested = with_expensive_columns(
        bbox_matches, is_inside=F.expr(f"rings IS NULL OR {contains('rings', at)}")
    )
    return tested.where("is_inside").drop(*CELL_COLUMNS, "rings", "box", "is_inside")
