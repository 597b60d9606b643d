"""Exact nearest-neighbour join from points to shapes, with no distance limit.

Points are bucketed into groups and segments into clusters on an iteratively refined grid, as in a
dual-tree search (Gray and Moore, "N-Body Problems in Statistical Learning", 2000). Each iteration prunes the
clusters that cannot be nearest to any point in a group. A group is settled once evaluating its remaining
candidates is cheaper than another iteration, so only dense areas are refined deeply. Iterations run on
point summaries per finest-level cell, and carry forward only the cells that are still active.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import planar
from kerbline.functions.shapes import shape_digest
from kerbline.spatial.containment import join_points_to_polygons
from kerbline.spatial.segments import END, SEGMENT_COLUMNS, START, paths, segments
from kerbline.staging import (
    broadcast_if_small,
    stage_lookup_table,
    shuffled,
    stage,
    stage_with_metrics,
)

# Bits per axis in a grid address. Each iteration drops fewer low-order bits than the previous one.
ADDRESS_BITS = 32
DROPPED_BITS = range(ADDRESS_BITS - 4, -1, -2)

# A group is settled once its candidate segment count is within either limit: per point, or summed over its points.
FEW_PER_POINT = 24
FEW_PER_GROUP = 20_000

# Upper bound on the size of a cell row, used for broadcast estimates.
ROW_BYTES = 120
GROUP = ["level", "group_x", "group_y"]


def find_nearest_shape(
    points: DataFrame,
    shapes: DataFrame,
    point_id: str,
    at: planar.Point,
    shape_id: str,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return the nearest ``shape_id`` and its ``distance`` (0 on or inside the shape) for each unique ``point_id``.

    Ties within ``tolerance`` of the minimum distance go to the lowest ID. Both columns are null if there are no shapes.
    Point coordinates must be finite.
    """
    shapes = stage(
        shapes.groupBy(shape_digest().alias("digest"))
        .agg(F.min(shape_id).alias(shape_id), F.first("geometry").alias("geometry"))
        .drop("digest")
    )
    pieces, segment_stats = stage_with_metrics(
        segments(paths(shapes))
        .groupBy(*SEGMENT_COLUMNS)
        .agg(F.min(shape_id).alias(shape_id)),
        x=F.min("x1"),
        y=F.min("y1"),
        size=F.expr("greatest(max(x1) - min(x1), max(y1) - min(y1), 1e-9)"),
        pieces=F.count("*"),
        length=F.expr(f"exp(avg(log({planar.length(START, END)})))"),
    )
    if segment_stats["x"] is None:
        null_id = F.lit(None).cast(shapes.schema[shape_id].dataType)
        return points.select(
            point_id,
            null_id.alias(shape_id),
            F.lit(None).cast("double").alias("distance"),
        )

    points, point_stats = stage_with_metrics(
        points.selectExpr(point_id, f"{at[0]} AS x", f"{at[1]} AS y"),
        typical=F.exp(
            F.avg(
                F.log(
                    F.abs(F.col("x") - segment_stats["x"])
                    + F.abs(F.col("y") - segment_stats["y"])
                )
            )
        ),
    )
    # Size the grid to the shapes' extent, or to the typical distance to the points if the shapes are tightly clustered.
    scale = (
        0.999
        * 2**ADDRESS_BITS
        / max(segment_stats["size"], point_stats["typical"] or 0.0)
    )

    def with_grid_address(df: DataFrame, coords: planar.Point) -> DataFrame:
        return df.withColumns(
            {
                f"address_{axis}": F.floor((F.col(name) - segment_stats[axis]) * scale)
                for axis, name in zip("xy", coords)
            }
        )

    points = with_grid_address(points, ("x", "y"))
    # Cells smaller than both the typical segment length and the segment spacing would add little pruning.
    target_cell_size = min(
        segment_stats["length"] or math.inf,
        segment_stats["size"] / (16 * math.sqrt(segment_stats["pieces"])),
    )
    bit_shifts = [
        bits for bits in DROPPED_BITS if 4 * 2**bits > target_cell_size * scale
    ] or [DROPPED_BITS[0]]
    candidates, cell_levels = _find_candidates(
        points, with_grid_address(pieces, START), bit_shifts, tolerance
    )
    points_with_level = _with_cell_coords(points, "fine", bit_shifts[-1]).join(
        cell_levels, ["fine_x", "fine_y"]
    )
    grouped_points = _with_cell_coords(points_with_level, "group", "level").select(
        point_id, "x", "y", *GROUP
    )
    contained_points = stage(
        join_points_to_polygons(grouped_points, shapes).selectExpr(
            *grouped_points.columns, shape_id, "0D AS gap"
        )
    )
    return _select_nearest(
        grouped_points, candidates, contained_points, point_id, shape_id, tolerance
    )


def _select_nearest(
    points: DataFrame,
    candidates: DataFrame,
    contained_points: DataFrame,
    point_id: str,
    shape_id: str,
    tolerance: float,
) -> DataFrame:
    """Select the nearest shape in two passes (minimum distance, then ties) to shuffle only one row per point."""

    def compute_distances(rows: DataFrame) -> DataFrame:
        distance = planar.distance_to_segment(START, END, ("x", "y"))
        return rows.join(candidates, GROUP).selectExpr(
            *rows.columns, shape_id, f"{distance} AS gap"
        )

    min_distances = (
        compute_distances(points)
        .unionByName(contained_points)
        .groupBy(*points.columns)
        .agg(F.min("gap").alias("distance"))
    )
    ties = compute_distances(min_distances).where(
        F.col("gap") <= F.col("distance") + tolerance
    )
    return (
        ties.select(point_id, shape_id, "distance")
        .union(contained_points.select(point_id, shape_id, "gap"))
        .groupBy(point_id)
        .agg(F.min(shape_id).alias(shape_id), F.min("distance").alias("distance"))
    )


def _with_cell_coords(rows: DataFrame, name: str, dropped_bits: int | str) -> DataFrame:
    return rows.selectExpr(
        "*",
        *(
            f"shiftright(address_{axis}, {dropped_bits}) AS {name}_{axis}"
            for axis in "xy"
        ),
    )


def _find_candidates(
    points: DataFrame, pieces: DataFrame, bit_shifts: list[int], tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate segments per :data:`GROUP`, and the ``level`` at which each finest-level cell is settled."""
    pair_keys = ["group_x", "group_y", "cluster_x", "cluster_y"]
    active_cells = stage(
        _summarise_cells(
            _with_cell_coords(points, "fine", bit_shifts[-1]),
            ("x", "y", "x", "y"),
            "fine_x",
            "fine_y",
        )
    )
    segment_cells = stage(
        _summarise_cells(
            _with_cell_coords(pieces, "fine", bit_shifts[-1]),
            SEGMENT_COLUMNS,
            "fine_x",
            "fine_y",
        )
    )
    root_pairs = _with_cell_coords(active_cells, "group", ADDRESS_BITS).selectExpr(
        *pair_keys[:2], "0L AS cluster_x", "0L AS cluster_y"
    )
    pairs, metrics = stage_with_metrics(root_pairs.distinct(), open=F.count("*"))
    active_pairs = broadcast_if_small(pairs, ROW_BYTES * metrics["open"])
    parent_bits = ADDRESS_BITS
    settled_pairs = {}
    settled_cells = []
    for bits in bit_shifts:
        groups = _collect_child_cells(
            _with_cell_coords(active_cells, "group", parent_bits), "group", bits
        )
        candidate_cells = _with_cell_coords(segment_cells, "cluster", parent_bits).join(
            active_pairs, pair_keys[2:], "left_semi"
        )
        max_clusters = min(
            4 ** (ADDRESS_BITS - bits), 4 ** (parent_bits - bits) * metrics["open"]
        )
        clusters = broadcast_if_small(
            _collect_child_cells(candidate_cells, "cluster", bits),
            ROW_BYTES * max_clusters,
        )
        pairs, metrics = stage_with_metrics(
            _prune_candidates(
                groups.join(active_pairs, pair_keys[:2]).join(clusters, pair_keys[2:]),
                tolerance,
                is_last=bits == bit_shifts[-1],
            ),
            open=F.expr("count_if(NOT settled)"),
            settled=F.count_if("settled"),
        )
        active_pairs = broadcast_if_small(
            pairs.where("NOT settled").select(*pair_keys), ROW_BYTES * metrics["open"]
        )
        if metrics["settled"] or not metrics["open"]:
            settled_pairs[bits] = pairs.where("settled").select(
                F.lit(bits).alias("level"), *pair_keys
            )
            grouped_cells = _with_cell_coords(active_cells, "group", bits)
            settled_cells.append(
                grouped_cells.join(active_pairs, pair_keys[:2], "left_anti").withColumn(
                    "level", F.lit(bits)
                )
            )
            if not metrics["open"]:
                break
            active_cells = stage(
                grouped_cells.join(active_pairs, pair_keys[:2], "left_semi").drop(
                    *pair_keys[:2]
                )
            )
        parent_bits = bits

    indexed_segments = _with_cell_coords(
        pieces.withColumn("level", F.explode(F.lit(list(settled_pairs)))),
        "cluster",
        "level",
    )
    candidates = reduce(DataFrame.union, settled_pairs.values()).join(
        shuffled(indexed_segments), ["level", *pair_keys[2:]]
    )
    cell_levels = reduce(DataFrame.unionByName, settled_cells).select(
        "fine_x", "fine_y", "level"
    )
    return stage_lookup_table(
        candidates.drop(*pair_keys[2:], "address_x", "address_y")
    ), stage_lookup_table(cell_levels)


def _summarise_cells(
    rows: DataFrame, segment_columns: tuple[str, ...], *cell_keys: str
) -> DataFrame:
    """Aggregate segments or points per cell into a count (``size``), bounding box, sample vertex and grid address."""
    x1, y1, x2, y2 = segment_columns
    summary_sql = f"""struct(count(*) AS size, first({x1}) AS any_x, first({y1}) AS any_y,
        min(least({x1}, {x2})) AS xmin, min(least({y1}, {y2})) AS ymin,
        max(greatest({x1}, {x2})) AS xmax, max(greatest({y1}, {y2})) AS ymax,
        min(address_x) AS address_x, min(address_y) AS address_y) AS described"""
    return (
        rows.groupBy(*cell_keys)
        .agg(F.expr(summary_sql))
        .select(*cell_keys, "described.*")
    )


def _collect_child_cells(summaries: DataFrame, name: str, bits: int) -> DataFrame:
    """Return a summary struct ``<name>_of`` for each non-empty child of each cell (``<name>_x``, ``<name>_y``)."""
    summary_sql = """struct(child_x AS x, child_y AS y, sum(size) AS size, first(any_x) AS any_x, first(any_y) AS any_y,
        min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax)"""
    children = _with_cell_coords(summaries, "child", bits).groupBy(
        f"{name}_x", f"{name}_y", "child_x", "child_y"
    )
    return children.agg(F.expr(summary_sql).alias(f"{name}_of")).drop(
        "child_x", "child_y"
    )


def _prune_candidates(pairs: DataFrame, tolerance: float, is_last: bool) -> DataFrame:
    """Prune a cluster if a known vertex is nearer than its box, beyond tolerance, at all four corners of the group.

    The region where this holds is convex, so it then holds for every point in the group.
    """
    group_window = Window.partitionBy("g.x", "g.y")
    centre_distance = (
        "hypot(c.any_x - (g.xmin + g.xmax) / 2, c.any_y - (g.ymin + g.ymax) / 2)"
    )

    def may_be_nearest(x: str, y: str) -> str:
        lower_bound = f"hypot(greatest(c.xmin - {x}, {x} - c.xmax, 0D), greatest(c.ymin - {y}, {y} - c.ymax, 0D))"
        upper_bound = f"hypot(rival.any_x - {x}, rival.any_y - {y})"
        return f"{lower_bound} <= {upper_bound} * (1 + 1e-12) + {2 * tolerance!r}D"

    candidate_count = F.sum("c.size").over(group_window)
    has_few_candidates = (candidate_count <= FEW_PER_POINT) | (
        candidate_count <= FEW_PER_GROUP / F.col("g.size")
    )
    return (
        pairs.selectExpr("group_of AS g", "cluster_of AS c")
        .withColumn(
            "rival",
            F.expr(f"min_by(struct(c.any_x, c.any_y), {centre_distance})").over(
                group_window
            ),
        )
        .where(
            " OR ".join(
                may_be_nearest(x, y)
                for x in ("g.xmin", "g.xmax")
                for y in ("g.ymin", "g.ymax")
            )
        )
        .withColumn("settled", has_few_candidates | F.lit(is_last))
        .selectExpr(
            "g.x AS group_x",
            "g.y AS group_y",
            "c.x AS cluster_x",
            "c.y AS cluster_y",
            "settled",
        )
    )
