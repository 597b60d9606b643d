"""Spatial overlay: polygon intersection areas and line lengths per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import planar
from kerbline.functions.shapes import bounds, is_polygonal
from kerbline.spatial.boxes import StagedBoxes, join_overlapping_boxes
from kerbline.spatial.segments import (
    END,
    SEGMENT_COLUMNS,
    START,
    find_segment_intersections,
    paths,
    orient_segments_upward,
    segment_bounds,
    segments,
    with_interior_side,
)
from kerbline.staging import stage_with_metrics


def compute_intersection_areas(
    shapes: DataFrame, zones: DataFrame, min_area: float = 1e-14
) -> DataFrame:
    """Return the ``shared_area`` of each valid polygon and zone whose intersection exceeds ``min_area``.

    A polygon is a signed sum of the trapezoids extending left from its edges. The intersection area is then a
    signed sum over edge pairs with overlapping y ranges, which needs no clipping and no special cases where
    boundaries touch. Columns other than ``geometry`` form the key of each side.
    """
    shape_keys, zone_keys = (
        [name for name in df.columns if name != "geometry"] for df in (shapes, zones)
    )
    zone_edges, metrics = stage_with_metrics(
        _extract_upward_edges(zones)
        .selectExpr("*", "greatest(x1, x2) AS xmax")
        .drop("east"),
        flatness=F.expr("round(avg(log2((xmax - west) / (y2 - y1))))"),
    )
    # Zone trapezoids are wide and flat. Scale y to make them roughly square, which suits the join's grid.
    y_scale = 2.0 ** min(max(metrics["flatness"] or 0, 0), 20)
    trapezoid_bounds = {
        "xmin": F.col("west"),
        "ymin": F.col("y1") * y_scale,
        "ymax": F.col("y2") * y_scale,
    }
    edge_pairs = join_overlapping_boxes(
        StagedBoxes.of(
            _extract_upward_edges(shapes)
            .withColumnRenamed("east", "xmax")
            .withColumns(trapezoid_bounds)
        ),
        StagedBoxes.of(zone_edges.withColumns(trapezoid_bounds)),
    )

    def interpolate_x(edge: str, y: str) -> str:
        """Return SQL for an edge's x at ``y``, relative to the shape's minimum x to keep small areas accurate."""
        return f"({edge}.x1 - a.west + ({y} - {edge}.y1) / ({edge}.y2 - {edge}.y1) * ({edge}.x2 - {edge}.x1))"

    mean_excess_width = """CASE WHEN over_low >= 0 AND over_high >= 0 THEN (over_low + over_high) / 2
                            WHEN over_low <= 0 AND over_high <= 0 THEN 0D
                            ELSE pow(greatest(over_low, over_high), 2) / abs(over_high - over_low) / 2 END"""
    return (
        edge_pairs.selectExpr(
            "*", "greatest(a.y1, b.y1) AS low", "least(a.y2, b.y2) AS high"
        )
        .where("low < high")
        .selectExpr(
            "*",
            f"({interpolate_x('a', 'low')} + {interpolate_x('a', 'high')}) / 2 AS mean_reach",
            *(
                f"{interpolate_x('a', y)} - {interpolate_x('b', y)} AS over_{y}"
                for y in ("low", "high")
            ),
        )
        .groupBy(
            *(f"a.{name}" for name in shape_keys), *(f"b.{name}" for name in zone_keys)
        )
        .agg(
            F.expr(
                f"sum(a.sign * b.sign * (high - low) * (mean_reach - {mean_excess_width})) AS shared_area"
            )
        )
        .where(F.col("shared_area") > min_area)
    )


def _extract_upward_edges(shapes: DataFrame) -> DataFrame:
    """Return non-horizontal polygon edges oriented upward, with ``sign`` 1 if the interior is on their left."""
    polygons = shapes.where(is_polygonal()).withColumn("box", bounds())
    rings = paths(
        polygons.selectExpr(*shapes.columns, "box.xmin AS west", "box.xmax AS east")
    )
    edges = segments(with_interior_side(rings)).where("y1 != y2")
    signed_edges = edges.selectExpr("*", "IF(y1 < y2, inner_side, -inner_side) AS sign")
    return orient_segments_upward(signed_edges).drop(
        "member_pos", "ring_pos", "segment_pos", "inner_side"
    )


def split_at_zone_boundaries(
    lines: DataFrame, zones: DataFrame, zone_id: str
) -> DataFrame:
    """Split distinct segments (x1, y1, x2, y2) of positive length wherever they intersect a zone boundary.

    Each subsegment keeps its segment's columns and adds its ``length``, midpoint (``x``, ``y``) and ``along``,
    the IDs of the zones whose boundary it lies on. All its points are in the same zones as its midpoint.
    """
    polygons = zones.where(is_polygonal()).select(zone_id, "geometry")
    boundary_boxes = StagedBoxes.of(
        segments(paths(polygons))
        .select(zone_id, *SEGMENT_COLUMNS)
        .withColumns(segment_bounds())
    )
    line_boxes = StagedBoxes.of(lines.withColumns(segment_bounds()))

    a, b = planar.ends("a"), planar.ends("b")
    t_start, t_end = (
        f"try_divide({planar.dot(*a, endpoint)}, {planar.dot(*a, a[1])})"
        for endpoint in b
    )
    cross_start, cross_end = (planar.cross(*b, endpoint) for endpoint in a)
    t_intersection = (
        f"coalesce(try_divide({cross_start}, {cross_start} - {cross_end}), 0D)"
    )
    intersections = find_segment_intersections(
        join_overlapping_boxes(line_boxes, boundary_boxes)
    ).selectExpr(
        "a.*",
        f"""struct(IF(overlap > 0, least({t_start}, {t_end}), {t_intersection}) AS since,
                   IF(overlap > 0, greatest({t_start}, {t_end}), {t_intersection}) AS until, b.{zone_id} AS zone) AS cut""",
    )
    split_points = "sort_array(filter(array_union(concat(cuts.since, cuts.until), array(0D, 1D)), at -> at BETWEEN 0 AND 1))"
    subsegments = """transform(slice(stops, 2, size(stops)), (stop, place) -> struct(
        (stop + stops[place]) / 2 AS middle,
        stop - stops[place] AS fraction,
        filter(cuts, cut -> cut.since <= stops[place] AND stop <= cut.until).zone AS along))"""
    return (
        line_boxes.rows.select(*lines.columns)
        .unionByName(intersections, allowMissingColumns=True)
        .groupBy(*lines.columns)
        .agg(F.collect_list("cut").alias("cuts"))
        .selectExpr("*", f"{split_points} AS stops")
        .selectExpr(*lines.columns, f"inline({subsegments})")
        .selectExpr(
            *lines.columns,
            f"fraction * {planar.length(START, END)} AS length",
            "x1 + middle * (x2 - x1) AS x",
            "y1 + middle * (y2 - y1) AS y",
            "along",
        )
    )
