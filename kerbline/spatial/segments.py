"""Explode geometries into rows of paths and line segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import planar
from kerbline.staging import with_expensive_columns

SEGMENT_COLUMNS = ("x1", "y1", "x2", "y2")
START, END = ("x1", "y1"), ("x2", "y2")

# Orientation test inputs for a segment pair: each segment against each endpoint of the other.
_A, _B = planar.ends("a"), planar.ends("b")
_ENDPOINT_TESTS = [(*_A, _B[0]), (*_A, _B[1]), (*_B, _A[0]), (*_B, _A[1])]


def paths(shapes: DataFrame) -> DataFrame:
    """Explode ``geometry`` into one row per point, line or ring, with ``member_pos``, ``ring_pos`` and ``path``."""
    passthrough_columns = [name for name in shapes.columns if name != "geometry"]
    members = shapes.select(
        *passthrough_columns,
        F.posexplode("geometry.parts").alias("member_pos", "member"),
    )
    return members.select(
        *passthrough_columns,
        "member_pos",
        F.posexplode("member").alias("ring_pos", "path"),
    )


def remove_repeated_points(paths_df: DataFrame) -> DataFrame:
    """Remove consecutive duplicate points from ``path``."""
    deduplicated_path = (
        "filter(path, (position, place) -> place = 0 OR position != path[place - 1])"
    )
    return with_expensive_columns(paths_df, path=F.expr(deduplicated_path))


def with_interior_side(rings: DataFrame) -> DataFrame:
    """Add ``inner_side``: 1 if the polygon lies to the left of the ring's direction, -1 if to the right.

    A ring's winding order is given by the orientation at its leftmost vertex, which can be computed exactly.
    """
    with_leftmost_vertex = remove_repeated_points(rings).withColumn(
        "corner", F.expr("int(array_position(path, array_min(path))) - 1")
    )
    with_neighbors = with_leftmost_vertex.selectExpr(
        "*",
        "get(path, IF(corner = 0, size(path) - 2, corner - 1)) AS p",
        "path[corner] AS q",
        "get(path, corner + 1) AS r",
    )
    orientation = planar.orientation(*map(planar.position, "pqr"))
    return with_neighbors.selectExpr(
        *rings.columns,
        f"IF(size(path) < 4, 0, IF(ring_pos = 0, 1, -1) * {orientation}) AS inner_side",
    )


def segments(paths_df: DataFrame) -> DataFrame:
    """Explode ``path`` into one row per segment, with ``segment_pos``, x1, y1, x2 and y2.

    Zero-length segments are dropped unless first in their path, so a point becomes one zero-length segment.
    """
    passthrough_columns = [name for name in paths_df.columns if name != "path"]
    segment_count = "greatest(size(path) - 1, 1)"
    vertex_pairs = f"arrays_zip(slice(path, 1, {segment_count}), slice(path, -{segment_count}, {segment_count}))"
    return (
        paths_df.selectExpr(
            *passthrough_columns, f"posexplode({vertex_pairs}) AS (segment_pos, step)"
        )
        .selectExpr(
            *passthrough_columns,
            "segment_pos",
            "step.`0`[0] AS x1",
            "step.`0`[1] AS y1",
            "step.`1`[0] AS x2",
            "step.`1`[1] AS y2",
        )
        .where("segment_pos = 0 OR x1 != x2 OR y1 != y2")
    )


def reverse_segments_where(segments_df: DataFrame, condition: str) -> DataFrame:
    """Swap the endpoints of the segments that match a SQL condition."""
    swapped_columns = zip(SEGMENT_COLUMNS, END + START)
    return segments_df.withColumns(
        {
            name: F.expr(f"IF({condition}, {other}, {name})")
            for name, other in swapped_columns
        }
    )


def orient_segments_upward(segments_df: DataFrame) -> DataFrame:
    """Orient each segment so that its lower endpoint comes first."""
    return reverse_segments_where(segments_df, "y1 > y2")


def segment_bounds(margin: float = 0.0) -> dict[str, Column]:
    """Return a segment's bounding box, expanded by ``margin``, as the columns xmin, ymin, xmax and ymax."""
    return {
        "xmin": F.least("x1", "x2") - margin,
        "ymin": F.least("y1", "y2") - margin,
        "xmax": F.greatest("x1", "x2") + margin,
        "ymax": F.greatest("y1", "y2") + margin,
    }


def find_segment_intersections(pairs: DataFrame) -> DataFrame:
    """Filter pairs of segments ``a`` and ``b`` with overlapping bounding boxes to those that intersect.

    ``is_crossing`` is true if they cross in the interior of both. ``overlap`` is the length of their collinear overlap.
    """
    fast_orientations = ", ".join(
        planar.fast_orientation(*test) for test in _ENDPOINT_TESTS
    )
    point_triples = ", ".join(
        f"array({', '.join(p + q + r)})" for p, q, r in _ENDPOINT_TESTS
    )
    exact_orientation = planar.exact_orientation(
        ("t[0]", "t[1]"), ("t[2]", "t[3]"), ("t[4]", "t[5]")
    )
    resolved_orientations = f"""IF(sides[0] + sides[1] + sides[2] + sides[3] IS NULL,
        zip_with(sides, array({point_triples}), (side, t) -> coalesce(side, {exact_orientation})), sides)"""
    may_intersect = (
        "(sides[0] * sides[1] <= 0 AND sides[2] * sides[3] <= 0) IS NOT FALSE"
    )
    width, height = (planar.axis_overlap(_A, _B, axis) for axis in (0, 1))
    # The fast orientation test runs in generated code and resolves nearly all pairs.
    candidates = with_expensive_columns(
        pairs, sides=F.expr(f"array({fast_orientations})")
    ).where(may_intersect)
    return (
        with_expensive_columns(candidates, sides=F.expr(resolved_orientations))
        .where(may_intersect)
        .selectExpr(
            "*",
            "NOT array_contains(sides, 0) AS is_crossing",
            f"IF(sides = array(0, 0, 0, 0), hypot({width}, {height}), 0D) AS overlap",
        )
    )


def find_touch_points(intersections: DataFrame) -> DataFrame:
    """Explode :func:`find_segment_intersections` rows into distinct endpoints (``x``, ``y``) on the other segment."""
    endpoints = [endpoint for *_, endpoint in _ENDPOINT_TESTS]
    endpoint_structs = ", ".join(f"struct({x} AS x, {y} AS y)" for x, y in endpoints)
    in_both_boxes = " AND ".join(
        planar.in_bounding_box(*segment, ("x", "y")) for segment in (_A, _B)
    )
    is_duplicate = " OR ".join(
        f"(end_no > {n} AND x = {x} AND y = {y})"
        for n, (x, y) in enumerate(endpoints[:-1])
    )
    return (
        intersections.selectExpr(
            "*", f"posexplode(array({endpoint_structs})) AS (end_no, point)"
        )
        .selectExpr("*", "point.*")
        .where(f"sides[end_no] = 0 AND {in_both_boxes} AND NOT ({is_duplicate})")
        .drop("end_no", "point")
    )
