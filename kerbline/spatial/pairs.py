"""Shared logic for geometry-to-geometry joins: deduplicate two shape tables and split them into segments and markers.

Shapes are compared segment by segment, so the cost for two shapes with thousands of vertices depends only on
their nearby segments. Duplicate shapes are compared once and joined back to their input rows at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import planar
from kerbline.functions.shapes import dimension, shape_digest
from kerbline.functions.sql_text import let
from kerbline.spatial.boxes import (
    BBOX_COLUMNS,
    StagedBoxes,
    join_overlapping_boxes,
    side_stats_exprs,
    with_grid_level,
)
from kerbline.spatial.containment import (
    join_points_to_cells,
    tessellate_polygons,
    size_stats_exprs,
    with_size_metrics,
)
from kerbline.spatial.segments import (
    SEGMENT_COLUMNS,
    paths,
    segment_bounds,
    segments,
    reverse_segments_where,
    with_interior_side,
)
from kerbline.staging import broadcast_if_small, size_in_bytes, stage_with_metrics

# A shape's markers are the endpoints of its paths. A path with no intersections has the same location as its marker.
# Marker kinds: an isolated point, a point with an even or an odd number of line endpoints, and a ring's start.
LONE_POINT, LINE_JOINT, LINE_END, RING_START = MARK_KINDS = range(4)
BYTES_PER_ID = 16

# The self-intersection test is quadratic, so shapes with more vertices than this are assumed to self-intersect.
MAX_SELF_TEST_VERTICES = 32


class ShapePairs:
    """Finds nearby segments and contained markers for pairs of a left ``a_shape`` and a right ``b_shape``.

    Both inputs have ``geometry`` and the equi-join keys ``on``. Their other columns must have distinct names
    and are restored by :meth:`with_rows`. ``may_pair`` prunes candidate pairs early. It is a SQL predicate in
    which ``{a}`` and ``{b}`` are placeholders for structs of each shape's ``dimension``, xmin, ymin, xmax, ymax and
    a fingerprint, so that in a self-join ``{a} < {b}`` selects each pair of distinct shapes once.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str] = (),
        may_pair: str | None = None,
    ) -> None:
        self.on, self.may_pair = list(on), may_pair
        self.columns = {
            side: [name for name in df.columns if name not in ("geometry", *on)]
            for side, df in (("a", left), ("b", right))
        }
        left, right = left.withColumn("is_left", F.lit(True)), right.withColumn(
            "is_left", F.lit(False)
        )
        rows = left.unionByName(right, allowMissingColumns=True).withColumn(
            "digest", shape_digest("is_left", *on)
        )
        self._rows, metrics = stage_with_metrics(
            rows, bytes=size_in_bytes(rows.drop("geometry"))
        )
        self._row_bytes = metrics["bytes"]
        distinct_shapes = (
            self._rows.groupBy("digest", "is_left", *on)
            .agg(F.first("geometry").alias("geometry"), F.count("*").alias("copies"))
            .withColumns(
                {"shape": F.monotonically_increasing_id(), "dimension": dimension()}
            )
        )
        fingerprint = "xxhash64(geometry, transform(flatten(geometry.parts), path -> size(path))) AS fingerprint"
        outlined_shapes = with_size_metrics(
            _with_marker_points(distinct_shapes)
        ).selectExpr("*", f"struct(dimension, box.*, {fingerprint}) outline")
        indexed_shapes = with_grid_level(
            _with_self_intersection_flag(outlined_shapes),
            [f"box.{name}" for name in BBOX_COLUMNS],
        )
        self.shapes, self._profile = stage_with_metrics(
            indexed_shapes, **size_stats_exprs(), **side_stats_exprs()
        )
        if may_pair:
            self.shapes, self._profile = stage_with_metrics(
                self._with_candidate(), **size_stats_exprs()
            )

    def _with_candidate(self) -> DataFrame:
        """Keep shapes with a bounding box match that satisfies ``may_pair``, so the rest are never segmented."""
        outlines = self.shapes.select(
            "shape", "is_left", *self.on, "outline", "box.*", "home"
        )
        candidates = (
            join_overlapping_boxes(*StagedBoxes.sides(outlines, self._profile), self.on)
            .where(self.may_pair.format(a="a.outline", b="b.outline"))
            .selectExpr("stack(2, a.shape, b.shape) AS shape")
            .distinct()
        )
        shape_count = self._profile["left_count"] + self._profile["right_count"]
        return self.shapes.join(
            broadcast_if_small(candidates, BYTES_PER_ID * shape_count),
            "shape",
            "left_semi",
        )

    def rows(self, side: str) -> DataFrame:
        """Return the input rows of side ``a`` or ``b``, with its ``_shape``, ``_outline`` and ``_mark_counts``."""
        side_filter = F.col("is_left") == (side == "a")
        marker_counts = ", ".join(
            f"size(marks) - size(array_remove(marks.kind, {kind}))"
            for kind in MARK_KINDS
        )
        shape_metadata = self.shapes.where(side_filter).selectExpr(
            "digest",
            f"shape AS {side}_shape",
            f"outline AS {side}_outline",
            f"array({marker_counts}) AS {side}_mark_counts",
        )
        side_rows = self._rows.where(side_filter).select(
            "digest", *(self.on if side == "a" else ()), *self.columns[side]
        )
        return side_rows.join(self._sized(shape_metadata), "digest").drop("digest")

    def with_rows(self, pairs: DataFrame) -> DataFrame:
        """Join pairs of deduplicated shapes back to their input rows."""
        joined = pairs.join(self._sized(self.rows("a")), "a_shape").join(
            self._sized(self.rows("b")), "b_shape"
        )
        return (
            joined.where(self.may_pair.format(a="a_outline", b="b_outline"))
            if self.may_pair
            else joined
        )

    def _sized(self, df: DataFrame) -> DataFrame:
        # A shape's metadata is less than twice the size of its digest and id.
        return broadcast_if_small(df, 3 * self._row_bytes)

    def row_columns(self) -> list[str]:
        """Return the column names of both inputs, excluding ``geometry``."""
        return [*self.on, *self.columns["a"], *self.columns["b"]]

    def nearby_pieces(
        self, reach: float = 0.0, mark_kinds: Sequence[int] = (LONE_POINT,)
    ) -> DataFrame:
        """Return pairs of pieces ``a`` and ``b`` whose bounding boxes are at most ``reach`` apart.

        A piece is a segment or a marker of one of the given kinds. Markers have zero length and their kind in ``mark``.
        """
        shape_columns = [
            "shape",
            "is_left",
            *self.on,
            "is_area",
            "may_touch_itself",
            *(["outline"] if self.may_pair else []),
        ]
        shapes = self.shapes.withColumn("is_area", F.col("dimension") == 2)
        is_reversed = "x1 > x2 OR (x1 = x2 AND y1 > y2)"
        # Adding zero normalizes -0.0 to 0.0. Otherwise equal rays could get opposite bearings.
        endpoint_exprs = (f"{name} + 0D AS {name}" for name in SEGMENT_COLUMNS)
        segments_df = (
            segments(
                with_interior_side(paths(shapes.select(*shape_columns, "geometry")))
            )
            .where("x1 != x2 OR y1 != y2")
            .selectExpr(
                *shape_columns,
                *endpoint_exprs,
                f"IF(is_area, inner_side * IF({is_reversed}, -1, 1), 0) AS inner_side",
            )
        )
        # Deduplicate segments that a line traverses more than once, in either direction.
        normalized = reverse_segments_where(segments_df, is_reversed)
        deduplicated = (
            normalized.where("may_touch_itself")
            .distinct()
            .union(normalized.where("NOT may_touch_itself"))
        )
        edges = deduplicated.selectExpr("*", "int(NULL) AS mark")
        markers = shapes.selectExpr(*shape_columns, "inline(marks)").where(
            F.col("kind").isin(*mark_kinds)
        )
        pieces = edges.union(
            markers.selectExpr(*shape_columns, "x", "y", "x", "y", "0", "kind")
        )
        pieces_with_ids = pieces.withColumns(
            {"piece": F.monotonically_increasing_id(), "rises": F.expr("y1 < y2")}
        )
        boxes = with_grid_level(pieces_with_ids.withColumns(segment_bounds(reach / 2)))
        pairs = join_overlapping_boxes(
            *StagedBoxes.sides(*stage_with_metrics(boxes, **side_stats_exprs())),
            self.on,
            keep_boxes=True,
        )
        if self.may_pair:
            pairs = pairs.where(self.may_pair.format(a="a.outline", b="b.outline"))
        projected = pairs.selectExpr(
            *(_piece_sql(side, fills_box=not reach) for side in "ab")
        )
        return projected.selectExpr(
            "a.shape AS a_shape", "b.shape AS b_shape", "a", "b"
        )

    def enclosed_marks(self) -> DataFrame:
        """Return one row per marker strictly inside a polygon of the other side, with ``of_a`` and ``kind``."""
        markers = self.shapes.selectExpr(
            "shape AS marked", "is_left AS of_a", *self.on, "inline(marks)"
        )
        polygons = self.shapes.withColumn("of_a", ~F.col("is_left"))
        keys = ["shape", "of_a", *self.on, "box"]
        cells = tessellate_polygons(
            polygons, keys, self._profile, least_cells=1, spread_id="shape"
        )
        return join_points_to_cells(
            markers, cells, ("x", "y"), ["of_a", *self.on], split_crowds=True
        ).selectExpr(
            "IF(of_a, marked, shape) AS a_shape",
            "IF(of_a, shape, marked) AS b_shape",
            "of_a",
            "kind",
        )


def _piece_sql(side: str, fills_box: bool) -> str:
    """Build the SQL struct for one side of a piece pair. Endpoints derived from the bounding box aren't shuffled."""
    endpoints = {name: f"{side}.{name}" for name in SEGMENT_COLUMNS}
    if fills_box:
        endpoints = {
            "x1": f"{side}.xmin",
            "y1": f"IF({side}.rises, {side}.ymin, {side}.ymax)",
            "x2": f"{side}.xmax",
            "y2": f"IF({side}.rises, {side}.ymax, {side}.ymin)",
        }
    fields = [
        f"{side}.{name}"
        for name in (
            "shape",
            "is_area",
            "may_touch_itself",
            "inner_side",
            "mark",
            "piece",
        )
    ]
    fields += [f"{expr} AS {name}" for name, expr in endpoints.items()]
    return f"struct({', '.join(fields)}) AS {side}"


def _with_self_intersection_flag(shapes: DataFrame) -> DataFrame:
    """Add the ``may_touch_itself`` flag.

    When false, no vertex of the shape lies in the interior of one of its segments or repeats, except to close a ring.
    """
    rings = "filter(flatten(geometry.parts), path -> size(path) > 3 AND path[0] = element_at(path, -1))"
    has_duplicate_vertices = f"size(array_distinct(corners)) + size({rings}) < vertices"
    is_on_segment = planar.in_segment_interior(
        *map(planar.position, ("start", "stop", "corner"))
    )
    segment_checks = f"""zip_with(slice(path, 1, size(path) - 1), slice(path, 2, size(path) - 1),
        (start, stop) -> exists(corners, corner -> {is_on_segment}) IS NOT FALSE)"""
    has_vertex_on_segment = f"exists(flatten(geometry.parts), path -> array_contains({segment_checks}, true))"
    touches_itself = let(
        "corners",
        "flatten(flatten(geometry.parts))",
        f"{has_duplicate_vertices} OR {has_vertex_on_segment}",
    )
    return shapes.selectExpr(
        "*",
        f"vertices > {MAX_SELF_TEST_VERTICES} OR {touches_itself} AS may_touch_itself",
    )


def _with_marker_points(shapes: DataFrame) -> DataFrame:
    """Add ``marks``, an array of distinct marker structs with x, y and ``kind``."""
    endpoints = """sort_array(flatten(transform(flatten(geometry.parts), path -> transform(
        array(path[0], element_at(path, -1)),
        tip -> struct(tip[0] AS x, tip[1] AS y, exists(path, position -> position != tip) AS moves)))))"""
    # Sorting makes equal endpoints adjacent, so the first and last index of each run give their count.
    run_starts, run_ends = (
        f"filter(sequence(0, size(tips) - 1), place -> NOT tips[place] <=> get(tips, place {offset}))"
        for offset in ("- 1", "+ 1")
    )
    kind = f"""CASE WHEN NOT tips[low].moves THEN {LONE_POINT}
                    WHEN dimension = 2 THEN {RING_START}
                    WHEN (high - low) % 2 = 0 THEN {LINE_END}
                    ELSE {LINE_JOINT} END"""
    markers = f"zip_with({run_starts}, {run_ends}, (low, high) -> struct(tips[low].x AS x, tips[low].y AS y, {kind} AS kind))"
    return shapes.selectExpr("*", f"{endpoints} AS tips").selectExpr(
        *shapes.columns, f"{markers} AS marks"
    )
