"""Measurements on typed geometry columns. All are planar and expressed in coordinate units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions import planar
from kerbline.functions.sql_text import let


def dimension(geometry: str = "geometry") -> Column:
    """Return the topological dimension: 0 for points, 1 for lines and 2 for polygons."""
    return F.expr(
        f"IF({geometry}.type LIKE '%Polygon', 2, int({geometry}.type LIKE '%LineString'))"
    )


def is_polygonal(geometry: str = "geometry") -> Column:
    """Check whether the geometry is a Polygon or MultiPolygon."""
    return F.expr(f"{geometry}.type LIKE '%Polygon'")


def shape_digest(*columns: str) -> Column:
    """Return a SHA-256 hash of ``geometry`` and any additional ``columns``, for use as a compact equality key."""
    return F.unhex(F.sha2(F.to_json(F.struct("geometry", *columns)), 256))


def positions(geometry: str = "geometry") -> Column:
    """Return all ``[x, y]`` positions in document order, including the closing vertex of each ring."""
    return F.expr(f"flatten(flatten({geometry}.parts))")


def vertex_count(geometry: str = "geometry") -> Column:
    """Return the number of positions in the geometry."""
    return F.array_size(positions(geometry))


def bounds(geometry: str = "geometry") -> Column:
    """Return the bounding box as a struct of xmin, ymin, xmax and ymax."""
    axes = ", ".join(f"transform(corners, at -> at[{axis}])" for axis in (0, 1))
    bbox = """struct(array_min(axes[0]) AS xmin, array_min(axes[1]) AS ymin,
                    array_max(axes[0]) AS xmax, array_max(axes[1]) AS ymax)"""
    return F.expr(
        let(
            "corners",
            f"flatten(flatten({geometry}.parts))",
            let("axes", f"array({axes})", bbox),
        )
    )


def area(geometry: str = "geometry") -> Column:
    """Return the area of the exterior rings minus their holes; exactly 0 for points and lines.

    Each ring is triangulated from its leftmost vertex, which preserves precision for small shapes far from the origin.
    The terms are summed in both ascending and descending order, so the result is bitwise identical regardless of
    a ring's start vertex or winding order. Equal shapes therefore tie when sorted by area.
    """
    cross_product = planar.cross(*map(planar.position, ("origin", "a", "b")))
    triangles = f"zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) -> {cross_product})"
    symmetric_sum = f"{_array_sum_sql('sort_array(terms)')} + {_array_sum_sql('sort_array(terms, false)')}"
    ring_area = let(
        "terms",
        let("origin", "array_min(ring)", triangles),
        f"abs({symmetric_sum}) / 4",
    )
    areas = f"transform({geometry}.parts, member -> transform(member, (ring, n) -> IF(n = 0, 1, -1) * {ring_area}))"
    return F.expr(
        f"IF({geometry}.type LIKE '%Polygon', {_array_sum_sql(f'sort_array(flatten({areas}))')}, 0D)"
    )


def _array_sum_sql(terms: str) -> str:
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"
